"""Multi-stage flows: table cleaning by structure and whole-folder preparation."""
