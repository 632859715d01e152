"""Readers and writers: delimited text, JSON, text folders, spreadsheets, images."""
