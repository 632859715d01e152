"""Run one job from the command line.

    python -m sparkprep --list
    python -m sparkprep column_stats /data/drop --out /data/results/column_stats
    spark-submit path/to/sparkprep/__main__.py column_stats /data/drop --out ...

The job reads ``<table>.parquet`` files from the data folder; its result is
written as Parquet to ``--out`` or, without it, shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["sparkprep.jobs.tables", "sparkprep.jobs.merging", "sparkprep.jobs.text",
           "sparkprep.jobs.files", "sparkprep.jobs.series", "sparkprep.jobs.streams", "sparkprep.jobs.checking",
           "sparkprep.plans.jobs"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sparkprep", description="Run a sparkprep job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. column_stats")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sparkprep-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
