"""Whole folders of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READERS = {"parquet": "parquet", "json": "json", "orc": "orc"}


def list_tables(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """``(name, path, format)`` for each table directly in ``folder``, stored as
    a file or as a folder of part files, on any file system Spark reads."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    found = []
    for path in (e.getPath().toString() for e in entries):
        base = path.rstrip("/").rsplit("/", 1)[-1]
        stem, _, ext = base.rpartition(".")
        if stem and ext.lower() in READERS:
            found.append((stem, path, READERS[ext.lower()]))
    return sorted(found)


def load_table_folder(spark: SparkSession, folder: str, min_tables: int = 2) -> DataFrame:
    """``table_name, n_rows, n_cols`` for every table of a folder.

    Row counts of all tables run as one Spark job (a union of counts).
    Fewer than ``min_tables`` tables is an error.
    """
    tables = list_tables(spark, folder)
    if len(tables) < min_tables:
        raise ValueError(f"{folder} holds {len(tables)} tables; at least {min_tables} are needed")
    parts = []
    for name, path, fmt in tables:
        df = spark.read.format(fmt).load(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
