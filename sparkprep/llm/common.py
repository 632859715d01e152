"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.session import fresh_dir


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    The written table replaces a lineage that would be costly to recompute and
    stays readable when executors are lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(col: str) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(col), F.lit("")).cast("binary")


def fold(id_col: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``: a stable split of the rows."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows (all of them if there are fewer), chosen by a hash of the id.

    Only for fitting models on labelled rows; the choice is the same on every run.
    """
    n = rows.count()
    if n <= limit:
        return rows
    buckets = 1_000_003
    return rows.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("fit")), F.lit(buckets)) < int(buckets * limit / n))
