"""Relational tables read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``partitions`` parallel range slices of the
    numeric ``column`` between ``lower`` and ``upper`` (rows outside the
    bounds land in the first and last slices)."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
