"""Column helpers: missing-value normalisation and type classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
           T.DoubleType, T.DecimalType)


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots or spaces."""
    return F.col(f"`{name}`")


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as null (NaN and null are one missing value)."""
    c = col(name)
    if isinstance(field_type(df, name), FLOATING):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def as_double(df: DataFrame, name: str) -> Column:
    """Numeric column as double, NaN as null."""
    return present(df, name).cast("double")


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def totals(df: DataFrame, parts: Sequence[Sequence[Column]], at_once: int) -> list[tuple]:
    """One global aggregate per part, ``at_once`` parts in each pass.

    Spark compiles an aggregate only while it keeps fewer than 100 running values,
    and each pass reads only its own columns, so a few passes beat one wide one.
    """
    out = []
    for start in range(0, len(parts), at_once):
        group = parts[start:start + at_once]
        row = iter(df.agg(*[e.alias(f"e{i}_{k}") for i, part in enumerate(group) for k, e in enumerate(part)]).first())
        out += [tuple(next(row) for _ in part) for part in group]
    return out
