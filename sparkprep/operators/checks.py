"""Consistency checks within and between tables, and what merging them would do.

Every check groups equal rows or values first, so a value that fills a third of a
table is one row by the time tables meet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_spelling(c: Column) -> Column:
    """Without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(c), CAPITALS, SMALL)


def repeats_and_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``check_name, n_checked, n_bad``: rows that repeat another one, and keys that
    stand for several different rows.  Null equals null, NaN equals NaN."""
    rows = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(*[col(k) for k in keys]).agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("distinct"))
    found = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"),
                        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("distinct") > 1).alias("torn"))
    return found.select(F.inline(F.array(
        F.struct(F.lit("repeated").alias("check_name"), F.col("rows").alias("n_checked"),
                 (F.col("rows") - F.col("distinct")).alias("n_bad")),
        F.struct(F.lit("conflict").alias("check_name"), F.col("keys").alias("n_checked"), F.col("torn").alias("n_bad")))))


def dangling(df: DataFrame, name: str, other: DataFrame) -> DataFrame:
    """``n_checked, n_bad``: rows with a value, and those whose value ``other`` lacks."""
    values = df.where(col(name).isNotNull()).groupBy(col(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    known = other.select(col(name).alias("v"), F.lit(True).alias("known")).distinct()
    return values.join(known, "v", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("n_bad"))


def spellings(df: DataFrame, name: str) -> DataFrame:
    """``n_checked, n_bad``: distinct values, and how many of them only spell another one differently."""
    values = df.where(col(name).isNotNull()).select(col(name).alias("v")).distinct()
    plain = values.groupBy(plain_spelling(F.col("v")).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    return plain.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_checked"),
                     F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_bad"))


def assess(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]],
           references: Sequence[tuple[str, str, str]], spelled: Sequence[tuple[str, str]]) -> DataFrame:
    """All checks as ``table_name, check_name, column_name, n_checked, n_bad``, one
    row each, also where nothing is wrong.

    ``keys`` names each table's key, ``references`` are (table, column, table that
    should hold the value under the same name), ``spelled`` are (table, column).
    """
    parts = [repeats_and_conflicts(tables[t], k).select(F.lit(t).alias("table_name"), "check_name",
                                                        F.lit("").alias("column_name"), "n_checked", "n_bad")
             for t, k in keys.items()]
    found = [(t, "dangling", c, dangling(tables[t], c, tables[o])) for t, c, o in references]
    found += [(t, "spelling", c, spellings(tables[t], c)) for t, c in spelled]
    parts += [df.select(F.lit(t).alias("table_name"), F.lit(check).alias("check_name"), F.lit(c).alias("column_name"),
                        "n_checked", "n_bad") for t, check, c, df in found]
    return reduce(DataFrame.unionByName, parts)


def compare_merge_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``base_table, other_table, column_name, n_matched, rows_after`` for every ordered
    pair of tables and column that both have: the base rows with a partner, and the rows
    of a left join on that column alone.  Null matches null.

    Each table's rows are counted per value once; a value then meets its counts in the
    other tables, at most one per table, instead of their rows.
    """
    owners: dict[str, list[str]] = {}
    for t, df in tables.items():
        for c in df.columns:
            owners.setdefault(c, []).append(t)
    shared = {c: ts for c, ts in owners.items() if len(ts) > 1}
    spark = next(iter(tables.values())).sparkSession
    out = "base_table string, other_table string, column_name string, n_matched bigint, rows_after bigint"
    if not shared:
        return spark.createDataFrame([], out)
    pairs = []
    for c, ts in shared.items():
        # Tables meet in a type that holds both their values, as in a join.
        counts = reduce(DataFrame.unionByName, [
            tables[t].groupBy(col(c).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(t)) for t in ts])
        row = F.struct(*[F.sum(F.when(F.col("t") == t, F.col("n"))).alias(t) for t in ts])
        met = counts.groupBy("v").agg(row.alias("n"))
        each = F.array(*[F.struct(F.lit(a).alias("base_table"), F.lit(b).alias("other_table"), F.col("n")[a].alias("a"),
                                  F.col("n")[b].alias("b")) for a in ts for b in ts if a != b])
        pairs.append(met.select(F.inline(each)).groupBy("base_table", "other_table").agg(
            F.coalesce(F.sum(F.when(F.col("b").isNotNull(), F.col("a"))), F.lit(0)).alias("n_matched"),
            F.coalesce(F.sum(F.col("a") * F.coalesce("b", F.lit(1))), F.lit(0)).alias("rows_after"))
            .select("base_table", "other_table", F.lit(c).alias("column_name"), "n_matched", "rows_after"))
    return reduce(DataFrame.unionByName, pairs)
