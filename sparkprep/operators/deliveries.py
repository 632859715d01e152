"""What changed between two deliveries of one table, and one current answer per respondent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, is_numeric, present
from sparkprep.functions.ordered import running_totals
from sparkprep.operators.checks import plain_spelling
from sparkprep.operators.profile import missing_counts
from sparkprep.operators.scale import fit_scalers

COMPARISON = ("column_name string, missing_old double, missing_new double, distance double, unseen_share double, "
              "scaler_old string, scaler_new string")


def _value_counts(df: DataFrame, names: Sequence[str], new: Column, kind: str) -> DataFrame:
    """How often each present value occurs in the old and in the new rows: ``i, v, old, new``."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), present(df, n).cast(kind).alias("v")) for i, n in enumerate(names)]))
    return (df.select(new.alias("is_new"), cells.alias("c")).where(F.col("c.v").isNotNull()).groupBy("c.i", "c.v")
            .agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")))


def compare_deliveries(df: DataFrame, new: Column, names: Sequence[str]) -> DataFrame:
    """Compare the rows where ``new`` holds with all others, column by column.

    ``distance`` is 0 for values spread alike and 1 for nothing in common: the
    largest difference of the cumulative shares of numbers, half the summed
    difference of the shares of other values.  ``unseen_share`` are new values
    beyond the old extremes, or that the old rows never hold.  The scalers are
    those that each part alone would get.  A figure without rows to take it from
    is null.
    """
    is_new = F.coalesce(new, F.lit(False))
    parts = [df.where(~is_new), df.where(is_new)]
    numbers = [n for n in names if is_numeric(df.schema[n].dataType)]
    others = [n for n in names if n not in numbers]
    missing = [missing_counts(part, names) for part in parts]
    scalers = [{s.column_name: s.method for s in fit_scalers(part, numbers)} if rows else {} for part, (rows, _) in zip(parts, missing, strict=True)]
    held = {n: [rows - gaps[n] for rows, gaps in missing] for n in names}

    found: dict[str, tuple[float, float]] = {}
    if numbers:
        counts = running_totals(_value_counts(df, numbers, is_new, "double"), {"old_upto": "old", "new_upto": "new"}, ["i"], ["v"])
        sizes = [F.element_at(F.array(*[F.lit(float(max(held[n][k], 1))) for n in numbers]), F.col("i") + 1) for k in (0, 1)]
        # values below the old minimum have no old ones up to them, those above the maximum have all
        beyond = (F.col("old_upto") == 0) | ((F.col("old") == 0) & (F.col("old_upto") == sizes[0]))
        for r in counts.groupBy("i").agg(F.max(F.abs(F.col("old_upto") / sizes[0] - F.col("new_upto") / sizes[1])).alias("distance"),
                                         F.coalesce(F.sum(F.when(beyond, F.col("new"))), F.lit(0)).alias("unseen")).collect():
            found[numbers[r.i]] = (r.distance, r.unseen)
    if others:
        sizes = [F.element_at(F.array(*[F.lit(float(max(held[n][k], 1))) for n in others]), F.col("i") + 1) for k in (0, 1)]
        for r in _value_counts(df, others, is_new, "string").groupBy("i").agg(
                (F.sum(F.abs(F.col("old") / sizes[0] - F.col("new") / sizes[1])) / 2).alias("distance"),
                F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new"))), F.lit(0)).alias("unseen")).collect():
            found[others[r.i]] = (r.distance, r.unseen)

    rows = []
    for n in names:
        shares = [gaps[n] / rows_ if rows_ else None for rows_, gaps in missing]
        distance, unseen = found[n] if all(held[n]) else (None, None)
        rows.append((n, *shares, distance, None if unseen is None else unseen / held[n][1], scalers[0].get(n), scalers[1].get(n)))
    return df.sparkSession.createDataFrame(rows, COMPARISON)


def current_answers(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """One row per id: ``n_versions`` (its distinct rows) and every column as of its latest time.

    Where rows of that time differ, the smallest present value counts.
    """
    rest = [c for c in df.columns if c not in (id_col, time_col)]
    moments = df.distinct().groupBy(col(id_col), col(time_col)).agg(
        F.count(F.lit(1)).alias("__n"), *[F.min(col(c)).alias(c) for c in rest])
    latest = F.max(F.struct(col(time_col), *[col(c) for c in rest])).alias("__latest")
    return moments.groupBy(id_col).agg(F.sum("__n").alias("n_versions"), latest).select(id_col, "n_versions", "__latest.*")


def main_spellings(df: DataFrame, name: str) -> DataFrame:
    """``variant, main``: of the spellings that are variants of each other, the most frequent (ties: the smallest)."""
    counts = df.where(F.trim(col(name)) != "").groupBy(col(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(plain_spelling(F.col("v")).alias("variant")).agg(F.min(F.struct(-F.col("n"), F.col("v"))).alias("m")) \
        .select("variant", F.col("m.v").alias("main"))


def reconcile(df: DataFrame, id_col: str, time_col: str, categories: Sequence[str], code: str, codes: DataFrame,
              known: str) -> tuple[DataFrame, DataFrame]:
    """One current row per id, one spelling per category and known codes.

    ``codes`` holds the reference codes in a column named ``code``.  A code takes
    the reference's spelling, itself if it is one, else the smallest variant; one
    without a match stays, and the flag ``known`` tells them apart.  A blank
    category is null.  Returns the table and the log ``column_name, spelling,
    replaced_by, n_rows``.
    """
    rows = current_answers(df, id_col, time_col)
    log = None
    variants = codes.where(col(code).isNotNull()).groupBy(plain_spelling(col(code)).alias("variant")).agg(
        F.array_sort(F.collect_set(col(code))).alias("main"))
    for name in (*categories, code):
        main = variants if name == code else main_spellings(df, name)
        rows = rows.withColumn("variant", plain_spelling(col(name))).join(main, "variant", "left").drop("variant")
        if name == code:
            rows = rows.withColumn(known, F.col("main").isNotNull())
            new = F.when(F.array_contains("main", col(name)) | F.col("main").isNull(), col(name)).otherwise(F.col("main")[0])
        else:
            new = F.col("main")
        rows = rows.withColumns({f"__old_{name}": col(name), name: new}).drop("main")
    for name in (*categories, code):
        changed = rows.where(~col(name).eqNullSafe(col(f"__old_{name}"))).groupBy(
            F.lit(name).alias("column_name"), col(f"__old_{name}").alias("spelling"), col(name).alias("replaced_by")).agg(F.count(F.lit(1)).alias("n_rows"))
        log = changed if log is None else log.unionByName(changed)
    return rows.drop(*[f"__old_{n}" for n in (*categories, code)]), log
