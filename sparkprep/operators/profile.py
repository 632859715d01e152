"""Column profiling: missing shares, moments, normality, chart data.

Every function here aggregates all requested columns in as few passes as
possible.  Results are small (one row per column, or per column and bin), so
they are built on the driver from the aggregate's single row, except where
the result grows with the data (value counts, histogram and density bins),
which stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import as_double, col, is_numeric, present
from sparkprep.functions.normality import (K2_CRITICAL, ALPHA, k2_statistic,
                                           shapiro_test)
from sparkprep.functions.stats import mean_abs_deviation, profile


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns is not None else list(df.columns)


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and null count (NaN counted as null) of each column."""
    names = _columns(df, columns)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(present(df, n).isNull()).alias(f"m{i}") for i, n in enumerate(names)
    ]).first()
    return row["__rows"], {n: row[f"m{i}"] for i, n in enumerate(names)}


def missing_rates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Share of missing values per column: ``column_name, missing_share``."""
    rows, missing = missing_counts(df, columns)
    data = [(n, (m / rows) if rows else 0.0) for n, m in missing.items()]
    return _spark(df).createDataFrame(
        data, "column_name string, missing_share double")


def incomplete_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns that still hold a missing value: ``column_name, n_missing``."""
    _, missing = missing_counts(df, columns)
    data = [(n, m) for n, m in missing.items() if m > 0]
    return _spark(df).createDataFrame(data, "column_name string, n_missing bigint")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Exact distinct non-null values per column (NaN read as null).

    Each column is grouped on its own, so its scan reads that column alone and no
    row is copied once per column.
    """
    names = _columns(df, columns)
    parts = [df.agg(F.lit(-1).alias("i"), F.count(F.lit(1)).alias("n"))]
    for i, n in enumerate(names):
        values = df.select(present(df, n).alias("v")).where(F.col("v").isNotNull()).distinct()
        parts.append(values.agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n")))
    found = dict(reduce(DataFrame.union, parts).collect())
    return found[-1], {n: found[i] for i, n in enumerate(names)}


def near_unique(df: DataFrame, columns: Sequence[str], threshold: float) -> set[str]:
    """The columns whose distinct values exceed ``threshold`` times the rows.

    One pass of sketches settles the clear cases; columns within five standard
    errors of the threshold are counted exactly.
    """
    error = 0.02
    if not columns:
        return set()
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.approx_count_distinct(present(df, c), error).alias(f"d{i}")
                                                 for i, c in enumerate(columns)]).first()
    ratio = {c: row[f"d{i}"] / max(row["n"], 1) for i, c in enumerate(columns)}
    close = [c for c in columns if abs(ratio[c] - threshold) <= 5 * error * ratio[c]]
    exact = distinct_counts(df, close)[1] if close else {}
    return {c for c in columns if (exact[c] > threshold * row["n"] if c in exact else ratio[c] > threshold)}


def high_cardinality_columns(df: DataFrame, columns: Sequence[str] | None = None,
                             threshold: float = 0.9, exact: bool = True) -> DataFrame:
    """Flag columns whose distinct values exceed ``threshold`` times the rows.

    Exact counts shuffle the distinct values of every column; with
    ``exact=False`` one pass of HyperLogLog sketches (2% relative error)
    screens very wide or very large tables instead.
    """
    if exact:
        rows, distinct = distinct_counts(df, columns)
    else:
        names = _columns(df, columns)
        row = df.agg(F.count(F.lit(1)).alias("__rows"), *[
            F.approx_count_distinct(present(df, n), 0.02).alias(f"d{i}") for i, n in enumerate(names)]).first()
        rows, distinct = row["__rows"], {n: row[f"d{i}"] for i, n in enumerate(names)}
    data = [(n, d, rows, d > threshold * rows) for n, d in distinct.items()]
    return _spark(df).createDataFrame(
        data, "column_name string, n_distinct bigint, n_rows bigint, flagged boolean")


def zero_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Rows equal to zero per column; only numbers and booleans can be zero."""
    names = _columns(df, columns)
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, n in enumerate(names):
        dtype = df.schema[n].dataType
        if isinstance(dtype, T.BooleanType):
            exprs.append(F.count_if(~col(n)).alias(f"z{i}"))
        elif is_numeric(dtype):
            exprs.append(F.count_if(col(n) == 0).alias(f"z{i}"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias(f"z{i}"))
    row = df.agg(*exprs).first()
    return row["__rows"], {n: row[f"z{i}"] for i, n in enumerate(names)}


def sparse_columns(df: DataFrame, columns: Sequence[str] | None = None,
                   threshold: float = 0.01) -> DataFrame:
    """Flag columns whose share of non-zero rows is below ``threshold``.

    Nulls, NaN, strings and timestamps are never zero, so they count as
    non-zero rows.
    """
    rows, zeros = zero_counts(df, columns)
    data = []
    for n, z in zeros.items():
        share = (rows - z) / rows if rows else 0.0
        data.append((n, share, share < threshold))
    return _spark(df).createDataFrame(
        data, "column_name string, nonzero_share double, flagged boolean")


COLUMN_STATS_SCHEMA = (
    "column_name string, n bigint, mean double, std_pop double, std_samp double, "
    "min double, max double, q1 double, median double, q3 double, skew double, "
    "mad double, extreme_share double")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, deviations, extremes, quartiles, skew, mean absolute
    deviation and the share of extreme values of each numeric column."""
    stats = profile(df, columns, small_sample=False)
    mads = mean_abs_deviation(df, stats)
    data = []
    for n in columns:
        s = stats[n]
        mad, n_extreme = mads[n]
        skew = None
        if s.n >= 3 and s.g1 is not None and not math.isnan(s.g1):
            skew = s.adjusted_skew
        share = (n_extreme / s.rows) if s.rows else None
        data.append((n, s.n, s.mean, s.std_pop, s.std_samp, s.min, s.max, s.q1,
                     s.median, s.q3, skew, mad, share if s.n else None))
    return _spark(df).createDataFrame(data, COLUMN_STATS_SCHEMA)


def normality_test(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Omnibus K2 test from 20 values, Shapiro-Wilk from 3 to 19."""
    stats = profile(df, columns, quantiles=False)
    data = []
    for n in columns:
        s = stats[n]
        stat = p = None
        normal = False
        constant = s.std_pop is not None and s.std_pop == 0
        if s.n >= 20 and not constant:
            stat = k2_statistic(s.n, s.g1, s.g2)
            if stat is not None:
                p = math.exp(-stat / 2.0)
                normal = stat < K2_CRITICAL
        elif 3 <= s.n < 20:
            result = shapiro_test(s.sample)
            if result is not None:
                stat, p = result
                normal = p is not None and p > ALPHA
        data.append((n, s.n, stat, p, normal))
    return _spark(df).createDataFrame(
        data, "column_name string, n bigint, stat double, p_value double, normal boolean")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    present; null with fewer than two such rows or a constant side."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = df.agg(*[
        F.corr(as_double(df, a), as_double(df, b)).alias(f"r{k}")
        for k, (a, b) in enumerate(pairs)]).first()
    data = []
    for k, (a, b) in enumerate(pairs):
        r = row[f"r{k}"]
        if r is not None and math.isnan(r):
            r = None
        if a == b:
            data.append((a, a, None if r is None else 1.0))
        else:
            data += [(a, b, r), (b, a, r)]
    return _spark(df).createDataFrame(data, "col_a string, col_b string, r double")


def _long_values(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot columns to ``column_name, value`` rows (one per cell)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 (present(df, n).cast(value_type)).alias("value"))
        for n in columns]))
    return df.select(cells.alias("c")).select("c.column_name", "c.value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Occurrences of each distinct non-null value per column (exact match)."""
    return (_long_values(df, columns, "string")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def histogram_edges(n: int, lo: float, hi: float, q1: float, q3: float) -> tuple[int, float, float]:
    """Number of bins and range from the smaller of the Sturges and
    Freedman-Diaconis bin widths (Sturges alone when the IQR is 0)."""
    if hi == lo:
        return 1, lo - 0.5, hi + 0.5
    r = hi - lo
    sturges = r / (math.log2(n) + 1.0)
    iqr = q3 - q1
    width = sturges if iqr == 0 else min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0))
    return max(1, math.ceil(r / width)), lo, hi


def value_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Histogram bins ``[lower, upper)`` (the last closed) with their counts.

    Bin edges come from one profiling pass; counting is one distributed
    aggregate keyed by (column, bin), so it combines map-side.
    """
    spark = _spark(df)
    stats = profile(df, columns, small_sample=False)
    specs = []
    for name in columns:
        s = stats[name]
        if not s.n:
            continue
        k, lo, hi = histogram_edges(s.n, s.min, s.max, s.q1, s.q3)
        specs.append((name, k, lo, hi))
    if not specs:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), as_double(df, name).alias("x"), F.lit(k).alias("k"),
                 F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi")) for name, k, lo, hi in specs])))
    cells = cells.where(F.col("x").isNotNull())
    k, lo, hi, x, i = (F.col(c) for c in ("k", "lo", "hi", "x", "i"))

    def edge(at: Column) -> Column:
        return F.when(at >= k, hi).otherwise(lo + at.cast("double") * ((hi - lo) / k))

    # A guess by division, then at most one bin to either side by the edges themselves.
    guess = F.floor((x - lo) * (k / (hi - lo))).cast("int")
    cells = cells.withColumn("i", F.least(F.greatest(guess, F.lit(0)), k - 1))
    step = F.when(x < edge(i), -1).when((x >= edge(i + 1)) & (i != k - 1), 1).otherwise(0)
    counts = (cells.select("column_name", (i + step + 1).alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    bins = spark.createDataFrame(
        [(name, i, lo + (i - 1) * (hi - lo) / k, hi if i == k else lo + i * (hi - lo) / k)
         for name, k, lo, hi in specs for i in range(1, k + 1)],
        "column_name string, bin int, lower double, upper double")
    return (bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max.

    Bandwidth is the sample deviation times n^(-1/5).  Every task adds up the kernels
    of its rows on the grid, so one row per column and point leaves it.
    """
    stats = profile(df, columns, quantiles=False, small_sample=False)
    # Two or more distinct values exactly when min < max.
    specs = {c: (np.linspace(s.min, s.max, points), s.std_samp * s.n ** -0.2, s.n)
             for c, s in stats.items() if s.n and s.min is not None and s.min < s.max}
    out = "column_name string, point int, x double, density double"
    if not specs:
        return _spark(df).createDataFrame([], out)
    names = list(specs)

    def kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(names), points))
        for pdf in batches:
            for i, name in enumerate(names):
                grid, h, _ = specs[name]
                values, weights = np.unique(pdf.iloc[:, i].dropna().to_numpy(), return_counts=True)
                for at in range(0, len(values), 1024):
                    z = (values[at:at + 1024, None] - grid) / h
                    sums[i] += weights[at:at + 1024] @ np.exp(-0.5 * z * z)
        yield pd.DataFrame({"i": np.repeat(np.arange(len(names)), points), "point": np.tile(np.arange(points), len(names)),
                            "s": sums.ravel()})

    sums = (df.select(*[as_double(df, name).alias(f"v{i}") for i, name in enumerate(names)])
            .mapInPandas(kernels, "i int, point int, s double").groupBy("i", "point").agg(F.sum("s").alias("s")))
    scale = _spark(df).createDataFrame(
        [(i, p, name, float(x), float(h * math.sqrt(2.0 * math.pi) * n)) for i, (name, (grid, h, n)) in enumerate(specs.items())
         for p, x in enumerate(grid)], "i int, point int, column_name string, x double, area double")
    return sums.join(scale, ["i", "point"]).select("column_name", "point", "x", (F.col("s") / F.col("area")).alias("density"))


def box_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whisker ends and the count of points beyond the fences."""
    stats = profile(df, columns, small_sample=False)
    names = [n for n in columns if stats[n].n]
    data = []
    if names:
        exprs = []
        for i, n in enumerate(names):
            lo, hi = stats[n].fences()
            x = as_double(df, n)
            exprs += [F.min(F.when(x >= lo, x)).alias(f"lw{i}"),
                      F.max(F.when(x <= hi, x)).alias(f"uw{i}"),
                      F.count_if((x < lo) | (x > hi)).alias(f"o{i}")]
        row = df.agg(*exprs).first()
        for i, n in enumerate(names):
            s = stats[n]
            data.append((n, s.q1, s.median, s.q3, row[f"lw{i}"], row[f"uw{i}"], row[f"o{i}"]))
    return _spark(df).createDataFrame(
        data, "column_name string, q1 double, median double, q3 double, "
              "lower_whisker double, upper_whisker double, n_outliers bigint")


def approx_column_quantiles(df: DataFrame, columns: Sequence[str],
                            probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                            names: Sequence[str] = ("p01", "q1", "median", "q3", "p99"),
                            accuracy: int = 10_000) -> DataFrame:
    """One-pass quantile estimates from Spark's mergeable sketch.

    Each estimate is a value of the column whose rank is within n/accuracy
    of the exact one.
    """
    row = df.agg(*[F.percentile_approx(as_double(df, n), list(probs), accuracy).alias(f"q{i}")
                   for i, n in enumerate(columns)]).first()
    data = []
    for i, n in enumerate(columns):
        q = row[f"q{i}"]
        data.append((n, *(q if q else [None] * len(probs))))
    schema = "column_name string, " + ", ".join(f"{x} double" for x in names)
    return _spark(df).createDataFrame(data, schema)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None,
                           rsd: float = 0.02, threshold: float = 0.9) -> DataFrame:
    """HyperLogLog++ distinct estimates for every column, in one pass
    (relative standard error ``rsd``; 0.02 keeps the sketch small enough
    for generated code, where 0.01 runs several times slower)."""
    names = _columns(df, columns)

    def value(n):
        # NaN is one value here, so it is kept rather than read as null.
        return col(n)

    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.approx_count_distinct(value(n), rsd).alias(f"d{i}") for i, n in enumerate(names)
    ]).first()
    rows = row["__rows"]
    data = [(n, rows, row[f"d{i}"], row[f"d{i}"] > threshold * rows) for i, n in enumerate(names)]
    return _spark(df).createDataFrame(
        data, "column_name string, n_rows bigint, n_distinct_est bigint, flagged boolean")


__all__ = [
    "missing_rates", "incomplete_columns", "high_cardinality_columns", "sparse_columns",
    "column_stats", "normality_test", "correlation_matrix", "value_counts",
    "value_histogram", "density_curve", "box_summary", "approx_column_quantiles",
    "approx_distinct_counts", "missing_counts", "distinct_counts", "zero_counts",
    "shapiro_by_group", "prune_columns",
]


def shapiro_weight_table(spark: SparkSession, sizes: Sequence[int] = range(3, 20)) -> DataFrame:
    """``n, rank, a``: Shapiro-Wilk weights of the rank-th smallest of n
    values, from Royston's approximation (a small table, one row per rank)."""
    from sparkprep.functions.normality import shapiro_weights
    rows = [(n, i + 1, a) for n in sizes for i, a in enumerate(shapiro_weights(n))]
    return spark.createDataFrame(rows, "n int, rank int, a double")


def shapiro_by_group(df: DataFrame, keys: Sequence[str], value: str,
                     min_n: int = 3, max_n: int = 20) -> DataFrame:
    """Shapiro-Wilk W, p-value and decision for every group with
    ``min_n <= n < max_n`` values, all groups at once.

    Group sizes come from a grouped count; only the small groups are ranked
    (a window per group, so per-group work is bounded by ``max_n``), the
    weights join from a broadcast table of at most a few hundred rows, and W
    is a grouped sum.  Royston's p-value runs on the per-group results in
    Arrow batches.
    """
    from pyspark.sql import Window
    from sparkprep.functions.pvalues import shapiro_p

    spark = _spark(df)
    key_cols = [col(k) for k in keys]
    x = as_double(df, value)
    values = df.select(*key_cols, x.alias("__x")).where(F.col("__x").isNotNull())
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n")) \
        .where((F.col("n") >= min_n) & (F.col("n") < max_n))
    small = values.join(sizes, list(keys))
    ranked = small.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("__x")))
    weights = F.broadcast(shapiro_weight_table(spark, range(min_n, max_n)))
    sums = ranked.join(weights, ["n", "rank"]).groupBy(*keys, "n").agg(
        F.sum(F.col("a") * F.col("__x")).alias("num"), (F.var_pop("__x") * F.count(F.lit(1))).alias("ss"))
    w = F.when(F.col("ss") > 0, F.least(F.col("num") * F.col("num") / F.col("ss"), F.lit(1.0)))

    out = sums.select(*keys, "n", w.alias("w"))
    out = out.withColumn("p_value", F.when(F.col("w").isNotNull(), shapiro_p(F.col("w"), F.col("n"))))
    return out.withColumn("normal", F.coalesce(F.col("p_value") > ALPHA, F.lit(False)))


def prune_columns(df: DataFrame, protect: Sequence[str] = (), columns: Sequence[str] | None = None,
                  cardinality: float = 0.9, sparsity: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Drop checked columns that are near-unique or almost always zero.

    Checked columns are ``columns`` (default all) minus ``protect``.  While
    any checked column still holds a missing value nothing is dropped and
    the log is empty.  A column that is both near-unique and sparse is
    logged as ``high_cardinality``.  Returns (pruned table, log of
    ``column_name, reason``).
    """
    check = [c for c in _columns(df, columns) if c not in set(protect)]
    spark = _spark(df)
    schema = "column_name string, reason string"
    if not check:
        return df, spark.createDataFrame([], schema)
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, n in enumerate(check):
        dtype = df.schema[n].dataType
        exprs.append(F.count_if(present(df, n).isNull()).alias(f"m{i}"))
        if isinstance(dtype, T.BooleanType):
            exprs.append(F.count_if(~col(n)).alias(f"z{i}"))
        elif is_numeric(dtype):
            exprs.append(F.count_if(col(n) == 0).alias(f"z{i}"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias(f"z{i}"))
    row = df.agg(*exprs).first()
    rows = row["__rows"]
    if any(row[f"m{i}"] for i in range(len(check))):
        return df, spark.createDataFrame([], schema)
    log = []
    unique = near_unique(df, check, cardinality)
    for i, n in enumerate(check):
        high = n in unique
        sparse = rows > 0 and (rows - row[f"z{i}"]) / rows < sparsity
        if high or sparse:
            log.append((n, "high_cardinality" if high else "sparse"))
    return df.drop(*[n for n, _ in log]), spark.createDataFrame(log, schema)
