"""Exact quantiles without holding or sorting a whole column or group in one task.

A quantile at p of n values lies between the values at ranks floor(p(n-1)) and
the next one, interpolated linearly as pandas does.  Both are found the same way
at every size:

1. a mergeable sketch gives two values whose ranks enclose the wanted ones;
2. the values below them are counted, which proves the bracket right;
3. the values between them are counted per distinct value, which turns any
   number of repeats into one row, and running counts give the exact value.

For whole columns one sketch serves all probabilities, and a bracket that still
holds many values is narrowed by a sketch of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import floor, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import totals

ACCURACY = 10_000
#: Size of the sketch of a whole column; about 100 KB.
SKETCH_SIZE = 4_000
#: Values that a bracket of a whole column may hold when its distinct values are counted.
BRACKET_ROWS = 1_000_000


def _between(low: Column, high: Column, part: Column) -> Column:
    """Linear interpolation that leaves infinite and equal neighbours alone."""
    return F.when((part == 0) | (low == high), low).otherwise(low + part * (high - low))


def exact_quantiles(df: DataFrame, value: Column, probs: Sequence[float], keys: Sequence[str],
                    accuracy: int = ACCURACY, out: str = "q") -> DataFrame:
    """``keys..., n, q``: per group the count of non-null values and the array of
    exact quantiles at ``probs``.  A null key is a group; a group without values
    has no row."""
    margin = 3.0 / accuracy
    data = df.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                     value.cast("double").alias("x")).where(F.col("x").isNotNull())
    names = [f"__k{i}" for i in range(len(keys))]
    bounds = data.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs],
                            accuracy).alias("b")).toDF(*[f"__g{i}" for i in range(len(keys))], "n", "b")
    counted = data.groupBy(*names, "x").agg(F.count(F.lit(1)).alias("c"))
    match = [F.col(f"__k{i}").eqNullSafe(F.col(f"__g{i}")) for i in range(len(keys))]
    joined = counted.join(bounds, match).select(*names, "x", "c", "n", "b")
    low, high = ([F.col("b")[i + at] for i in range(len(probs))] for at in (0, len(probs)))
    x = F.col("x")
    # one row per value and bracket it lies in, and one for the nearest value on either side
    inside = joined.select(*names, "n", F.inline(F.array_compact(F.array(*[
        F.when((x >= low[i]) & (x <= high[i]), F.struct(F.lit(i).alias("i"), x.alias("v"), F.col("c").alias("c")))
        for i in range(len(probs))]))))
    edges = joined.groupBy(*names, "n").agg(*[e.alias(f"{a}{i}") for i in range(len(probs)) for a, e in (
        ("c", F.coalesce(F.sum(F.when(x < low[i], F.col("c"))), F.lit(0))),
        ("p", F.max(F.when(x < low[i], x))), ("s", F.min(F.when(x > high[i], x))))])
    edges = edges.select(*names, "n", F.inline(F.array(*[
        s for i in range(len(probs)) for s in (
            F.struct(F.lit(i).alias("i"), F.col(f"p{i}").alias("v"), F.col(f"c{i}").alias("c")),
            F.struct(F.lit(i).alias("i"), F.col(f"s{i}").alias("v"), F.col("n").alias("c")))]))).where(F.col("v").isNotNull())
    running = F.sum("c").over(Window.partitionBy(*names, "i").orderBy("v"))
    place = F.element_at(F.array(*map(F.lit, map(float, probs))), F.col("i") + 1) * (F.col("n") - 1)
    ranked = inside.unionByName(edges).withColumn("upto", running).withColumn("at", place)
    found = ranked.groupBy(*names, "n", "i").agg(
        F.min(F.when(F.col("upto") > F.floor("at"), F.col("v"))).alias("v0"),
        F.min(F.when(F.col("upto") > F.floor("at") + 1, F.col("v"))).alias("v1"), F.first("at").alias("at"))
    each = F.struct("i", _between(F.col("v0"), F.coalesce("v1", "v0"), F.col("at") - F.floor("at")).alias("v"))
    result = found.groupBy(*names, "n").agg(F.array_sort(F.collect_list(each)).alias("e"))
    return result.select(*[F.col(a).alias(k) for a, k in zip(names, keys, strict=True)], "n", F.col("e.v").alias(out))


def sketch_bounds(value: Column, probs: Sequence[float], size: int = SKETCH_SIZE) -> Column:
    """Aggregate: values that enclose the quantiles at ``probs``, first all lower ones, then all upper ones.

    One mergeable sketch per column answers all of them, so this can join any
    other aggregate over the same rows.
    """
    margin = _margin(size)
    ranks = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketch = F.kll_sketch_agg_double(value.cast("double"), size)
    return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, ranks))))


def _margin(size: int) -> float:
    """Three times the rank error that a sketch of this size keeps in 99 of 100 cases."""
    return 3 * 2.296 / size ** 0.9723


@dataclass
class _Bracket:
    """One wanted rank: the values from ``low`` to ``high`` hold it and the next one."""

    column: str
    at: float
    last: int
    low: float
    high: float
    below: int = 0
    inside: int = 0

    @property
    def ranks(self) -> tuple[int, int]:
        return floor(self.at), min(floor(self.at) + 1, self.last)

    def holds(self, x: Column) -> Column:
        return (x >= F.lit(self.low)) & (x <= F.lit(self.high))


def _counted(df: DataFrame, values: dict[str, Column], brackets: list[_Bracket], rows: int, size: int) -> None:
    """Count the values below and inside each bracket; mend and narrow the bounds until all are right."""
    while brackets:
        found = totals(df, [(F.count_if(x < b.low), F.count_if(b.holds(x))) for b in brackets for x in [values[b.column]]], 45)
        missed, wide = [], []
        for b, (below, inside) in zip(brackets, found, strict=True):
            b.below, b.inside = below, inside
            first, second = b.ranks
            if first < below or second >= below + inside:  # the sketch erred by more than the margin
                b.low, b.high = (-inf if first < below else b.low), (inf if second >= below + inside else b.high)
                missed.append(b)
            elif inside > rows and b.low < b.high:
                wide.append(b)
        narrower = df.agg(*[F.kll_sketch_get_quantile_double(
            F.kll_sketch_agg_double(F.when(b.holds(values[b.column]), values[b.column]), size),
            F.array(*[F.lit(min(1.0, max(0.0, (r - b.below) / b.inside + m))) for r, m in zip(b.ranks, (-_margin(size), _margin(size)), strict=True)]))
            for b in wide]).first() if wide else []
        brackets = missed
        for b, bounds in zip(wide, narrower, strict=True):
            if tuple(bounds) != (b.low, b.high):
                b.low, b.high = bounds
                brackets.append(b)


def column_quantiles(df: DataFrame, values: dict[str, Column], probs: Sequence[float], counts: dict[str, int] | None = None,
                     bounds: dict[str, list[float]] | None = None, bracket_rows: int = BRACKET_ROWS,
                     size: int = SKETCH_SIZE) -> dict[str, list | None]:
    """Exact quantiles at ``probs`` of several columns together; None for a column without a value.

    ``counts`` of present values and ``bounds``, the results of ``sketch_bounds``,
    may come from another aggregate over the same rows.
    """
    if not values:
        return {}
    if bounds is None:
        row = df.agg(*[F.struct(F.count(x).alias("n"), sketch_bounds(x, probs, size).alias("b")).alias(f"c{i}") for i, x in enumerate(values.values())]).first()
        bounds = {name: c["b"] for name, c in zip(values, row, strict=True)}
        counts = {name: c["n"] for name, c in zip(values, row, strict=True)}
    names = [n for n in values if counts[n]]
    out: dict[str, list | None] = {name: None for name in values}
    if not names:
        return out
    brackets = [_Bracket(n, p * (counts[n] - 1), counts[n] - 1, bounds[n][i], bounds[n][i + len(probs)]) for n in names for i, p in enumerate(probs)]
    _counted(df, values, list(brackets), bracket_rows, size)
    cells = F.explode(F.array_compact(F.array(*[
        F.when(b.holds(values[b.column]), F.struct(F.lit(i).alias("i"), values[b.column].alias("v")))
        for i, b in enumerate(brackets)])))
    counted = df.where(reduce(Column.__or__, [b.holds(values[b.column]) for b in brackets])).select(cells.alias("e")).groupBy("e.i", "e.v").agg(F.count(F.lit(1)).alias("c"))
    ranks = [F.element_at(F.array(*[F.lit(b.ranks[k] - b.below) for b in brackets]), F.col("i") + 1) for k in (0, 1)]
    running = counted.withColumn("upto", F.sum("c").over(Window.partitionBy("i").orderBy("v")))
    found = {r.i: r for r in running.groupBy("i").agg(
        *[F.min(F.when(F.col("upto") > rank, F.col("v"))).alias(f"v{k}") for k, rank in enumerate(ranks)]).collect()}
    for i, b in enumerate(brackets):
        part, v0, v1 = b.at - floor(b.at), found[i].v0, found[i].v1
        out[b.column] = [*(out[b.column] or []), v0 if part == 0 or v0 == v1 else v0 + part * (v1 - v0)]
    return out
