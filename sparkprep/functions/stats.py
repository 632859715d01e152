"""Whole-column statistics computed in one aggregate per pass.

``profile`` returns, for many columns at once, the moments, extremes and
quartiles that the adaptive operators decide from.  It runs a single Spark
aggregate; only one row of numbers reaches the driver.  Quartiles are exact
by default (linear interpolation between order statistics at position
p*(n-1), like pandas); ``exact=False`` switches to the mergeable
``percentile_approx`` sketch for very large columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import as_double, totals
from sparkprep.functions.quantiles import column_quantiles, sketch_bounds

QUARTILES = (0.25, 0.5, 0.75)
SMALL_SAMPLE_LIMIT = 20
APPROX_ACCURACY = 100_000


@dataclass
class ColumnProfile:
    name: str
    n: int
    rows: int
    mean: float | None = None
    std_pop: float | None = None
    std_samp: float | None = None
    min: float | None = None
    max: float | None = None
    g1: float | None = None
    g2: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    sample: list[float] = field(default_factory=list)

    @property
    def iqr(self) -> float | None:
        if self.q1 is None or self.q3 is None:
            return None
        return self.q3 - self.q1

    @property
    def adjusted_skew(self) -> float | None:
        if self.g1 is None or self.n < 3:
            return None
        n = float(self.n)
        return self.g1 * (n * (n - 1)) ** 0.5 / (n - 2)

    def fences(self, k: float = 1.5) -> tuple[float, float] | None:
        if self.iqr is None:
            return None
        return self.q1 - k * self.iqr, self.q3 + k * self.iqr


def profile(df: DataFrame, columns: Sequence[str], *, quantiles: bool = True,
            exact: bool = True, small_sample: bool = True) -> dict[str, ColumnProfile]:
    """Moments, extremes, quartiles and (for n < 20) the values of each column.

    Exact quartiles come from :func:`sparkprep.functions.quantiles.column_quantiles`.

    Values are the non-null, non-NaN ones; ``rows`` counts every row.
    """
    if not columns:
        return {}
    df = df.select(*[as_double(df, name).alias(f"x{i}") for i, name in enumerate(columns)])
    values = {name: F.col(f"x{i}") for i, name in enumerate(columns)}
    moments = totals(df, [(F.count(F.lit(1)), F.count(x), F.avg(x), F.stddev_pop(x), F.min(x), F.max(x), F.skewness(x), F.kurtosis(x))
                          for x in values.values()], 5)
    qs: dict[str, list | None] = {}
    if quantiles and exact:
        qs = column_quantiles(df, values, QUARTILES, {name: m[1] for name, m in zip(columns, moments, strict=True)})
    elif quantiles:
        qs = dict(zip(columns, df.agg(*[F.percentile_approx(x, list(QUARTILES), APPROX_ACCURACY) for x in values.values()]).first(), strict=True))
    out = {}
    for name, (rows, n, mean, deviation, low, high, g1, g2) in zip(columns, moments, strict=True):
        q = qs.get(name)
        out[name] = ColumnProfile(
            name=name, n=n, rows=rows, mean=mean, std_pop=deviation,
            std_samp=deviation * (n / (n - 1)) ** 0.5 if n > 1 else None,
            min=low, max=high, g1=g1, g2=g2, q1=q[0] if q else None, median=q[1] if q else None, q3=q[2] if q else None)
    if small_sample:
        # The Shapiro-Wilk branch needs the values themselves, but only for
        # columns with fewer than 20 of them, so this collect is bounded.
        small = [n for n in columns if 0 < out[n].n < SMALL_SAMPLE_LIMIT]
        if small:
            got = df.agg(*[F.collect_list(values[n]).alias(f"s{i}")
                           for i, n in enumerate(small)]).first()
            for i, n in enumerate(small):
                out[n].sample = list(got[f"s{i}"])
    return out


def is_normal(p: ColumnProfile) -> bool:
    from sparkprep.functions.normality import is_normal as _is_normal
    return _is_normal(p.n, p.g1, p.g2, p.sample if p.n < SMALL_SAMPLE_LIMIT else None)


def mean_abs_deviation(df: DataFrame, stats: dict[str, ColumnProfile]) -> dict[str, tuple]:
    """Mean absolute deviation and the count of extreme values per column.

    An extreme value lies more than 6 deviations d from the median, where d is
    the mean absolute deviation, or 1e-6 when that is 0 or undefined.  The
    deviation needs the mean and the count needs d, so two passes are made;
    each covers all columns at once.
    """
    names = [n for n in stats if stats[n].n]
    if not names:
        return {n: (None, 0) for n in stats}
    first = totals(df, [(F.avg(F.abs(as_double(df, n) - F.lit(stats[n].mean))),) for n in names], 45)
    mads = {n: mad for n, (mad,) in zip(names, first, strict=True)}
    second = totals(df, [(F.count_if(F.abs(as_double(df, n) - F.lit(stats[n].median)) / F.lit(mads[n] or 1e-6) > 6),)
                         for n in names], 90)
    out = {n: (None, 0) for n in stats}
    for n, (extreme,) in zip(names, second, strict=True):
        out[n] = (mads[n], extreme)
    return out
