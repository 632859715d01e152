"""Normality tests used to choose fill, scaling and outlier methods.

From 20 values the D'Agostino-Pearson omnibus K2 test is used (D'Agostino,
Belanger and D'Agostino 1990), computed from the population skewness and
excess kurtosis that Spark's ``skewness`` and ``kurtosis`` aggregates return.
From 3 to 19 values the Shapiro-Wilk W test is used with Royston's (1995)
coefficients and p-value approximation (algorithm AS R94).  Fewer than three
values, a constant sample or any undefined step means "not normal".
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# 5% critical value of the chi-square distribution with 2 degrees of freedom.
K2_CRITICAL = 5.991464547
ALPHA = 0.05
SMALL_SAMPLE = 20


def k2_statistic(n: float, g1: float | None, g2: float | None) -> float | None:
    """Omnibus K2 from the sample size and population skewness/excess kurtosis."""
    if n is None or g1 is None or g2 is None or n < 8:
        return None
    if any(map(math.isnan, (g1, g2))):
        return None
    n = float(n)
    try:
        y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
        b = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
        w2 = math.sqrt(2.0 * (b - 1)) - 1
        z1 = math.asinh(y / math.sqrt(2.0 / (w2 - 1))) / math.sqrt(math.log(w2) / 2.0)
        x = (g2 + 3.0 - 3.0 * (n - 1) / (n + 1)) / math.sqrt(
            24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
        s = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
             * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
        a = 6.0 + (8.0 / s) * (2.0 / s + math.sqrt(1 + 4.0 / (s * s)))
        denom = 1 + x * math.sqrt(2.0 / (a - 4))
        if denom == 0:
            return None
        ratio = (1 - 2.0 / a) / denom
        cube = math.copysign(abs(ratio) ** (1.0 / 3.0), ratio)
        z2 = (1 - 2.0 / (9 * a) - cube) / math.sqrt(2.0 / (9 * a))
        k2 = z1 * z1 + z2 * z2
    except (ValueError, ZeroDivisionError, OverflowError):
        return None
    return None if math.isnan(k2) else k2


def k2_statistic_expr(n: Column, g1: Column, g2: Column) -> Column:
    """The same statistic as a Spark expression (null where undefined).

    Sizes below 8 are replaced by null before any division, so the
    expression never divides by zero under ANSI arithmetic.
    """
    n = F.when(n.cast("double") >= 8, n.cast("double"))
    y = g1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    b = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
         / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (b - 1)) - 1
    z1 = F.asinh(y / F.sqrt(2.0 / (w2 - 1))) / F.sqrt(F.log(w2) / 2.0)
    x = (g2 + 3.0 - 3.0 * (n - 1) / (n + 1)) / F.sqrt(
        24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))
    s = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
         * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + (8.0 / s) * (2.0 / s + F.sqrt(1 + 4.0 / (s * s)))
    denom = 1 + x * F.sqrt(2.0 / (a - 4))
    z2 = (1 - 2.0 / (9 * a) - F.cbrt(F.try_divide(F.lit(1) - 2.0 / a, denom))) / F.sqrt(2.0 / (9 * a))
    k2 = z1 * z1 + z2 * z2
    return F.when((denom != 0) & ~F.isnan(k2), k2)


# Royston (1995) polynomial coefficients for the Shapiro-Wilk test, AS R94.
SW_G = (-2.273, 0.459)
SW_C1 = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs: tuple[float, ...], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_coefficients(n: int) -> list[float]:
    """Positive half of the Shapiro-Wilk weights a_1..a_{n//2} (largest first).

    The full antisymmetric weight of the i-th smallest value is ``-a_i`` for
    i <= n//2 and ``+a_{n+1-i}`` for the upper half; the median gets 0.
    """
    if n < 3:
        raise ValueError("Shapiro-Wilk needs at least 3 values")
    if n == 3:
        return [math.sqrt(0.5)]
    half = n // 2
    inv = NormalDist().inv_cdf
    m = [inv((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)]
    summ2 = 2.0 * sum(v * v for v in m)
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(SW_C1, rsn) - m[0] / ssumm2
    a = [0.0] * half
    if n > 5:
        a2 = -m[1] / ssumm2 + _poly(SW_C2, rsn)
        fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2)
                        / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
        a[0], a[1] = a1, a2
        start = 2
    else:
        fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
        a[0] = a1
        start = 1
    for i in range(start, half):
        a[i] = -m[i] / fac
    return a


def shapiro_weights(n: int) -> list[float]:
    """Antisymmetric weights for the sorted sample x_(1) <= ... <= x_(n)."""
    half = shapiro_coefficients(n)
    w = [0.0] * n
    for i, a in enumerate(half):
        w[i] = -a
        w[n - 1 - i] = a
    return w


def shapiro_pvalue(w: float, n: int) -> float | None:
    """Royston's p-value for the statistic W of a sample of size n (3..5000)."""
    if w is None or math.isnan(w) or n < 3:
        return None
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(min(w, 1.0))) - math.pi / 3.0)
        return max(p, 0.0)
    w1 = 1.0 - w
    if w1 <= 0:
        return 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        m = _poly(SW_C3, n)
        s = math.exp(_poly(SW_C4, n))
    else:
        xx = math.log(n)
        m = _poly(SW_C5, xx)
        s = math.exp(_poly(SW_C6, xx))
    return 0.5 * math.erfc((y - m) / s / math.sqrt(2.0))


def shapiro_test(values: list[float]) -> tuple[float, float] | None:
    """W and p-value of a small sample; None when it is constant or too small."""
    xs = sorted(values)
    n = len(xs)
    if n < 3:
        return None
    mean = sum(xs) / n
    ss = sum((v - mean) ** 2 for v in xs)
    if ss <= 0:
        return None
    num = sum(a * v for a, v in zip(shapiro_weights(n), xs))
    w = min(num * num / ss, 1.0)
    return w, shapiro_pvalue(w, n)


def is_normal(n: int, g1: float | None, g2: float | None,
              small_sample: list[float] | None = None) -> bool:
    """The library's normality decision for one column."""
    if n is None or n < 3:
        return False
    if n < SMALL_SAMPLE:
        result = shapiro_test(small_sample or [])
        return bool(result and result[1] is not None and result[1] > ALPHA)
    k2 = k2_statistic(n, g1, g2)
    return k2 is not None and k2 < K2_CRITICAL
