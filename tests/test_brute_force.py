"""Jobs without a SQL statement, checked against direct pandas/numpy versions."""

import math
import os

import numpy as np
import pandas as pd

from sparkprep.functions.normality import is_normal
from sparkprep.jobs import merging, tables
from sparkprep.operators.profile import histogram_edges


def _present(s: pd.Series) -> np.ndarray:
    x = s.to_numpy(dtype=float)
    return x[~np.isnan(x)]


def test_histogram_matches_numpy(spark, sf001):
    got = tables.value_histogram_job(spark, sf001).toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "readings.parquet"))
    for c in tables.SENSOR_MEASURES:
        x = _present(pdf[c])
        q1, q3 = np.percentile(x, [25, 75])
        k, lo, hi = histogram_edges(len(x), x.min(), x.max(), q1, q3)
        counts, _ = np.histogram(x, bins=k, range=(lo, hi))
        mine = got[got.column_name == c].sort_values("bin")
        assert list(mine["count"]) == list(counts), c


def test_density_matches_numpy(spark, sf001):
    got = tables.density_curve_job(spark, sf001).toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "readings.parquet"))
    for c in tables.SENSOR_MEASURES:
        x = _present(pdf[c])
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 200)
        dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        mine = got[got.column_name == c].sort_values("point")
        assert np.allclose(mine.density.to_numpy(), dens, rtol=1e-9), c
        assert np.allclose(mine.x.to_numpy(), grid, rtol=1e-12)


def test_merge_report_matches_pandas(spark, sf001):
    rep = merging.merge_report_job(spark, sf001).toPandas()
    r = pd.read_parquet(os.path.join(sf001, "respondents.parquet"))
    a = pd.read_parquet(os.path.join(sf001, "accounts.parquet")).drop(columns=["region_code"])
    p = pd.read_parquet(os.path.join(sf001, "region_profiles.parquet"))
    one = r.merge(a, on="resp_id", how="left", indicator=True)
    two = one.drop(columns="_merge").merge(p, on="region_code", how="left", indicator=True)
    for step, before, after, added in [(1, r, one, ["account_id", "opened_at", "balance", "product", "status"]),
                                       (2, one, two, ["region_name", "province", "population", "area_km2",
                                                      "median_rent", "urban"])]:
        rows = rep[rep.step == step].set_index("column_name")
        assert list(rows.index) == added
        assert (rows.rows_before == len(before)).all() and (rows.rows_after == len(after)).all()
        assert (rows.n_unmatched == (after._merge == "left_only").sum()).all()
        for c in added:
            assert rows.loc[c, "n_null"] == after[c].isna().sum(), c


def test_scaler_choice_follows_rules(spark, sf001):
    got = dict(map(tuple, tables.scale_auto_job(spark, sf001).collect()))
    pdf = pd.read_parquet(os.path.join(sf001, "respondents.parquet"))
    for c in tables.SURVEY_MEASURES:
        x = _present(pdf[c])
        n, mean = len(x), x.mean()
        d = np.abs(x - mean).mean() or 1e-6
        m2 = ((x - mean) ** 2).mean()
        g1 = ((x - mean) ** 3).mean() / m2 ** 1.5 if m2 else None
        g2 = ((x - mean) ** 4).mean() / m2 ** 2 - 3 if m2 else None
        normal = is_normal(n, g1, g2, list(x) if n < 20 else None)
        if (np.abs(x - np.median(x)) / d > 6).sum() > 0.01 * len(pdf):
            want = "robust"
        elif normal:
            want = "zscore"
        elif x.min() > 1 and g1 * math.sqrt(n * (n - 1)) / (n - 2) > 1:
            lx = np.log1p(x)
            lm = lx.mean()
            l2 = ((lx - lm) ** 2).mean()
            want = "log1p" if is_normal(n, ((lx - lm) ** 3).mean() / l2 ** 1.5,
                                        ((lx - lm) ** 4).mean() / l2 ** 2 - 3) else "boxcox"
        elif x.max() > 1e4 or np.abs(x).max() / (abs(x.min()) if abs(x.min()) > 1e-4 else 1) > 1e4:
            want = "decimal"
        else:
            want = "minmax"
        assert got[c] == want, c


def test_treat_clip_matches_pandas(spark, sf001):
    from sparkprep.functions.normality import k2_statistic
    got = sorted((r.resp_id, -1.0 if r.income is None else r.income)
                 for r in tables.treat_clip_job(spark, sf001).collect())
    pdf = pd.read_parquet(os.path.join(sf001, "respondents.parquet"))
    x = _present(pdf.income)
    m = x.mean()
    m2 = ((x - m) ** 2).mean()
    k2 = k2_statistic(len(x), ((x - m) ** 3).mean() / m2 ** 1.5, ((x - m) ** 4).mean() / m2 ** 2 - 3)
    if k2 is not None and k2 < 5.991464547:
        lo, hi = m - 3 * x.std(ddof=1), m + 3 * x.std(ddof=1)
    else:
        q1, q3 = np.percentile(x, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    want = sorted((rid, -1.0 if pd.isna(v) else min(max(v, lo), hi)) for rid, v in zip(pdf.resp_id, pdf.income))
    assert len(got) == len(want)
    for (a, x1), (b, x2) in zip(got, want):
        assert a == b and math.isclose(x1, x2, rel_tol=1e-12)


def test_scale_final_is_unit_range(spark, sf001):
    out = tables.scale_final_job(spark, sf001).toPandas()
    for c in tables.SURVEY_MEASURES:
        v = out[c].dropna()
        if len(v):
            assert math.isclose(v.min(), 0.0, abs_tol=1e-12)
            assert math.isclose(v.max(), 1.0, abs_tol=1e-12) or v.max() == 0.0
    src = pd.read_parquet(os.path.join(sf001, "respondents.parquet"))
    assert len(out) == len(src)
    assert (out.income.isna().to_numpy() == src.income.isna().to_numpy()).all()
