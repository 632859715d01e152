"""Model-backed operators checked against brute-force computations."""

import math
import os
import re

import numpy as np
import pandas as pd
from sparkprep.jobs import tables


def _segment(run, dic, max_len):
    m = len(run)
    best, length = [0.0] * (m + 1), [0] * (m + 1)
    for i in range(m - 1, -1, -1):
        cands = []
        for ln in range(1, min(max_len, m - i) + 1):
            w = run[i:i + ln]
            if w in dic:
                cands.append((math.log(dic[w]) + best[i + ln], ln))
            elif ln == 1:
                cands.append((best[i + 1], 1))
        best[i], length[i] = max(cands)
    out, i = [], 0
    while i < m:
        out.append(run[i:i + length[i]])
        i += length[i]
    return out


def test_approx_results_within_bounds(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    q = {r.column_name: r for r in tables.approx_column_quantiles_job(spark, sf001).collect()}
    pdf = df.toPandas()
    for c in tables.SENSOR_MEASURES:
        x = np.sort(pdf[c].dropna().to_numpy())
        n = len(x)
        for p, name in [(0.01, "p01"), (0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.99, "p99")]:
            ranks = np.flatnonzero(x == getattr(q[c], name)) + 1
            assert np.min(np.abs(ranks - math.ceil(p * n))) <= 0.001 * n
    est = {r.column_name: r.n_distinct_est for r in tables.approx_distinct_counts_job(spark, sf001).collect()}
    for c in df.columns:
        exact = pdf[c].nunique(dropna=True)
        assert abs(est[c] - exact) <= 0.15 * exact + 1, c


def test_bracket_quantiles_are_exact(spark, sf001):
    from pyspark.sql import functions as F
    from sparkprep.functions.quantiles import column_quantiles, exact_quantiles
    df = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    x = F.when(F.isnan("power_kw"), None).otherwise(F.col("power_kw"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    ref = df.groupBy("sensor_id").agg(F.percentile(x, probs).alias("q")).collect()
    got = {r.sensor_id: r.q for r in exact_quantiles(df, x, probs, ["sensor_id"], accuracy=20).collect()}
    for r in ref:
        assert np.allclose(got[r.sensor_id], r.q)
    columns = {"power": x, "few values": F.round(x / 5), "one value": F.lit(3.0), "none": F.lit(None).cast("double")}
    counts = df.agg(*[F.count(c) for c in columns.values()]).first()
    for options in ({}, {"size": 64, "bracket_rows": 10}, {"bounds": dict.fromkeys(columns, [9.0] * 14)}):
        found = column_quantiles(df, columns, probs, dict(zip(columns, counts, strict=True)), **options)
        for name, c in columns.items():
            expected = df.agg(F.percentile(c, probs)).first()[0]
            assert found[name] is expected is None or np.allclose(found[name], expected)


def test_quantiles_of_few_values(spark):
    from pyspark.sql import functions as F
    from sparkprep.functions.quantiles import column_quantiles, exact_quantiles
    probs = [0.0, 0.25, 0.305, 0.5, 0.75, 1.0]
    rows = [(n, float(v * v % 17)) for n in range(1, 40) for v in range(n)] + [(None, 1.0), (None, 2.0), (50, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    expected = {r.g: r.q for r in df.where("v is not null").groupBy("g").agg(F.percentile("v", probs).alias("q")).collect()}
    found = {r.g: r.q for r in exact_quantiles(df, F.col("v"), probs, ["g"]).collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[g], expected[g]) for g in found)
    for n in (1, 2, 3, 10, 11):
        own = df.where(F.col("g") == n)
        assert np.allclose(column_quantiles(own, {"v": F.col("v")}, probs, {"v": n})["v"], expected[n])


def test_components_take_a_few_rows_at_a_time():
    """An Arrow batch of many images never becomes one matrix of doubles."""
    import pyarrow as pa

    from sparkprep.operators import reduce

    batch = pa.RecordBatch.from_pydict({"p": [[i, 2 * i] for i in range(1000)]})
    parts = [x for _, x in reduce._slices(iter([batch]), "p")]
    assert max(map(len, parts)) <= reduce.SLICE < 1000
    assert np.array_equal(np.concatenate(parts), [[i, 2.0 * i] for i in range(1000)])
