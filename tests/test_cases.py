"""Small hand-computed cases for the operators' rules."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from sparkprep.functions.normality import shapiro_test
from sparkprep.operators import  profile
from sparkprep.sources import images


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_normality_small_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)] + [(None, 5.0)] * 3, "a double, b double")
    out = {r.column_name: r for r in profile.normality_test(df, ["a", "b"]).collect()}
    assert out["a"].normal is False and out["a"].stat is None
    assert out["b"].normal is False and out["b"].stat is None


def test_high_cardinality_boundary(spark):
    nine = spark.createDataFrame([(i % 9,) for i in range(10)], "x int")
    ten = spark.createDataFrame([(i,) for i in range(10)], "x int")
    assert rows(profile.high_cardinality_columns(nine), "flagged") == [(False,)]
    assert rows(profile.high_cardinality_columns(ten), "flagged") == [(True,)]


def test_sparse_boundary(spark):
    hundred = spark.createDataFrame([(1 if i == 0 else 0,) for i in range(100)], "x int")
    more = spark.createDataFrame([(1 if i == 0 else 0,) for i in range(101)], "x int")
    assert rows(profile.sparse_columns(hundred), "flagged") == [(False,)]
    assert rows(profile.sparse_columns(more), "flagged") == [(True,)]


def test_channel_major_to_hwc(spark):
    df = spark.createDataFrame([(1, 0, [1, 2, 3, 4, 5, 6])], "image_id long, label int, pixels array<smallint>")
    out = images.image_batch(df, n=1, channels=3, height=1, width=2).first()
    assert list(out.pixels) == [1, 3, 5, 2, 4, 6]


def test_shapiro_known_sample():
    w, p = shapiro_test([1.0, 2.0, 4.0])
    assert math.isclose(w, 0.9642857, rel_tol=1e-6) and math.isclose(p, 0.6368868, rel_tol=1e-5)


def test_cardinality_screen_agrees_with_exact(spark, sf001):
    df = spark.read.parquet(f"{sf001}/respondents.parquet")
    exact = {r.column_name: r for r in profile.high_cardinality_columns(df).collect()}
    screen = {r.column_name: r for r in profile.high_cardinality_columns(df, exact=False).collect()}
    for name, r in exact.items():
        assert abs(screen[name].n_distinct - r.n_distinct) <= 0.1 * r.n_distinct + 1
