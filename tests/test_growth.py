"""Steps whose memory or shuffled data must not outgrow their input."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sparkprep.streaming.readings import latest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def waves():
    """Made-up readings: one to three an hour for ten days, with gaps and two spikes."""
    rng = np.random.default_rng(5)
    hours = np.repeat(np.arange(240), rng.integers(1, 4, 240))
    hours = hours[~np.isin(hours, [30, 31, 100])]
    x = 10 + 3 * np.sin(hours * 2 * np.pi / 24) + rng.normal(0, 0.1, len(hours))
    x[[50, 200]] += 9
    return pd.DataFrame({"k": 1, "t": pd.to_datetime(hours * 3600 + 60, unit="s", utc=True), "h": hours, "x": x})


def test_latest_versions_are_found_without_sorting_the_log(spark, tmp_path):
    for batch, attempt, rows in ((0, "a", [(1, 5, 2.0), (2, 1, 1.0)]), (1, "b", [(1, 6, None)]), (1, "c", [(1, 6, None)])):
        spark.createDataFrame(rows, "k long, n long, m double").write.parquet(f"{tmp_path}/log/batch_id={batch}/attempt={attempt}")
    newest = latest(spark, f"{tmp_path}/log", ["k"])
    assert "Window" not in plan_of(newest) and "Sort" not in plan_of(newest)
    assert sorted(map(tuple, newest.collect())) == [(1, 6, None), (2, 1, 1.0)]
