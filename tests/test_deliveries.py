"""Comparison of deliveries against pandas."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkprep.jobs.checking import NEW_FROM, compare_deliveries_job
from sparkprep.operators.deliveries import compare_deliveries
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_equals_pandas(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pdf = spark.read.parquet(f"{data_dir}/respondents.parquet").toPandas()
    is_new = (pdf["surveyed_at"] >= pd.Timestamp(NEW_FROM)).to_numpy()
    found = {r.column_name: r for r in compare_deliveries_job(spark, data_dir).collect()}
    assert set(found) == set(pdf.columns) - {"resp_id", "surveyed_at", "comment"}
    for name, r in found.items():
        old, new = pdf[name][~is_new], pdf[name][is_new]
        assert np.allclose([r.missing_old, r.missing_new], [old.isna().mean(), new.isna().mean()])
        old, new = old.dropna(), new.dropna()
        if r.scaler_old is None:
            shares = pd.concat([old.value_counts(normalize=True), new.value_counts(normalize=True)], axis=1).fillna(0).to_numpy()
            expected = np.abs(shares[:, 0] - shares[:, 1]).sum() / 2, (~new.isin(set(old))).mean()
        else:
            old, new = np.sort(old.astype(float)), np.sort(new.astype(float))
            at = np.union1d(old, new)
            gap = np.searchsorted(old, at, "right") / len(old) - np.searchsorted(new, at, "right") / len(new)
            expected = np.abs(gap).max(), ((new < old[0]) | (new > old[-1])).mean()
        assert np.allclose([r.distance, r.unseen_share], expected), name


def test_without_new_rows_nothing_is_compared(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None)], "x double, s string")
    for r in compare_deliveries(df, F.lit(False), ["x", "s"]).collect():
        assert (r.missing_new, r.distance, r.unseen_share, r.scaler_new) == (None,) * 4 and r.missing_old is not None
