"""What jobs write beside the table they return, and tables stored as folders of part files."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sparkprep.jobs import files, merging, streams, tables


@pytest.fixture
def written(spark, tmp_path):
    """A fresh output folder; the test finds what a job wrote under it by name."""
    old = spark.conf.get("spark.sparkprep.output.dir")
    spark.conf.set("spark.sparkprep.output.dir", str(tmp_path))
    yield lambda name: spark.read.parquet(*glob.glob(os.path.join(str(tmp_path), name)))
    spark.conf.set("spark.sparkprep.output.dir", old)


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The smallest tables again, each as a folder of part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("readings", "accounts"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", ["stream_dedupe_readings_job", "stream_hourly_sensor_stats_job", "stream_missing_rates_job"])
def test_streams_read_files_and_folders(spark, sf0001, folders, job):
    def key_rows(df):
        return sorted((tuple(str(round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.collect()))

    found = key_rows(getattr(streams, job)(spark, folders))
    assert found and found == key_rows(getattr(streams, job)(spark, sf0001))


def test_table_folder_lists_files_and_folders(spark, sf0001, folders):
    whole = {r.table_name: (r.n_rows, r.n_cols) for r in files.load_table_folder_job(spark, sf0001).collect()}
    assert {r.table_name: (r.n_rows, r.n_cols) for r in files.load_table_folder_job(spark, folders).collect()} == {
        n: whole[n] for n in ("readings", "accounts")}


def test_merge_report_stands_beside_the_table(spark, sf0001, written):
    merged = merging.merge_tables_job(spark, sf0001)
    report = written("merge_tables-*/report").collect()
    assert {r.step for r in report} == {1, 2}
    assert max(report, key=lambda r: r.step).rows_after == merged.count()


def test_flags_are_written(spark, sf0001, written):
    log = {r.column_name: r.n_flagged for r in tables.outliers_auto_job(spark, sf0001).collect()}
    flagged = written("outliers_auto-*")
    counts = flagged.agg(*[F.count_if(f"{c}_outlier").alias(c) for c in log]).first().asDict()
    assert counts == log


def test_dropped_columns_have_reasons(spark, sf0001, written):
    dropped = {r.column_name for r in tables.drop_missing_columns_job(spark, sf0001).collect() if r.action == "drop"}
    log = written("dropped_columns_log-*").collect()
    assert {r.column_name for r in log} == dropped and all("% missing" in r.reason for r in log)


def test_written_fills_agree_with_their_log(spark, sf0001, written):
    log = {r.column_name: r for r in tables.impute_auto_job(spark, sf0001).collect()}
    before = spark.read.parquet(os.path.join(sf0001, "respondents.parquet"))
    filled = written("impute_auto-*")
    for name, choice in log.items():
        if choice.fill_number is not None and before.where(F.col(name).isNull()).count():
            assert filled.where(F.col(name) == choice.fill_number).count() > 0, name
