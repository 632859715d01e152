"""Streams survive a restart; readers handle odd files; the catalogue rules."""

import os
import shutil

from pyspark.sql import functions as F
from sparkprep.sources import  text_files
from sparkprep.streaming import readings as R


def _split_feed(spark, sf001, parts=4):
    """The feed cut into ``parts`` deliveries (every row lands in one)."""
    df = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    return df.schema, df.randomSplit([1.0] * parts, seed=11)


def test_streams_restart_with_same_final_result(spark, sf001, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    schema, chunks = _split_feed(spark, sf001)
    out = {k: (str(tmp_path / k / "out"), str(tmp_path / k / "ckpt")) for k in ("d", "h", "m")}

    def run():
        stream = R.feed(spark, str(src), schema)
        R.dedupe(stream, *out["d"])
        R.hourly_stats(R.feed(spark, str(src), schema), *out["h"])
        R.missing_counts(R.feed(spark, str(src), schema), *out["m"])

    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        part = next(p for p in os.listdir(tmp_path / f"stage{i}") if p.endswith(".parquet"))
        shutil.copy(tmp_path / f"stage{i}" / part, src / f"part{i}.parquet")
        if i in (1, 3):
            run()
    batch = spark.read.parquet(os.path.join(sf001, "readings.parquet"))
    got = R.read_dedupe(spark, out["d"][0])
    assert got.count() == batch.dropDuplicates().count()
    assert got.exceptAll(batch.dropDuplicates()).count() == 0
    hourly = R.latest(spark, out["h"][0], ["sensor_id", "hour"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("read_at") / 3600) * 3600)
    expected = batch.dropDuplicates().groupBy("sensor_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"))
    assert sorted(map(tuple, hourly.select("sensor_id", "hour", "n_rows").collect())) == \
        sorted(map(tuple, expected.collect()))
    rates = {r.column_name: r.n_missing for r in R.missing_rates(spark, out["m"][0]).collect()}
    assert rates["temp_c"] == batch.where(F.col("temp_c").isNull() | F.isnan("temp_c")).count()


def test_text_folder_keeps_empty_files(spark, tmp_path):
    # Made-up files: an empty document, one with line breaks, one to skip.
    (tmp_path / "1.txt").write_text("", encoding="utf-8")
    (tmp_path / "2.txt").write_text("a\nb\n", encoding="utf-8")
    (tmp_path / "3.md").write_text("skip", encoding="utf-8")
    got = dict(map(tuple, text_files.read_corpus(spark, str(tmp_path)).collect()))
    assert got == {1: "", 2: "a\nb\n"}


def test_json_export_round_trip(spark, sf001):
    from sparkprep.jobs.files import write_json_export_job
    got = write_json_export_job(spark, sf001)
    src = spark.read.parquet(os.path.join(sf001, "accounts.parquet"))
    assert got.dtypes == src.dtypes
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
