"""Streaming jobs over the readings feed and the survey (their tables as stream
sources), each run to completion and then read back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkprep.session import fresh_dir, read_table
from sparkprep.streaming import readings as R
from sparkprep.streaming import responses as N

RESPONSE_MEASURES = ["age", "income", "spend_month", "satisfaction", "distance_km", "credit_score", "debt_ratio"]
#: Responses from this moment on are new; earlier ones are history.
NEW_SINCE = "2026-03-01 00:00:00+00:00"


def _source(spark, data_dir):
    schema = read_table(spark, data_dir, "readings").schema
    return R.table_feed(spark, os.path.join(data_dir, "readings.parquet"), schema)


def _paths(spark, label):
    root = fresh_dir(spark, label)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def stream_dedupe_readings_job(spark, data_dir):
    """Distinct readings written once each by a streaming deduplication."""
    out, ckpt = _paths(spark, "stream_dedupe")
    R.dedupe(_source(spark, data_dir), out, ckpt)
    return R.read_dedupe(spark, out)


def stream_hourly_sensor_stats_job(spark, data_dir):
    """Per-sensor hourly counts and temperature statistics kept up to date by a stream."""
    out, ckpt = _paths(spark, "stream_hourly")
    R.hourly_stats(_source(spark, data_dir), out, ckpt)
    return R.latest(spark, out, ["sensor_id", "hour"]).select(
        "sensor_id", "hour", "n_rows", "n_temp", "mean_temp", "min_temp", "max_temp")


def stream_missing_rates_job(spark, data_dir):
    """Missing share per readings column, maintained while the feed streams in."""
    out, ckpt = _paths(spark, "stream_missing")
    R.missing_counts(_source(spark, data_dir), out, ckpt)
    return R.missing_rates(spark, out)


def stream_clean_new_responses_job(spark, data_dir):
    """New survey responses filled and scaled by constants of the earlier ones, as they stream in."""
    survey = read_table(spark, data_dir, "respondents")
    past = F.coalesce(F.col("surveyed_at") < F.lit(NEW_SINCE).cast("timestamp"), F.lit(False))
    out, ckpt = _paths(spark, "stream_responses")
    constants = N.fit_constants(survey.where(past), RESPONSE_MEASURES, os.path.join(os.path.dirname(out), "constants"))
    stream = R.table_feed(spark, os.path.join(data_dir, "respondents.parquet"), survey.schema).where(~past)
    N.clean_stream(stream, constants, RESPONSE_MEASURES, ["resp_id", "surveyed_at"], out, ckpt)
    keys = survey.select("resp_id", "surveyed_at").schema.fields
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in keys] + [f"{n} double" for n in RESPONSE_MEASURES])
    return spark.read.schema(schema).parquet(out)
