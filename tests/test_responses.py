"""New survey responses are cleaned by the constants of past ones."""

import math
import os
import statistics

import pytest

from sparkprep.streaming import readings, responses

SCHEMA = "resp_id long, a double, b double, c double"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_constants_fill_and_scale_new_rows_once(spark, tmp_path):
    # Made-up answers: a is skewed with a gap, b constant, c never answered.
    past = [(i, float(i % 7) ** 3 if i else None, 4.0, None) for i in range(40)]
    history = spark.createDataFrame(past, SCHEMA)
    paths = {k: str(tmp_path / k) for k in ("constants", "feed", "out", "checkpoint")}
    constants = responses.fit_constants(history, ["a", "b", "c"], paths["constants"])
    fitted = {r.column_name: r for r in constants.collect()}
    assert set(fitted) == {"a", "b"}
    known = [a for _, a, _, _ in past if a is not None]
    assert fitted["a"].fill == statistics.median(known) and fitted["a"].method == "minmax"

    write(spark, paths["feed"], [(100, None, 6.0, 1.0), (101, 500.0, math.nan, None), (101, 500.0, math.nan, None)])

    def run():
        stream = readings.table_feed(spark, paths["feed"], history.schema)
        responses.clean_stream(stream, constants, ["a", "b", "c"], ["resp_id"], paths["out"], paths["checkpoint"])
        return sorted(map(tuple, spark.read.parquet(paths["out"]).collect()))

    top = max(known)
    first = [(100, pytest.approx(fitted["a"].fill / top), 2.0, None)] + [(101, pytest.approx(500 / top), 0.0, None)] * 2
    assert run() == first
    assert run() == first  # a restart without news writes nothing
    write(spark, paths["feed"], [(102, 0.0, 4.0, None)])
    assert run() == [*first, (102, 0.0, 0.0, None)]

    # constants once stored stay in force
    again = responses.fit_constants(history.limit(5), ["a", "b", "c"], paths["constants"])
    assert sorted(again.collect()) == sorted(constants.collect())


def test_every_new_response_is_written(spark, sf001):
    from sparkprep.jobs.streams import NEW_SINCE, stream_clean_new_responses_job

    got = stream_clean_new_responses_job(spark, sf001)
    survey = spark.read.parquet(os.path.join(sf001, "respondents.parquet"))
    new = survey.where(f"surveyed_at >= timestamp'{NEW_SINCE}'")
    assert sorted(r.resp_id for r in got.collect()) == sorted(r.resp_id for r in new.collect())
    # only values without a logarithm or power are null
    undefined = {r.resp_id for r in new.where("age <= 0 or income <= 0").collect()}
    assert {r.resp_id for r in got.where("age is null or income is null").collect()} <= undefined
