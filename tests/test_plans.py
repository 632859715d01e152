"""Plan checks: no window over a whole table without a partition, and no
row-at-a-time Python UDF, in the jobs that use windows or Python."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F


def plan_nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())


def unpartitioned_windows(df) -> int:
    return sum(1 for n in plan_nodes(df) if n["class"].endswith(".Window") and not n.get("partitionSpec"))


def row_udfs(df) -> int:
    return sum(1 for n in plan_nodes(df) if "BatchEvalPython" in n["class"])


def test_checks_detect_what_they_look_for(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df) == 1
