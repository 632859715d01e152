"""Jobs that join, stack and deduplicate the survey, account and sensor tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from sparkprep.operators import merge as M
from sparkprep.session import fresh_dir, read_table


def enrich_job(spark, data_dir):
    """Region name and population added to every survey response."""
    base = read_table(spark, data_dir, "respondents")
    other = read_table(spark, data_dir, "region_profiles")
    return M.enrich(base, other, ["region_code"], ["region_name", "population"]) \
        .select("resp_id", "region_code", "region_name", "population")


def _merge_steps(spark: SparkSession, data_dir: str):
    base = read_table(spark, data_dir, "respondents")
    steps = [M.MergeStep("accounts", read_table(spark, data_dir, "accounts"), ["resp_id"]),
             M.MergeStep("region_profiles", read_table(spark, data_dir, "region_profiles"), ["region_code"])]
    return M.merge_tables(base, steps)


def _run_merge(spark: SparkSession, data_dir: str) -> str:
    """Write the merged table and, beside it, the report of its steps; the folder of both."""
    merged, plan = _merge_steps(spark, data_dir)
    path = fresh_dir(spark, "merge_tables")
    merged.write.mode("error").parquet(os.path.join(path, "table"))
    report = spark.createDataFrame(M.merge_report_rows(plan), M.MERGE_REPORT_SCHEMA)
    report.coalesce(1).write.mode("error").parquet(os.path.join(path, "report"))  # keeps the order of steps
    return path


def merge_tables_job(spark, data_dir):
    """Accounts, then region profiles, left-joined onto the survey; the merged
    table is written, with the report of its steps beside it, and read back."""
    return spark.read.parquet(os.path.join(_run_merge(spark, data_dir), "table"))


def merge_report_job(spark, data_dir):
    """Rows before and after, unmatched rows and nulls per added column for
    each step of the survey merge, observed while the merge is written."""
    return spark.read.parquet(os.path.join(_run_merge(spark, data_dir), "report"))


def concat_tables_job(spark, data_dir):
    """Survey rows followed by account rows, matched by column name."""
    return M.concat_tables([("respondents", read_table(spark, data_dir, "respondents")),
                            ("accounts", read_table(spark, data_dir, "accounts"))])


def aggregate_merge_job(spark, data_dir):
    """Accounts and total balance per respondent, joined onto the survey."""
    base = read_table(spark, data_dir, "respondents")
    accounts = read_table(spark, data_dir, "accounts")
    return M.aggregate_merge(base, accounts, "resp_id", "account_id", "balance") \
        .select("resp_id", "region_code", "n_accounts", "total_balance")


def drop_duplicates_job(spark, data_dir):
    """One copy of every distinct sensor reading."""
    return M.drop_duplicates(read_table(spark, data_dir, "readings"))
