"""Jobs that check a data drop before it is merged, and the table for models made of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkprep.operators import checks as C
from sparkprep.operators.deliveries import compare_deliveries, reconcile
from sparkprep.plans.features import ANSWERS, FEATURES, model_table
from sparkprep.plans.forecast import forecast_table
from sparkprep.session import fresh_dir, read_table

KEYS = {"readings": ["sensor_id", "read_at"], "respondents": ["resp_id"], "accounts": ["account_id"],
        "region_profiles": ["region_code"], "corpus": ["doc_id"], "doc_labels": ["doc_id"],
        "file_listing": ["file_id"], "sheet_cells": ["file_id", "row_no", "col_name"]}
REFERENCES = [("respondents", "region_code", "region_profiles"), ("accounts", "region_code", "region_profiles"),
              ("accounts", "resp_id", "respondents"), ("doc_labels", "doc_id", "corpus"),
              ("sheet_cells", "file_id", "file_listing")]
SPELLED = [("readings", "site"), ("readings", "status"), ("respondents", "gender"), ("respondents", "education"),
           ("respondents", "region_code"), ("accounts", "product")]
MERGEABLE = ["readings", "respondents", "region_profiles", "accounts", "corpus", "doc_labels", "word_dict",
             "word_lists", "file_listing", "sheet_cells", "image_records"]


def assess_data_quality_job(spark, data_dir):
    """Repeated rows, conflicting keys, references that lead nowhere and variant spellings of the drop."""
    return C.assess({t: read_table(spark, data_dir, t) for t in KEYS}, KEYS, REFERENCES, SPELLED)


def compare_merge_keys_job(spark, data_dir):
    """What a merge of any two tables on any column they share would match and return."""
    return C.compare_merge_keys({t: read_table(spark, data_dir, t) for t in MERGEABLE})


def build_model_table_job(spark, data_dir):
    """One complete numeric row per respondent from answers, comments, accounts and region."""
    return model_table(*(read_table(spark, data_dir, t) for t in ("respondents", "accounts", "region_profiles")))


#: Answers from this day on are the new delivery.
NEW_FROM = "2026-03-01 00:00:00"
CATEGORIES = ["gender", "education", "occupation"]
SENSOR_MEASURES = ["temp_c", "humidity_pct", "power_kw", "pressure_hpa", "battery_pct"]


def compare_deliveries_job(spark, data_dir):
    """Whether choices fitted on the answers before March still suit the ones since."""
    df = read_table(spark, data_dir, "respondents")
    new = F.col("surveyed_at") >= F.to_timestamp(F.lit(NEW_FROM + "Z"))
    return compare_deliveries(df, new, [c for c in df.columns if c not in ("resp_id", "surveyed_at", "comment")])


def reconcile_survey_job(spark, data_dir):
    """One current answer per respondent with one spelling per category and known region codes.

    Writes the whole survey, the rows of unknown regions and the log of replaced spellings.
    """
    table, log = reconcile(read_table(spark, data_dir, "respondents"), "resp_id", "surveyed_at", CATEGORIES, "region_code",
                           read_table(spark, data_dir, "region_profiles"), "region_known")
    path = fresh_dir(spark, "reconciled")
    log.write.parquet(f"{path}/log")
    table.write.parquet(f"{path}/survey")
    table = spark.read.parquet(f"{path}/survey")
    table.where(~F.col("region_known") & F.col("region_code").isNotNull()).write.parquet(f"{path}/quarantine")
    return table.select("resp_id", "surveyed_at", "n_versions", *CATEGORIES, "region_code", "region_known")


def build_forecast_table_job(spark, data_dir):
    """Hourly values of every sensor with the temperature a day ago, over the last day and in the next hour."""
    table = forecast_table(read_table(spark, data_dir, "readings"), "sensor_id", "read_at", SENSOR_MEASURES, "temp_c")
    return table.withColumnsRenamed({f"temp_c_{end}": f"temp_{end}" for end in ("day_ago", "day_mean", "next")})


_ROWS = "(SELECT DISTINCT * FROM {t})"

ASSESS_DATA_QUALITY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'repeated' AS check_name, '' AS column_name, (SELECT count(*) FROM {t}) AS n_checked, "
     f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM {_ROWS.format(t=t)}) AS n_bad\nUNION ALL\n"
     f"SELECT '{t}', 'conflict', '', count(*), count_if(n > 1) FROM (SELECT count(*) AS n FROM {_ROWS.format(t=t)} "
     f"GROUP BY {', '.join(k)})" for t, k in KEYS.items()]
    + [f"SELECT '{t}', 'dangling', '{c}', count({c}), count_if({c} IS NOT NULL AND {c} NOT IN "
       f"(SELECT {c} FROM {o} WHERE {c} IS NOT NULL)) FROM {t}" for t, c, o in REFERENCES]
    + [f"SELECT '{t}', 'spelling', '{c}', count(DISTINCT {c}), count(DISTINCT {c}) - count(DISTINCT "
       f"translate(trim({c}), '{C.CAPITALS}', '{C.SMALL}')) FROM {t}" for t, c in SPELLED])

SHARED_COLUMNS = {"region_code": ["respondents", "region_profiles", "accounts"], "resp_id": ["respondents", "accounts"],
                  "status": ["readings", "accounts"], "doc_id": ["corpus", "doc_labels"],
                  "file_id": ["file_listing", "sheet_cells"]}
COMPARE_MERGE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS base_table, '{b}' AS other_table, '{c}' AS column_name, "
    f"coalesce(sum(CASE WHEN y.n IS NOT NULL THEN x.n END), 0)::BIGINT AS n_matched, "
    f"coalesce(sum(x.n * coalesce(y.n, 1)), 0)::BIGINT AS rows_after "
    f"FROM (SELECT {c} AS v, count(*) AS n FROM {a} GROUP BY {c}) x "
    f"LEFT JOIN (SELECT {c} AS v, count(*) AS n FROM {b} GROUP BY {c}) y ON x.v IS NOT DISTINCT FROM y.v"
    for c, ts in SHARED_COLUMNS.items() for a in ts for b in ts if a != b)


_PLAIN = f"translate(trim(region_code), '{C.CAPITALS}', '{C.SMALL}')"
_MEANS = ", ".join(f"avg(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS {c}" for c in ANSWERS)
BUILD_MODEL_TABLE_SQL = f"""
WITH answers AS (
  SELECT DISTINCT r.* FROM respondents r
  JOIN (SELECT resp_id, max(surveyed_at) AS surveyed_at FROM respondents GROUP BY resp_id) l USING (resp_id, surveyed_at)),
region AS (
  SELECT {_PLAIN} AS code, avg(CASE WHEN isnan(median_rent) THEN NULL ELSE median_rent END) AS median_rent,
         avg(urban::INT) AS urban FROM region_profiles GROUP BY 1),
people AS (
  SELECT resp_id, {_MEANS}, avg(coalesce(len(regexp_extract_all(comment, '[A-Za-z]+')), 0)) AS comment_words,
         avg(median_rent) AS median_rent, avg(urban) AS urban
  FROM answers LEFT JOIN region ON {_PLAIN} = code GROUP BY resp_id),
held AS (
  SELECT resp_id, count(*) AS n_accounts, sum(balance) AS balance_total
  FROM (SELECT DISTINCT resp_id, account_id, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance FROM accounts)
  GROUP BY resp_id)
SELECT resp_id, {", ".join(f"coalesce({c}, (SELECT median({c}) FROM people)) AS {c}" for c in FEATURES)},
       coalesce(n_accounts, 0) AS n_accounts, coalesce(balance_total, 0) AS balance_total
FROM people LEFT JOIN held USING (resp_id)
"""

_SAME = f"translate(trim({{c}}), '{C.CAPITALS}', '{C.SMALL}')"
_MAIN = "\n".join(f"""
{c}_main AS (
  SELECT {_SAME.format(c=c)} AS k, arg_min({c}, (-n, {c})) AS v
  FROM (SELECT {c}, count(*) AS n FROM respondents WHERE trim({c}) != '' GROUP BY {c}) GROUP BY 1),""" for c in CATEGORIES)
RECONCILE_SURVEY_SQL = f"""
WITH {_MAIN}
codes AS (SELECT DISTINCT region_code, {_SAME.format(c="region_code")} AS k FROM region_profiles WHERE region_code IS NOT NULL),
versions AS (SELECT resp_id, count(*) AS n_versions, max(surveyed_at) AS surveyed_at FROM (SELECT DISTINCT * FROM respondents) GROUP BY resp_id),
latest AS (
  SELECT resp_id, v.surveyed_at, n_versions, min(gender) AS gender, min(education) AS education, min(occupation) AS occupation, min(region_code) AS region_code
  FROM versions v JOIN respondents r USING (resp_id) WHERE r.surveyed_at IS NOT DISTINCT FROM v.surveyed_at GROUP BY ALL)
SELECT resp_id, surveyed_at, n_versions, {", ".join(f"(SELECT v FROM {c}_main WHERE k = {_SAME.format(c='latest.' + c)}) AS {c}" for c in CATEGORIES)},
       coalesce((SELECT region_code FROM codes WHERE codes.region_code = latest.region_code),
                (SELECT min(region_code) FROM codes WHERE k = {_SAME.format(c="latest.region_code")}), region_code) AS region_code,
       coalesce({_SAME.format(c="latest.region_code")} IN (SELECT k FROM codes), false) AS region_known
FROM latest
"""

BUILD_FORECAST_TABLE_SQL = f"""
WITH h AS (
  SELECT sensor_id, date_trunc('hour', read_at) AS hour, count(*) AS n_readings,
         {", ".join(f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in SENSOR_MEASURES)}
  FROM (SELECT DISTINCT * FROM readings) WHERE read_at IS NOT NULL GROUP BY ALL),
g AS (SELECT sensor_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY sensor_id),
f AS (
  SELECT g.sensor_id, g.hour, coalesce(n_readings, 0) AS n_readings, lead(temp_c) OVER w AS temp_next,
         {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in SENSOR_MEASURES)}
  FROM g LEFT JOIN h ON g.sensor_id IS NOT DISTINCT FROM h.sensor_id AND g.hour = h.hour
  WINDOW w AS (PARTITION BY g.sensor_id ORDER BY g.hour ROWS UNBOUNDED PRECEDING))
SELECT sensor_id, hour, n_readings, {", ".join(SENSOR_MEASURES)}, lag(temp_c, 24) OVER w AS temp_day_ago,
       avg(temp_c) OVER (PARTITION BY sensor_id ORDER BY hour ROWS 23 PRECEDING) AS temp_day_mean, temp_next
FROM f WINDOW w AS (PARTITION BY sensor_id ORDER BY hour)
"""
