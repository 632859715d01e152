"""DuckDB SQL stating what several jobs return, used to test them.

Each constant runs over the Parquet tables registered as views under their
table names and returns the same columns as the job of the same name.
"""

from sparkprep.jobs.checking import (
    ASSESS_DATA_QUALITY_SQL,
    BUILD_FORECAST_TABLE_SQL,
    BUILD_MODEL_TABLE_SQL,
    COMPARE_MERGE_KEYS_SQL,
    RECONCILE_SURVEY_SQL,
)

RESPONDENT_COLUMNS = ["resp_id", "region_code", "gender", "age", "income", "spend_month", "savings",
                      "household_size", "satisfaction", "tenure_months", "visits", "distance_km",
                      "credit_score", "debt_ratio", "promo_clicks", "education", "occupation",
                      "is_member", "surveyed_at", "wave", "comment"]
RESPONDENT_DOUBLES = {"age", "income", "spend_month", "savings", "satisfaction", "distance_km",
                      "credit_score", "debt_ratio"}
RESPONDENT_NUMBERS = RESPONDENT_DOUBLES | {"resp_id", "household_size", "tenure_months", "visits",
                                          "promo_clicks"}
SURVEY_MEASURES = ["age", "income", "spend_month", "savings", "household_size", "satisfaction",
                   "tenure_months", "visits", "distance_km", "credit_score", "debt_ratio", "promo_clicks"]
SENSOR_MEASURES = ["temp_c", "humidity_pct", "power_kw", "pressure_hpa", "battery_pct"]


def _missing(c: str, doubles: set) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in doubles else f"({c} IS NULL)"


def _present(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


MISSING_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_missing(c, RESPONDENT_DOUBLES)} THEN 1.0 ELSE 0.0 END)"
    f" AS missing_share FROM respondents" for c in RESPONDENT_COLUMNS)

INCOMPLETE_COLUMNS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({_missing(c, RESPONDENT_DOUBLES)}) AS n_missing FROM respondents"
    for c in RESPONDENT_COLUMNS) + ") WHERE n_missing > 0"

HIGH_CARDINALITY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_present(c) if c in RESPONDENT_DOUBLES else c}) AS n_distinct,"
    f" count(*) AS n_rows, count(DISTINCT {_present(c) if c in RESPONDENT_DOUBLES else c}) > 0.9 * count(*)"
    f" AS flagged FROM respondents" for c in RESPONDENT_COLUMNS)


def _zero(c: str) -> str:
    if c == "is_member":
        return "count_if(NOT is_member)"
    if c in RESPONDENT_NUMBERS:
        return f"count_if({c} = 0)"
    return "0"


SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (count(*) - {_zero(c)}) / count(*) AS nonzero_share,"
    f" (count(*) - {_zero(c)}) / count(*) < 0.01 AS flagged FROM respondents" for c in RESPONDENT_COLUMNS)

PRUNE_COLUMNS_SQL = "SELECT column_name, reason FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({_missing(c, RESPONDENT_DOUBLES)}) AS n_missing,"
    f" CASE WHEN count(DISTINCT {_present(c) if c in RESPONDENT_DOUBLES else c}) > 0.9 * count(*)"
    f" THEN 'high_cardinality' WHEN (count(*) - {_zero(c)}) / count(*) < 0.01 THEN 'sparse' END AS reason"
    f" FROM respondents" for c in RESPONDENT_COLUMNS if c != "resp_id") + ") WHERE n_missing = 0 AND reason IS NOT NULL"

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM respondents WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["gender", "education", "occupation", "region_code"])

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count({_present(a)} * {_present(b)}) < 2 OR stddev_pop(CASE WHEN {_present(b)} IS NOT NULL THEN {_present(a)} END) = 0"
    f" OR stddev_pop(CASE WHEN {_present(a)} IS NOT NULL THEN {_present(b)} END) = 0 THEN NULL"
    f" {'ELSE 1.0' if a == b else f'ELSE corr({_present(a)}, {_present(b)})'} END AS r FROM respondents"
    for a in SURVEY_MEASURES for b in SURVEY_MEASURES)

COLUMN_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, n, mean, std_pop, std_samp, mn AS min, mx AS max, q1, median, q3, skew, mad,
       CASE WHEN n = 0 THEN NULL ELSE
         (SELECT count_if(abs({_present(c)} - s.median) / (CASE WHEN s.mad IS NULL OR s.mad = 0 THEN 1e-6 ELSE s.mad END) > 6)
          FROM readings) / rows END AS extreme_share
FROM (SELECT *, (SELECT avg(abs({_present(c)} - b.mean)) FROM readings) AS mad FROM (
  SELECT count({_present(c)}) AS n, count(*) AS rows, avg({_present(c)}) AS mean,
         stddev_pop({_present(c)}) AS std_pop, stddev_samp({_present(c)}) AS std_samp,
         min({_present(c)}) AS mn, max({_present(c)}) AS mx,
         quantile_cont({_present(c)}, 0.25) AS q1, quantile_cont({_present(c)}, 0.5) AS median,
         quantile_cont({_present(c)}, 0.75) AS q3, skewness({_present(c)}) AS skew
  FROM readings) b) s""" for c in SENSOR_MEASURES)

BOX_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q1, median, q3,
  (SELECT min({_present(c)}) FROM readings WHERE {_present(c)} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({_present(c)}) FROM readings WHERE {_present(c)} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM readings WHERE {_present(c)} < q1 - 1.5 * (q3 - q1) OR {_present(c)} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont({_present(c)}, 0.25) AS q1, quantile_cont({_present(c)}, 0.5) AS median,
             quantile_cont({_present(c)}, 0.75) AS q3 FROM readings)""" for c in SENSOR_MEASURES)

CLASSIFY_TABLE_STRUCTURE_SQL = """
SELECT n_ids, n_times,
       CASE WHEN n_ids > 1 AND n_times > 1 THEN 'panel'
            WHEN n_ids = 1 AND n_times > 1 THEN 'time_series' ELSE 'cross_sectional' END AS structure
FROM (SELECT count(DISTINCT sensor_id) AS n_ids, count(DISTINCT read_at) AS n_times FROM readings)
"""

DROP_MISSING_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, s AS missing_share, CASE WHEN s > 0.3 THEN 'drop' WHEN s > 0 THEN 'impute'"
    f" ELSE 'keep' END AS action FROM (SELECT avg(CASE WHEN {_missing(c, RESPONDENT_DOUBLES)} THEN 1.0 ELSE 0.0 END)"
    f" AS s FROM respondents)" for c in RESPONDENT_COLUMNS if c != "resp_id")

IMPUTE_MEAN_SQL = """
SELECT resp_id, coalesce(CASE WHEN isnan(satisfaction) THEN NULL ELSE satisfaction END,
  (SELECT avg(CASE WHEN isnan(satisfaction) THEN NULL ELSE satisfaction END) FROM respondents)) AS satisfaction
FROM respondents
"""

IMPUTE_MEDIAN_SQL = """
SELECT resp_id, coalesce(CASE WHEN isnan(income) THEN NULL ELSE income END,
  (SELECT quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.5) FROM respondents)) AS income
FROM respondents
"""

IMPUTE_MODE_SQL = """
SELECT resp_id, coalesce(education,
  (SELECT education FROM respondents WHERE education IS NOT NULL GROUP BY education
   ORDER BY count(*) DESC, education ASC LIMIT 1)) AS education
FROM respondents
"""

IMPUTE_MEDIAN_BY_GROUP_SQL = """
WITH m AS (SELECT region_code, quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.5) AS med
           FROM respondents GROUP BY region_code)
SELECT r.resp_id, r.region_code, coalesce(CASE WHEN isnan(r.income) THEN NULL ELSE r.income END, m.med) AS income
FROM respondents r LEFT JOIN m ON r.region_code IS NOT DISTINCT FROM m.region_code
"""

INTERPOLATE_SERIES_SQL = """
WITH s AS (
  SELECT read_at, ingested_at, CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS v,
         row_number() OVER (ORDER BY read_at, ingested_at, temp_c) - 1 AS i
  FROM readings WHERE sensor_id = 7),
n AS (
  SELECT *, last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w1 AS i0,
            last_value(v IGNORE NULLS) OVER w1 AS v0,
            first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w2 AS i1,
            first_value(v IGNORE NULLS) OVER w2 AS v1
  FROM s WINDOW w1 AS (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w2 AS (ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT read_at, ingested_at,
       CASE WHEN v IS NOT NULL THEN v
            WHEN v0 IS NOT NULL AND v1 IS NOT NULL THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0)
            ELSE coalesce(v0, v1) END AS temp_c
FROM n
"""

INTERPOLATE_PANEL_SQL = """
WITH s AS (
  SELECT sensor_id, read_at, ingested_at, CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS v,
         row_number() OVER (PARTITION BY sensor_id ORDER BY read_at, ingested_at, humidity_pct) - 1 AS i
  FROM readings),
n AS (
  SELECT *, last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w1 AS i0,
            last_value(v IGNORE NULLS) OVER w1 AS v0,
            first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER w2 AS i1,
            first_value(v IGNORE NULLS) OVER w2 AS v1
  FROM s WINDOW w1 AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w2 AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sensor_id, read_at, ingested_at,
       CASE WHEN v IS NOT NULL THEN v
            WHEN v0 IS NOT NULL AND v1 IS NOT NULL THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0)
            ELSE coalesce(v0, v1) END AS humidity_pct
FROM n
"""

_REPAIRED_NUMBERS = ("temp_c", "humidity_pct", "power_kw", "pressure_hpa", "battery_pct")
_READING_COLUMNS = ("site", *_REPAIRED_NUMBERS, "status")


def _repaired(c: str) -> str:
    if c in _REPAIRED_NUMBERS:
        return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {c}_v0 IS NOT NULL AND {c}_v1 IS NOT NULL "
                f"THEN {c}_v0 + ({c}_v1 - {c}_v0) * (i - {c}_i0) / ({c}_i1 - {c}_i0) "
                f"ELSE coalesce({c}_v0, {c}_v1, (SELECT median({c}) FROM r)) END AS {c}")
    return (f"coalesce({c}, {c}_v0, {c}_v1, (SELECT {c} FROM r WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}")


REPAIR_MISSING_SQL = f"""
WITH r AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _REPAIRED_NUMBERS)}) FROM readings),
s AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY read_at, ingested_at, {", ".join(f"{c} NULLS LAST" for c in _READING_COLUMNS)}) AS i
  FROM r),
n AS (
  SELECT *, {", ".join(f"last_value({c} IGNORE NULLS) OVER w1 AS {c}_v0, first_value({c} IGNORE NULLS) OVER w2 AS {c}_v1, "
                       f"last_value(CASE WHEN {c} IS NOT NULL THEN i END IGNORE NULLS) OVER w1 AS {c}_i0, "
                       f"first_value(CASE WHEN {c} IS NOT NULL THEN i END IGNORE NULLS) OVER w2 AS {c}_i1" for c in _READING_COLUMNS)}
  FROM s WINDOW w1 AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w2 AS (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sensor_id, read_at, {_repaired("site")}, {", ".join(map(_repaired, _REPAIRED_NUMBERS))}, {_repaired("status")}, ingested_at
FROM n
"""

FORWARD_FILL_SQL = """
SELECT sensor_id, read_at, ingested_at,
       coalesce(status, last_value(status IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY read_at, ingested_at, status NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS status
FROM readings
"""


def _scaled(table: str, keys: str, c: str, expr: str, stats: str) -> str:
    return f"SELECT {keys}, {expr} AS {c} FROM (SELECT *, {_present(c)} AS x FROM {table}), ({stats})"


SCALE_ROBUST_SQL = _scaled(
    "respondents", "resp_id", "income", "(x - med) / CASE WHEN q3 = q1 THEN 1 ELSE q3 - q1 END",
    "SELECT quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.25) AS q1, "
    "quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.5) AS med, "
    "quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.75) AS q3 FROM respondents")
SCALE_ZSCORE_SQL = _scaled(
    "respondents", "resp_id", "credit_score", "CASE WHEN sd = 0 THEN 0.0 * x ELSE (x - m) / sd END",
    "SELECT avg(CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END) AS m, "
    "stddev_pop(CASE WHEN isnan(credit_score) THEN NULL ELSE credit_score END) AS sd FROM respondents")
SCALE_LOG1P_SQL = ("SELECT sensor_id, read_at, ingested_at, CASE WHEN x > -1 THEN ln(1 + x) END AS power_kw "
                   "FROM (SELECT *, CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS x FROM readings)")
SCALE_DECIMAL_SQL = _scaled(
    "respondents", "resp_id", "income", "x / CASE WHEN mx = 0 OR mx IS NULL THEN 1 ELSE pow(10, ceil(log10(mx))) END",
    "SELECT max(abs(CASE WHEN isnan(income) THEN NULL ELSE income END)) AS mx FROM respondents")
SCALE_MINMAX_SQL = _scaled(
    "respondents", "resp_id", "debt_ratio", "CASE WHEN hi = lo THEN 0.0 * x ELSE (x - lo) / (hi - lo) END",
    "SELECT min(CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END) AS lo, "
    "max(CASE WHEN isnan(debt_ratio) THEN NULL ELSE debt_ratio END) AS hi FROM respondents")
SCALE_ZSCORE_BY_GROUP_SQL = """
WITH g AS (SELECT sensor_id AS k, avg(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END) AS m,
                  stddev_pop(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END) AS sd FROM readings GROUP BY sensor_id)
SELECT sensor_id, read_at, ingested_at,
       CASE WHEN temp_c IS NULL OR isnan(temp_c) THEN NULL WHEN sd = 0 THEN 0.0 ELSE (temp_c - m) / sd END AS temp_z
FROM readings JOIN g ON sensor_id = k
"""

_IQR = ("SELECT quantile_cont({p}, 0.25) AS q1, quantile_cont({p}, 0.75) AS q3, avg({p}) AS m, "
        "stddev_samp({p}) AS sd FROM {t}")

OUTLIERS_SIGMA_SQL = (
    "SELECT resp_id, x AS satisfaction, coalesce(abs(x - m) > 3 * sd, false) AS flagged "
    f"FROM (SELECT *, {_present('satisfaction')} AS x FROM respondents), ("
    + _IQR.format(p=_present("satisfaction"), t="respondents") + ")")
OUTLIERS_IQR_SQL = (
    "SELECT sensor_id, read_at, ingested_at, x AS power_kw, "
    "coalesce(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1), false) AS flagged "
    f"FROM (SELECT *, {_present('power_kw')} AS x FROM readings), ("
    + _IQR.format(p=_present("power_kw"), t="readings") + ")")
TREAT_NULL_SQL = (
    "SELECT sensor_id, read_at, ingested_at, CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) "
    f"THEN NULL ELSE x END AS temp_c FROM (SELECT *, {_present('temp_c')} AS x FROM readings), ("
    + _IQR.format(p=_present("temp_c"), t="readings") + ")")
TREAT_MEAN_SQL = (
    "SELECT resp_id, CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN m ELSE x END "
    f"AS distance_km FROM (SELECT *, {_present('distance_km')} AS x FROM respondents), ("
    + _IQR.format(p=_present("distance_km"), t="respondents") + ")")
TREAT_KEEP_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'keep' AS action, count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"
    f" AS n_flagged FROM (SELECT {_present(c)} AS x FROM respondents), ("
    + _IQR.format(p=_present(c), t="respondents") + ")"
    for c in ["age", "income", "spend_month", "distance_km", "debt_ratio"]) + ") WHERE n_flagged > 0"
OUTLIERS_AUTO_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'iqr' AS detector, count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"
    f" AS n_flagged, any_value(q1 - 1.5 * (q3 - q1)) AS lower, any_value(q3 + 1.5 * (q3 - q1)) AS upper"
    f" FROM (SELECT {_present(c)} AS x FROM readings), (" + _IQR.format(p=_present(c), t="readings") + ")"
    for c in SENSOR_MEASURES) + ") WHERE n_flagged > 0"

ENRICH_SQL = """
SELECT r.resp_id, r.region_code, p.region_name, p.population
FROM respondents r LEFT JOIN region_profiles p ON r.region_code IS NOT DISTINCT FROM p.region_code
"""

MERGE_TABLES_SQL = """
SELECT r.*, a.account_id, a.opened_at, a.balance, a.product, a.status,
       p.region_name, p.province, p.population, p.area_km2, p.median_rent, p.urban
FROM respondents r
LEFT JOIN accounts a ON r.resp_id IS NOT DISTINCT FROM a.resp_id
LEFT JOIN region_profiles p ON r.region_code IS NOT DISTINCT FROM p.region_code
"""

CONCAT_TABLES_SQL = """
SELECT *, NULL::BIGINT AS account_id, NULL::TIMESTAMPTZ AS opened_at, NULL::DOUBLE AS balance,
       NULL::VARCHAR AS product, NULL::VARCHAR AS status, 'respondents' AS source_table FROM respondents
UNION ALL
SELECT resp_id, region_code, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, account_id, opened_at, balance, product, status, 'accounts'
FROM accounts
"""

AGGREGATE_MERGE_SQL = """
WITH a AS (SELECT resp_id, count(*) AS n, sum(balance) AS total
           FROM (SELECT DISTINCT resp_id, account_id, balance FROM accounts WHERE resp_id IS NOT NULL)
           GROUP BY resp_id)
SELECT r.resp_id, r.region_code, coalesce(a.n, 0) AS n_accounts, a.total AS total_balance
FROM respondents r LEFT JOIN a ON r.resp_id = a.resp_id
"""

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM readings"

CLEAN_TEXT_SQL = """
SELECT doc_id, regexp_replace(text, '[^A-Za-z一-龥]', ' ', 'g') AS cleaned
FROM (SELECT DISTINCT doc_id, text FROM corpus)
"""

TYPE_SHEET_CELLS_SQL = r"""
WITH c AS (
  SELECT file_id, row_no, col_name,
         CASE WHEN trim(value) IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE trim(value) END AS value
  FROM sheet_cells),
k AS (
  SELECT file_id, col_name
  FROM c GROUP BY file_id, col_name
  HAVING count(value) > 0
     AND count_if(value IS NOT NULL AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0)
SELECT c.file_id, c.row_no, c.col_name, c.value,
       CASE WHEN k.file_id IS NOT NULL THEN CAST(c.value AS DOUBLE) END AS number
FROM c LEFT JOIN k ON c.file_id = k.file_id AND c.col_name = k.col_name
"""

EXPORT_IMAGE_BATCH_SQL = """
SELECT image_id, label,
       list_transform(range(3072), lambda k: pixels[(k % 3) * 1024 + (k // 3) + 1]) AS pixels
FROM image_records WHERE len(pixels) = 3072 ORDER BY image_id LIMIT 20
"""

ORACLES = {
    "assess_data_quality": ASSESS_DATA_QUALITY_SQL,
    "build_forecast_table": BUILD_FORECAST_TABLE_SQL,
    "build_model_table": BUILD_MODEL_TABLE_SQL,
    "reconcile_survey": RECONCILE_SURVEY_SQL,
    "compare_merge_keys": COMPARE_MERGE_KEYS_SQL,
    "missing_rates": MISSING_RATES_SQL,
    "incomplete_columns": INCOMPLETE_COLUMNS_SQL,
    "high_cardinality_columns": HIGH_CARDINALITY_COLUMNS_SQL,
    "sparse_columns": SPARSE_COLUMNS_SQL,
    "prune_columns": PRUNE_COLUMNS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "column_stats": COLUMN_STATS_SQL,
    "box_summary": BOX_SUMMARY_SQL,
    "classify_table_structure": CLASSIFY_TABLE_STRUCTURE_SQL,
    "drop_missing_columns": DROP_MISSING_COLUMNS_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "impute_median_by_group": IMPUTE_MEDIAN_BY_GROUP_SQL,
    "interpolate_series": INTERPOLATE_SERIES_SQL,
    "interpolate_panel": INTERPOLATE_PANEL_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "repair_missing": REPAIR_MISSING_SQL,
    "scale_robust": SCALE_ROBUST_SQL,
    "scale_zscore": SCALE_ZSCORE_SQL,
    "scale_log1p": SCALE_LOG1P_SQL,
    "scale_decimal": SCALE_DECIMAL_SQL,
    "scale_minmax": SCALE_MINMAX_SQL,
    "scale_zscore_by_group": SCALE_ZSCORE_BY_GROUP_SQL,
    "outliers_sigma": OUTLIERS_SIGMA_SQL,
    "outliers_iqr": OUTLIERS_IQR_SQL,
    "outliers_auto": OUTLIERS_AUTO_SQL,
    "treat_null": TREAT_NULL_SQL,
    "treat_mean": TREAT_MEAN_SQL,
    "treat_keep": TREAT_KEEP_SQL,
    "enrich": ENRICH_SQL,
    "merge_tables": MERGE_TABLES_SQL,
    "concat_tables": CONCAT_TABLES_SQL,
    "aggregate_merge": AGGREGATE_MERGE_SQL,
    "drop_duplicates": DROP_DUPLICATES_SQL,
    "type_sheet_cells": TYPE_SHEET_CELLS_SQL,
    "export_image_batch": EXPORT_IMAGE_BATCH_SQL,
}
