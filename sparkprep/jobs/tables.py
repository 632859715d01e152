"""Jobs over the survey (``respondents``) and sensor (``readings``) tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import present
from sparkprep.operators import impute as I
from sparkprep.operators import outliers as O
from sparkprep.operators import profile as P
from sparkprep.operators import scale as S
from sparkprep.operators.catalog import classify_structure
from sparkprep.operators.impute import Roles
from sparkprep.session import fresh_dir, read_table

SURVEY_MEASURES = ["age", "income", "spend_month", "savings", "household_size", "satisfaction",
                   "tenure_months", "visits", "distance_km", "credit_score", "debt_ratio",
                   "promo_clicks"]
SENSOR_MEASURES = ["temp_c", "humidity_pct", "power_kw", "pressure_hpa", "battery_pct"]
ROW_KEYS = ["sensor_id", "read_at", "ingested_at"]


def _respondents(spark, data_dir):
    return read_table(spark, data_dir, "respondents")


def _readings(spark, data_dir):
    return read_table(spark, data_dir, "readings")


def _reading_order(*ties: Column) -> list[Column]:
    """Readings in the order they were taken, then delivered, then by ``ties``."""
    return [F.col("read_at"), F.col("ingested_at"), *ties]


def _write(df: DataFrame, spark: SparkSession, label: str) -> str:
    path = fresh_dir(spark, label)
    df.write.mode("error").parquet(path)
    return path


# ---------------------------------------------------------------- profiling

def missing_rates_job(spark, data_dir):
    """Share of missing values (NaN counted) in every survey column."""
    return P.missing_rates(_respondents(spark, data_dir))



def column_stats_job(spark, data_dir):
    """Moments, quartiles, skew and extreme-value share of the sensor measures."""
    return P.column_stats(_readings(spark, data_dir), SENSOR_MEASURES)


def normality_test_job(spark, data_dir):
    """Normality of every survey measure (K2 from 20 values, else Shapiro-Wilk)."""
    return P.normality_test(_respondents(spark, data_dir), SURVEY_MEASURES)


def value_histogram_job(spark, data_dir):
    """Histogram bins and counts of the sensor measures."""
    return P.value_histogram(_readings(spark, data_dir), SENSOR_MEASURES)


def density_curve_job(spark, data_dir):
    """Kernel density of the sensor measures on a 200-point grid."""
    return P.density_curve(_readings(spark, data_dir), SENSOR_MEASURES)


def box_summary_job(spark, data_dir):
    """Box-plot numbers of the sensor measures."""
    return P.box_summary(_readings(spark, data_dir), SENSOR_MEASURES)


def incomplete_columns_job(spark, data_dir):
    """Survey columns that still hold a missing value."""
    return P.incomplete_columns(_respondents(spark, data_dir))


def high_cardinality_columns_job(spark, data_dir):
    """Survey columns with more distinct values than 90% of the rows."""
    return P.high_cardinality_columns(_respondents(spark, data_dir))


def prune_columns_job(spark, data_dir):
    """Drop near-unique or almost-always-zero survey columns among the
    complete ones (resp_id protected); writes the pruned table, returns the
    dropped columns with their reasons."""
    df = _respondents(spark, data_dir)
    _, missing = P.missing_counts(df)
    complete = df.select(*[c for c in df.columns if missing[c] == 0])
    pruned, log = P.prune_columns(complete, protect=["resp_id"])
    _write(pruned, spark, "prune_columns")
    return log


def sparse_columns_job(spark, data_dir):
    """Survey columns whose non-zero share is below 1%."""
    return P.sparse_columns(_respondents(spark, data_dir))


def correlation_matrix_job(spark, data_dir):
    """Pearson correlations of every pair of survey measures."""
    return P.correlation_matrix(_respondents(spark, data_dir), SURVEY_MEASURES)


def value_counts_job(spark, data_dir):
    """Frequencies of the categorical survey answers."""
    return P.value_counts(_respondents(spark, data_dir),
                          ["gender", "education", "occupation", "region_code"])


def approx_column_quantiles_job(spark, data_dir):
    """One-pass quantile estimates of the sensor measures."""
    return P.approx_column_quantiles(_readings(spark, data_dir), SENSOR_MEASURES)


def approx_distinct_counts_job(spark, data_dir):
    """Distinct-value estimates of every readings column."""
    return P.approx_distinct_counts(_readings(spark, data_dir))


def classify_table_structure_job(spark, data_dir):
    """Structure of the readings table with entity sensor_id and time read_at."""
    return classify_structure(_readings(spark, data_dir), "sensor_id", "read_at")


# ---------------------------------------------------------------- missing values

def drop_missing_columns_job(spark, data_dir):
    """Drop survey columns over 30% missing; write the rest and a log with the
    reason for each dropped column, return decisions."""
    narrowed, decisions = I.drop_missing_columns(_respondents(spark, data_dir), 0.3, exclude=["resp_id"])
    _write(narrowed, spark, "drop_missing_columns")
    _write(I.drop_log(decisions, 0.3), spark, "dropped_columns_log")
    return decisions


def impute_mean_job(spark, data_dir):
    """Fill satisfaction gaps with its mean."""
    return I.impute_mean(_respondents(spark, data_dir), "satisfaction").select("resp_id", "satisfaction")


def impute_median_job(spark, data_dir):
    """Fill income gaps with its median."""
    return I.impute_median(_respondents(spark, data_dir), "income").select("resp_id", "income")


def impute_mode_job(spark, data_dir):
    """Fill education gaps with its most frequent answer."""
    return I.impute_mode(_respondents(spark, data_dir), "education").select("resp_id", "education")


def impute_median_by_group_job(spark, data_dir):
    """Fill income gaps with the median income of the same region."""
    return I.impute_median_by_group(_respondents(spark, data_dir), "income", ["region_code"]) \
        .select("resp_id", "region_code", "income")


def interpolate_series_job(spark, data_dir):
    """Interpolate sensor 7's temperature along its readings; of readings taken and
    delivered at the same moment, the lower comes first and gaps last."""
    series = _readings(spark, data_dir).where(F.col("sensor_id") == 7).select("read_at", "ingested_at", "temp_c")
    return I.interpolate(series, ["temp_c"], _reading_order(present(series, "temp_c").asc_nulls_last()))


def interpolate_panel_job(spark, data_dir):
    """Interpolate humidity within each sensor's readings; ties as in one series."""
    df = _readings(spark, data_dir).select("sensor_id", "read_at", "ingested_at", "humidity_pct")
    return I.interpolate(df, ["humidity_pct"], _reading_order(present(df, "humidity_pct").asc_nulls_last()), ["sensor_id"])


def forward_fill_job(spark, data_dir):
    """Carry each sensor's last known status forward; of tied readings, gaps come first."""
    df = _readings(spark, data_dir).select("sensor_id", "read_at", "ingested_at", "status")
    return I.forward_fill(df, ["status"], _reading_order(F.col("status")), ["sensor_id"])


def repair_missing_job(spark, data_dir):
    """Fill every gap of the sensor table without losing a row or column; write the
    log of the cells filled per column and return the table."""
    df = _readings(spark, data_dir)
    roles = Roles("sensor_id", "read_at")
    ties = [present(df, c).asc_nulls_last() for c in df.columns if c not in ("sensor_id", "read_at", "ingested_at")]
    repaired, log = I.repair_missing(df, [c for c in df.columns if c not in ("sensor_id", "read_at", "ingested_at")],
                                     roles, "panel", _reading_order(*ties))
    _write(log, spark, "repair_log")
    return repaired


def impute_auto_job(spark, data_dir):
    """Fill every incomplete survey column by its chosen method; write the
    table and return the log."""
    df = _respondents(spark, data_dir)
    filled, log = I.impute_auto(df, roles=I.Roles(id_col="resp_id"))
    _write(filled, spark, "impute_auto")
    return log


# ---------------------------------------------------------------- scaling

def scale_robust_job(spark, data_dir):
    """Survey income scaled robustly: (x - median) / IQR."""
    return S.scale_robust(_respondents(spark, data_dir), "income").select("resp_id", "income")


def scale_zscore_job(spark, data_dir):
    """Survey credit score standardised with the population deviation."""
    return S.scale_zscore(_respondents(spark, data_dir), "credit_score").select("resp_id", "credit_score")


def scale_log1p_job(spark, data_dir):
    """Sensor power compressed with ln(1 + x)."""
    return S.scale_log1p(_readings(spark, data_dir), "power_kw").select(*ROW_KEYS, "power_kw")


def scale_decimal_job(spark, data_dir):
    """Survey income divided by the power of ten above its largest magnitude."""
    return S.scale_decimal(_respondents(spark, data_dir), "income").select("resp_id", "income")


def scale_minmax_job(spark, data_dir):
    """Survey debt ratio rescaled onto [0, 1]."""
    return S.scale_minmax(_respondents(spark, data_dir), "debt_ratio").select("resp_id", "debt_ratio")


def scale_boxcox_job(spark, data_dir):
    """Box-Cox transform of power_kw with its maximum-likelihood exponent."""
    df, lam = S.scale_boxcox(_readings(spark, data_dir), "power_kw", out="power_kw_bc")
    return df.select(*ROW_KEYS, "power_kw_bc", F.lit(lam).alias("lambda"))


def scale_auto_job(spark, data_dir):
    """Scale every survey measure by its chosen scaler; write the table and
    return the choices."""
    scaled, log = S.scale_auto(_respondents(spark, data_dir), SURVEY_MEASURES)
    _write(scaled, spark, "scale_auto")
    return log


def scale_final_job(spark, data_dir):
    """Automatic scaling followed by min-max onto [0, 1]."""
    final, _ = S.scale_final(_respondents(spark, data_dir), SURVEY_MEASURES)
    return final.select("resp_id", *SURVEY_MEASURES)


def scale_zscore_by_group_job(spark, data_dir):
    """Each sensor's temperature standardised against that sensor alone."""
    return S.scale_zscore_by_group(_readings(spark, data_dir), "temp_c", ["sensor_id"], out="temp_z") \
        .select(*ROW_KEYS, "temp_z")


# ---------------------------------------------------------------- outliers

def outliers_sigma_job(spark, data_dir):
    """Satisfaction values more than three sample deviations from the mean."""
    return O.outliers_sigma(_respondents(spark, data_dir), "satisfaction") \
        .select("resp_id", "satisfaction", "flagged")


def outliers_iqr_job(spark, data_dir):
    """Sensor power values outside the interquartile fences of the whole table."""
    return O.outliers_iqr(_readings(spark, data_dir), "power_kw") \
        .select(*ROW_KEYS, "power_kw", "flagged")


def outliers_auto_job(spark, data_dir):
    """Detector choice for the readings panel; the table is written with a flag
    column per checked column."""
    flagged, _, log = O.outliers_auto(_readings(spark, data_dir), SENSOR_MEASURES, structure="panel")
    _write(flagged, spark, "outliers_auto")
    return log


def treat_null_job(spark, data_dir):
    """Temperatures outside the interquartile fences blanked out."""
    return O.treat_column(_readings(spark, data_dir), "temp_c", "null") \
        .select(*ROW_KEYS, "temp_c")


def treat_clip_job(spark, data_dir):
    """Income clamped to 3 sigma (normal) or the interquartile fences."""
    return O.treat_column(_respondents(spark, data_dir), "income", "clip") \
        .select("resp_id", "income")


def treat_mean_job(spark, data_dir):
    """Distances outside the interquartile fences replaced by the mean."""
    return O.treat_column(_respondents(spark, data_dir), "distance_km", "mean", "iqr") \
        .select("resp_id", "distance_km")


def treat_keep_job(spark, data_dir):
    """Outlier counts per survey measure, data left unchanged."""
    df = _respondents(spark, data_dir)
    detectors = O.fit_detectors(df, ["age", "income", "spend_month", "distance_km", "debt_ratio"], "iqr")
    return O.treatment_log(df, detectors, "keep")


