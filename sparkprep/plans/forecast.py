"""One hourly table of past values and the next hour's value, to train forecasts on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import present


def forecast_table(df: DataFrame, key: str, time_col: str, measures: Sequence[str], target: str) -> DataFrame:
    """Align irregular readings to every UTC hour from an entity's first to its last.

    ``n_readings`` counts the hour's distinct rows.  Measures are the hour's means,
    carried forward over hours without any.  ``<target>_day_ago`` and
    ``<target>_day_mean`` look back 24 rows; ``<target>_next`` is the mean of the
    following hour, null if it has none, and the only value that looks ahead.
    Rows without a time are left out.  An entity has one row per hour, so its
    windows are bounded by the time that the data span.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(time_col) / 3600) * 3600)
    means = df.where(F.col(time_col).isNotNull()).distinct().groupBy(key, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(present(df, m)).alias(m) for m in measures])
    # each hour with rows opens the hours up to the next one, so no grid is joined
    along = Window.partitionBy(key).orderBy("hour")
    following = F.coalesce(F.lead("hour").over(along), F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    hours = F.sequence("hour", following - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    rows = means.withColumn("hours", hours).select(key, F.posexplode("hours").alias("gap", "at"), "n_readings", *measures)
    rows = rows.select(key, F.col("at").alias("hour"), F.when(F.col("gap") == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
                       *[F.when(F.col("gap") == 0, F.col(m)).alias(m) for m in measures])
    rows = rows.withColumn(f"{target}_next", F.lead(target).over(along))
    rows = rows.withColumns({m: F.last(m, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)) for m in measures})
    return rows.select(key, "hour", "n_readings", *measures, F.lag(target, 24).over(along).alias(f"{target}_day_ago"),
                       F.avg(target).over(along.rowsBetween(-23, 0)).alias(f"{target}_day_mean"), f"{target}_next")
