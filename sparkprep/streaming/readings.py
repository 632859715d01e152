"""Structured Streaming over a sensor feed delivered as files.

Three continuously maintained results, each restartable from its
checkpoint with the same final answer:

* ``dedupe``: each distinct reading written once to a Parquet table.  The
  streaming ``dropDuplicates`` over all columns keeps the seen rows in the
  state store (RocksDB recommended at scale), so a late copy is recognised
  whatever its delay; the file sink commits each micro-batch exactly once.
* ``hourly_stats``: per sensor and UTC hour, distinct rows and temperature
  count, mean, min and max.  Distinct rows feed a streaming aggregation in
  update mode; each micro-batch's changed groups are appended to an upsert
  log (one folder per batch and attempt) and readers take each group's latest
  version, so late rows simply update their hour.
* ``missing_rates``: rows received and nulls per column (NaN counted as
  null), a one-row running aggregate whose latest version is the answer.

Without a watermark no state is ever dropped, which is what "whatever its
delay" requires; a deployment that may bound lateness passes ``lateness``,
and large state belongs in RocksDB (:func:`use_rocksdb_state`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, present

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and
    checkpointed incrementally) instead of executor memory.  Set it before
    a query first starts; a checkpoint keeps the provider it began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def feed(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
         files_per_trigger: int = 1) -> DataFrame:
    """The feed as a stream: Parquet files of ``folder`` in arrival order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", pattern).parquet(folder))


def table_feed(spark: SparkSession, path: str, schema, files_per_trigger: int = 256) -> DataFrame:
    """One Parquet table as a stream, whether ``path`` is a file or a folder of part files.

    As a glob the path matches itself; the source then reads a single file and
    looks inside a folder alike.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def dedupe(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
           lateness: str | None = None, time_col: str = "read_at"):
    """Write every distinct row of the stream once (null = null, NaN = NaN).

    With ``lateness`` (for example ``"7 days"``) state older than the
    watermark on ``time_col`` is dropped, and so are rows arriving later
    than that; without it no row is ever dropped and state keeps every
    distinct row.
    """
    if lateness:
        distinct = stream.withWatermark(time_col, lateness).dropDuplicates()
    else:
        distinct = stream.dropDuplicates()
    writer = (distinct.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def read_dedupe(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed by :func:`dedupe` (the sink's log skips partial writes)."""
    return spark.read.parquet(output)


def _upsert_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt folder with the same rows, so
        # nothing is overwritten or deleted; readers keep one version per key.
        path = os.path.join(output, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.write.mode("error").parquet(path)
    return write


def latest(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Each key's row from the most recent micro-batch of an upsert log."""
    log = spark.read.parquet(output)
    kept = [c for c in log.columns if c not in ("batch_id", "attempt")]
    # attempts of one batch hold the same rows, so every column comes from the same version
    newest = log.groupBy(*keys).agg(*[F.max_by(col(c), "batch_id").alias(c) for c in kept if c not in keys])
    return newest.select(*map(col, kept))


def hourly_stats(stream: DataFrame, output: str, checkpoint: str, key: str = "sensor_id",
                 time_col: str = "read_at", value: str = "temp_c", available_now: bool = True,
                 lateness: str | None = None):
    """Per key and UTC hour: distinct rows, present values, mean, min, max.

    ``lateness`` bounds the state by a watermark on ``time_col`` (rows later
    than that are then dropped); by default every hour stays updatable.
    """
    x = present(stream, value).cast("double")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(time_col)) / 3600) * 3600)
    if lateness:
        stream = stream.withWatermark(time_col, lateness)
    stats = (stream.dropDuplicates().groupBy(F.col(key), hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count(x).alias("n_temp"),
                  F.avg(x).alias("mean_temp"), F.min(x).alias("min_temp"), F.max(x).alias("max_temp")))
    writer = (stats.writeStream.outputMode("update").foreachBatch(_upsert_writer(output))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def missing_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Running count of rows and of nulls per column (NaN as null)."""
    counts = stream.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.sum(present(stream, c).isNull().cast("long")).alias(c) for c in stream.columns])
    writer = (counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(output))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def missing_rates(spark: SparkSession, output: str) -> DataFrame:
    """``column_name, n_rows, n_missing, missing_share`` from the latest counts."""
    row = latest(spark, output, [])
    names = [c for c in row.columns if c != "n_rows"]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_missing"))
                                for c in names]))
    return row.select("n_rows", cells.alias("c")).select(
        "c.column_name", "n_rows", F.col("c.n_missing").cast("bigint").alias("n_missing"),
        (F.col("c.n_missing") / F.col("n_rows")).alias("missing_share"))
