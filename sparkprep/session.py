"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.sparkprep.output.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, for checkpoints and job outputs.

    Taken from ``spark.sparkprep.output.dir`` or the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets
    a fresh temporary folder, which is then also set as its checkpoint dir.
    """
    conf = spark.sparkContext.getConf()
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="sparkprep-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_KEY, path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's setting."""
    if not spark.sparkContext.getCheckpointDir():
        base = shared_dir(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a fresh shared folder and read it back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
