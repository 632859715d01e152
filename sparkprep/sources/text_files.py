"""Folders of text files, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, folder: str, extension: str = "txt",
                id_type: str = "bigint") -> DataFrame:
    """``doc_id, text``: one row per ``*.<extension>`` file, keyed by file stem.

    Files are read whole as UTF-8, line breaks included.  Spark's file scan
    skips zero-length files, so those are added from the scan's own file
    listing with an empty text.
    """
    pattern = f"*.{extension}"
    scan = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    stem = F.regexp_extract(F.url_decode(F.col("name")), rf"^(.*)\.{extension}$", 1)
    read = scan.select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("text"))
    listed = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in scan.inputFiles()], "name string")
    empty = listed.join(read.select("name"), "name", "left_anti").withColumn("text", F.lit(""))
    both = read.unionByName(empty)
    return both.select(stem.cast(id_type).alias("doc_id"), "text")
