"""Exact duplicates of whole texts, combined without a hot group.

Copies are merged in three steps, each comparing the full text: inside every
task that reads the table, then per digest and salt, then per digest.  A text
that makes up a third of the table therefore leaves each reading task as one
row, and no task ever holds all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Reading tasks are dealt to this many salts; a text's copies meet in as many tasks first.
SALTS = 16


def _winners(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("content"),
                       F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    salted = (rows.groupBy("text_sha256", "salt", "content")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy("text_sha256", "content")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("content"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """The group of equal texts that each document belongs to.

    One row per input row: the id, ``keep_id`` (the largest id of the group,
    which stays), ``group_size`` (rows), ``kept`` and ``text_sha256``.  A null
    text equals an empty one; rows repeated under one id count as copies that
    share their decision.  Other columns are ignored; an empty table gives no
    rows.
    """
    members = docs.select(F.col(id_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
    return (members.join(_winners(docs, id_col, text_col, salts), "text_sha256")
            .select(id_col, "keep_id", "group_size",
                    F.coalesce(F.col(id_col) == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    All columns are kept.  Of rows repeated under that id with the same text one
    stays; a null id stays only where no copy has an id.
    """
    digest = "_text_digest"
    keep = _winners(docs, id_col, text_col, salts).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("_keep_key"), F.col("text_sha256").alias(digest))
    rows = (docs.withColumn(digest, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
            .withColumn("_keep_key", F.coalesce(F.col(id_col).cast("string"), F.lit(""))))
    return (rows.join(keep, [digest, "_keep_key"], "left_semi")
            .dropDuplicates([digest, "_keep_key"]).drop(digest, "_keep_key"))
