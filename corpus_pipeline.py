"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns the mix, in which a document
stands as often as it is taken (``copy_no`` counts its copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup
from sparkprep.llm.common import materialise
from sparkprep.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language (null, or without a letter); the others get a language where ``lang`` is missing."""
    return language_id.keep_identified(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of texts that share 80% of their five-word shingles or more."""
    return near_dedup.drop_near_copies(docs, similar=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
