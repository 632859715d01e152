"""Ready-to-run corpus jobs: each takes ``(spark, data_dir)`` and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    language_id,
    language_model,
    main_text,
    merkle,
    mixing,
    near_dedup,
    quality,
    secrets,
    token_counts,
    warc,
)
from sparkprep.llm.common import fold, materialise
from sparkprep.session import fresh_dir, read_table


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each stays."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, ten words in a row."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from profiles fitted on three of four labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    profiles = language_id.fit_profiles(docs.filter("not held_out"))
    return language_id.predict_language(docs, profiles).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85% the same."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, from a model fitted on four of five labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    known = read_table(spark, data_dir, "labels").filter(fold("doc_id", 5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, known))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return token_counts.section_tokens(read_table(spark, data_dir, "documents"), token_counts.read_ranks(tokenizer_dir))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and return the merged index."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, "2026-01-01 00:00:00")
    return warc.merge_index(materialise(warc.read_index(spark, path), "captures")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_main_text(pages))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document under a model that learns from six of seven of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    return language_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, checked against a copy in which one row in seven was altered.

    The altered copy counts one character more; its rows must no longer lead to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    longer = merkle.row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    docs = docs.withColumn("altered", F.when(fold("doc_id", 7) == 0, longer))
    proofs = merkle.manifest(docs, columns, "lang", "doc_id", carry=["altered"])
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return (proofs.withColumn("proof_sha256", merkle.proof_digest(F.col("proof"))).withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with those that only one or two sources hold counted apart."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str, of: str = "kind") -> Column:
        return F.size(F.filter("spans", lambda s: s[of] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count("live", "verdict").alias("n_live"), count("copied", "verdict").alias("n_copied"))
