"""Queries that apply the operators of this package to whole tables.

Each function takes (spark, folder of Parquet tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from clinarc.session import table_path, work_dir

SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards that share one mixture of sources.

    Row counts of shards differ by at most one (law ``rows``); a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.interleave_shards(docs, SHARDS, keys=["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture with source weights 5, 2, 1, ... takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(docs)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs).drop("text")
    family = "array_distinct(transform(phrases, x -> x.label))"
    detected = "transform(detections, x -> x.label)"
    strengths = "transform(detections, x -> x.strength)"
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.expr("cast(array_min(transform(phrases, x -> x.start)) AS long)").alias("first_word"),
        F.expr("cast(array_max(transform(phrases, x -> x.start)) AS long)").alias("last_word"),
        F.expr(f"array_join(array_sort({family}), ',')").alias("base_labels"),
        F.expr(f"array_join(array_sort(array_union({family}, {detected})), ',')").alias("labels"),
        F.expr(f"coalesce(array_max({strengths}), 0D)").alias("score"),
    )


#: Hosts and paths judged by hand.
URL_POLICY = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.train_default(spark), URL_POLICY)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, failed rules and the current policy's verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(docs), version=2)
    base = F.col("failures").bitwiseAND(quality_rules.policy_mask(1)) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failures"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from both views, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.train_quality(docs, read_table(spark, folder, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", F.col("quality").alias("score"), "kept", F.col("views.content").alias("content_score"), F.col("views.metadata").alias("metadata_score")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they cover."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.find_leaks(docs, benchmark).select("doc_id", F.col("item_id").cast("long").alias("item_id"), "coverage", "tiles")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word runs are at least 90 per cent similar."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records and list what the archives hold when read back."""
    root = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), root)
    return warc.read_archives(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again.

    ``rank_file`` defaults to the vocabulary for many languages in the folder TOKENIZER_DIR.
    """
    ranks = Path(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).read_bytes()
    docs = read_table(spark, folder, "documents").select("doc_id", byte_bpe.token_ids("text", ranks).alias("ids"))
    # The generator keeps the encoder from running again for every use of its result.
    return docs.select("doc_id", F.explode(F.array("ids")).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded_bytes("ids", ranks), 256).alias("decoded_sha256"),
    )
