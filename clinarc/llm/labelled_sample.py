"""Bounded, reproducible samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, seed: int = 5) -> DataFrame:
    """Documents with a known label, at most ``limit`` of them, chosen by seeded hash of doc_id.

    Only the chosen ids are sorted and broadcast; rows without an id, a label or with
    repeated ids beyond the first label are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.join(F.broadcast(chosen), "doc_id")
