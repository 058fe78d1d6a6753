"""Turn a table of documents into training shards, one stage after the other.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with
the columns of the documents table; the last one adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.llm import decontamination, jaccard_join, mixing, quality_classifier, sharding
from clinarc.llm.queries import SHARDS, read_table
from clinarc.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the co-trained quality classifier rejects."""
    model = quality_classifier.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word runs."""
    return jaccard_join.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; documents of small sources may repeat."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards that share one mixture of sources."""
    return sharding.interleave_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
