"""Shards that all hold the same mixture of sources.

Rows are ranked in a seeded random order within their source, and all rows are then
sorted by fractional rank, (rank - 1/2) / rows of the source.  Any stretch of that order
holds every source in proportion, so cutting it into equal stretches gives shards that
match the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.seeded_order import BLOCKS, group_key, with_running_total


def interleave_shards(
    rows: DataFrame, shards: int, source: str = "source", keys: list[str] | None = None, seed: int = 17
) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (position in the shard, from 0).

    Shard sizes differ by at most one row, and so does each source's share of a shard from
    its even share, up to rounding.  ``keys`` identify a row (default: doc_id); the result
    depends on them, the source and the seed only.  A null source is a source of its own.
    Repeated rows are placed one by one; null keys are ordinary values.  An empty table
    gives an empty result.  Columns already named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keys = keys or ["doc_id"]
    rows = rows.drop("shard", "slot").withColumn("_source", group_key(F.col(source))).withColumn("_one", F.lit(1).cast("long"))
    ranked = with_running_total(rows, "_source", keys, "_one", seed)
    ranked = ranked.withColumn("_stretch", F.expr(f"(2 * _before + 1) * {BLOCKS} div (2 * _total)"))

    # How many rows of a source lie ahead of a stretch follows from the source's size.
    sizes = rows.groupBy("_source").agg(F.sum("_one").alias("_n"))
    ahead = F.expr(f"((2 * _n * _at + {BLOCKS - 1}) div {BLOCKS}) div 2")
    starts = (
        sizes.select("_n", F.explode(F.expr(f"sequence(0L, {BLOCKS - 1}L)")).alias("_at"))
        .groupBy("_at")
        .agg(F.sum(ahead).alias("_start"), F.sum("_n").alias("_all"))
    )
    inside = Window.partitionBy("_stretch").orderBy(
        F.expr("(2 * _before + 1) / (2 * _total)"), "_order", "_source", *keys
    )
    position = F.col("_start") + F.row_number().over(inside) - 1
    return (
        ranked.join(starts, F.col("_stretch") == F.col("_at"))
        .withColumn("_position", position)
        .withColumn("shard", F.expr(f"cast(_position * {shards} div _all as int)"))
        .withColumn("slot", F.expr(f"_position - (shard * _all + {shards - 1}) div {shards}"))
        .drop("_source", "_one", "_order", "_before", "_total", "_stretch", "_at", "_start", "_all", "_position")
    )
