"""Exact running totals in a seeded random order, without a single-task sort.

Rows are dealt into hash blocks; block totals give every block its start, and only the
rows of one block are sorted together.  A group holding most of the table is therefore
spread over as many tasks as there are blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the seeded hash that name a block: 4,096 blocks in each group.  With ten
#: billion rows in a group a block holds about two million.
BLOCK_BITS = 12
BLOCKS = 1 << BLOCK_BITS


def group_key(column: Column) -> Column:
    """A never-null text key that keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def with_running_total(rows: DataFrame, group: str, keys: list[str], value: str, seed: int) -> DataFrame:
    """Add _order (seeded hash), _before (total of the rows ahead in the group) and _total.

    ``group`` must not hold nulls; ``keys`` tell rows apart, rows equal in all of them are
    interchangeable.
    """
    placed = rows.withColumn("_order", F.xxhash64(F.lit(seed), *keys)).withColumn(
        "_block", F.shiftrightunsigned("_order", 64 - BLOCK_BITS)
    )
    in_group = Window.partitionBy("_in")
    ahead = in_group.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy(F.col(group).alias("_in"), F.col("_block").alias("_at"))
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_in",
            "_at",
            F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"),
            F.sum("_sum").over(in_group).alias("_total"),
        )
    )
    inside = (
        Window.partitionBy(group, "_block")
        .orderBy("_order", *keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.join(blocks, (F.col(group) == F.col("_in")) & (F.col("_block") == F.col("_at")))
        .withColumn("_before", F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_in", "_at", "_start", "_block")
    )
