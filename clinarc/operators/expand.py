"""Skew-safe building blocks: expanding counted rows and numbering rows in a global order.

* :func:`explode_counts` starts from rows that stand for ``n`` identical copies (the output
  of a ``groupBy(...).count()``, whose partial aggregation already collapsed copies map-side),
  so a group of copies holding a large share of the table never reaches a single task as
  individual rows.  It turns each counted row back into ``n`` rows.  Small counts are
  exploded in place; counts above ``block_rows`` are first cut into blocks of at most
  ``block_rows`` copies, the blocks are spread over the cluster with a fixed-size
  repartition, and only then expanded, so no task emits more than ``block_rows`` copies
  of one hot row.
* :func:`assign_positions` gives every row its 1-based position in a total order
  without a single-partition window: rows are range-partitioned and sorted once, and
  positions are the row's number in its partition plus the rows of all partitions before.
* :func:`salted_join` joins on a key that may be hot: keys holding at least a fixed
  share of the rows (so at most 1/share keys, a proven bound for a broadcast) are
  spread over as many tasks as they hold such shares, and only their partner rows are
  replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.session import work_dir

DEFAULT_BLOCK_ROWS = 1_000_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def explode_counts(
    df: DataFrame,
    count_col: str,
    index_col: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Emit ``count_col`` copies of every row; optionally number them 0..n-1 in ``index_col``.

    ``count_col`` must be a positive integer column.  It is kept in the output.
    """
    n = F.col(count_col).cast("long")
    idx = index_col or "_copy_index"
    small = df.where(n <= block_rows).withColumn(idx, F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))

    blk = "_copy_block"
    blocks = df.where(n > block_rows).withColumn(
        blk, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block_rows).cast("long")))
    )
    spread = blocks.repartition(_shuffle_partitions(df), F.xxhash64(*df.columns, blk))
    big = spread.withColumn(
        idx,
        F.explode(
            F.sequence(F.col(blk) * block_rows, F.least(n, (F.col(blk) + 1) * block_rows) - 1)
        ),
    ).drop(blk)

    out = small.unionByName(big)
    return out if index_col else out.drop(idx)


def assign_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: 1..n following ``order``; identical rows take consecutive positions.

    ``order`` must be a total order on distinct rows (it may leave only exact copies tied).
    The rows are written with a number each before they are sorted, which splits large groups
    of copies and makes a repeated task deal its rows as the first time.  The sort is the only
    shuffle.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "positions")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rows = written("rows", df.withColumn("_row", F.monotonically_increasing_id()))
    ranged = rows.repartitionByRange(_shuffle_partitions(df), *order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
    # The upper bits hold the partition's number, the lower 33 the row's number in it.
    placed = written("sorted", ranged.withColumn("_at", F.monotonically_increasing_id()))
    part, number = F.shiftrightunsigned("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)

    totals = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per partition: a fixed, small input, so a single-partition window is fine.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(*df.columns, (F.col("_before") + number + 1).alias(position_col))


def _hot_counts(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """(key, _shares): keys with at least ``min_share`` of the rows, and how many such shares they hold."""
    if min_share <= 0:
        raise ValueError("min_share must be above 0")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total")).scalar()
    hot = counts.where(F.col(key).isNotNull() & (F.col("_rows") >= total * F.lit(min_share)))
    return hot.select(key, F.ceil(F.col("_rows") / (total * F.lit(min_share))).cast("int").alias("_shares"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df`` (never more than 1/min_share keys).

    One aggregation of the key column (map-side partial counts); the row total is the sum
    of those counts, taken as a scalar subquery.  The result is small by construction,
    so it may be broadcast; a share of zero, which would lift that bound, is refused.
    """
    return _hot_counts(df, key, min_share).select(key)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float = 0.001,
    salts: int = 1000,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``key`` that spreads the rows of hot keys in proportion to their number.

    A hot key with n times ``min_share`` of the rows of ``big`` is joined by n tasks, at most
    ``salts``; its rows of ``small`` are replicated once for each.  All other rows are joined as
    usual.  A row's task follows from its values, so a repeated task deals its rows as the
    first time.  ``how`` may be "inner" or "left" (``big`` on the left).

    Hot keys are counted in ``big``, which computes it once more.  Where ``big`` comes from an
    aggregation or a join, pass the table it was made from as ``counted``: that only reads the
    key column, and only the spread of the rows depends on it, never the result.
    """
    hot = F.broadcast(_hot_counts(big if counted is None else counted, key, min_share).select(key, F.least("_shares", F.lit(salts)).alias("_salts")))
    salted = big.join(hot, key, "left").withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*big.columns), "_salts").cast("int"), F.lit(0)))
    copied = small.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
    return salted.drop("_salts").join(copied.drop("_salts"), [key, "_salt"], how).drop("_salt")
