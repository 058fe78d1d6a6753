"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.session import work_dir


#: A node with more than this share of the edges meets its smallest neighbour by broadcast;
#: there are fewer than 1,000 such nodes.
HOT_SHARE = 0.001


def _hang(edges: DataFrame, total: int, path: str) -> DataFrame:
    """The edges (a, b) with the smallest neighbour ``low`` of their node a; ``total`` bounds their number.

    The edges of a node with very many neighbours stay spread over all tasks.
    """
    edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).write.parquet(path)
    low = edges.sparkSession.read.schema(edges.select("a", F.col("b").alias("low"), F.lit(0).cast("long").alias("n")).schema).parquet(path)
    hot = low.where(F.col("n") > HOT_SHARE * total).select("a", F.col("low").alias("_hot"))
    rest = low.where(F.col("n") <= HOT_SHARE * total).select("a", "low")
    joined = edges.join(F.broadcast(hot), "a", "left")
    common = joined.where("_hot IS NOT NULL").select("a", "b", F.col("_hot").alias("low"))
    return common.unionByName(joined.where("_hot IS NULL").drop("_hot").join(rest, "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of the edges (a, b), root being its smallest node.

    Each round hangs all larger neighbours of a node on its smallest one, then all smaller
    neighbours; edges only ever decrease in number.  Every step is written, so plans stay
    small however many rounds there are, and a lost executor costs one step.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(100):
        edges = written(edges, f"{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        pulled = _hang(edges.union(edges.select("b", "a")), 2 * now[0], f"{folder}/{turn}-all")
        larger = pulled.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        larger = written(larger, f"{turn}-larger")
        # Every edge gives at most one of the larger ones, so now[0] bounds their number from above.
        moved = _hang(larger, now[0], f"{folder}/{turn}-smaller")
        edges = moved.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
    raise RuntimeError("connected components did not settle in 100 rounds")
