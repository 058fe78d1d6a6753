"""Counted-row expansion and global positions, against brute force, with hot groups of copies."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinarc.operators.expand import assign_positions, explode_counts, hot_keys


def test_explode_counts_matches_repetition(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 25), ("d", 3)], "k string, n long")
    out = explode_counts(df, "n", index_col="i", block_rows=4)
    got = Counter((r["k"], r["i"]) for r in out.collect())
    want = Counter((k, i) for k, n in [("a", 1), ("b", 7), ("c", 25), ("d", 3)] for i in range(n))
    assert got == want


def test_explode_counts_spreads_big_groups(spark):
    df = spark.createDataFrame([("hot", 40)], "k string, n long")
    out = explode_counts(df, "n", block_rows=5).withColumn("p", F.spark_partition_id())
    per_task = Counter(r["p"] for r in out.collect())
    assert sum(per_task.values()) == 40
    assert max(per_task.values()) < 40


def _brute_positions(rows, key):
    ordered = sorted(rows, key=key)
    return Counter((*r, i + 1) for i, r in enumerate(ordered))


def test_positions_with_copies_and_ties(spark):
    # A hot group of identical rows, ties on the first key and nulls.
    rows = [("p1", "t1", 5)] * 30 + [("p1", "t0", 5), ("p0", None, 1), (None, "t9", 2), ("p2", "t1", 7), ("p1", "t1", 4)]
    df = spark.createDataFrame(rows, "a string, b string, v int")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = assign_positions(df, order)
    positions = sorted(r["position"] for r in got.collect())
    assert positions == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((x is not None, x) for x in r)

    assert Counter(tuple(r) for r in got.collect()) == _brute_positions(rows, key)


def test_positions_descending_measure(spark):
    rows = [("Private", 10), ("Medicare", 10), ("Medicaid", 30), ("Self-Pay", 1)]
    df = spark.createDataFrame(rows, "payer string, total int")
    got = assign_positions(df, [F.col("total").desc(), F.col("payer").asc()])
    assert [r["payer"] for r in got.orderBy("position").collect()] == ["Medicaid", "Medicare", "Private", "Self-Pay"]


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.col("a").asc(), F.col("b").asc()]
    one = Counter(tuple(r) for r in assign_positions(df.repartition(1), order).collect())
    many = Counter(tuple(r) for r in assign_positions(df.repartition(13), order).collect())
    assert one == many


def test_positions_split_copies_with_one_shuffle(spark):
    """A table of one repeated row is sorted by several tasks."""
    found = assign_positions(spark.range(4000).selectExpr("'same' AS a"), [F.col("a")])
    sizes = [spark.read.parquet(file).count() for file in found.inputFiles()]
    assert sum(sizes) == 4000 and max(sizes) < 2500
    assert sorted(r["position"] for r in found.collect()) == list(range(1, 4001))


def test_hot_keys_get_tasks_in_proportion(spark):
    from clinarc.operators import expand

    rows = spark.range(1000).selectExpr("CASE WHEN id < 500 THEN 'half' WHEN id < 600 THEN 'tenth' ELSE cast(id AS string) END AS k", "id")
    assert dict(map(tuple, expand._hot_counts(rows, "k", 0.02).collect())) == {"half": 25, "tenth": 5}


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "a string")
    assert assign_positions(df, [F.col("a")]).count() == 0


def test_salted_join_equals_plain_join(spark):
    from clinarc.operators.expand import hot_keys, salted_join

    # One hot key holding most of the big side, a key missing on the small side, a null key.
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold", 1), ("cold", 2), ("orphan", 3), (None, 4)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), ("lonely", "d")], "k string, s string")
    assert [r["k"] for r in hot_keys(big, "k", 0.1).collect()] == ["hot"]
    for how in ("inner", "left"):
        got = Counter(tuple(r) for r in salted_join(big, small, "k", how, min_share=0.1, salts=8).select("k", "v", "s").collect())
        want = Counter(tuple(r) for r in big.join(small, "k", how).select("k", "v", "s").collect())
        assert got == want
    assert salted_join(big, small, "k", min_share=0.1, salts=8).where("k = 'hot'").count() == 600


def test_hot_patient_of_the_lab_table_is_salted(spark, mid_root):
    from pyspark.sql import functions as F

    from clinarc.operators.expand import hot_keys, salted_join
    from clinarc.sources.tables import lab_results, patient_records

    labs = lab_results(spark, mid_root).select("PatientID", "LabTestID")
    counts = labs.groupBy("PatientID").count().orderBy(F.col("count").desc()).limit(1).collect()[0]
    hot = {r["PatientID"] for r in hot_keys(labs, "PatientID", 0.01).collect()}
    assert counts["PatientID"] in hot and len(hot) <= 100
    patients = patient_records(spark, mid_root).select("PatientID").distinct()
    joined = salted_join(labs, patients, "PatientID", salts=8).withColumn("p", F.spark_partition_id())
    hot_rows = joined.where(F.col("PatientID") == counts["PatientID"])
    # At this size Spark would broadcast the patients and merge the small shuffle
    # partitions again; turn both off to see the shuffled join a large table gets.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert hot_rows.count() == counts["count"]
        assert hot_rows.select("p").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_keys_refuse_an_unbounded_share(spark):
    with pytest.raises(ValueError, match="min_share"):
        hot_keys(spark.range(3), "id", 0)
