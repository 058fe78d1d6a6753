"""Publishing sets of tables to the Spark catalog and querying them with SQL.

Each publication is a snapshot of all tables of the set.  Its files are written beside those
of earlier snapshots, and one catalog entry says which snapshot is current.  The tables that
readers name are views of the current one, so all of them change together, and a run that
stops halfway changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The view that names the current snapshot, and the ending of the tables that hold all of them.
CURRENT = "published_snapshot"
STORE = "_snapshots"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_tables(
    frames: Mapping[str, DataFrame], location: str, source: str = "", fingerprint: str = "", bucket_by: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish all named DataFrames as one snapshot and report (table_name, row_count).

    The first publication of a table fixes its columns and its place below ``location``.
    Tables in ``bucket_by`` are stored by the hash of that column: joins of two of them on it
    need no shuffle.  ``source`` and ``fingerprint`` are kept with the snapshot, see
    :func:`published_source`.  Files of earlier snapshots stay for readers that still use them;
    :func:`old_snapshots` names those that may go.
    """
    version = uuid.uuid4().hex
    spark = next(iter(frames.values())).sparkSession
    for name in frames:
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
            raise ValueError(f"{name} is a table that was not published here; drop or rename it first")
    for name, df in frames.items():
        _write_snapshot(df, name, f"{location.rstrip('/')}/{name}/{version}", version, (bucket_by or {}).get(name))

    # All files are complete: this one statement makes them current.
    columns = zip((version, source, fingerprint), ("snapshot", "source", "fingerprint"), strict=True)
    spark.sql(f"CREATE OR REPLACE VIEW {CURRENT} AS SELECT " + ", ".join(f"{_quoted(value)} AS {name}" for value, name in columns))
    for name, df in frames.items():
        if not spark.catalog.tableExists(name):
            listed = ", ".join(f"`{c}`" for c in df.columns)
            spark.sql(f"CREATE VIEW {name} AS SELECT {listed} FROM {name + STORE} WHERE snapshot = (SELECT snapshot FROM {CURRENT})")
    counts = [spark.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in frames]
    return reduce(DataFrame.unionByName, counts)


def _write_snapshot(df: DataFrame, name: str, path: str, version: str, bucket_column: str | None) -> None:
    """Add the rows of ``df`` to the table of all snapshots, which is created at ``path`` if missing."""
    spark, store = df.sparkSession, name + STORE
    exists = spark.catalog.tableExists(store)
    rows = df.withColumn("snapshot", F.lit(version))
    if bucket_column:
        described = spark.sql(f"DESCRIBE EXTENDED {store}").collect() if exists else []
        known = [int(row["data_type"]) for row in described if row["col_name"] == "Num Buckets"]
        buckets = known[0] if known else int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Dealt like the buckets, so that each of them is one file.
        writer = rows.repartition(buckets, bucket_column).write.bucketBy(buckets, bucket_column)
    else:
        writer = rows.write
    if not exists:
        writer = writer.option("path", path)
    writer.format("parquet").mode("append").partitionBy("snapshot").saveAsTable(store)


def published_source(spark: SparkSession) -> tuple[str, str] | None:
    """Source and fingerprint of the current snapshot; None before the first publication."""
    if not spark.catalog.tableExists(CURRENT):
        return None
    row = spark.table(CURRENT).first()
    return row["source"], row["fingerprint"]


def old_snapshots(spark: SparkSession, name: str) -> list[str]:
    """Folders of a table's snapshots that are no longer current, for whoever cleans the storage."""
    old = spark.table(name + STORE).where(F.col("snapshot") != spark.table(CURRENT).first()["snapshot"])
    folder = F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]*$", 1)
    return sorted(row[0] for row in old.select(folder).distinct().collect())


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when files below the paths are added, removed or replaced.

    Names, sizes and times are compared; the contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    own = F.xxhash64("path", "length", F.col("modificationTime").cast("long"))
    row = files.agg(F.count("*"), F.bit_xor(own), F.sum("length")).first()
    return ":".join(map(str, row))


def run_sql(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run Spark SQL (named parameters as ``:name``) over the published tables."""
    return spark.sql(sql, args=dict(args) if args else None)
