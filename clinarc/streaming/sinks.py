"""Restart-safe streaming sinks.

* Append-only outputs use the Parquet file sink: its commit log lists exactly the files
  of committed micro-batches, so a query restarted from its checkpoint neither loses
  nor doubles rows, and readers never see half-written batches.
* Keyed tables (upserts, running totals) use a batch log: ``foreachBatch`` overwrites
  the folder ``query_id=<id>/batch_id=<n>`` of the micro-batch it is given.  A replayed
  batch rewrites the same folder, so replays are idempotent, and a query with another
  checkpoint has folders of its own; readers take the newest entry per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
QUERY_COLUMN = "query_id"


def query_id(batch: DataFrame) -> str:
    """The id of the streaming query a micro-batch belongs to; it lives as long as its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def entry_path(path: str, batch: DataFrame, batch_id: int) -> str:
    """Folder of one micro-batch in a batch log."""
    return f"{path.rstrip('/')}/{QUERY_COLUMN}={query_id(batch)}/{BATCH_COLUMN}={batch_id}"


def start_file_sink(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files at ``output`` with exactly-once commits."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def batch_log_writer(
    path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that overwrites the batch's own folder with the (transformed) batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(entry_path(path, batch, batch_id))

    return write


def start_batch_log(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that records every micro-batch in a batch log at ``path``."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_log_writer(path, transform))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All entries of a batch log with their ``query_id`` and ``batch_id``; empty when nothing was written yet."""
    keys = [T.StructField(QUERY_COLUMN, T.StringType(), False), T.StructField(BATCH_COLUMN, T.LongType(), False)]
    full = T.StructType([*schema.fields, *keys])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest log entry per key, by ``order`` columns then batch id.

    A partial/final ``max_by`` aggregate: each task keeps one entry per key before the
    shuffle, so a key with many entries never gathers them in one place.
    """
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN, QUERY_COLUMN)]
    rank = F.struct(*[F.col(c) for c in order], F.col(BATCH_COLUMN))
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
