"""Structured Streaming jobs over arriving claims, lab results and patient records.

Each ``start_*`` function takes a streaming DataFrame and the output and checkpoint
locations, starts the query and returns it; each ``read_*`` function returns the
current table a job maintains.  Restarting a stopped query from the same checkpoint
continues where it left off, without losing or doubling rows.

Deduplication that must hold "however late a copy arrives" keeps every key in the state
store (RocksDB when configured), partitioned across the cluster by key; nothing relies
on a watermark that would drop late rows.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinarc.functions.dates import CLASS_DAY_FIRST, date_class, monday_on_or_before
from clinarc.operators import claims as claim_ops
from clinarc.operators import labs as lab_ops
from clinarc.operators.expand import explode_counts
from clinarc.plans.profiles import clean_patients_warehouse
from clinarc.schemas import ALLOWED_GENDERS, CLAIM_SCHEMA, LATE_CLAIM_DAYS, PATIENT_SCHEMA, TOTAL
from clinarc.streaming.sinks import (
    entry_path,
    latest_per_key,
    query_id,
    read_batch_log,
    start_batch_log,
    start_file_sink,
)


# --- append-only outputs ------------------------------------------------------------

def _same_columns(found: T.StructType, expected: T.StructType) -> bool:
    """Same column names in the same order with the same types (nullability aside)."""
    return [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in expected.fields]


REJECTED_FILE_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("found_schema", T.StringType())]
)


def readable_path(uri: str) -> str:
    """A file's path for a reader: the source reports it URL-encoded, and readers expand globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def schema_checked_writer(table: str, rejected: str, schema: T.StructType):
    """``foreachBatch`` function over arriving file paths: load files that have ``schema``, list the others.

    The micro-batch holds the paths of the files that arrived (at most the files per
    trigger).  Each file's own schema is compared with the declared one, so a file with a
    missing, extra, renamed or retyped column is rejected whole instead of being read as
    nulls or failing the stream; the accepted files are read with the declared schema by
    the cluster.  Both outputs are written to the batch's own folder, so a replayed
    batch rewrites exactly the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = [], []
        for row in batch.distinct().collect():
            path = readable_path(row["path"])
            found = spark.read.parquet(path).schema
            (good if _same_columns(found, schema) else bad).append((path, found.simpleString()))
        if good:
            rows = spark.read.schema(schema).parquet(*[p for p, _ in good])
            rows.write.mode("overwrite").parquet(entry_path(table, batch, batch_id))
        if bad:
            spark.createDataFrame(bad, REJECTED_FILE_SCHEMA).write.mode("overwrite").parquet(entry_path(rejected, batch, batch_id))

    return write


def start_claims_ingest(claims: DataFrame, location: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving claim file with the claims schema, unchanged, to the claims table.

    The stream only carries the paths of arriving files (no data column is decoded, so a
    retyped file cannot fail it); rows land in ``location/table``, and files whose schema
    differs are listed in ``location/rejected_files`` with none of their rows loaded.
    """
    writer = schema_checked_writer(f"{location}/table", f"{location}/rejected_files", CLAIM_SCHEMA)
    paths = claims.select(F.col("_metadata.file_path").alias("path"))
    return (
        paths.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_ingested_claims(spark: SparkSession, location: str) -> DataFrame:
    """The claims table of :func:`start_claims_ingest`."""
    return read_batch_log(spark, f"{location}/table", CLAIM_SCHEMA).drop("query_id", "batch_id")


def read_rejected_files(spark: SparkSession, location: str) -> DataFrame:
    """Files :func:`start_claims_ingest` rejected, with the schema they had."""
    return read_batch_log(spark, f"{location}/rejected_files", REJECTED_FILE_SCHEMA).drop("query_id", "batch_id")


def start_lab_results_ingest(labs: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving lab results, dropping resent copies of a LabTestID whenever they arrive."""
    return start_file_sink(labs.dropDuplicates(["LabTestID"]), output, checkpoint, trigger)


def start_claims_dedup(claims: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append first-seen claim rows; retransmitted copies (same ClaimID and SubmittedAt) are dropped."""
    return start_file_sink(claims.dropDuplicates(["ClaimID", "SubmittedAt"]), output, checkpoint, trigger)


def start_high_paid_alerts(claims: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert row for each arriving claim paid strictly more than 250."""
    return start_file_sink(claim_ops.high_paid_claims(claims), output, checkpoint, trigger)


def start_high_risk_alerts(labs: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append an alert row for each arriving LDL Cholesterol result strictly above 160."""
    alerts = lab_ops.high_risk_results(lab_ops.labs_for_test(labs))
    return start_file_sink(alerts, output, checkpoint, trigger)


def start_patient_cleaning(patients: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean arriving patient records by the warehouse profile into the patients table.

    Copies are recognised across micro-batches by the stateful deduplication; the rest
    of the profile is per-row.
    """
    return start_file_sink(clean_patients_warehouse(patients), output, checkpoint, trigger)


def read_appended(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file-sink table."""
    return spark.read.schema(schema).parquet(output)


ENTRY_ISSUES_SCHEMA = T.StructType([*PATIENT_SCHEMA.fields, T.StructField("issues", T.ArrayType(T.StringType(), False))])


def entry_checker(accepted: str, quarantine: str):
    """``foreachBatch`` function: write records without issues to one batch log, the others to another.

    Equal records are counted first and looked up among those of earlier batches, so of all
    copies exactly one is not a duplicate.  Both writes replace the batch's own folder, so a
    replayed batch writes the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, PATIENT_SCHEMA.fieldNames()
        logs = [read_batch_log(spark, path, PATIENT_SCHEMA) for path in (accepted, quarantine)]
        earlier = logs[0].union(logs[1]).where((F.col("query_id") != query_id(batch)) | (F.col("batch_id") < batch_id))
        seen = earlier.groupBy(*columns).agg(F.lit(True).alias("_seen")).alias("s")
        new = batch.groupBy(*columns).agg(F.count("*").alias("_n")).alias("n")
        same = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in columns])
        known = new.join(seen, same, "left").select("n.*", F.col("_seen").isNotNull().alias("_known"))
        issues = {
            "missing": reduce(or_, [F.col(c).isNull() for c in columns]),
            "duplicate": F.col("_known") | (F.col("_copy") > 0),
            "gender": ~F.col("Gender").isin(*ALLOWED_GENDERS),
            "date_format": F.col("AdmissionDate").isNotNull() & (date_class("AdmissionDate") != CLASS_DAY_FIRST),
        }
        found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()]))
        judged = explode_counts(known, "_n", index_col="_copy").select(*columns, found.alias("issues")).persist()
        judged.where(F.size("issues") == 0).select(*columns).write.mode("overwrite").parquet(entry_path(accepted, batch, batch_id))
        judged.where(F.size("issues") > 0).write.mode("overwrite").parquet(entry_path(quarantine, batch, batch_id))
        judged.unpersist()

    return write


def start_entry_validation(patients: DataFrame, location: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Check patient records as they are entered: ``location/accepted`` and ``location/quarantine`` share them all."""
    return (
        patients.writeStream.foreachBatch(entry_checker(f"{location}/accepted", f"{location}/quarantine"))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_accepted_entries(spark: SparkSession, location: str) -> DataFrame:
    """Records of :func:`start_entry_validation` without issues."""
    return read_batch_log(spark, f"{location}/accepted", PATIENT_SCHEMA).drop("query_id", "batch_id")


def read_quarantined_entries(spark: SparkSession, location: str) -> DataFrame:
    """Records of :func:`start_entry_validation` with their issues."""
    return read_batch_log(spark, f"{location}/quarantine", ENTRY_ISSUES_SCHEMA).drop("query_id", "batch_id")


# --- keyed tables -------------------------------------------------------------------

def start_claims_upsert(claims: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving claims into a table keyed by ClaimID, newest SubmittedAt winning.

    Each micro-batch is reduced to the newest version per ClaimID and recorded in a
    batch log; :func:`read_current_claims` merges the log on read, so versions that
    arrive out of order, or twice, still leave the newest one.
    """
    return start_batch_log(claims, log, checkpoint, transform=lambda b, _: claim_ops.current_claim_versions(b), trigger=trigger)


def read_current_claims(spark: SparkSession, log: str) -> DataFrame:
    """The current version of every claim in an upsert log."""
    entries = read_batch_log(spark, log, CLAIM_SCHEMA)
    current = latest_per_key(entries, ["ClaimID"], ["SubmittedAt"])
    return current.select(*CLAIM_SCHEMA.fieldNames())


PAYER_TOTAL_SCHEMA = T.StructType([T.StructField("Payer", T.StringType()), T.StructField("total_paid", TOTAL)])


def start_payer_totals(claims: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running paid totals per payer; each micro-batch records the totals it changed.

    The running sums live in the checkpoint, so one log belongs to one checkpoint: a batch of
    another query is refused instead of hiding or doubling the totals already there.
    """

    def own_log(batch: DataFrame, batch_id: int) -> DataFrame:
        others = read_batch_log(batch.sparkSession, log, PAYER_TOTAL_SCHEMA).where(F.col("query_id") != query_id(batch))
        if not others.isEmpty():
            raise ValueError(f"{log} holds the totals of another checkpoint; use a new folder")
        return batch

    totals = claims.where(F.col("Payer").isNotNull()).groupBy("Payer").agg(F.sum("PaidAmount").cast(TOTAL).alias("total_paid"))
    return start_batch_log(totals, log, checkpoint, output_mode="update", transform=own_log, trigger=trigger)


def read_payer_totals(spark: SparkSession, log: str) -> DataFrame:
    """Current running total per payer (0.00 for payers whose amounts are all null)."""
    latest = latest_per_key(read_batch_log(spark, log, PAYER_TOTAL_SCHEMA), ["Payer"], [])
    return latest.select("Payer", F.coalesce(F.col("total_paid"), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total_paid"))


# --- weekly totals over current claim versions --------------------------------------

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("ClaimID", T.StringType()),
        T.StructField("SubmittedAt", T.TimestampNTZType()),
        T.StructField("Payer", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("counted", T.BooleanType()),
    ]
)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("Payer", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("d_amount", TOTAL),
        T.StructField("d_count", T.LongType()),
    ]
)


def claim_versions(claims: DataFrame, limit_days: int = LATE_CLAIM_DAYS) -> DataFrame:
    """What a claim version contributes to the weekly totals: payer, week, amount, and whether it counts."""
    return claims.select(
        "ClaimID",
        "SubmittedAt",
        "Payer",
        monday_on_or_before("FillDate").alias("week_start"),
        F.coalesce(F.col("PaidAmount"), F.lit(0).cast("decimal(12,2)")).alias("amount"),
        (F.col("Payer").isNotNull() & ~claim_ops.is_late(limit_days)).alias("counted"),
    )


def _newest(versions: DataFrame) -> DataFrame:
    """Newest version per ClaimID (rows sharing ClaimID and SubmittedAt are copies)."""
    others = [c for c in versions.columns if c != "ClaimID"]
    picked = versions.groupBy("ClaimID").agg(F.max_by(F.struct(*others), F.col("SubmittedAt")).alias("_v"))
    return picked.select("ClaimID", *[F.col("_v")[c].alias(c) for c in others])


def version_deltas(batch_versions: DataFrame, earlier_versions: DataFrame) -> DataFrame:
    """Weekly total changes when a batch's claim versions replace the current ones.

    For every claim whose newest version in the batch is newer than its current one,
    the current version's contribution is retracted and the new one's added.  Older or
    equal versions arriving late change nothing.
    """
    new = _newest(batch_versions).alias("n")
    old = _newest(earlier_versions.join(batch_versions.select("ClaimID").distinct(), "ClaimID", "left_semi")).alias("o")
    paired = new.join(old, F.col("n.ClaimID") == F.col("o.ClaimID"), "left")
    replaces = F.col("o.ClaimID").isNull() | (F.col("n.SubmittedAt") > F.col("o.SubmittedAt"))
    retract = paired.where(replaces & F.col("o.ClaimID").isNotNull() & F.col("o.counted")).select(
        F.col("o.Payer").alias("Payer"), F.col("o.week_start").alias("week_start"),
        (-F.col("o.amount")).alias("d_amount"), F.lit(-1).cast("long").alias("d_count"),
    )
    insert = paired.where(replaces & F.col("n.counted")).select(
        F.col("n.Payer").alias("Payer"), F.col("n.week_start").alias("week_start"),
        F.col("n.amount").alias("d_amount"), F.lit(1).cast("long").alias("d_count"),
    )
    return (
        retract.unionByName(insert)
        .groupBy("Payer", "week_start")
        .agg(F.sum("d_amount").cast(TOTAL).alias("d_amount"), F.sum("d_count").cast("long").alias("d_count"))
    )


def weekly_totals_writer(version_log: str, delta_log: str, limit_days: int = LATE_CLAIM_DAYS):
    """``foreachBatch`` function: record the batch's total changes, then its claim versions.

    Only versions of earlier batches and of other queries are consulted, so claims replayed from a
    new checkpoint change nothing, and both writes overwrite the batch's
    own folder, so a replayed batch produces exactly the same entries.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = claim_versions(batch, limit_days)
        earlier = read_batch_log(spark, version_log, VERSION_SCHEMA).where(
            (F.col("query_id") != query_id(batch)) | (F.col("batch_id") < batch_id)
        )
        deltas = version_deltas(versions, earlier.drop("query_id", "batch_id"))
        deltas.write.mode("overwrite").parquet(entry_path(delta_log, batch, batch_id))
        _newest(versions).write.mode("overwrite").parquet(entry_path(version_log, batch, batch_id))

    return write


def start_weekly_payer_totals(
    claims: DataFrame, location: str, checkpoint: str, limit_days: int = LATE_CLAIM_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Weekly paid totals per payer over current claim versions, late claims left out.

    Every micro-batch looks up the current versions of its claims among earlier
    batches, writes retract/insert changes per (payer, week) and records its own
    versions; everything runs in the JVM.
    """
    writer = weekly_totals_writer(f"{location}/versions", f"{location}/deltas", limit_days)
    return (
        claims.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_weekly_payer_totals(spark: SparkSession, location: str) -> DataFrame:
    """Current weekly totals: the sum of all recorded changes; emptied weeks are left out."""
    deltas = read_batch_log(spark, f"{location}/deltas", DELTA_SCHEMA)
    return (
        deltas.groupBy("Payer", "week_start")
        .agg(F.sum("d_amount").cast(TOTAL).alias("total_paid"), F.sum("d_count").cast("long").alias("n_claims"))
        .where(F.col("n_claims") > 0)
    )
