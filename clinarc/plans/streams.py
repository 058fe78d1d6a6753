"""Streaming jobs run over a folder of tables, each to completion.

Each function streams one table of the folder as arriving files (``availableNow``:
everything present is processed, in as many micro-batches as the source allows, then
the query stops), writes under a fresh folder below ``spark.checkpoint.dir`` and
returns the table the job maintains.  The ``*_SQL`` constants state the final table in
DuckDB SQL over the raw table views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.plans.claims import HIGH_PAID_CLAIMS_SQL, PAYER_TOTALS_SELECT
from clinarc.plans.labs import HIGH_RISK_RESULTS_SQL
from clinarc.plans.patient_sql import WAREHOUSE_CLEANED_SQL, date_class
from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA
from clinarc.session import table_path, work_dir
from clinarc.streaming import jobs
from clinarc.streaming.sinks import run_until_idle
from clinarc.streaming.sources import claims_stream, lab_results_stream, patient_records_stream


#: Files of a micro-batch at most; a backlog is worked off in several.
FILES_PER_BATCH = 1000


def arriving(root: str, name: str) -> str:
    """Glob matching the files of table ``name`` in ``root`` (a file or a folder of files)."""
    return table_path(root, name) + "*"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def claims_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the claims into a claims table; the table ends up holding every input row."""
    location, ckpt = _folders(spark, "claims_stream_ingest")
    arriving_claims = claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH)
    run_until_idle(jobs.start_claims_ingest(arriving_claims, location, ckpt))
    return jobs.read_ingested_claims(spark, location)


CLAIMS_STREAM_INGEST_SQL = "SELECT * FROM pharmacy_claims"


def lab_results_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream lab results into a results table, one row per LabTestID."""
    out, ckpt = _folders(spark, "lab_results_stream_ingest")
    run_until_idle(jobs.start_lab_results_ingest(lab_results_stream(spark, arriving(root, "lab_results"), FILES_PER_BATCH), out, ckpt))
    return jobs.read_appended(spark, out, LAB_SCHEMA)


LAB_RESULTS_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM lab_results"


def claims_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream claims with retransmitted copies dropped."""
    out, ckpt = _folders(spark, "claims_dedup_stream")
    run_until_idle(jobs.start_claims_dedup(claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH), out, ckpt))
    return jobs.read_appended(spark, out, CLAIM_SCHEMA)


CLAIMS_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM pharmacy_claims"


def claims_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream claims into a table keyed by ClaimID holding each claim's newest version."""
    log, ckpt = _folders(spark, "claims_latest_upsert")
    run_until_idle(jobs.start_claims_upsert(claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH), log, ckpt))
    return jobs.read_current_claims(spark, log)


CLAIMS_LATEST_UPSERT_SQL = (
    "SELECT DISTINCT * FROM pharmacy_claims c WHERE SubmittedAt = (SELECT max(SubmittedAt) FROM pharmacy_claims d WHERE d.ClaimID = c.ClaimID)"
)


def payer_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running paid totals per payer over the claims stream."""
    log, ckpt = _folders(spark, "payer_totals_stream")
    run_until_idle(jobs.start_payer_totals(claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH), log, ckpt))
    return jobs.read_payer_totals(spark, log)


PAYER_TOTALS_STREAM_SQL = PAYER_TOTALS_SELECT


def high_paid_claims_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for arriving claims paid strictly more than 250."""
    out, ckpt = _folders(spark, "high_paid_claims_stream")
    run_until_idle(jobs.start_high_paid_alerts(claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH), out, ckpt))
    return jobs.read_appended(spark, out, _HIGH_PAID_SCHEMA)


HIGH_PAID_CLAIMS_STREAM_SQL = HIGH_PAID_CLAIMS_SQL


def high_risk_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for arriving LDL Cholesterol results strictly above 160."""
    out, ckpt = _folders(spark, "high_risk_results_stream")
    run_until_idle(jobs.start_high_risk_alerts(lab_results_stream(spark, arriving(root, "lab_results"), FILES_PER_BATCH), out, ckpt))
    return jobs.read_appended(spark, out, _HIGH_RISK_SCHEMA)


HIGH_RISK_RESULTS_STREAM_SQL = HIGH_RISK_RESULTS_SQL


def weekly_payer_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Weekly paid totals per payer over current claim versions, late claims left out."""
    log, ckpt = _folders(spark, "weekly_payer_totals_stream")
    run_until_idle(jobs.start_weekly_payer_totals(claims_stream(spark, arriving(root, "pharmacy_claims"), FILES_PER_BATCH), log, ckpt))
    return jobs.read_weekly_payer_totals(spark, log)


WEEKLY_PAYER_TOTALS_STREAM_SQL = (
    "SELECT Payer, CAST(FillDate - CAST((isodow(FillDate) - 1) AS INTEGER) AS DATE) AS week_start, "
    "CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid, CAST(count(*) AS BIGINT) AS n_claims "
    f"FROM ({CLAIMS_LATEST_UPSERT_SQL}) c WHERE Payer IS NOT NULL AND NOT (SubmittedAt > CAST(FillDate + INTERVAL 30 DAY AS TIMESTAMP)) "
    "GROUP BY 1, 2"
)


def patient_records_stream_clean(spark: SparkSession, root: str) -> DataFrame:
    """Stream patient records through the warehouse cleaning profile into a patients table."""
    out, ckpt = _folders(spark, "patient_records_stream_clean")
    run_until_idle(jobs.start_patient_cleaning(patient_records_stream(spark, arriving(root, "patient_records"), FILES_PER_BATCH), out, ckpt))
    return jobs.read_appended(spark, out, PATIENT_SCHEMA)


PATIENT_RECORDS_STREAM_CLEAN_SQL = WAREHOUSE_CLEANED_SQL


def ehr_entry_validation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream patient records through the entry checks; the quarantined ones with their issues."""
    location, ckpt = _folders(spark, "ehr_entry_validation_stream")
    run_until_idle(jobs.start_entry_validation(patient_records_stream(spark, arriving(root, "patient_records"), FILES_PER_BATCH), location, ckpt))
    return jobs.read_quarantined_entries(spark, location)


EHR_ENTRY_VALIDATION_STREAM_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY PatientID, DateOfBirth, Gender, ZipCode, PrimaryCondition, AdmissionDate) AS copy FROM patient_records
), judged AS (
    SELECT * EXCLUDE (copy), list_filter([
        CASE WHEN PatientID IS NULL OR DateOfBirth IS NULL OR Gender IS NULL OR ZipCode IS NULL OR PrimaryCondition IS NULL
            OR AdmissionDate IS NULL THEN 'missing' END,
        CASE WHEN copy > 1 THEN 'duplicate' END,
        CASE WHEN Gender NOT IN ('Male', 'Female') THEN 'gender' END,
        CASE WHEN AdmissionDate IS NOT NULL AND {date_class('AdmissionDate')} <> 'DD-MM-YYYY' THEN 'date_format' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM numbered
)
SELECT * FROM judged WHERE len(issues) > 0
"""


def _schema(*fields):
    from pyspark.sql import types as T

    lookup = {f.name: f for f in list(CLAIM_SCHEMA.fields) + list(LAB_SCHEMA.fields)}
    return T.StructType([lookup[f] for f in fields])


_HIGH_PAID_SCHEMA = _schema("ClaimID", "PatientID", "Medication", "Payer", "PaidAmount")
_HIGH_RISK_SCHEMA = _schema("PatientID", "TestResultValue", "CollectionDate", "AbnormalFlag")
