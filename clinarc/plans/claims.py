"""Pharmacy-claims jobs: reimbursement totals, high-payment listings, lateness and audit.

Claims are read as stored, without cleaning or deduplication.  Each ``*_SQL`` constant
states the same result in DuckDB SQL over a ``pharmacy_claims`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import audit, claims as ops
from clinarc.operators.expand import assign_positions
from clinarc.operators.relational import preview_rows as _preview
from clinarc.operators.relational import project_columns as _project
from clinarc.schemas import CLAIM_COLUMNS
from clinarc.sources.tables import pharmacy_claims

# Rows equal in these columns are copies of one submission.
CLAIM_COPY_KEY = ("ClaimID", "SubmittedAt")


def _claims(spark: SparkSession, root: str) -> DataFrame:
    return pharmacy_claims(spark, root)


def high_paid_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of claim rows paid strictly more than 250."""
    return ops.high_paid_count(_claims(spark, root))


HIGH_PAID_COUNT_SQL = "SELECT CAST(count(*) FILTER (WHERE PaidAmount > 250.00) AS BIGINT) AS high_paid_count FROM pharmacy_claims"


def high_paid_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows paid strictly more than 250."""
    return ops.high_paid_claims(_claims(spark, root))


HIGH_PAID_CLAIMS_SQL = (
    "SELECT ClaimID, PatientID, Medication, Payer, PaidAmount FROM pharmacy_claims WHERE PaidAmount > 250.00"
)


def payer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact total paid per payer text."""
    return ops.payer_totals(_claims(spark, root))


PAYER_TOTALS_SELECT = (
    "SELECT Payer, CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid "
    "FROM pharmacy_claims WHERE Payer IS NOT NULL GROUP BY Payer"
)
PAYER_TOTALS_SQL = PAYER_TOTALS_SELECT


def top_payer(spark: SparkSession, root: str) -> DataFrame:
    """The payer with the largest total paid amount, and that total."""
    return ops.top_payer(ops.payer_totals(_claims(spark, root)))


TOP_PAYER_SQL = (
    "SELECT t.Payer AS top_payer, t.total_paid AS top_payer_total FROM (SELECT 1) one LEFT JOIN "
    f"(SELECT * FROM ({PAYER_TOTALS_SELECT}) x ORDER BY total_paid DESC, Payer LIMIT 1) t ON true"
)


def payer_total(spark: SparkSession, root: str, payer: str = "Private") -> DataFrame:
    """Exact total paid for one payer text (default 'Private')."""
    return ops.payer_total(_claims(spark, root), payer)


PAYER_TOTAL_SQL = (
    "SELECT 'Private' AS payer, CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid "
    "FROM pharmacy_claims WHERE Payer = 'Private'"
)


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Payer totals with their rank by total (descending), ties by payer name."""
    totals = ops.payer_totals(_claims(spark, root))
    return assign_positions(totals, [F.col("total_paid").desc(), F.col("Payer").asc()])


SORT_BY_MEASURE_SQL = (
    "SELECT Payer, total_paid, CAST(row_number() OVER (ORDER BY total_paid DESC, Payer) AS BIGINT) AS position "
    f"FROM ({PAYER_TOTALS_SELECT}) t"
)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` claims ordered by ClaimID, then SubmittedAt."""
    return _preview(_claims(spark, root), n, ["ClaimID", "SubmittedAt"])


PREVIEW_ROWS_SQL = "SELECT * FROM pharmacy_claims ORDER BY ClaimID, SubmittedAt LIMIT 5"


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Claims reshaped: a few columns kept and reordered, one overwritten, one added, one dropped.

    Payer text is trimmed in place, the amount left unpaid (charge minus payment) is
    added, and the charge itself is dropped after use.
    """
    return _project(
        _claims(spark, root),
        select=["ClaimID", "PatientID", "Payer", "FillDate", "ChargeAmount", "PaidAmount"],
        assign={
            "Payer": F.trim(F.col("Payer")),
            "unpaid_amount": F.col("ChargeAmount") - F.col("PaidAmount"),
        },
        drop=["ChargeAmount"],
    )


PROJECT_COLUMNS_SQL = (
    "SELECT ClaimID, PatientID, trim(Payer, ' ') AS Payer, FillDate, PaidAmount, "
    "ChargeAmount - PaidAmount AS unpaid_amount FROM pharmacy_claims"
)


def late_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows submitted more than 30 days after the fill, with the lag in days."""
    return ops.late_claims(_claims(spark, root))


LATE_CLAIMS_SQL = (
    "SELECT ClaimID, PatientID, FillDate, SubmittedAt, CAST(date_diff('day', FillDate, CAST(SubmittedAt AS DATE)) AS INTEGER) AS lag_days "
    "FROM pharmacy_claims WHERE SubmittedAt > CAST(FillDate + INTERVAL 30 DAY AS TIMESTAMP)"
)


def claims_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the raw claims extract as (check, column_name, value, n) rows."""
    return audit.claims_quality_audit(_claims(spark, root), copy_key=CLAIM_COPY_KEY)


_ALL_CLAIM_COLS = ", ".join(CLAIM_COLUMNS)
CLAIMS_QUALITY_AUDIT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'null' AS \"check\", '{c}' AS column_name, CAST(NULL AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM pharmacy_claims"
        for c in CLAIM_COLUMNS
    )
    + f" UNION ALL SELECT 'duplicate', NULL, NULL, CAST((SELECT count(*) FROM pharmacy_claims) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_CLAIM_COLS} FROM pharmacy_claims)) AS BIGINT)"
    + f" UNION ALL SELECT 'reused_id', 'ClaimID', NULL, CAST(count(*) AS BIGINT) FROM (SELECT ClaimID FROM (SELECT DISTINCT {_ALL_CLAIM_COLS} FROM pharmacy_claims) d GROUP BY ClaimID HAVING count(*) >= 2) r"
    + " UNION ALL SELECT 'placeholder', 'Dosage', '?', CAST(count(*) FILTER (WHERE Dosage = '?') AS BIGINT) FROM pharmacy_claims"
    + " UNION ALL SELECT 'value', 'Payer', Payer, CAST(count(*) AS BIGINT) FROM pharmacy_claims WHERE Payer IS NOT NULL GROUP BY Payer"
)


def clinic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Claims, patients, total paid and denied claims per clinic."""
    return ops.clinic_totals(_claims(spark, root))


CLINIC_TOTALS_SQL = (
    "SELECT ClinicID, CAST(count(*) AS BIGINT) AS n_claims, CAST(count(DISTINCT PatientID) AS BIGINT) AS n_patients, "
    "CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid, CAST(count(*) FILTER (WHERE PaidAmount = 0) AS BIGINT) AS denied_claims "
    "FROM pharmacy_claims GROUP BY ClinicID"
)


def payer_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Payer spellings that differ only in case or surrounding spaces, grouped."""
    return ops.payer_spelling_groups(_claims(spark, root))


PAYER_SPELLING_GROUPS_SQL = (
    "SELECT lower(trim(Payer, ' ')) AS payer_key, CAST(count(DISTINCT Payer) AS BIGINT) AS n_spellings, "
    "list_sort(list(DISTINCT Payer)) AS spellings, CAST(count(*) AS BIGINT) AS n_claims "
    "FROM pharmacy_claims WHERE Payer IS NOT NULL GROUP BY 1"
)


def medication_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Claims, patients and total paid per medication and fill month."""
    return ops.medication_monthly_totals(_claims(spark, root))


MEDICATION_MONTHLY_TOTALS_SQL = (
    "SELECT Medication, CAST(date_trunc('month', FillDate) AS DATE) AS fill_month, CAST(count(*) AS BIGINT) AS n_claims, "
    "CAST(count(DISTINCT PatientID) AS BIGINT) AS n_patients, CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid "
    "FROM pharmacy_claims GROUP BY 1, 2"
)
