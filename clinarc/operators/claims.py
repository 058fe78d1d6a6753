"""Reimbursement reports over pharmacy claims.

Claims are used as stored: copies, resubmissions and adjustments all count, payer text
is compared exactly (``Medicare`` and ``Medicare `` are different payers), and money is
summed as exact decimals, so totals do not depend on how the table is partitioned.
Every aggregation is a hash aggregate with a map-side partial step, which keeps a hot
payer, clinic or patient from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions.dates import monday_on_or_before
from clinarc.schemas import HIGH_PAID_THRESHOLD, LATE_CLAIM_DAYS, TOTAL


def _exact_total(column: str = "PaidAmount"):
    """Exact decimal(22,2) sum of the non-null values; 0.00 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0).cast(TOTAL)).cast(TOTAL)


def high_paid_claims(claims: DataFrame, threshold: str = HIGH_PAID_THRESHOLD, ordered: bool = False) -> DataFrame:
    """Claim rows paid strictly more than ``threshold``; highest payment first when ordered."""
    out = claims.where(F.col("PaidAmount") > F.lit(threshold).cast("decimal(12,2)")).select(
        "ClaimID", "PatientID", "Medication", "Payer", "PaidAmount"
    )
    return out.orderBy(F.col("PaidAmount").desc(), "ClaimID") if ordered else out


def high_paid_count(claims: DataFrame, threshold: str = HIGH_PAID_THRESHOLD) -> DataFrame:
    """Number of claim rows paid strictly more than ``threshold`` (0 on an empty table)."""
    return claims.agg(
        F.count_if(F.col("PaidAmount") > F.lit(threshold).cast("decimal(12,2)")).cast("long").alias("high_paid_count")
    )


def payer_totals(claims: DataFrame, ordered: bool = False) -> DataFrame:
    """Exact total paid per non-null payer text; highest first when ordered."""
    out = (
        claims.where(F.col("Payer").isNotNull())
        .groupBy("Payer")
        .agg(_exact_total().alias("total_paid"))
    )
    return out.orderBy(F.col("total_paid").desc(), "Payer") if ordered else out


def top_payer(totals: DataFrame) -> DataFrame:
    """The payer with the largest total (ties to the smallest name) and that total.

    Always one row; both values are null when there is no payer.
    """
    key = F.struct((-F.col("total_paid")).alias("neg_total"), F.col("Payer").alias("payer"))
    return totals.agg(
        F.min_by("Payer", key).alias("top_payer"),
        F.max("total_paid").cast(TOTAL).alias("top_payer_total"),
    )


def payer_total(claims: DataFrame, payer: str = "Private") -> DataFrame:
    """Exact total paid for one payer text (0.00 when it has no claims)."""
    return claims.where(F.col("Payer") == F.lit(payer)).agg(
        F.lit(payer).alias("payer"), _exact_total().alias("total_paid")
    )


def claim_indicators(claims: DataFrame, threshold: str = HIGH_PAID_THRESHOLD) -> DataFrame:
    """One row: high_paid_count, top_payer and top_payer_total from a single pass.

    Claims are grouped once by payer (null payer included, for the count); the global
    step reads one row per payer.
    """
    per_payer = claims.groupBy("Payer").agg(
        _exact_total().alias("total_paid"),
        F.count_if(F.col("PaidAmount") > F.lit(threshold).cast("decimal(12,2)")).alias("n_high"),
    )
    named = F.when(F.col("Payer").isNotNull(), F.col("total_paid"))
    key = F.struct((-named).alias("neg_total"), F.col("Payer").alias("payer"))
    return per_payer.agg(
        F.coalesce(F.sum("n_high"), F.lit(0)).cast("long").alias("high_paid_count"),
        F.min_by(F.when(F.col("Payer").isNotNull(), F.col("Payer")), F.when(F.col("Payer").isNotNull(), key)).alias("top_payer"),
        F.max(named).cast(TOTAL).alias("top_payer_total"),
    )


def late_claims(claims: DataFrame, limit_days: int = LATE_CLAIM_DAYS) -> DataFrame:
    """Claim rows that reached the payer after midnight starting FillDate + ``limit_days``."""
    return claims.where(is_late(limit_days)).select(
        "ClaimID",
        "PatientID",
        "FillDate",
        "SubmittedAt",
        F.datediff(F.to_date("SubmittedAt"), F.col("FillDate")).cast("int").alias("lag_days"),
    )


def is_late(limit_days: int = LATE_CLAIM_DAYS):
    """Column: the claim was submitted later than FillDate + ``limit_days`` at midnight."""
    deadline = F.date_add(F.col("FillDate"), limit_days).cast("timestamp_ntz")
    return F.col("SubmittedAt") > deadline


def current_claim_versions(claims: DataFrame) -> DataFrame:
    """One row per ClaimID: the row with the greatest SubmittedAt.

    Rows sharing ClaimID and SubmittedAt are copies, so the pick among them does not
    matter.  ``max`` over a struct led by SubmittedAt keeps the reduction a partial/final
    aggregate (sort-based, so it spills) instead of a window that would gather all versions
    of a claim in one task, and moves each value once.  A claim never submitted keeps its
    ClaimID only.
    """
    others = [c for c in claims.columns if c not in ("ClaimID", "SubmittedAt")]
    version = F.when(F.col("SubmittedAt").isNotNull(), F.struct("SubmittedAt", *others))
    picked = claims.groupBy("ClaimID").agg(F.max(version).alias("_v"))
    return picked.select("ClaimID", *[F.col("_v")[c].alias(c) for c in claims.columns if c != "ClaimID"])


def weekly_payer_totals(current: DataFrame, limit_days: int = LATE_CLAIM_DAYS) -> DataFrame:
    """Paid totals and claim counts per payer text and fill week, late claims left out."""
    return (
        current.where(F.col("Payer").isNotNull() & ~is_late(limit_days))
        .groupBy("Payer", monday_on_or_before("FillDate").alias("week_start"))
        .agg(_exact_total().alias("total_paid"), F.count(F.lit(1)).cast("long").alias("n_claims"))
    )


def clinic_totals(claims: DataFrame) -> DataFrame:
    """Per ClinicID: claim rows, distinct patients, exact total paid and denied claims (paid 0.00).

    A clinic may carry a large share of all claims; the partial aggregation reduces it
    to one row per task before the shuffle, and the distinct-patient count groups by
    (clinic, patient) first.
    """
    return claims.groupBy("ClinicID").agg(
        F.count(F.lit(1)).cast("long").alias("n_claims"),
        F.count_distinct("PatientID").cast("long").alias("n_patients"),
        _exact_total().alias("total_paid"),
        F.count_if(F.col("PaidAmount") == F.lit(0)).cast("long").alias("denied_claims"),
    )


def payer_spelling_groups(claims: DataFrame) -> DataFrame:
    """Payer texts grouped by their trimmed, lower-case spelling, with the variants and row counts.

    Shows which spellings a recoding of payers would merge; nothing is recoded.
    """
    payer = F.col("Payer")
    per_text = claims.where(payer.isNotNull()).groupBy("Payer").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy(F.lower(F.trim(payer)).alias("payer_key")).agg(
        F.count(F.lit(1)).cast("long").alias("n_spellings"),
        F.sort_array(F.collect_list("Payer")).alias("spellings"),
        F.sum("_n").cast("long").alias("n_claims"),
    )


def medication_monthly_totals(claims: DataFrame) -> DataFrame:
    """Per medication and fill month: claim rows, distinct patients and exact total paid.

    ``fill_month`` is the first day of the month of FillDate.
    """
    return claims.groupBy("Medication", F.trunc("FillDate", "month").alias("fill_month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_claims"),
        F.count_distinct("PatientID").cast("long").alias("n_patients"),
        _exact_total().alias("total_paid"),
    )
