"""Cohort filters and patient-to-fact joins.

The patient side is a cleaned patient table (one or more records per PatientID); the
fact sides are raw claims and lab results.  Joins are inner equi-joins on the exact
PatientID text and neither deduplicate keys nor keep orphans: a patient with k records
and m facts yields k x m rows.

Neither side is forced to broadcast, because the patient table grows with the data.
Joins to lab results, where one patient may hold a large share of all rows, salt the
hot PatientIDs (:func:`clinarc.operators.expand.salted_join`) so their rows are joined
by many tasks; other joins rely on adaptive execution to split skewed partitions.
Where the output is distinct, the distinct runs on each side before the join so the
fan-out never materialises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.operators.expand import salted_join
from clinarc.schemas import BIRTH_CUTOFF, COHORT_CONDITION, COHORT_GENDER, UNKNOWN


def patients_born_before(
    patients: DataFrame, cutoff: str = BIRTH_CUTOFF, sentinel: str = UNKNOWN, ordered: bool = False
) -> DataFrame:
    """Records whose birth-date text sorts before ``cutoff`` and is not the sentinel.

    The comparison is on text, so the sentinel (and unparsed text) never meets a date
    cast; it is not distinct.
    """
    dob = F.col("DateOfBirth")
    out = patients.where((dob < F.lit(cutoff)) & (dob != F.lit(sentinel))).select(
        "PatientID", "Gender", "DateOfBirth"
    )
    return out.orderBy("DateOfBirth", "PatientID", "Gender") if ordered else out


def condition_cohort(
    patients: DataFrame,
    gender: str = COHORT_GENDER,
    pattern: str = COHORT_CONDITION,
    ordered: bool = False,
) -> DataFrame:
    """Records of one gender (exact) whose condition contains ``pattern`` in any letter case."""
    like = "%" + pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    out = patients.where(
        (F.col("Gender") == F.lit(gender)) & F.col("PrimaryCondition").ilike(like)
    ).select("PatientID", "Gender", "DateOfBirth", "PrimaryCondition")
    return out.orderBy("PatientID", "DateOfBirth", "PrimaryCondition") if ordered else out


def patient_lab_history(patients: DataFrame, labs: DataFrame, ordered: bool = False) -> DataFrame:
    """Every (patient record, lab result) pair with the same PatientID."""
    p = patients.select("PatientID", "Gender", "DateOfBirth")
    lab = labs.select("PatientID", "TestName", "TestResultValue", "Units", "AbnormalFlag")
    out = salted_join(lab, p, "PatientID").select(
        "PatientID", "Gender", "DateOfBirth", "TestName", "TestResultValue", "Units", "AbnormalFlag"
    )
    return out.orderBy("PatientID", "TestName") if ordered else out


def patient_payers(patients: DataFrame, claims: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (PatientID, Gender, DateOfBirth, Payer) over matching patient records and claims.

    Distinct demographics joined to distinct (PatientID, Payer) pairs is already
    distinct, so the join runs on the reduced sides; the claims distinct collapses a hot
    patient's claims map-side.  Null payers are one value.
    """
    demo = patients.select("PatientID", "Gender", "DateOfBirth").distinct()
    payers = claims.where(F.col("PatientID").isNotNull()).select("PatientID", "Payer").distinct()
    out = demo.join(payers, "PatientID", "inner").select("PatientID", "Gender", "DateOfBirth", "Payer")
    return out.orderBy("PatientID", "Gender", "DateOfBirth", "Payer") if ordered else out


def multi_payer_patients(patient_payer_rows: DataFrame) -> DataFrame:
    """PatientIDs with two or more distinct non-null payer texts, with that number."""
    return (
        patient_payer_rows.where(F.col("Payer").isNotNull())
        .select("PatientID", "Payer")
        .distinct()
        .groupBy("PatientID")
        .agg(F.count(F.lit(1)).alias("n_payers"))
        .where(F.col("n_payers") >= 2)
    )


def high_risk_patient_profiles(high_risk: DataFrame, patients: DataFrame) -> DataFrame:
    """Attach patient demographics to high-risk results (one row per matching record)."""
    p = patients.select("PatientID", "Gender", "DateOfBirth", "PrimaryCondition")
    r = high_risk.select("PatientID", "TestResultValue", "CollectionDate")
    return salted_join(r, p, "PatientID").select(
        "PatientID", "Gender", "DateOfBirth", "PrimaryCondition", "TestResultValue", "CollectionDate"
    )


def conflicting_birth_dates(patients: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """Patients whose records hold two or more distinct known birth dates, listed sorted.

    The list is built from distinct (PatientID, DateOfBirth) pairs, so its length is the
    number of different dates a patient has, not the number of records.
    """
    dob = F.col("DateOfBirth")
    pairs = patients.where(dob.isNotNull() & (dob != F.lit(sentinel))).select("PatientID", "DateOfBirth").distinct()
    return (
        pairs.groupBy("PatientID")
        .agg(
            F.count(F.lit(1)).alias("n_birth_dates"),
            F.sort_array(F.collect_list("DateOfBirth")).alias("birth_dates"),
        )
        .where(F.col("n_birth_dates") >= 2)
    )


def hidden_duplicate_count(cleaned: DataFrame) -> DataFrame:
    """Rows minus distinct rows of a table that was deduplicated before it was repaired."""
    groups = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("hidden_duplicates"))


def orphan_fact_rows(patients: DataFrame, claims: DataFrame, labs: DataFrame) -> DataFrame:
    """Per fact source, PatientIDs without any patient record and their number of fact rows.

    Facts are counted per PatientID before the anti-join, so a hot patient is reduced to
    one row by map-side partial aggregation.
    """
    known = patients.select("PatientID").distinct()

    def orphans(facts: DataFrame, source: str) -> DataFrame:
        per_patient = (
            facts.where(F.col("PatientID").isNotNull())
            .groupBy("PatientID")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        return per_patient.join(known, "PatientID", "left_anti").select(
            F.lit(source).alias("source"), "PatientID", "row_count"
        )

    return orphans(claims, "pharmacy_claims").unionByName(orphans(labs, "lab_results"))


def patients_without_facts(patients: DataFrame, claims: DataFrame, labs: DataFrame) -> DataFrame:
    """Distinct PatientIDs of the patient table that appear in neither fact table."""
    fact_ids = claims.select("PatientID").unionByName(labs.select("PatientID")).where(F.col("PatientID").isNotNull()).distinct()
    return patients.select("PatientID").distinct().join(fact_ids, "PatientID", "left_anti")
