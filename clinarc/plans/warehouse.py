"""Warehouse jobs that combine the cleaned patients with the raw fact tables.

The patient side is always the warehouse cleaning profile; claims and lab results are
used as stored.  Each ``*_SQL`` constant states the same result in DuckDB SQL over views
named after the raw tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import claims as claim_ops
from clinarc.operators import cohorts
from clinarc.operators import labs as lab_ops
from clinarc.operators.expand import assign_positions
from clinarc.operators.relational import table_shape as _shape
from clinarc.plans.labs import LDL_SQL, half_even_mean_sql
from clinarc.plans.patient_sql import WAREHOUSE_CLEANED_SQL
from clinarc.plans.patients import CONDITION_COHORT_SQL, PATIENTS_BORN_BEFORE_SQL, warehouse_patients
from clinarc.sources import catalog
from clinarc.sources.tables import lab_results, patient_records, pharmacy_claims
from clinarc.session import table_path, work_dir

_WH = f"({WAREHOUSE_CLEANED_SQL})"


def patient_lab_history(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse patient records joined to their lab results, one row per matching pair."""
    return cohorts.patient_lab_history(warehouse_patients(spark, root), lab_results(spark, root))


PATIENT_LAB_HISTORY_SELECT = (
    "SELECT p.PatientID, p.Gender, p.DateOfBirth, l.TestName, l.TestResultValue, l.Units, l.AbnormalFlag "
    f"FROM {_WH} p JOIN lab_results l ON p.PatientID = l.PatientID"
)
PATIENT_LAB_HISTORY_SQL = PATIENT_LAB_HISTORY_SELECT


def sort_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Patient lab history with its position ordered by patient and test (ties by the other columns)."""
    history = patient_lab_history(spark, root)
    order = [
        F.col(c).asc_nulls_first()
        for c in ("PatientID", "TestName", "Gender", "DateOfBirth", "TestResultValue", "Units", "AbnormalFlag")
    ]
    return assign_positions(history, order)


SORT_BY_KEYS_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY PatientID NULLS FIRST, TestName NULLS FIRST, Gender NULLS FIRST, "
    "DateOfBirth NULLS FIRST, TestResultValue NULLS FIRST, Units NULLS FIRST, AbnormalFlag NULLS FIRST) AS BIGINT) AS position "
    f"FROM ({PATIENT_LAB_HISTORY_SELECT}) h"
)


def patient_payers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct demographics and payer combinations of warehouse patients with claims."""
    return cohorts.patient_payers(warehouse_patients(spark, root), pharmacy_claims(spark, root))


PATIENT_PAYERS_SELECT = (
    "SELECT DISTINCT p.PatientID, p.Gender, p.DateOfBirth, c.Payer "
    f"FROM {_WH} p JOIN pharmacy_claims c ON p.PatientID = c.PatientID"
)
PATIENT_PAYERS_SQL = PATIENT_PAYERS_SELECT


def multi_payer_patients(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse patients billed to two or more payer texts."""
    return cohorts.multi_payer_patients(patient_payers(spark, root))


MULTI_PAYER_PATIENTS_SQL = (
    "SELECT PatientID, CAST(count(DISTINCT Payer) AS BIGINT) AS n_payers "
    f"FROM ({PATIENT_PAYERS_SELECT}) pp WHERE Payer IS NOT NULL GROUP BY PatientID HAVING count(DISTINCT Payer) >= 2"
)


def high_risk_patient_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse demographics attached to each LDL Cholesterol result above 160."""
    results = lab_ops.high_risk_results(lab_ops.labs_for_test(lab_results(spark, root)))
    return cohorts.high_risk_patient_profiles(results, warehouse_patients(spark, root))


HIGH_RISK_PATIENT_PROFILES_SQL = (
    "SELECT p.PatientID, p.Gender, p.DateOfBirth, p.PrimaryCondition, l.TestResultValue, l.CollectionDate "
    f"FROM {_WH} p JOIN ({LDL_SQL}) l ON p.PatientID = l.PatientID WHERE l.TestResultValue > 160.00"
)


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Claims and lab results whose PatientID matches no patient record, counted per patient."""
    return cohorts.orphan_fact_rows(
        patient_records(spark, root), pharmacy_claims(spark, root), lab_results(spark, root)
    )


ORPHAN_FACT_ROWS_SQL = (
    "SELECT 'pharmacy_claims' AS source, PatientID, CAST(count(*) AS BIGINT) AS row_count FROM pharmacy_claims "
    "WHERE PatientID IS NOT NULL AND PatientID NOT IN (SELECT PatientID FROM patient_records WHERE PatientID IS NOT NULL) GROUP BY PatientID "
    "UNION ALL SELECT 'lab_results', PatientID, CAST(count(*) AS BIGINT) FROM lab_results "
    "WHERE PatientID IS NOT NULL AND PatientID NOT IN (SELECT PatientID FROM patient_records WHERE PatientID IS NOT NULL) GROUP BY PatientID"
)


def patients_without_facts(spark: SparkSession, root: str) -> DataFrame:
    """Patients that have neither claims nor lab results."""
    return cohorts.patients_without_facts(
        patient_records(spark, root), pharmacy_claims(spark, root), lab_results(spark, root)
    )


PATIENTS_WITHOUT_FACTS_SQL = (
    "SELECT DISTINCT PatientID FROM patient_records p WHERE NOT EXISTS (SELECT 1 FROM pharmacy_claims c WHERE c.PatientID = p.PatientID) "
    "AND NOT EXISTS (SELECT 1 FROM lab_results l WHERE l.PatientID = p.PatientID)"
)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each raw input table."""
    # Read without the declared schema: the columns counted are those the files hold.
    return reduce(
        DataFrame.unionByName,
        [_shape(spark.read.parquet(table_path(root, name)), name) for name in ("patient_records", "pharmacy_claims", "lab_results")],
    )


TABLE_SHAPE_SQL = (
    "SELECT 'patient_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM patient_records "
    "UNION ALL SELECT 'pharmacy_claims', CAST(count(*) AS BIGINT), CAST(10 AS INTEGER) FROM pharmacy_claims "
    "UNION ALL SELECT 'lab_results', CAST(count(*) AS BIGINT), CAST(10 AS INTEGER) FROM lab_results"
)


# --- claims and lab indicators ------------------------------------------------------

@dataclass
class IndicatorRun:
    """The six indicators plus the two listings the claims-and-labs job shows."""

    summary: DataFrame
    payer_totals: DataFrame
    high_risk_results: DataFrame


def claims_and_labs_indicators(claims: DataFrame, labs: DataFrame) -> IndicatorRun:
    """Claims and lab job: six indicators in one record, with the listings behind them.

    The claims indicators come from one grouping by payer, the LDL indicators from one
    global aggregate; the lab aggregate is attached as a scalar subquery, so no join
    of any kind is needed to put the record together.
    """
    ldl = lab_ops.labs_for_test(labs)
    lab_row = lab_ops.lab_indicators(ldl).select(F.struct("ldl_max", "ldl_avg", "ldl_high_risk_patients"))
    summary = (
        claim_ops.claim_indicators(claims)
        .withColumn("_lab", lab_row.scalar())
        .select(
            "high_paid_count",
            "top_payer",
            "top_payer_total",
            F.col("_lab.ldl_max").alias("ldl_max"),
            F.col("_lab.ldl_avg").alias("ldl_avg"),
            F.coalesce(F.col("_lab.ldl_high_risk_patients"), F.lit(0)).cast("long").alias("ldl_high_risk_patients"),
        )
    )
    return IndicatorRun(
        summary=summary,
        payer_totals=claim_ops.payer_totals(claims, ordered=True),
        high_risk_results=lab_ops.high_risk_results(ldl, ordered=True),
    )


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Six reimbursement and LDL Cholesterol indicators in one record.

    The payer totals and high-risk results behind them are written as listings.
    """
    run = claims_and_labs_indicators(pharmacy_claims(spark, root), lab_results(spark, root))
    listings = work_dir(spark, "indicators")
    run.payer_totals.write.parquet(f"{listings}/payer_totals")
    run.high_risk_results.write.parquet(f"{listings}/high_risk_results")
    return run.summary


KPI_SUMMARY_SQL = (
    "SELECT c.high_paid_count, t.Payer AS top_payer, t.total_paid AS top_payer_total, l.ldl_max, l.ldl_avg, l.ldl_high_risk_patients FROM "
    "(SELECT CAST(count(*) FILTER (WHERE PaidAmount > 250.00) AS BIGINT) AS high_paid_count FROM pharmacy_claims) c "
    "LEFT JOIN (SELECT Payer, CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(22,2)) AS total_paid FROM pharmacy_claims WHERE Payer IS NOT NULL "
    "GROUP BY Payer ORDER BY total_paid DESC, Payer LIMIT 1) t ON true, "
    f"(SELECT max(TestResultValue) AS ldl_max, {half_even_mean_sql('TestResultValue')} AS ldl_avg, "
    "CAST(count(DISTINCT CASE WHEN TestResultValue > 160.00 THEN PatientID END) AS BIGINT) AS ldl_high_risk_patients "
    f"FROM ({LDL_SQL}) x) l"
)


# --- published warehouse ------------------------------------------------------------

WAREHOUSE_TABLES = ("patients", "pharmacy_claims", "lab_results")

#: Tables joined by patient.  Lab results are not stored by patient: one of them may hold a tenth
#: of all rows, which would make one file of them.
BY_PATIENT = {"patients": "PatientID", "pharmacy_claims": "PatientID"}


def _extract_fingerprint(spark: SparkSession, root: str) -> str:
    return catalog.file_fingerprint(spark, [table_path(root, name) for name in ("patient_records", "pharmacy_claims", "lab_results")])


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish cleaned patients, claims and lab results as one set of named tables; report their row counts."""
    location = work_dir(spark, "warehouse")
    return catalog.publish_tables(
        {
            "patients": warehouse_patients(spark, root),
            "pharmacy_claims": pharmacy_claims(spark, root),
            "lab_results": lab_results(spark, root),
        },
        location,
        source=root,
        fingerprint=_extract_fingerprint(spark, root),
        bucket_by=BY_PATIENT,
    )


PUBLISH_TABLES_SQL = (
    f"SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {_WH} p "
    "UNION ALL SELECT 'pharmacy_claims', CAST(count(*) AS BIGINT) FROM pharmacy_claims "
    "UNION ALL SELECT 'lab_results', CAST(count(*) AS BIGINT) FROM lab_results"
)


def cross_system_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse, run the four cohort reports on its tables and count their rows.

    Each report's listing is written in its stated order; the counts are taken from there.
    """
    publish_tables(spark, root)
    people, claims, labs = (spark.table(name) for name in WAREHOUSE_TABLES)
    listings = {
        "patients_born_before": cohorts.patients_born_before(people, ordered=True),
        "condition_cohort": cohorts.condition_cohort(people, ordered=True),
        "patient_lab_history": cohorts.patient_lab_history(people, labs, ordered=True),
        "patient_payers": cohorts.patient_payers(people, claims, ordered=True),
    }
    folder = work_dir(spark, "cross_system_report")
    counts = []
    for name, rows in listings.items():
        rows.write.parquet(f"{folder}/{name}")
        counts.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}").agg(F.lit(name).alias("report"), F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


CROSS_SYSTEM_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) r"
    for name, sql in (
        ("patients_born_before", PATIENTS_BORN_BEFORE_SQL),
        ("condition_cohort", CONDITION_COHORT_SQL),
        ("patient_lab_history", PATIENT_LAB_HISTORY_SQL),
        ("patient_payers", PATIENT_PAYERS_SQL),
    )
)


# The default question asked of the published warehouse: payer mix of the diabetes cohort.
COHORT_PAYER_MIX_SPARK_SQL = """
SELECT p.Gender, c.Payer, count(*) AS n_claims, CAST(sum(c.PaidAmount) AS DECIMAL(22,2)) AS total_paid
FROM patients p JOIN pharmacy_claims c ON p.PatientID = c.PatientID
WHERE p.PrimaryCondition ILIKE '%Type 2 Diabetes%'
GROUP BY p.Gender, c.Payer
"""


def run_sql(spark: SparkSession, root: str, sql: str = COHORT_PAYER_MIX_SPARK_SQL) -> DataFrame:
    """Run caller-supplied Spark SQL over the warehouse tables of ``root``.

    The tables are published if the current ones come from another folder, or if a file of the
    folder was added, removed or replaced since.
    """
    if catalog.published_source(spark) != (root, _extract_fingerprint(spark, root)):
        publish_tables(spark, root)
    return catalog.run_sql(spark, sql)


RUN_SQL_SQL = (
    "SELECT p.Gender, c.Payer, CAST(count(*) AS BIGINT) AS n_claims, CAST(sum(c.PaidAmount) AS DECIMAL(22,2)) AS total_paid "
    f"FROM {_WH} p JOIN pharmacy_claims c ON p.PatientID = c.PatientID "
    "WHERE p.PrimaryCondition ILIKE '%Type 2 Diabetes%' GROUP BY p.Gender, c.Payer"
)
