"""Lab-result jobs: LDL Cholesterol indicators, listings, flag checks and audit.

Lab results are read as stored.  Each ``*_SQL`` constant states the same result in
DuckDB SQL over a ``lab_results`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.operators import audit
from clinarc.operators import labs as ops
from clinarc.schemas import LAB_COLUMNS
from clinarc.sources.tables import lab_results

# Only exact resent copies repeat a LabTestID.
LAB_COPY_KEY = ("LabTestID",)

LDL_SQL = "SELECT * FROM lab_results WHERE TestName = 'LDL Cholesterol'"


def half_even_mean_sql(col: str) -> str:
    """SQL: exact mean of a two-decimal column rounded half-to-even to two decimals, as DOUBLE."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(({s} // {n}) + CASE WHEN 2 * ({s} % {n}) > {n} THEN 1 "
        f"WHEN 2 * ({s} % {n}) = {n} AND ({s} // {n}) % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100 END"
    )


def _ldl(spark: SparkSession, root: str) -> DataFrame:
    return ops.labs_for_test(lab_results(spark, root))


def labs_for_test(spark: SparkSession, root: str) -> DataFrame:
    """Lab results of the test named exactly 'LDL Cholesterol'."""
    return _ldl(spark, root)


LABS_FOR_TEST_SQL = LDL_SQL


def lab_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest LDL Cholesterol result."""
    return ops.lab_max(_ldl(spark, root))


LAB_MAX_SQL = f"SELECT max(TestResultValue) AS ldl_max FROM ({LDL_SQL}) l"


def lab_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean LDL Cholesterol result over results, rounded half-to-even to two decimals."""
    return ops.lab_mean(_ldl(spark, root))


LAB_MEAN_SQL = f"SELECT {half_even_mean_sql('TestResultValue')} AS ldl_avg FROM ({LDL_SQL}) l"


def high_risk_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients with an LDL Cholesterol result strictly above 160."""
    return ops.high_risk_patient_count(_ldl(spark, root))


HIGH_RISK_PATIENT_COUNT_SQL = (
    f"SELECT CAST(count(DISTINCT CASE WHEN TestResultValue > 160.00 THEN PatientID END) AS BIGINT) AS ldl_high_risk_patients FROM ({LDL_SQL}) l"
)


def approx_high_risk_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of the distinct high-risk LDL patients."""
    return ops.approx_high_risk_patient_count(_ldl(spark, root))


def high_risk_results(spark: SparkSession, root: str) -> DataFrame:
    """LDL Cholesterol results strictly above 160, one row per result."""
    return ops.high_risk_results(_ldl(spark, root))


HIGH_RISK_RESULTS_SQL = (
    f"SELECT PatientID, TestResultValue, CollectionDate, AbnormalFlag FROM ({LDL_SQL}) l WHERE TestResultValue > 160.00"
)


def top_lab_results(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten highest LDL Cholesterol results with all their columns."""
    return ops.top_lab_results(_ldl(spark, root), k)


TOP_LAB_RESULTS_SQL = (
    f"SELECT * FROM ({LDL_SQL}) l WHERE TestResultValue IS NOT NULL ORDER BY TestResultValue DESC, LabTestID LIMIT 10"
)


def top_lab_record(spark: SparkSession, root: str) -> DataFrame:
    """Patient, value and date of the single highest LDL Cholesterol result."""
    return ops.top_lab_record(_ldl(spark, root))


TOP_LAB_RECORD_SQL = (
    "SELECT t.PatientID, t.TestResultValue, t.CollectionDate FROM (SELECT 1) one LEFT JOIN "
    f"(SELECT * FROM ({LDL_SQL}) l WHERE TestResultValue IS NOT NULL ORDER BY TestResultValue DESC, LabTestID LIMIT 1) t ON true"
)


def flag_range_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Lab results whose reported flag contradicts their value and reference range."""
    return ops.flag_range_mismatches(lab_results(spark, root))


EXPECTED_FLAG_SQL = (
    "CASE WHEN TestResultValue > ReferenceRangeHigh THEN 'High' WHEN TestResultValue < ReferenceRangeLow THEN 'Low' ELSE 'Normal' END"
)
FLAG_RANGE_MISMATCHES_SQL = (
    f"SELECT *, {EXPECTED_FLAG_SQL} AS expected_flag FROM lab_results "
    f"WHERE TestResultValue IS NOT NULL AND AbnormalFlag IS NOT NULL AND AbnormalFlag <> {EXPECTED_FLAG_SQL}"
)


def lab_stats_by_test(spark: SparkSession, root: str) -> DataFrame:
    """Per test name: results, patients, highest value, mean and High flags."""
    return ops.lab_stats_by_test(lab_results(spark, root))


LAB_STATS_BY_TEST_SQL = (
    "SELECT TestName, CAST(count(TestResultValue) AS BIGINT) AS n_results, CAST(count(DISTINCT PatientID) AS BIGINT) AS n_patients, "
    f"max(TestResultValue) AS max_value, {half_even_mean_sql('TestResultValue')} AS avg_value, "
    "CAST(count(*) FILTER (WHERE AbnormalFlag = 'High') AS BIGINT) AS n_high FROM lab_results GROUP BY TestName"
)


def lab_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the raw lab extract as (check, column_name, value, n) rows."""
    return audit.lab_quality_audit(lab_results(spark, root), copy_key=LAB_COPY_KEY)


_ALL_LAB_COLS = ", ".join(LAB_COLUMNS)
LAB_QUALITY_AUDIT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'null' AS \"check\", '{c}' AS column_name, CAST(NULL AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM lab_results"
        for c in LAB_COLUMNS
    )
    + f" UNION ALL SELECT 'duplicate', NULL, NULL, CAST((SELECT count(*) FROM lab_results) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_LAB_COLS} FROM lab_results)) AS BIGINT)"
    + " UNION ALL SELECT 'value', 'TestName', TestName, CAST(count(*) AS BIGINT) FROM lab_results GROUP BY TestName"
    + " UNION ALL SELECT 'value', 'Units', Units, CAST(count(*) AS BIGINT) FROM lab_results WHERE Units IS NOT NULL GROUP BY Units"
    + f" UNION ALL SELECT 'flag_mismatch', 'AbnormalFlag', NULL, CAST(count(*) AS BIGINT) FROM ({FLAG_RANGE_MISMATCHES_SQL}) m"
)


def flag_agreement_by_test(spark: SparkSession, root: str) -> DataFrame:
    """Reported against expected flags per test, counted over valued results."""
    return ops.flag_agreement_by_test(lab_results(spark, root))


FLAG_AGREEMENT_BY_TEST_SQL = (
    f"SELECT TestName, AbnormalFlag, {EXPECTED_FLAG_SQL} AS expected_flag, CAST(count(*) AS BIGINT) AS n_results "
    "FROM lab_results WHERE TestResultValue IS NOT NULL GROUP BY 1, 2, 3"
)
