"""Clinical-threshold reports over lab results.

Results are used as reported: test names are matched exactly (``LDL cholesterol`` is a
different test), flags are never recomputed in place, and there is no join to patients,
so results of unknown patients count.  Global reports are single aggregates; top-k
lists use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(TakeOrderedAndProject) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.numeric import mean_half_even
from clinarc.schemas import HIGH_RISK_LDL, LDL_TEST


def _above(threshold: str) -> Column:
    return F.col("TestResultValue") > F.lit(threshold).cast("decimal(12,2)")


def labs_for_test(labs: DataFrame, test: str = LDL_TEST) -> DataFrame:
    """Rows of one test, by exact, case-sensitive name; all columns unchanged."""
    return labs.where(F.col("TestName") == F.lit(test))


def lab_max(results: DataFrame) -> DataFrame:
    """Largest non-null result (null when there is none)."""
    return results.agg(F.max("TestResultValue").alias("ldl_max"))


def lab_mean(results: DataFrame) -> DataFrame:
    """Mean over result rows (not patients), rounded half-to-even to two decimals."""
    return results.agg(mean_half_even("TestResultValue").alias("ldl_avg"))


def high_risk_results(results: DataFrame, threshold: str = HIGH_RISK_LDL, ordered: bool = False) -> DataFrame:
    """One row per result strictly above ``threshold``; highest first when ordered."""
    out = results.where(_above(threshold)).select("PatientID", "TestResultValue", "CollectionDate", "AbnormalFlag")
    return out.orderBy(F.col("TestResultValue").desc(), "PatientID", "CollectionDate") if ordered else out


def high_risk_patient_count(results: DataFrame, threshold: str = HIGH_RISK_LDL) -> DataFrame:
    """Exact number of distinct PatientIDs with a result strictly above ``threshold``."""
    return results.agg(
        F.count_distinct(F.when(_above(threshold), F.col("PatientID"))).cast("long").alias("ldl_high_risk_patients")
    )


def approx_high_risk_patient_count(results: DataFrame, threshold: str = HIGH_RISK_LDL, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`high_risk_patient_count`.

    The sketch has a fixed size, so the count needs no shuffle of PatientIDs; with a
    relative standard deviation of 1% the estimate stays well inside 10%.  It is 0
    when no result qualifies.
    """
    return results.agg(
        F.approx_count_distinct(F.when(_above(threshold), F.col("PatientID")), rsd)
        .cast("long")
        .alias("ldl_high_risk_patients_est")
    )


def lab_indicators(results: DataFrame, threshold: str = HIGH_RISK_LDL) -> DataFrame:
    """One row: ldl_max, ldl_avg and ldl_high_risk_patients in a single aggregate."""
    return results.agg(
        F.max("TestResultValue").alias("ldl_max"),
        mean_half_even("TestResultValue").alias("ldl_avg"),
        F.count_distinct(F.when(_above(threshold), F.col("PatientID"))).cast("long").alias("ldl_high_risk_patients"),
    )


def top_lab_results(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest non-null value, ties by LabTestID; all columns."""
    return (
        results.where(F.col("TestResultValue").isNotNull())
        .orderBy(F.col("TestResultValue").desc(), F.col("LabTestID").asc())
        .limit(k)
    )


def top_lab_record(results: DataFrame) -> DataFrame:
    """Exactly one row: patient, value and date of the highest value (smallest LabTestID on ties).

    A global ``min_by`` keeps this a single partial/final aggregate; with no value at
    all the three columns are null.
    """
    valued = results.where(F.col("TestResultValue").isNotNull())
    key = F.struct((-F.col("TestResultValue")).alias("neg_value"), F.col("LabTestID").alias("id"))
    best = F.min_by(F.struct("PatientID", "TestResultValue", "CollectionDate"), key)
    return valued.agg(best.alias("_b")).select(
        F.col("_b.PatientID").alias("PatientID"),
        F.col("_b.TestResultValue").alias("TestResultValue"),
        F.col("_b.CollectionDate").alias("CollectionDate"),
    )


def expected_flag() -> Column:
    """The flag a result deserves from its range: High above it, Low below it, else Normal."""
    v = F.col("TestResultValue")
    return (
        F.when(v > F.col("ReferenceRangeHigh"), F.lit("High"))
        .when(v < F.col("ReferenceRangeLow"), F.lit("Low"))
        .otherwise(F.lit("Normal"))
    )


def flag_range_mismatches(labs: DataFrame) -> DataFrame:
    """Results whose reported flag differs from the flag their value and range imply."""
    return (
        labs.where(F.col("TestResultValue").isNotNull() & F.col("AbnormalFlag").isNotNull())
        .withColumn("expected_flag", expected_flag())
        .where(F.col("AbnormalFlag") != F.col("expected_flag"))
    )


def lab_stats_by_test(labs: DataFrame) -> DataFrame:
    """Per exact TestName: results with a value, distinct patients, max, mean and High flags."""
    return labs.groupBy("TestName").agg(
        F.count("TestResultValue").cast("long").alias("n_results"),
        F.count_distinct("PatientID").cast("long").alias("n_patients"),
        F.max("TestResultValue").alias("max_value"),
        mean_half_even("TestResultValue").alias("avg_value"),
        F.count_if(F.col("AbnormalFlag") == F.lit("High")).cast("long").alias("n_high"),
    )


def flag_agreement_by_test(labs: DataFrame) -> DataFrame:
    """Per exact TestName, reported flag and expected flag: the number of valued results.

    Rows where the two flags differ are the results a recomputation would change;
    results without a value are left out, a missing reported flag is its own group.
    """
    valued = labs.where(F.col("TestResultValue").isNotNull())
    return valued.groupBy("TestName", "AbnormalFlag", expected_flag().alias("expected_flag")).agg(
        F.count(F.lit(1)).cast("long").alias("n_results")
    )
