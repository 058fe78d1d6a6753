"""Reports that bring patients, claims and lab results together for population health.

Facts are summed per patient before they meet the patients, so a patient with very many
claims or results is one row in every join.  The *_SQL constants state the same results in
DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinarc.functions.dates import ISO_SHAPE
from clinarc.operators import claims as claim_ops
from clinarc.operators import labs as lab_ops
from clinarc.operators.expand import hot_keys
from clinarc.plans.patient_sql import WAREHOUSE_CLEANED_SQL
from clinarc.plans.patients import warehouse_patients
from clinarc.schemas import TOTAL, UNKNOWN
from clinarc.sources.tables import lab_results, patient_records, pharmacy_claims

#: Conditions and the lab test that monitors each.
MONITORED = {"Type 2 Diabetes": "HbA1c", "Hyperlipidemia": "LDL Cholesterol"}


def _claims_by_patient(spark: SparkSession, root: str) -> DataFrame:
    # Spark does not drop unused columns of the claim versions by itself.
    current = claim_ops.current_claim_versions(
        pharmacy_claims(spark, root).select("ClaimID", "PatientID", "FillDate", "Payer", "PaidAmount", "SubmittedAt")
    )
    return current.where("PatientID IS NOT NULL").groupBy("PatientID").agg(
        F.count("*").alias("n_claims"),
        F.sum("PaidAmount").alias("total_paid"),
        F.array_sort(F.collect_set("Payer")).alias("payers"),
        F.max("FillDate").alias("last_fill"),
    )


def _results_by_patient(spark: SparkSession, root: str) -> DataFrame:
    return lab_results(spark, root).dropDuplicates(["LabTestID"]).groupBy("PatientID").agg(
        F.count("*").alias("n_results"),
        F.count_if(F.col("AbnormalFlag").isin("High", "Low")).alias("n_abnormal"),
        F.max("CollectionDate").alias("last_collection"),
    )


def condition_code(column: str = "PrimaryCondition") -> Column:
    """The diagnosis code in the first brackets of a condition text; null if there is none."""
    return F.nullif(F.regexp_extract(column, r"(?s)^[^(]*\(([^)]*)\)", 1), F.lit(""))


def condition_burden(spark: SparkSession, root: str) -> DataFrame:
    """Patients, reimbursed cost and abnormal lab results per diagnosis code, null included."""
    coded = warehouse_patients(spark, root).select(condition_code().alias("condition_code"), "PatientID").distinct()
    return (
        coded.join(_claims_by_patient(spark, root), "PatientID", "left")
        .join(_results_by_patient(spark, root), "PatientID", "left")
        .groupBy("condition_code")
        .agg(
            F.count("*").alias("n_patients"),
            F.coalesce(F.sum("n_claims"), F.lit(0)).alias("n_claims"),
            F.coalesce(F.sum("total_paid"), F.lit(0)).cast(TOTAL).alias("total_paid"),
            F.coalesce(F.sum("n_results"), F.lit(0)).alias("n_results"),
            F.coalesce(F.sum("n_abnormal"), F.lit(0)).alias("n_abnormal"),
        )
    )


_CLAIMS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ClaimID ORDER BY SubmittedAt DESC) AS turn FROM pharmacy_claims) c "
    "WHERE turn = 1)"
)
_LABS = "(SELECT DISTINCT ON (LabTestID) * FROM lab_results)"
CONDITION_BURDEN_SQL = f"""
WITH coded AS (
    SELECT DISTINCT nullif(regexp_extract(PrimaryCondition, '^[^(]*\\(([^)]*)\\)', 1), '') AS condition_code, PatientID
    FROM ({WAREHOUSE_CLEANED_SQL}) w
), people AS (
    SELECT coded.*,
        (SELECT count(*) FROM {_CLAIMS} c WHERE c.PatientID = coded.PatientID) AS claims,
        (SELECT sum(PaidAmount) FROM {_CLAIMS} c WHERE c.PatientID = coded.PatientID) AS paid,
        (SELECT count(*) FROM {_LABS} l WHERE l.PatientID = coded.PatientID) AS results,
        (SELECT count(*) FROM {_LABS} l WHERE l.PatientID = coded.PatientID AND AbnormalFlag IN ('High', 'Low')) AS abnormal
    FROM coded
)
SELECT condition_code, CAST(count(*) AS BIGINT) AS n_patients, CAST(sum(claims) AS BIGINT) AS n_claims,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS total_paid, CAST(sum(results) AS BIGINT) AS n_results,
    CAST(sum(abnormal) AS BIGINT) AS n_abnormal
FROM people GROUP BY condition_code
"""


def chronic_condition_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """When the test that monitors a chronic condition was last done for each patient who has it.

    Patients never tested stay with no results; days_since counts to the newest collection of all.
    """
    people = warehouse_patients(spark, root).select(
        "PatientID", F.explode(F.array(*[F.lit(name) for name in MONITORED])).alias("condition"), "PrimaryCondition"
    )
    people = people.where(F.contains(F.lower("PrimaryCondition"), F.lower("condition"))).select("condition", "PatientID").distinct()
    test = F.create_map(*[F.lit(x) for pair in MONITORED.items() for x in pair])[F.col("condition")]
    labs = lab_results(spark, root)
    latest = F.max(F.struct("CollectionDate", "ResultedAt", "LabTestID", "TestResultValue"))
    tested = (
        labs.where(F.col("TestName").isin(*MONITORED.values()) & F.col("TestResultValue").isNotNull())
        .dropDuplicates(["LabTestID"])
        .groupBy("PatientID", "TestName")
        .agg(F.count("*").alias("n"), latest.alias("last"))
    )
    return (
        people.withColumn("TestName", test)
        .join(tested, ["PatientID", "TestName"], "left")
        .withColumn("_today", labs.agg(F.max("CollectionDate")).scalar())
        .select(
            "condition",
            "PatientID",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_results"),
            F.col("last.CollectionDate").alias("last_collection"),
            F.col("last.TestResultValue").alias("last_value"),
            F.date_diff("_today", "last.CollectionDate").alias("days_since"),
        )
    )


CHRONIC_CONDITION_MONITORING_SQL = f"""
WITH people AS (
    SELECT DISTINCT condition, test, PatientID FROM ({WAREHOUSE_CLEANED_SQL}) w,
        (VALUES ('Type 2 Diabetes', 'HbA1c'), ('Hyperlipidemia', 'LDL Cholesterol')) v(condition, test)
    WHERE contains(lower(PrimaryCondition), lower(condition))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY PatientID, TestName ORDER BY CollectionDate DESC, ResultedAt DESC, LabTestID DESC) AS turn,
        count(*) OVER (PARTITION BY PatientID, TestName) AS n
    FROM {_LABS} l WHERE TestResultValue IS NOT NULL
)
SELECT condition, people.PatientID, CAST(coalesce(n, 0) AS BIGINT) AS n_results, CollectionDate AS last_collection,
    TestResultValue AS last_value, CAST((SELECT max(CollectionDate) FROM lab_results) - CollectionDate AS INTEGER) AS days_since
FROM people LEFT JOIN ranked ON ranked.PatientID = people.PatientID AND TestName = test AND turn = 1
"""


def ldl_high_risk_episodes(spark: SparkSession, root: str, threshold: str = "160.00") -> DataFrame:
    """Runs of test days on which a patient's LDL Cholesterol stayed above the threshold.

    A day counts with its highest value; resolved_on is the next test day after the run.
    """
    days = (
        lab_ops.labs_for_test(lab_results(spark, root)).where("TestResultValue IS NOT NULL")
        .groupBy("PatientID", "CollectionDate").agg(F.max("TestResultValue").alias("value"))
    )
    by_day = Window.partitionBy("PatientID").orderBy("CollectionDate")
    high = F.col("value") > F.lit(threshold).cast("decimal(12,2)")
    return (
        days.withColumns({"high": high, "run": F.count_if(~high).over(by_day), "next_day": F.lead("CollectionDate").over(by_day)})
        .where("high").groupBy("PatientID", "run")
        .agg(
            F.min("CollectionDate").alias("first_day"),
            F.max("CollectionDate").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max("value").alias("peak_value"),
            F.max_by("next_day", "CollectionDate").alias("resolved_on"),
        )
        .drop("run")
    )


LDL_HIGH_RISK_EPISODES_SQL = """
WITH days AS (
    SELECT PatientID, CollectionDate AS day, max(TestResultValue) AS value FROM lab_results
    WHERE TestName = 'LDL Cholesterol' AND TestResultValue IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT d.* FROM days d WHERE value > 160 AND NOT coalesce((
        SELECT arg_max(p.value, p.day) > 160 FROM days p WHERE p.PatientID = d.PatientID AND p.day < d.day), false)
), ends AS (
    SELECT s.PatientID, s.day AS first_day,
        (SELECT min(n.day) FROM days n WHERE n.PatientID = s.PatientID AND n.day > s.day AND n.value <= 160) AS resolved_on
    FROM starts s
)
SELECT e.PatientID, first_day, max(d.day) AS last_day, CAST(count(*) AS BIGINT) AS n_days, max(d.value) AS peak_value, resolved_on
FROM ends e JOIN days d ON d.PatientID = e.PatientID AND d.day >= first_day AND (resolved_on IS NULL OR d.day < resolved_on)
GROUP BY e.PatientID, first_day, resolved_on
"""


def patient_overview(spark: SparkSession, root: str) -> DataFrame:
    """One record per patient found in any system: demographics, claims and lab activity.

    Lists hold distinct texts in binary order; a system without the patient counts 0.
    """
    listed = lambda column: F.array_sort(F.collect_set(column))
    people = warehouse_patients(spark, root).groupBy("PatientID").agg(
        F.count("*").alias("n_records"),
        listed(F.nullif("DateOfBirth", F.lit(UNKNOWN))).alias("birth_dates"),
        listed("Gender").alias("genders"),
        listed("PrimaryCondition").alias("conditions"),
        F.max(F.when(F.col("AdmissionDate").rlike(ISO_SHAPE), F.try_to_date("AdmissionDate", "yyyy-MM-dd"))).alias("last_admission"),
    )
    joined = people.where("PatientID IS NOT NULL").join(_claims_by_patient(spark, root), "PatientID", "full").join(
        _results_by_patient(spark, root), "PatientID", "full"
    )
    none, empty = F.lit(0).cast("long"), F.array().cast("array<string>")
    filled = {name: F.coalesce(name, none) for name in ("n_records", "n_claims", "n_results", "n_abnormal")}
    filled |= {name: F.coalesce(name, empty) for name in ("birth_dates", "genders", "conditions", "payers")}
    return joined.withColumns(filled | {"total_paid": F.coalesce("total_paid", F.lit(0)).cast(TOTAL)}).select(
        "PatientID", "n_records", "birth_dates", "genders", "conditions", "last_admission",
        "n_claims", "total_paid", "payers", "last_fill", "n_results", "n_abnormal", "last_collection",
    )


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, fills and lab collections of every patient with a record, numbered in date order.

    Events without a date come last; on one day admissions precede fills and fills precede
    collections.  Most patients are numbered in one go.  Busy patients, who hold a large share of
    all events, are numbered day by day, and the events of their earlier days are added from one
    row per day; so no task holds all events of such a patient.
    """
    people, all_claims, all_labs = warehouse_patients(spark, root), pharmacy_claims(spark, root), lab_results(spark, root)
    stored = [rows.select("PatientID").where("PatientID IS NOT NULL") for rows in (patient_records(spark, root), all_claims, all_labs)]
    busy = F.broadcast(hot_keys(reduce(DataFrame.union, stored), "PatientID"))

    none = F.lit(None).cast("string")
    admitted = F.when(F.col("AdmissionDate").rlike(ISO_SHAPE), F.try_to_date("AdmissionDate", "yyyy-MM-dd"))
    admissions = people.select("PatientID", "AdmissionDate", "PrimaryCondition").distinct().select(
        "PatientID", admitted.alias("event_date"), F.lit(1).alias("_kind"), none.alias("event_id"), F.col("PrimaryCondition").alias("detail")
    )
    claims = claim_ops.current_claim_versions(all_claims.select("ClaimID", "PatientID", "FillDate", "Medication", "SubmittedAt"))
    fills = claims.select("PatientID", "FillDate", F.lit(2), "ClaimID", "Medication")

    def with_collections(labs: DataFrame) -> DataFrame:
        once = labs.select("PatientID", "CollectionDate", "LabTestID", "TestName").dropDuplicates(["LabTestID"])
        return admissions.union(fills).union(once.select("PatientID", "CollectionDate", F.lit(3), "LabTestID", "TestName"))

    day = F.coalesce(F.unix_date("event_date"), F.lit(2**31 - 1))
    earlier = Window.partitionBy("PatientID").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a result name one patient, so those of other patients can go before copies are dropped.
    busy_days = (
        with_collections(all_labs.join(busy, "PatientID", "left_semi")).join(busy, "PatientID", "left_semi")
        .groupBy("PatientID", day.alias("_part")).agg(F.count("*").alias("_n"))
        .select("PatientID", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    parts = people.select("PatientID").distinct().join(busy_days, "PatientID", "left").na.fill(0, ["_part", "_before"])

    events = with_collections(all_labs).join(busy.withColumn("_busy", F.lit(True)), "PatientID", "left")
    in_part = Window.partitionBy("PatientID", "_part").orderBy(
        F.asc_nulls_last("event_date"), "_kind", F.asc_nulls_first("event_id"), F.asc_nulls_first("detail")
    )
    return (
        events.withColumn("_part", F.when(F.col("_busy"), day).otherwise(0)).withColumn("_turn", F.row_number().over(in_part))
        .join(parts, ["PatientID", "_part"])
        .select(
            "PatientID", (F.col("_before") + F.col("_turn")).alias("event_no"), "event_date",
            F.element_at(F.array(F.lit("admission"), F.lit("fill"), F.lit("collection")), F.col("_kind")).alias("event_type"), "event_id", "detail",
        )
    )


PATIENT_TIMELINE_SQL = f"""
WITH people AS (SELECT * FROM ({WAREHOUSE_CLEANED_SQL}) w), events AS (
    SELECT DISTINCT PatientID, 1 AS turn, 'admission' AS event_type, AdmissionDate, PrimaryCondition AS detail, NULL AS event_id,
        CASE WHEN regexp_full_match(AdmissionDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(AdmissionDate AS DATE) END AS event_date
    FROM people
    UNION ALL SELECT PatientID, 2, 'fill', NULL, Medication, ClaimID, FillDate FROM {_CLAIMS} c
    UNION ALL SELECT PatientID, 3, 'collection', NULL, TestName, LabTestID, CollectionDate FROM {_LABS} l
)
SELECT PatientID, row_number() OVER (PARTITION BY PatientID ORDER BY event_date NULLS LAST, turn, event_id NULLS FIRST, detail NULLS FIRST)
    AS event_no, event_date, event_type, event_id, detail
FROM events WHERE PatientID IN (SELECT PatientID FROM people)
"""


def ldl_change_after_treatment(
    spark: SparkSession, root: str, medication: str = "Atorvastatin", test: str = "LDL Cholesterol"
) -> DataFrame:
    """A test's last value up to each treated patient's first fill of a medication, and the next one after it.

    A day counts with its highest value.  Patients without tests stay, with nulls.
    """
    claims = claim_ops.current_claim_versions(
        pharmacy_claims(spark, root).select("ClaimID", "PatientID", "FillDate", "Medication", "SubmittedAt")
    )
    treated = (
        claims.where((F.col("Medication") == medication) & F.col("PatientID").isNotNull())
        .groupBy("PatientID").agg(F.min("FillDate").alias("first_fill"))
    )
    days = (
        lab_ops.labs_for_test(lab_results(spark, root), test).where("TestResultValue IS NOT NULL")
        .groupBy("PatientID", F.col("CollectionDate").alias("day")).agg(F.max("TestResultValue").alias("value"))
    )
    tested = F.struct("day", "value")
    return (
        treated.join(days, "PatientID", "left").groupBy("PatientID", "first_fill")
        .agg(
            F.max(F.when(F.col("day") <= F.col("first_fill"), tested)).alias("b"),
            F.min(F.when(F.col("day") > F.col("first_fill"), tested)).alias("a"),
        )
        .select(
            "PatientID", "first_fill", F.col("b.day").alias("before_day"), F.col("b.value").alias("before_value"),
            F.col("a.day").alias("after_day"), F.col("a.value").alias("after_value"),
            (F.col("a.value") - F.col("b.value")).cast("decimal(13,2)").alias("change"),
        )
    )


LDL_CHANGE_AFTER_TREATMENT_SQL = f"""
WITH treated AS (
    SELECT PatientID, min(FillDate) AS first_fill FROM {_CLAIMS} c WHERE Medication = 'Atorvastatin' AND PatientID IS NOT NULL GROUP BY PatientID
), days AS (
    SELECT PatientID, CollectionDate AS day, max(TestResultValue) AS value FROM lab_results
    WHERE TestName = 'LDL Cholesterol' AND TestResultValue IS NOT NULL GROUP BY ALL
), around AS (
    SELECT *, (SELECT max(day) FROM days d WHERE d.PatientID = t.PatientID AND day <= first_fill) AS before_day,
        (SELECT min(day) FROM days d WHERE d.PatientID = t.PatientID AND day > first_fill) AS after_day
    FROM treated t
)
SELECT r.PatientID, first_fill, before_day, b.value AS before_value, after_day, a.value AS after_value,
    CAST(a.value - b.value AS DECIMAL(13,2)) AS change
FROM around r LEFT JOIN days b ON b.PatientID = r.PatientID AND b.day = before_day LEFT JOIN days a ON a.PatientID = r.PatientID AND a.day = after_day
"""
