"""Jobs that act on single patients and payers: master records, outreach, billing review, forecasts, sharing.

Claims are their current versions and lab results count once, so resent copies change nothing.
The *_SQL constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.dates import ISO_SHAPE
from clinarc.operators.claims import current_claim_versions
from clinarc.operators.expand import salted_join
from clinarc.operators.labs import high_risk_results, labs_for_test
from clinarc.plans.patient_sql import WAREHOUSE_CLEANED_SQL
from clinarc.plans.patients import warehouse_patients
from clinarc.plans.population import CHRONIC_CONDITION_MONITORING_SQL, chronic_condition_monitoring, condition_code
from clinarc.schemas import TOTAL
from clinarc.session import work_dir
from clinarc.sources.tables import lab_results, pharmacy_claims

#: Columns of a patient that repeated records may dispute.
SETTLED = ("DateOfBirth", "Gender", "ZipCode", "PrimaryCondition")

#: Chronic conditions and the medications that treat each.
TREATMENTS = {
    "Type 2 Diabetes": ("Metformin",),
    "Hypertension": ("Amlodipine", "Lisinopril", "Losartan"),
    "Hyperlipidemia": ("Atorvastatin", "Simvastatin"),
}
REASONS = ("high_ldl", "untested", "untreated")

#: Dates and times of claims and lab results, with the column that gives the year alone.
YEARS = {"FillDate": "fill_year", "SubmittedAt": "submission_year", "CollectionDate": "collection_year", "ResultedAt": "report_year"}

_CURRENT_SQL = "(SELECT DISTINCT ON (ClaimID) * FROM pharmacy_claims ORDER BY ClaimID, SubmittedAt DESC)"


def _iso_date(column: str) -> Column:
    """The date written yyyy-MM-dd in a text column; null for any other text."""
    return F.when(F.col(column).rlike(ISO_SHAPE), F.try_to_date(column, "yyyy-MM-dd"))


def settle_patients(records: DataFrame) -> DataFrame:
    """One row per PatientID from cleaned records that may repeat or contradict each other.

    Every column takes its known value from the latest dated admission, the greatest text on a
    tie; null, blank and unknown values never win.  ``disputed`` names the columns with more
    than one known value.
    """
    admitted = records.withColumn("_admitted", _iso_date("AdmissionDate"))
    known = {c: F.when(F.col(c).rlike(r"[^ \t\r\n]") & (F.lower(c) != "unknown"), F.col(c)) for c in SETTLED}
    settled = admitted.groupBy("PatientID").agg(
        *[F.max(F.when(value.isNotNull(), F.struct("_admitted", value.alias("value")))).alias(c) for c, value in known.items()],
        F.max("_admitted").alias("last_admission"),
        *[(F.min(value) != F.max(value)).alias(f"_{c}") for c, value in known.items()],
    )
    disputed = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in SETTLED]))
    return settled.select("PatientID", *[F.col(c)["value"].alias(c) for c in SETTLED], "last_admission", disputed.alias("disputed"))


def patient_master(spark: SparkSession, root: str) -> DataFrame:
    """One settled record per patient, with the columns its records dispute."""
    return settle_patients(warehouse_patients(spark, root))


_KNOWN_SQL = "regexp_matches({0}, '[^ \\t\\r\\n]') AND lower({0}) <> 'unknown'"
PATIENT_MASTER_SQL = (
    "WITH w AS (SELECT *, CASE WHEN regexp_full_match(AdmissionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(AdmissionDate AS DATE) END AS day "
    f"FROM ({WAREHOUSE_CLEANED_SQL}) c) SELECT PatientID, "
    + ", ".join(
        f"(SELECT {c} FROM w r WHERE r.PatientID = p.PatientID AND {_KNOWN_SQL.format(c)} ORDER BY day DESC NULLS LAST, {c} DESC LIMIT 1) AS {c}"
        for c in SETTLED
    )
    + ", max(day) AS last_admission, list_filter(["
    + ", ".join(f"CASE WHEN count(DISTINCT {c}) FILTER (WHERE {_KNOWN_SQL.format(c)}) > 1 THEN '{c}' END" for c in SETTLED)
    + "], lambda x: x IS NOT NULL) AS disputed FROM w p GROUP BY PatientID"
)


def double_billed_fills(spark: SparkSession, root: str) -> DataFrame:
    """Fills of one medication on one day that were paid under two or more claims."""
    paid = current_claim_versions(pharmacy_claims(spark, root)).where("PatientID IS NOT NULL AND PaidAmount > 0")
    total = F.sum("PaidAmount").cast(TOTAL)
    return paid.groupBy("PatientID", "Medication", "FillDate").agg(
        F.count("*").alias("n_claims"),
        F.array_sort(F.collect_list("ClaimID")).alias("claim_ids"),
        F.array_sort(F.collect_set("Payer")).alias("payers"),
        total.alias("total_paid"),
        (total - F.max("PaidAmount")).cast(TOTAL).alias("at_stake"),
    ).where("n_claims > 1")


DOUBLE_BILLED_FILLS_SQL = f"""
SELECT PatientID, Medication, FillDate, CAST(count(*) AS BIGINT) AS n_claims, list(ClaimID ORDER BY ClaimID) AS claim_ids,
    coalesce(list_sort(list(DISTINCT Payer) FILTER (WHERE Payer IS NOT NULL)), []) AS payers,
    CAST(sum(PaidAmount) AS DECIMAL(22,2)) AS total_paid, CAST(sum(PaidAmount) - max(PaidAmount) AS DECIMAL(22,2)) AS at_stake
FROM {_CURRENT_SQL} c WHERE PatientID IS NOT NULL AND PaidAmount > 0 GROUP BY PatientID, Medication, FillDate HAVING count(*) > 1
"""


def payer_reimbursement_forecast(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Monthly totals of every payer, followed by a straight-line forecast of the next ``months``.

    Months without a payment count as zero; forecasts never fall below zero.
    """
    current = current_claim_versions(pharmacy_claims(spark, root)).select(
        "Payer", F.trunc("FillDate", "month").alias("month"), "PaidAmount"
    )
    totals = current.groupBy("Payer", "month").agg(F.sum("PaidAmount").alias("paid"))
    span = totals.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    calendar = (
        totals.where("Payer IS NOT NULL").select("Payer").distinct().withColumn("_span", span)
        .select("Payer", "_span", F.posexplode(F.sequence("_span.first", F.add_months("_span.last", months), F.expr("interval 1 month"))).alias("_at", "month"))
    )
    history = calendar.join(totals, ["Payer", "month"], "left").withColumn(
        "total_paid", F.when(F.col("month") <= F.col("_span.last"), F.coalesce("paid", F.lit(0))).cast(TOTAL)
    )
    value, at = F.col("total_paid").cast("double"), F.col("_at").cast("double")
    line = history.where("total_paid IS NOT NULL").groupBy("Payer").agg(
        F.coalesce(F.regr_slope(value, at), F.lit(0.0)).alias("_slope"), F.avg(value).alias("_mean"), F.avg(at).alias("_middle")
    )
    ahead = F.greatest(F.lit(0.0), F.col("_mean") + F.col("_slope") * (at - F.col("_middle")))
    return history.join(line, "Payer").select("Payer", "month", "total_paid", F.when(F.col("total_paid").isNull(), ahead).alias("forecast"))


PAYER_REIMBURSEMENT_FORECAST_SQL = f"""
WITH c AS (SELECT Payer, CAST(date_trunc('month', FillDate) AS DATE) AS month, PaidAmount FROM {_CURRENT_SQL} x),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month) + INTERVAL 3 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
h AS (
    SELECT p.Payer, m.month, row_number() OVER (PARTITION BY p.Payer ORDER BY m.month) AS place,
        CASE WHEN m.month <= (SELECT max(month) FROM c) THEN
            CAST(coalesce((SELECT sum(PaidAmount) FROM c WHERE c.Payer = p.Payer AND c.month = m.month), 0) AS DECIMAL(22,2)) END AS total_paid
    FROM (SELECT DISTINCT Payer FROM c WHERE Payer IS NOT NULL) p, m
), l AS (
    SELECT Payer, avg(total_paid) AS mean, avg(place) AS middle,
        coalesce(covar_pop(CAST(total_paid AS DOUBLE), place) / nullif(var_pop(place), 0), 0) AS slope
    FROM h WHERE total_paid IS NOT NULL GROUP BY Payer
)
SELECT h.Payer, month, total_paid, CASE WHEN total_paid IS NULL THEN greatest(0, mean + slope * (place - middle)) END AS forecast FROM h JOIN l ON h.Payer = l.Payer
"""


def care_gap_outreach(spark: SparkSession, root: str) -> DataFrame:
    """Patients to contact, with every reason: high LDL, a monitoring test never done, no medication."""
    people = warehouse_patients(spark, root)
    high = high_risk_results(labs_for_test(lab_results(spark, root))).select("PatientID")
    untested = chronic_condition_monitoring(spark, root).where("n_results = 0").select("PatientID")

    names = F.array(*[F.lit(name) for name in TREATMENTS])
    ill = people.select("PatientID", F.explode(F.filter(names, lambda name: F.contains(F.lower("PrimaryCondition"), F.lower(name)))).alias("condition"))
    treats = F.create_map(*[F.lit(x) for name, drugs in TREATMENTS.items() for drug in drugs for x in (drug, name)])
    treated = current_claim_versions(pharmacy_claims(spark, root)).select("PatientID", treats[F.col("Medication")].alias("condition"))
    untreated = ill.distinct().join(treated.where("condition IS NOT NULL").distinct(), ["PatientID", "condition"], "left_anti").select("PatientID")

    found = None
    for reason, rows in zip(REASONS, (high, untested, untreated), strict=True):
        rows = rows.select("PatientID", F.lit(reason).alias("reason"))
        found = rows if found is None else found.unionByName(rows)
    listed = found.where("PatientID IS NOT NULL").groupBy("PatientID").agg(F.collect_set("reason").alias("_found"))
    reasons = F.array_intersect(F.array(*[F.lit(reason) for reason in REASONS]), "_found")
    return listed.join(settle_patients(people), "PatientID", "left").select("PatientID", reasons.alias("reasons"), *SETTLED)


CARE_GAP_OUTREACH_SQL = f"""
WITH treatments(name, drugs) AS (VALUES {", ".join(f"('{name}', {list(drugs)})" for name, drugs in TREATMENTS.items())}),
found AS (
    SELECT PatientID, 1 AS place, 'high_ldl' AS reason FROM lab_results WHERE TestName = 'LDL Cholesterol' AND TestResultValue > 160
    UNION SELECT PatientID, 2, 'untested' FROM ({CHRONIC_CONDITION_MONITORING_SQL}) t WHERE n_results = 0
    UNION SELECT PatientID, 3, 'untreated' FROM ({WAREHOUSE_CLEANED_SQL}) w, treatments
        WHERE contains(lower(PrimaryCondition), lower(name))
        AND NOT EXISTS (SELECT 1 FROM {_CURRENT_SQL} c WHERE c.PatientID = w.PatientID AND list_contains(drugs, c.Medication))
)
SELECT f.PatientID, list(reason ORDER BY place) AS reasons, any_value(DateOfBirth) AS DateOfBirth, any_value(Gender) AS Gender,
    any_value(ZipCode) AS ZipCode, any_value(PrimaryCondition) AS PrimaryCondition
FROM found f LEFT JOIN ({PATIENT_MASTER_SQL}) m ON m.PatientID = f.PatientID GROUP BY f.PatientID
"""


def pseudonym(column: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under a 32-byte secret, as lower-case hex."""
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(column, "UTF-8")), 256))), 256)


def years_only(facts: DataFrame) -> DataFrame:
    """Claims or lab results with each date and time shortened to its year."""
    return facts.select(*[F.year(c).alias(YEARS[c]) if c in YEARS else F.col(c) for c in facts.columns])


def share_without_names(
    people: DataFrame, claims: DataFrame, labs: DataFrame, location: str, secret: bytes, least_patients: int = 11,
    counted: Mapping[str, DataFrame] | None = None,
) -> dict[str, str]:
    """Write patients, claims and lab results without names below ``location``; the path of each.

    ``people`` has one row per patient.  A combination of birth decade, gender and condition
    code is only shown if at least ``least_patients`` patients share it.  Identifiers, ZIP codes
    and condition texts are left out and dates shortened to years.  Whoever holds ``secret`` can
    make the same pseudonyms again; it is written nowhere.  ``counted`` may name the stored
    tables behind "claims" and "lab_results", where patients with very many rows are found
    without computing both again.
    """
    spark, base = people.sparkSession, location.rstrip("/")
    shown = ["birth_decade", "Gender", "condition_code"]
    named, pseudonyms = people.where("PatientID IS NOT NULL"), pseudonym("PatientID", secret).alias("pseudonym")
    described = named.select(
        "PatientID", (F.floor(F.year(_iso_date("DateOfBirth")) / 10) * 10).cast("int").alias("birth_decade"), "Gender", condition_code().alias("condition_code"),
    )
    common = described.groupBy(*shown).count().where(F.col("count") >= least_patients).select(*[F.col(c).alias(f"_{c}") for c in shown])
    alike = F.lit(True)
    for c in shown:
        alike &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    paths = {name: f"{base}/{name}" for name in ("patients", "claims", "lab_results")}
    # Pseudonyms are five times as long as identifiers, so they are made after the join.
    described.join(common, alike, "left").select(pseudonyms, *[F.col(f"_{c}").alias(c) for c in shown]).write.mode("overwrite").parquet(paths["patients"])

    names = named.select("PatientID", pseudonyms)
    for name, facts, hidden in (("claims", claims, "ClaimID"), ("lab_results", labs, "LabTestID")):
        known = years_only(facts.where("PatientID IS NOT NULL"))
        columns = [c for c in known.columns if c not in ("PatientID", hidden)]
        stored = (counted or {}).get(name, facts).where("PatientID IS NOT NULL")
        shared = salted_join(known, names, "PatientID", counted=stored)
        shared.select("pseudonym", *columns).write.mode("overwrite").parquet(paths[name])
    return paths


def deidentified_export(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Patients of a shared copy of all three systems that names nobody; a new secret unless one is given."""
    claims, labs = pharmacy_claims(spark, root), lab_results(spark, root)
    paths = share_without_names(
        patient_master(spark, root),
        current_claim_versions(claims),
        years_only(labs).dropDuplicates(["LabTestID"]),
        work_dir(spark, "shared"),
        secret or secrets.token_bytes(32),
        counted={"claims": claims, "lab_results": labs},
    )
    return spark.read.parquet(paths["patients"])
