"""The whole journey of the three systems' text extracts: load, audit, clean, publish and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import cohorts
from clinarc.plans.extracts import audit_and_clean_patients, ingest_extracts, share_extracts
from clinarc.plans.profiles import clean_patients_warehouse
from clinarc.plans.warehouse import BY_PATIENT, claims_and_labs_indicators
from clinarc.session import work_dir
from clinarc.sources import catalog
from clinarc.sources import extracts as ex
from clinarc.sources.tables import extract_lines


def report_findings(lines: DataFrame, location: str) -> DataFrame:
    """Load extract lines, write every report below ``location`` and return the key findings in one row.

    Below ``location``: ``loaded`` (typed tables, and the quarantine with file, line number and
    reason), ``shared`` (copies of the claims and lab extracts with their previews),
    ``patients`` (audit, export-cleaned table and its checks), ``listings`` (payer totals and
    high-risk results, highest first) and ``warehouse`` (the three published tables).
    """
    spark, base = lines.sparkSession, location.rstrip("/")
    loaded = ingest_extracts(lines, f"{base}/loaded")
    typed = {kind: spark.read.parquet(loaded.tables[kind.name]) for kind in ex.KINDS}
    people, claims, labs = (rows.select(*kind.column_names) for kind, rows in typed.items())
    share_extracts({kind.name: typed[kind] for kind in (ex.CLAIMS, ex.LABS)}, f"{base}/shared")
    audit_and_clean_patients(people, f"{base}/patients")
    indicators = claims_and_labs_indicators(claims, labs)
    indicators.payer_totals.write.mode("overwrite").parquet(f"{base}/listings/payer_totals")
    indicators.high_risk_results.write.mode("overwrite").parquet(f"{base}/listings/high_risk_results")
    # Text extracts carry no submission and report times; the published tables have columns for them.
    tables = {
        "patients": clean_patients_warehouse(people),
        "pharmacy_claims": claims.withColumn("SubmittedAt", F.lit(None).cast("timestamp_ntz")),
        "lab_results": labs.withColumn("ResultedAt", F.lit(None).cast("timestamp_ntz")),
    }
    catalog.publish_tables(tables, f"{base}/warehouse", source=loaded.staged, bucket_by=BY_PATIENT)

    published = spark.table("patients")
    counted = {
        "rejected_lines": spark.read.parquet(loaded.quarantine),
        "patient_rows": people,
        "clean_patient_rows": published,
        "born_before_1980": cohorts.patients_born_before(published),
        "female_diabetes": cohorts.condition_cohort(published),
    }
    return indicators.summary.withColumns({name: rows.agg(F.count("*")).scalar() for name, rows in counted.items()})


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Key findings of all extract files: reimbursement, LDL Cholesterol, data quality and cohorts."""
    return report_findings(extract_lines(spark, root), work_dir(spark, "findings"))
