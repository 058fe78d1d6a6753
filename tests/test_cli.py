"""The command-line runner lists the reports and writes a report's rows."""

from __future__ import annotations

import os

from clinarc.__main__ import available_jobs, main
from clinarc.plans import patients


def test_lists_the_reports():
    jobs = available_jobs()
    assert {"audit_report", "patient_lab_history", "kpi_summary", "claims_latest_upsert"} <= set(jobs)
    assert "warehouse_patients" in jobs and "_raw" not in jobs
    assert "claims_and_labs_indicators" not in jobs


def test_writes_a_report(spark, small_root, scratch):
    out = os.path.join(scratch, "report")
    assert main(["null_profile", "--tables", small_root, "--out", out], spark=spark) == 0
    written = {r["column_name"]: r["null_count"] for r in spark.read.parquet(out).collect()}
    assert written == {r["column_name"]: r["null_count"] for r in patients.null_profile(spark, small_root).collect()}
