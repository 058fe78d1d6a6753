"""Writers and loaders: reruns, restarts, round trips and file shapes."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinarc.operators.cohorts import patient_payers
from clinarc.plans.extracts import audit_and_clean_patients, convert_extracts, ingest_extracts
from clinarc.plans import warehouse
from clinarc.plans.warehouse import table_shape
from clinarc.schemas import EXTRACT_LINE_SCHEMA, PATIENT_SCHEMA
from clinarc.sources import catalog, files
from clinarc.sources.tables import extract_lines, patient_records


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_rerun_replaces_instead_of_doubling(spark, small_root, scratch):
    lines = extract_lines(spark, small_root)
    location = os.path.join(scratch, "ingest")
    first = ingest_extracts(lines, location)
    tables = {k: _rows(spark.read.parquet(p)) for k, p in first.tables.items()}
    quarantine = _rows(spark.read.parquet(first.quarantine))
    # A stopped or repeated run is simply run again: nothing doubles.
    again = ingest_extracts(lines, location)
    assert {k: _rows(spark.read.parquet(p)) for k, p in again.tables.items()} == tables
    assert _rows(spark.read.parquet(again.quarantine)) == quarantine
    counts = {r["file_name"]: r for r in again.counts.collect()}
    for kind, path in again.tables.items():
        per_file = Counter(r["file_name"] for r in spark.read.parquet(path).select("file_name").collect())
        for name, n in per_file.items():
            assert counts[name]["loaded_rows"] == n


def test_ingest_of_one_corrected_file_replaces_only_that_file(spark, scratch):
    header = "ClaimID,PatientID,Medication,Dosage,FillDate,Payer,ClinicID,ChargeAmount,PaidAmount"
    # Made-up claim lines of two files; the second delivery corrects file b.
    first = [
        ("claims_a.txt", 1, header), ("claims_a.txt", 2, "RX1,PT1,M,5mg,2024-01-01,Private,C01,1.00,1.00"),
        ("claims_b.txt", 1, header), ("claims_b.txt", 2, "RX2,PT2,M,5mg,2024-13-01,Private,C01,1.00,1.00"),
    ]
    corrected = [
        ("claims_b.txt", 1, header), ("claims_b.txt", 2, "RX2,PT2,M,5mg,2024-12-01,Private,C01,1.00,1.00"),
    ]
    location = os.path.join(scratch, "ingest")
    ingest_extracts(spark.createDataFrame(first, EXTRACT_LINE_SCHEMA), location)
    run = ingest_extracts(spark.createDataFrame(corrected, EXTRACT_LINE_SCHEMA), location)
    claims = sorted(r["ClaimID"] for r in spark.read.parquet(run.tables["claims"]).collect())
    assert claims == ["RX1", "RX2"]
    assert spark.read.parquet(run.quarantine).where("file_name = 'claims_b.txt'").count() == 0


def test_clean_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up patient rows with commas, quotes, non-ASCII text, padding and leading zeros.
    rows = [
        ("PT1", "1980-01-01", " Male", "01234", 'Hypertension, "white coat" (I10)', "2024-01-01"),
        ("PT2", None, "Female ", "00000", "Osteoarthritis – knee, è", None),
        ("PT3", "Unknown", "\tF", "12345-6789", "#not a comment", ""),
    ]
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    path = os.path.join(scratch, "csv")
    files.write_csv(df, path)
    files.write_csv(df, path)  # replacing earlier output
    back = files.read_csv(spark, path, PATIENT_SCHEMA)
    want = Counter(tuple(None if v == "" else v for v in r) for r in rows)
    got = Counter(tuple(None if v == "" else v for v in r) for r in back.collect())
    assert got == want
    assert back.columns == list(PATIENT_SCHEMA.fieldNames())


def test_worksheet_shards_carry_a_header_and_bounded_rows(spark, scratch):
    df = spark.range(25).selectExpr("CAST(id AS STRING) AS ClaimID").coalesce(1)
    path = os.path.join(scratch, "shards")
    files.write_csv(df, path, max_rows_per_file=10)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert len(parts) == 3
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "ClaimID" and len(lines) - 1 <= 10


def test_conversion_is_repeatable(spark, small_root, scratch):
    lines = extract_lines(spark, small_root)
    location = os.path.join(scratch, "convert")
    first = convert_extracts(lines, location)
    shapes = _rows(first.shapes)
    second = convert_extracts(lines, location)
    assert _rows(second.shapes) == shapes
    assert {k: spark.read.parquet(v).count() for k, v in second.previews.items()} == {"claims": 5, "labs": 5}


def test_clean_csv_round_trip_keeps_line_breaks(spark, scratch):
    # Made-up conditions that hold each kind of line break.
    rows = [(f"PT{i}", None, "Male", "01234", text, "2024-01-01") for i, text in enumerate(("a\nb", "a\r\nb", 'a "x"\n\nb', "a\rb"))]
    path = os.path.join(scratch, "csv")
    files.write_csv(spark.createDataFrame(rows, PATIENT_SCHEMA), path)
    assert sorted(tuple(r) for r in files.read_csv(spark, path, PATIENT_SCHEMA).collect()) == rows


def test_patient_job_writes_every_step(spark, small_root, scratch):
    run = audit_and_clean_patients(patient_records(spark, small_root), os.path.join(scratch, "job"))
    assert list(run.reports) == ["audit", "nonstandard_dates", "cleaning", "gender", "iso_check"]
    reports = {name: spark.read.parquet(path) for name, path in run.reports.items()}
    assert all(report.count() for report in reports.values())
    assert {r["Gender"] for r in reports["gender"].collect()} >= {"Male", "Female"}
    written = {name: max(os.path.getmtime(p) for p in glob.glob(f"{path}/part-*")) for name, path in run.reports.items()}
    assert written["audit"] <= min(os.path.getmtime(p) for p in glob.glob(f"{run.cleaned}/part-*"))


def test_stopped_publishing_leaves_the_old_set(spark, scratch):
    good = {"snapshot_one": spark.range(3), "snapshot_two": spark.range(4)}
    broken = {"snapshot_one": spark.range(7), "snapshot_two": spark.range(3).select(F.raise_error(F.lit("broken input")).cast("long").alias("id"))}
    assert [tuple(r) for r in catalog.publish_tables(good, scratch, "first", "1").collect()] == [("snapshot_one", 3), ("snapshot_two", 4)]
    with pytest.raises(Exception, match="broken input"):
        catalog.publish_tables(broken, scratch, "second", "2")
    assert (spark.table("snapshot_one").count(), spark.table("snapshot_two").count()) == (3, 4)
    assert catalog.published_source(spark) == ("first", "1")

    catalog.publish_tables({"snapshot_one": spark.range(5), "snapshot_two": spark.range(6)}, scratch, "it's", "3")
    assert (spark.table("snapshot_one").count(), spark.table("snapshot_two").count()) == (5, 6)
    assert catalog.published_source(spark) == ("it's", "3")
    assert len(catalog.old_snapshots(spark, "snapshot_one")) == 2
    assert len(catalog.old_snapshots(spark, "snapshot_two")) == 1


def test_other_tables_are_not_replaced(spark, scratch):
    spark.range(1).write.option("path", f"{scratch}/own").saveAsTable("own_table")
    with pytest.raises(ValueError, match="not published here"):
        catalog.publish_tables({"own_table": spark.range(2)}, scratch)
    assert spark.table("own_table").count() == 1


def test_sql_sees_replaced_extracts(spark, small_root, scratch, monkeypatch):
    for name in ("patient_records", "pharmacy_claims", "lab_results"):
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    count = lambda: warehouse.run_sql(spark, scratch, "SELECT count(*) FROM pharmacy_claims").first()[0]
    rows = spark.read.parquet(f"{small_root}/pharmacy_claims.parquet")
    assert count() == rows.count()
    rows.limit(5).write.mode("overwrite").parquet(f"{scratch}/pharmacy_claims.parquet")
    assert count() == 5
    monkeypatch.setattr(warehouse, "publish_tables", lambda *_: pytest.fail("unchanged files were published again"))
    assert count() == 5


def test_published_tables_join_without_a_shuffle(spark, small_root):
    warehouse.publish_tables(spark, small_root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = patient_payers(spark.table("patients"), spark.table("pharmacy_claims"))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Exchange" not in plan


def test_patient_job_keeps_empty_texts(spark, scratch):
    # Made-up records: an empty text is a value, a missing one is not.
    raw = spark.createDataFrame([("PT1", "", "", "", "", None), ("PT2", None, None, None, None, "")], PATIENT_SCHEMA)
    run = audit_and_clean_patients(raw, os.path.join(scratch, "job"))
    found = sorted(tuple(r) for r in spark.read.parquet(run.rows).collect())
    assert found == [("PT1", "", "", "", "", None), ("PT2", "Unknown", None, "Unknown", None, None)]
    assert [tuple(r) for r in spark.read.parquet(run.reports["gender"]).collect()] == [("", 1)]


def test_shape_counts_stored_columns(spark, small_root, scratch):
    for name in ("patient_records", "pharmacy_claims", "lab_results"):
        spark.read.parquet(f"{small_root}/{name}.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{scratch}/{name}.parquet")
    assert {r["table_name"]: r["column_count"] for r in table_shape(spark, scratch).collect()} == {
        "patient_records": 7, "pharmacy_claims": 11, "lab_results": 11,
    }
