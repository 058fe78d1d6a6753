"""Physical-plan checks: pushdown, pruning, top-k, no Python evaluation and no pair explosion."""

from __future__ import annotations

import pytest

from clinarc.operators.expand import salted_join
from clinarc.plans import claims, extracts, labs, patients, population, warehouse
from clinarc.sources.tables import lab_results, patient_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BATCH_JOBS = [
    patients.audit_report,
    patients.clean_patients_warehouse,
    patients.duplicate_rows,
    patients.fill_median,
    patients.cleaning_report,
    warehouse.patient_lab_history,
    warehouse.patient_payers,
    warehouse.kpi_summary,
    warehouse.orphan_fact_rows,
    warehouse.high_risk_patient_profiles,
    claims.claims_quality_audit,
    labs.lab_stats_by_test,
    labs.top_lab_record,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_pair_joins(spark, small_root, capsys, job):
    text = plan_text(job(spark, small_root), capsys)
    assert not [n for n in PYTHON_NODES if n in text]
    assert not [n for n in PAIR_NODES if n in text]


def test_test_name_filter_reaches_the_scan(spark, small_root, capsys):
    text = plan_text(labs.high_risk_results(spark, small_root), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters:" in line]
    assert pushed and "EqualTo(TestName,LDL Cholesterol)" in pushed[0] and "GreaterThan(TestResultValue,160.00)" in pushed[0]
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema:")]
    assert scan and all("ResultedAt" not in line and "Units" not in line for line in scan)


def test_join_reads_only_needed_columns(spark, small_root, capsys):
    text = plan_text(warehouse.patient_lab_history(spark, small_root), capsys)
    lab_scans = [line for line in text.splitlines() if "ReadSchema:" in line and "LabTestID" not in line and "TestName" in line]
    assert lab_scans
    assert all("ReferenceRangeLow" not in line and "CollectionDate" not in line for line in lab_scans)


def test_top_k_is_not_a_full_sort(spark, small_root, capsys):
    text = plan_text(labs.top_lab_results(spark, small_root), capsys)
    assert "TakeOrderedAndProject" in text
    text = plan_text(claims.preview_rows(spark, small_root), capsys)
    assert "TakeOrderedAndProject" in text


def test_deduplication_has_a_map_side_step(spark, small_root, capsys):
    text = plan_text(patients.drop_duplicate_rows(spark, small_root), capsys)
    assert text.count("HashAggregate") >= 2


def test_large_sides_are_not_forced_to_broadcast(spark, small_root, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(warehouse.patient_lab_history(spark, small_root), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The sides are shuffled into a sort-merge join; the only broadcasts are lookups of
    # the bounded hot-key set (left outer joins that build on it).
    assert "SortMergeJoin Inner" in text
    broadcast_joins = [line.strip() for line in text.splitlines() if "BroadcastHashJoin" in line and "+-" in line]
    assert broadcast_joins and all("BroadcastHashJoin LeftOuter BuildRight" in line for line in broadcast_joins)


def test_hot_keys_are_counted_without_repeating_the_join_side(spark, small_root, capsys):
    results = lab_results(spark, small_root)
    once, people = results.dropDuplicates(["LabTestID"]), patient_records(spark, small_root).select("PatientID").distinct()
    text = plan_text(salted_join(once, people, "PatientID", counted=results), capsys)
    assert text.count("hashpartitioning(LabTestID") == 1


@pytest.mark.parametrize("job", [population.patient_overview, population.condition_burden], ids=lambda f: f.__name__)
def test_patient_totals_read_only_needed_claim_columns(spark, small_root, capsys, job):
    text = plan_text(job(spark, small_root), capsys)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "ClaimID" in line]
    assert scans and not [c for c in ("Medication", "Dosage", "ClinicID", "ChargeAmount") if c in scans[0]]


def test_timeline_counts_days_of_busy_patients_only(spark, small_root, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(population.patient_timeline(spark, small_root), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The days counted are those of the few busy patients: they are picked before lab results are shuffled.
    assert "BroadcastHashJoin LeftSemi BuildRight" in text
    assert "SortMergeJoin LeftSemi" not in text


@pytest.mark.parametrize("job", [extracts.scan_delimited, extracts.malformed_extract_lines, extracts.scan_bom_csv], ids=lambda f: f.__name__)
def test_each_line_is_tokenized_once(spark, small_root, capsys, job):
    # Filters on the parse result must not inline (and so repeat) the tokenizer.
    text = plan_text(job(spark, small_root), capsys)
    assert text.count("regexp_extract_all(") == 1
