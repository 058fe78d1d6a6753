"""Streaming jobs over several arriving files, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinarc.operators import claims as claim_ops
from clinarc.plans.profiles import clean_patients_warehouse
from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA
from clinarc.streaming import jobs
from clinarc.streaming.sinks import run_until_idle
from clinarc.streaming.sources import claims_stream, lab_results_stream, patient_records_stream

D = decimal.Decimal


def _claim(cid, pid, payer, fill, paid, submitted, medication="Metformin"):
    return (cid, pid, medication, "20mg", fill, payer, "C01", D("300.00"), paid, submitted)


F1 = dt.date(2024, 6, 3)  # a Monday
F2 = dt.date(2024, 6, 12)

# Made-up claim submissions, split into arrival files.
CLAIM_FILES = [
    [
        _claim("RX1", "PT1", "Private", F1, D("100.00"), dt.datetime(2024, 6, 4, 9)),
        _claim("RX2", "PT2", "Medicare", F2, D("50.00"), dt.datetime(2024, 6, 13, 9)),
        _claim("RX3", "PT3", None, F1, D("10.00"), dt.datetime(2024, 6, 4, 9)),
    ],
    [
        # adjustment of RX1, a copy of RX2, a late adjustment of RX2
        _claim("RX1", "PT1", "Private", F1, D("80.00"), dt.datetime(2024, 6, 20, 9)),
        _claim("RX2", "PT2", "Medicare", F2, D("50.00"), dt.datetime(2024, 6, 13, 9)),
        _claim("RX2", "PT2", "Medicare", F2, D("45.00"), dt.datetime(2024, 8, 1, 9)),
        _claim("RX4", "PT4", "Private", F2, None, dt.datetime(2024, 6, 14, 9)),
    ],
    [
        # an older version of RX1 arriving last changes nothing
        _claim("RX1", "PT1", "Private", F1, D("90.00"), dt.datetime(2024, 6, 10, 9)),
        _claim("RX5", "PT5", "private", F2, D("300.50"), dt.datetime(2024, 6, 12, 23, 59)),
    ],
]


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _glob(folder):
    return os.path.join(folder, "*", "*.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def _run(start, spark, landing, out, ckpt, stream_fn, files, first=1):
    """Land the first ``first`` files, run, land the rest, restart from the checkpoint."""
    for i, rows in enumerate(files[:first]):
        _land(spark, landing, f"f{i}", rows, CLAIM_SCHEMA if stream_fn is claims_stream else None)
    run_until_idle(start(stream_fn(spark, _glob(landing), 1), out, ckpt))
    for i, rows in enumerate(files[first:], start=first):
        _land(spark, landing, f"f{i}", rows, CLAIM_SCHEMA if stream_fn is claims_stream else None)
    run_until_idle(start(stream_fn(spark, _glob(landing), 1), out, ckpt))
    # A restart with nothing new must change nothing.
    run_until_idle(start(stream_fn(spark, _glob(landing), 1), out, ckpt))


def _all_claims(spark):
    return spark.createDataFrame([r for f in CLAIM_FILES for r in f], CLAIM_SCHEMA)


def test_claims_ingest_keeps_every_row_once(spark, landing, scratch):
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_claims_ingest, spark, landing, out, ckpt, claims_stream, CLAIM_FILES)
    assert _rows(jobs.read_ingested_claims(spark, out)) == _rows(_all_claims(spark))
    assert jobs.read_rejected_files(spark, out).count() == 0


def test_claims_ingest_rejects_files_with_another_schema(spark, landing, scratch):
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _land(spark, landing, "f0", CLAIM_FILES[0], CLAIM_SCHEMA)
    # A made-up file that lacks SubmittedAt, and one whose PaidAmount is text.
    narrow = spark.createDataFrame(CLAIM_FILES[1], CLAIM_SCHEMA).drop("SubmittedAt")
    narrow.coalesce(1).write.parquet(os.path.join(landing, "f1"))
    retyped = spark.createDataFrame(CLAIM_FILES[2], CLAIM_SCHEMA).withColumn("PaidAmount", F.col("PaidAmount").cast("string"))
    retyped.coalesce(1).write.parquet(os.path.join(landing, "f2"))
    run_until_idle(jobs.start_claims_ingest(claims_stream(spark, _glob(landing), 1), out, ckpt))
    assert _rows(jobs.read_ingested_claims(spark, out)) == _rows(spark.createDataFrame(CLAIM_FILES[0], CLAIM_SCHEMA))
    rejected = [r["file"] for r in jobs.read_rejected_files(spark, out).collect()]
    assert len(rejected) == 2 and all("/f1/" in p or "/f2/" in p for p in rejected)


def test_claims_dedup_drops_copies_across_batches(spark, landing, scratch):
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_claims_dedup, spark, landing, out, ckpt, claims_stream, CLAIM_FILES)
    got = _rows(jobs.read_appended(spark, out, CLAIM_SCHEMA))
    assert got == Counter(set(tuple(r) for r in _all_claims(spark).collect()))


def test_upsert_keeps_newest_version_whatever_the_order(spark, landing, scratch):
    log, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_claims_upsert, spark, landing, log, ckpt, claims_stream, CLAIM_FILES)
    got = _rows(jobs.read_current_claims(spark, log))
    want = _rows(claim_ops.current_claim_versions(_all_claims(spark)).select(*CLAIM_SCHEMA.fieldNames()))
    assert got == want
    current = {r["ClaimID"]: r for r in jobs.read_current_claims(spark, log).collect()}
    assert current["RX1"]["PaidAmount"] == D("80.00")
    # Replaying the whole input from a fresh checkpoint into the same table changes nothing.
    run_until_idle(jobs.start_claims_upsert(claims_stream(spark, _glob(landing)), log, os.path.join(scratch, "c2")))
    assert _rows(jobs.read_current_claims(spark, log)) == want


def test_running_payer_totals(spark, landing, scratch):
    log, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_payer_totals, spark, landing, log, ckpt, claims_stream, CLAIM_FILES)
    got = _rows(jobs.read_payer_totals(spark, log))
    assert got == _rows(claim_ops.payer_totals(_all_claims(spark)))


def test_weekly_totals_follow_current_versions(spark, landing, scratch):
    log, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_weekly_payer_totals, spark, landing, log, ckpt, claims_stream, CLAIM_FILES)
    got = _rows(jobs.read_weekly_payer_totals(spark, log))
    want = _rows(claim_ops.weekly_payer_totals(claim_ops.current_claim_versions(_all_claims(spark))))
    assert got == want
    weeks = {(r["Payer"], r["week_start"]): r for r in jobs.read_weekly_payer_totals(spark, log).collect()}
    # RX1's adjustment replaced its first version; RX2's late adjustment removed it entirely.
    assert weeks[("Private", F1)]["total_paid"] == D("80.00")
    assert ("Medicare", dt.date(2024, 6, 10)) not in weeks
    # RX4 has no paid amount: it counts as a claim and adds 0.00.
    assert weeks[("Private", dt.date(2024, 6, 10))]["n_claims"] == 1
    assert weeks[("Private", dt.date(2024, 6, 10))]["total_paid"] == D("0.00")


def test_alert_streams(spark, landing, scratch):
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_high_paid_alerts, spark, landing, out, ckpt, claims_stream, CLAIM_FILES)
    got = _rows(spark.read.parquet(out))
    assert got == _rows(claim_ops.high_paid_claims(_all_claims(spark)))
    assert sum(got.values()) == 1


# Made-up lab results; LB1 is resent in a later file.
LAB_FILES = [
    [("PT1", "LB1", dt.date(2024, 1, 1), "LDL Cholesterol", D("170.00"), "mg/dL", D("70"), D("130"), "High", dt.datetime(2024, 1, 2))],
    [("PT2", "LB2", dt.date(2024, 1, 1), "LDL Cholesterol", D("160.00"), "mg/dL", D("70"), D("130"), "High", dt.datetime(2024, 1, 2))],
    [
        ("PT1", "LB1", dt.date(2024, 1, 1), "LDL Cholesterol", D("170.00"), "mg/dL", D("70"), D("130"), "High", dt.datetime(2024, 1, 2)),
        ("PT3", "LB3", dt.date(2024, 1, 1), "LDL cholesterol", D("190.00"), "mg/dL", D("70"), D("130"), "High", dt.datetime(2025, 1, 2)),
    ],
]


def test_lab_ingest_drops_late_resent_copies(spark, landing, scratch):
    for i, rows in enumerate(LAB_FILES[:2]):
        _land(spark, landing, f"f{i}", rows, LAB_SCHEMA)
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    run_until_idle(jobs.start_lab_results_ingest(lab_results_stream(spark, _glob(landing), 1), out, ckpt))
    _land(spark, landing, "f2", LAB_FILES[2], LAB_SCHEMA)
    run_until_idle(jobs.start_lab_results_ingest(lab_results_stream(spark, _glob(landing), 1), out, ckpt))
    got = jobs.read_appended(spark, out, LAB_SCHEMA)
    assert sorted(r["LabTestID"] for r in got.collect()) == ["LB1", "LB2", "LB3"]

    alerts_out, alerts_ckpt = os.path.join(scratch, "a"), os.path.join(scratch, "ac")
    run_until_idle(jobs.start_high_risk_alerts(lab_results_stream(spark, _glob(landing), 1), alerts_out, alerts_ckpt))
    alerts = spark.read.parquet(alerts_out).collect()
    assert [(r["PatientID"], r["TestResultValue"]) for r in alerts] == [("PT1", D("170.00")), ("PT1", D("170.00"))]


# Made-up patient records; the copy arrives in a later file.
PATIENT_FILES = [
    [("PT1", None, "m", "01234", "Asthma (J45.909)", "07-06-2024"), ("PT2", "1970-01-01", "F", None, "X", "45439.00")],
    [("PT1", None, "m", "01234", "Asthma (J45.909)", "07-06-2024"), ("PT1", "Unknown", "m", "01234", "Asthma (J45.909)", "07-06-2024")],
]


def test_patient_stream_cleaning_matches_batch_profile(spark, landing, scratch):
    _land(spark, landing, "f0", PATIENT_FILES[0], PATIENT_SCHEMA)
    out, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    run_until_idle(jobs.start_patient_cleaning(patient_records_stream(spark, _glob(landing), 1), out, ckpt))
    _land(spark, landing, "f1", PATIENT_FILES[1], PATIENT_SCHEMA)
    run_until_idle(jobs.start_patient_cleaning(patient_records_stream(spark, _glob(landing), 1), out, ckpt))
    got = _rows(jobs.read_appended(spark, out, PATIENT_SCHEMA))
    want = _rows(clean_patients_warehouse(spark.createDataFrame([r for f in PATIENT_FILES for r in f], PATIENT_SCHEMA)))
    assert got == want
    assert sum(got.values()) == 2


_VERSION = st.tuples(
    st.sampled_from(["RX1", "RX2", "RX3", "RX4"]),
    st.integers(min_value=0, max_value=90),  # submission day offset, unique per claim below
    st.sampled_from(["Private", "Medicare", None]),
    st.integers(min_value=0, max_value=20),  # fill day offset
    st.one_of(st.none(), st.integers(min_value=0, max_value=50000)),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=st.lists(_VERSION, min_size=1, max_size=14), files=st.integers(min_value=1, max_value=4), seed=st.integers(0, 1000))
def test_weekly_totals_match_batch_for_random_arrivals(spark, tmp_path_factory, versions, files, seed):
    import random

    # Made-up claim versions; a claim's versions differ in submission time, copies repeat one.
    seen, rows = set(), []
    for cid, sub, payer, fill, cents in versions:
        key = (cid, sub)
        if key in seen:
            continue
        seen.add(key)
        fill_date = dt.date(2024, 6, 1) + dt.timedelta(days=fill)
        paid = None if cents is None else D(cents) / 100
        rows.append(_claim(cid, "PT1", payer, fill_date, paid, dt.datetime(2024, 6, 1) + dt.timedelta(days=sub)))
    rows += rows[: len(rows) // 3]
    random.Random(seed).shuffle(rows)
    folder = str(tmp_path_factory.mktemp("arrivals"))
    chunks = [rows[i::files] for i in range(files)]
    for i, chunk in enumerate(c for c in chunks if c):
        _land(spark, folder, f"f{i}", chunk, CLAIM_SCHEMA)
    out, ckpt = str(tmp_path_factory.mktemp("weekly")), str(tmp_path_factory.mktemp("ckpt"))
    run_until_idle(jobs.start_weekly_payer_totals(claims_stream(spark, _glob(folder), 1), out, ckpt))
    got = _rows(jobs.read_weekly_payer_totals(spark, out))
    want = _rows(claim_ops.weekly_payer_totals(claim_ops.current_claim_versions(spark.createDataFrame(rows, CLAIM_SCHEMA))))
    assert got == want


def test_a_second_checkpoint_loses_and_doubles_nothing(spark, landing, scratch):
    _land(spark, landing, "f0", CLAIM_FILES[0], CLAIM_SCHEMA)
    claims, weeks, payers = (os.path.join(scratch, name) for name in ("claims", "weeks", "payers"))

    def run(number):
        for start, out in ((jobs.start_claims_upsert, claims), (jobs.start_weekly_payer_totals, weeks)):
            run_until_idle(start(claims_stream(spark, _glob(landing)), out, f"{out}-checkpoint-{number}"))

    run(1)
    before = _rows(jobs.read_weekly_payer_totals(spark, weeks))
    run(2)
    assert _rows(jobs.read_weekly_payer_totals(spark, weeks)) == before
    # Another query with its own checkpoint brings only new claims.
    other = os.path.join(scratch, "other")
    _land(spark, other, "f1", CLAIM_FILES[2], CLAIM_SCHEMA)
    run_until_idle(jobs.start_claims_upsert(claims_stream(spark, _glob(other)), claims, f"{claims}-checkpoint-3"))
    assert {r["ClaimID"] for r in jobs.read_current_claims(spark, claims).collect()} == {"RX1", "RX2", "RX3", "RX5"}

    run_until_idle(jobs.start_payer_totals(claims_stream(spark, _glob(landing)), payers, f"{payers}-checkpoint-1"))
    totals = _rows(jobs.read_payer_totals(spark, payers))
    with pytest.raises(Exception, match="another checkpoint"):
        run_until_idle(jobs.start_payer_totals(claims_stream(spark, _glob(landing)), payers, f"{payers}-checkpoint-2"))
    assert _rows(jobs.read_payer_totals(spark, payers)) == totals


def test_claim_files_with_blanks_and_brackets_in_their_names(spark, landing, scratch):
    for number, name in enumerate(("with space", "claims[1]", "100%25")):
        _land(spark, landing, name, CLAIM_FILES[number], CLAIM_SCHEMA)
    out = os.path.join(scratch, "t")
    run_until_idle(jobs.start_claims_ingest(claims_stream(spark, _glob(landing)), out, os.path.join(scratch, "c")))
    assert _rows(jobs.read_ingested_claims(spark, out)) == _rows(_all_claims(spark))


def test_entry_checks_know_records_of_earlier_batches(spark, scratch):
    # Made-up records.
    good = ("PT1", "1980-01-01", "Male", "01234", "Asthma", "05-01-2024")
    bad = ("PT2", None, "m", "01234", "Asthma", "2024-01-05")
    for number, rows in enumerate([[good, bad], [good, good, bad]]):
        spark.createDataFrame(rows, PATIENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        # The same checkpoint goes on where the earlier run stopped.
        arriving = patient_records_stream(spark, f"{scratch}/in/*")
        run_until_idle(jobs.start_entry_validation(arriving, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert [tuple(r) for r in jobs.read_accepted_entries(spark, f"{scratch}/out").collect()] == [good]
    held = sorted((r.PatientID, tuple(r.issues)) for r in jobs.read_quarantined_entries(spark, f"{scratch}/out").collect())
    assert held == [
        ("PT1", ("duplicate",)), ("PT1", ("duplicate",)),
        ("PT2", ("missing", "duplicate", "gender", "date_format")), ("PT2", ("missing", "gender", "date_format")),
    ]
