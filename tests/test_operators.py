"""Operator semantics on small hand-built tables: thresholds, ties, nulls and empty inputs."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from clinarc.operators import audit, claims, clean, cohorts, labs
from clinarc.plans.patients import _export_row_steps
from clinarc.plans.profiles import clean_patients_export, clean_patients_warehouse
from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA

D = decimal.Decimal
T0 = dt.datetime(2024, 1, 1, 12)


def claims_df(spark, rows):
    full = [
        (f"RX{i}", pid, "Metformin", "20mg", dt.date(2024, 1, 1), payer, "C01", D("500.00"), paid, T0)
        for i, (pid, payer, paid) in enumerate(rows)
    ]
    return spark.createDataFrame(full, CLAIM_SCHEMA)


def labs_df(spark, rows):
    full = [
        (pid, f"LB{i}", dt.date(2024, 1, 1), test, value, "mg/dL", D("70.00"), D("130.00"), flag, T0)
        for i, (pid, test, value, flag) in enumerate(rows)
    ]
    return spark.createDataFrame(full, LAB_SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_high_paid_threshold_is_strict(spark):
    df = claims_df(spark, [("P1", "Private", D("250.00")), ("P1", "Private", D("250.01")), ("P2", None, None)])
    assert one(claims.high_paid_count(df))[0] == 1
    assert [r["PaidAmount"] for r in claims.high_paid_claims(df).collect()] == [D("250.01")]


def test_payer_totals_spelling_nulls_and_ties(spark):
    df = claims_df(
        spark,
        [
            ("P1", "Medicare", D("10.00")),
            ("P1", "Medicare ", D("5.00")),
            ("P2", "Private", D("10.00")),
            ("P3", "Self-Pay", None),
            ("P4", None, D("99.00")),
        ],
    )
    totals = {r["Payer"]: r["total_paid"] for r in claims.payer_totals(df).collect()}
    assert totals == {"Medicare": D("10.00"), "Medicare ": D("5.00"), "Private": D("10.00"), "Self-Pay": D("0.00")}
    top = one(claims.top_payer(claims.payer_totals(df)))
    assert (top["top_payer"], top["top_payer_total"]) == ("Medicare", D("10.00"))
    ind = one(claims.claim_indicators(df))
    assert (ind["high_paid_count"], ind["top_payer"], ind["top_payer_total"]) == (0, "Medicare", D("10.00"))
    assert one(claims.payer_total(df, "private"))["total_paid"] == D("0.00")


def test_empty_claims_give_zero_counts_and_null_values(spark):
    df = claims_df(spark, [])
    assert one(claims.high_paid_count(df))[0] == 0
    top = one(claims.top_payer(claims.payer_totals(df)))
    assert top["top_payer"] is None and top["top_payer_total"] is None
    ind = one(claims.claim_indicators(df))
    assert ind["high_paid_count"] == 0 and ind["top_payer"] is None


@pytest.mark.parametrize(
    "values,expected",
    [
        ([D("133.11"), D("133.12")], 133.12),  # exact tie, odd digit rounds up
        ([D("0.02"), D("0.03")], 0.02),  # exact tie, even digit stays
        ([D("1.00"), D("1.01"), D("1.01")], 1.01),
        ([D("-1.00"), D("-1.01")], -1.0),  # -1.005 ties to the even -1.00
        ([None], None),
    ],
)
def test_mean_is_exact_half_even(spark, values, expected):
    df = labs_df(spark, [("P1", "LDL Cholesterol", v, None) for v in values])
    assert one(labs.lab_mean(df))["ldl_avg"] == expected


def test_ldl_indicators(spark):
    df = labs_df(
        spark,
        [
            ("P1", "LDL Cholesterol", D("160.00"), "High"),
            ("P2", "LDL Cholesterol", D("160.01"), "High"),
            ("P2", "LDL Cholesterol", D("170.00"), "High"),
            ("P3", "LDL cholesterol", D("200.00"), "High"),
            ("P4", "LDL Cholesterol ", D("200.00"), "High"),
            ("P5", "LDL Cholesterol", None, None),
        ],
    )
    ldl = labs.labs_for_test(df)
    assert ldl.count() == 4
    assert one(labs.high_risk_patient_count(ldl))[0] == 1
    assert one(labs.lab_max(ldl))[0] == D("170.00")
    rec = one(labs.top_lab_record(ldl))
    assert (rec["PatientID"], rec["TestResultValue"]) == ("P2", D("170.00"))
    assert [r["TestResultValue"] for r in labs.top_lab_results(ldl, 2).collect()] == [D("170.00"), D("160.01")]


def test_top_lab_record_without_values_is_one_null_row(spark):
    rec = one(labs.top_lab_record(labs_df(spark, [("P1", "LDL Cholesterol", None, None)])))
    assert tuple(rec) == (None, None, None)


def test_flag_bounds_are_inclusive(spark):
    df = labs_df(
        spark,
        [
            ("P1", "LDL Cholesterol", D("130.00"), "Normal"),
            ("P1", "LDL Cholesterol", D("130.01"), "Normal"),
            ("P1", "LDL Cholesterol", D("70.00"), "Low"),
            ("P1", "LDL Cholesterol", None, "High"),
        ],
    )
    got = [(r["TestResultValue"], r["expected_flag"]) for r in labs.flag_range_mismatches(df).collect()]
    assert sorted(got) == [(D("70.00"), "Normal"), (D("130.01"), "High")]


def patients_df(spark, rows):
    return spark.createDataFrame(rows, PATIENT_SCHEMA)


# Made-up patient records with nulls, copies and spelling variants.
PATIENTS = [
    ("P1", None, "M", "01234", "Type 2 Diabetes (E11)", "27-05-2024"),
    ("P1", None, "M", "01234", "Type 2 Diabetes (E11)", "27-05-2024"),
    ("P1", None, "M", "01234", "Type 2 Diabetes (E11)", "45439.00"),
    ("P2", "Unknown", "female", None, "type 2 diabetes (E11)", "pending"),
    ("P3", "18-05-1978", "f", "12345-6789", None, None),
    ("P4", "1985-01-01", None, "", "UNKNOWN", " 2024-6-7\t"),
    ("P5", "1979-12-31", "F", "99999", "Type 2 Diabetes 100% (E11)", "1-2-2024"),
]


def test_null_and_duplicate_audits(spark):
    df = patients_df(spark, PATIENTS)
    nulls = {r["column_name"]: r["null_count"] for r in audit.null_profile(df).collect()}
    assert nulls == {"PatientID": 0, "DateOfBirth": 3, "Gender": 1, "ZipCode": 1, "PrimaryCondition": 1, "AdmissionDate": 1}
    assert one(audit.null_total(df))[0] == 7
    assert one(audit.duplicate_count(df))[0] == 1
    members = audit.duplicate_rows(df).collect()
    assert len(members) == 2 and all(r["copies"] == 2 for r in members)
    assert sorted(r["Gender"] for r in audit.out_of_domain_values(df).collect() if r["Gender"]) == ["F", "M", "f", "female"]
    assert None in [r["Gender"] for r in audit.out_of_domain_values(df).collect()]


def test_cleaning_profiles_keep_their_order_of_steps(spark):
    df = patients_df(spark, PATIENTS)
    wh = clean_patients_warehouse(df)
    # The serial and the day-first admission date only become equal after repair: both kept.
    assert wh.where("PatientID = 'P1'").count() == 2
    assert one(cohorts.hidden_duplicate_count(wh))[0] == 1
    by_id = {r["PatientID"]: r for r in wh.collect()}
    assert by_id["P2"]["Gender"] == "female"
    assert by_id["P3"]["DateOfBirth"] == "1978-05-18"
    assert by_id["P4"]["AdmissionDate"] == "2024-06-07"
    assert by_id["P2"]["AdmissionDate"] == "pending"
    assert by_id["P3"]["ZipCode"] == "12345-6789"
    export = {r["PatientID"]: r for r in clean_patients_export(df).collect()}
    assert export["P3"]["DateOfBirth"] == "18-05-1978"
    assert export["P2"]["AdmissionDate"] is None
    report = one(audit.cleaning_report(df, _export_row_steps))
    # P2 loses its admission date, P3 its condition and admission date, P4 has no gender.
    assert tuple(report) == (7, 6, 1, 4, 4)


def test_cohorts(spark):
    wh = clean_patients_warehouse(patients_df(spark, PATIENTS))
    born = sorted(r["PatientID"] for r in cohorts.patients_born_before(wh).collect())
    assert born == ["P3", "P5"]
    cohort = sorted(r["PatientID"] for r in cohorts.condition_cohort(wh).collect())
    assert cohort == ["P5"]
    assert [r["PatientID"] for r in cohorts.condition_cohort(wh, pattern="100%").collect()] == ["P5"]


def test_fill_median_interpolates_over_five_digit_codes(spark):
    rows = [("P1", None, None, z, None, None) for z in ["00010", "00020", "00031", "12345-6789", "", None, None]]
    filled = clean.fill_median(patients_df(spark, rows))
    zips = sorted((r["ZipCode"] for r in filled.collect()), key=str)
    assert zips.count("20.0") == 2
    even = clean.fill_median(patients_df(spark, rows[:2] + [rows[5]]))
    assert "15.0" in [r["ZipCode"] for r in even.collect()]
    none_numeric = clean.fill_median(patients_df(spark, [rows[3], rows[5]]))
    assert [r["ZipCode"] for r in none_numeric.collect()] == ["12345-6789", None]


def test_approx_median_stays_within_rank_error(spark):
    rows = [("P", None, None, f"{i:05d}", None, None) for i in range(0, 3000, 3)] + [("P", None, None, None, None, None)]
    filled = clean.approx_median_fill(patients_df(spark, rows))
    value = float([r["ZipCode"] for r in filled.collect() if "." in r["ZipCode"]][0])
    codes = [int(r[3]) for r in rows if r[3]]
    n = len(codes)
    assert value in codes
    assert sum(c < value for c in codes) <= 0.51 * n and sum(c > value for c in codes) <= 0.51 * n


def test_approx_distinct_patients_within_ten_percent(spark, mid_root):
    from clinarc.sources.tables import lab_results

    ldl = labs.labs_for_test(lab_results(spark, mid_root))
    exact = one(labs.high_risk_patient_count(ldl))[0]
    est = one(labs.approx_high_risk_patient_count(ldl))[0]
    assert abs(est - exact) <= 0.1 * exact
    none = labs.approx_high_risk_patient_count(labs_df(spark, [("P1", "LDL Cholesterol", D("1.00"), None)]))
    assert one(none)[0] == 0


def test_joins_multiply_records_and_drop_orphans(spark):
    wh = clean_patients_warehouse(patients_df(spark, PATIENTS))
    lab = labs_df(spark, [("P1", "HbA1c", D("5.00"), "Normal")] * 3 + [("P9", "HbA1c", D("5.00"), "Normal")])
    history = cohorts.patient_lab_history(wh, lab)
    assert history.count() == 6
    cl = claims_df(spark, [("P1", None, D("1.00")), ("P1", None, D("2.00")), ("P1", "Private", D("1.00")), (None, "Private", D("1.00"))])
    payers = cohorts.patient_payers(wh, cl).collect()
    assert sorted((r["PatientID"], r["Payer"] or "") for r in payers) == [("P1", ""), ("P1", "Private")]


def test_current_claim_versions(spark):
    def claim(number, patient, paid, submitted):
        return (number, patient, "Metformin", None, dt.date(2024, 1, 1), None, "C01", D("90.00"), paid, submitted)

    later = T0 + dt.timedelta(days=1)
    rows = [
        claim("RX1", "P1", D("9.00"), T0), claim("RX1", "P2", None, later), claim("RX1", "P2", None, later), claim("RX1", "P3", D("99.00"), None),
        claim("RX2", None, D("1.00"), T0), claim("RX3", "P4", D("2.00"), None), claim(None, "P5", D("3.00"), T0),
    ]
    df = spark.createDataFrame(rows, CLAIM_SCHEMA)
    current = claims.current_claim_versions(df)
    assert current.columns == df.columns
    found = {r["ClaimID"]: (r["PatientID"], r["PaidAmount"], r["SubmittedAt"]) for r in current.collect()}
    # The latest time wins over larger amounts; a claim without any time has no version to show.
    assert current.count() == 4
    assert found == {"RX1": ("P2", None, later), "RX2": (None, D("1.00"), T0), "RX3": (None, None, None), None: ("P5", D("3.00"), T0)}


def test_late_claims_deadline(spark):
    rows = [
        ("RX1", "P1", "M", "20mg", dt.date(2024, 1, 1), "Private", "C01", D("1"), D("1"), dt.datetime(2024, 1, 31, 0, 0)),
        ("RX2", "P1", "M", "20mg", dt.date(2024, 1, 1), "Private", "C01", D("1"), D("1"), dt.datetime(2024, 1, 31, 0, 0, 0, 1)),
    ]
    late = claims.late_claims(spark.createDataFrame(rows, CLAIM_SCHEMA)).collect()
    assert [(r["ClaimID"], r["lag_days"]) for r in late] == [("RX2", 30)]


def test_audits_of_empty_tables_report_zero_counts(spark):
    empty_patients = patients_df(spark, [])
    report = {(r["check"], r["column_name"]): r["n"] for r in audit.audit_report(empty_patients).collect()}
    assert all(report[("null", c)] == 0 for c in PATIENT_SCHEMA.fieldNames())
    assert report[("duplicate", None)] == 0
    claims_report = {(r["check"], r["column_name"]): r["n"] for r in audit.claims_quality_audit(claims_df(spark, [])).collect()}
    assert claims_report[("placeholder", "Dosage")] == 0 and claims_report[("reused_id", "ClaimID")] == 0
    assert claims_report[("null", "SubmittedAt")] == 0 and claims_report[("duplicate", None)] == 0
    lab_report = {(r["check"], r["column_name"]): r["n"] for r in audit.lab_quality_audit(labs_df(spark, [])).collect()}
    assert lab_report[("flag_mismatch", "AbnormalFlag")] == 0 and lab_report[("null", "ResultedAt")] == 0
