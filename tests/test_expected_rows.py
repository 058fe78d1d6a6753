"""Reports on small made-up tables, with every expected row written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from clinarc.operators import audit
from clinarc.plans import claims, labs, patients, warehouse
from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
SENT = [dt.datetime(2024, 2, day) for day in range(1, 9)]


def _claim(number, patient, payer, paid, when=SENT[0], clinic="C01", drug="Metformin", day=JAN):
    return (f"RX{number}", patient, drug, "?", day, payer, clinic, Decimal("90.50"), None if paid is None else Decimal(paid), when)


def _lab(number, patient, test, value, flag="Normal"):
    value = None if value is None else Decimal(value)
    return (patient, f"LB{number}", JAN, test, value, "%", Decimal(4), Decimal(100), flag, SENT[1])


PEOPLE = [
    ("PT1", "1980-01-01", "M", "01234", "Asthma", "05-01-2024"),
    ("PT1", "02-01-1980", "M", "01234", "Asthma", " 2024-01-05"),
    ("PT1", "02-01-1980", "M", "01234", "Asthma", " 2024-01-05"),
    ("PT2", None, "female", None, None, None),
    ("PT3", "1990-01-01", "F", "1", "Gout", "pending"),
    ("PT4", "1990-01-01", "F", "1", "Gout", "45000"),
]
CLAIMS = [
    _claim(3, "PT1", "Private", "10"), _claim(1, "PT1", "private ", "0", SENT[3]), _claim(1, "PT1", "Medicare", None, SENT[2]),
    _claim(2, "PT2", "Private", "5.25", clinic="C02", day=FEB), _claim(4, "PT2", None, "1"), _claim(5, "PT8", "Private", "2"), _claim(6, None, "Private", "3"),
]
LABS = [
    _lab(1, "PT1", "LDL Cholesterol", "160.01", "High"), _lab(2, "PT1", "LDL Cholesterol", "160"), _lab(3, "PT3", "HbA1c", "3.00", None),
    _lab(4, "PT9", "LDL Cholesterol", "170", "High"), _lab(4, "PT9", "LDL Cholesterol", "170", "High"), _lab(5, "PT9", "HbA1C", None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("expected"))
    for name, rows, schema in (("patient_records", PEOPLE, PATIENT_SCHEMA), ("pharmacy_claims", CLAIMS, CLAIM_SCHEMA), ("lab_results", LABS, LAB_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


EXPECTED = {
    claims.project_columns: [
        ("RX3", "PT1", "Private", JAN, Decimal("10.00"), Decimal("80.50")), ("RX1", "PT1", "private", JAN, Decimal("0.00"), Decimal("90.50")),
        ("RX1", "PT1", "Medicare", JAN, None, None), ("RX2", "PT2", "Private", FEB, Decimal("5.25"), Decimal("85.25")),
        ("RX4", "PT2", None, JAN, Decimal("1.00"), Decimal("89.50")), ("RX5", "PT8", "Private", JAN, Decimal("2.00"), Decimal("88.50")),
        ("RX6", None, "Private", JAN, Decimal("3.00"), Decimal("87.50")),
    ],
    patients.nonstandard_date_rows: [
        ("PT1", " 2024-01-05", "YYYY-MM-DD"), ("PT1", " 2024-01-05", "YYYY-MM-DD"), ("PT2", None, "Missing"), ("PT3", "pending", "Unknown"),
        ("PT4", "45000", "Excel serial"),
    ],
    # The missing date and the one that is no date are null after cleaning; one copy is dropped.
    patients.iso_date_check: [(True, 2)],
    patients.conflicting_birth_dates: [("PT1", 2, ["1980-01-01", "1980-01-02"])],
    warehouse.orphan_fact_rows: [("lab_results", "PT9", 3), ("pharmacy_claims", "PT8", 1)],
    warehouse.patients_without_facts: [("PT4",)],
    warehouse.multi_payer_patients: [("PT1", 3)],
    warehouse.high_risk_patient_profiles: [
        ("PT1", "Male", "1980-01-01", "Asthma", Decimal("160.01"), JAN), ("PT1", "Male", "1980-01-02", "Asthma", Decimal("160.01"), JAN),
    ],
    labs.lab_stats_by_test: [
        ("HbA1C", 0, 1, None, None, 0), ("HbA1c", 1, 1, Decimal("3.00"), 3.0, 0), ("LDL Cholesterol", 4, 2, Decimal("170.00"), 165.0, 3),
    ],
    labs.flag_agreement_by_test: [
        ("HbA1c", None, "Low", 1), ("LDL Cholesterol", "High", "High", 3), ("LDL Cholesterol", "Normal", "High", 1),
    ],
    claims.clinic_totals: [("C01", 6, 3, Decimal("16.00"), 1), ("C02", 1, 1, Decimal("5.25"), 0)],
    claims.payer_spelling_groups: [("medicare", 1, ["Medicare"], 1), ("private", 2, ["Private", "private "], 5)],
    claims.medication_monthly_totals: [
        ("Metformin", dt.date(2024, 1, 1), 6, 3, Decimal("16.00")), ("Metformin", FEB, 1, 1, Decimal("5.25")),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_rows(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect()), key=str) == sorted(EXPECTED[report], key=str)


def test_preview_is_in_order_of_claim_and_submission(spark, folder):
    found = [(r.ClaimID, r.SubmittedAt) for r in claims.preview_rows(spark, folder).collect()]
    assert found == [("RX1", SENT[2]), ("RX1", SENT[3]), ("RX2", SENT[0]), ("RX3", SENT[0]), ("RX4", SENT[0])]


def test_sql_over_published_tables(spark, folder):
    query = "SELECT p.DateOfBirth, sum(PaidAmount) FROM patients p JOIN pharmacy_claims USING (PatientID) GROUP BY 1"
    assert sorted(map(tuple, warehouse.run_sql(spark, folder, query).collect())) == [
        ("1980-01-01", Decimal("10.00")), ("1980-01-02", Decimal("10.00")), ("Unknown", Decimal("6.25")),
    ]


@pytest.mark.parametrize("sent", [0, 500_000])
def test_duplicate_rows_with_nulls_in_different_places(spark, monkeypatch, sent):
    monkeypatch.setattr(audit, "SENT_DIGESTS", sent)
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "b", None), (None, None, None), (None, None, None), (None, None, None)]
    found = audit.duplicate_rows(spark.createDataFrame(rows, "x string, y string, z int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", None, 1, 2)] * 2 + [(None, None, None, 3)] * 3, key=str)
