"""Population reports on made-up rows with results written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from clinarc.plans import population
from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA

JAN = [dt.date(2024, 1, day) for day in range(1, 32)]


def _lab(patient, number, day, value, test="LDL Cholesterol", flag="High"):
    value = None if value is None else Decimal(value)
    return (patient, f"LB{number}", JAN[day], test, value, "mg/dL", Decimal(0), Decimal(100), flag, dt.datetime(2024, 2, 1))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("population"))
    people = [
        ("PT1", "1980-01-01", "M", "01234", "Type 2 diabetes (E11)", "2024-01-05"),
        ("PT1", "1980-01-01", "M", "01234", "Hyperlipidemia (E78)", "05-01-2024"),
        ("PT2", None, "F", "01234", "Unlisted", "pending"),
    ]
    claim = ("RX1", "PT1", "M", "5mg", JAN[2], "Private", "C01", Decimal(9), Decimal(7), dt.datetime(2024, 1, 4))
    adjusted = (*claim[:8], Decimal(5), dt.datetime(2024, 1, 9))
    labs = [
        _lab("PT1", 1, 1, "170"), _lab("PT1", 1, 1, "170"), _lab("PT1", 2, 3, "180"), _lab("PT1", 3, 3, "100", flag="Normal"),
        _lab("PT1", 4, 5, "160"), _lab("PT1", 5, 7, "161"), _lab("PT3", 6, 9, "200"), _lab("PT1", 7, 10, None),
    ]
    for name, rows, schema in (
        ("patient_records", people, PATIENT_SCHEMA), ("pharmacy_claims", [claim, adjusted], CLAIM_SCHEMA), ("lab_results", labs, LAB_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_episodes(spark, folder):
    found = sorted(tuple(r) for r in population.ldl_high_risk_episodes(spark, folder).collect())
    assert found[0] == ("PT1", JAN[1], JAN[3], 2, Decimal("180.00"), JAN[5])
    assert found[1:] == [("PT1", JAN[7], JAN[7], 1, Decimal("161.00"), None), ("PT3", JAN[9], JAN[9], 1, Decimal("200.00"), None)]


def test_monitoring(spark, folder):
    found = {r.condition: r for r in population.chronic_condition_monitoring(spark, folder).collect()}
    assert tuple(found["Type 2 Diabetes"])[1:] == ("PT1", 0, None, None, None)
    assert tuple(found["Hyperlipidemia"])[1:] == ("PT1", 5, JAN[7], Decimal("161.00"), 3)


def test_burden(spark, folder):
    found = {r.condition_code: tuple(r)[1:] for r in population.condition_burden(spark, folder).collect()}
    assert found == {"E11": (1, 1, Decimal("5.00"), 6, 5), "E78": (1, 1, Decimal("5.00"), 6, 5), None: (1, 0, Decimal("0.00"), 0, 0)}


def test_overview(spark, folder):
    found = {r.PatientID: r for r in population.patient_overview(spark, folder).collect()}
    assert set(found) == {"PT1", "PT2", "PT3"}
    one, two, three = (found[f"PT{i}"] for i in (1, 2, 3))
    assert (one.n_records, one.last_admission, one.n_claims, one.total_paid, one.payers) == (2, JAN[4], 1, Decimal("5.00"), ["Private"])
    assert (two.birth_dates, two.last_admission, two.payers, two.n_results) == ([], None, [], 0)
    assert (three.n_records, three.genders, three.n_claims, three.n_results) == (0, [], 0, 1)


def test_overview_of_incomplete_claims(spark, tmp_path):
    def claim(number, patient, payer, paid, day, drug="M"):
        return (number, patient, drug, None, JAN[day], payer, "C01", Decimal(9), paid, dt.datetime(2024, 1, 20 + day))

    claims = [
        claim("RX1", "PT1", None, None, 1), claim("RX2", "PT1", "Private", Decimal(3), 2), claim("RX2", "PT1", "Private", Decimal(3), 2),
        claim("RX3", "PT1", "Medicaid", Decimal(8), 3), claim("RX3", "PT2", "Medicaid", None, 4), claim("RX4", None, "Private", Decimal(1), 5),
    ]
    for name, rows, schema in (("patient_records", [], PATIENT_SCHEMA), ("pharmacy_claims", claims, CLAIM_SCHEMA), ("lab_results", [], LAB_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = population.patient_overview(spark, str(tmp_path)).select("PatientID", "n_records", "n_claims", "total_paid", "payers", "last_fill", "n_results")
    # The third claim was moved to another patient by its later version.
    assert sorted(tuple(r) for r in found.collect()) == [
        ("PT1", 0, 2, Decimal("3.00"), ["Private"], JAN[2], 0), ("PT2", 0, 1, Decimal("0.00"), ["Medicaid"], JAN[4], 0),
    ]


def test_timeline_of_a_patient(spark, folder):
    found = sorted(tuple(r) for r in population.patient_timeline(spark, folder).where("PatientID <> 'PT2'").collect())
    assert {r[0] for r in found} == {"PT1"}
    assert [r[1] for r in found] == list(range(1, 10))
    assert [(r[2], r[3], r[4]) for r in found] == [
        (JAN[1], "collection", "LB1"), (JAN[2], "fill", "RX1"), (JAN[3], "collection", "LB2"), (JAN[3], "collection", "LB3"),
        (JAN[4], "admission", None), (JAN[4], "admission", None), (JAN[5], "collection", "LB4"), (JAN[7], "collection", "LB5"),
        (JAN[10], "collection", "LB7"),
    ]
    assert [r[5] for r in found if r[3] == "admission"] == ["Hyperlipidemia (E78)", "Type 2 diabetes (E11)"]


def test_undated_admission_comes_last(spark, folder):
    found = [tuple(r) for r in population.patient_timeline(spark, folder).where("PatientID = 'PT2'").collect()]
    assert found == [("PT2", 1, None, "admission", None, "Unlisted")]


@pytest.mark.parametrize("busy", [[], ["PT1"], ["PT1", "PT2", "PT3"]], ids=lambda busy: f"{len(busy)} busy")
def test_busy_patients_are_numbered_alike(spark, folder, monkeypatch, busy):
    expected = sorted(map(repr, population.patient_timeline(spark, folder).collect()))
    asked = []
    keys = spark.createDataFrame([(patient,) for patient in busy], "PatientID string")
    monkeypatch.setattr(population, "hot_keys", lambda rows, key: asked.append(key) or keys)
    assert sorted(map(repr, population.patient_timeline(spark, folder).collect())) == expected
    assert len(expected) == 10 and asked == ["PatientID"]


def test_change_after_first_fill(spark, folder):
    found = [tuple(r) for r in population.ldl_change_after_treatment(spark, folder, medication="M").collect()]
    assert found == [("PT1", JAN[2], JAN[1], Decimal("170.00"), JAN[3], Decimal("180.00"), Decimal("10.00"))]
    assert population.ldl_change_after_treatment(spark, folder).isEmpty()
