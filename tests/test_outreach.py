"""Jobs on single patients, payers and deliveries, on made-up rows with results written by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinarc.operators.claims import current_claim_versions
from clinarc.plans import deliveries, outreach
from clinarc.schemas import CLAIM_SCHEMA, EXTRACT_LINE_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA

NOON = dt.datetime(2024, 5, 1, 12)


def _claim(number, patient, month, paid, payer="Private", day=1, drug="Metformin"):
    paid = None if paid is None else Decimal(paid)
    return (f"RX{number}", patient, drug, "5mg", dt.date(2024, month, day), payer, "C01", Decimal(90), paid, NOON)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("outreach"))
    people = [
        ("PT1", "1980-01-01", "M", "01234", "Type 2 diabetes (E11)", "2024-01-05"),
        ("PT1", "1981-01-01", "F", " ", "unknown", "06-01-2024"),
        ("PT1", "1999-01-01", None, "99999", "Asthma", "pending"),
        ("PT2", None, "F", None, "Hypertension (I10)", None),
    ]
    claims = [
        _claim(1, "PT1", 1, "10"), _claim(2, "PT1", 1, "30", None), _claim(3, "PT1", 1, "0"), _claim(4, "PT1", 1, None),
        _claim(5, "PT2", 2, "20"), _claim(5, "PT2", 2, "20"), _claim(6, "PT2", 4, "50", day=30), _claim(7, None, 4, "1", "Medicaid"),
    ]
    lab = lambda n, patient, value: (patient, f"LB{n}", dt.date(2024, 1, 2), "LDL Cholesterol", Decimal(value), "mg/dL", Decimal(0), Decimal(100), "High", NOON)
    labs = [lab(1, "PT1", "160"), lab(2, "PT9", "161"), lab(2, "PT9", "161")]
    for name, rows, schema in (("patient_records", people, PATIENT_SCHEMA), ("pharmacy_claims", claims, CLAIM_SCHEMA), ("lab_results", labs, LAB_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_master(spark, folder):
    found = {r.PatientID: tuple(r)[1:] for r in outreach.patient_master(spark, folder).collect()}
    assert found["PT1"] == (
        "1981-01-01", "Female", "01234", "Type 2 diabetes (E11)", dt.date(2024, 1, 6), ["DateOfBirth", "Gender", "ZipCode", "PrimaryCondition"],
    )
    assert found["PT2"] == (None, "Female", None, "Hypertension (I10)", None, [])


def test_double_billing(spark, folder):
    assert [tuple(r) for r in outreach.double_billed_fills(spark, folder).collect()] == [
        ("PT1", "Metformin", dt.date(2024, 1, 1), 2, ["RX1", "RX2"], ["Private"], Decimal("40.00"), Decimal("10.00"))
    ]


def test_forecast(spark, folder):
    rows = outreach.payer_reimbursement_forecast(spark, folder).orderBy("Payer", "month").collect()
    assert [r.month.month for r in rows] == [1, 2, 3, 4, 5, 6, 7] * 2
    # 10, 20, 0 and 50 lie around the line 5 + 10 * (n - 1).
    private = rows[7:]
    assert [r.total_paid for r in private] == [Decimal(10), Decimal(20), Decimal(0), Decimal(50), None, None, None]
    assert [r.forecast for r in private] == [None] * 4 + [pytest.approx(x) for x in (45, 55, 65)]


def test_outreach(spark, folder):
    found = {r.PatientID: r.reasons for r in outreach.care_gap_outreach(spark, folder).collect()}
    assert found == {"PT1": ["untested"], "PT2": ["untreated"], "PT9": ["high_ldl"]}


def test_shared_copy_names_nobody(spark, small_root, tmp_path):
    people = outreach.patient_master(spark, small_root)
    claims, labs = (spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("pharmacy_claims", "lab_results"))
    paths = outreach.share_without_names(people, claims, labs, str(tmp_path), b"made up for this test", least_patients=5)
    again = outreach.share_without_names(people, claims, labs, str(tmp_path / "other"), b"made up for this test", least_patients=5)
    shared = {name: spark.read.parquet(path) for name, path in paths.items()}

    patients = shared["patients"]
    assert patients.count() == people.count() == patients.select("pseudonym").distinct().count()
    assert patients.exceptAll(spark.read.parquet(again["patients"])).count() == 0
    groups = patients.groupBy("birth_decade", "Gender", "condition_code").count().collect()
    assert len(groups) > 2
    assert all(r["count"] >= 5 for r in groups if r[:3] != (None, None, None))

    known = people.select("PatientID")
    assert shared["claims"].count() == claims.join(known, "PatientID", "left_semi").count()
    assert shared["lab_results"].count() == labs.join(known, "PatientID", "left_semi").count()
    assert shared["claims"].join(patients, "pseudonym", "left_anti").count() == 0
    for table in shared.values():
        assert not {"PatientID", "ClaimID", "LabTestID", "ZipCode", "PrimaryCondition"} & set(table.columns)
        assert not [c for c, kind in table.dtypes if kind.startswith(("date", "timestamp"))]
        text = F.concat_ws("|", *[F.col(c).cast("string") for c in table.columns])
        assert table.where(text.rlike("PT[0-9]{10}|RX[0-9]{11}|LB[0-9]{11}")).count() == 0


def test_shared_facts(spark, folder, tmp_path):
    claims, labs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("pharmacy_claims", "lab_results"))
    paths = outreach.share_without_names(
        outreach.patient_master(spark, folder), current_claim_versions(claims), outreach.years_only(labs).dropDuplicates(["LabTestID"]),
        str(tmp_path), b"made up for this test", counted={"claims": claims, "lab_results": labs},
    )
    shared = {name: spark.read.parquet(path).drop("pseudonym") for name, path in paths.items()}
    # The resent claim counts once; the claim without a patient and the result of an unknown one are left out.
    paid = [r.PaidAmount for r in shared["claims"].collect()]
    assert len(paid) == 6 and {*paid} == {None, *map(Decimal, (0, 10, 20, 30, 50))}
    assert {(r.fill_year, r.submission_year) for r in shared["claims"].collect()} == {(2024, 2024)}
    assert [tuple(r) for r in shared["lab_results"].collect()] == [
        (2024, "LDL Cholesterol", Decimal(160), "mg/dL", Decimal(0), Decimal(100), "High", 2024)
    ]


def test_pseudonyms_are_keyed_hashes(spark):
    import hashlib
    import hmac

    row = spark.createDataFrame([("PTé1",)], "PatientID string").select(outreach.pseudonym("PatientID", b"k" * 32)).first()
    assert row[0] == hmac.new(b"k" * 32, "PTé1".encode(), hashlib.sha256).hexdigest()


def test_only_changed_deliveries_are_audited(spark, tmp_path, monkeypatch):
    header = "ClaimID,PatientID,Medication,Dosage,FillDate,Payer,ClinicID,ChargeAmount,PaidAmount"
    good = "RX1,PT1,Metformin,?,2024-01-01,,C01,5.00,4.00"
    first = [("claims_a.csv", 1, header), ("claims_a.csv", 2, good), ("claims_a.csv", 3, good), ("claims_b.csv", 1, header), ("claims_b.csv", 2, "RX9,short"), ("notes.txt", 1, "x")]
    parsed = []
    audit = deliveries.audit_files
    monkeypatch.setattr(deliveries, "audit_files", lambda lines: parsed.append(sorted(r[0] for r in lines.select("file_name").distinct().collect())) or audit(lines))

    def run(rows):
        found = deliveries.update_audit(spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA), str(tmp_path))
        return {(r.file_name, r.check, r.column_name): (r.n, r.records) for r in found.collect()}

    found = run(first)
    assert len(found) == 2 * (2 + 9 + 1) + 2
    assert found["claims_a.csv", "duplicate", None] == (1, 2)
    assert found["claims_a.csv", "placeholder", "Dosage"] == found["claims_a.csv", "null", "Payer"] == (2, 2)
    assert found["claims_b.csv", "rejected", None] == (1, 0)
    assert run(first) == found
    again = run([("claims_b.csv", 1, header), ("claims_b.csv", 2, good)])
    assert parsed == [["claims_a.csv", "claims_b.csv", "notes.txt"], [], ["claims_b.csv"]]
    assert again["claims_b.csv", "rejected", None] == (0, 1)
    assert {k: v for k, v in again.items() if k[0] != "claims_b.csv"} == {k: v for k, v in found.items() if k[0] != "claims_b.csv"}
