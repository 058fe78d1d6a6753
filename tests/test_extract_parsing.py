"""Extract-line parsing against Python's csv module on hand-built files with odd lines."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re

import pytest

from clinarc.schemas import EXTRACT_LINE_SCHEMA, NULL_TOKENS
from clinarc.sources import extracts as ex

CLAIM_HEADER = "ClaimID,PatientID,Medication,Dosage,FillDate,Payer,ClinicID,ChargeAmount,PaidAmount"
PATIENT_HEADER = "\ufeffPatientID,DateOfBirth,Gender,ZipCode,PrimaryCondition,AdmissionDate"
LAB_HEADER = "PatientID,LabTestID,CollectionDate,TestName,TestResultValue,Units,ReferenceRangeLow,ReferenceRangeHigh,AbnormalFlag"

# Made-up extract lines for the test, including malformed ones.
CLAIM_LINES = [
    "RX1,PT1,Metformin,500mg,2024-01-02,Private,C01,10.00,8.50",
    "RX2,PT2,Metformin,?,2024-01-03,NA,C02,10,9.5",
    'RX3,PT3,"Drug, with comma",20mg,2024-01-04,"Medicare ",C03,1.00,0.00',
    'RX4,PT4,"He said ""hi""",20mg,2024-01-05,Medicaid,C04,1.00,1.00',
    "RX5,PT5,Metformin,20mg,01/05/2024,Medicaid,C04,1.00,1.00",
    "RX6,PT6,Metformin,20mg,2024-02-30,Medicaid,C04,1.00,1.00",
    "RX7,PT7,Metformin,20mg,2024-01-05,Medicaid,C04,1.001,1.00",
    "RX8,PT8,Metformin,20mg,2024-01-05,Medicaid,C04,12345678901.00,1.00",
    "RX9,PT9,Metformin",
    "RX10,PT10,Metformin,20mg,2024-01-05,Medicaid,C04,1.00,1.00,extra",
    "RX11,,N/A,null,,#N/A,C05,,<NA>",
    "",
    'RX12,PT12,"unterminated, quoted,20mg,2024-01-05,Medicaid,C04,1.00,1.00',
    "RX13,PT13,UNKNOWN,?,2024-01-05,None,C04,-1.00,+2.00",
]
PATIENT_LINES = [
    "PT1,1980-01-01,Male,01234,Asthma (J45.909),01-02-2024",
    'PT2,,F,,"Hypertension, ""white coat"" suspected (I10)", 45439.00',
    "PT3,NA,male,12345-6789,UNKNOWN,pending",
    "PT4,1980-01-01,Male",
    "PT5,1980-01-01,Male,1,2,3,4",
    "PT6,nan,NaN,None,NULL,null",
]
LAB_LINES = [
    "PT1,LB1,2024-01-01,LDL Cholesterol,160.00,mg/dL,70.00,130.00,High",
    "PT2,LB2,2024-01-01,HbA1c,<6.58,%,4.00,6.00,High",
    "PT3,LB3,2024-01-01,HbA1c,,%,4.00,6.00,",
    "PT4,LB4,2024-13-01,HbA1c,5.00,%,4.00,6.00,Normal",
]


def _file(name, header, lines, crlf):
    end = "\r" if crlf else ""
    rows = [(name, 1, header + end)]
    rows += [(name, i + 2, line + (end if line else "")) for i, line in enumerate(lines)]
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    rows = (
        _file("claims_a.txt", CLAIM_HEADER, CLAIM_LINES, crlf=True)
        + _file("claims_b.txt", CLAIM_HEADER, CLAIM_LINES[:3], crlf=False)
        + _file("patients_a.csv", PATIENT_HEADER, PATIENT_LINES, crlf=True)
        + _file("labs_a.txt", LAB_HEADER, LAB_LINES, crlf=False)
        + [("labs_empty.txt", 1, LAB_HEADER)]
    )
    return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)


def _brute(rows, kind):
    """Reference parse with the csv module: (kept rows, rejected {(file, line_no): reason})."""
    kept, rejected = [], {}
    for name, no, line in rows:
        if not name.startswith(kind.prefix) or no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text], strict=False))
        fields = [None if f in NULL_TOKENS else f for f in fields]
        if len(fields) != len(kind.columns):
            rejected[(name, no)] = "field_count"
            continue
        values, bad = [], False
        for f, (_, dtype) in zip(fields, kind.columns):
            t = dtype.typeName()
            if f is None or t == "string":
                values.append(f)
            elif t == "date":
                try:
                    assert re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f)
                    values.append(dt.date.fromisoformat(f))
                except (AssertionError, ValueError):
                    bad = True
            else:
                if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", f) and abs(decimal.Decimal(f)) < 10**10:
                    values.append(decimal.Decimal(f).quantize(decimal.Decimal("0.01")))
                else:
                    bad = True
        if bad:
            rejected[(name, no)] = "bad_value"
        else:
            kept.append(tuple(values) + (name, no))
    return kept, rejected


@pytest.mark.parametrize("kind", [ex.CLAIMS, ex.PATIENTS, ex.LABS], ids=lambda k: k.name)
def test_matches_csv_module(lines, kind):
    rows = [tuple(r) for r in lines.collect()]
    want_kept, want_rejected = _brute(rows, kind)
    parsed = ex.parse_kind(lines, kind)
    got_kept = [tuple(r) for r in ex.kept_rows(parsed, kind).collect()]
    got_rejected = {(r["file_name"], r["line_no"]): r["reason"] for r in ex.rejected_lines(parsed).collect()}
    assert sorted(got_kept, key=str) == sorted(want_kept, key=str)
    assert got_rejected == want_rejected


def test_bom_and_quotes_survive(lines):
    patients = {r["PatientID"]: r for r in ex.scan_bom_csv(lines).collect()}
    assert patients["PT2"]["PrimaryCondition"] == 'Hypertension, "white coat" suspected (I10)'
    assert patients["PT2"]["AdmissionDate"] == " 45439.00"
    assert patients["PT1"]["ZipCode"] == "01234"
    assert patients["PT6"]["DateOfBirth"] is None and patients["PT6"]["Gender"] is None


def test_file_counts_add_up(lines):
    counts = {r["file_name"]: r for r in ex.file_line_counts(lines).collect()}
    assert counts["labs_empty.txt"]["data_lines"] == 0
    for r in counts.values():
        assert r["loaded_rows"] + r["rejected_rows"] == r["data_lines"]
    assert counts["claims_a.txt"]["data_lines"] == len([x for x in CLAIM_LINES if x])


def test_headers_lose_the_bom(lines):
    headers = {r["file_name"]: r["header"] for r in ex.file_headers(lines).collect()}
    assert headers["patients_a.csv"][0] == "PatientID"
    assert headers["claims_a.txt"][-1] == "PaidAmount"


def _write_files(folder, name, header, body_lines, crlf):
    end = "\r\n" if crlf else "\n"
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write(header + end + end.join(body_lines) + end)


@pytest.mark.parametrize("kind,header,body", [
    (ex.CLAIMS, CLAIM_HEADER, [line for line in CLAIM_LINES if "unterminated" not in line]),
    (ex.PATIENTS, PATIENT_HEADER, PATIENT_LINES),
    (ex.LABS, LAB_HEADER, LAB_LINES),
], ids=lambda v: getattr(v, "name", None))
def test_files_on_storage_parse_like_lines(spark, scratch, kind, header, body):
    _write_files(scratch, f"{kind.prefix}1.txt", header, body, crlf=True)
    _write_files(scratch, f"{kind.prefix}2.txt", header, body[:2], crlf=False)
    from_files = ex.read_extract_files(spark, scratch, kind)
    rows = _file(f"{kind.prefix}1.txt", header, body, True) + _file(f"{kind.prefix}2.txt", header, body[:2], False)
    from_lines = ex.parse_kind(spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA), kind)

    def kept(df):
        return sorted((tuple(r) for r in df.where("_ok").select(*kind.column_names, "file_name").collect()), key=str)

    def reasons(df):
        return sorted(r["reason"] for r in df.where("NOT _ok").collect())

    assert kept(from_files) == kept(from_lines)
    assert reasons(from_files) == reasons(from_lines)


def test_text_after_a_quote_second_cr_and_unknown_files(spark):
    # Made-up lines that loaders meet rarely; every file keeps its CRLF ends.
    good = "RX1,PT1,{},5mg,2024-01-01,Private,C01,1.00,{}"
    rows = [
        ("claims_a.txt", 1, CLAIM_HEADER + "\r"),
        ("claims_a.txt", 2, good.format('"Met"formin', "1.00") + "\r"),
        ("claims_a.txt", 3, good.format('"a ""b"""c"d', "1.00") + "\r"),
        ("claims_a.txt", 4, good.format("M", "1.00") + "\r\r"),
        ("Claims_b.txt", 1, CLAIM_HEADER),
        ("Claims_b.txt", 2, good.format("M", "1.00")),
    ]
    lines = spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)
    kept = {r["line_no"]: r["Medication"] for r in ex.scan_delimited(lines).collect()}
    assert kept == {2: "Metformin", 3: 'a "b"c"d'}
    for line_no, medication in kept.items():
        assert next(csv.reader([rows[line_no - 1][2][:-1]]))[2] == medication
    rejected = {(r["file_name"], r["line_no"]): r["reason"] for r in ex.malformed_extract_lines(lines).collect()}
    assert rejected == {("claims_a.txt", 4): "bad_value", ("Claims_b.txt", 2): "unknown_kind"}
    assert {r["file_name"] for r in ex.staged_lines(lines).select("file_name").collect()} == {"claims_a.txt", "Claims_b.txt"}
