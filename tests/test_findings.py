"""The findings job on made-up extract files with results written by hand."""

from decimal import Decimal

from clinarc.plans.findings import report_findings

# Invented records; the third claim has an amount that is no number.
FILES = {
    "patients_a.csv": [
        "\ufeffPatientID,DateOfBirth,Gender,ZipCode,PrimaryCondition,AdmissionDate",
        "PT1,1970-01-01,f,01234,Type 2 Diabetes (E11),05-01-2024",
        "PT1,1970-01-01,f,01234,Type 2 Diabetes (E11),05-01-2024",
        "PT2,1990-01-01,M,NA,Asthma (J45),2024-01-05",
    ],
    "claims_a.txt": [
        "ClaimID,PatientID,Medication,Dosage,FillDate,Payer,ClinicID,ChargeAmount,PaidAmount",
        "RX1,PT1,M,5mg,2024-01-05,Private,C01,300.00,250.01",
        "RX2,PT1,M,5mg,2024-01-05,Medicare,C01,300.00,250.00",
        "RX3,PT1,M,5mg,2024-01-05,Medicare,C01,300.00,much",
    ],
    "labs_a.txt": [
        "PatientID,LabTestID,CollectionDate,TestName,TestResultValue,Units,ReferenceRangeLow,ReferenceRangeHigh,AbnormalFlag",
        "PT1,LB1,2024-01-05,LDL Cholesterol,170.5,mg/dL,0,100,High",
        "PT2,LB2,2024-01-05,LDL Cholesterol,160,mg/dL,0,100,High",
    ],
}


def test_findings_and_reports(spark, scratch):
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for _ in range(2):
        found = report_findings(lines, f"{scratch}/findings").first()
        assert tuple(found) == (1, "Private", Decimal("250.01"), Decimal("170.50"), 165.25, 1, 1, 3, 2, 1, 1)
    rejected = spark.read.parquet(f"{scratch}/findings/loaded/quarantine").first()
    assert (rejected.file_name, rejected.line_no, rejected.reason) == ("claims_a.txt", 4, "bad_value")
    assert spark.read.parquet(f"{scratch}/findings/listings/high_risk_results").count() == 1
    assert {r.Gender: r["count"] for r in spark.read.parquet(f"{scratch}/findings/patients/gender").collect()} == {"Female": 1, "Male": 1}
