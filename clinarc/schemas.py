"""Fixed schemas of the three extracts and the defaults shared by the operators.

Schemas are declared rather than inferred: inference needs an extra pass over the
data and silently changes types between files (ZIP codes become numbers and lose
their leading zeros).
"""

from __future__ import annotations

from pyspark.sql import types as T

PATIENT_COLUMNS = (
    "PatientID",
    "DateOfBirth",
    "Gender",
    "ZipCode",
    "PrimaryCondition",
    "AdmissionDate",
)

CLAIM_COLUMNS = (
    "ClaimID",
    "PatientID",
    "Medication",
    "Dosage",
    "FillDate",
    "Payer",
    "ClinicID",
    "ChargeAmount",
    "PaidAmount",
    "SubmittedAt",
)

LAB_COLUMNS = (
    "PatientID",
    "LabTestID",
    "CollectionDate",
    "TestName",
    "TestResultValue",
    "Units",
    "ReferenceRangeLow",
    "ReferenceRangeHigh",
    "AbnormalFlag",
    "ResultedAt",
)

MONEY = T.DecimalType(12, 2)
MEASURE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)

PATIENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PATIENT_COLUMNS])

CLAIM_SCHEMA = T.StructType(
    [
        T.StructField("ClaimID", T.StringType(), True),
        T.StructField("PatientID", T.StringType(), True),
        T.StructField("Medication", T.StringType(), True),
        T.StructField("Dosage", T.StringType(), True),
        T.StructField("FillDate", T.DateType(), True),
        T.StructField("Payer", T.StringType(), True),
        T.StructField("ClinicID", T.StringType(), True),
        T.StructField("ChargeAmount", MONEY, True),
        T.StructField("PaidAmount", MONEY, True),
        T.StructField("SubmittedAt", T.TimestampNTZType(), True),
    ]
)

LAB_SCHEMA = T.StructType(
    [
        T.StructField("PatientID", T.StringType(), True),
        T.StructField("LabTestID", T.StringType(), True),
        T.StructField("CollectionDate", T.DateType(), True),
        T.StructField("TestName", T.StringType(), True),
        T.StructField("TestResultValue", MEASURE, True),
        T.StructField("Units", T.StringType(), True),
        T.StructField("ReferenceRangeLow", MEASURE, True),
        T.StructField("ReferenceRangeHigh", MEASURE, True),
        T.StructField("AbnormalFlag", T.StringType(), True),
        T.StructField("ResultedAt", T.TimestampNTZType(), True),
    ]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Table name -> fixed schema, for the readers.
TABLE_SCHEMAS = {
    "patient_records": PATIENT_SCHEMA,
    "pharmacy_claims": CLAIM_SCHEMA,
    "lab_results": LAB_SCHEMA,
    "extract_lines": EXTRACT_LINE_SCHEMA,
}

# Text fill for missing birth dates and ZIP codes.
UNKNOWN = "Unknown"

# Whole-value gender recoding; anything else (including 'female') passes through.
GENDER_RECODE = {"M": "Male", "m": "Male", "male": "Male", "F": "Female", "f": "Female"}

# The gender values an audit accepts.
ALLOWED_GENDERS = ("Male", "Female")

# Field texts that a delimited extract uses for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None", "#N/A", "<NA>")

# Report defaults.
HIGH_PAID_THRESHOLD = "250.00"
LDL_TEST = "LDL Cholesterol"
HIGH_RISK_LDL = "160.00"
BIRTH_CUTOFF = "1980-01-01"
COHORT_GENDER = "Female"
COHORT_CONDITION = "Type 2 Diabetes"
LATE_CLAIM_DAYS = 30

# Day zero of spreadsheet serial dates and the serial range that maps to years 1-9999.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN_EXCLUSIVE = -693594
SERIAL_MAX_EXCLUSIVE = 2958466

# Largest number of data rows a spreadsheet worksheet holds below its header row.
WORKSHEET_MAX_ROWS = 1048575
