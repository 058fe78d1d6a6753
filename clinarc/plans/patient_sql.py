"""DuckDB reference SQL fragments for the patient date rules and cleaning profiles.

These state the same rules as :mod:`clinarc.functions.dates` and
:mod:`clinarc.plans.profiles` in plain SQL over a ``patient_records`` view; the tests
compare the Spark jobs with them.
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def stripped(col: str) -> str:
    """SQL: the column without leading and trailing spaces, tabs, CRs and LFs."""
    return rf"regexp_replace({col}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def date_class(col: str) -> str:
    """SQL: the date-shape class of a text column."""
    s = stripped(col)
    return (
        f"CASE WHEN {col} IS NULL THEN 'Missing' "
        f"WHEN regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'DD-MM-YYYY' "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'YYYY-MM-DD' "
        f"WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN 'Excel serial' "
        f"ELSE 'Unknown' END"
    )


def serial_date(s: str) -> str:
    """SQL: spreadsheet serial text (already stripped) to a date, else NULL."""
    n = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') AND {n} > -693594 AND {n} < 2958466 "
        f"THEN DATE '1899-12-30' + CAST(trunc({n}) AS INTEGER) END"
    )


def parsed_date(col: str) -> str:
    """SQL: day-first, then ISO, then serial parse of a text column."""
    s = stripped(col)
    return (
        "coalesce("
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(try_strptime({s}, '%d-%m-%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END, "
        f"{serial_date(s)})"
    )


def standardized(col: str) -> str:
    """SQL: ISO text of the parsed date, the stripped text when it does not parse, NULL for NULL."""
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(strftime({parsed_date(col)}, '%Y-%m-%d'), {stripped(col)}) END"


def coerced(col: str) -> str:
    """SQL: ISO text of the parsed date, else NULL."""
    return f"strftime({parsed_date(col)}, '%Y-%m-%d')"


RECODED_GENDER = (
    "CASE Gender WHEN 'M' THEN 'Male' WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' "
    "WHEN 'F' THEN 'Female' WHEN 'f' THEN 'Female' ELSE Gender END"
)

FILLED_DEDUPLICATED = (
    "SELECT DISTINCT PatientID, coalesce(DateOfBirth, 'Unknown') AS DateOfBirth, Gender, "
    "coalesce(ZipCode, 'Unknown') AS ZipCode, PrimaryCondition, AdmissionDate FROM patient_records"
)

# Export profile: fill, deduplicate, recode gender, strict admission dates.
EXPORT_CLEANED_SQL = (
    f"SELECT PatientID, DateOfBirth, {RECODED_GENDER} AS Gender, ZipCode, PrimaryCondition, "
    f"{coerced('AdmissionDate')} AS AdmissionDate FROM ({FILLED_DEDUPLICATED}) d"
)

# Warehouse profile: fill, deduplicate, recode gender, standardize admission and birth dates.
WAREHOUSE_CLEANED_SQL = (
    f"SELECT PatientID, CASE WHEN DateOfBirth = 'Unknown' THEN DateOfBirth ELSE {standardized('DateOfBirth')} END AS DateOfBirth, "
    f"{RECODED_GENDER} AS Gender, ZipCode, PrimaryCondition, "
    f"{standardized('AdmissionDate')} AS AdmissionDate FROM ({FILLED_DEDUPLICATED}) d"
)
