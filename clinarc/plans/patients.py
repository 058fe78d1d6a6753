"""Patient-extract jobs: audits, cleaning steps, cleaning profiles and cohorts.

Every function takes a session and the folder holding the Parquet tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.operators import audit, clean, cohorts
from clinarc.plans import patient_sql as q
from clinarc.plans.profiles import clean_patients_export as _export
from clinarc.plans.profiles import clean_patients_warehouse as _warehouse
from clinarc.schemas import PATIENT_COLUMNS
from clinarc.session import work_dir
from clinarc.sources.tables import patient_records

_COLS = ", ".join(PATIENT_COLUMNS)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return patient_records(spark, root)


def warehouse_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient records cleaned by the warehouse profile."""
    return _warehouse(_raw(spark, root))


def export_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient records cleaned by the export profile."""
    return _export(_raw(spark, root))


# --- audits -------------------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw patient extract, zeros included."""
    return audit.null_profile(_raw(spark, root))


NULL_PROFILE_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in PATIENT_COLUMNS
) + f" FROM patient_records) ON {_COLS} INTO NAME column_name VALUE null_count"


def null_total(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells over the whole raw patient extract."""
    return audit.null_total(_raw(spark, root))


NULL_TOTAL_SQL = "SELECT CAST(" + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in PATIENT_COLUMNS
) + " AS BIGINT) AS null_cells FROM patient_records"


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies of identical raw patient rows."""
    return audit.duplicate_count(_raw(spark, root))


DUPLICATE_COUNT_SQL = (
    f"SELECT CAST((SELECT count(*) FROM patient_records) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM patient_records)) AS BIGINT) AS duplicate_rows"
)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every member of each group of identical raw patient rows, with its group size."""
    return audit.duplicate_rows(_raw(spark, root))


DUPLICATE_ROWS_SQL = (
    f"SELECT {_COLS}, CAST(count(*) OVER (PARTITION BY {_COLS}) AS BIGINT) AS copies FROM patient_records "
    f"QUALIFY count(*) OVER (PARTITION BY {_COLS}) > 1"
)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw Gender value, nulls left out."""
    return audit.value_counts(_raw(spark, root), "Gender")


VALUE_COUNTS_SQL = (
    "SELECT Gender, CAST(count(*) AS BIGINT) AS count FROM patient_records WHERE Gender IS NOT NULL GROUP BY Gender"
)


def out_of_domain_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw Gender values other than Male and Female, null included."""
    return audit.out_of_domain_values(_raw(spark, root), "Gender")


OUT_OF_DOMAIN_VALUES_SQL = (
    "SELECT DISTINCT Gender FROM patient_records WHERE NOT coalesce(Gender IN ('Male', 'Female'), false)"
)


def date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw admission dates counted by the shape of their text."""
    return audit.date_format_profile(_raw(spark, root), "AdmissionDate")


DATE_FORMAT_PROFILE_SQL = (
    f"SELECT {q.date_class('AdmissionDate')} AS date_class, CAST(count(*) AS BIGINT) AS count "
    "FROM patient_records GROUP BY 1"
)


def nonstandard_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records whose admission date is not written day-first, with its shape class."""
    return audit.nonstandard_date_rows(_raw(spark, root))


NONSTANDARD_DATE_ROWS_SQL = (
    f"SELECT PatientID, AdmissionDate, date_class FROM (SELECT PatientID, AdmissionDate, "
    f"{q.date_class('AdmissionDate')} AS date_class FROM patient_records) t WHERE date_class <> 'DD-MM-YYYY'"
)


def iso_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether every admission date left by the export cleaning is ISO, and how many are null."""
    return audit.iso_date_check(export_patients(spark, root))


ISO_DATE_CHECK_SQL = (
    "SELECT coalesce(bool_and(regexp_full_match(AdmissionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')), true) AS all_iso, "
    f"CAST(count(*) FILTER (WHERE AdmissionDate IS NULL) AS BIGINT) AS null_count FROM ({q.EXPORT_CLEANED_SQL}) c"
)


def _export_row_steps(df: DataFrame) -> DataFrame:
    return df.transform(clean.recode_values).transform(clean.coerce_dates)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, after and removed, cells filled and cells still missing for the export cleaning."""
    return audit.cleaning_report(_raw(spark, root), _export_row_steps)


CLEANING_REPORT_SQL = (
    "SELECT CAST(b.n AS BIGINT) AS rows_before, CAST(a.n AS BIGINT) AS rows_after, CAST(b.n - a.n AS BIGINT) AS rows_removed, "
    "CAST(b.f AS BIGINT) AS cells_filled, CAST(a.m AS BIGINT) AS nulls_after FROM "
    "(SELECT count(*) AS n, count(*) FILTER (WHERE DateOfBirth IS NULL) + count(*) FILTER (WHERE ZipCode IS NULL) AS f FROM patient_records) b, "
    "(SELECT count(*) AS n, " + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in PATIENT_COLUMNS)
    + f" AS m FROM ({q.EXPORT_CLEANED_SQL}) c) a"
)


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Combined data-quality audit of the raw patient extract.

    The rows with a nonstandard admission date are written as a listing beside the report.
    """
    audit.nonstandard_date_rows(_raw(spark, root)).write.parquet(f"{work_dir(spark, 'audit_report')}/nonstandard_dates")
    return audit.audit_report(_raw(spark, root))


AUDIT_REPORT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'null' AS \"check\", '{c}' AS column_name, CAST(NULL AS VARCHAR) AS value, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n FROM patient_records"
        for c in PATIENT_COLUMNS
    )
    + f" UNION ALL SELECT 'duplicate', NULL, NULL, CAST((SELECT count(*) FROM patient_records) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM patient_records)) AS BIGINT)"
    + " UNION ALL SELECT 'value', 'Gender', Gender, CAST(count(*) AS BIGINT) FROM patient_records WHERE Gender IS NOT NULL GROUP BY Gender"
    + " UNION ALL SELECT 'out_of_domain', 'Gender', Gender, CAST(count(*) AS BIGINT) FROM patient_records WHERE NOT coalesce(Gender IN ('Male', 'Female'), false) GROUP BY Gender"
    + f" UNION ALL SELECT 'date_format', 'AdmissionDate', {q.date_class('AdmissionDate')}, CAST(count(*) AS BIGINT) FROM patient_records GROUP BY 3"
)


# --- cleaning steps -----------------------------------------------------------------

def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with missing birth dates and ZIP codes set to 'Unknown'."""
    return clean.fill_constant(_raw(spark, root))


FILL_CONSTANT_SQL = (
    "SELECT PatientID, coalesce(DateOfBirth, 'Unknown') AS DateOfBirth, Gender, coalesce(ZipCode, 'Unknown') AS ZipCode, "
    "PrimaryCondition, AdmissionDate FROM patient_records"
)


def fill_median(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with missing ZIP codes set to the exact median five-digit ZIP code."""
    return clean.fill_median(_raw(spark, root))


FILL_MEDIAN_SQL = (
    "SELECT PatientID, DateOfBirth, Gender, coalesce(ZipCode, (SELECT printf('%.1f', quantile_cont(CAST(ZipCode AS INTEGER), 0.5)) "
    "FROM patient_records WHERE regexp_full_match(ZipCode, '[0-9]{5}'))) AS ZipCode, PrimaryCondition, AdmissionDate FROM patient_records"
)


def approx_median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with missing ZIP codes set to an approximate median ZIP code."""
    return clean.approx_median_fill(_raw(spark, root))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each group of identical raw patient rows."""
    return clean.drop_duplicate_rows(_raw(spark, root))


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_COLS} FROM patient_records"


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with gender spellings recoded to Male and Female."""
    return clean.recode_values(_raw(spark, root))


RECODE_VALUES_SQL = (
    f"SELECT PatientID, DateOfBirth, {q.RECODED_GENDER} AS Gender, ZipCode, PrimaryCondition, AdmissionDate FROM patient_records"
)


def standardize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with admission dates rewritten as ISO where they parse."""
    return clean.standardize_dates(_raw(spark, root))


STANDARDIZE_DATES_SQL = (
    f"SELECT PatientID, DateOfBirth, Gender, ZipCode, PrimaryCondition, {q.standardized('AdmissionDate')} AS AdmissionDate FROM patient_records"
)


def decode_serial_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records plus the calendar date of spreadsheet-serial admission dates."""
    return clean.decode_serial_dates(_raw(spark, root))


DECODE_SERIAL_DATES_SQL = (
    f"SELECT {_COLS}, {q.serial_date(q.stripped('AdmissionDate'))} AS admission_serial_date FROM patient_records"
)


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with admission dates converted strictly to ISO or null."""
    return clean.coerce_dates(_raw(spark, root))


COERCE_DATES_SQL = (
    f"SELECT PatientID, DateOfBirth, Gender, ZipCode, PrimaryCondition, {q.coerced('AdmissionDate')} AS AdmissionDate FROM patient_records"
)


def standardize_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient records with birth dates rewritten as ISO, the Unknown sentinel kept."""
    return clean.standardize_birth_dates(_raw(spark, root))


STANDARDIZE_BIRTH_DATES_SQL = (
    "SELECT PatientID, CASE WHEN DateOfBirth = 'Unknown' THEN DateOfBirth ELSE "
    f"{q.standardized('DateOfBirth')} END AS DateOfBirth, Gender, ZipCode, PrimaryCondition, AdmissionDate FROM patient_records"
)


def clean_patients_export(spark: SparkSession, root: str) -> DataFrame:
    """The export cleaning profile of the patient extract."""
    return export_patients(spark, root)


CLEAN_PATIENTS_EXPORT_SQL = q.EXPORT_CLEANED_SQL


def clean_patients_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse cleaning profile of the patient extract."""
    return warehouse_patients(spark, root)


CLEAN_PATIENTS_WAREHOUSE_SQL = q.WAREHOUSE_CLEANED_SQL


# --- cohorts over the warehouse profile ---------------------------------------------

def patients_born_before(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse records born before 1980-01-01, unknown birth dates excluded."""
    return cohorts.patients_born_before(warehouse_patients(spark, root))


PATIENTS_BORN_BEFORE_SQL = (
    f"SELECT PatientID, Gender, DateOfBirth FROM ({q.WAREHOUSE_CLEANED_SQL}) p "
    "WHERE DateOfBirth < '1980-01-01' AND DateOfBirth <> 'Unknown'"
)


def condition_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse records of female patients whose condition mentions Type 2 Diabetes."""
    return cohorts.condition_cohort(warehouse_patients(spark, root))


CONDITION_COHORT_SQL = (
    f"SELECT PatientID, Gender, DateOfBirth, PrimaryCondition FROM ({q.WAREHOUSE_CLEANED_SQL}) p "
    "WHERE Gender = 'Female' AND PrimaryCondition ILIKE '%Type 2 Diabetes%'"
)


def conflicting_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose warehouse records disagree on the date of birth."""
    return cohorts.conflicting_birth_dates(warehouse_patients(spark, root))


CONFLICTING_BIRTH_DATES_SQL = (
    "SELECT PatientID, CAST(count(*) AS BIGINT) AS n_birth_dates, list_sort(list(DateOfBirth)) AS birth_dates FROM "
    f"(SELECT DISTINCT PatientID, DateOfBirth FROM ({q.WAREHOUSE_CLEANED_SQL}) p WHERE DateOfBirth IS NOT NULL AND DateOfBirth <> 'Unknown') d "
    "GROUP BY PatientID HAVING count(*) >= 2"
)


def hidden_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse records that became identical only after repair."""
    return cohorts.hidden_duplicate_count(warehouse_patients(spark, root))


HIDDEN_DUPLICATE_COUNT_SQL = (
    f"SELECT CAST((SELECT count(*) FROM ({q.WAREHOUSE_CLEANED_SQL}) a) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({q.WAREHOUSE_CLEANED_SQL}) b) c) AS BIGINT) AS hidden_duplicates"
)
