"""Readers for the Parquet tables of an extract folder, with fixed schemas.

A folder holds one Parquet table per extract (``patient_records.parquet`` and so on).
Reads declare the schema instead of inferring it, and return lazy DataFrames, so the
columns and filters a job uses are pruned and pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.schemas import TABLE_SCHEMAS
from clinarc.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its fixed schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw patient (EHR) records: six string columns, PatientID repeats."""
    return read_table(spark, root, "patient_records")


def pharmacy_claims(spark: SparkSession, root: str) -> DataFrame:
    """Raw pharmacy claim submissions."""
    return read_table(spark, root, "pharmacy_claims")


def lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Raw reported lab results."""
    return read_table(spark, root, "lab_results")


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of delimited extract files (file_name, line_no, line)."""
    return read_table(spark, root, "extract_lines")
