"""Streaming readers for arriving extract files.

Files land in a folder (or match a glob) and are picked up in arrival order.  The
schema is fixed, never inferred: a file whose columns cannot be read as the declared
types fails the micro-batch instead of silently changing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinarc.schemas import CLAIM_SCHEMA, LAB_SCHEMA, PATIENT_SCHEMA


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of rows from Parquet files arriving at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema).option("mergeSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def claims_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving pharmacy claim files."""
    return parquet_stream(spark, path, CLAIM_SCHEMA, max_files_per_trigger)


def lab_results_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving lab result files."""
    return parquet_stream(spark, path, LAB_SCHEMA, max_files_per_trigger)


def patient_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving patient record files."""
    return parquet_stream(spark, path, PATIENT_SCHEMA, max_files_per_trigger)
