"""Writers and readers for delimited files and typed extract tables.

CSV output follows RFC 4180 quoting (a doubled quote inside a quoted field), keeps
leading and trailing white space, writes nulls as empty fields and never adds a row
number column.  Writes go to a folder, one header line per part file, replacing
earlier output; nothing is coalesced into a single file, so writers scale with the
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinarc.schemas import WORKSHEET_MAX_ROWS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # Quoted values may hold line breaks.
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int | None = None) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header using a fixed schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_worksheet_csv(df: DataFrame, path: str) -> None:
    """CSV shards small enough to open as spreadsheet worksheets (header + 1,048,575 rows)."""
    write_csv(df, path, WORKSHEET_MAX_ROWS)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: str) -> None:
    """Write Parquet partitioned by one column, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun replace each partition's rows instead of
    appending to them, and the commit protocol publishes a partition only when the job
    succeeds, so a stopped run can simply be run again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
