"""Jobs over delimited extract files held as text lines, and the CSV export job.

Each ``*_SQL`` constant states the same result in DuckDB SQL over an ``extract_lines``
view (for the parsers) or the raw patient view (for the export).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.operators import audit
from clinarc.operators.relational import preview_rows
from clinarc.plans import patient_sql
from clinarc.plans.patients import export_patients
from clinarc.functions.text import FIELD_PATTERN
from clinarc.schemas import NULL_TOKENS, PATIENT_SCHEMA
from clinarc.session import work_dir
from clinarc.sources import extracts as ex
from clinarc.sources import files
from clinarc.sources.tables import extract_lines, patient_records


def _parsed_lines_sql(kind: ex.ExtractKind) -> str:
    """SQL: the data lines of one kind of file with typed fields and the rejection reason."""
    unquoted = "CASE WHEN starts_with(x, '\"') THEN replace(regexp_replace(x, '^\"|\"$', '', 'g'), '\"\"', '\"') ELSE x END"
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS)
    fields = (
        f"list_transform(regexp_extract_all(',' || t, '{FIELD_PATTERN}', 1), lambda x: CASE WHEN ({unquoted}) IN ({tokens}) THEN NULL ELSE ({unquoted}) END)"
    )
    typed, checks = [], []
    for i, (name, dtype) in enumerate(kind.columns, start=1):
        f = f"f[{i}]"
        if isinstance(dtype, T.DateType):
            v = f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({f} AS DATE) END"
        elif isinstance(dtype, T.DecimalType):
            v = f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({f} AS DECIMAL(12,2)) END"
        else:
            typed.append(f"{f} AS {name}")
            continue
        typed.append(f"{v} AS {name}")
        checks.append(f"({f} IS NULL OR ({v}) IS NOT NULL)")
    ok_values = " AND ".join(checks) if checks else "true"
    n = len(kind.columns)
    return (
        f"SELECT {', '.join(typed)}, file_name, line_no, line, "
        f"CASE WHEN len(f) <> {n} THEN 'field_count' WHEN NOT ({ok_values}) THEN 'bad_value' END AS reason FROM "
        f"(SELECT *, {fields} AS f FROM (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM extract_lines "
        f"WHERE starts_with(file_name, '{kind.prefix}') AND line_no > 1) l WHERE t <> '') p"
    )


def _kept_sql(kind: ex.ExtractKind) -> str:
    return f"SELECT {', '.join(kind.column_names)}, file_name, line_no FROM ({_parsed_lines_sql(kind)}) k WHERE reason IS NULL"


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Typed claim rows parsed from the claims extract files, bad lines left out."""
    return ex.scan_delimited(extract_lines(spark, root), ex.CLAIMS)


SCAN_DELIMITED_SQL = _kept_sql(ex.CLAIMS)


def scan_bom_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw string patient rows parsed from the patient extract files."""
    return ex.scan_bom_csv(extract_lines(spark, root))


SCAN_BOM_CSV_SQL = _kept_sql(ex.PATIENTS)


def malformed_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of extract files that the loaders reject, with the reason."""
    return ex.malformed_extract_lines(extract_lines(spark, root))


MALFORMED_EXTRACT_LINES_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, line, reason FROM ({_parsed_lines_sql(k)}) r WHERE reason IS NOT NULL" for k in ex.KINDS
)


@dataclass
class IngestRun:
    """Where an ingest run wrote its tables, and the per-file counts it reports."""

    location: str
    staged: str
    tables: dict[str, str]
    quarantine: str
    counts: DataFrame


def ingest_extracts(lines: DataFrame, location: str) -> IngestRun:
    """Load every extract file into its typed table and quarantine the rejected lines.

    Every line of the run (header included) is parsed once and written to a staging
    table partitioned by file_name with dynamic partition overwrite: a file delivered
    again, corrected or not, replaces its own partition and leaves the other files
    alone, and the commit protocol publishes a partition only when the job succeeds, so
    a stopped run is simply run again.  The three typed tables and the quarantine are
    then rebuilt from the staging table, so they never keep rows of a file's earlier
    delivery.  The per-file counts of the run's files are read from the staging table.
    """
    spark = lines.sparkSession
    base = location.rstrip("/")
    staged = f"{base}/lines"
    tables = {k.name: f"{base}/{k.name}" for k in ex.KINDS}
    quarantine = f"{base}/quarantine"

    staging = ex.staged_lines(lines)
    files.write_partitioned_parquet(staging, staged, "file_name")
    loaded = spark.read.schema(staging.schema).parquet(staged).where(F.col("_data"))
    for k in ex.KINDS:
        kept = loaded.where((F.col("kind") == F.lit(k.name)) & F.col("_ok"))
        kept.select(*k.column_names, "file_name", "line_no").write.mode("overwrite").parquet(tables[k.name])
    rejected = loaded.where(~F.col("_ok")).select("file_name", "line_no", "line", "reason")
    rejected.write.mode("overwrite").parquet(quarantine)

    # Per-file counts of this run's files, from the staging table's kind and outcome
    # columns; the semi-join on the partition column lets Spark prune other files.
    run_files = lines.select("file_name").distinct()
    staged_rows = spark.read.schema(staging.schema).parquet(staged).join(run_files, "file_name", "left_semi")
    counts = staged_rows.groupBy("file_name", "kind").agg(
        F.count_if(F.col("_data")).cast("long").alias("data_lines"),
        F.count_if(F.col("_data") & F.col("_ok")).cast("long").alias("loaded_rows"),
        F.count_if(F.col("_data") & ~F.col("_ok")).cast("long").alias("rejected_rows"),
    )
    return IngestRun(location=base, staged=staged, tables=tables, quarantine=quarantine, counts=counts)


def extract_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts of an ingest run of every extract file into typed tables."""
    return ingest_extracts(extract_lines(spark, root), work_dir(spark, "extract_ingest")).counts


def _file_counts_sql() -> str:
    parts = []
    for k in ex.KINDS:
        parts.append(
            f"SELECT a.file_name, '{k.name}' AS kind, CAST(count(p.line_no) AS BIGINT) AS data_lines, "
            "CAST(count(*) FILTER (WHERE p.line_no IS NOT NULL AND p.reason IS NULL) AS BIGINT) AS loaded_rows, "
            "CAST(count(*) FILTER (WHERE p.reason IS NOT NULL) AS BIGINT) AS rejected_rows "
            f"FROM (SELECT DISTINCT file_name FROM extract_lines WHERE starts_with(file_name, '{k.prefix}')) a "
            f"LEFT JOIN ({_parsed_lines_sql(k)}) p ON a.file_name = p.file_name GROUP BY a.file_name"
        )
    return " UNION ALL ".join(parts)


EXTRACT_INGEST_SQL = _file_counts_sql()


@dataclass
class ConvertRun:
    """Output folders of a conversion run, the shape report and the folders of the five-row previews."""

    outputs: dict[str, str]
    shapes: DataFrame
    previews: dict[str, str]


def share_extracts(tables: Mapping[str, DataFrame], location: str) -> ConvertRun:
    """Write typed extracts, which carry file_name and line_no, as worksheet-sized CSV shards.

    One output folder per extract, replaced on every run.  Rows are counted while they are
    written.
    """
    base, outputs, shapes, previews = location.rstrip("/"), {}, [], {}
    for name, rows in tables.items():
        outputs[name], previews[name] = f"{base}/{name}", f"{base}/{name}_preview"
        columns, counted = [c for c in rows.columns if c not in ("file_name", "line_no")], Observation()
        files.write_worksheet_csv(rows.select(*columns).observe(counted, F.count(F.lit(1)).alias("n")), outputs[name])
        shapes.append((name, counted.get["n"], len(columns)))
        preview_rows(rows, 5, ["file_name", "line_no"]).write.mode("overwrite").parquet(previews[name])
    spark = next(iter(tables.values())).sparkSession
    return ConvertRun(outputs, spark.createDataFrame(shapes, "extract string, row_count long, column_count int"), previews)


def convert_extracts(lines: DataFrame, location: str, kinds=(ex.CLAIMS, ex.LABS)) -> ConvertRun:
    """Convert the claims and lab text extracts into worksheet-sized CSV shards.

    Every line is parsed once, into a typed table below ``location``; copies and previews are
    written from there.  A restarted run yields the same output.
    """
    typed = {}
    for k in kinds:
        path = f"{location.rstrip('/')}/{k.name}_rows"
        rows = ex.scan_delimited(lines, k)
        rows.write.mode("overwrite").parquet(path)
        typed[k.name] = lines.sparkSession.read.schema(rows.schema).parquet(path)
    return share_extracts(typed, location)


def convert_extract(spark: SparkSession, root: str) -> DataFrame:
    """Shape of each converted extract (claims, labs) after writing its CSV copy."""
    return convert_extracts(extract_lines(spark, root), work_dir(spark, "convert_extract")).shapes


CONVERT_EXTRACT_SQL = " UNION ALL ".join(
    f"SELECT '{k.name}' AS extract, CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count FROM ({_kept_sql(k)}) c"
    for k in (ex.CLAIMS, ex.LABS)
)


def write_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the export-cleaned patients as a CSV folder and return the table read back."""
    path = work_dir(spark, "clean_csv")
    files.write_csv(export_patients(spark, root), path)
    return files.read_csv(spark, path, PATIENT_SCHEMA)


WRITE_CLEAN_CSV_SQL = patient_sql.EXPORT_CLEANED_SQL


@dataclass
class EhrRun:
    """Folders of the patient job: the cleaned table as CSV and as Parquet, and each report as Parquet."""

    cleaned: str
    rows: str
    reports: dict[str, str]


def audit_and_clean_patients(raw: DataFrame, output: str) -> EhrRun:
    """Patient job: audit the raw extract, clean it by the export profile and write it as CSV.

    Below ``output``, replacing an earlier run: first ``audit`` and ``nonstandard_dates`` over
    the raw rows, which block nothing, then ``cleaned``, then ``cleaning`` (its figures),
    ``gender`` (values after recoding) and ``iso_check``.
    """
    from clinarc.plans.patients import _export_row_steps
    from clinarc.plans.profiles import clean_patients_export

    base, reports = output.rstrip("/"), {}

    def report(name: str, rows: DataFrame) -> None:
        reports[name] = f"{base}/{name}"
        rows.write.mode("overwrite").parquet(reports[name])

    report("audit", audit.audit_report(raw))
    report("nonstandard_dates", audit.nonstandard_date_rows(raw))
    # CSV cannot tell an empty text from a missing one, so the reports read the rows themselves.
    clean_patients_export(raw).write.mode("overwrite").parquet(f"{base}/rows")
    cleaned = raw.sparkSession.read.schema(PATIENT_SCHEMA).parquet(f"{base}/rows")
    files.write_csv(cleaned, f"{base}/cleaned")
    report("cleaning", audit.cleaning_report(raw, _export_row_steps))
    report("gender", audit.value_counts(cleaned, "Gender"))
    report("iso_check", audit.iso_date_check(cleaned))
    return EhrRun(cleaned=f"{base}/cleaned", rows=f"{base}/rows", reports=reports)


def ehr_audit_and_clean(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the patient job's export-cleaned table (also written as a CSV folder)."""
    run = audit_and_clean_patients(patient_records(spark, root), work_dir(spark, "ehr_clean"))
    return spark.read.schema(PATIENT_SCHEMA).parquet(run.rows)


EHR_AUDIT_AND_CLEAN_SQL = patient_sql.EXPORT_CLEANED_SQL
