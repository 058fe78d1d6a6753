"""Audits of delivered extract files, kept per file so that old files are not read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.dates import date_class
from clinarc.operators import labs as lab_ops
from clinarc.plans import labs, patient_sql
from clinarc.plans.extracts import _parsed_lines_sql
from clinarc.schemas import ALLOWED_GENDERS
from clinarc.session import checkpoint_root, work_dir
from clinarc.sources import extracts as ex
from clinarc.sources.files import write_partitioned_parquet
from clinarc.sources.tables import extract_lines

#: Folders that the counts are spread over; a changed file rewrites its own folder only.
BUCKETS = 64

_COUNTS = "file_name string, check string, column_name string, n long, records long, fingerprint string, bucket int"


def _defects() -> dict[str, list[tuple[str, str, Column]]]:
    """The checks of each kind of file beside those for nulls: name, column and condition."""
    return {
        ex.PATIENTS.name: [
            ("out_of_domain", "Gender", ~F.coalesce(F.col("Gender").isin(*ALLOWED_GENDERS), F.lit(False))),
            ("date_format", "AdmissionDate", date_class("AdmissionDate") != "DD-MM-YYYY"),
        ],
        ex.CLAIMS.name: [("placeholder", "Dosage", F.col("Dosage") == "?")],
        ex.LABS.name: [("flag_mismatch", "AbnormalFlag", F.col("TestResultValue").isNotNull() & (F.col("AbnormalFlag") != lab_ops.expected_flag()))],
    }


def audit_files(lines: DataFrame) -> DataFrame:
    """(file_name, check, column_name, n, records) for every file of ``lines``, zeros included.

    Equal records are counted together by a 128-bit hash, so whole records are never shuffled.
    Files of no known kind have rejected lines only.
    """
    defects = _defects()
    staged = ex.staged_lines(lines)
    checks, found = {}, []
    for kind in ex.KINDS:
        nulls = [("null", c, F.col(c).isNull()) for c in kind.column_names]
        checks[kind.name] = nulls + defects[kind.name]
        found.append(F.when(F.col("kind") == kind.name, F.array(*[F.coalesce(c, F.lit(False)) for _, _, c in checks[kind.name]])))
    fields = sorted({c for kind in ex.KINDS for c in kind.column_names})
    kept = F.col("_data") & F.col("_ok")
    # Hashes pass over nulls; which columns are null is part of ``flags``.
    rows = staged.select(
        "file_name", "kind", F.when(kept, F.coalesce(*found)).alias("flags"), (F.col("_data") & ~F.col("_ok")).alias("rejected"),
        *[F.when(kept, F.xxhash64(F.lit(seed), *fields)).alias(f"hash{seed}") for seed in (1, 2)],
    )
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    widest = max(map(len, checks.values()))
    files = distinct.groupBy("file_name", "kind").agg(
        F.coalesce(F.sum(F.when(F.col("flags").isNotNull(), F.col("copies"))), F.lit(0)).alias("records"),
        F.count("flags").alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col("rejected"), F.col("copies"))), F.lit(0)).alias("_rejected"),
        F.array(*[F.coalesce(F.sum(F.when(F.get("flags", F.lit(i)), F.col("copies"))), F.lit(0)) for i in range(widest)]).alias("_found"),
    )
    entry = lambda check, column, n: F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column_name"), n.alias("n"))
    of_file = F.array(entry("rejected", None, F.col("_rejected")), entry("duplicate", None, F.col("records") - F.col("_distinct")))
    of_kind = [
        F.when(F.col("kind") == name, F.array(*[entry(check, column, F.col("_found")[i]) for i, (check, column, _) in enumerate(own)]))
        for name, own in checks.items()
    ]
    entries = F.when(F.coalesce(*of_kind).isNotNull(), F.concat(of_file, F.coalesce(*of_kind))).otherwise(of_file)
    return files.select("file_name", "records", F.inline(entries)).select("file_name", "check", "column_name", "n", "records")


def update_audit(lines: DataFrame, location: str) -> DataFrame:
    """Audit the files of ``lines`` that are new or changed, and return the counts of all files.

    The counts are kept below ``location`` with a fingerprint of each file's lines.  A file
    delivered again with other lines replaces its counts; one delivered unchanged is not parsed
    again.  Counts of files that are not in ``lines`` stay.
    """
    spark = lines.sparkSession
    path = f"{location.rstrip('/')}/counts"
    none = spark.createDataFrame([], _COUNTS)
    # An empty write creates the folder on the first run and changes nothing on later ones.
    none.write.mode("append").partitionBy("bucket").parquet(path)
    kept = spark.read.schema(none.schema).parquet(path)

    line = F.xxhash64("line_no", "line")
    fingerprint = F.concat_ws(":", F.count("*"), F.bit_xor(line), F.sum(F.shiftright(line, 32)))
    seen = lines.groupBy("file_name").agg(fingerprint.alias("fingerprint"))
    changed = seen.join(kept.select("file_name", "fingerprint").distinct(), ["file_name", "fingerprint"], "left_anti")
    checkpoint_root(spark)
    changed = changed.withColumn("bucket", F.expr(f"cast(pmod(xxhash64(file_name), {BUCKETS}) AS int)")).checkpoint()

    audited = audit_files(lines.join(changed.select("file_name"), "file_name", "left_semi")).join(changed, "file_name")
    others = kept.join(changed.select("bucket").distinct(), "bucket", "left_semi").join(changed.select("file_name"), "file_name", "left_anti")
    write_partitioned_parquet(audited.select(none.columns).unionByName(others).checkpoint(), path, "bucket")
    return spark.read.schema(none.schema).parquet(path).drop("fingerprint", "bucket")


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Defects of every delivered extract file, counted for each file alone."""
    return update_audit(extract_lines(spark, root), work_dir(spark, "delivery_audit"))


def _delivery_sql(kind: ex.ExtractKind, defects: list[tuple[str, str, str]]) -> str:
    """Every check of one kind of file as its own grouping."""
    columns = ", ".join(kind.column_names)
    checks = [("null", c, f"{c} IS NULL") for c in kind.column_names] + defects
    parts = [
        "SELECT file_name, 'rejected' AS \"check\", NULL AS column_name, count(*) FILTER (WHERE reason IS NOT NULL) AS n FROM p GROUP BY file_name",
        f"SELECT file_name, 'duplicate', NULL, sum(copies - 1) FILTER (WHERE ok) FROM (SELECT file_name, ok, count(*) AS copies FROM p GROUP BY file_name, ok, {columns}) d GROUP BY file_name",
        *(f"SELECT file_name, '{check}', '{column}', count(*) FILTER (WHERE ok AND ({condition})) FROM p GROUP BY file_name" for check, column, condition in checks),
    ]
    return (
        f"SELECT f.file_name, e.\"check\", e.column_name, CAST(coalesce(x.n, 0) AS BIGINT) AS n, CAST((SELECT count(*) FROM ({_parsed_lines_sql(kind)}) k "
        f"WHERE k.file_name = f.file_name AND reason IS NULL) AS BIGINT) AS records "
        f"FROM (SELECT DISTINCT file_name FROM extract_lines WHERE starts_with(file_name, '{kind.prefix}')) f, "
        f"(VALUES ('rejected', NULL), ('duplicate', NULL), {', '.join(f"('{a}', '{b}')" for a, b, _ in checks)}) e(\"check\", column_name) "
        f"LEFT JOIN (WITH p AS (SELECT *, reason IS NULL AS ok FROM ({_parsed_lines_sql(kind)}) l) {' UNION ALL '.join(parts)}) x "
        "ON x.file_name = f.file_name AND x.\"check\" = e.\"check\" AND x.column_name IS NOT DISTINCT FROM e.column_name"
    )


DELIVERY_AUDIT_SQL = " UNION ALL ".join(
    (
        _delivery_sql(ex.PATIENTS, [
            ("out_of_domain", "Gender", "Gender IS NULL OR Gender NOT IN ('Male', 'Female')"),
            ("date_format", "AdmissionDate", f"{patient_sql.date_class('AdmissionDate')} <> 'DD-MM-YYYY'"),
        ]),
        _delivery_sql(ex.CLAIMS, [("placeholder", "Dosage", "Dosage = '?'")]),
        _delivery_sql(ex.LABS, [("flag_mismatch", "AbnormalFlag", f"TestResultValue IS NOT NULL AND AbnormalFlag <> {labs.EXPECTED_FLAG_SQL}")]),
    )
)
