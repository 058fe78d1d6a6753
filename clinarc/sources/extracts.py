"""Parsing delimited extract files held as text lines.

Extract files arrive as (file_name, line_no, line) rows.  Line 1 of every file is its
header; data lines are split on commas (quotes respected), missing-value tokens become
null, and each record is checked against the fixed schema of its kind:

* ``patients_*``: six string columns, kept as text (no trimming, no date parsing);
* ``claims_*``:   nine columns, FillDate a ``yyyy-MM-dd`` date, amounts ``decimal(12,2)``;
* ``labs_*``:     nine columns, CollectionDate a date, value and range bounds decimals.

Files of any other name are rejected whole with reason ``unknown_kind``.
A record is rejected with reason ``field_count`` when its number of fields differs
from the header's, otherwise ``bad_value`` when a date or number does not convert.
Everything runs as column expressions, line by line, so a file of any size is parsed by
as many tasks as its lines fill; no file is ever gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.functions.text import drop_bom, drop_trailing_cr, field_value, null_if_token, split_fields
from clinarc.schemas import MEASURE, MONEY, NULL_TOKENS, PATIENT_COLUMNS

# A plain decimal with at most two fraction digits.
DECIMAL_2_SHAPE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class ExtractKind:
    """Layout of one kind of extract file: name prefix and typed columns in header order."""

    name: str
    prefix: str
    columns: tuple[tuple[str, T.DataType], ...]

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])


PATIENTS = ExtractKind("patients", "patients_", tuple((c, T.StringType()) for c in PATIENT_COLUMNS))
CLAIMS = ExtractKind(
    "claims",
    "claims_",
    (
        ("ClaimID", T.StringType()),
        ("PatientID", T.StringType()),
        ("Medication", T.StringType()),
        ("Dosage", T.StringType()),
        ("FillDate", T.DateType()),
        ("Payer", T.StringType()),
        ("ClinicID", T.StringType()),
        ("ChargeAmount", MONEY),
        ("PaidAmount", MONEY),
    ),
)
LABS = ExtractKind(
    "labs",
    "labs_",
    (
        ("PatientID", T.StringType()),
        ("LabTestID", T.StringType()),
        ("CollectionDate", T.DateType()),
        ("TestName", T.StringType()),
        ("TestResultValue", MEASURE),
        ("Units", T.StringType()),
        ("ReferenceRangeLow", MEASURE),
        ("ReferenceRangeHigh", MEASURE),
        ("AbnormalFlag", T.StringType()),
    ),
)
KINDS = (PATIENTS, CLAIMS, LABS)

# Rejection reason of lines in files whose name fits no kind.
UNKNOWN_KIND = "unknown_kind"


def kind_of(file_name: Column) -> Column:
    """'patients', 'claims' or 'labs' from a file name prefix (null for other files)."""
    out = None
    for k in KINDS:
        cond = file_name.startswith(k.prefix)
        out = F.when(cond, F.lit(k.name)) if out is None else out.when(cond, F.lit(k.name))
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """Header columns per file, with a leading byte-order mark and trailing CR removed."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        kind_of(F.col("file_name")).alias("kind"),
        split_fields(drop_bom(drop_trailing_cr("line"))).alias("header"),
    )


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, produced by a one-element generator.

    Catalyst pushes filters below projections by inlining the projected expressions, so
    a filter on a parse result would parse every line again.  A generator's output is
    not inlined: the parse runs once per line and later filters read its result.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _typed(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(converted value, the field is acceptable) for one field of a declared type."""
    if isinstance(dtype, T.DateType):
        value = F.when(field.rlike(ISO_DATE_SHAPE), F.try_to_date(field, "yyyy-MM-dd"))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(field.rlike(DECIMAL_2_SHAPE), field.try_cast(dtype))
    else:
        return field, F.lit(True)
    return value, field.isNull() | value.isNotNull()


def _parse_all(lines: DataFrame, kind: ExtractKind, tokens: tuple[str, ...]) -> DataFrame:
    """Every line of one kind of file, parsed, with ``_data`` marking non-empty data lines."""
    rows = lines.where(F.col("file_name").startswith(kind.prefix)).withColumn("_text", drop_trailing_cr("line"))
    is_data = (F.col("line_no") > 1) & (F.col("_text") != "")
    rows = evaluated_once(rows.withColumn("_f", split_fields("_text")))
    fields_ok = F.size("_f") == F.lit(len(kind.columns))
    typed, checks = [], []
    for i, (name, dtype) in enumerate(kind.columns):
        raw = field_value(F.col("_f"), i + 1, tokens)
        value, ok = _typed(raw, dtype)
        typed.append(value.cast(dtype).alias(name))
        checks.append(ok)
    values_ok = F.lit(True)
    for ok in checks:
        values_ok = values_ok & ok
    reason = F.when(~fields_ok, F.lit("field_count")).when(~values_ok, F.lit("bad_value"))
    parsed = rows.select(
        *typed,
        "file_name",
        "line_no",
        "line",
        F.lit(kind.name).alias("kind"),
        reason.alias("reason"),
        is_data.alias("_data"),
    )
    return evaluated_once(parsed).withColumn("_ok", F.col("reason").isNull())


def staged_lines(lines: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every line of every file, header and empty lines included, parsed by its kind.

    One wide row per line: the typed columns of all kinds (those of other kinds null),
    ``file_name``, ``line_no``, the line as stored, ``kind``, ``_data`` (a non-empty data
    line), ``reason`` and ``_ok``.  Every file contributes at least its header row.
    """
    out = None
    for k in KINDS:
        part = _parse_all(lines, k, tokens)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    stray = lines.where(kind_of(F.col("file_name")).isNull()).select(
        "file_name",
        "line_no",
        "line",
        F.lit("unknown").alias("kind"),
        F.lit(UNKNOWN_KIND).alias("reason"),
        ((F.col("line_no") > 1) & (drop_trailing_cr("line") != "")).alias("_data"),
        F.lit(False).alias("_ok"),
    )
    return out.unionByName(stray, allowMissingColumns=True)


def parse_kind(lines: DataFrame, kind: ExtractKind, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Parse the data lines of one kind of file.

    Returns every data line with its typed columns, ``file_name``, ``line_no``, the line
    as stored, ``_ok`` and ``reason`` (null for kept lines).
    """
    return _parse_all(lines, kind, tokens).where(F.col("_data")).drop("_data")


def kept_rows(parsed: DataFrame, kind: ExtractKind) -> DataFrame:
    """Typed rows of the kept lines, with file_name and line_no."""
    return parsed.where(F.col("_ok")).select(*kind.column_names, "file_name", "line_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines exactly as stored, with the reason."""
    return parsed.where(~F.col("_ok")).select("file_name", "line_no", "line", "reason")


def scan_delimited(lines: DataFrame, kind: ExtractKind = CLAIMS) -> DataFrame:
    """Typed rows of one kind of delimited extract (claims by default), bad lines left out."""
    return kept_rows(parse_kind(lines, kind), kind)


def scan_bom_csv(lines: DataFrame) -> DataFrame:
    """Raw string patient rows of the patient extract files (their header carries a BOM)."""
    return kept_rows(parse_kind(lines, PATIENTS), PATIENTS)


def line_checks(lines: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every line of every kind of file with its kind, ``_data`` flag and rejection ``reason``.

    One pass over the lines: the expected field count and the typed checks are chosen
    by the file's kind, so no kind needs its own scan.  Lines of files of no known kind
    have the kind ``unknown`` and are all rejected.
    """
    rows = lines.withColumn("kind", F.coalesce(kind_of(F.col("file_name")), F.lit("unknown")))
    rows = evaluated_once(rows.withColumn("_text", drop_trailing_cr("line")).withColumn("_f", split_fields("_text")))
    expected = None
    values_ok = None
    for k in KINDS:
        is_kind = F.col("kind") == F.lit(k.name)
        ok = F.lit(True)
        for i, (_, dtype) in enumerate(k.columns):
            ok = ok & _typed(field_value(F.col("_f"), i + 1, tokens), dtype)[1]
        expected = F.when(is_kind, F.lit(len(k.columns))) if expected is None else expected.when(is_kind, F.lit(len(k.columns)))
        values_ok = F.when(is_kind, ok) if values_ok is None else values_ok.when(is_kind, ok)
    reason = (
        F.when(F.col("kind") == "unknown", F.lit(UNKNOWN_KIND))
        .when(F.size("_f") != expected, F.lit("field_count"))
        .when(~values_ok, F.lit("bad_value"))
    )
    checked = rows.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        ((F.col("line_no") > 1) & (F.col("_text") != "")).alias("_data"),
        reason.alias("reason"),
    )
    return evaluated_once(checked).withColumn("_ok", F.col("reason").isNull())


def malformed_extract_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines of every kind of extract file, with the reason."""
    checked = line_checks(lines)
    return checked.where(F.col("_data") & ~F.col("_ok")).select("file_name", "line_no", "line", "reason")


def file_line_counts(lines: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per file: kind, data lines, loaded rows and rejected rows, straight from the parse.

    Files holding only a header report zeros.
    """
    return line_checks(lines, tokens).groupBy("file_name", "kind").agg(
        F.count_if(F.col("_data")).cast("long").alias("data_lines"),
        F.count_if(F.col("_data") & F.col("_ok")).cast("long").alias("loaded_rows"),
        F.count_if(F.col("_data") & ~F.col("_ok")).cast("long").alias("rejected_rows"),
    )


CORRUPT = "_corrupt_line"


def read_extract_files(
    spark: SparkSession, path: str, kind: ExtractKind, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Parse delimited extract files on storage (a folder or glob) with Spark's CSV source.

    The header line of each file is skipped (a byte-order mark before it is ignored),
    CR/LF line ends and RFC quoting are handled by the reader, and the same null tokens,
    typed checks and rejection reasons as :func:`parse_kind` apply.  Returns the typed
    columns, ``file_name``, the raw line of records with the wrong number of fields, and
    ``reason`` / ``_ok``.
    """
    text_schema = T.StructType(
        [T.StructField(n, T.StringType(), True) for n in kind.column_names]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("encoding", "UTF-8")
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("file_name"))
    )
    typed, checks = [], []
    for name, dtype in kind.columns:
        value, ok = _typed(null_if_token(F.col(name), tokens), dtype)
        typed.append(value.cast(dtype).alias(name))
        checks.append(ok)
    values_ok = F.lit(True)
    for ok in checks:
        values_ok = values_ok & ok
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count")).when(~values_ok, F.lit("bad_value"))
    checked = raw.select(*typed, "file_name", F.col(CORRUPT).alias("line"), reason.alias("reason"))
    return evaluated_once(checked).withColumn("_ok", F.col("reason").isNull())


def scan_extract_files(spark: SparkSession, path: str, kind: ExtractKind) -> DataFrame:
    """Typed rows of the kept records of delimited extract files on storage, with file_name."""
    return read_extract_files(spark, path, kind).where(F.col("_ok")).select(*kind.column_names, "file_name")
