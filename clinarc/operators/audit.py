"""Data-quality audits of raw extracts.

Audits report; they never change the data and never gate the cleaning.  Counts treat
exact copies as separate rows, compare text exactly (case and white space matter) and
treat null as equal to null when deciding whether rows are identical.

The combined reports (:func:`audit_report`, :func:`claims_quality_audit`,
:func:`lab_quality_audit`) avoid one scan per check: every row has its
(check, column, value, count) entries, rows with the same entries are counted, with a
map-side partial step that shrinks each task's output to a handful of rows, and the counted
groups are exploded and added up; the duplicate check is one more grouping by all columns (or by the columns that identify copies).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.dates import date_class
from clinarc.operators.clean import fill_constant
from clinarc.operators.expand import explode_counts
from clinarc.operators.labs import expected_flag
from clinarc.schemas import ALLOWED_GENDERS, PATIENT_COLUMNS
from clinarc.session import work_dir

#: Digests of repeated rows that are sent to every task, about 50 MB of them.
SENT_DIGESTS = 500_000

AUDIT_COLUMNS = ("check", "column_name", "value", "n")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, zeros included; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    return counts.unpivot([], list(df.columns), "column_name", "null_count")


def null_total(df: DataFrame) -> DataFrame:
    """Number of null cells in the whole table."""
    per_column = [F.count_if(F.col(c).isNull()).cast("long") for c in df.columns]
    total = per_column[0]
    for c in per_column[1:]:
        total = total + c
    return df.agg(total.alias("null_cells"))


def _row_groups(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row with its number of copies ``_n``.

    When the caller knows columns that identify copies (rows equal in ``copy_key`` are
    equal in every column), only those columns are shuffled.
    """
    keys = list(copy_key) if copy_key else df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (all columns, null equal to null)."""
    return _row_groups(df).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Three numbers that tell rows apart: which columns are null, and 128 bits of hash.

    The hashes pass over nulls, so the first number is needed too.
    """
    nulls = sum((F.col(c).isNull().cast("decimal(38,0)") * (1 << i) for i, c in enumerate(columns)), F.lit(0).cast("decimal(38,0)"))
    return [nulls.cast("decimal(38,0)").alias("_nulls"), F.xxhash64(F.lit(1), *columns).alias("_one"), F.xxhash64(F.lit(2), *columns).alias("_two")]


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every member of each group of two or more identical rows, with the group size.

    Only digests of all rows are shuffled; the digests found twice pick the rows that are
    grouped whole, unless there are too many of them to send to every task.  Groups are then
    expanded back to one row per member, large ones in blocks spread over the cluster.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "repeated-digests")
    repeated = df.select(*row_digest(df.columns)).groupBy("_nulls", "_one", "_two").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)
    rows = df
    if repeated.count() <= SENT_DIGESTS:
        digested = df.select("*", *row_digest(df.columns))
        rows = digested.join(F.broadcast(repeated), ["_nulls", "_one", "_two"], "left_semi").select(*df.columns)
    groups = _row_groups(rows).where(F.col("_n") > 1)
    return explode_counts(groups, "_n").select(*df.columns, F.col("_n").cast("long").alias("copies"))


def value_counts(df: DataFrame, column: str = "Gender", ordered: bool = False) -> DataFrame:
    """Frequency of each non-null value, exact text; highest first when ordered."""
    out = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("count"))
    return out.orderBy(F.col("count").desc(), column) if ordered else out


def _outside(column: str, allowed: Sequence[str]) -> Column:
    return ~F.coalesce(F.col(column).isin(*allowed), F.lit(False))


def out_of_domain_values(df: DataFrame, column: str = "Gender", allowed: Sequence[str] = ALLOWED_GENDERS) -> DataFrame:
    """Distinct values outside ``allowed`` (exact match); null is reported as a value."""
    return df.where(_outside(column, allowed)).select(column).distinct()


def date_format_profile(df: DataFrame, column: str = "AdmissionDate") -> DataFrame:
    """Count of values per date-shape class."""
    return df.groupBy(date_class(column).alias("date_class")).agg(F.count(F.lit(1)).cast("long").alias("count"))


def nonstandard_date_rows(df: DataFrame, column: str = "AdmissionDate", id_column: str = "PatientID") -> DataFrame:
    """Rows whose date is not day-first shaped, as stored, with their shape class."""
    return (
        df.select(id_column, column, date_class(column).alias("date_class"))
        .where(F.col("date_class") != F.lit("DD-MM-YYYY"))
    )


def iso_date_check(cleaned: DataFrame, column: str = "AdmissionDate") -> DataFrame:
    """all_iso (true when every non-null value is ISO, or none is) and the null count."""
    c = F.col(column)
    return cleaned.agg(
        F.coalesce(F.bool_and(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), F.lit(True)).alias("all_iso"),
        F.count_if(c.isNull()).cast("long").alias("null_count"),
    )


def _audit_rows(check: str, column: Column, value: Column, n: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        column.cast("string").alias("column_name"),
        value.cast("string").alias("value"),
        n.cast("long").alias("n"),
    ]


def _entry(check: str, column: str | None, value: Column | None, n: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        n.cast("long").alias("n"),
    )


NULL_MASK = "_null_mask"


def _null_mask_entry(columns: Sequence[str]) -> Column:
    """One entry per row holding a bitmask of its null columns (bit i for column i).

    The 'null' rows per column are derived from the mask counts after the aggregation,
    so each row adds one entry instead of one per column.
    """
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return _entry(NULL_MASK, None, mask, F.lit(1))


def _expand_null_masks(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn aggregated null-mask entries into one 'null' entry per column; keep the rest."""
    mask = F.col("value").cast("long")
    per_column = F.array(
        *[
            _entry("null", c, None, F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.col("n")).otherwise(F.lit(0)))
            for i, c in enumerate(columns)
        ]
    )
    row = F.struct(F.col("check"), F.col("column_name"), F.col("value"), F.col("n"))
    entries = F.when(F.col("check") == F.lit(NULL_MASK), per_column).otherwise(F.array(row))
    return counted.select(F.explode(entries).alias("e")).select("e.*")


def _count_entries(
    df: DataFrame,
    entries: list[Column],
    null_columns: Sequence[str] = (),
    always: list[Column] | None = None,
) -> DataFrame:
    """Add up the check entries of all rows per (check, column_name, value).

    Entries whose count is null do not apply to the row.  Nulls of ``null_columns`` are
    one bitmask entry per row, expanded into per-column counts on the aggregated rows.
    Rows with the same entries are counted first, in the stage of the scan, and only
    these few groups are exploded.  ``always`` lists entries (with count 0) that are reported even
    when no row produces them; every column of ``null_columns`` gets a 'null' row.
    """
    keys = ("check", "column_name", "value")
    row_entries = list(entries) + ([_null_mask_entry(null_columns)] if null_columns else [])
    names = [f"_entry_{i}" for i in range(len(row_entries))]
    alike = df.select(*[e.alias(name) for e, name in zip(row_entries, names, strict=True)]).groupBy(*names).agg(F.count("*").alias("_rows"))
    exploded = (
        alike.select("_rows", F.explode(F.array(*names)).alias("e"))
        .select("e.check", "e.column_name", "e.value", (F.col("e.n") * F.col("_rows")).alias("n"))
        .where(F.col("n").isNotNull())
    )
    counted = exploded.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))
    expanded = _expand_null_masks(counted, null_columns) if null_columns else counted
    zero_entries = _zero_null_entries(null_columns) + list(always or [])
    if zero_entries:
        zeros = df.sparkSession.range(1).select(F.explode(F.array(*zero_entries)).alias("e")).select("e.*")
        expanded = expanded.unionByName(zeros)
    return expanded.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))


def _zero_null_entries(columns: Iterable[str]) -> list[Column]:
    return [_entry("null", c, None, F.lit(0)) for c in columns]


def _duplicate_check(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    dups = _row_groups(df, copy_key).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_d"))
    return dups.select(*_audit_rows("duplicate", F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("_d")))


def audit_report(raw: DataFrame, allowed: Sequence[str] = ALLOWED_GENDERS) -> DataFrame:
    """Combined audit of a raw patient extract as (check, column_name, value, n) rows.

    Checks: 'null' per column; 'duplicate' (rows minus distinct rows); 'value' per
    non-null Gender; 'out_of_domain' per Gender outside ``allowed`` (null included);
    'date_format' per AdmissionDate shape class.  Two scans: one for every per-row
    check, one grouping by all columns for the duplicates.
    """
    one = F.lit(1)
    gender = F.col("Gender")
    entries = [
        _entry("value", "Gender", gender, F.when(gender.isNotNull(), one)),
        _entry("out_of_domain", "Gender", gender, F.when(_outside("Gender", allowed), one)),
        _entry("date_format", "AdmissionDate", date_class("AdmissionDate"), one),
    ]
    return _count_entries(raw, entries, PATIENT_COLUMNS).unionByName(_duplicate_check(raw))


def cleaning_report(raw: DataFrame, profile_steps, columns: Sequence[str] = PATIENT_COLUMNS) -> DataFrame:
    """Rows before/after/removed, cells filled and nulls left by the export cleaning.

    ``profile_steps`` maps the deduplicated, filled rows to the final cleaned rows (the
    per-row steps after deduplication).  Everything comes from one grouping of the
    filled rows by all columns: the group count gives the rows before, the number of
    groups the rows after, and the cleaned groups the nulls left.
    """
    filled_cols = ("DateOfBirth", "ZipCode")
    marked = raw.withColumn(
        "_filled", sum((F.col(c).isNull().cast("long") for c in filled_cols), F.lit(0).cast("long"))
    )
    filled = fill_constant(marked, filled_cols)
    groups = filled.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.sum("_filled").alias("_f"))
    cleaned = profile_steps(groups)
    nulls_after = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return cleaned.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("rows_removed"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("cells_filled"),
        F.coalesce(F.sum(nulls_after), F.lit(0)).cast("long").alias("nulls_after"),
    )


def claims_quality_audit(
    claims: DataFrame, placeholder: str = "?", copy_key: Sequence[str] | None = None
) -> DataFrame:
    """Audit of raw claims as (check, column_name, value, n) rows.

    'null' per column; 'duplicate' rows minus distinct rows; 'reused_id' ClaimIDs that
    occur on two or more different rows; 'placeholder' Dosage rows holding ``?``;
    'value' per non-null Payer text.  ``copy_key`` (columns that identify copies, such
    as ClaimID and SubmittedAt) narrows the shuffles of the duplicate checks.
    """
    one = F.lit(1)
    payer = F.col("Payer")
    entries = [
        _entry("placeholder", "Dosage", F.lit(placeholder), F.when(F.col("Dosage") == F.lit(placeholder), one).otherwise(0)),
        _entry("value", "Payer", payer, F.when(payer.isNotNull(), one)),
    ]
    always = [_entry("placeholder", "Dosage", F.lit(placeholder), F.lit(0))]
    per_row = _count_entries(claims, entries, claims.columns, always)
    # Distinct rows per ClaimID: surplus copies are rows minus versions, summed over claims.
    per_claim = _row_groups(claims, copy_key).groupBy("ClaimID").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    summary = per_claim.agg(
        F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0)).alias("_d"),
        F.count_if(F.col("_versions") >= 2).alias("_r"),
    )
    both = summary.select(
        F.explode(
            F.array(_entry("duplicate", None, None, F.col("_d")), _entry("reused_id", "ClaimID", None, F.col("_r")))
        ).alias("e")
    ).select("e.*")
    return per_row.unionByName(both)


def lab_quality_audit(labs: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Audit of raw lab results as (check, column_name, value, n) rows.

    'null' per column; 'duplicate' rows minus distinct rows; 'value' per TestName and
    per non-null Units text; 'flag_mismatch' rows whose reported flag contradicts the
    value and range.  ``copy_key`` (such as LabTestID, which only exact resent copies
    repeat) narrows the shuffle of the duplicate check.
    """
    one = F.lit(1)
    units = F.col("Units")
    mismatch = (
        F.col("TestResultValue").isNotNull()
        & F.col("AbnormalFlag").isNotNull()
        & (F.col("AbnormalFlag") != expected_flag())
    )
    entries = [
        _entry("value", "TestName", F.col("TestName"), one),
        _entry("value", "Units", units, F.when(units.isNotNull(), one)),
        _entry("flag_mismatch", "AbnormalFlag", None, F.coalesce(mismatch, F.lit(False)).cast("long")),
    ]
    always = [_entry("flag_mismatch", "AbnormalFlag", None, F.lit(0))]
    return _count_entries(labs, entries, labs.columns, always).unionByName(_duplicate_check(labs, copy_key))
