"""Properties of the patient operators on generated tables with nulls, padding and copies."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from clinarc.operators import audit, clean
from clinarc.plans.profiles import clean_patients_export, clean_patients_warehouse
from clinarc.schemas import PATIENT_SCHEMA

# Generated values mix real-looking shapes with whitespace, nulls and junk.
DATE_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["07-06-2024", "7-6-2024", "2024-06-07", "45439.00", "45439", " 01-02-2020\t", "pending", "", "31-02-2024", "1e3"]),
    st.from_regex(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", fullmatch=True),
)
GENDER = st.one_of(st.none(), st.sampled_from(["Male", "Female", "M", "m", "male", "F", "f", "female", " Male", "U"]))
ZIP = st.one_of(st.none(), st.sampled_from(["01234", "99999", "12345-6789", ""]))
ROW = st.tuples(st.sampled_from(["PT1", "PT2", "PT3"]), DATE_TEXT, GENDER, ZIP, st.sampled_from(["Asthma", None]), DATE_TEXT)
TABLE = st.lists(ROW, min_size=0, max_size=12).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=6).map(lambda copies: rows + copies) if rows else st.just(rows)
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=TABLE)
def test_duplicate_count_is_what_deduplication_removes(spark, rows):
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    removed = len(rows) - clean.drop_duplicate_rows(df).count()
    assert audit.duplicate_count(df).collect()[0][0] == removed
    members = audit.duplicate_rows(df).count()
    assert members == sum(c for c in Counter(rows).values() if c > 1)


@SETTINGS
@given(rows=TABLE)
def test_cleaning_steps_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    for step in (clean.fill_constant, clean.drop_duplicate_rows, clean.recode_values, clean.standardize_dates, clean.coerce_dates):
        once = step(df)
        assert _rows(step(once)) == _rows(once)


@SETTINGS
@given(rows=TABLE)
def test_null_total_matches_profile_and_audit(spark, rows):
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    profile = {r["column_name"]: r["null_count"] for r in audit.null_profile(df).collect()}
    assert audit.null_total(df).collect()[0][0] == sum(profile.values())
    report = audit.audit_report(df).collect()
    assert {r["column_name"]: r["n"] for r in report if r["check"] == "null"} == profile
    assert sum(r["n"] for r in report if r["check"] == "value") == sum(1 for r in rows if r[2] is not None)
    assert sum(r["n"] for r in report if r["check"] == "date_format") == len(rows)


@SETTINGS
@given(rows=TABLE)
def test_profiles_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    for profile in (clean_patients_export, clean_patients_warehouse):
        assert _rows(profile(df.repartition(1))) == _rows(profile(df.repartition(5)))
    # Deduplication runs before repair, so the warehouse profile keeps as many rows as
    # deduplication alone.
    assert clean_patients_warehouse(df).count() == clean.drop_duplicate_rows(clean.fill_constant(df)).count()


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t;x1')), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=25))
@example(records=[["", ",,"], ["", ","], ['"', ""], ["a", "", '""x']])
def test_field_splitting_round_trips_csv_writer_output(spark, records):
    import csv
    import io

    from pyspark.sql import functions as F

    from clinarc.functions import text

    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    raw = df.select("i", text.split_fields("line").alias("f"))
    width = max(len(r) for r in records)
    values = raw.select("i", F.size("f").alias("n"), *[text.field_value(F.col("f"), p, ()).alias(f"v{p}") for p in range(1, width + 1)])
    got = {r["i"]: [r[f"v{p}"] for p in range(1, r["n"] + 1)] for r in values.collect()}
    for i, fields in enumerate(records):
        assert got[i] == fields


def _python_date_rules(text):
    """Brute-force statement of the date repair rules with Python's calendar and float parsing."""
    import datetime as dt
    import re

    if text is None:
        return None
    s = text.strip(" \t\r\n")
    for pattern, order in ((r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "dmy"), (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd")):
        m = re.fullmatch(pattern, s)
        if m:
            a, b, c = (int(x) for x in m.groups())
            day, month, year = (a, b, c) if order == "dmy" else (c, b, a)
            try:
                return dt.date(year, month, day)
            except ValueError:
                pass
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", s):
        n = float(s)
        if -693594 < n < 2958466:
            return dt.date(1899, 12, 30) + dt.timedelta(days=int(n))
    return None


DATEISH = st.one_of(
    st.from_regex(r"[ \t]{0,2}[0-9]{1,4}[-./][0-9]{1,3}[-./][0-9]{1,5}[ \t]{0,2}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{1,8}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("0123456789-.eE+ x")), max_size=12),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(DATEISH, min_size=1, max_size=60))
def test_date_repair_matches_python_rules(spark, values):
    from clinarc.functions import dates

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", dates.parse_mixed_date("v").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == _python_date_rules(v), v


AMOUNT = st.one_of(
    st.none(),
    st.decimals(min_value=-99999, max_value=99999, places=2, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(st.lists(AMOUNT, min_size=1, max_size=7), min_size=1, max_size=12))
def test_half_even_mean_matches_decimal_arithmetic(spark, groups):
    import decimal

    from pyspark.sql import functions as F

    from clinarc.functions.numeric import mean_half_even

    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v decimal(12,2)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_even(F.col("v")).alias("m")).collect()}
    for g, values in enumerate(groups):
        present = [v for v in values if v is not None]
        if not present:
            assert got[g] is None
            continue
        with decimal.localcontext() as ctx:
            ctx.prec = 50
            exact = sum(present, decimal.Decimal(0)) / decimal.Decimal(len(present))
            want = float(exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN))
        assert got[g] == want, (values, got[g], want)
