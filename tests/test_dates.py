"""Date shape classes and repair rules on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinarc.functions import dates

# (input, parsed date or None)
CASES = [
    ("07-06-2024", dt.date(2024, 6, 7)),
    ("7-6-2024", dt.date(2024, 6, 7)),
    ("2024-06-07", dt.date(2024, 6, 7)),
    ("2024-6-7", dt.date(2024, 6, 7)),
    (" 07-06-2024\t", dt.date(2024, 6, 7)),
    ("45258", dt.date(2023, 11, 28)),
    ("45258.9", dt.date(2023, 11, 28)),
    ("45439.00", dt.date(2024, 5, 27)),
    ("-1.5", dt.date(1899, 12, 29)),
    ("0", dt.date(1899, 12, 30)),
    ("60", dt.date(1900, 2, 28)),
    ("1e3", dt.date(1902, 9, 26)),
    ("2024", dt.date(1905, 7, 16)),
    ("2958465", dt.date(9999, 12, 31)),
    ("2958466", None),
    ("20240607", None),
    ("1e30", None),
    ("nan", None),
    ("inf", None),
    ("12d", None),
    ("1_000", None),
    ("31-02-2024", None),
    ("06-25-2024", None),
    ("07-06-24", None),
    ("2024/06/07", None),
    ("2024-06-07 10:00:00", None),
    ("Unknown", None),
    ("", None),
    ("0007-06-2024", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES] + [(None,)], "v string")
    rows = df.select(
        "v",
        dates.parse_mixed_date("v").alias("d"),
        dates.standardize_date_text("v").alias("std"),
        dates.coerce_date_text("v").alias("strict"),
        dates.date_class("v").alias("cls"),
    ).collect()
    return {r["v"]: r for r in rows}


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_rules(parsed, text, expected):
    row = parsed[text]
    assert row["d"] == expected
    if expected is None:
        assert row["strict"] is None
        assert row["std"] == text.strip(" \t\r\n")
    else:
        assert row["strict"] == expected.isoformat()
        assert row["std"] == expected.isoformat()


def test_null_stays_null(parsed):
    row = parsed[None]
    assert row["d"] is None and row["std"] is None and row["strict"] is None
    assert row["cls"] == "Missing"


@pytest.mark.parametrize(
    "text,cls",
    [
        ("07-06-2024", "DD-MM-YYYY"),
        ("31-02-2024", "DD-MM-YYYY"),
        ("7-6-2024", "Unknown"),
        ("2024-06-07", "YYYY-MM-DD"),
        ("45439.00", "Excel serial"),
        ("1e30", "Excel serial"),
        ("-1.5", "Excel serial"),
        ("", "Unknown"),
        ("2024/06/07", "Unknown"),
        (" 07-06-2024\t", "DD-MM-YYYY"),
    ],
)
def test_shape_classes(parsed, text, cls):
    assert parsed[text]["cls"] == cls


def test_standardize_is_idempotent(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES] + [(None,)], "v string")
    once = df.select(dates.standardize_date_text("v").alias("v"))
    twice = once.select(dates.standardize_date_text("v").alias("v"))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_birth_date_sentinel_passes_through(spark):
    df = spark.createDataFrame([("Unknown",), ("18-05-1978",), (None,), (" x ",)], "v string")
    got = [r[0] for r in df.select(dates.standardize_birth_date_text("v")).collect()]
    assert got == ["Unknown", "1978-05-18", None, "x"]


def test_monday_on_or_before(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 6, 3),), (dt.date(2024, 6, 9),), (dt.date(2024, 6, 10),)], "d date"
    )
    got = [r[0] for r in df.select(dates.monday_on_or_before(F.col("d"))).collect()]
    assert got == [dt.date(2024, 6, 3), dt.date(2024, 6, 3), dt.date(2024, 6, 10)]
