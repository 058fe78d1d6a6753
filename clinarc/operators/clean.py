"""Cleaning operators for the patient extract.

Each operator keeps every row it is not explicitly meant to remove, changes only the
columns it names, and keeps the column order, so they compose with
``DataFrame.transform`` into the cleaning profiles in :mod:`clinarc.plans.profiles`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions import dates
from clinarc.schemas import GENDER_RECODE, UNKNOWN

# ZIP codes that take part in a median: exactly five ASCII digits.
FIVE_DIGIT_ZIP = r"^[0-9]{5}\z"


def fill_constant(
    df: DataFrame, columns: Iterable[str] = ("DateOfBirth", "ZipCode"), value: str = UNKNOWN
) -> DataFrame:
    """Replace nulls in ``columns`` by the text ``value``; columns become (or stay) strings.

    Casting first keeps ZIP codes as text, so leading zeros survive and the fill is not
    silently skipped on a numeric column.
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in columns})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each group of rows equal in all columns (null equals null).

    Planned as a hash aggregate with a partial, map-side step, so copies of a hot row
    collapse before the shuffle.
    """
    return df.dropDuplicates()


def recode_values(
    df: DataFrame, column: str = "Gender", mapping: Mapping[str, str] = GENDER_RECODE
) -> DataFrame:
    """Whole-value, case-sensitive replacement in one column; other values pass through."""
    return df.replace(dict(mapping), subset=[column])


def standardize_dates(df: DataFrame, column: str = "AdmissionDate") -> DataFrame:
    """Rewrite mixed-format dates as ISO text, keeping (stripped) text that does not parse."""
    return df.withColumn(column, dates.standardize_date_text(column))


def coerce_dates(df: DataFrame, column: str = "AdmissionDate") -> DataFrame:
    """Rewrite mixed-format dates as ISO text and null anything that does not parse."""
    return df.withColumn(column, dates.coerce_date_text(column))


def standardize_birth_dates(
    df: DataFrame, column: str = "DateOfBirth", sentinel: str = UNKNOWN
) -> DataFrame:
    """Standardize birth dates, leaving the fill sentinel alone."""
    return df.withColumn(column, dates.standardize_birth_date_text(column, sentinel))


def decode_serial_dates(
    df: DataFrame, column: str = "AdmissionDate", output: str = "admission_serial_date"
) -> DataFrame:
    """Add the calendar date of spreadsheet serial day numbers (null for other text)."""
    return df.withColumn(output, dates.decode_serial_date(column))


def _numeric_zip(column: str):
    c = F.col(column)
    return F.when(c.rlike(FIVE_DIGIT_ZIP), c.cast("int"))


def _one_decimal(column: str):
    """A number written with one decimal place; null stays null (``format_string`` would write 'n')."""
    c = F.col(column)
    return F.when(c.isNotNull(), F.format_string("%.1f", c.cast("double"))).alias(column)


def _fill_with_value(df: DataFrame, column: str, fill_value: DataFrame) -> DataFrame:
    """Fill nulls in ``column`` from a one-row, one-column DataFrame (a scalar subquery)."""
    value = fill_value.scalar()
    return df.withColumn(column, F.coalesce(F.col(column), value))


def fill_median(df: DataFrame, column: str = "ZipCode") -> DataFrame:
    """Fill nulls with the exact interpolated median of the five-digit numeric values.

    The exact median keeps a value -> count map in its aggregation buffer; five-digit
    codes have at most 100,000 distinct values, so that buffer has a fixed bound however
    large the table grows.  The median is written with one decimal place.  Without any
    numeric value the nulls stay null.
    """
    median = df.agg(F.percentile(_numeric_zip(column), F.lit(0.5)).alias("m"))
    return _fill_with_value(df, column, median.select(_one_decimal("m")))


def approx_median_fill(df: DataFrame, column: str = "ZipCode", accuracy: int = 10000) -> DataFrame:
    """Fill nulls with an approximate median of the five-digit numeric values.

    ``percentile_approx`` returns one of the input values with a rank error of at most
    ``n / accuracy``; its sketch has a fixed size, so it suits tables of any size and
    any number of distinct values.
    """
    median = df.agg(F.percentile_approx(_numeric_zip(column), 0.5, accuracy).alias("m"))
    return _fill_with_value(df, column, median.select(_one_decimal("m")))
