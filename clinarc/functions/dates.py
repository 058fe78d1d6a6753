"""Column expressions for mixed-format date text.

Patient extracts write dates several ways: day-first ``dd-MM-yyyy`` (sometimes
unpadded), ISO ``yyyy-MM-dd``, spreadsheet serial day numbers such as ``45439`` or
``45439.00``, and free text.  These expressions classify the text by shape and repair
it into ISO dates without leaving the JVM: every step is a regex guard followed by a
``try_`` conversion, so malformed values give null instead of failing the task under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinarc.schemas import SERIAL_EPOCH, SERIAL_MAX_EXCLUSIVE, SERIAL_MIN_EXCLUSIVE

# Shapes of date text (ASCII digits only).
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# What the parser accepts: one or two digits for day and month, four for the year.
DAY_FIRST_LOOSE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
ISO_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Class labels of the date-shape profile.
CLASS_DAY_FIRST = "DD-MM-YYYY"
CLASS_ISO = "YYYY-MM-DD"
CLASS_SERIAL = "Excel serial"
CLASS_UNKNOWN = "Unknown"
CLASS_MISSING = "Missing"

ISO_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def date_class(c: Column | str) -> Column:
    """Class a date text by its shape, not its validity, after stripping white space."""
    v = _col(c)
    s = strip_ws(v)
    return (
        F.when(v.isNull(), F.lit(CLASS_MISSING))
        .when(s.rlike(DAY_FIRST_SHAPE), F.lit(CLASS_DAY_FIRST))
        .when(s.rlike(ISO_SHAPE), F.lit(CLASS_ISO))
        .when(s.rlike(NUMBER_SHAPE), F.lit(CLASS_SERIAL))
        .otherwise(F.lit(CLASS_UNKNOWN))
    )


def serial_to_date(stripped: Column) -> Column:
    """Spreadsheet day number -> date: the epoch plus the number truncated toward zero.

    Only plain decimal numbers strictly inside the range that maps to years 1-9999 are
    decoded; the regex guard keeps text such as ``12d`` or ``NaN`` (which a cast to
    double would accept) out.
    """
    n = F.when(stripped.rlike(NUMBER_SHAPE), stripped.try_cast("double"))
    in_range = (n > F.lit(SERIAL_MIN_EXCLUSIVE)) & (n < F.lit(SERIAL_MAX_EXCLUSIVE))
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int")))


def parse_mixed_date(c: Column | str) -> Column:
    """Parse day-first, then ISO, then serial text into a date; null when nothing fits."""
    s = strip_ws(_col(c))
    day_first = F.when(s.rlike(DAY_FIRST_LOOSE), F.try_to_date(s, "d-M-yyyy"))
    iso = F.when(s.rlike(ISO_LOOSE), F.try_to_date(s, "yyyy-M-d"))
    parsed = F.coalesce(day_first, iso, serial_to_date(s))
    return F.when(F.year(parsed) >= 1, parsed)


def standardize_date_text(c: Column | str) -> Column:
    """ISO text of a parsed date; unparseable text is kept (stripped); null stays null."""
    v = _col(c)
    return F.when(
        v.isNotNull(), F.coalesce(F.date_format(parse_mixed_date(v), ISO_FORMAT), strip_ws(v))
    )


def coerce_date_text(c: Column | str) -> Column:
    """ISO text of a parsed date, or null when no rule parses the value."""
    return F.date_format(parse_mixed_date(c), ISO_FORMAT)


def standardize_birth_date_text(c: Column | str, sentinel: str = "Unknown") -> Column:
    """Like :func:`standardize_date_text`, but the fill sentinel passes through untouched."""
    v = _col(c)
    return F.when(v == F.lit(sentinel), v).otherwise(standardize_date_text(v))


def decode_serial_date(c: Column | str) -> Column:
    """Date of a spreadsheet serial day number, or null for any other text."""
    return serial_to_date(strip_ws(_col(c)))


def monday_on_or_before(c: Column | str) -> Column:
    """The Monday that starts the ISO week holding a date."""
    return F.next_day(F.date_sub(_col(c), 7), "Mon")
