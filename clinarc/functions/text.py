"""Column expressions for delimited text: field splitting, unquoting and null tokens.

A line is split on commas except inside double quotes; a doubled quote inside a quoted
field stands for one quote, and the enclosing quotes are removed.  A quoted field that
never closes runs to the end of the line, so a record truncated inside a quoted field
loses its remaining fields instead of gaining spurious ones.  Everything is a regex or
higher-order array function evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinarc.schemas import NULL_TOKENS

# One field per match, applied to the line with a comma put in front of it: the comma
# that introduces the field, then a quoted field (possibly unterminated) or a run of
# non-commas.  Every field consumes exactly one separator, so an empty first field
# cannot swallow the comma before a quoted second one.  The quoted part is written as
# runs of non-quotes separated by doubled quotes, so long fields match without
# backtracking.  Text between the closing quote and the next comma belongs to the field.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*(?:"[^,]*|\z)|[^,]*)'

# The quoted part of a field and the text after its closing quote.
QUOTED_PATTERN = r'(?s)^"([^"]*(?:""[^"]*)*)(?:"|\z)(.*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (lines of CRLF files)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def drop_bom(c: Column | str) -> Column:
    """Remove a UTF-8 byte-order mark at the start of the text."""
    return F.regexp_replace(_col(c), "^\ufeff", "")


def split_fields(c: Column | str) -> Column:
    """Raw (still quoted) fields of a comma-separated line, as an array of strings.

    Lines without a double quote are split with a plain ``split``; only lines that
    contain quotes go through the quote-aware regex.
    """
    line = _col(c)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes, turn doubled quotes back into single ones, keep text after the quotes."""
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))).otherwise(field)


def null_if_token(field: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for empty fields and the missing-value tokens; other text unchanged."""
    return F.when(~field.isin(*tokens), field)


def field_value(fields: Column, position: int, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The unquoted, null-normalised value of field ``position`` (1-based) of split fields.

    Null when the line has fewer fields.  Plain column expressions, so the work is
    code-generated (a ``transform`` lambda over the array would be interpreted).
    """
    return null_if_token(unquote(F.try_element_at(fields, F.lit(position))), tokens)
