"""Column expressions for raw delimited text.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation and never leaves the JVM.
ANSI mode is assumed to be on: parsing goes through validating regular
expressions and ``try_`` casts, so bad input becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for "no value" in delimited extracts.
NULL_TOKEN = "\\N"

# An optional minus sign followed by ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A signed decimal number: digits with an optional fractional part.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Eight ASCII digits, the shape of a yyyyMMdd date.
DATE8_PATTERN = r"^[0-9]{8}\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove one final carriage return, the remnant of a CRLF line end."""
    return F.regexp_replace(col_(c), r"\r\z", "")


def literal_pattern(delimiter: str) -> str:
    """Java regex that matches ``delimiter`` literally."""
    if "\\E" not in delimiter:
        return "\\Q" + delimiter + "\\E"
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def literal_pattern_col(delimiter: Column | str) -> Column:
    """Per-row form of :func:`literal_pattern` for a delimiter held in a column."""
    return F.concat(F.lit("\\Q"), col_(delimiter), F.lit("\\E"))


def split_literal(c: Column | str, delimiter: Column | str) -> Column:
    """Split on a literal delimiter, keeping empty pieces (trailing ones too).

    ``delimiter`` is a Python string (a constant of the plan) or a column.
    An empty input gives one empty piece.
    """
    if isinstance(delimiter, str):
        pattern: Column | str = literal_pattern(delimiter)
    else:
        pattern = literal_pattern_col(delimiter)
    return F.split(col_(c), pattern, -1)


def field(fields: Column | str, n: int | Column) -> Column:
    """1-based field of a split line, NULL when the line is too short."""
    idx = F.lit(n) if isinstance(n, int) else n
    return F.try_element_at(col_(fields), idx)


def is_missing(value: Column | str) -> Column:
    """A field is missing if absent, blank after trimming spaces, or exactly ``\\N``."""
    v = col_(value)
    return v.isNull() | (F.trim(v) == "") | (v == NULL_TOKEN)


def present_or_null(value: Column | str) -> Column:
    """The value itself, or NULL when it is missing."""
    v = col_(value)
    return F.when(~is_missing(v), v)


def null_if_empty_or_token(value: Column | str) -> Column:
    """NULL for an absent, empty or ``\\N`` field; other text is kept as is."""
    v = col_(value)
    return F.when(v.isNotNull() & (v != "") & (v != NULL_TOKEN), v)


def parse_integer(value: Column | str, type_name: str = "int") -> Column:
    """Strict integer parse: an optional minus and ASCII digits within range."""
    v = col_(value)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(type_name))


def is_decimal_text(value: Column | str) -> Column:
    v = col_(value)
    return v.isNotNull() & v.rlike(DECIMAL_PATTERN)


def parse_decimal(value: Column | str, type_name: str = "decimal(38,6)") -> Column:
    """Exact decimal parse of a signed decimal number, NULL otherwise."""
    v = col_(value)
    return F.when(is_decimal_text(v), v.try_cast(type_name))


def parse_date8(value: Column | str) -> Column:
    """A ``yyyyMMdd`` date, NULL unless eight digits naming a real calendar day."""
    v = col_(value)
    return F.when(v.rlike(DATE8_PATTERN), F.try_to_date(v, "yyyyMMdd"))


def date_at(line: Column | str, offset: int | Column) -> Column:
    """The yyyyMMdd date written at a 0-based character offset of ``line``."""
    start = (F.lit(offset) if isinstance(offset, int) else offset) + 1
    text = F.substring(col_(line), start, F.lit(8))
    return F.when(F.length(text) == 8, parse_date8(text))


def version_number(version: Column | str) -> Column:
    """Numeric order of a version string (digits of any length)."""
    return col_(version).try_cast("decimal(38,0)")


def parent_dir_name(path: Column | str) -> Column:
    """Name of the directory holding a file: ``/a/b/c.txt`` gives ``b``."""
    return F.regexp_extract(col_(path), r"([^/]+)/[^/]*$", 1)


def base_name(path: Column | str) -> Column:
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)
