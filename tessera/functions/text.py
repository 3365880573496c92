"""Splitting tab-separated lines and parsing their fields.

Lines are split the way a Java ``String.split("\\t")`` call splits them:
empty fields in the middle are kept and trailing empty fields are dropped, so
a blank line has no fields at all. Numbers are checked against an explicit
grammar before they are cast, because Spark's own string-to-double cast
accepts forms such as ``1d``, ``inf`` or hexadecimal that the text formats do
not allow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal with optional fraction and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The special values a Java double parser prints and reads back.
SPECIAL_PATTERN = r"NaN|-?Infinity"
# A row index: a non-negative integer written with digits only.
INDEX_PATTERN = r"[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Split a line on tabs and drop trailing empty fields.

    ``"1\\t2\\t\\t"`` gives ``["1", "2"]``, ``"1\\t\\t2"`` gives
    ``["1", "", "2"]`` and an empty line gives an empty array.
    """
    stripped = F.regexp_replace(_col(line), r"\t+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, "\t", -1)
    )


def strip_space(field) -> Column:
    """Remove surrounding ASCII white space (spaces, CR, LF, tabs, FF, VT)."""
    return F.btrim(_col(field), F.lit(" \t\n\r\f\v"))


def _full_match(field: Column, pattern: str) -> Column:
    return F.coalesce(strip_space(field).rlike(rf"^(?:{pattern})\z"), F.lit(False))


def matches_number(stripped, special: bool = True) -> Column:
    """Like :func:`is_number` for a field whose white space is already stripped."""
    pattern = f"{DECIMAL_PATTERN}|{SPECIAL_PATTERN}" if special else DECIMAL_PATTERN
    return F.coalesce(_col(stripped).rlike(rf"^(?:{pattern})\z"), F.lit(False))


def is_decimal(field) -> Column:
    """True when the field is a plain signed decimal number."""
    return _full_match(_col(field), DECIMAL_PATTERN)


def is_number(field, special: bool = True) -> Column:
    """True when the field is a decimal, or NaN / Infinity if ``special``."""
    pattern = f"{DECIMAL_PATTERN}|{SPECIAL_PATTERN}" if special else DECIMAL_PATTERN
    return _full_match(_col(field), pattern)


def is_index(field) -> Column:
    """True when the field is a non-negative integer that fits a BIGINT."""
    f = _col(field)
    return _full_match(f, INDEX_PATTERN) & strip_space(f).try_cast("bigint").isNotNull()


def to_double(field) -> Column:
    """Parse a checked number field to the nearest double (NULL if it fails)."""
    return strip_space(_col(field)).try_cast("double")


def to_index(field) -> Column:
    """Parse a checked index field to BIGINT (NULL if it fails)."""
    return strip_space(_col(field)).try_cast("bigint")
