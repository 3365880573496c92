"""Words as column expressions: runs of characters other than the space and controls 9 to 13."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; empty for a null text or one without words."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """The number of words of a text as a long; 0 for a null text."""
    return F.size(words(text)).cast("long")
