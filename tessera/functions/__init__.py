"""Column expressions shared by the readers, operators and jobs.

All of them build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from tessera.functions.text import (
    split_fields,
    strip_space,
    is_decimal,
    is_number,
    is_index,
    to_double,
    to_index,
)
from tessera.functions.time import utc_date, utc_hour
from tessera.functions.referrer import referrer_host

__all__ = [
    "split_fields",
    "strip_space",
    "is_decimal",
    "is_number",
    "is_index",
    "to_double",
    "to_index",
    "utc_date",
    "utc_hour",
    "referrer_host",
]
