"""Normalising referrer strings to a host name.

Referrers arrive as bare host names, in mixed case, padded with white space,
or as full URLs. :func:`referrer_host` maps all of these to one key:

1. strip surrounding Unicode white space (tabs and newlines included);
2. lower-case it, each character on its own;
3. drop a leading ``http://`` or ``https://``;
4. cut everything from the first ``/``, ``?`` or ``#``;
5. drop a leading ``www.``.

An empty result, or a NULL referrer, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE = r"\p{IsWhite_Space}"


def referrer_host(referrer) -> Column:
    r = F.col(referrer) if isinstance(referrer, str) else referrer
    trimmed = F.regexp_replace(r, rf"^{_WHITE}+|{_WHITE}+\z", "")
    # Only the capital sigma has a lower case that depends on its place in a word.
    lowered = F.lower(F.translate(trimmed, "\u03a3", "\u03c3"))
    no_scheme = F.regexp_replace(lowered, r"^https?://", "")
    no_path = F.regexp_replace(no_scheme, r"[/?#][\s\S]*\z", "")
    host = F.regexp_replace(no_path, r"^www\.", "")
    return F.when(host == F.lit(""), F.lit(None).cast("string")).otherwise(host)
