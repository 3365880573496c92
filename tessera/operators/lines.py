"""Parsing raw text lines into vectors, packed operands and matrix rows.

Every parser takes a line table ``dataset, file, line_no, line`` (the Parquet
line tables, or text read with :func:`tessera.sources.text.lines_table`).
A line is identified by ``(file, line_no)``; exact copies count once.

* pair lines hold ``x<TAB>y`` (further fields ignored);
* packed lines hold row ``i`` of A followed by column ``j`` of B;
* matrix lines hold one dense row, optionally led by its row index.

Parsers never fail on bad input: they mark each line ``valid`` and leave the
decision (drop, fail the dataset, quarantine) to the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_index, matches_number, split_fields, strip_space, to_index
from tessera.operators.ordinal import rank_within

# Lines per bucket when line positions are ranked (see rank_within).
LINE_BLOCK = 1 << 20


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; copies of a line are equal rows."""
    return lines.repartition("file", "line_no").distinct()


def parse_pair_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """``dataset, file, line_no, x, y, valid`` for vector-pair lines.

    A line is valid when it has at least two fields and both of the first two
    are numbers (decimal, ``NaN`` or ``[+-]Infinity``, white space ignored).
    The line is split once and each used field stripped once; the staged
    projections keep Catalyst from repeating that work in every branch.
    """
    src = distinct_lines(lines) if distinct else lines
    split = src.select("dataset", "file", "line_no", split_fields("line").alias("_f"))
    fields = split.select(
        "dataset",
        "file",
        "line_no",
        F.size("_f").alias("_n"),
        strip_space(F.try_element_at("_f", F.lit(1))).alias("_x"),
        strip_space(F.try_element_at("_f", F.lit(2))).alias("_y"),
    )
    checked = fields.withColumn("valid", (F.col("_n") >= 2) & matches_number("_x") & matches_number("_y"))
    return checked.select(
        "dataset",
        "file",
        "line_no",
        F.when(F.col("valid"), F.col("_x").try_cast("double")).alias("x"),
        F.when(F.col("valid"), F.col("_y").try_cast("double")).alias("y"),
        "valid",
    )


def packed_fields(fields: Column) -> tuple[Column, Column]:
    """Halve the fields of a packed line into those of ``a`` and of ``b`` (as text)."""
    half = F.floor(F.size(fields) / 2).cast("int")
    a_text = F.slice(fields, F.lit(1), half)
    b_text = F.slice(fields, half + 1, half)
    return a_text, b_text


def _as_doubles(arr):
    return F.transform(arr, lambda f: f.try_cast("double"))


def parse_packed_lines(lines: DataFrame) -> DataFrame:
    """``dataset, file, line_no, pos, a, b, valid`` for packed lines.

    ``pos`` is the 0-based rank of the line in its dataset, by file path and
    then line number; it is computed in parallel (see :mod:`ordinal`) and the
    de-duplication of copies happens in the same shuffle.
    """
    ranked = rank_within(
        lines.select("dataset", "file", "line_no", "line"),
        group_cols=["dataset"],
        order_cols=["file", "line_no"],
        buckets={"_file": F.col("file"), "_block": F.floor(F.col("line_no") / F.lit(LINE_BLOCK))},
        name="pos",
        distinct_on=["line_no"],
    )
    # A projection of its own, or every use of the fields would split the line again.
    split = ranked.select("dataset", "file", "line_no", "pos", split_fields("line").alias("_f"))
    a_text, b_text = packed_fields(F.col("_f"))
    used = split.select(
        "dataset", "file", "line_no", "pos",
        F.transform(a_text, lambda f: strip_space(f)).alias("_a"),
        F.transform(b_text, lambda f: strip_space(f)).alias("_b"),
    )
    checked = used.withColumn("valid", F.forall(F.concat("_a", "_b"), lambda f: matches_number(f)))
    return checked.select(
        "dataset",
        "file",
        "line_no",
        "pos",
        F.when(F.col("valid"), _as_doubles(F.col("_a"))).alias("a"),
        F.when(F.col("valid"), _as_doubles(F.col("_b"))).alias("b"),
        "valid",
    )


def parse_matrix_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """``dataset, file, line_no, i, row_values, valid`` for dense matrix lines.

    With ``indexed`` false the row index is the line number; with ``indexed``
    true it is the first field, a non-negative integer. Values must be plain
    decimals (no NaN or Infinity).
    """
    src = distinct_lines(lines) if distinct else lines
    split = src.select("dataset", "file", "line_no", "indexed", split_fields("line").alias("_f"))
    parts = split.select(
        "dataset",
        "file",
        "line_no",
        "indexed",
        F.try_element_at("_f", F.lit(1)).alias("_first"),
        F.transform(
            F.when(F.col("indexed"), F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0)))).otherwise(F.col("_f")),
            lambda f: strip_space(f),
        ).alias("_vals"),
    )
    index_ok = F.when(F.col("indexed"), F.coalesce(is_index("_first"), F.lit(False))).otherwise(F.lit(True))
    checked = parts.withColumn("_index_ok", index_ok).withColumn(
        "valid", F.col("_index_ok") & F.forall("_vals", lambda f: matches_number(f, special=False))
    )
    i = F.when(F.col("indexed"), F.when(F.col("_index_ok"), to_index("_first"))).otherwise(F.col("line_no"))
    return checked.select(
        "dataset",
        "file",
        "line_no",
        i.alias("i"),
        F.when(F.col("valid"), _as_doubles(F.col("_vals"))).alias("row_values"),
        "valid",
    )
