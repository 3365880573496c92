"""Readers and writers for the tab-separated text formats, by position.

No header is read and nothing is inferred: each format has a fixed layout.
Readers parse with the strict grammar of :mod:`tessera.functions.text` and
fail the job on a line that does not fit (``raise_error``), since a silently
skipped line would change a dot product or a matrix.

* vector pairs: ``x<TAB>y`` per line (further fields ignored);
* packed pairs: ``a_1 .. a_k<TAB>b_1 .. b_k``, the line position is kept;
* dense matrix: one row per line, the line number is the row index;
* indexed matrix: one row per line led by its row index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lines import parse_matrix_lines, parse_packed_lines, parse_pair_lines
from tessera.sources.text import lines_table
from tessera.sources.writers import write_text_lines


def _fail_on_invalid(df: DataFrame, what: str) -> DataFrame:
    message = F.concat(F.lit(f"not a valid {what} line: "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
    return df.withColumn("_checked", F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def read_vector_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``x, y`` from ``x<TAB>y`` lines; a blank, short or non-numeric line fails the job."""
    parsed = parse_pair_lines(lines_table(spark, path, path), distinct=False)
    return _fail_on_invalid(parsed, "vector-pair").where("_checked").select("x", "y")


def read_packed_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``pos, a, b``: the first half of each line's numbers and the second half.

    ``pos`` is the line's position over all files in path order; an odd last
    field is ignored and a blank or one-field line gives two empty arrays.
    """
    parsed = parse_packed_lines(lines_table(spark, path, path))
    return _fail_on_invalid(parsed, "packed").where("_checked").select("pos", "a", "b")


def _read_rows(spark: SparkSession, path: str, indexed: bool) -> DataFrame:
    lines = lines_table(spark, path, path).withColumn("indexed", F.lit(indexed))
    parsed = parse_matrix_lines(lines, distinct=False)
    return _fail_on_invalid(parsed, "matrix").where("_checked").select("i", "row_values")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``i, row_values``: one row per line, ``i`` being the line number."""
    return _read_rows(spark, path, indexed=False)


def read_indexed_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``i, row_values``: one row per line, ``i`` being the line's first field."""
    return _read_rows(spark, path, indexed=True)


def read_operands(spark: SparkSession, a_path: str, b_path: str, indexed: bool = False) -> DataFrame:
    """Both operands of a product in one table, rows tagged ``a`` or ``b`` by argument."""
    a = _read_rows(spark, a_path, indexed).withColumn("operand", F.lit("a"))
    b = _read_rows(spark, b_path, indexed).withColumn("operand", F.lit("b"))
    return a.unionByName(b).select("operand", "i", "row_values")


def write_matrix(rows: DataFrame, path: str, with_index: bool = False, values: str = "row_values") -> None:
    """Dense rows as tab-separated text in row order, numbers in ``%.18e`` form.

    Also writes vector pairs (two values per row) and packed lines. An
    existing folder is refused.
    """
    text = F.array_join(F.transform(values, lambda v: F.format_string("%.18e", v)), "\t")
    if with_index:
        text = F.concat_ws("\t", F.col("i").cast("string"), text)
    write_text_lines(rows.withColumn("line", text), path, "line", order_by=["i"])
