"""Matrices held as cells: one ``(matrix, i, j, v)`` row per stored entry.

Cells are checked against the declared shapes in ``matrix_info``; repeated
cells add up. Products are formed tile by tile, where every entry is finished
inside one task; only very sparse ones, with hardly more pairs of cells than
cells, are joined on the inner index and then summed per output cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import balanced_join, heavy_keys
from tessera.operators.sparse_products import plan_tiles, tiled_product

# Reasons a stored cell is kept or rejected, tested in this order.
UNKNOWN_MATRIX = "unknown_matrix"
NULL_VALUE = "null_value"
OUT_OF_SHAPE = "out_of_shape"
OK = "ok"


def classify_cells(cells: DataFrame, info: DataFrame) -> DataFrame:
    """Every stored cell with its declared shape and a ``reason``.

    ``unknown_matrix`` when the name matches no declared matrix exactly,
    ``null_value`` when ``v`` is NULL, ``out_of_shape`` when an index lies
    outside the declared shape, otherwise ``ok``. Copies are kept.
    """
    shapes = info.select(
        F.col("matrix").alias("_declared"), F.col("n_rows"), F.col("n_cols")
    )
    joined = cells.join(shapes, cells["matrix"] == shapes["_declared"], "left")
    reason = (
        F.when(F.col("_declared").isNull(), F.lit(UNKNOWN_MATRIX))
        .when(F.col("v").isNull(), F.lit(NULL_VALUE))
        .when(
            (F.col("i") < 0) | (F.col("i") >= F.col("n_rows")) | (F.col("j") < 0) | (F.col("j") >= F.col("n_cols")),
            F.lit(OUT_OF_SHAPE),
        )
        .otherwise(F.lit(OK))
    )
    return joined.select("matrix", "i", "j", "v", "n_rows", "n_cols", reason.alias("reason"))


def valid_cells(cells: DataFrame, info: DataFrame) -> DataFrame:
    """Only the stored cells with reason ``ok`` (copies kept)."""
    return classify_cells(cells, info).where(F.col("reason") == OK).select("matrix", "i", "j", "v")


def compact_cells(valid: DataFrame, keys: Sequence[str] = ("matrix",)) -> DataFrame:
    """One row per ``(keys, i, j)``: ``v`` the sum of its values, ``entries`` the count."""
    return valid.groupBy(*keys, "i", "j").agg(
        F.sum("v").alias("v"), F.count(F.lit(1)).alias("entries")
    )


def compacted(cells: DataFrame, info: DataFrame) -> DataFrame:
    """Valid cells with repeats added: ``matrix, i, j, v, entries``."""
    return compact_cells(valid_cells(cells, info))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column indices."""
    swapped = {"i": F.col("j").alias("i"), "j": F.col("i").alias("j")}
    return cells.select(*[swapped.get(c, F.col(c)) for c in cells.columns])


def matmul_cells(a: DataFrame, b: DataFrame, keys: Sequence[str] = (), counted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Sparse product ``C = A * B`` of cell tables, matched on ``keys``.

    Both inputs have ``keys..., i, j, v``. One output row per ``(keys, i, j)``
    reached by some inner index ``t`` with ``A[i,t]`` and ``B[t,j]`` stored;
    rows whose sum is 0 are kept. Every group is cut into tiles by the number
    of pairs it joins (:mod:`tessera.operators.sparse_products`). These are
    counted on ``counted``, the same operands in a form that is cheaper to
    read, if given.
    """
    # A product without keys is one group.
    one = [] if keys else [F.lit(0).alias("_group")]
    by = list(keys) or ["_group"]
    raw_a, raw_b = counted or (a, b)
    tiles = plan_tiles(raw_a.select("*", *one).select(*by, F.col("j").alias("t")), raw_b.select("*", *one).select(*by, F.col("i").alias("t")), by)
    left = a.select("*", *one).select(*by, "i", F.col("j").alias("t"), "v")
    right = b.select("*", *one).select(*by, F.col("i").alias("t"), "j", "v")
    product = tiled_product(left, right, tiles.where("tiled"), by)
    sparse = tiles.where("not tiled").select(*by)
    if not sparse.isEmpty():
        product = product.unionByName(_joined_product(left.join(sparse, by, "left_semi"), right.join(sparse, by, "left_semi"), by))
    return product.select(*keys, "i", "j", "v")


def _joined_product(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The product of cells ``keys, i, t, v`` and ``keys, t, j, v`` by a join, for very sparse ones."""
    heavy = heavy_keys(left.select(*keys, "t"), right.select(*keys, "t"), [*keys, "t"])
    left, right = left.withColumnRenamed("v", "_av"), right.withColumnRenamed("v", "_bv")
    joined = balanced_join(left, right, [*keys, "t"], "i", "j", heavy)
    return joined.groupBy(*keys, "i", "j").agg(F.sum(F.col("_av") * F.col("_bv")).cast("double").alias("v"))


def matvec_cells(a: DataFrame, x: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, i, v``: ``A x`` for cells of A and a vector ``keys, i, v``.

    Every inner index has one entry in the vector, so a join never multiplies
    rows, and the products are added up partially in each task.
    """
    keys = list(keys)
    entries = x.select(*keys, F.col("i").alias("j"), F.col("v").alias("_x"))
    return a.join(entries, keys + ["j"]).groupBy(*keys, "i").agg(F.sum(F.col("v") * F.col("_x")).alias("v"))


def gram_cells(a: DataFrame, keys: Sequence[str] = (), counted: DataFrame | None = None) -> DataFrame:
    """``A^T A`` as cells ``keys, p, q, v`` over pairs of columns sharing a row.

    ``counted`` is as for :func:`matmul_cells`.
    """
    cells = a.select(*keys, "i", "j", "v")
    raw = cells if counted is None else counted
    product = matmul_cells(transpose(cells), cells, keys, counted=(transpose(raw), raw))
    return product.select(*keys, F.col("i").alias("p"), F.col("j").alias("q"), "v")


def marginals(cells: DataFrame, keys: Sequence[str] = ("matrix",)) -> DataFrame:
    """Row and column counts and sums: ``keys, axis, idx, cells, total``.

    Each cell is emitted once per axis and both axes are aggregated in one
    shuffle.
    """
    sides = F.explode(
        F.array(
            F.struct(F.lit("row").alias("axis"), F.col("i").alias("idx")),
            F.struct(F.lit("col").alias("axis"), F.col("j").alias("idx")),
        )
    )
    return (
        cells.select(*keys, "v", sides.alias("_side"))
        .select(*keys, "v", "_side.axis", "_side.idx")
        .groupBy(*keys, "axis", "idx")
        .agg(F.count(F.lit(1)).alias("cells"), F.sum("v").alias("total"))
    )


def to_cells(rows: DataFrame, keys: Sequence[str] = (), values: str = "row_values") -> DataFrame:
    """Dense rows ``keys, i, values[]`` to cells ``keys, i, j, v`` (zeros kept)."""
    return rows.select(*keys, "i", F.posexplode(values).alias("j", "v")).withColumn("j", F.col("j").cast("bigint"))


def dense_array(entries: Column, length: Column) -> Column:
    """An array of ``length`` doubles from a sorted array of ``(position, value)`` structs, zeros elsewhere.

    Every entry is preceded by the zeros since the one before it, so the work
    is proportional to the length.
    """

    def filled(sorted_entries: Column) -> Column:
        first, second = "_1", "_2"

        def part(entry: Column, k: Column) -> Column:
            before = F.when(k == 0, F.lit(-1)).otherwise(F.get(sorted_entries, k - 1)[first])
            return F.concat(F.array_repeat(F.lit(0.0), (entry[first] - before - 1).cast("int")), F.array(entry[second]))

        last = F.coalesce(F.get(sorted_entries, F.size(sorted_entries) - 1)[first], F.lit(-1))
        rest = F.array_repeat(F.lit(0.0), F.greatest(length - last - 1, F.lit(0)).cast("int"))
        return F.concat(F.flatten(F.transform(sorted_entries, part)), rest)

    named = F.coalesce(entries, F.array()).cast("array<struct<_1:bigint,_2:double>>")
    # Binding the array to a lambda variable keeps it from being built anew for every element.
    return F.get(F.transform(F.array(named), filled), F.lit(0))


def to_rows(cells: DataFrame, n_cols, keys: Sequence[str] = ()) -> DataFrame:
    """Cells to dense rows ``keys, i, row_values`` of ``n_cols`` values each.

    ``n_cols`` is an int or a column of ``cells``; absent cells are 0.0 and
    repeated cells add up. Only rows with some stored cell are produced.
    """
    width = F.lit(n_cols) if isinstance(n_cols, int) else (F.col(n_cols) if isinstance(n_cols, str) else n_cols)
    merged = cells.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"), F.first(width).alias("_width"))
    return merged.groupBy(*keys, "i").agg(
        F.sort_array(F.collect_list(F.struct("j", "v"))).alias("_entries"), F.first("_width").alias("_width")
    ).select(*keys, "i", dense_array(F.col("_entries"), F.col("_width")).alias("row_values"))


def split_name(matrix: Column | str = "matrix"):
    """``(group, role)`` of a name such as ``sp/g7/a``: ``sp/g7`` and ``a``."""
    m = F.col(matrix) if isinstance(matrix, str) else matrix
    return F.regexp_extract(m, r"^(.*)/([^/]*)\z", 1), F.regexp_extract(m, r"^(.*)/([^/]*)\z", 2)


def group_shapes(info: DataFrame, left_role: str, right_role: str) -> DataFrame:
    """Groups declaring both ``g/<left_role>`` and ``g/<right_role>``.

    Columns ``group_name, m, k_left, k_right, n, fits`` where ``fits`` is
    true when the inner sizes agree.
    """
    group, role = split_name("matrix")
    named = info.select(group.alias("group_name"), role.alias("role"), "matrix", "n_rows", "n_cols")
    left = named.where(F.col("role") == left_role).select(
        "group_name", F.col("n_rows").alias("m"), F.col("n_cols").alias("k_left")
    )
    right = named.where(F.col("role") == right_role).select(
        "group_name", F.col("n_rows").alias("k_right"), F.col("n_cols").alias("n")
    )
    return left.join(right, "group_name").withColumn("fits", F.col("k_left") == F.col("k_right"))


def group_operand(cells: DataFrame, role: str) -> DataFrame:
    """Cells of the matrices named ``<group>/<role>``: ``group_name, i, j, v``."""
    group, _ = split_name("matrix")
    return cells.where(F.col("matrix").endswith(f"/{role}")).select(group.alias("group_name"), "i", "j", "v")
