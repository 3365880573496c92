"""Jobs over sparse matrices stored as cells (``matrix_cells``, ``matrix_info``).

Every job first checks cells against the declared shapes and adds repeated
cells (see :mod:`tessera.operators.cells`). Products run per cell group
``g``: the matrices ``g/a`` (m x k), ``g/b`` (k x n) and ``g/x`` (n x 1).
All groups are multiplied in one distributed join keyed by group and inner
index, so many small groups and one huge group run in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_from_text
from tessera.operators import cells as C
from tessera.operators.components import connected_components
from tessera.operators.linear_systems import TILE, solve_systems
from tessera.operators.ordinal import rank_within
from tessera.operators.triangles import triangles
from tessera.sources.scratch import write_scratch
from tessera.sources.tables import TableSet
from tessera.sources.writers import write_table, write_text_lines


def _inputs(spark: SparkSession, tables_dir: str):
    t = TableSet(spark, tables_dir)
    return t.matrix_cells, t.matrix_info


def _compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, info = _inputs(spark, tables_dir)
    return C.compacted(cells, info)


def validate_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stored cells per matrix name and reason (ok or why rejected)."""
    cells, info = _inputs(spark, tables_dir)
    return (
        C.classify_cells(cells, info)
        .groupBy("matrix", "reason")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def split_matrix_cells(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write ok cells to a clean table and all others, with reasons, to quarantine."""
    cells, info = _inputs(spark, tables_dir)
    classified = C.classify_cells(cells, info)
    write_table(classified.where(F.col("reason") == C.OK).select("matrix", "i", "j", "v"), clean_path)
    write_table(classified.where(F.col("reason") != C.OK).select("matrix", "i", "j", "v", "reason"), quarantine_path)


def compact_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge repeated valid cells into one cell each: ``v`` summed, ``entries`` counted."""
    return _compacted(spark, tables_dir)


def write_compacted_cells(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the compacted cells as a table, replacing any earlier output."""
    write_table(_compacted(spark, tables_dir), out_path, mode="overwrite")


def transpose_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared matrix transposed: ``(matrix, j, i, v)`` for each compacted cell."""
    return C.transpose(_compacted(spark, tables_dir).select("matrix", "i", "j", "v"))


def sparse_matmul_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``g/a * g/b`` for every group whose inner sizes agree."""
    cells, info = _inputs(spark, tables_dir)
    valid = C.valid_cells(cells, info)
    comp = C.compact_cells(valid)
    fits = C.group_shapes(info, "a", "b").where("fits").select("group_name")
    a = C.group_operand(comp, "a").join(fits, "group_name", "left_semi")
    b = C.group_operand(comp, "b").join(fits, "group_name", "left_semi")
    return C.matmul_cells(a, b, ["group_name"], counted=(C.group_operand(valid, "a"), C.group_operand(valid, "b")))


def mismatched_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups declaring ``a`` and ``b`` whose inner sizes differ."""
    _, info = _inputs(spark, tables_dir)
    return C.group_shapes(info, "a", "b").where(~F.col("fits"))


def run_sparse_matmul_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Quarantine bad cells, write the product cells, and return mismatched groups."""
    base = out_dir.rstrip("/")
    split_matrix_cells(spark, tables_dir, f"{base}/clean_cells", f"{base}/quarantine")
    write_table(sparse_matmul_job(spark, tables_dir), f"{base}/product", mode="errorifexists")
    return mismatched_groups(spark, tables_dir)


def _vector_groups(info: DataFrame) -> DataFrame:
    """Groups whose ``b`` (k x n) and ``x`` (n x 1) are declared with equal n."""
    group, role = C.split_name("matrix")
    named = info.select(group.alias("group_name"), role.alias("role"), "n_rows", "n_cols")
    b = named.where(F.col("role") == "b").select("group_name", F.col("n_cols").alias("n"))
    x = named.where((F.col("role") == "x") & (F.col("n_cols") == 1)).select(
        "group_name", F.col("n_rows").alias("n_x")
    )
    return b.join(x, "group_name").where(F.col("n") == F.col("n_x")).select("group_name")


def _matrix_vector(b: DataFrame, x: DataFrame) -> DataFrame:
    """``group_name, i, v``: ``B x`` over column 0 of the vector."""
    return C.matvec_cells(b, x.where(F.col("j") == 0), ["group_name"])


def matrix_vector_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``g/b * g/x`` for every group whose vector length matches ``b``."""
    cells, info = _inputs(spark, tables_dir)
    comp = C.compacted(cells, info)
    groups = _vector_groups(info)
    b = C.group_operand(comp, "b").join(groups, "group_name", "left_semi")
    x = C.group_operand(comp, "x").join(groups, "group_name", "left_semi")
    return _matrix_vector(b, x)


def chain_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``g/a * (g/b * g/x)``: the vector is multiplied first, so no matrix-matrix product is formed."""
    cells, info = _inputs(spark, tables_dir)
    comp = C.compacted(cells, info)
    ab = C.group_shapes(info, "a", "b").where("fits").select("group_name")
    groups = _vector_groups(info).join(ab, "group_name")
    b = C.group_operand(comp, "b").join(groups, "group_name", "left_semi")
    x = C.group_operand(comp, "x").join(groups, "group_name", "left_semi")
    a = C.group_operand(comp, "a").join(groups, "group_name", "left_semi")
    return C.matvec_cells(a, _matrix_vector(b, x), ["group_name"])


def gram_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``A^T A`` of every declared matrix whose name ends in ``/a``."""
    cells, info = _inputs(spark, tables_dir)
    comp = C.compact_cells(C.valid_cells(cells, info).where(F.col("matrix").endswith("/a")))
    return C.gram_cells(write_scratch(comp.select("matrix", "i", "j", "v"), "gram-operands"), ["matrix"])


def matrix_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-step link weights ``S * S`` of every square matrix named ``sq/...``."""
    cells, info = _inputs(spark, tables_dir)
    comp = C.compact_cells(C.valid_cells(cells, info).where(F.col("matrix").startswith("sq/")))
    # Both operands and the plan of tiles read the same cells, so these are worked out once.
    links = write_scratch(comp.select("matrix", "i", "j", "v"), "links")
    return C.matmul_cells(links, links, ["matrix"])


def dense_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared one-column matrix as one dense array, zeros where no cell is stored."""
    cells, info = _inputs(spark, tables_dir)
    vectors = info.where(F.col("n_cols") == 1).select("matrix", "n_rows")
    comp = C.compacted(cells, info).join(vectors, "matrix", "left_semi")
    entries = comp.groupBy("matrix").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("entries"))
    return vectors.join(entries, "matrix", "left").select(
        "matrix",
        C.dense_array(F.col("entries"), F.col("n_rows")).alias("row_values"),
    )


def write_dense_vectors(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One folder per vector holding one tab-separated line of its values."""
    vectors = dense_vectors(spark, tables_dir)
    line = F.array_join(F.transform("row_values", lambda v: v.cast("string")), "\t")
    write_text_lines(vectors.withColumn("line", line), out_dir, "line", partition_by=["matrix"])


def matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared matrix: stored rows, distinct cells, density, total, norms and trace."""
    cells, info = _inputs(spark, tables_dir)
    comp = C.compacted(cells, info)
    stats = comp.groupBy("matrix").agg(
        F.sum("entries").alias("stored"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("v").alias("total"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("frobenius"),
        F.max(F.abs("v")).alias("max_abs"),
        F.sum(F.when(F.col("i") == F.col("j"), F.col("v")).otherwise(F.lit(0.0))).alias("diagonal"),
    )
    out = info.join(stats, "matrix", "left")
    square = F.col("n_rows") == F.col("n_cols")
    cells_n = F.coalesce(F.col("cells"), F.lit(0)).cast("bigint")
    return out.select(
        "matrix",
        F.coalesce(F.col("stored"), F.lit(0)).cast("bigint").alias("stored"),
        cells_n.alias("cells"),
        F.try_divide(cells_n.cast("double"), (F.col("n_rows") * F.col("n_cols")).cast("double")).alias("density"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("frobenius"), F.lit(0.0)).alias("frobenius"),
        F.col("max_abs"),
        F.when(square, F.coalesce(F.col("diagonal"), F.lit(0.0))).alias("trace"),
    )


def matrix_marginals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column cell counts and sums of every declared matrix."""
    return C.marginals(_compacted(spark, tables_dir), ["matrix"])


# Rows per band and columns per bucket when cells are numbered in (i, j) order.
EXPORT_ROW_BAND = 1 << 10
EXPORT_COLUMN_BLOCK = 1 << 16


def export_cells_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared matrix as key-ordered ``i<TAB>j<TAB>v`` lines with their line numbers."""
    comp = _compacted(spark, tables_dir).select("matrix", "i", "j", "v")
    ranked = rank_within(
        comp,
        group_cols=["matrix"],
        order_cols=["i", "j"],
        buckets={"_row": F.col("i"), "_block": F.floor(F.col("j") / F.lit(EXPORT_COLUMN_BLOCK))},
        name="line_no",
        bands={"_band": F.floor(F.col("i") / F.lit(EXPORT_ROW_BAND))},
    )
    line = F.concat_ws("\t", F.col("i").cast("string"), F.col("j").cast("string"), F.col("v").cast("string"))
    return ranked.select("matrix", "line_no", "i", "j", line.alias("line"))


def write_cells_text(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One text folder per matrix, lines in key order; an existing folder is refused."""
    lines = export_cells_text(spark, tables_dir)
    write_text_lines(lines, out_dir, "line", order_by=["line_no"], partition_by=["matrix"])


def read_cells_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse exported cell lines back to ``matrix, i, j, v``."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t")
    return raw.select(
        F.col("matrix"),
        parts[0].cast("bigint").alias("i"),
        parts[1].cast("bigint").alias("j"),
        parts[2].cast("double").alias("v"),
    )


# Share of the inner indices that the sampled estimate keeps.
SAMPLE_RATE = 0.1


def sampled_product_estimate(spark: SparkSession, tables_dir: str, rate: float = SAMPLE_RATE, seed: int = 42) -> DataFrame:
    """Unbiased estimate of ``g/a * g/b`` for the group whose exact product is costliest.

    The cost of a group is the number of joined pairs, ``sum over t of
    nnz(A[:, t]) * nnz(B[t, :])``, computed from per-index counts of the
    stored cells. Inner indices ``t`` are kept with probability ``rate`` (a
    hash of seed, group and ``t``, so the sample is the same on every run and
    layout), and each kept product is weighted by ``1 / rate``. A rate of 1
    gives the exact product. Columns: ``group_name, i, j, v, sample_rate``.
    """
    cells, info = _inputs(spark, tables_dir)
    valid = C.valid_cells(cells, info)
    fits = C.group_shapes(info, "a", "b").where("fits").select("group_name")
    # Costs are counted on the stored cells (copies only inflate them slightly),
    # which needs partial counts only, not the compaction shuffle.
    a = C.group_operand(valid, "a").join(fits, "group_name", "left_semi")
    b = C.group_operand(valid, "b").join(fits, "group_name", "left_semi")
    a_counts = a.groupBy("group_name", F.col("j").alias("t")).agg(F.count(F.lit(1)).alias("na"))
    b_counts = b.groupBy("group_name", F.col("i").alias("t")).agg(F.count(F.lit(1)).alias("nb"))
    costs = a_counts.join(b_counts, ["group_name", "t"]).groupBy("group_name").agg(
        F.sum(F.col("na").cast("double") * F.col("nb")).alias("cost")
    )
    top = costs.orderBy(F.col("cost").desc(), F.col("group_name")).first()
    if top is None:
        return spark.createDataFrame([], "group_name string, i long, j long, v double, sample_rate double")

    def kept(side: DataFrame, inner: str) -> DataFrame:
        name = F.concat_ws(":", F.lit(str(seed)), F.col("group_name"), F.col(inner).cast("string"))
        chosen = side.where((F.col("group_name") == top["group_name"]) & (uniform_from_text(name, 0.0, 1.0) < F.lit(rate)))
        return C.compact_cells(chosen, ["group_name"])

    estimate = C.matmul_cells(kept(a, "j"), kept(b, "i"), ["group_name"])
    return estimate.select("group_name", "i", "j", (F.col("v") / F.lit(rate)).alias("v"), F.lit(rate).alias("sample_rate"))


def independent_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows and columns that share no cell with the rest: ``matrix, axis, idx, block``.

    ``block`` is the smallest row index of the group. Within a matrix, row t is
    node 2t and column t is node 2t + 1.
    """
    cells, info = _inputs(spark, tables_dir)
    places = C.valid_cells(cells, info).select("matrix", (F.col("i") * 2).alias("row"), (F.col("j") * 2 + 1).alias("col"))
    roots = connected_components(places, "row", "col", ["matrix"])
    # Every node has a link, so the nodes are those with a root and the roots themselves.
    nodes = roots.unionAll(roots.select("matrix", F.col("root").alias("node"), "root").distinct())
    first = write_scratch(nodes.where("node % 2 = 0").groupBy("matrix", "root").agg((F.min("node") / 2).cast("long").alias("block")), "first-rows")
    axis = F.when(F.col("node") % 2 == 0, "row").otherwise("col")
    return nodes.join(first, ["matrix", "root"]).select("matrix", axis.alias("axis"), F.floor(F.col("node") / 2).alias("idx"), "block")


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours and triangles of every node of the link matrices named ``sq/...``.

    ``clustering`` is the share of its pairs of neighbours that are neighbours
    themselves, null for a node with a single one.
    """
    cells, info = _inputs(spark, tables_dir)
    links = C.valid_cells(cells, info).where(F.col("matrix").startswith("sq/"))
    pairs = F.col("neighbors") * (F.col("neighbors") - 1)
    return triangles(links, "i", "j", ["matrix"]).withColumn("clustering", F.try_divide(2.0 * F.col("triangles"), pairs.cast("double")))


def sparse_least_squares(spark: SparkSession, tables_dir: str, ridge: float = 1.0, tile: int = TILE) -> DataFrame:
    """The weights on the rows of ``g/b`` whose sum comes closest to ``g/x``, per group and row ``t``.

    The squared length of the weights, times ``ridge``, is added to the squared
    error. The weights are ``B y`` with ``(B^T B + ridge * I) y = x``, a system
    with one unknown per column, of which there are fewer than rows.
    """
    cells, info = _inputs(spark, tables_dir)
    groups = _vector_groups(info)
    named = C.compact_cells(C.valid_cells(cells, info).where(F.col("matrix").endswith("/b") | F.col("matrix").endswith("/x")))
    operands = write_scratch(named.select("matrix", "i", "j", "v"), "least-squares")
    b, x = (C.group_operand(operands, role).join(groups, "group_name", "left_semi") for role in ("b", "x"))
    shapes = info.where(F.col("matrix").endswith("/b")).select(C.split_name()[0].alias("group_name"), "n_rows", "n_cols").join(groups, "group_name", "left_semi")
    sizes = write_scratch(shapes.select(F.col("group_name").alias("system"), F.col("n_cols").alias("n"), "n_rows"), "system-sizes")

    gram = C.gram_cells(b, ["group_name"]).select(F.col("group_name").alias("system"), F.col("p").alias("i"), F.col("q").alias("j"), "v")
    index = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i")
    diagonal = sizes.where("n > 0").select("system", index).select("system", "i", F.col("i").alias("j"), F.lit(ridge).alias("v"))
    right = x.where("j = 0").select(F.col("group_name").alias("system"), "i", "v")
    y = solve_systems(gram.unionByName(diagonal), right, sizes, tile).withColumnRenamed("system", "group_name")
    every = sizes.where("n_rows > 0").select(F.col("system").alias("group_name"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1)).alias("i"))
    return every.join(C.matvec_cells(b, y, ["group_name"]), ["group_name", "i"], "left").select(
        "group_name", F.col("i").alias("t"), F.coalesce("v", F.lit(0.0)).alias("weight")
    )
