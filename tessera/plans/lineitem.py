"""Jobs over line items (``lineitem``): a global dot product and a sparse product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import matmul_cells
from tessera.operators.vectors import dot
from tessera.sources.tables import TableSet


def lineitem_discount_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total discount: the dot product of extended price and discount over all line items."""
    items = TableSet(spark, tables_dir).lineitem
    return dot(items, "l_extendedprice", "l_discount")


def lineitem_sparse_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier-by-part quantities times part-by-line-number quantities, on the part index."""
    items = TableSet(spark, tables_dir).lineitem.where(
        F.col("l_suppkey").isNotNull()
        & F.col("l_partkey").isNotNull()
        & F.col("l_linenumber").isNotNull()
        & F.col("l_quantity").isNotNull()
    )
    a = items.groupBy(F.col("l_suppkey").alias("i"), F.col("l_partkey").alias("j")).agg(F.sum("l_quantity").alias("v"))
    b = items.groupBy(F.col("l_partkey").alias("i"), F.col("l_linenumber").cast("bigint").alias("j")).agg(
        F.sum("l_quantity").alias("v")
    )
    return matmul_cells(a, b)
