"""Triangles in undirected graphs with very uneven numbers of neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.scratch import write_scratch


def triangles(links: DataFrame, a: str, b: str, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, node, neighbors, triangles`` for every node that is linked with another one.

    Direction and repetition of links don't matter, and links of a node with
    itself are ignored. Every link points to its end with more neighbours, so
    a node of a graph with m links points to at most ``sqrt(2 * m)`` others,
    however many neighbours it has. Each triangle is found once, at the link
    between its first two nodes, as a node that both point to.
    """
    keys = list(keys)
    linked = write_scratch(
        links.where(F.col(a) != F.col(b)).select(*keys, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links"
    )
    degrees = write_scratch(
        linked.select(*keys, F.explode(F.array("a", "b")).alias("node")).groupBy(*keys, "node").agg(F.count("*").alias("neighbors")), "degrees"
    )

    def ranked(end: str) -> DataFrame:
        return degrees.select(*keys, F.col("node").alias(end), F.struct("neighbors", "node").alias(f"rank_{end}"))

    ends = linked.join(ranked("a"), [*keys, "a"]).join(ranked("b"), [*keys, "b"])
    pointed = write_scratch(
        ends.select(*keys, F.least("rank_a", "rank_b")["node"].alias("a"), F.greatest("rank_a", "rank_b")["node"].alias("b")), "pointed-links"
    )
    targets = write_scratch(pointed.groupBy(*keys, "a").agg(F.collect_list("b").alias("targets")), "link-targets")
    common = (
        pointed.join(targets, [*keys, "a"])
        .join(targets.select(*keys, F.col("a").alias("b"), F.col("targets").alias("others")), [*keys, "b"])
        .select(*keys, "a", "b", F.array_intersect("targets", "others").alias("third"))
        .where(F.size("third") > 0)
    )
    n = F.size("third").cast("long")
    one = F.transform("third", lambda node: F.struct(node.alias("node"), F.lit(1).cast("long").alias("n")))
    two = F.array(*[F.struct(F.col(end).alias("node"), n.alias("n")) for end in ("a", "b")])
    counts = common.select(*keys, F.explode(F.concat(one, two)).alias("t")).groupBy(*keys, "t.node").agg(F.sum("t.n").alias("triangles"))
    return degrees.join(counts, [*keys, "node"], "left").select(
        *keys, "node", "neighbors", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles")
    )
