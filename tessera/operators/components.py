"""Connected components of a link table, as a distributed computation."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.sources.scratch import write_scratch


#: Links that a task joins into trees before it hands them on.
LINKS_AT_ONCE = 1_000_000


def _trees(links: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """As few links that connect the same nodes: from every node to the smallest one it reaches."""
    n = len(links)
    graph = links.groupby(list(keys), sort=False).ngroup().to_numpy() if keys else np.zeros(n, np.int64)
    ids, at = np.unique(links[["node", "root"]].to_numpy().T.ravel(), return_inverse=True)
    # A place stands for a node of one graph; within a graph, places have the order of the ids.
    places, first, at = np.unique(np.tile(graph, 2) * len(ids) + at, return_index=True, return_inverse=True)
    root, a, b = np.arange(len(places)), at[:n], at[n:]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    nodes = np.flatnonzero(root != np.arange(len(root)))
    out = links[list(keys)].iloc[first[nodes] % n].reset_index(drop=True)
    return out.assign(node=ids[places[nodes] % len(ids)], root=ids[places[root[nodes]] % len(ids)])


def connected_components(links: DataFrame, a: str = "a", b: str = "b", keys: Sequence[str] = ()) -> DataFrame:
    """One row ``(keys, node, root)`` per linked node but the roots themselves.

    ``root`` is the smallest id that the node reaches; ids are whole numbers.
    With ``keys``, each combination of their values is a graph of its own.
    Links may repeat, run either way or join a node to itself; links with a
    null end or key are ignored. An empty table gives an empty result.

    Tasks first replace up to LINKS_AT_ONCE links at a time by as few that
    connect the same nodes. While more than that are left, every node is merged
    into the lowest of its neighbours and itself, in an order that changes each
    time, so that a share of the nodes goes each time and the work of all rounds
    together stays in proportion to the links. One task then joins the rest, and
    the merged nodes take the roots of those they went into. The neighbour of
    each node is written before it is joined to the links, so Spark can split
    the links of a very common node over several tasks.
    """
    keys = list(keys)
    named = links.select(*keys, F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root")).dropna().where("node <> root")
    schema = StructType([*[named.schema[k] for k in keys], StructField("node", LongType()), StructField("root", LongType())])

    def forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LINKS_AT_ONCE:
                yield _trees(pd.concat(held), keys)
                held = []
        if held:
            yield _trees(pd.concat(held), keys)

    def kept(rows: DataFrame) -> DataFrame:
        return write_scratch(rows, "links")

    edges = kept(named.mapInPandas(forests, schema))
    merged: list[DataFrame] = []
    order = random.Random(0)
    while edges.count() > LINKS_AT_ONCE:
        # Flipping the same bits of all ids gives another order, and flipping them again the ids.
        bits = F.lit(order.getrandbits(63))
        both = edges.unionAll(edges.select(*keys, F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = F.least(F.min(F.col("root").bitwiseXOR(bits)), F.col("node").bitwiseXOR(bits)).bitwiseXOR(bits)
        into = kept(both.groupBy(*keys, "node").agg(lowest.alias("into")))
        merged.append(into)
        moved = edges.join(into, [*keys, "node"]).select(*keys, F.col("into").alias("a"), F.col("root").alias("node"))
        moved = moved.join(into, [*keys, "node"]).select(*keys, F.col("a").alias("node"), F.col("into").alias("root"))
        edges = kept(moved.where("node <> root").mapInPandas(forests, schema))
    roots = kept(edges.repartition(1).mapInPandas(forests, schema))
    if not merged:
        return roots
    for into in reversed(merged):
        tops = roots.select(*keys, F.col("node").alias("into"), "root")
        top = F.coalesce("root", "into").alias("root")
        roots = kept(into.join(tops, [*keys, "into"], "left").select(*keys, "node", top).where("node <> root"))
    smallest = kept(roots.groupBy(*keys, "root").agg(F.least(F.min("node"), F.col("root")).alias("smallest")))
    named_anew = roots.join(smallest, [*keys, "root"]).select(*keys, "node", F.col("smallest").alias("root"))
    tops = smallest.select(*keys, F.col("root").alias("node"), F.col("smallest").alias("root"))
    return kept(named_anew.unionAll(tops).where("node <> root"))
