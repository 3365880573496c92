"""Approximate nearest neighbours with a robustly pruned graph per shard.

Vectors are dealt out to shards of bounded size. Each shard gets a directed
graph: from a random one, greedy searches propose neighbours for every vector,
and pruning with a relaxed distance keeps those that lead in different
directions. A query walks every shard's graph with a beam and the best of all
shards remain.

Equal vectors are one node that knows its smallest ids, so crowds of copies
neither distort a graph nor hide one another.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, usable
from tessera.sources.scratch import new_location

SHARD = 4096
DEGREE = 32
#: Neighbours a node may collect before it is pruned to DEGREE again.
SLOTS = 48
BUILD_BEAM = 64
SEARCH_BEAM = 128
#: A neighbour goes if another one is closer to it by this factor than the node itself.
RELAXED = 1.2
BATCH = 256
EXPANDED_AT_ONCE = 4


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes each query's beam ends with and their squared distances, nearest first; -1 where there are fewer.

    ``graph`` has a row of neighbours per node, filled up with -1, and one
    more row of only -1.
    """
    n, row = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    ids, far = np.full((n, width), -1), np.full((n, width), np.inf, np.float32)
    done = np.zeros((n, width), bool)
    ids[:, 0], far[:, 0] = start, ((queries - points[start]) ** 2).sum(1)
    seen[:, [start, -1]] = True
    while True:
        waiting = np.where(done, np.inf, far)
        pick = np.argpartition(waiting, EXPANDED_AT_ONCE, axis=1)[:, :EXPANDED_AT_ONCE]
        picked = np.isfinite(waiting[row, pick])
        if not picked.any():
            order = np.argsort(far, axis=1, kind="stable")
            return ids[row, order], far[row, order]
        done[row, pick] = True
        near = np.sort(graph[np.where(picked, ids[row, pick], -1)].reshape(n, -1), axis=1)
        fresh = ~seen[row, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[row, near] = True
        most = max(1, int(fresh.sum(1).max()))
        first = np.argsort(~fresh, axis=1, kind="stable")[:, :most]
        near, fresh = near[row, first], fresh[row, first]
        away = points[near] - queries[:, None, :]
        away = np.where(fresh, np.einsum("ijk,ijk->ij", away, away), np.inf)
        ids, far = np.concatenate([ids, np.where(fresh, near, -1)], 1), np.concatenate([far, away], 1)
        done = np.concatenate([done, np.zeros_like(fresh)], 1)
        best = np.argpartition(far, width - 1, axis=1)[:, :width]
        ids, far, done = ids[row, best], far[row, best], done[row, best]


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to DEGREE of each node's proposed neighbours (-1: none), near ones first, in different directions."""
    row = np.arange(len(nodes))
    proposed = np.sort(proposed, axis=1)
    alive = (proposed >= 0) & (proposed != nodes[:, None])
    alive[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    there = points[proposed]
    away = there - points[nodes][:, None, :]
    far = np.where(alive, np.einsum("ijk,ijk->ij", away, away), np.inf)
    order = np.argsort(far, axis=1)
    proposed, far, alive, there = proposed[row[:, None], order], far[row[:, None], order], alive[row[:, None], order], there[row[:, None], order]
    square = np.einsum("ijk,ijk->ij", there, there)
    between = square[:, :, None] + square[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    chosen = np.full((len(nodes), SLOTS), -1)
    for k in range(DEGREE):
        nearest = alive.argmax(1)
        some = alive[row, nearest]
        if not some.any():
            break
        chosen[some, k] = proposed[row, nearest][some]
        alive &= RELAXED**2 * between[row, nearest] > far
        alive[row, nearest] = False
    return chosen


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The graph of :func:`beam_search` over the rows of ``points``, and the node to start from."""
    rng, n = np.random.default_rng(seed), len(points)
    graph = np.full((n + 1, SLOTS), -1)
    if n > 1:
        graph[:n, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = rng.permutation(n)
    for at in range(0, n, BATCH):
        nodes = order[at : at + BATCH]
        found, _ = beam_search(points, graph, start, points[nodes], BUILD_BEAM)
        graph[nodes] = robust_prune(points, nodes, np.concatenate([found, graph[nodes]], 1))
        # Every new neighbour gets an edge back; those with too many are pruned anew.
        source, target = np.repeat(nodes, SLOTS), graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), int(count.max(initial=1))), -1)
        back[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        both = -np.sort(-np.concatenate([graph[touched], back], 1), axis=1)
        crowded = (both >= 0).sum(1) > SLOTS
        graph[touched[~crowded]] = both[~crowded, :SLOTS]
        for k in range(0, int(crowded.sum()), BATCH):
            part = np.flatnonzero(crowded)[k : k + BATCH]
            graph[touched[part]] = robust_prune(points, touched[part], both[part])
    return graph, start


def build_index(vectors: DataFrame, keep: int = 11, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard: the vectors' ``length``, ``shard`` and ``index``, written to the shared scratch folder.

    ``keep`` is one more than the neighbours that searches will ask for: so
    many of the smallest ids of equal vectors are kept. Rows with a null id and
    vectors that are null, all zero or not finite are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    ).distinct()
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (
        rows.withColumn("nth", nth).where(F.col("nth") <= keep)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("length", F.size("vector")).checkpoint()
    )
    shards = nodes.groupBy("length").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first", ignore_index=True)
        exact = matrix(frame["vector"])
        graph, start = build_graph(exact.astype(np.float32))
        ids = np.concatenate(frame["ids"].to_numpy())
        ends = np.cumsum(frame["ids"].map(len).to_numpy())
        out = io.BytesIO()
        np.savez(out, exact=exact, graph=graph.astype(np.int32), start=start, ids=ids, ends=ends)
        return pd.DataFrame({"length": [frame["length"].iloc[0]], "shard": [frame["shard"].iloc[0]], "index": [out.getvalue()]})

    path = new_location(spark, "vector-index")
    (
        nodes.join(shards, "length")
        .withColumn("first", F.element_at("ids", 1))
        .withColumn("shard", F.pmod(F.xxhash64("first"), F.col("shards")).cast("int"))
        .groupBy("length", "shard").applyInPandas(build, "length int, shard int, index binary")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``(query_id, rank, vec_id, score)``, ties to smaller ids.

    ``score`` is the Euclidean distance in double precision. A query does not
    find rows with its own id, nor vectors of another length. Queries with a
    null id or a vector that is null, all zero or not finite get no rows; a
    query among fewer than ``k`` candidates gets them all if the graph leads
    there. A query's rows are searched in every shard, in blocks.
    """
    asked = queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).alias("vector")
    ).distinct().withColumn("length", F.size("vector"))
    blocks = max(1, math.ceil(asked.count() / SHARD))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    every = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    shards = index.select(F.col("length").alias("l"), F.col("shard").alias("s"))
    to_search = asked.join(shards, F.col("length") == F.col("l")).select("query_id", "vector", "length", F.col("s").alias("shard"), "block")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            stored = np.load(io.BytesIO(shard["index"].iloc[0]))
            exact, graph, ids, ends = stored["exact"], stored["graph"], stored["ids"], stored["ends"]
            starts, points = np.concatenate(([0], ends[:-1])), exact.astype(np.float32)
            asked = matrix(block["vector"])
            for at in range(0, len(block), BATCH):
                part = asked[at : at + BATCH]
                found, _ = beam_search(points, graph, int(stored["start"]), part.astype(np.float32), SEARCH_BEAM)
                for own, query, nodes in zip(block["query_id"].iloc[at : at + BATCH], part, found, strict=True):
                    nodes = np.unique(nodes[nodes >= 0])
                    score = np.sqrt(((exact[nodes] - query) ** 2).sum(1))
                    hits = [(s, i) for s, v in zip(score.tolist(), nodes, strict=True) for i in ids[starts[v] : ends[v]].tolist() if i != own]
                    out += [(own, i, s) for s, i in sorted(hits)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    place = ["length", "shard", "block"]
    every, to_search = every.toDF("length", "shard", "index", "block"), to_search.toDF("query_id", "vector", *place)
    found = every.groupBy(*place).cogroup(to_search.groupBy(*place)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
