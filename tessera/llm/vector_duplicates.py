"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Within a bucket of vectors, many random projections are sorted. A window
centred on a vector's own value catches the vectors near it; a pair is worth
verifying if it falls into each other's windows often enough. The count that
is enough follows from the recall asked for.

Buckets keep the windows short: vectors meet where the signs of a few other
projections agree, in several independent tables, so many that a pair at the
least similarity still meets in one with the recall asked for. Groups with
more vectors get longer sign codes and more tables, so buckets stay equally
large. Links are counted inside the tasks and pairs are never written out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import component_type, matrix, usable
from tessera.operators.components import connected_components

BUCKET = 512
#: A bucket of more vectors than this is dealt out over several tasks.
TILE = 2048
PROJECTIONS = 24
#: Half a window, in standard deviations of a projected difference at the least similarity.
REACH = 2.0
MISSES = 1e-4
QUERIES_AT_ONCE = 256


def tables_needed(bits: int, min_cosine: float, misses: float = MISSES) -> int:
    """So many tables of ``bits`` signs that a pair at the least similarity misses all of them so rarely."""
    together = (1 - math.acos(min_cosine) / math.pi) ** bits
    return 1 if together >= 1 - misses else math.ceil(math.log(misses) / math.log(1 - together))


def collisions_needed(projections: int = PROJECTIONS, reach: float = REACH, misses: float = MISSES) -> int:
    """The largest count that a pair at the least similarity reaches but for so few cases."""
    inside = math.erf(reach / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * inside**count * (1 - inside) ** (projections - count)
        if below > misses:
            return count
    return projections


def _codes(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A sign code per vector and table."""
    out = np.zeros((len(unit), tables), np.int64)
    for table in range(tables if bits else 0):
        signs = unit @ np.random.default_rng([7, table]).standard_normal((64, unit.shape[1]))[:bits].T > 0
        out[:, table] = signs @ (1 << np.arange(bits, dtype=np.int64))
    return out


def _bucket_links(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Per vector of a bucket, the rows it links with and a vector it is connected to."""
    table, tile, other = (int(frame[c].iloc[0]) for c in ("table", "tile", "other"))
    ids, members, part = (frame[c].to_numpy() for c in ("node", "members", "part"))
    vectors = matrix(frame["vector"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    earlier = np.stack(frame["codes"].to_numpy())[:, :table]
    values = unit @ np.random.default_rng([11]).standard_normal((PROJECTIONS, unit.shape[1])).T
    order = np.argsort(values, axis=0)
    half, enough = REACH * math.sqrt(2 - 2 * min_cosine), collisions_needed()
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    asking = np.flatnonzero(part == tile)
    found = []
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        query = asking[at : at + QUERIES_AT_ONCE]
        count, row = np.zeros((len(query), len(ids)), np.int8), np.arange(len(query))
        for p in range(PROJECTIONS):
            by_value = values[order[:, p], p]
            edges = np.zeros((len(query), len(ids) + 1), np.int8)
            edges[row, np.searchsorted(by_value, values[query, p] - half, "left")] += 1
            edges[row, np.searchsorted(by_value, values[query, p] + half, "right")] -= 1
            count[:, order[:, p]] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
        a, b = np.nonzero(count >= enough)
        a = query[a]
        new = (a < b) if tile == other else (part[b] == other)
        a, b = a[new], b[new]
        for k in range(0, len(a), 1 << 17):
            x, y = a[k : k + (1 << 17)], b[k : k + (1 << 17)]
            near = np.einsum("ij,ij->i", unit[x], unit[y]) >= min_cosine
            near &= ~(earlier[x] == earlier[y]).any(axis=1)  # a pair counts in the first table where it meets
            x, y = x[near], y[near]
            np.add.at(links, x, members[y])
            np.add.at(links, y, members[x])
            found.append((x.astype(np.int32), y.astype(np.int32)))
    while True:
        before = root.copy()
        for x, y in found:
            low = np.minimum(root[x], root[y])
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
        root = root[root]
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component`` and ``kept``.

    Two vectors link if their groups are equal and not null, their lengths are
    equal and their cosine is at least ``min_cosine``. ``n_links`` counts a
    vector's links and ``component`` is the smallest id reachable over links.
    ``kept`` marks the rows whose id is their component. Links found are
    right; at the least similarity, about one in 5,000 is missed.

    Vectors that are null, all zero or hold a null or non-finite component
    link with nothing. Equal vectors of a group are compared once, however
    many there are. Rows with a null id are counted as links but name no
    component of others. An empty table gives an empty result.
    """
    kind = component_type(vectors, vector_col)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"),
        (usable(F.col(vector_col)) & F.col(group_col).isNotNull()).alias("usable"),
    )
    classes = (
        rows.where("usable").groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("members"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    # One bit more for each doubling of a group, so that buckets hold as many vectors in any group.
    sizes = classes.groupBy("group", F.size("vector").alias("length")).count().select(
        "group", "length", F.greatest(F.lit(0), F.least(F.lit(40), F.ceil(F.log2(F.col("count") / BUCKET)))).cast("int").alias("bits")
    )

    def coded(frames):
        for frame in frames:
            for (bits, _), part in frame.groupby(["bits", "length"]):
                values = matrix(part["vector"])
                values /= np.linalg.norm(values, axis=1)[:, None]
                yield part.assign(codes=list(_codes(values, bits, tables_needed(bits, min_cosine))))[["node", "group", "length", "members", "vector", "codes"]]

    group_kind = vectors.schema[group_col].dataType.simpleString()
    codes = (
        classes.withColumn("length", F.size("vector")).join(sizes, ["group", "length"])
        .select("node", "group", "length", "members", "vector", "bits")
        .mapInPandas(coded, f"node long, `group` {group_kind}, length int, members long, vector {kind}, codes array<long>")
        .checkpoint()
    )
    bucket = ["group", "length", "table", "code"]
    dealt = codes.select("node", "group", "length", F.posexplode("codes").alias("table", "code"))
    full = dealt.groupBy(bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    part = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = F.expr("transform(sequence(0, tiles - 1), t -> struct(least(t, part) AS tile, greatest(t, part) AS other))")
    tiled = dealt.join(full, bucket).withColumn("part", part).withColumn("p", F.explode(pairs)).select("node", *bucket, "part", "p.*")
    found = (
        tiled.join(codes.select("node", "members", "vector", "codes"), "node")
        .groupBy(*bucket, "tile", "other")
        .applyInPandas(lambda frame: _bucket_links(frame, min_cosine), "node long, links long, root long")
        .checkpoint()
    )
    roots = connected_components(found.select("node", "root"), "node", "root").withColumnRenamed("root", "top")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(roots, "node", "left").withColumn("top", F.coalesce("top", "node"))
    smallest = named.groupBy("top").agg(F.min("first").alias("component"))
    answers = named.join(smallest, "top").select(
        "group", "vector", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), "component"
    )
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("id"))
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    joined = rows.where("usable").join(answers, ["group", "vector"]).select("id", "n_links", "component")
    return joined.union(alone).select(F.col("id").alias(id_col), "n_links", "component", F.col("id").eqNullSafe(F.col("component")).alias("kept"))
