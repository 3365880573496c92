"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into fewer segments than usual, so that a
pair within the allowed distance has a segment that differs in at most one
bit. Every fingerprint is indexed under each segment as it is and with each
single bit left out; an equality join on those signatures finds the
candidates and a bit count verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


HASH_SEED = 42
#: Fingerprints under one signature that are compared pair by pair; larger
#: buckets are split by a second, finer signature.
PAIRWISE_BUCKET = 256


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's shingles of ``width`` words, as an unsigned integer.

    Letters A to Z count as lower case. Repeated shingles count each time. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts, ends = [0, *after.tolist()], (after - 1).tolist()[width - 1 :]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, width: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """Bit ranges (start, length), so few that a close pair has one with at most one differing bit."""
    n = distance // 2 + 1
    cuts = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _signatures(value: Column, distance: int) -> Column:
    """Every segment as it is, and without each one of its bits.

    ``side`` is the value of the left-out bit: a pair that differs there meets
    as one row of side 0 and one of side 1. Rows of equal segments have side
    null and meet once.
    """
    out = []
    for start, length in _segments(distance):
        for left_out in [None, *range(start, start + length)]:
            mask = sum(1 << b for b in range(start, start + length) if b != left_out)
            side = F.lit(None).cast("int") if left_out is None else F.getbit(value, F.lit(left_out)).cast("int")
            tag = F.lit(start * 100 + (99 if left_out is None else left_out - start))
            out.append(F.struct(tag.alias("tag"), value.bitwiseAND(F.lit(_signed(mask))).alias("key"), side.alias("side")))
    return F.array(*out)


def _finer_keys(value: Column, tag: Column, distance: int) -> Column:
    """The bits outside the segment, without any ``distance`` of them.

    At most ``2 ** (distance + 1)`` distinct fingerprints share a signature and such a key.
    """
    chosen = None
    for start, length in _segments(distance):
        outside = [b for b in range(64) if not start <= b < start + length]
        masks = [_signed(sum(1 << b for b in outside if b not in bits)) for bits in combinations(outside, distance)]
        keys = F.transform(F.lit(masks), lambda m: value.bitwiseAND(m))
        here = tag.between(start * 100, start * 100 + 99)
        chosen = F.when(here, keys) if chosen is None else chosen.when(here, keys)
    return chosen


def fingerprint_links(prints: DataFrame, distance: int, pairwise: int = PAIRWISE_BUCKET) -> DataFrame:
    """All pairs ``(a, b)`` of distinct values of column ``print`` that differ in at most ``distance`` bits.

    A signature shared by more than ``pairwise`` fingerprints is not compared
    pair by pair: its members meet under finer keys that leave out the
    allowed number of bits from all the rest, so the work stays in proportion
    to the members and no pair is lost. Pairs may repeat.
    """
    signed = prints.select("print", F.explode(_signatures(F.col("print"), distance)).alias("s")).select("print", "s.*")
    shared = (
        signed.withColumn("members", F.count("*").over(Window.partitionBy("tag", "key")))
        .where("members > 1")
        .checkpoint()
    )
    few = shared.where(F.col("members") <= pairwise).withColumn("finer", F.lit(0).cast("long"))
    many = shared.where(F.col("members") > pairwise).withColumn(
        "finer", F.explode(_finer_keys(F.col("print"), F.col("tag"), distance))
    )
    links = None
    for part in (few, many):
        left, right = part.where("side is null or side = 0"), part.where("side is null or side = 1")
        found = (
            left.select("tag", "key", "finer", "side", F.col("print").alias("a"))
            .join(right.select("tag", "key", "finer", F.col("side").alias("other"), F.col("print").alias("b")), ["tag", "key", "finer"])
            .where("(side is null and other is null and a < b) or (side = 0 and other = 1)")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
            .select("a", "b")
        )
        links = found if links is None else links.union(found)
    return links


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``print`` (signed 64-bit fingerprint) and ``component``.

    ``component`` is the smallest id reachable over links between fingerprints
    that differ in at most ``distance`` bits. A null text counts as empty, and
    texts without words have fingerprint 0. Rows that repeat an id each get a
    row; rows with a null id get one too but never name a component, which is
    null if no row of it has an id. Copies share a fingerprint and are
    compared once. An empty table gives an empty result.
    """
    prints = docs.select(
        F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print")
    ).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("print"), distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    named = rooted.join(smallest, "root").select("print", "component")
    return prints.join(named, "print").select(F.col("id").alias(id_col), "print", "component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, with all its columns.

    The row with the group's smallest id stays. Where several rows have that
    id, or no row of the group has one, the row stays whose text hashes
    lowest; of rows that are equal in both, any one.
    """
    mark = "__row"
    # One column tells rows apart, null ids too, so that the join and the choice of one row share a single shuffle.
    tie = [F.xxhash64(text_col).alias("text"), F.coalesce(F.length(text_col), F.lit(-1)).alias("n")]
    marked = docs.withColumn(mark, F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), *tie))
    groups = near_duplicate_groups(marked.select(F.col(mark).alias("id"), F.col(text_col).alias("text")), shingle_words, distance, "id", "text")
    keep = groups.where("id = component").select(F.col("id").alias(mark)).distinct()
    return (
        marked.join(keep, mark, "left_semi")
        .withColumn("__nth", F.row_number().over(Window.partitionBy(mark).orderBy(F.lit(0))))
        .where("__nth = 1")
        .drop("__nth", mark)
    )
