"""Near-duplicates by fingerprint, held against comparing every pair."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [words[i : i + width] for i in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(values, distance):
    """Smallest value reachable, comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance and root[b] > root[a]:
                    root[b], changed = root[a], True
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b a b a b a", "É x É x\x0b y  z", "w " * 5000])
def test_fingerprint_matches_plain_count(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("distance,pairwise", [(2, 256), (2, 3), (1, 256), (3, 256)])
def test_links_equal_all_pairs_even_in_crowded_buckets(spark, distance, pairwise):
    rng = random.Random(5)
    values = {0, -1}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(8):
            v = centre
            for b in rng.sample(range(64), rng.randint(0, 4)):
                v ^= 1 << b
            values.add(v - (1 << 64) if v >> 63 else v)
    prints = spark.createDataFrame([(v,) for v in sorted(values)], "print long")
    found = {tuple(sorted(r)) for r in fingerprint_links(prints, distance, pairwise).collect()}
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert found == wanted


ROWS = [
    (3, "The quick brown fox jumps over the lazy dog", "x"), (1, "the QUICK brown fox jumps over the lazy dog", "y"),
    (2, "Something else entirely is written in this one", None), (4, None, "a"), (5, "", "b"), (6, "  ", "c"),
    (None, "the quick brown fox jumps over the lazy dog", "d"), (None, "only a row without an id says this", "e"),
    (2, "Something else entirely is written in this one", None), (9, "long " * 30000, None),
]


def test_groups_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, print string")
    out = sorted((r.doc_id or -1, r.component or -1) for r in near_duplicate_groups(docs).collect())
    assert out == [(-1, -1), (-1, 1), (1, 1), (2, 2), (2, 2), (3, 1), (4, 4), (5, 4), (6, 4), (9, 9)]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, print string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.print) for r in kept.collect() if r.doc_id != 2) == [(-1, "e"), (1, "y"), (4, "a"), (9, None)]
    assert kept.where("doc_id = 2").count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_every_document_gets_the_smallest_id_it_reaches(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in texts.items()}
    root = groups_by_pairs(set(prints.values()), 2)
    smallest = {}
    for i in sorted(prints):
        smallest.setdefault(root[prints[i]], i)
    out = near_duplicate_groups(docs).select("doc_id", F.col("print"), "component").collect()
    assert {r.doc_id: (r.print & (2**64 - 1), r.component) for r in out} == {i: (p, smallest[root[p]]) for i, p in prints.items()}
