"""Source divergence, held against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(own.values(), Counter())
        share = lambda c: (lambda n: {t: 1 + 10**9 * (c[t] + 5) // (n + 5 * len(kept)) for t in kept})(sum(c[t] for t in kept))
        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def rows(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "été", "Été", "snow", "漢字", "x1y", "it's", "ox", "a-b", "zebra", "\U0001f600", "ÀB", "q", "rare"]
    out = [(" ".join(rng.choices(words, range(15, 0, -1), k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), f"s{rng.randint(0, 4)}") for _ in range(n)]
    return out + [(None, "en", None), ("", "de", "only"), ("few words", "de", "other"), ("123 ...", "", "s9"), ("snow " * 20_000, "fr", "long"), out[0], out[0]]


@pytest.mark.parametrize("bits", [64, 2])
def test_equals_plain_counting_even_if_digests_collide(spark, bits):
    data = rows(1, 150)
    docs = spark.createDataFrame([(*r, 1) for r in data], "text string, lang string, source string, digest int").repartition(4)
    out = sorted(tuple(r) for r in source_divergence(docs, min_docs=10, top=4, digest_bits=bits).collect())
    assert out == plain_divergence(data, 10, 4)
    assert {r[2] for r in out} == {"pair", "term"}


def test_blocks_of_terms_add_up_and_an_empty_table_is_fine(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.divergence.BLOCK_TERMS", 2)
    data = rows(2, 100)
    docs = spark.createDataFrame(data, "text string, lang string, source string")
    assert sorted(tuple(r) for r in source_divergence(docs, min_docs=5).collect()) == plain_divergence(data, 5, 50)
    assert source_divergence(docs.limit(0)).count() == 0


def test_equals_plain_counting_on_the_documents_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("text", "lang", "source")
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == plain_divergence(docs.collect(), 30, 50)
