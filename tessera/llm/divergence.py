"""How the words of sources differ within each language.

Texts are counted where they are read, into a table of partial counts with a
64-bit digest beside each term. Everything after that shuffles digests: which
terms are common enough, how often each source uses them, and how far sources
lie apart. Terms themselves are read again only for the digests that matter.
Their smallest and largest term tell whether two terms share a digest, which is
then split; and the terms of the few rows to return are joined back last.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import write_scratch

#: Different terms a task holds before it writes their counts.
HELD_TERMS = 400_000
#: Terms whose shares are compared at once, between all sources of a language.
BLOCK_TERMS = 1000
#: Probabilities are whole numbers of parts in so many, each term counted PRIOR times more.
PARTS, PRIOR = 1_000_000_000, 5

#: Letters A to Z and a to z and all bytes of other alphabets make up terms; the rest separates them.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with A to Z in lower case."""
    return text.translate(_LETTERS).split(b" ")


def _partial_counts(docs: DataFrame, digest_bits: int, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Rows ``(lang, source, digest, term, n, docs)``, several per term; one without a digest for each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        texts: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        mask = (1 << digest_bits) - 1

        def made() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in words.items():
                counts.pop(b"", None)
                terms, n = [*counts, None], [*counts.values(), 0]
                digests = np.array([xxhash.xxh64_intdigest(t) & mask for t in counts], np.uint64).view(np.int64)
                found = texts[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array([*digests.tolist(), None], pa.int64()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array([*map(found.__getitem__, counts), 0], pa.int64())],
                    names=["lang", "source", "digest", "term", "n", "docs"],
                )
            words.clear()
            texts.clear()

        for batch in batches:
            langs, sources = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            held = 0
            for lang, source, text in zip(langs, sources, batch.column(0), strict=True):
                terms = terms_of(text.as_py())
                words[lang, source].update(terms)
                texts[lang, source].update(set(terms))
            held = sum(map(len, words.values()))
            if held > HELD_TERMS:
                yield from made()
        yield from made()

    or_empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = docs.select(or_empty(text_col).cast("binary").alias("text"), or_empty(lang_col).alias("lang"), or_empty(source_col).alias("source"))
    return rows.mapInArrow(count, "lang string, source string, digest long, term string, n long, docs long")


def _common_terms(partial: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Partial counts without shared digests, the common ones ``(lang, digest, n)``, and their terms ``(digest, term)``."""
    again = 0
    while True:
        common = write_scratch(
            partial.where("digest is not null").groupBy("lang", "digest").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .where(F.col("docs") >= min_docs).drop("docs"),
            "common-digests",
        )
        terms = write_scratch(
            partial.join(common.select("digest").distinct(), "digest").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")),
            "common-terms",
        )
        shared = terms.where("term <> last").select("digest", F.lit(True).alias("shared"))
        if shared.isEmpty():
            return partial, common, terms.drop("last")
        again += 1
        split = F.when(F.col("shared"), F.xxhash64(F.lit(again), "term")).otherwise(F.col("digest"))
        partial = write_scratch(partial.join(shared, "digest", "left").withColumn("digest", split).drop("shared"), "split-digests")


def _probability(n: Column) -> Column:
    """Parts of a smoothed count ``n`` in a whole of ``total`` words and ``kept`` terms; exact at any size."""
    whole = (F.col("total") + PRIOR * F.col("kept")).cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)"), whole)


def _distances(key: tuple[str, int], terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of a language's sources over one block of terms."""
    names = groups["source"].tolist()
    place = {name: i for i, name in enumerate(names)}
    codes, found = pd.factorize(terms["digest"])
    shares = np.repeat(groups["unseen"].to_numpy(np.int64)[:, None], len(found), 1)
    shares[terms["source"].map(place).to_numpy(np.int64), codes] = terms["p"].to_numpy(np.int64)
    apart = np.array([np.abs(shares - row).sum(1) for row in shares]).ravel()
    other = np.tile(np.arange(len(names)), len(names))
    own = np.repeat(np.arange(len(names)), len(names))
    keep, names = own != other, np.array(names, object)
    return pd.DataFrame({"lang": key[0], "source": names[own[keep]], "item": names[other[keep]], "value": apart[keep]})


def source_divergence(
    docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the sources of each language by their shares of common terms.

    Terms are runs of letters, A to Z in lower case. A language's terms count
    if ``min_docs`` of its rows have them. A term's share of a source, or of
    the language, is a whole number of parts in a billion, from counts smoothed
    by 5. Rows ``(lang, source, part, item, value, rank)`` of two parts:

    * ``pair``: every other source of the language with the summed difference
      of all shares, furthest first;
    * ``term``: the ``top`` terms that the source uses more than its language,
      with the difference.

    Ties go by item in byte order. Null texts, languages and sources count as
    empty strings; repeated rows count each time. Sources without any term take
    part. An empty table gives an empty result; other columns are left out.
    """
    partial = write_scratch(_partial_counts(docs, digest_bits, text_col, lang_col, source_col), "term-counts")
    partial, common, names = _common_terms(partial, min_docs)
    counts = write_scratch(
        partial.where("digest is not null").join(common.select("lang", "digest"), ["lang", "digest"])
        .groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")),
        "source-counts",
    )
    languages = common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("words"))
    none = F.lit(0).cast("long")
    groups = write_scratch(
        partial.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "kept", "words")])
        .withColumn("unseen", F.when(F.col("kept") > 0, _probability(none)).otherwise(none)),
        "sources",
    )
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n")))

    blocks = (groups.agg(F.max("kept")).first()[0] or 0) // BLOCK_TERMS + 1
    spread = groups.withColumn("block", F.explode(F.sequence(none, F.lit(blocks - 1).cast("long"))))
    apart = (
        shares.select("lang", F.pmod("digest", F.lit(blocks)).cast("long").alias("block"), "source", "digest", "p").groupBy("lang", "block")
        .cogroup(spread.select("lang", "block", "source", "unseen").groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    whole = common.join(languages, "lang").withColumnRenamed("words", "total").select("lang", "digest", _probability(F.col("n")).alias("q"))
    per_source = Window.partitionBy("lang", "source")
    telling = (
        shares.join(whole, ["lang", "digest"]).select("lang", "source", "digest", (F.col("p") - F.col("q")).alias("value")).where("value > 0")
        .withColumn("place", F.rank().over(per_source.orderBy(F.desc("value")))).where(F.col("place") <= top)
        .join(names, "digest").select("lang", "source", F.col("term").alias("item"), "value")
    )
    ranked = lambda rows, part: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(per_source.orderBy(F.desc("value"), "item")).alias("rank")
    )
    return ranked(apart, "pair").unionAll(ranked(telling, "term").where(F.col("rank") <= top))
