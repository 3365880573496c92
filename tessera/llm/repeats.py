"""Remove passages of words that occur anywhere else in the corpus.

A passage is repeated if one of its windows of a fixed number of words occurs
at another place, in the same document or a different one. Windows are
compared by Rabin-Karp hashes that Spark counts.

Most windows of a corpus occur once, so they are sorted out first, by their
anchors: of all short word runs within a window, the one whose hash is lowest.
Equal windows have equal anchors, and about twelve neighbouring windows share
one. Only windows whose anchor occurs again are counted themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.scratch import new_location

BASE = 0x9E3779B97F4A7C15
CACHED_WORDS = 500_000
#: Bits of a position within a document; no string of Spark's has more words.
AT_BITS = 30


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = out = xxhash.xxh64_intdigest(word)
        return out

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash, modulo 2 to the 64, of every run of ``length`` values."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    n = len(values) - length + 1
    out, done, power, size = np.zeros(n, np.uint64), 0, values, 1
    while True:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        if length & size:
            out = out * factor + power[done : done + n]
            done += size
        if done == length:
            return out
        power = power[:-size] * factor + power[size:]
        size *= 2


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_runs(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: its hash, the first window and their number.

    Of equally low word runs in a window, the first is the anchor. So two equal
    windows have their anchors at two places, even within one document.
    """
    if len(hashes) < window:
        return (np.zeros(0, np.uint64),) * 3
    grams = rolling_hashes(hashes, gram)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(BASE)
    low = np.uint64((1 << AT_BITS) - 1)
    at = _lowest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return grams[at[first].astype(np.int64)], first, np.diff(np.append(first, len(at)))


def _key(text: Column) -> list[Column]:
    """96 bits that stand for a text, so that exact copies are handled once."""
    return [F.xxhash64(text).alias("key"), F.hash(text).alias("key2")]


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = new_location(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _frame(keys: list[tuple[int, int]], parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """One frame of the arrays of many texts, each text's key beside all its rows."""
    sizes = [len(p[0]) for p in parts]
    key, key2 = np.array(keys, np.int64).reshape(-1, 2).T
    columns = {n: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i, n in enumerate(names)}
    return pd.DataFrame({"key": np.repeat(key, sizes), "key2": np.repeat(key2.astype(np.int32), sizes), **columns})


def repeated_windows(docs: DataFrame, window: int, gram: int, text_col: str = "text") -> DataFrame:
    """One row ``(key, key2, starts)`` per distinct text with windows that occur elsewhere, by first word.

    Windows of texts that have exact copies are left out unless they occur in
    a different text too, as :func:`remove_repeated_passages` knows them anyway.
    """
    spark = docs.sparkSession

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            runs = [anchor_runs(known.of(_words(text)), window, gram) for text in batch["text"]]
            frame = _frame(list(zip(batch["key"], batch["key2"], strict=True)), runs, ["anchor", "first", "n"])
            yield frame.assign(anchor=frame["anchor"].to_numpy(np.uint64).view(np.int64))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            keys, parts = [], []
            for key, key2, text, first, n in zip(*(batch[c] for c in ("key", "key2", "text", "first", "n")), strict=True):
                hashes = rolling_hashes(known.of(_words(text)), window)
                edges = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + n, -1)
                at = np.flatnonzero(np.cumsum(edges[:-1]))
                keys.append((key, key2))
                parts.append((at, hashes[at].view(np.int64)))
            yield _frame(keys, parts, ["at", "hash"])

    texts = docs.where(F.col(text_col).isNotNull()).select(*_key(F.col(text_col)), F.col(text_col).alias("text"))
    texts = _written(spark, texts.dropDuplicates(["key", "key2"]), "distinct-texts")
    runs = _written(spark, texts.mapInPandas(anchors, "key long, key2 int, anchor long, first int, n int"), "anchors")
    # Written tables on both sides let Spark split a join where one anchor or window is very common.
    again = _written(spark, runs.groupBy("anchor").count().where("count > 1").select("anchor"), "common-anchors")
    suspect = (
        runs.join(again, "anchor").groupBy("key", "key2").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
        .select("key", "key2", F.col("runs.first").alias("first"), F.col("runs.n").alias("n"))
    )
    counted = _written(
        spark, texts.join(suspect, ["key", "key2"]).mapInPandas(windows, "key long, key2 int, at int, hash long"), "windows"
    )
    repeated = _written(spark, counted.groupBy("hash").count().where("count > 1").select("hash"), "common-windows")
    return counted.join(repeated, "hash").groupBy("key", "key2").agg(F.collect_set("at").alias("starts"))


def remove_repeated_passages(docs: DataFrame, window: int = 35, gram: int = 12, text_col: str = "text") -> DataFrame:
    """Documents without the words covered by any window that occurs elsewhere too.

    Windows are judged on the input, so every occurrence goes, the first one
    included. Adds ``kept`` (the words left, joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed``, the maximal intervals
    ``(first, last)`` of removed words, counted from 0. All rows and columns
    stay as they are, but columns that have the new names are replaced. A null text has no words; texts shorter than a window
    lose nothing. An empty table gives an empty result.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, copies, starts in batches:
            out = []
            for text, n, at in zip(texts, copies, starts, strict=True):
                words = _words(text)
                gone = np.zeros(len(words) + 1, np.int64)
                if n > 1 and len(words) >= window:
                    gone[0], gone[-1] = 1, -1
                elif at is not None:
                    np.add.at(gone, at, 1)
                    np.add.at(gone, np.asarray(at) + window, -1)
                flags = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
                kept = b" ".join([words[i] for i in np.flatnonzero(~flags)]).decode("utf-8", "surrogatepass")
                spans = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                out.append((kept, len(words), int(flags.sum()), spans))
            yield pd.DataFrame(out, columns=["kept", "n_words", "n_removed", "removed"])

    removal = F.pandas_udf(cut, "kept string, n_words long, n_removed long, removed array<struct<first:int,last:int>>")
    others = [c for c in docs.drop("kept", "n_words", "n_removed", "removed").columns if c != text_col]
    keyed = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"), *_key(F.col(text_col)))
    copies = keyed.groupBy("key", "key2").count()
    # Written, so Spark can split the join where a text has very many copies.
    known = _written(
        docs.sparkSession,
        copies.join(repeated_windows(docs, window, gram, text_col), ["key", "key2"], "left").where("count > 1 or starts is not null"),
        "repeated-starts",
    )
    return (
        keyed.join(known, ["key", "key2"], "left")
        .select("row", "text", removal(F.col("text"), F.coalesce("count", F.lit(1)), "starts").alias("r"))
        .select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c in (text_col, *others)], "r.*")
    )
