"""Toxicity of documents from their worst passages.

Words and their beginnings get log-odds between toxic and clean example texts,
under a Dirichlet prior in proportion to how common they are; beginnings catch
inflected and compound forms that are rare each. A linear scan over a document
finds every maximal segment in which such words crowd together. How high
segments score in clean text by chance follows an extreme-value law, whose two
parameters are fitted on the clean examples; what a segment scores beyond that
is the document's evidence, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most; the model's only sample.
MAX_EXAMPLES = 200_000
#: How sure the log-odds of the lexicon's words and beginnings must be, in standard errors.
LEAST_Z = 3.0
#: The prior: so much for every entry, and so many more dealt out by how common entries are.
LEAST_PRIOR = 0.5
PRIOR_WORDS = 1000.0
MOST_EVIDENCE = 100.0
#: Lengths of the word beginnings that are judged like words.
BEGINNINGS = range(3, 9)
CACHED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


class _Gains(dict):
    """The gain of every word seen, from the entry that tells most of a lexicon; whole words end in ``$``."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        entries = [word + "$", *(word[:k] for k in BEGINNINGS if k < len(word))]
        self[word] = out = max(self.lexicon.get(e, 0.0) for e in entries)
        return out

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        if len(self) > CACHED_WORDS:
            self.clear()
        return [(i, g) for i, g in enumerate(map(self.__getitem__, words)) if g]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    gap: float
    decay: float  # of the chance of a segment by its score
    rate: float  # of segments per word of clean text
    curve: tuple[float, float, float]

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """What the segments score beyond the best that clean text of this length reaches by chance."""
        chance = math.log(1 + self.rate * n_words)
        return min(MOST_EVIDENCE, sum(max(0.0, self.decay * s - chance) for s in scores))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(evidence) @ np.array(self.curve)))


def _features(evidence: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(evidence)), evidence > 0, np.log1p(evidence)], 1)


def segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, last word, score)`` of a text.

    ``hits`` are the words with a gain, in order; every other word costs
    ``gap``. Each candidate remembers the nearest one to its left that began
    from a lower total, so the scan takes linear time.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for at, gain in hits:
        total -= gap * (at - before - 1)
        first, low, before = at, total, at
        total += gain
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= low:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= total:
                break
            first, low = kept[k][0], kept[k][2]
            del kept[k:]
        kept.append((first, at, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in kept]


def _segments_of(text: str | None, gains: _Gains, gap: float) -> tuple[int, list[tuple[int, int, float]]]:
    words = _WORD.findall((text or "").lower())
    return len(words), segments(gains.hits(words), gap)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of either kind a word occurs; repeats within one text tell little."""
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic].update(set(_WORD.findall((text or "").lower())))
        both = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"word": both, "clean": [counts[0][w] for w in both], "toxic": [counts[1][w] for w in both]})


def _decay(gains: np.ndarray, chances: np.ndarray, gap: float) -> float:
    """The positive root of: expected ``exp(root * score)`` of a clean word = 1."""
    low, high = 0.0, 1.0
    grown = lambda x: float(chances @ np.exp(x * gains)) + (1 - chances.sum()) * math.exp(-x * gap) - 1
    while grown(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if grown(middle) < 0 else (low, middle)
    return high


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """A logistic curve by Newton's method, with a weak pull towards zero."""
    x, beta, pull = _features(evidence), np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + pull, x.T @ (n * (toxic - p)) - pull @ beta)
        beta = beta + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(beta.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents with a label of 0 or 1; other labels and null ids are ignored.

    Of more than MAX_EXAMPLES labels, those whose ids hash lowest are used, so
    the table sent to all tasks and the vocabulary of the lexicon stay small. Without examples of both kinds,
    every text gets the same probability.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("__id"), "toxic").limit(MAX_EXAMPLES)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), F.col("id") == F.col("__id")).select("text", "toxic")
    counts = (
        examples.mapInPandas(_count_words, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    )
    totals = counts.agg(F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n = [max(1, totals["clean"]), max(1, totals["toxic"])]
    prior = LEAST_PRIOR + PRIOR_WORDS * (F.col("clean") + F.col("toxic")) / sum(n)

    def log_odds(count: Column, total: int) -> Column:
        return F.log((count + prior) / (total + PRIOR_WORDS - count - prior))

    lengths = F.sequence(F.lit(BEGINNINGS[0]), F.lit(BEGINNINGS[-1]))
    beginnings = F.filter(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k)), lambda b: b != F.col("word"))
    entries = (
        counts.select(F.explode(F.array_append(beginnings, F.concat("word", F.lit("$")))).alias("entry"), "clean", "toxic")
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    odds = log_odds(F.col("toxic"), n[1]) - log_odds(F.col("clean"), n[0])
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    terms = (
        entries.select("entry", odds.alias("gain"), (odds / error).alias("z"))
        .where(F.col("z") >= LEAST_Z).toPandas()
    )
    lexicon = dict(zip(terms["entry"], terms["gain"].astype(float).round(1), strict=True))

    @F.pandas_udf("double")
    def gain(words: pd.Series) -> pd.Series:
        return words.map(_Gains(lexicon).__getitem__)

    # How often clean text gains so much from a word by chance: at most one row per tenth.
    by_chance = counts.groupBy(gain("word").alias("gain")).agg(F.sum("clean").alias("n")).where("gain > 0").toPandas()
    levels = by_chance["gain"].to_numpy(np.float64)
    chances = (by_chance["n"].to_numpy(np.float64) + 0.5) / n[0]
    # Clean text must lose on average, or chance segments would grow without end.
    gap = max(0.05, 2 * float(chances @ levels))
    decay = _decay(levels, chances, gap) if len(levels) else 1.0

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = _Gains(lexicon)
        for batch in batches:
            found = [_segments_of(t, gains, gap) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "n": [k for k, _ in found], "scores": [[s for _, _, s in segs] for _, segs in found],
            })

    scanned = examples.mapInPandas(scan, "toxic int, n long, scores array<double>").checkpoint()
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    clean = scanned.where("toxic = 0").agg(
        F.sum((F.size("scores") > 0).cast("int")).alias("hit"), F.sum(F.col("n") * F.exp(-decay * best)).alias("expected")
    ).first()
    rate = max(clean["hit"] or 0, 0.5) / max(clean["expected"] or 0.0, 1.0)
    model = ToxicityModel(lexicon, gap, decay, rate, (0.0, 0.0, 0.0))

    @F.pandas_udf("double")
    def evidence(n: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([round(model.evidence(k, list(s)), 1) for k, s in zip(n, scores, strict=True)], dtype="float64")

    bins = scanned.groupBy(evidence("n", "scores").alias("evidence"), "toxic").count().toPandas()
    if bins["toxic"].nunique() < 2:
        return model
    curve = _fit_curve(*(bins[c].to_numpy(np.float64) for c in ("evidence", "toxic", "count")))
    return ToxicityModel(lexicon, gap, decay, rate, curve)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (probability that the text is toxic) and its significant ``passages``.

    Passages are ``(first, last, score)`` by word, counted from 0. A null text
    counts as empty; texts without any telling word get the score of those.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gains = _Gains(model.lexicon)
        for texts in batches:
            evidence, passages = [], []
            for text in texts:
                n, found = _segments_of(text, gains, model.gap)
                evidence.append(model.evidence(n, [s for _, _, s in found]))
                passages.append([{"first": a, "last": b, "score": s} for a, b, s in found if model.evidence(n, [s]) > 0])
            yield pd.DataFrame({"score": model.probability(np.array(evidence)), "passages": passages})

    return F.pandas_udf(score, "score double, passages array<struct<first:int,last:int,score:double>>")(text)
