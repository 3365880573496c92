"""Accept or reject pages by their URLs: by rules first, else by path templates.

The pages that rules decide serve as labelled examples. Per host, a tree of
path segments is generalised into templates: segments with digits and rare
ones among many siblings become wildcards, and so do branches whose share of
blocked examples does not differ from that of their siblings. A template is
rejected if most of its examples are blocked. Few examples count little: the
share is smoothed towards that of the same path shape on all hosts, and that
towards the share of all examples.

All of it runs on DataFrame functions. The trees are built from counts per
host and path shape, not from single pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment is variable if it has so many siblings and no more than its share of the pages.
MANY_SIBLINGS = 20
#: Branches differ if their blocked shares are this many standard errors apart.
DIFFERENT = 1.96
#: Examples that the more general share counts for.
SMOOTHING = 4.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment, as written; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """The longest rule ``(verdict, host, path)`` that fits, as a struct of its text and verdict."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | F.endswith(host, F.lit("." + on))) & F.startswith(path, F.lit(below))
        out = F.when(fits, F.struct(F.lit(on + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` to counts per host and shape."""
    parts = F.split("shape", "/")
    branches = shapes.select(
        "host", "shape", "pages", "known", "blocked", F.posexplode(parts).alias("at", "segment"), parts.alias("parts")
    ).withColumn("above", F.array_join(F.slice("parts", 1, F.col("at")), "/")).drop("parts")
    sums = [F.sum(c).alias(c) for c in ("pages", "known", "blocked")]
    children = branches.groupBy("host", "above", "at", "segment").agg(*sums)
    parents = children.groupBy("host", "above", "at").agg(
        F.count("*").alias("siblings"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "known", "blocked")]
    )
    own = (F.col("blocked") + 1) / (F.col("known") + 2)
    rest_known = F.col("all_known") - F.col("known")
    rest = (F.col("all_blocked") - F.col("blocked") + 1) / (rest_known + 2)
    error = F.sqrt(own * (1 - own) / (F.col("known") + 2) + rest * (1 - rest) / (rest_known + 2))
    rare = (F.col("siblings") > MANY_SIBLINGS) & (F.col("pages") * F.col("siblings") <= F.col("all_pages"))
    alike = (F.col("siblings") > 1) & (F.abs(own - rest) <= DIFFERENT * error)
    general = children.join(parents, ["host", "above", "at"]).select(
        "host", "above", "at", "segment", F.when(rare | alike, "*").otherwise(F.col("segment")).alias("general")
    )
    named = (
        branches.join(general, ["host", "above", "at", "segment"])
        .groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct("at", "general"))).alias("g"))
        .select("host", "shape", F.array_join("g.general", "/").alias("template"))
    )
    return shapes.join(named, ["host", "shape"])


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], most_blocked: float = 0.5, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` to pages.

    ``rules`` is a short list of ``(verdict, host, path)`` with verdict
    ``allow`` or ``block``. A rule fits its host and all hosts below it, if the
    path starts with the rule's; of several, the longest decides. Other pages
    are blocked if their template's smoothed share of blocked examples is above
    ``most_blocked``. Without any examples, that share is 0.

    Null URLs and those without ``://`` have an empty host and path and are
    judged as one template. Every row stays, repeated ones too; columns of the
    same names as the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict", "template", "blocked_share")
    judged = (
        pages.select(F.struct("*").alias("page"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        .withColumn("found", _first_rule(rules, F.col("host"), F.col("path")))
        .withColumn("shape", F.regexp_replace("path", r"[^/]*\d[^/]*", "*"))
    )
    shapes = judged.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("found").alias("known"), F.count_if(F.col("found.verdict") == "block").alias("blocked")
    ).checkpoint()
    total = shapes.agg(F.sum("known"), F.sum("blocked")).first()
    overall = total[1] / total[0] if total[0] else 0.0

    def smoothed(blocked: str, known: str, towards: Column) -> Column:
        return (F.col(blocked) + SMOOTHING * towards) / (F.col(known) + SMOOTHING)

    templates = _templates(shapes).checkpoint()
    everywhere = shapes.groupBy("shape").agg(F.sum("blocked").alias("b"), F.sum("known").alias("k")).select(
        "shape", smoothed("b", "k", F.lit(overall)).alias("usual")
    )
    here = templates.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("known").alias("k"))
    verdicts = (
        templates.select("host", "shape", "template").join(here, ["host", "template"]).join(everywhere, "shape")
        .select("host", "shape", "template", smoothed("b", "k", F.col("usual")).alias("blocked_share"))
    )
    learned = F.when(F.col("blocked_share") > most_blocked, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"]).select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in added],
        "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "template", "blocked_share",
    )
