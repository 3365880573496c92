"""Drop lines whose template recurs across documents.

Lines are parsed like log messages by a tree of fixed depth: the first level
is the number of words, the next ones are the leading words, with a wildcard
for any word that holds a digit. Where more lines agree without them, one or all
of the leading words become wildcards and the next word takes their place, so
a name at the beginning does not hide a template. Within a leaf, lines are compared word by
word. How common a word is says nothing alone: an author's name may be on
thousands of pages. So a line's words are ranked by how many texts of the leaf
have them at the same position, and the most common ones, as many as have to
be alike, are its template. Lines whose template occurs in enough documents
are dropped.

A frequent template can lend its words to a rarer one in the same leaf and
blur it. So the lines found are taken out and the others ranked again, until
no more are found.

All of it runs on DataFrame functions. Only lines in leaves that enough
documents share are compared, and only hashes of those are shuffled. Most such
leaves agree in their leading words by chance; they are set aside before their
lines are taken apart into words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import BREAKS
from tessera.sources.scratch import write_scratch

WILDCARD = "<*>"
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Bits that mark the texts with dropped lines; with more texts than that, more of the others are shuffled too.
MARKS = 1 << 25


def _text_key(text: Column) -> Column:
    """Identifies a text by 96 bits, so that exact copies are handled once."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _parsed_lines(docs: DataFrame, text_col: str, leading: int) -> DataFrame:
    """One row ``(key, at, n, leaves, line)`` per line with words; numbers in ``line`` are masked.

    ``leaves`` are the places a line may take in the tree, those with fewer wildcards first.
    """
    # The key is taken before the lines are exploded, or each line would hash its whole text again.
    texts = docs.where(F.col(text_col).isNotNull()).select(_text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    lines = texts.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.btrim("line", F.lit(BREAKS)) != "")
    trimmed = F.btrim("line", F.lit(BREAKS))
    # Looking for a digit is far cheaper than the replacement, and most lines have none.
    masked = F.when(trimmed.rlike("[0-9]"), F.regexp_replace(trimmed, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)).otherwise(trimmed)
    tokens = lines.select("key", "at", masked.alias("line")).withColumn("t", F.split("line", WORD_BREAK))
    # Leading words in full, then with a wildcard for each one in turn, then for all; k is the number of the place.
    alone = [[i for i in range(leading + 1) if i != gone] for gone in range(leading - 1, -1, -1)]
    places = [list(range(leading)), *alone, [leading, leading + 1]]
    leaves = [F.xxhash64(F.lit(k), F.size("t"), *[F.get("t", F.lit(i)) for i in place]) for k, place in enumerate(places)]
    return tokens.select("key", "at", F.size("t").alias("n"), F.array(*leaves).alias("leaves"), "line")


def _candidates(parsed: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """Lines of common leaves: one row ``(key, line, leaf, n, words, at, rows)`` per distinct text and line.

    Of the leaves a line may take, it goes to the one that most lines could share with it.
    """
    long = parsed.where(F.col("n") >= min_words)
    # Written tables on both sides let Spark split a join where one leaf or line is very common.
    places = long.select("key", "at", "n", "line", F.posexplode("leaves").alias("place", "leaf"))
    leaves = write_scratch(places.groupBy("leaf").count().where(F.col("count") >= min_docs), "common-leaves")
    hashes = F.transform(F.split("line", WORD_BREAK), lambda word: F.hash(word))
    lines = places.join(leaves, "leaf").select("key", "at", F.struct((-F.col("count")).alias("size"), "place", "leaf").alias("leaf"), "n", hashes.alias("words"))
    return write_scratch(
        lines.withColumn("line", F.xxhash64("words")).groupBy("key", "line")
        .agg(F.min("leaf").alias("leaf"), *[F.first(c).alias(c) for c in ("n", "words")], F.collect_set("at").alias("at"))
        .select("key", "line", "leaf.leaf", "n", "words", "at", F.size("at").alias("rows")),
        "lines",
    )


def leaves_with_parts(lines: DataFrame, min_docs: int) -> DataFrame:
    """The leaves in which part of a line recurs in ``min_docs`` texts; no other leaf can hold a template.

    A template leaves ``n - alike`` words of a line open. Cut into one part more
    than that, every line of the template has a part without an open word. The
    words of a part lie far apart, since neighbours often agree by chance.
    """
    open_words = F.col("n") - F.col("alike")
    parts = F.transform(
        F.sequence(F.lit(0), open_words),
        lambda part: F.xxhash64(part, F.filter("words", lambda _, at: at % (open_words + 1) == part)),
    )
    return (
        lines.select("leaf", "docs", F.explode(parts).alias("part")).groupBy("leaf", "part")
        .agg(F.sum("docs").alias("all")).where(F.col("all") >= min_docs).select("leaf").distinct()
    )


def _recurring_lines(lines: DataFrame, min_docs: int, similarity: float) -> DataFrame | None:
    """The lines ``(line, template)`` whose template occurs in at least ``min_docs`` texts; None if there are none."""
    alike = F.ceil(F.col("n") * F.when(F.col("n") < 6, 1.0).otherwise(similarity) - 1e-9).cast("int")
    left = lines.groupBy("line").agg(
        *[F.first(c).alias(c) for c in ("leaf", "n", "words")], F.count("*").alias("docs")
    ).withColumn("alike", alike)
    left = write_scratch(left, "common-lines")
    left = left.join(write_scratch(leaves_with_parts(left, min_docs), "leaves-with-parts"), "leaf", "left_semi")
    found: list[DataFrame] = []
    while True:
        left = write_scratch(left, "lines-left")
        values = left.select("line", "leaf", "alike", "docs", F.posexplode("words").alias("g", "word"))
        common = write_scratch(
            values.groupBy("leaf", "g", "word").agg(F.sum("docs").alias("all")).where(F.col("all") >= min_docs), "common-words"
        )
        ranked = (
            values.join(common, ["leaf", "g", "word"]).groupBy("line", "leaf", "alike")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("all")).alias("all"), "g", "word"))).alias("fixed"))
            .where(F.size("fixed") >= F.col("alike"))
        )
        templates = write_scratch(
            ranked.select("line", F.xxhash64("leaf", "alike", F.slice("fixed", F.lit(1), F.col("alike"))).alias("template")), "templates"
        )
        recurring = (
            lines.select("key", "line").join(templates, "line").groupBy("template")
            .agg(F.count_distinct("key").alias("all")).where(F.col("all") >= min_docs).select("template")
        )
        now = write_scratch(templates.join(recurring, "template").select("line", "template"), "recurring-lines")
        if now.isEmpty():
            return reduce(DataFrame.unionAll, found) if found else None
        found.append(now)
        # A word only gets rarer, so a line without enough common ones now has no template later either.
        left = left.join(templates, "line", "left_semi").join(now, "line", "left_anti")


def _without_copied_lines(parsed: DataFrame, lines: DataFrame, recurring: DataFrame, min_docs: int, copied: float) -> DataFrame:
    """The lines of ``recurring`` that still occur in ``min_docs`` texts if near copies count as one text.

    A text with more than ``copied`` of its lines and words in recurring lines
    may be a near copy. Such texts count as one if their lowest template is the
    same, which is likely in proportion to what they share.
    """
    hits = write_scratch(lines.select("key", "line", "n", "rows").join(recurring, "line"), "recurring-places")
    shared = hits.groupBy("key").agg(
        F.sum("rows").alias("lines"), F.sum(F.col("rows") * F.col("n")).alias("words"), F.min("template").alias("lowest")
    )
    whole = parsed.groupBy("key").agg(F.count("*").alias("all_lines"), F.sum("n").alias("all_words"))
    copies = write_scratch(
        shared.join(whole, "key").where((F.col("lines") > F.col("all_lines") * copied) & (F.col("words") > F.col("all_words") * copied))
        .select("key", F.struct(F.col("lowest").alias("a"), F.lit(0).alias("b")).alias("group")),
        "near-copies",
    )
    kept = (
        hits.join(copies, "key", "left").groupBy("template")
        .agg(F.count_distinct(F.coalesce("group", "key")).alias("all")).where(F.col("all") >= min_docs).select("template")
    )
    return recurring.join(kept, "template").select("line")


def _marked(keys: DataFrame) -> DataFrame:
    """A bit for each text of ``keys``, in rows ``block, bits`` that are never more than MARKS allows."""
    place = _mark(F.col("key"))
    return (
        keys.select(F.bitmap_bucket_number(place).alias("block"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def _mark(key: Column) -> Column:
    return F.pmod(key["a"], F.lit(MARKS)) + 1


def _is_marked(key: Column) -> Column:
    """Whether the bit of a text is set in the ``bits`` of its block; a few texts share the bit of another."""
    bit = F.bitmap_bit_position(_mark(key))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_words: int = 3,
    similarity: float = 0.7,
    copied: float = 0.5,
    leading: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Documents without the lines that many of them share; adds ``lines`` and ``dropped_lines``.

    A line goes if its template occurs in ``min_docs`` different texts. The
    template's fixed words must make up ``similarity`` of the line, or all of
    it below six words. Lines of fewer than ``min_words`` words stay.

    Exact copies of a text count once, and so do near copies: texts that share
    more than ``copied`` of their lines and words. So what only copies of one
    page have in common stays, for near-duplicate removal to judge, while
    boilerplate goes from every text, however little is left of it. A null
    text stays null, with 0 lines. Every row stays, repeated ones too, and no
    column but the text changes; columns that have the new names are replaced.
    """
    parsed = write_scratch(_parsed_lines(docs, text_col, leading), "parsed-lines")
    candidates = _candidates(parsed, min_docs, min_words)
    recurring = _recurring_lines(candidates, min_docs, similarity)
    if recurring:
        recurring = _without_copied_lines(parsed, candidates, recurring, min_docs, copied)
    # Written, so Spark can split the join where a text has very many copies.
    drops = write_scratch(
        (candidates.join(recurring, "line") if recurring else candidates.limit(0))
        .select("key", F.explode("at").alias("at"))
        .groupBy("key")
        .agg(F.collect_set("at").alias("drop")),
        "dropped-lines",
    )
    kept = docs.drop("lines", "dropped_lines").columns
    whole = F.col("row")[text_col]
    lines = F.split(whole, "\n")
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("drop", i)), "\n")
    changed = F.col("rest").isNotNull()
    # Most texts lose nothing. Only those that may lose lines are shuffled to meet them.
    keyed = docs.select(F.struct("*").alias("row"), _text_key(F.col(text_col)).alias("key"))
    marks = F.broadcast(write_scratch(_marked(drops), "marks"))
    keyed = keyed.join(marks, F.bitmap_bucket_number(_mark(F.col("key"))) == F.col("block"), "left").withColumn("marked", _is_marked(F.col("key")))
    met = keyed.where("marked").select("row", "key").join(drops, "key", "left").select("row", "drop")
    others = keyed.where("not marked").select("row", F.lit(None).cast("array<int>").alias("drop"))
    return (
        met.unionAll(others)
        .withColumn("rest", F.when(F.col("drop").isNotNull(), rest))
        .select(
            *[F.when(changed, F.col("rest")).otherwise(whole).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept],
            F.coalesce(F.size(lines), F.lit(0)).alias("lines"),
            F.when(changed, F.size("drop")).otherwise(0).alias("dropped_lines"),
        )
    )
