"""Mixing, line templates, repeated passages and packing, held against plain versions on small rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import line_templates, repeats
from tessera.llm.line_templates import drop_recurring_lines, leaves_with_parts
from tessera.llm.mixing import mix_sources, repeat_documents
from tessera.llm.packing import default_tokenizer, encoding, pack_sequences, plan_fillings, token_ids, token_pieces
from tessera.llm.repeats import remove_repeated_passages, rolling_hashes
from tessera.llm.words import word_count, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "a\x0bb\x0cc  d\r\n", "é x 　y", "w " * 40000, "<|endoftext|> it's  \n\n x  1234 ünïcode z \U0001f600\x1c."]


def test_words_are_split_at_ascii_breaks_only(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    for text, n, found in rows.select("text", word_count(F.col("text")), words(F.col("text"))).collect():
        assert found == WORD.findall(text or "") and n == len(found)


def plain_targets(sizes, most=3):
    """Raise one capped source after another until none is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_ = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / open_ for s in names}
        more = {s for s in names if s not in capped and target[s] > most * sizes[s]}
        if not more:
            return target
        capped |= more


def mixed_rows():
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", "ä", None]), rng.choice([1, 7, 7, 7, 30, 400])) for i in range(600)]
    return rows + [(1000 + i, "hot", 50) for i in range(900)] + [(1, "a", 7), (1, "a", 7), (None, "b", None), (None, "tiny", 2), (5, "empty", 0)]


def test_sources_reach_their_targets(spark):
    docs = spark.createDataFrame(mixed_rows(), "doc_id long, source string, size long").repartition(5)
    out = mix_sources(docs).toPandas()
    assert len(out) == docs.count()
    sizes = defaultdict(int)
    for _, source, size in mixed_rows():
        sizes[source] += size or 0
    wanted = plain_targets(dict(sizes))
    assert wanted["tiny"] == 6
    for source, part in out.groupby(out["source"].fillna("none")):
        source = None if source == "none" else source
        assert part["target"].tolist() == pytest.approx([wanted[source]] * len(part))
        assert (part["source_size"] == sizes[source]).all()
        assert (part["copies"] * part["size"].fillna(0)).sum() == pytest.approx(wanted[source], abs=max(25, 0.005 * wanted[source]))
    assert out["copies"].between(0, 3).all()
    again = mix_sources(docs.repartition(3)).toPandas()
    counts = lambda frame: Counter(map(str, frame[["doc_id", "source", "size", "copies"]].itertuples(index=False)))
    assert counts(out) == counts(again)


def test_mix_keeps_other_columns_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x"), (2, "b", 5, None)], "doc_id long, source string, size long, rate string")
    out = mix_sources(docs)
    assert out.columns == ["doc_id", "source", "size", "rate", "source_size", "target", "copies"]
    assert repeat_documents(out).count() == out.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_lines_that_only_begin_alike_are_not_compared_by_word(spark):
    # Leaf 1 shares two words of ten by chance, leaf 2 all but three that differ from line to line.
    rows = [(1, 10, 7, 1, [1, 2, *range(100 * r, 100 * r + 8)]) for r in range(1, 40)]
    rows += [(2, 10, 7, 1, [1, 2, 3, 100 * r, 5, 6, 101 * r, 8, 9, 102 * r]) for r in range(1, 11)]
    lines = spark.createDataFrame(rows, "leaf long, n int, alike int, docs long, words array<int>")
    assert [r.leaf for r in leaves_with_parts(lines, 10).collect()] == [2]
    assert leaves_with_parts(lines, 11).count() == 0


def test_lines_of_a_recurring_template_go(spark):
    prose = lambda i: " ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=25))
    rows = [(i, f"{prose(i)}\nPage {i} of the user guide for model\n{prose(-i - 1)}\n\nshort") for i in range(12)]
    copies = [(100 + i, "the same report was copied\nword by word to many places") for i in range(12)]
    near = [(200 + i, f"{prose(999)}\n{prose(998)}\nedited by {prose(3000 + i)}") for i in range(12)]
    odd = [(300, None), (301, ""), (302, "\n\n"), (None, f"{prose(77)}\nPage 77 of the user guide for model")]
    docs = spark.createDataFrame([(*r, "x") for r in rows + copies + near + odd], "doc_id long, text string, leaf string").repartition(4)
    out = drop_recurring_lines(docs, min_docs=10)
    assert out.columns == ["doc_id", "text", "leaf", "lines", "dropped_lines"]
    found = {r.doc_id: r for r in out.collect()}
    for i, text in rows:
        assert found[i].text == "\n".join(line for line in text.split("\n") if not line.startswith("Page"))
        assert (found[i].lines, found[i].dropped_lines) == (5, 1)
    for i, text in copies + near + odd[:3]:
        assert found[i].text == text and found[i].dropped_lines == 0
    assert found[300].lines == 0 and found[None].text == prose(77)
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def letters(seed, n):
    return " ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=n))


def test_frequent_values_of_a_variable_field_do_not_split_a_template(spark):
    names = lambda kind, k: [kind + a + b for a in "abcdef" for b in "ghijkl"][:k]
    # Made-up notices: each author and section is on 30 pages, each pair of them on one; the weekly site is rarer.
    daily = [f"Posted by {a} in {s} on our daily site" for a in names("au", 30) for s in names("se", 30)]
    weekly = [f"Posted by {a} in {s} on our weekly site" for a, s in zip(names("au", 30), names("se", 30), strict=True)]
    one_text = "\n".join(f"Chapter {a} of this long book" for a in names("ch", 30))
    docs = spark.createDataFrame([(i, f"{letters(i, 40)}\n{line}") for i, line in enumerate(daily + weekly)] + [(-1, one_text)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found.pop(-1) == one_text
    assert found == {i: letters(i, 40) for i in range(len(daily + weekly))}


def test_names_at_the_beginning_do_not_hide_a_template(spark):
    # Made-up bylines: most authors are on one page, two are on many.
    names = [a + b for a in "abcdefgh" for b in "ijklmnop"] + ["mary"] * 15 + ["paul"] * 9
    lines = [f"By {name} staff writer for the daily news desk in town" for name in names] + [f"{name} wrote this for the weekly paper" for name in names[:64]]
    rows = [(i, f"{letters(i, 60)}\n{line}") for i, line in enumerate(lines)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: letters(i, 60) for i in range(len(lines))}


def test_columns_with_the_new_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "one two", "a", "b", 5, 6, 7, 8, 9, 3)], "doc_id long, text string, source string, target string, copies int, lines int, dropped_lines int, kept int, n_words int, size int")
    assert drop_recurring_lines(docs).columns == ["doc_id", "text", "source", "target", "copies", "kept", "n_words", "size", "lines", "dropped_lines"]
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "lines", "dropped_lines", "kept", "n_words", "size", "source_size", "target", "copies"]
    out = remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "source", "target", "copies", "lines", "dropped_lines", "size", "kept", "n_words", "n_removed", "removed"]
    assert out.first().text == out.first().kept == "one two"


def test_long_lines_may_differ_in_words_far_apart(spark):
    # A made-up notice of 24 words; its 3 names are far apart.
    notice = "This page was written by {} for the readers of our site and checked by {} before it went to {} for last reading"
    assert len(notice.split()) == 24
    rows = [(i, f"{letters(i, 60)}\n{notice.format(f'au{c}', f'ch{c}', f're{c}')}") for i, c in enumerate("abcdefghijkl")]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: letters(i, 60) for i in range(12)}


def test_boilerplate_goes_from_short_pages_and_stays_in_copies(spark):
    footer = "All rights reserved by the owners of this site and their many partners"
    # Made-up pages: long ones, short ones that are mostly footer, and copies of one report with an edited line each.
    long = {i: letters(i, 60) for i in range(12)}
    short = {100 + i: f"only {letters(i, 3)}" for i in range(5)}
    report = [letters(500 + k, 30) for k in range(20)]
    edited = {200 + i: "\n".join([*report[:i], letters(600 + i, 30), *report[i + 1 :]]) for i in range(20)}
    rows = [(i, f"{text}\n{footer}") for i, text in (long | short | edited).items()] + [(300, footer)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == long | short | edited | {300: ""}


def plain_removal(texts, window):
    """Word positions covered by windows that start at two places or more."""
    starts = defaultdict(list)
    for i, text in texts.items():
        found = WORD.findall(text or "")
        for at in range(len(found) - window + 1):
            starts[tuple(found[at : at + window])].append((i, at))
    gone = defaultdict(set)
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                gone[i].update(range(at, at + window))
    return gone


def check_removal(docs, texts, window, gram):
    gone = plain_removal(texts, window)
    assert any(gone.values())
    for r in remove_repeated_passages(docs, window, gram).collect():
        found = WORD.findall(texts[r.doc_id] or "")
        assert r.kept == " ".join(w for i, w in enumerate(found) if i not in gone[r.doc_id])
        assert (r.n_words, r.n_removed) == (len(found), len(gone[r.doc_id]))
        spans = [(s["first"], s["last"]) for s in r.removed]
        assert {i for a, b in spans for i in range(a, b + 1)} == gone[r.doc_id]
        assert all(b + 1 < c for (_, b), (c, _) in zip(spans, spans[1:], strict=False))


def test_repeated_windows_go_everywhere(spark):
    rng = random.Random(1)
    few = lambda n: " ".join(rng.choices("xyz", k=n))
    passage = few(20)
    texts = {i: f"{few(rng.randint(0, 30))} {passage[: rng.randint(5, 39)]}  {few(9)}\n" for i in range(40)}
    texts |= {50: "a " * 30, 51: "b a a a a a a a a c", 52: None, 53: "", 54: "only once here", 55: texts[1], 56: texts[1], 57: "É" + texts[2]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    check_removal(docs, texts, 7, 3)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_exact_copies_are_searched_once(spark, monkeypatch):
    sizes, write = defaultdict(list), repeats._written

    def counting(session, rows, name):
        out = write(session, rows, name)
        sizes[name].append(out.count())
        return out

    monkeypatch.setattr(repeats, "_written", counting)
    text, other = letters(1, 600), letters(2, 100) + " " + letters(1, 50)
    for copies in (1, 40):
        docs = spark.createDataFrame([(i, text) for i in range(copies)] + [(-1, other)], "doc_id long, text string").repartition(4)
        gone = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
        assert gone == {i: 50 if copies == 1 else 600 for i in range(copies)} | {-1: 50}
    assert sizes and all(one == many for one, many in sizes.values())


def test_repeated_windows_of_the_documents_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    check_removal(docs, {r.doc_id: r.text for r in docs.collect()}, 35, 12)


def test_rolling_hash_is_the_polynomial():
    values = np.random.default_rng(0).integers(0, 1 << 63, 50).astype(np.uint64)
    for length in (1, 2, 7, 35, 50, 51):
        plain = [sum(int(v) * 0x9E3779B97F4A7C15 ** (length - 1 - k) for k, v in enumerate(values[i : i + length])) % (1 << 64) for i in range(51 - length)]
        assert rolling_hashes(values, length).tolist() == plain


def test_ids_equal_those_of_the_tokenizers_library(sf01, spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    signs = ["a", "'s", " ", "\n", "\t", " ", "　", "\x1c", "\x85", "1", "é", ".", "'", "<|endoftext|>", "\U0001f600", "́"]
    texts = [t or "" for t in ODD_TEXTS] + [" " * 2_000_000 + "b", "\n" * 100_000 + "<|endoftext|>" + "\t" * 100_001 + "a", "ab" * 50_000] + ["".join(rng.choices(signs, k=30)) for _ in range(500)]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").limit(200).collect()]
    for text in texts:
        assert token_ids(encoding(default_tokenizer()), text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_fillings_hold_every_piece_and_few_are_needed():
    rng = np.random.default_rng(4)
    for lengths in ([100], [60, 60, 60], list(range(1, 101)), (rng.gamma(2, 15, 20000).astype(int) % 100 + 1).tolist(), [51] * 30 + [49] * 10):
        plan = plan_fillings(dict(Counter(lengths)), 100)
        assert all(sum(filling) <= 100 for filling in plan)
        assert sum((Counter({length: n * k for length, k in Counter(filling).items()}) for filling, n in plan.items()), Counter()) == Counter(lengths)
        least = max(-(-sum(lengths) // 100), sum(length > 50 for length in lengths))
        assert sum(plan.values()) <= least * 1.01 + 1
    assert not plan_fillings({}, 100)


def test_few_lengths_need_no_more_sequences_than_their_bound():
    # Two kinds of sequences, 1032 + 521 + 491 and 2 * 531 + 2 * 491, hold everything.
    assert plan_fillings({1032: 600, 531: 600, 521: 600, 491: 1200}, 2048).total() == 900


def fewest_sequences(lengths, capacity):
    """The least number of sequences, by trying every way to place the pieces from long to short."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            k = rooms.index(room)
            place(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1 :])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_small_sets_of_pieces_are_packed_as_well_as_can_be():
    rng, more = random.Random(5), 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        more += plan_fillings(dict(Counter(lengths)), 20).total() - fewest_sequences(lengths, 20)
    assert more <= 1


def test_packed_tokens_read_back_as_the_texts(spark):
    texts = {i: t for i, t in enumerate(ODD_TEXTS)} | {i: "word and another " * (i % 97) for i in range(100, 400)}
    docs = spark.createDataFrame([*texts.items(), (0, None), (None, "no id")], "doc_id long, text string").repartition(3)
    out = pack_sequences(token_pieces(docs, default_tokenizer(), capacity=64), capacity=64).toPandas()
    pieces = defaultdict(list)
    for r in out.sort_values(["doc_id", "piece"]).itertuples():
        pieces[r.doc_id].append(r)
    for i, text in texts.items():
        if i:
            assert b"".join(r.tokens for r in pieces[i]) == np.array([*token_ids(encoding(default_tokenizer()), text or ""), 0], "<u4").tobytes()
            assert [r.start for r in pieces[i]] == np.cumsum([0] + [r.length for r in pieces[i]])[:-1].tolist()
            assert all(r.length == 64 for r in pieces[i][1:])
    assert len(pieces[0]) == 2 and out["doc_id"].isna().sum() == 1
    for _, part in out.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert part["offset"].tolist() == np.cumsum([0, *part["length"]])[:-1].tolist() and part["length"].sum() <= 64
    assert out["sequence_id"].nunique() <= out["length"].sum() / 64 * 1.02 + 1
    assert pack_sequences(token_pieces(docs.limit(0), default_tokenizer())).count() == 0


def test_packing_keeps_columns_and_replaces_those_it_adds(spark):
    pieces = spark.createDataFrame([(5, "a", "b", 1, "c"), (6, "d", "e", 2, "f")], "length int, row string, place string, offset int, part string")
    out = pack_sequences(pieces, capacity=11)
    assert out.columns == ["length", "row", "place", "part", "sequence_id", "offset"]
    assert {(r.row, r.place, r.part) for r in out.collect()} == {("a", "b", "c"), ("d", "e", "f")}


def test_checksum_of_tokens(spark):
    docs = spark.createDataFrame([(1, "hello there")], "doc_id long, text string")
    row = token_pieces(docs, default_tokenizer()).select("tokens", F.crc32("tokens")).first()
    assert row[1] == zlib.crc32(row[0])


def test_texts_that_lose_lines_are_told_from_most_others(spark):
    keys = spark.range(2000).select("id", line_templates._text_key(F.col("id").cast("string")).alias("key"))
    marks = line_templates._marked(keys.where("id < 1000"))
    place = F.bitmap_bucket_number(line_templates._mark(F.col("key")))
    marked = keys.join(marks, place == F.col("block"), "left").where(line_templates._is_marked(F.col("key")))
    assert marked.where("id < 1000").count() == 1000
    assert marked.where("id >= 1000").count() < 10
