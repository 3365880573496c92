"""The pipeline over a small folder of tables with odd rows in it."""

import random

import numpy as np

import corpus_pipeline
from tessera.llm.packing import default_tokenizer, encoding


def test_stages_over_odd_rows(spark, scratch):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rng.choices(letters, k=6)) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    # Made-up texts: every seventh is toxic by one made-up word, every third ends in the same line.
    rows = [(i, prose(40) + (" vilewort" * 3 if i % 7 == 0 else "") + ("\n" + prose(40) + "\nprinted with the demo version" if i % 3 == 0 else ""), "en", f"s{i % 4}") for i in range(300)]
    rows += [(1000 + i, rows[1][1], None, "s1") for i in range(20)] + [(2000, None, None, None), (2001, "", "en", None), (2001, "", "en", None), (None, prose(50), "en", "s2")]
    # The last columns have names that the stages use for their own.
    own = ["toxic", "lines", "size", "copies", "target", "print", "key", "row"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in own)
    docs = spark.createDataFrame([(*r, len(r[1] or ""), *range(len(own))) for r in rows], schema)
    labels = spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(300)] + [(5000, None, None)], "doc_id long, quality int, toxic int")
    folder = f"{scratch}/pipeline-tables"
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    after, current = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/pipeline-{name.replace(' ', '-')}"
        out = stage(spark, current, folder)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(path)
        current = spark.read.parquet(path)
        after[name] = current.collect()

    ids = {name: [r["doc_id"] for r in kept] for name, kept in after.items()}
    assert not any(i is not None and i < 300 and i % 7 == 0 for i in ids["toxicity"])
    assert len(ids["toxicity"]) == len(rows) - 43
    assert len(ids["line dedup"]) == len(ids["toxicity"])
    assert not any("demo version" in (r["text"] or "") for r in after["line dedup"])
    assert all(r["n_chars"] == len(r["text"] or "") for r in after["line dedup"])
    kept = ids["near-duplicates"]
    assert 1 in kept and not any(i and 1000 <= i < 1020 for i in kept)
    assert kept.count(None) == 1 and len([i for i in kept if i and i >= 2000]) == 1
    assert {i for i in kept if i is not None and i < 300} == {i for i in range(300) if i % 7}
    tokens = sum(len(encoding(default_tokenizer()).encode_ordinary(r["text"] or "")) + 1 for r in after["source mix"])
    assert sum(r["length"] for r in after["packing"]) == tokens
    assert len({r["sequence_id"] for r in after["packing"]}) == int(np.ceil(tokens / 2048))
