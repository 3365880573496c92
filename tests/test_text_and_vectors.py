"""Literal cases for line splitting, number parsing, text reading and vector products."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import is_number, split_fields
from tessera.operators.lines import parse_matrix_lines, parse_packed_lines, parse_pair_lines


def _lines(spark, texts, dataset="d", indexed=None):
    rows = [(dataset, "f", k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "dataset string, file string, line_no long, line string")
    if indexed is not None:
        df = df.withColumn("indexed", F.lit(indexed))
    return df


def test_split_drops_only_trailing_empty_fields(spark):
    df = spark.createDataFrame([("1\t2\t\t",), ("1\t\t2",), ("",), ("\t",), ("a\r",)], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["1", "2"], ["1", "", "2"], [], [], ["a\r"]]


def test_number_grammar(spark):
    good = ["1", "-2.5", "+.5", "1.", "3e5", "-1.2E-3", " 4\r", "NaN", "Infinity", "-Infinity"]
    bad = ["", "a", "1d", "inf", "nan", "0x10", "1e", "--1", "1 2", "NA"]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    got = [r[0] for r in df.select(is_number("s")).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize(
    "line,valid,x,y",
    [
        ("2\t3\tjunk", True, 2.0, 3.0),
        ("2", False, None, None),
        ("a\t1", False, None, None),
        ("", False, None, None),
        ("\t1", False, None, None),
        (" 2\t 3\r", True, 2.0, 3.0),
    ],
)
def test_pair_line_validity(spark, line, valid, x, y):
    row = parse_pair_lines(_lines(spark, [line])).first()
    assert (row["valid"], row["x"], row["y"]) == (valid, x, y)


def test_packed_position_spans_files_and_skips_copies(spark):
    rows = [("d", "b", 0, "1\t1"), ("d", "a", 1, "2\t2"), ("d", "a", 0, "3\t3"), ("d", "a", 0, "3\t3"), ("e", "c", 5, "4\t4")]
    df = spark.createDataFrame(rows, "dataset string, file string, line_no long, line string")
    got = sorted((r["dataset"], r["pos"], r["a"][0]) for r in parse_packed_lines(df).collect())
    assert got == [("d", 0, 3.0), ("d", 1, 2.0), ("d", 2, 1.0), ("e", 0, 4.0)]


def test_indexed_matrix_line(spark):
    row = parse_matrix_lines(_lines(spark, ["7\t1.5\t2.5"], indexed=True)).first()
    assert (row["i"], row["row_values"], row["valid"]) == (7, [1.5, 2.5], True)
    bad = parse_matrix_lines(_lines(spark, ["x\t1", "1\tNaN"], indexed=True)).collect()
    assert [r["valid"] for r in bad] == [False, False]


def test_table_writers(spark, sf001, scratch):
    from tessera.plans import ctr

    labels = os.path.join(scratch, "labelled")
    ctr.write_labelled_impressions(spark, sf001, labels)
    assert spark.read.parquet(labels).count() == ctr.label_impressions(spark, sf001).count()
    enriched = os.path.join(scratch, "enriched")
    ctr.write_enriched_clicks(spark, sf001, enriched)
    assert spark.read.parquet(enriched).columns == ctr.enrich_clicks(spark, sf001).columns
    rates = os.path.join(scratch, "rates")
    ctr.run_ctr_job(spark, sf001, os.path.join(scratch, "ctr-labels"), rates)
    assert spark.read.parquet(rates).count() == ctr.ctr_job(spark, sf001).count()


def test_only_a_minus_may_precede_infinity(spark):
    from tessera.functions.text import is_number

    words = ["Infinity", "-Infinity", "+Infinity", "NaN", "+1", "-NaN"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", is_number("w").alias("ok")).collect()
    assert [r.w for r in rows if r.ok] == ["Infinity", "-Infinity", "NaN", "+1"]


def test_referrer_characters_are_lowered_one_by_one(spark):
    from tessera.functions.referrer import referrer_host

    row = spark.createDataFrame([("WWW.ΟΔΟΣ.example/X",)], "r string").select(referrer_host("r").alias("h")).first()
    assert row.h == "οδοσ.example"
