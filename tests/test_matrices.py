"""Matrix operators: products, transposes, dense rows, comparisons, generators and writers."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.plans import cells as P


def _cells(spark, m):
    rows = [(i, j, float(v)) for i, row in enumerate(m) for j, v in enumerate(row)]
    return spark.createDataFrame(rows, "i long, j long, v double")


def _dense(df, shape):
    out = np.zeros(shape)
    for r in df.collect():
        out[r["i"], r["j"]] += r["v"]
    return out


def _rows(spark, m, group="g"):
    return spark.createDataFrame([(group, i, [float(v) for v in row]) for i, row in enumerate(m)], "group_name string, i long, row_values array<double>")


def test_identities(spark):
    rng = np.random.default_rng(5)
    a, b = rng.uniform(-5, 5, (5, 3)), rng.uniform(-5, 5, (3, 4))
    ca, cb = _cells(spark, a), _cells(spark, b)
    assert np.allclose(_dense(C.matmul_cells(ca, _cells(spark, np.eye(3))), (5, 3)), a)
    assert np.allclose(_dense(C.transpose(C.transpose(ca)), (5, 3)), a)
    abt = _dense(C.transpose(C.matmul_cells(ca, cb)), (4, 5))
    btat = _dense(C.matmul_cells(C.transpose(cb), C.transpose(ca)), (4, 5))
    assert np.allclose(abt, btat)


def test_gram_and_marginals(spark):
    a = np.array([[1.0, 0, 2], [0, 3, 4]])
    ca = _cells(spark, a).where("v != 0")
    g = {(r["p"], r["q"]): r["v"] for r in C.gram_cells(ca).collect()}
    full = a.T @ a
    assert all(g[k] == full[k] for k in g) and (0, 1) not in g
    m = {(r["axis"], r["idx"]): (r["cells"], r["total"]) for r in C.marginals(ca.withColumn("matrix", F.lit("m")), ["matrix"]).collect()}
    assert m[("row", 1)] == (2, 7.0) and m[("col", 2)] == (2, 6.0)


def test_to_rows_fills_zeros_and_adds_repeats(spark):
    df = spark.createDataFrame([(0, 1, 5.0), (0, 1, 1.0), (1, 0, 2.0)], "i long, j long, v double")
    got = {r["i"]: r["row_values"] for r in C.to_rows(df, 3).collect()}
    assert got == {0: [0.0, 6.0, 0.0], 1: [2.0, 0.0, 0.0]}


def test_cell_reasons(spark):
    # Made-up cells covering each rejection reason.
    info = spark.createDataFrame([("m", 2, 2, "real")], "matrix string, n_rows long, n_cols long, kind string")
    cells = spark.createDataFrame(
        [("m", 0, 0, 1.0), ("M", 0, 0, 1.0), ("m ", 0, 0, 1.0), ("m", 0, 1, None), ("m", 2, 0, 1.0), ("m", 0, -1, 1.0)],
        "matrix string, i long, j long, v double",
    )
    got = [r["reason"] for r in C.classify_cells(cells, info).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got) == sorted(["ok", "unknown_matrix", "unknown_matrix", "null_value", "out_of_shape", "out_of_shape"])


def _md5_uniform(text):
    return -5 + 10 * int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2**52


def test_cells_text_export_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "cells-text")
    P.write_cells_text(spark, sf001, out)
    back = P.read_cells_text(spark, out)
    comp = P.compact_matrix_cells(spark, sf001).select("matrix", "i", "j", "v")
    assert back.exceptAll(comp).count() == 0 and comp.exceptAll(back).count() == 0
    lines = P.export_cells_text(spark, sf001)
    assert lines.groupBy("matrix").agg(F.max("line_no").alias("m"), F.count(F.lit(1)).alias("n")).where("m != n - 1").count() == 0
    with pytest.raises(Exception):
        P.write_cells_text(spark, sf001, out)


def test_dense_vectors_have_declared_length(spark, sf001, scratch):
    info = spark.read.parquet(os.path.join(sf001, "matrix_info.parquet")).where("n_cols = 1")
    got = P.dense_vectors(spark, sf001).join(info, "matrix")
    assert got.where(F.size("row_values") != F.col("n_rows")).count() == 0
    assert got.count() == info.count()
    out = os.path.join(scratch, "dense-vectors")
    P.write_dense_vectors(spark, sf001, out)
    first = got.first()
    text = spark.read.text(out).where(F.col("matrix") == first["matrix"]).first()["value"]
    assert [float(v) for v in text.split("\t")] == first["row_values"]


def test_long_dense_rows_are_filled_in_linear_time(spark):
    n = 100_000
    cells = spark.range(0, n, 3).selectExpr("0L AS i", "id AS j", "double(id) AS v")
    row = C.to_rows(cells, n).first()["row_values"]
    assert len(row) == n and row[3] == 3.0 and row[4] == 0.0 and sum(row) == sum(range(0, n, 3))
