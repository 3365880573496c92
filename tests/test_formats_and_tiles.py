"""Text formats read by position, tiled dense products and transposed rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.sources import formats


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def test_vector_pairs_sample_and_failures(spark, scratch):
    path = _write(os.path.join(scratch, "fmt-pairs"), "sample.txt", "0.1\t4\n3\t5\n4\t4\n")
    pairs = formats.read_vector_pairs(spark, path)
    assert pairs.agg(F.sum(F.col("x") * F.col("y"))).first()[0] == pytest.approx(31.4, rel=1e-12)
    for k, bad in enumerate(["2\n", "a\t1\n", "1\t2\n\n"]):
        broken = _write(os.path.join(scratch, f"fmt-bad-{k}"), "bad.txt", bad)
        with pytest.raises(Exception):
            formats.read_vector_pairs(spark, broken).collect()


def test_packed_pairs_keep_positions(spark, scratch):
    path = _write(os.path.join(scratch, "fmt-packed"), "p.txt", "1\t2\t5\t7\n1\t2\t6\t8\n3\t4\t5\t7\n3\t4\t6\t8\n")
    rows = {r["pos"]: (r["a"], r["b"]) for r in formats.read_packed_pairs(spark, path).collect()}
    assert rows[0] == ([1.0, 2.0], [5.0, 7.0]) and rows[3] == ([3.0, 4.0], [6.0, 8.0])


def test_matrix_round_trips(spark, scratch):
    rng = np.random.default_rng(8)
    m = rng.uniform(-5, 5, (6, 4))
    rows = spark.createDataFrame([(i, [float(v) for v in m[i]]) for i in range(6)], "i long, row_values array<double>")
    plain, indexed = os.path.join(scratch, "fmt-m"), os.path.join(scratch, "fmt-mi")
    formats.write_matrix(rows.repartition(3), plain)
    formats.write_matrix(rows.repartition(3), indexed, with_index=True)
    for back in (formats.read_matrix(spark, plain), formats.read_indexed_matrix(spark, indexed)):
        got = {r["i"]: r["row_values"] for r in back.collect()}
        assert got == {i: [float(v) for v in m[i]] for i in range(6)}
    ops = formats.read_operands(spark, plain, plain)
    assert ops.groupBy("operand").count().count() == 2
    with pytest.raises(Exception):
        formats.write_matrix(rows, plain)


def _rows(spark, m, group="g"):
    return spark.createDataFrame([(group, i, [float(v) for v in row]) for i, row in enumerate(m)], "group_name string, i long, row_values array<double>")
