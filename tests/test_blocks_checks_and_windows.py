"""Blocks, checks of products, exact sums, similar ads and final windows, held against plain versions."""

import math
import os
import random
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.components import connected_components
from tessera.operators.exact import exact_dot
from tessera.operators.random_check import MISS_CHANCE, product_verdicts, wrong_product_rows
from tessera.plans import cells, ctr
from tessera.sources.scratch import write_scratch
from tessera.streaming.final_windows import closed_hourly_windows, hourly_ctr_windows


def plain_roots(links):
    root = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("at_once", [1_000_000, 20])
def test_components_within_keys(spark, monkeypatch, at_once):
    monkeypatch.setattr("tessera.operators.components.LINKS_AT_ONCE", at_once)
    rng = random.Random(4)
    graphs = {"path": [(i, i + 1) for i in range(100, 150)], "star": [(5, i) for i in range(50, 90)], "loop": [(3, 3)],
              "random": [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)]}
    rows = [(k, a, b) for k, links in graphs.items() for a, b in links] + [("star", None, 1), (None, 1, 2)]
    found = connected_components(spark.createDataFrame(rows, "k string, a long, b long").repartition(6), keys=["k"]).collect()
    wanted = {(k, x): r for k, links in graphs.items() for x, r in plain_roots(links).items() if x != r}
    assert {(r.k, r.node): r.root for r in found} == wanted
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_write_in_proportion_to_the_links(spark, monkeypatch):
    written = []

    def counted(df, purpose):
        kept = write_scratch(df, purpose)
        written.append(kept.count())
        return kept

    monkeypatch.setattr("tessera.operators.components.LINKS_AT_ONCE", 100)
    monkeypatch.setattr("tessera.operators.components.write_scratch", counted)
    nodes = list(range(2000))
    random.Random(7).shuffle(nodes)
    path = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long").repartition(4)
    found = connected_components(path)
    assert (found.count(), found.where("root <> 0").count()) == (1999, 0)
    assert sum(written) < 20 * len(nodes)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_blocks_of_every_matrix(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    stored = cells.compact_matrix_cells(spark, folder).select("matrix", "i", "j").collect()
    links = defaultdict(list)
    for r in stored:
        links[r.matrix].append((2 * r.i, 2 * r.j + 1))
    wanted = {}
    for matrix, pairs in links.items():
        roots = plain_roots(pairs)
        first = {}
        for x in sorted(roots):
            if x % 2 == 0:
                first.setdefault(roots[x], x // 2)
        wanted |= {(matrix, ("row", "col")[x % 2], x // 2): first[r] for x, r in roots.items()}
    found = cells.independent_blocks(spark, folder).collect()
    assert len(found) == len(wanted) and {(r.matrix, r.axis, r.idx): r.block for r in found} == wanted


def test_one_altered_cell_shows(spark):
    rng = np.random.default_rng(3)
    a, b = (np.where(rng.random((30, 30)) < 0.3, rng.uniform(-5, 5, (30, 30)), 0.0) for _ in range(2))
    as_rows = lambda g, m: [(g, int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m), strict=True)]
    product = a @ b
    changed = product.copy()
    changed[3, 4] += 1e-3
    changed[7, [1, 2]] += [1.0, -1.0]
    changed[9] = 0.0
    schema = "g string, i long, j long, v double"
    left, right = (spark.createDataFrame(as_rows("right", m) + as_rows("wrong", m) + odd, schema)
                   for m, odd in ((a, [("odd", 0, 0, 2.0), ("odd", 1, 1, 1.0)]), (b, [("odd", 0, 0, math.inf), ("odd", 1, 0, 3.0)])))
    claimed = spark.createDataFrame(as_rows("right", product) + as_rows("wrong", changed) + [("odd", 0, 0, math.inf), ("odd", 1, 0, 3.0), ("odd", 5, 5, 1.0)], schema)
    wrong = wrong_product_rows(left, right, claimed, ["g"])
    assert {(r.g, r.i) for r in wrong.collect()} == {("wrong", 3), ("wrong", 7), ("wrong", 9), ("odd", 0), ("odd", 5)}
    assert MISS_CHANCE <= 1e-9
    assert {r.g: r.wrong_rows for r in product_verdicts(left, wrong, ["g"]).collect()} == {"right": 0, "wrong": 3, "odd": 2}


def plain_exact(pairs):
    products = [x * y for x, y in pairs if not (math.isfinite(x) and math.isfinite(y))]
    if products:
        return math.nan if any(map(math.isnan, products)) or len(set(products)) > 1 else products[0]
    total = sum((Fraction(x) * Fraction(y) for x, y in pairs), Fraction(0))
    try:
        return total.numerator / total.denominator
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def test_sums_are_exact_in_any_order(spark):
    rng = random.Random(9)
    wild = lambda: rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randint(-500, 500)
    groups = {
        "wild": [(wild(), wild()) for _ in range(300)], "cancels": [(1e16, 1.0), (1.0, 1.0), (-1e16, 1.0)], "zero": [(-0.0, 3.0), (1.5, 2.0), (-3.0, 1.0)],
        "tiny": [(5e-324, 0.5), (5e-324, 0.5)], "overflows": [(1e308, 10.0), (-1e308, 9.99)], "huge": [(-1e308, 1e308)],
        "inf": [(math.inf, 2.0), (1.0, 1.0), (-math.inf, -1.0)], "both": [(math.inf, 2.0), (math.inf, -1.0)], "nan": [(math.inf, 0.0), (math.inf, 1.0)],
    }
    rows = [(g, *pair) for g, pairs in groups.items() for pair in pairs] + [("wild", None, 1.0)]
    for parts in (1, 7):
        rng.shuffle(rows)
        found = exact_dot(spark.createDataFrame(rows, "g string, x double, y double").repartition(parts), ["g"]).collect()
        for r in found:
            want = plain_exact(groups[r.g])
            assert r.n == len(groups[r.g])
            assert r.bits == ("7ff8000000000000" if math.isnan(want) else struct.pack(">d", want).hex()), r.g
            assert r.dot == want or math.isnan(want) and math.isnan(r.dot)
        assert len(found) == len(groups)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ads_with_clicks_on_the_same_referrers(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = defaultdict(Counter)
    for r in ctr.label_impressions(spark, folder).where("clicked = 1").collect():
        if r.ad_id is not None and r.referrer is not None:
            rows[r.ad_id][r.referrer] += 1
    wanted = []
    for a, own in rows.items():
        length = sum(n * n for n in own.values())
        near = []
        for b, other in rows.items():
            dot = sum(n * other[r] for r, n in own.items())
            if b != a and dot:
                near.append((-Fraction(dot * dot, length * sum(n * n for n in other.values())), b))
        wanted += [(a, rank, b, pytest.approx(math.sqrt(-s))) for rank, (s, b) in enumerate(sorted(near)[:10], 1)]
    found = sorted(tuple(r) for r in ctr.similar_ads(spark, folder).collect())
    assert found == sorted(wanted, key=lambda r: r[:2]) and found


def _add_files(spark, source, folder, first, last):
    """Append the logs' rows from one share of their arrival times to another, in two files each."""
    for name in ("impressions", "click_log"):
        log = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        share = (F.unix_micros("logged_at") - log.agg(F.min(F.unix_micros("logged_at"))).first()[0]) / (
            log.agg(F.max(F.unix_micros("logged_at")) - F.min(F.unix_micros("logged_at"))).first()[0] + 1
        )
        middle = (first + last) / 2
        for a, b in ((first, middle), (middle, last)):
            log.where((share >= a) & (share < b)).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_windows_need_no_batch_without_rows(spark, sf001, tmp_path):
    hourly_ctr_windows(spark, sf001, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [p.name for p in (tmp_path / "progress/offsets").iterdir() if p.name.isdigit()] == ["0"]
