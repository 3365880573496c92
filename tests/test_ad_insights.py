"""Smoothed rates, click drops, recommended ads and triangles, held against plain versions."""

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tessera.operators.beta_prior import prior_size
from tessera.operators.drops import chance_of_at_most, false_discovery_limit
from tessera.operators.triangles import triangles
from tessera.plans import ad_insights, cells, ctr


def likelihood(groups, mean, s):
    beta = lambda a, b: math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return sum(beta(c + s * mean, n - c + s * (1 - mean)) - beta(s * mean, s * (1 - mean)) for n, c in groups)


def test_prior_is_the_likeliest(spark):
    rng = np.random.default_rng(3)
    for size in (0.3, 20.0, 400.0):
        shown = rng.choice([1, 2, 5, 40, 6000], 400, p=[0.3, 0.3, 0.2, 0.19, 0.01])
        groups = [(int(n), int(rng.binomial(n, rng.beta(0.1 * size, 0.9 * size)))) for n in shown]
        mean, found = prior_size(spark.createDataFrame(groups, "impressions long, clicks long"))
        assert mean == sum(c for _, c in groups) / sum(n for n, _ in groups)
        best = likelihood(groups, mean, found)
        assert all(best > likelihood(groups, mean, found * f) for f in (0.01, 0.5, 0.98, 1.02, 2, 100))
        assert likelihood(groups, mean, found * 1.001) == pytest.approx(likelihood(groups, mean, found / 1.001), abs=1e-5)


@pytest.mark.parametrize(
    "groups, mean, size",
    [
        ([(1, 0), (1, 1)], 0.5, math.inf), ([(3, 3), (5, 0)], 0.375, 0.0), ([(3, 0), (5, 0)], 0.0, math.inf), ([(3, 3)], 1.0, math.inf),
        ([(10, 5), (10, 5), (4, 2)], 0.5, math.inf), ([], math.nan, math.inf),
    ],
)
def test_prior_without_a_likeliest_size(spark, groups, mean, size):
    found = prior_size(spark.createDataFrame(groups, "impressions long, clicks long"))
    assert found == pytest.approx((mean, size), nan_ok=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_smoothed_rates_lie_between_own_and_overall_rate(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    plain = {(r.referrer, r.ad_id): r for r in ctr.ctr_job(spark, folder).collect()}
    mean = sum(r.clicks for r in plain.values()) / sum(r.impressions for r in plain.values())
    found = ad_insights.smoothed_ctr(spark, folder).collect()
    assert len(found) == len(plain)
    for r in found:
        own = plain[r.referrer, r.ad_id]
        assert (r.impressions, r.clicks) == (own.impressions, own.clicks)
        assert min(own.rate, mean) - 1e-12 <= r.smoothed <= max(own.rate, mean) + 1e-12


def plain_chance(c, n, k, total):
    return float(Fraction(sum(math.comb(k, x) * math.comb(total - k, n - x) for x in range(c + 1) if n >= x), math.comb(total, n)))


def test_chance_of_few_clicks():
    rng = np.random.default_rng(5)
    cases = [(0, 1, 0, 2), (1, 1, 1, 2), (0, 5, 5, 6), (4, 5, 5, 6), (0, 900, 700, 3000), (699, 900, 700, 3000)]
    for _ in range(300):
        total = int(rng.integers(2, 2000))
        n, k = int(rng.integers(1, total)), int(rng.integers(0, total + 1))
        cases.append((int(rng.integers(max(0, n + k - total), min(n, k) + 1)), n, k, total))
    found = chance_of_at_most(*zip(*cases))
    for case, p in zip(cases, found):
        assert p == pytest.approx(plain_chance(*case), rel=1e-10, abs=1e-300), case


def test_believed_findings(spark):
    rng = np.random.default_rng(8)
    for small in (0, 3, 60):
        values = sorted([*rng.random(200).tolist(), *(rng.random(small) * 0.01).tolist(), 0.5, 0.5])
        within = [k for k, p in enumerate(values, 1) if p <= 0.05 * k / len(values)]
        limit = false_discovery_limit(spark.createDataFrame([(p,) for p in values], "p_value double"), 0.05)
        assert sum(p <= limit for p in values) == (within[-1] if within else 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_drops(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    shown, clicked = Counter(), Counter()
    for r in ctr.label_impressions(spark, folder).selectExpr("cast(floor(unix_micros(ts) / 86400000000) as int) d", "referrer r", "clicked").collect():
        shown[r.r, r.d] += 1
        clicked[r.r, r.d] += r.clicked
    wanted = {}
    for (r, d), n in shown.items():
        total, k = (sum(log[r, d - back] for back in range(8)) for log in (Counter(shown), Counter(clicked)))
        if total > n:
            wanted[r, d] = (n, clicked[r, d], plain_chance(clicked[r, d], n, k, total))
    found = ad_insights.click_drop_alarms(spark, folder).selectExpr("*", "unix_date(day) d").collect()
    assert {(r.referrer, r.d): (r.impressions, r.clicks, pytest.approx(r.p_value)) for r in found} == wanted and found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommended_ads(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    by_ad, by_referrer, shown = defaultdict(Counter), defaultdict(Counter), set()
    for r in ctr.label_impressions(spark, folder).where("ad_id is not null and referrer is not null").collect():
        shown.add((r.referrer, r.ad_id))
        if r.clicked:
            by_ad[r.ad_id][r.referrer] += 1
            by_referrer[r.referrer][r.ad_id] += 1
    length = {a: math.sqrt(sum(n * n for n in row.values())) for a, row in by_ad.items()}
    cosine = lambda a, b: sum(n * by_ad[b][r] for r, n in by_ad[a].items()) / (length[a] * length[b])
    wanted = []
    for referrer, own in by_referrer.items():
        scores = [(sum(n * cosine(a, b) for b, n in own.items()), a) for a in list(by_ad) if (referrer, a) not in shown]
        best = sorted((-round(s, 12), a) for s, a in scores if s > 0)[:10]
        wanted += [(referrer, rank, a, pytest.approx(-s)) for rank, (s, a) in enumerate(best, 1)]
    found = sorted(tuple(r) for r in ad_insights.ad_recommendations(spark, folder).collect())
    assert found == sorted(wanted, key=lambda r: r[:2]) and found


def plain_triangles(links):
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return {a: (len(own), sum(c in near[b] for b, c in combinations(own, 2))) for a, own in near.items()}


def test_triangles_around_a_hub(spark):
    rng = np.random.default_rng(1)
    links = [(0, i) for i in range(1, 300)] + [tuple(map(int, p)) for p in rng.integers(0, 300, (900, 2))] + [(1, 0), (7, 7), (400, 400)]
    found = triangles(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {r.node: (r.neighbors, r.triangles) for r in found} == plain_triangles(links)


def test_triangles_of_link_matrices(spark, sf001):
    links = defaultdict(list)
    for r in cells.compact_matrix_cells(spark, sf001).where("matrix like 'sq/%'").collect():
        links[r.matrix].append((r.i, r.j))
    wanted = {(m, node): found for m, own in links.items() for node, found in plain_triangles(own).items()}
    found = cells.link_triangles(spark, sf001).collect()
    assert {(r.matrix, r.node): (r.neighbors, r.triangles) for r in found} == wanted and any(r.triangles for r in found)
    for r in found:
        pairs = r.neighbors * (r.neighbors - 1)
        assert r.clustering == (pytest.approx(2 * r.triangles / pairs) if pairs else None)
