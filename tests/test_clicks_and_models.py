"""Click labelling, rates, sketches and the iterative and model-fitting jobs."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import duck
from tessera.functions.referrer import referrer_host
from tessera.operators import clicks as K
from tessera.plans import ctr, models

IMP_SCHEMA = "impression_id long, ts timestamp, logged_at timestamp, referrer string, ad_id long"
CLICK_SCHEMA = "click_id long, impression_id long, ts timestamp, logged_at timestamp"


def test_labelled_rates_count_repeats_once_and_drop_orphans(spark):
    t = datetime.datetime(2026, 3, 2, 10, 0, 0)
    imps = spark.createDataFrame(
        [(1, t, t, "a", 10), (2, t, t, "a", 10), (3, t, t, "b", 10), (1, t, t, "a", 10)], IMP_SCHEMA
    )
    clicks = spark.createDataFrame([(100, 1, t, t), (101, 1, t, t), (102, 99, t, t), (103, None, t, t)], CLICK_SCHEMA)
    rates = {(r["referrer"], r["ad_id"]): r["rate"] for r in K.click_rates(K.label_impressions(imps, clicks), ["referrer", "ad_id"]).collect()}
    assert rates == {("a", 10): 0.5, ("b", 10): 0.0}


def test_only_a_flag_of_exactly_one_is_a_click(spark, scratch):
    lines = spark.createDataFrame(
        [("f", 0, "r\t7\t1"), ("f", 1, "r\t7\t0"), ("f", 2, "r\t7"), ("f", 3, "r\t7\t1.0"), ("f", 3, "r\t7\t1.0"), ("f", 4, "r")],
        "file string, line_no long, line string",
    )
    parsed = ctr.parse_label_lines(lines).where("accepted")
    got = parsed.groupBy("referrer", "ad_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce(F.col("flag") == "1", F.lit(False))).alias("clicks")
    ).first()
    assert (got["lines"], got["clicks"]) == (4, 1)


@pytest.mark.parametrize(
    "raw,host",
    [
        ("news.example.com", "news.example.com"),
        ("  NEWS.Example.COM\t", "news.example.com"),
        ("https://www.news.example.com/a/b?q=1#x", "news.example.com"),
        ("HTTP://WWW.Example.org?x", "example.org"),
        (" ñandú.example.net ", "ñandú.example.net"),
        ("www.", None),
        ("", None),
        ("   ", None),
        (None, None),
    ],
)
def test_referrer_host(spark, raw, host):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(referrer_host("r")).first()[0] == host


def test_click_delay_quantiles_within_rank_error(spark, sf01):
    delays = np.sort(np.array([r[0] for r in ctr.click_delays(spark, sf01).collect()]))
    n = len(delays)
    for row in ctr.click_delay_quantiles(spark, sf01).collect():
        d, q = row["delay_s"], row["q"]
        assert np.sum(delays <= d) / n >= q - 0.01 and np.sum(delays < d) / n <= q + 0.01


def test_distinct_ads_estimate_within_five_percent(spark, sf01):
    exact = duck(sf01, "SELECT referrer, count(DISTINCT ad_id) AS ads FROM impressions GROUP BY referrer")
    got = ctr.approx_distinct_ads_per_referrer(spark, sf01).toPandas()
    merged = exact.merge(got, on="referrer", how="outer", suffixes=("_exact", "_est"))
    assert len(merged) == len(exact) == len(got)
    assert ((merged["ads_est"] - merged["ads_exact"]).abs() <= 0.05 * merged["ads_exact"]).all()


def _sparse(spark, key, m):
    rows = [(key, int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))]
    return spark.createDataFrame(rows, "matrix string, i long, j long, v double")


def _pagerank_numpy(s, d=0.85):
    n = len(s)
    w = s.sum(1)
    p = np.where(w[:, None] > 0, s / np.maximum(w[:, None], 1e-300), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    return r / r.sum()


def test_ridge_matches_normal_equations(spark, sf001):
    got = models.ridge_classifier_embeddings(spark, sf001).toPandas()
    df = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    x = np.array(df["embedding"].tolist(), dtype=np.float32).astype(np.float64)
    n, d = x.shape
    design = np.hstack([np.ones((n, 1)), x])
    penalty = np.eye(d + 1)
    penalty[0, 0] = 0
    for c in sorted(df["label"].unique()):
        y = (df["label"].to_numpy() == c).astype(float)
        beta = np.linalg.solve(design.T @ design + penalty, design.T @ y)
        sub = got[got["label"] == c].set_index("feature")["weight"]
        assert np.allclose([sub["intercept"]] + [sub[f"e{t}"] for t in range(d)], beta, atol=1e-9)
    assert got[got.feature == "intercept"].weight.sum() == pytest.approx(1.0)


def _logistic_newton(refs, ads, y):
    r_idx = {v: k for k, v in enumerate(sorted(set(refs), key=str))}
    a_idx = {v: k for k, v in enumerate(sorted(set(ads), key=str))}
    x = np.zeros((len(y), 1 + len(r_idx) + len(a_idx)))
    x[:, 0] = 1
    for k, (r, a) in enumerate(zip(refs, ads)):
        x[k, 1 + r_idx[r]] = 1
        x[k, 1 + len(r_idx) + a_idx[a]] = 1
    pen = np.eye(x.shape[1])
    pen[0, 0] = 0
    theta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        grad = x.T @ (p - y) + pen @ theta
        hess = x.T @ (x * (p * (1 - p))[:, None]) + pen
        theta -= np.linalg.solve(hess, grad)
    out = {("intercept", None): theta[0]}
    out.update({("referrer", r): theta[1 + k] for r, k in r_idx.items()})
    out.update({("ad_id", None if a is None else str(a)): theta[1 + len(r_idx) + k] for a, k in a_idx.items()})
    return out


def test_logistic_model_matches_newton(spark, scratch, tmp_path_factory):
    # Made-up impressions and clicks with NULL referrer and ad categories.
    rng = np.random.default_rng(9)
    t = datetime.datetime(2026, 3, 2)
    refs = [None, "a", "b", "c"]
    ads = [None, 1, 2]
    imps, clicks, y_ref, y_ad, y = [], [], [], [], []
    for k in range(400):
        r, a = refs[rng.integers(0, 4)], ads[rng.integers(0, 3)]
        imps.append((k, t, t, r, a))
        clicked = rng.random() < 0.2 + 0.2 * (r == "a") + 0.1 * (a == 2)
        if clicked:
            clicks.append((10_000 + k, k, t, t))
        y_ref.append(r)
        y_ad.append(a)
        y.append(float(clicked))
    folder = str(tmp_path_factory.mktemp("logit"))
    spark.createDataFrame(imps, IMP_SCHEMA).write.parquet(f"{folder}/impressions.parquet")
    spark.createDataFrame(clicks, CLICK_SCHEMA).write.parquet(f"{folder}/click_log.parquet")
    got = models.ctr_logistic_model(spark, folder).collect()
    want = _logistic_newton(y_ref, y_ad, np.array(y))
    assert len(got) == len(want)
    for row in got:
        w = want[(row["kind"], row["feature_value"])]
        assert abs(row["weight"] - w) <= max(1e-6, 1e-4 * abs(w))


def test_feature_texts_are_numbered_in_order_without_the_driver(spark, monkeypatch):
    tokens = [f"r+{'x' * (i % 7)}{i}" for i in range(300)]
    pairs = spark.createDataFrame([(t,) for t in tokens * 2], "ref_tok string").repartition(5)

    def refused(*_):
        raise AssertionError("texts must stay on the cluster")

    with monkeypatch.context() as patched:
        patched.setattr(type(pairs), "collect", refused)
        places = models._numbered(pairs, "ref_tok")
    assert {r.ref_tok: r.at for r in places.collect()} == {t: i for i, t in enumerate(sorted(tokens))}


def test_backtest_scores_later_days_with_the_earlier_model(spark, tmp_path_factory):
    # Made-up logs of ten days; ad 9 is new in the last week, and clicks of that week are changed once.
    rng = np.random.default_rng(4)
    start = datetime.datetime(2026, 3, 2, 12)
    rows = []
    for k in range(900):
        day = k % 10
        r, a = [None, "a", "b"][rng.integers(0, 3)], [None, 1, 2, 9][rng.integers(0, 4 if day > 2 else 3)]
        rows.append((k, start + datetime.timedelta(days=day), r, a, bool(rng.random() < 0.2 + 0.3 * (r == "a"))))
    train = [r for r in rows if r[1] < start + datetime.timedelta(days=3)]
    model = _logistic_newton([r[2] for r in train], [r[3] for r in train], np.array([float(r[4]) for r in train]))
    base = sum(r[4] for r in train) / len(train)
    expected = []
    for flipped in (False, True):
        folder = str(tmp_path_factory.mktemp("backtest"))
        clicked = [r[4] if r in train else r[4] != flipped for r in rows]
        spark.createDataFrame([(k, t, t, r, a) for k, t, r, a, _ in rows], IMP_SCHEMA).write.parquet(f"{folder}/impressions.parquet")
        spark.createDataFrame([(5000 + r[0], r[0], r[1], r[1]) for r, c in zip(rows, clicked) if c], CLICK_SCHEMA).write.parquet(f"{folder}/click_log.parquet")
        got = sorted(models.ctr_model_backtest(spark, folder).collect())
        assert len(got) == 7
        for day, found in enumerate(got, 3):
            part = [(r, c) for r, c in zip(rows, clicked) if r[1] == start + datetime.timedelta(days=day)]
            weight = lambda r: model["intercept", None] + model["referrer", r[2]] + model.get(("ad_id", None if r[3] is None else str(r[3])), 0.0)
            p = np.array([1 / (1 + np.exp(-weight(r))) for r, _ in part])
            c = np.array([c for _, c in part])
            loss = lambda q: -np.mean(np.where(c, np.log(q), np.log(1 - q)))
            assert (found.impressions, found.clicks) == (len(part), c.sum())
            assert [found.expected_clicks, found.log_loss, found.base_log_loss] == pytest.approx([p.sum(), loss(p), loss(np.full(len(p), base))], rel=1e-4)
        expected.append([r.expected_clicks for r in got])
    assert expected[0] == pytest.approx(expected[1], rel=1e-12)
