"""Iterative and model-fitting jobs.

* spectral: the top singular value of every declared matrix, PageRank of the
  square link matrices, and the principal direction of the embeddings;
* regression: one-against-rest ridge scorers over embeddings and a
  regularised logistic click model over referrers and ads.

Heavy lifting (joins, grouped sums, gradient aggregation) runs on Spark;
the driver only handles per-matrix scalars or systems whose size is fixed by
the embedding width or the number of feature values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators import blocks as B
from tessera.operators import cells as C
from tessera.operators import clicks as K
from tessera.operators.iterative import dominant_eigenpair, pagerank, top_gram_eigenvalues
from tessera.sources.scratch import write_scratch
from tessera.sources.tables import TableSet


def top_singular_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest singular value of every declared matrix (0.0 when it has no valid cells)."""
    t = TableSet(spark, tables_dir)
    comp = C.compacted(t.matrix_cells, t.matrix_info).select("matrix", "i", "j", "v")
    eig = top_gram_eigenvalues(spark, comp, key="matrix")
    sigma = eig.select("matrix", F.sqrt(F.greatest("eigenvalue", F.lit(0.0))).alias("sigma"))
    return t.matrix_info.select("matrix").join(sigma, "matrix", "left").select(
        "matrix", F.coalesce("sigma", F.lit(0.0)).alias("sigma")
    )


# Probability of following a link rather than jumping to a random node.
DAMPING = 0.85


def pagerank_square(spark: SparkSession, tables_dir: str, damping: float = DAMPING) -> DataFrame:
    """PageRank of every node of every square link matrix ``sq/...``."""
    t = TableSet(spark, tables_dir)
    info = t.matrix_info.where(F.col("matrix").startswith("sq/"))
    links = C.compacted(t.matrix_cells, t.matrix_info).join(info.select("matrix"), "matrix", "left_semi")
    sizes = info.select("matrix", F.col("n_rows").alias("n"))
    return pagerank(spark, links.select("matrix", "i", "j", "v"), sizes, damping=damping)


def embedding_principal_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant eigenvalue and unit eigenvector of the embedding Gram matrix ``E^T E``.

    Spark adds up the Gram matrix, whose size is the embedding width squared;
    the iteration on it runs in memory.
    """
    cells = B.partial_gram(TableSet(spark, tables_dir).embeddings, "embedding").toPandas()
    width = 0 if cells.empty else int(cells[["i", "j"]].to_numpy().max()) + 1
    gram = np.zeros((width, width))
    gram[cells["i"], cells["j"]] = cells["v"]
    lam, vec = dominant_eigenpair(gram) if width else (0.0, [])
    return spark.createDataFrame([(t, float(w), lam) for t, w in enumerate(vec)], "t bigint, weight double, eigenvalue double")


# Strength of the ridge penalty on the weights (the intercept is not penalised).
RIDGE_LAMBDA = 1.0


def ridge_classifier_embeddings(spark: SparkSession, tables_dir: str, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """One ridge regression per label, one class against the rest, over the embeddings.

    Only sufficient statistics leave the cluster: ``X^T X`` (summed per task
    and then across tasks), the column sums, and per-label sums and counts.
    Each class then solves a ``d x d`` system.
    """
    e = TableSet(spark, tables_dir).embeddings
    clean = e.where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
    ).withColumn("length", F.size("embedding"))
    top = clean.groupBy("length").count().orderBy(F.col("count").desc(), F.col("length").asc()).first()
    if top is None:
        return spark.createDataFrame([], "label int, feature string, weight double")
    d = int(top["length"])
    rows = clean.where(F.col("length") == d).select(
        "label", F.transform("embedding", lambda x: x.cast("double")).alias("x")
    )
    gram = {(r["i"], r["j"]): r["v"] for r in B.partial_gram(rows, "x").collect()}
    per_label = (
        rows.select("label", F.posexplode("x").alias("t", "v"))
        .groupBy("label", "t")
        .agg(F.sum("v").alias("s"))
        .collect()
    )
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    xtx = np.zeros((d, d))
    for (i, j), v in gram.items():
        xtx[i, j] = v
    sums = {c: np.zeros(d) for c in counts}
    for r in per_label:
        sums[r["label"]][r["t"]] = r["s"]
    n = float(sum(counts.values()))
    xsum = sum(sums.values())
    mean = xsum / n
    centred = xtx - n * np.outer(mean, mean)
    lhs = centred + lam * np.eye(d)
    out = []
    for c in sorted(counts):
        ybar = counts[c] / n
        rhs = sums[c] - n * mean * ybar
        w = np.linalg.solve(lhs, rhs)
        b = ybar - float(mean @ w)
        out.append((int(c), "intercept", float(b)))
        out.extend((int(c), f"e{t}", float(w[t])) for t in range(d))
    return spark.createDataFrame(out, "label int, feature string, weight double")


def _category_token(column: str, tag: str):
    """A non-NULL feature token: ``<tag>+<value>``, or ``<tag>-`` for NULL."""
    return F.when(F.col(column).isNull(), F.lit(f"{tag}-")).otherwise(F.concat(F.lit(f"{tag}+"), F.col(column).cast("string")))


def _token_counts(labelled: DataFrame, *keys: str) -> DataFrame:
    """Clicked (``pos``) and ``all`` impressions per pair of referrer and ad token, and ``keys``."""
    return (
        labelled.groupBy(*keys, "referrer", "ad_id")
        .agg(F.sum("clicked").cast("double").alias("pos"), F.count(F.lit(1)).cast("double").alias("all"))
        .select(*keys, _category_token("referrer", "r").alias("ref_tok"), _category_token("ad_id", "a").alias("ad_tok"), "pos", "all")
    )


def _numbered(pairs: DataFrame, token: str) -> DataFrame:
    """Every distinct ``token`` with its place ``at`` in alphabetical order, worked out on the cluster."""
    tokens = pairs.select(token).distinct().orderBy(token)
    places = tokens.rdd.zipWithIndex().map(lambda numbered: (numbered[0][0], numbered[1]))
    return write_scratch(pairs.sparkSession.createDataFrame(places, f"{token} string, at long"), "feature-places")


def fit_click_model(pairs: DataFrame, max_iter: int = 500) -> tuple[float, DataFrame]:
    """The intercept and a table ``token, weight`` from at least one impression of :func:`_token_counts`.

    Impressions are reduced to counts per pair, which gives the same likelihood
    with far fewer rows. Features are numbered on the cluster, so the driver
    holds their weights but never their texts. Spark ML fits the model by L-BFGS with the penalty
    ``0.5 * (|u|^2 + |w|^2)`` on the summed log-loss (``regParam = 1/N`` on
    the mean loss); the intercept is not penalised. A model that has not
    settled after ``max_iter`` steps raises an error.
    """
    referrers, ads = _numbered(pairs, "ref_tok"), _numbered(pairs, "ad_tok")
    first_ad = referrers.count()
    width = first_ad + ads.count()
    features = F.udf(lambda referrer, ad: Vectors.sparse(width, [referrer, first_ad + ad], [1.0, 1.0]), VectorUDT())
    numbered = pairs.join(referrers.withColumnRenamed("at", "ref"), "ref_tok").join(ads.withColumnRenamed("at", "ad"), "ad_tok")
    labelled = numbered.select(features("ref", "ad").alias("features"), "pos", (F.col("all") - F.col("pos")).alias("neg"))
    rows = labelled.select("features", F.lit(1.0).alias("label"), F.col("pos").alias("weight")).unionByName(
        labelled.select("features", F.lit(0.0).alias("label"), F.col("neg").alias("weight"))
    ).where(F.col("weight") > 0)
    n = pairs.agg(F.sum("all").alias("n")).first()["n"]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    ).fit(rows)
    if regression.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the click model did not settle in {max_iter} steps")
    coefficients = regression.coefficients.toArray()

    def weights(tokens: DataFrame, token: str, own: np.ndarray) -> DataFrame:
        look_up = F.pandas_udf(lambda at: pd.Series(own[at.to_numpy(np.int64)]), "double")
        return tokens.select(F.col(token).alias("token"), look_up("at").alias("weight"))

    both = weights(referrers, "ref_tok", coefficients[:first_ad]).unionAll(weights(ads, "ad_tok", coefficients[first_ad:]))
    return float(regression.intercept), write_scratch(both, "click-weights")


def ctr_logistic_model(spark: SparkSession, tables_dir: str, max_iter: int = 500) -> DataFrame:
    """Regularised logistic model of the click probability from referrer and ad: ``kind, feature_value, weight``."""
    t = TableSet(spark, tables_dir)
    pairs = write_scratch(_token_counts(K.label_impressions(t.impressions, t.click_log)), "click-counts")
    schema = "kind string, feature_value string, weight double"
    if pairs.isEmpty():
        return spark.createDataFrame([], schema)
    intercept, weights = fit_click_model(pairs, max_iter)
    kind = F.when(F.left("token", F.lit(1)) == "r", "referrer").otherwise("ad_id")
    value = F.when(F.substring("token", 2, 1) == "+", F.expr("substring(token, 3)"))
    return spark.createDataFrame([("intercept", None, intercept)], schema).unionAll(weights.select(kind, value, "weight"))


def ctr_model_backtest(spark: SparkSession, tables_dir: str, test_days: int = 7) -> DataFrame:
    """Fit the click model on all but the last days and see how well it foretells those.

    Per day: impressions, clicks, the clicks that the model expects, and its
    mean log-loss beside that of always guessing the earlier click rate.
    Categories that the model has not seen weigh nothing. Without earlier
    impressions of both kinds there are no rows.
    """
    t = TableSet(spark, tables_dir)
    daily = write_scratch(
        _token_counts(K.label_impressions(t.impressions, t.click_log).withColumn("day", utc_date("ts")), "day"), "daily-counts"
    )
    first_test_day = F.lit(daily.agg(F.date_sub(F.max("day"), test_days - 1)).first()[0])
    earlier = daily.where(F.col("day") < first_test_day).groupBy("ref_tok", "ad_tok").agg(*[F.sum(c).alias(c) for c in ("pos", "all")])
    earlier = write_scratch(earlier, "training-counts")
    seen = earlier.agg(F.sum("pos").alias("pos"), F.sum("all").alias("all")).first()
    if not seen["pos"] or seen["pos"] == seen["all"]:
        return spark.createDataFrame([], "day date, impressions long, clicks long, expected_clicks double, log_loss double, base_log_loss double")
    intercept, weights = fit_click_model(earlier)

    def weight_of(token: str, name: str) -> DataFrame:
        return weights.select(F.col("token").alias(token), F.col("weight").alias(name))

    score = F.lit(intercept) + F.coalesce("u", F.lit(0.0)) + F.coalesce("w", F.lit(0.0))
    later = (
        daily.where(F.col("day") >= first_test_day)
        .join(weight_of("ref_tok", "u"), "ref_tok", "left").join(weight_of("ad_tok", "w"), "ad_tok", "left").withColumn("s", score)
    )
    missed = F.col("all") - F.col("pos")
    rate = seen["pos"] / seen["all"]
    loss = F.col("pos") * F.log1p(F.exp(-F.col("s"))) + missed * F.log1p(F.exp("s"))
    base = -(F.col("pos") * math.log(rate) + missed * math.log1p(-rate))
    return later.groupBy("day").agg(
        F.sum("all").cast("long").alias("impressions"),
        F.sum("pos").cast("long").alias("clicks"),
        F.sum(F.col("all") / (1 + F.exp(-F.col("s")))).alias("expected_clicks"),
        (F.sum(loss) / F.sum("all")).alias("log_loss"),
        (F.sum(base) / F.sum("all")).alias("base_log_loss"),
    )
