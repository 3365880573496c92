"""Streams and upserts: results do not depend on batching, restarts or replays."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_match, duck, sql_text
from tessera.plans import upserts
from tessera.streaming import  incremental


def _arrival_folder(spark, source_dir, target_dir, tables, parts):
    """Copy tables into a folder where each table is a folder of files in logged order."""
    for name in tables:
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        order = "logged_at" if "logged_at" in df.columns else None
        if order:
            pdf = df.orderBy(order, *[c for c in df.columns if c != order]).toPandas()
        else:
            pdf = df.toPandas()
        os.makedirs(os.path.join(target_dir, f"{name}.parquet"), exist_ok=True)
        step = (len(pdf) + parts - 1) // parts
        for k in range(parts):
            chunk = pdf.iloc[k * step : (k + 1) * step]
            if len(chunk):
                spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                    os.path.join(target_dir, "_staging", name, f"{k:03d}")
                )
    return target_dir


def _publish(target_dir, name, parts):
    """Move staged files into the table folder, oldest first, as an arriving stream would."""
    staged = os.path.join(target_dir, "_staging", name)
    for k in parts:
        src = os.path.join(staged, f"{k:03d}")
        if not os.path.isdir(src):
            continue
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f), os.path.join(target_dir, f"{name}.parquet", f"{k:03d}-{f}"))


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arrivals"))
    _arrival_folder(spark, sf001, folder, ["impressions", "click_log", "pair_lines", "matrix_cells"], 4)
    shutil.copy(os.path.join(sf001, "matrix_info.parquet"), os.path.join(folder, "matrix_info.parquet"))
    return folder


def test_daily_upsert_in_arrival_steps_equals_one_shot(spark, sf001, tmp_path):
    t = spark.read.parquet(os.path.join(sf001, "impressions.parquet"))
    bounds = t.select(F.expr("percentile(unix_seconds(logged_at), 0.5)").alias("m")).first()["m"]
    cut = spark.sql(f"SELECT timestamp_seconds({int(bounds)}) AS c").first()["c"]
    target = str(tmp_path / "daily")
    upserts.daily_ctr_upsert(spark, sf001, target=target, until=cut)
    first = upserts.read_daily_ctr(spark, target).count()
    upserts.daily_ctr_upsert(spark, sf001, target=target, since=cut)
    upserts.daily_ctr_upsert(spark, sf001, target=target, since=cut)
    got = upserts.read_daily_ctr(spark, target).toPandas()
    assert first > 0
    assert_match(got, duck(sf001, sql_text("daily_ctr_upsert")), ["day", "referrer", "ad_id"])


def test_daily_upsert_goes_on_where_it_ended(spark, sf001, tmp_path):
    target, days = str(tmp_path / "daily"), {}
    log = spark.read.parquet(os.path.join(sf001, "impressions.parquet"))
    cuts = log.select(F.expr("percentile_approx(logged_at, array(0.3, 0.8, 0.98))").alias("m")).first()["m"]
    for until in [*cuts, None, None]:
        upserts.daily_ctr_upsert(spark, sf001, target=target, until=until)
        written = {d: sorted(os.listdir(os.path.join(target, d))) for d in os.listdir(target) if d.startswith("day=")}
        changed, days = sum(days.get(d) != files for d, files in written.items()), written
    assert changed < len(days) / 2
    got = upserts.read_daily_ctr(spark, target).toPandas()
    assert_match(got, duck(sf001, sql_text("daily_ctr_upsert")), ["day", "referrer", "ad_id"])


def test_product_of_one_batch_is_not_added_up_again(spark, sf001):
    product = incremental.sparse_product_stream(spark, sf001)
    assert product.count() == product.select("group_name", "i", "j").distinct().count() > 0
    assert "Exchange" not in product._jdf.queryExecution().executedPlan().toString()
