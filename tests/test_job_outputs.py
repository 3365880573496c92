"""Files written by the jobs: product text, quarantine tables and typed tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import cells, ctr


def test_sparse_job_writes_product_and_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "sparse-job")
    mismatched = cells.run_sparse_matmul_job(spark, sf001, out)
    product = spark.read.parquet(os.path.join(out, "product"))
    assert product.count() == cells.sparse_matmul_job(spark, sf001).count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    clean = spark.read.parquet(os.path.join(out, "clean_cells"))
    total = spark.read.parquet(os.path.join(sf001, "matrix_cells.parquet")).count()
    assert quarantine.count() + clean.count() == total
    assert quarantine.where(F.col("reason") == "ok").count() == 0
    assert all(not r["fits"] for r in mismatched.collect())


def test_click_split_and_label_rates(spark, sf001, scratch):
    clean, quarantine = os.path.join(scratch, "clicks-clean"), os.path.join(scratch, "clicks-quarantine")
    ctr.run_validate_click_log(spark, sf001, clean, quarantine)
    reasons = {r["reason"]: r["count"] for r in ctr.validate_click_log(spark, sf001).groupBy("reason").count().collect()}
    assert spark.read.parquet(clean).count() == reasons.get("ok", 0)
    assert spark.read.parquet(quarantine).count() == sum(v for k, v in reasons.items() if k != "ok")
    out = os.path.join(scratch, "label-rates")
    rejected = ctr.run_ctr_from_labels_job(spark, sf001, out)
    lines = spark.read.text(out).collect()
    assert len(lines) == ctr.ctr_from_labels_job(spark, sf001).count()
    assert all(0.0 <= float(r["value"].split("\t")[-1]) <= 1.0 for r in lines)
    assert rejected >= 0


def test_compacted_cells_table_is_replaced(spark, sf001, scratch):
    out = os.path.join(scratch, "compacted")
    cells.write_compacted_cells(spark, sf001, out)
    cells.write_compacted_cells(spark, sf001, out)
    assert spark.read.parquet(out).count() == cells.compact_matrix_cells(spark, sf001).count()
    again = cells.compact_matrix_cells(spark, sf001)
    from tessera.operators.cells import compact_cells

    twice = compact_cells(again.select("matrix", "i", "j", "v"))
    assert twice.where(F.col("entries") != 1).count() == 0
    totals = np.array(sorted(r[0] for r in twice.groupBy("matrix").agg(F.sum("v")).collect()))
    assert totals.size > 0
