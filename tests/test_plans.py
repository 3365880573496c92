"""Physical plans: pruned scans, partial aggregation, and no Python where none is needed."""

from tessera.plans import cells, ctr, lineitem


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    return df._jdf.queryExecution().toString()


def test_dot_product_reads_two_columns_and_sums_partially(spark, sf001):
    text = _explain(lineitem.lineitem_discount_dot(spark, sf001))
    assert "ReadSchema: struct<l_extendedprice:double,l_discount:double>" in text
    assert "partial_sum" in text
    assert "IsNotNull(l_extendedprice)" in text


def test_cell_jobs_stay_in_the_jvm(spark, sf001):
    for job in (cells.sparse_matmul_job, cells.compact_matrix_cells, cells.matrix_summary, ctr.ctr_job):
        text = _explain(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_labelling_reads_only_needed_click_columns(spark, sf001):
    text = _explain(ctr.label_impressions(spark, sf001))
    assert "ReadSchema: struct<click_id:bigint,impression_id:bigint>" in text
