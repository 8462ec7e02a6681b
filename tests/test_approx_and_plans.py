"""Bounds of the approximate noun counts, and the shape of key physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitelens.plans import market_jobs, mining_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_noun_frequencies_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = mining_jobs.noun_frequencies_job(spark, data_dir)
    approx = mining_jobs.approx_noun_frequencies_job(spark, data_dir)
    g = ["search_id", "cohort"]
    totals = exact.groupBy(*g).agg(F.sum("freq").alias("T"))
    joined = (exact.join(totals, g)
              .join(approx.withColumnRenamed("freq", "est"), g + ["lemma"], "full_outer")
              .fillna(0, ["freq"]).collect())
    for r in joined:
        if r.freq >= 0.01 * r.T:
            assert r.est is not None
        if r.est is not None:
            assert r.freq >= 0.005 * r.T
            assert abs(r.est - r.freq) <= 0.002 * r.T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark, sf001):
    plan = _plan(market_jobs.radius_join_job(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_market_has_no_row_at_a_time_python(spark, sf001):
    plan = _plan(market_jobs.search_market_job(spark, sf001))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = market_jobs.popularity_score_job(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<business_id:string,stars:double,review_count:bigint>" in plan


def test_hot_grid_cell_is_split(spark):
    """A third of all businesses in one cell: adaptive execution splits that join partition."""
    from sitelens.operators import market
    confs = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        hot = F.col("id") % 3 == 0
        biz = spark.range(3000).select(
            F.concat(F.lit("b"), F.col("id").cast("string")).alias("business_id"),
            F.when(hot, F.lit(40.0) + F.rand(1) * 0.001).otherwise(F.lit(-60.0) + F.rand(2) * 120).alias("latitude"),
            F.when(hot, F.lit(-75.0) + F.rand(3) * 0.001).otherwise(F.lit(-170.0) + F.rand(4) * 340).alias("longitude"))
        centres = spark.range(200).select(
            F.col("id").alias("search_id"),
            F.when(F.col("id") % 2 == 0, F.lit(40.0005)).otherwise(F.lit(-50.0) + F.col("id") * 0.5).alias("lat"),
            F.when(F.col("id") % 2 == 0, F.lit(-74.9995)).otherwise(F.lit(-100.0) + F.col("id")).alias("lon"),
            F.lit(5.0).alias("radius_km"))
        df = market.radius_join(centres, biz)
        assert len(df.collect()) == 100 * 1000
        assert "SortMergeJoin(skew=true)" in _plan(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
