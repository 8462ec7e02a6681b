"""Listings of markets: rows in neither cohort, and how the work is spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.operators import cohorts, market, products


def test_others_need_no_shuffle_of_the_market(spark):
    ratings = [None, 0.0, 1.0, 1.0, 1.0, 2.0, float("nan"), None, 2.0, 1.0]
    rows = [(s, f"b{(7 * k) % 10}", r) for s in (1, 2) for k, r in enumerate(ratings[:10 - 5 * (s - 1)])]
    m = spark.createDataFrame(rows, "search_id long, business_id string, ratings double")
    members = cohorts.cohort_members(m, 3)
    got = cohorts.others(m, members)
    want = m.join(members, ["search_id", "business_id"], "left_anti")
    key = lambda df: sorted((r.search_id, r.business_id) for r in df.collect())
    assert key(got) == key(want) and key(got)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = cohorts.others(m, spark.createDataFrame(members.collect(), members.schema))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert "SortMergeJoin" not in plan


def _tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_a_common_category_is_spread_over_tasks(spark):
    business = spark.range(200).select(F.col("id").cast("string").alias("business_id"), F.lit("Food, Pizza").alias("categories"))
    searches = spark.range(50).select(F.col("id").alias("search_id"), F.lit("pizza").alias("category_pattern"))
    got = market.category_filter(searches, business)
    assert got.count() == 200 * 50
    assert _tasks_with_rows(got) > 4


def test_equal_circles_are_ranked_once_and_given_to_every_search(spark):
    business = spark.range(30).select(
        F.format_string("b%02d", "id").alias("business_id"), (F.col("id") * 0.001).alias("latitude"), F.lit(0.0).alias("longitude"),
        F.lit("Food").alias("categories"), F.lit(1).alias("is_open"), F.lit(1.0).alias("stars"), F.col("id").alias("review_count"))
    typed = spark.createDataFrame([(k, None, "x", 1.0 if k < 4 else 2.0) for k in range(6)],
                                  "search_id long, category_pattern string, place string, radius_km double")
    located = spark.range(6).select(F.col("id").alias("search_id"), F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"), F.lit(True).alias("resolved"))
    got = {}
    for r in market.market_cohorts(typed, located, business, 2).collect():
        got.setdefault(r.search_id, set()).add((r.cohort, r.business_id, r.position))
    # Distances are rounded: 1.0008 km is within 1 km.
    near = {("top", "b09", 1), ("top", "b08", 2), ("bottom", "b00", 1), ("bottom", "b01", 2)}
    wide = {("top", "b18", 1), ("top", "b17", 2), ("bottom", "b00", 1), ("bottom", "b01", 2)}
    assert got == {k: near if k < 4 else wide for k in range(6)}


def test_members_are_listed_with_the_distance_of_their_market(spark):
    business = spark.range(20).select(
        F.format_string("b%02d", "id").alias("business_id"), F.when(F.col("id") != 3, F.col("id") * 0.01).alias("latitude"),
        F.lit(179.99).alias("longitude"), F.lit("Food").alias("categories"), F.lit(1.0).alias("stars"), F.col("id").alias("review_count"))
    typed = spark.createDataFrame([(1, None, "x", 12.5), (2, "food", "x", None), (3, None, "lost", 5.0)],
                                  "search_id long, category_pattern string, place string, radius_km double")
    located = spark.createDataFrame([(1, 0.0, -179.99, True), (2, 0.0, -179.99, True), (3, None, None, False)],
                                    "search_id long, lat double, lon double, resolved boolean")
    rows = market.search_market(typed, located, business, details=("latitude", "longitude"))
    want = sorted((r.search_id, r.business_id, r.distance_km or -1.0) for r in rows.collect())
    got = market.with_distances(rows.drop("distance_km"), typed, located).collect()
    assert sorted((r.search_id, r.business_id, r.distance_km or -1.0) for r in got) == want
    assert {r[0] for r in want} == {1, 2} and {r[2] for r in want if r[0] == 2} == {-1.0}


def test_searches_around_one_place_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "SLICE_PAIRS", 500)
    monkeypatch.setattr(products, "TASK_PAIRS", 500)
    business = spark.range(200).select(F.col("id").cast("string").alias("business_id"), F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"))
    centres = spark.range(50).select(F.col("id").alias("search_id"), F.lit(1.0).alias("lat"), F.lit(1.0).alias("lon"), F.lit(2.0).alias("radius_km"))
    got = market.radius_join(centres, business)
    assert got.distinct().count() == got.count() == 200 * 50
    assert _tasks_with_rows(got) > 4
