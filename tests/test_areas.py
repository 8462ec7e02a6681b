"""Areas, sums and rankings of a dense made-up city against a look at every business."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators import areas, market
from sitelens.plans import report_jobs

COLUMNS = "business_id string, latitude double, longitude double, categories string, is_open int, stars double, review_count long"


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return round(12742 * math.asin(min(1.0, math.sqrt(h))), 2)


@pytest.fixture(scope="module")
def city():
    """A crowded centre, a tower where many share a point, suburbs across the antimeridian, and rows without a point."""
    r = random.Random(9)
    kinds = ["Pizza, Food", "Tea, Food", "Pets", None, "Food"]
    points = [(10 + r.gauss(0, 0.02), 179.99 + r.gauss(0, 0.02)) for _ in range(900)] + [(10.0, 179.99)] * 80
    points = [(lat, lon if lon <= 180 else lon - 360) for lat, lon in points]
    points += [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)] + [(90.0, 5.0), (-90.0, 180.0)]
    points += [(None, None), (math.nan, 1.0), (1.0, math.inf)]
    return [(f"b{k:04}", lat, lon, r.choice(kinds), r.choice([0, 1, None]), r.choice([None, 1.0, 2.5, 4.0, 5.0]), r.randint(0, 5))
            for k, (lat, lon) in enumerate(points)]


@pytest.fixture(scope="module")
def searches():
    r = random.Random(10)
    rows = [(k, 10 + r.gauss(0, 0.03), 179.99 + r.uniform(-0.02, 0.009), r.choice([0.0, 0.5, 2.0, 5.0, 30.0]),
             r.choice([None, "food", "pizza|pets"])) for k in range(40)]
    return rows + [(40, 89.0, 0.0, 300.0, None), (41, 0.0, 0.0, 30_000.0, "food"), (42, 10.0, 179.99, -1.0, None), (43, -10.0, -180.0, 2500.0, None)]


@pytest.fixture
def small_areas(monkeypatch):
    monkeypatch.setattr(areas, "AREA_ROWS", 25)


def members(search, city):
    _, lat, lon, radius, pattern = search
    for b in city:
        if b[1] is None or not math.isfinite(b[1]) or not math.isfinite(b[2]):
            continue
        text = (b[3] or "").lower()
        if km(lat, lon, b[1], b[2]) <= radius and (pattern is None or any(p in text for p in pattern.split("|"))):
            yield b


def test_no_area_grows_with_a_city(spark, city, small_areas):
    placed = areas.with_areas(spark.createDataFrame(city, COLUMNS)).collect()
    groups = {}
    for row in placed:
        groups.setdefault(row["area"], []).append((row["latitude"], row["longitude"]))
    assert len(placed) == len(city) and len(groups.pop(None)) == 3
    # Only businesses within 40 m of each other may crowd an area.
    assert all(len(g) <= 25 or max(km(*a, *b) for a in g for b in g[:1]) <= 0.06 for g in groups.values())
    assert len(groups) > 40


def test_circles_sum_what_they_hold(spark, city, searches, small_areas):
    placed = areas.with_areas(spark.createDataFrame(city, COLUMNS))
    centres = spark.createDataFrame(searches, "search_id long, lat double, lon double, radius_km double, category_pattern string")
    touched = areas.covered_areas(centres, placed)
    assert touched.where("inside").count() > 100 and touched.count() == touched.select("search_id", "area").distinct().count()
    got = market.near_sums(centres, placed, [F.count("*").alias("n"), F.sum("stars").alias("stars")], ("is_open",))
    want = {}
    for s in searches:
        for b in members(s, city):
            n, stars = want.get((s[0], b[4]), (0, None))
            want[s[0], b[4]] = n + 1, stars if b[5] is None else (stars or 0) + b[5]
    assert {(r["search_id"], r["is_open"]): (r["n"], r["stars"]) for r in got.collect()} == want


@pytest.mark.parametrize("disjoint", [False, True])
def test_circles_rank_what_they_hold(spark, city, searches, small_areas, disjoint):
    typed = spark.createDataFrame([(s[0], s[4], "here", s[3]) for s in searches],
                                  "search_id long, category_pattern string, place string, radius_km double")
    located = spark.createDataFrame([(s[0], s[1], s[2], True) for s in searches], "search_id long, lat double, lon double, resolved boolean")
    got = market.market_cohorts(typed, located, spark.createDataFrame(city, COLUMNS), 3, disjoint).collect()
    want = set()
    for s in searches:
        rated = [(None if b[5] is None else b[5] * b[6], b[0]) for b in members(s, city)]
        top = sorted(rated, key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))[:3]
        rest = [x for x in rated if x not in top] if disjoint else rated
        bottom = sorted(rest, key=lambda x: (x[0] is None, x[0] or 0, x[1]))[:3]
        want |= {(s[0], cohort, i, k + 1, x) for cohort, rows in (("top", top), ("bottom", bottom)) for k, (x, i) in enumerate(rows)}
    assert {tuple(r) for r in got} == want


def test_every_site_of_a_dense_city_is_scored(spark, city, small_areas):
    got = {r["business_id"]: (r["label"], r["market_size"]) for r in
           report_jobs.score_all_sites(spark.createDataFrame(city, COLUMNS)).collect()}
    want = {}
    for b in city:
        if b[3] and b[1] is not None and math.isfinite(b[1]) and math.isfinite(b[2]):
            label = b[3].split(",")[0]
            want[b[0]] = label, sum(1 for _ in members((0, b[1], b[2], report_jobs.SITE_RADIUS_KM, label.lower()), city))
    assert got == want
