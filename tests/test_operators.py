"""Operators on small hand-built tables, against worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.operators import cohorts, market, opinions, profiles, searches
from sitelens.sources import opinion_files


def test_radius_boundary_uses_rounded_distance(spark):
    # 5.004 km rounds to 5.0 (kept); 5.006 km rounds to 5.01 (dropped).
    km_per_deg = 6371 * 3.141592653589793 / 180
    biz = spark.createDataFrame(
        [("near", 5.004 / km_per_deg, 0.0), ("far", 5.006 / km_per_deg, 0.0), ("nowhere", None, None)],
        "business_id string, latitude double, longitude double")
    centres = spark.createDataFrame([(1, 0.0, 0.0, 5.0), (2, 0.0, 0.0, -1.0)],
                                    "search_id long, lat double, lon double, radius_km double")
    got = {r.business_id for r in market.radius_join(centres, biz).collect()}
    assert got == {"near"}


def test_category_pattern_is_case_insensitive_regex(spark):
    biz = spark.createDataFrame([("a", "Pets"), ("b", "Carpet Cleaning"), ("c", None), ("d", "Café, Bars")],
                                "business_id string, categories string")
    s = spark.createDataFrame([(1, "pet"), (2, "CAFÉ|nothing"), (3, None)],
                              "search_id long, category_pattern string")
    got = sorted(tuple(r) for r in market.category_filter(s, biz).collect())
    assert got == [(1, "a"), (1, "b"), (2, "d")]
    everything = sorted(tuple(r) for r in market.category_market(s.where("search_id = 3"), biz).collect())
    assert everything == [(3, "a"), (3, "b"), (3, "c"), (3, "d")]


def test_cohorts_overlapping_and_disjoint(spark):
    rows = [(1, f"b{i:02d}", float(i)) for i in range(12)]
    m = spark.createDataFrame(rows, "search_id long, business_id string, ratings double")
    top = cohorts.top_businesses(m, 10)
    assert top.count() == 10
    assert cohorts.bottom_businesses(m, 10).count() == 10
    disjoint = cohorts.bottom_businesses(m, 10, disjoint=True)
    assert sorted(r.business_id for r in disjoint.collect()) == ["b00", "b01"]
    assert cohorts.other_businesses(m, 10).count() == 0


def test_nulls_rank_last_both_ways(spark):
    m = spark.createDataFrame([(1, "a", None), (1, "b", 1.0), (1, "c", 2.0)],
                              "search_id long, business_id string, ratings double")
    top = [r.business_id for r in cohorts.top_businesses(m, 3).orderBy("rank").collect()]
    bottom = [r.business_id for r in cohorts.bottom_businesses(m, 3).orderBy("rank").collect()]
    assert top == ["c", "b", "a"] and bottom == ["b", "c", "a"]


def test_typical_hours_examples(spark):
    members = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z")], "search_id long, business_id string")
    h = spark.createDataFrame(
        [("x", "Monday", 8, 22), ("y", "Monday", 9, 2), ("z", "Monday", 0, 0)],
        "business_id string, day string, open_hour int, close_hour int")
    out = {r.day: (r.open_hour, r.close_hour)
           for r in profiles.typical_hours(members, h, members.select("search_id").distinct()).collect()}
    assert out["Monday"] == (8, 12)
    assert out["Sunday"] == (None, None)
    assert len(out) == 7


def test_attribute_pairs_and_common_value(spark):
    values = ["free"] * 5 + ["no"] * 3 + ["paid"]
    biz = spark.createDataFrame([(f"b{i}", {"WiFi": v}) for i, v in enumerate(values)] + [("b9", None)],
                                "business_id string, attributes map<string,string>")
    members = biz.select(F.lit(1).cast("long").alias("search_id"), F.lit("top").alias("cohort"), "business_id")
    pairs = profiles.attribute_pair_counts(members, biz)
    assert sorted((r.value, r.n) for r in pairs.collect()) == [("free", 5), ("no", 3)]
    common = profiles.common_attributes(pairs).first()
    assert (common.key, common.value, common.n, common.position) == ("WiFi", "free", 5, 1)


def _saved(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, cohort string, row_idx long, feature string, "
                                       "sentence string, sentiment double")


def test_positive_share_example(spark):
    rows = [(1, "top", 0, "a", "s", 0.9), (1, "top", 1, "a", "s", 0.45),
            (1, "bottom", 0, "a", "s", 0.5), (1, "bottom", 1, None, "s", -0.8)]
    assert opinions.positive_share(_saved(spark, rows)).first().positive_pct == 50.0


def test_keyword_summary_example(spark):
    feats = ["a", "b", "a", "c", "a", "b"]
    rows = [(1, "top", i, f, f"sentence {i}", 0.95) for i, f in enumerate(feats)]
    summary = opinions.keyword_summary(opinions.strong_opinions(_saved(spark, rows)))
    got = {r.feature: (r.occurrences, r.sentence) for r in summary.collect()}
    assert got == {"a": (3, "sentence 0"), "b": (2, "sentence 1")}


def test_keyword_rank_example(spark):
    summary = spark.createDataFrame([(1, "top", f, n) for f, n in [("a", 2), ("b", 2), ("c", 5), ("d", 10)]],
                                    "batch_id long, cohort string, feature string, occurrences long")
    got = {r.feature: (r.rank, round(r.font_size, 2)) for r in opinions.keyword_rank(summary).collect()}
    assert got == {"a": (1, 22.67), "b": (1, 22.67), "c": (2, 25.33), "d": (3, 28.0)}


def test_duplicate_posts(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(1, t0, "pizza", "X", "5"), (2, t0 + dt.timedelta(seconds=5), "pizza", "X", "5"),
            (3, t0 + dt.timedelta(seconds=14), "pizza", "X", "5"),
            (4, t0 + dt.timedelta(seconds=40), "pizza", "X", "5"),
            (5, t0, None, "X", "5"), (6, t0, None, "X", "5")]
    s = spark.createDataFrame(rows, "search_id long, submitted_at timestamp, category string, "
                                    "address string, distance string")
    got = sorted(tuple(r) for r in searches.duplicate_posts(s).collect())
    assert got == [(2, 1), (3, 1), (6, 5)]


def test_opinion_files_round_trip(spark, tmp_path):
    # Made-up opinion rows with commas, doubled quotes, newlines and nulls.
    rows = [(7, "top", 0, "pizza", 'Great, "really" great\nagain', 0.9),
            (7, "top", 1, None, "", -0.1), (7, "bottom", 0, "staff", "Rude.", -0.8)]
    df = _saved(spark, rows)
    path = str(tmp_path / "opinions")
    opinion_files.write_opinions(df, path)
    opinion_files.write_opinions(df, path)
    back = sorted(tuple(r) for r in opinion_files.read_opinions_typed(spark, path).collect())
    assert back == sorted(rows)


def _duplicates_brute(rows, w):
    out = {}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    repeat = {}
    for i, a in enumerate(order):
        repeat[a[0]] = any(b[2:] == a[2:] and 0 <= (a[1] - b[1]).total_seconds() <= w
                           for b in order[:i])
    for i, a in enumerate(order):
        if repeat[a[0]]:
            cands = [b for b in order[:i] if b[2:] == a[2:] and not repeat[b[0]]]
            out[a[0]] = cands[-1][0] if cands else None
    return out


def test_duplicate_posts_across_buckets(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    rows, t = [], t0
    for i in range(300):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 3, 9, 10, 11, 30]))
        texts = rnd.choice([(None, None, None), ("pizza", "X", "5"), ("pizza", "X", None)])
        rows.append((i, t) + texts)
    s = spark.createDataFrame(rows, "search_id long, submitted_at timestamp, category string, "
                                    "address string, distance string")
    expected = _duplicates_brute(rows, 10)
    for bucket in (3600, 11, 25):
        got = {r.search_id: r.original_id for r in searches.duplicate_posts(s, 10, bucket).collect()}
        assert got == expected


def test_non_neutral_opinions(spark):
    rows = [(1, "top", 0, "a", "s", 0.04), (1, "top", 1, "a", "s", 0.05), (1, "top", 2, "a", "s", -0.06)]
    kept = [r.row_idx for r in opinions.non_neutral_opinions(_saved(spark, rows)).collect()]
    assert sorted(kept) == [2]


def test_invalid_pattern_gives_empty_market_only_for_its_search(spark):
    biz = spark.createDataFrame([("a", "Pets", 0.0, 0.0, 4.0, 10)],
                                "business_id string, categories string, latitude double, longitude double, "
                                "stars double, review_count long")
    s = spark.createDataFrame([(1, "pet", None, None), (2, "(", None, None), (3, "[a-", "X", 5.0)],
                              "search_id long, category_pattern string, place string, radius_km double")
    located = spark.createDataFrame([(1, None, None, False), (2, None, None, False), (3, 0.0, 0.0, True)],
                                    "search_id long, lat double, lon double, resolved boolean")
    got = sorted((r.search_id, r.business_id) for r in market.search_market(s, located, biz).collect())
    assert got == [(1, "a")]


def test_suggestions_come_from_an_index_of_suffixes(spark):
    long = "".join(chr(97 + (k * k) % 23) for k in range(1000))
    cities = ["Rome", "ROMFORD", "Chrome Hill", "İzmir", "a", "", None, long]
    typed = ["rom", "R", "ome", "hill", " ", "e h", "", None, "romeo", "zm", long[500:], long[3:5].upper(), "a"]
    searches_df = spark.createDataFrame([(k, None, t) for k, t in enumerate(typed)], "search_id long, category string, address string")
    cities_df = spark.createDataFrame([(c,) for c in cities], "city string")
    terms = spark.createDataFrame([], "term string, position int")
    got = {(r["search_id"], r["suggestion"]) for r in searches.suggest_terms(searches_df, terms, cities_df).collect()}
    assert got == {(k, c) for k, t in enumerate(typed) for c in cities if t and c and t.lower() in c.lower()}
    heads = cities_df.select(F.explode(searches._suffix_heads(F.lower("city"))))
    assert heads.where(F.length("col") > 0).count() <= sum(len(c or "") for c in cities) + 2


def test_disjoint_bottom_compares_only_the_lowest_with_the_top(spark):
    m = spark.createDataFrame([(1, f"b{i:02d}", float(i % 7)) for i in range(40)], "search_id long, business_id string, ratings double")
    lowest = cohorts.bottom_businesses(m, 3, disjoint=True)
    assert "row_number(), 6, Partial" in lowest._jdf.queryExecution().executedPlan().toString()
    assert [r.business_id for r in lowest.orderBy("rank").collect()] == ["b00", "b07", "b14"]


def test_cohorts_without_a_radius_rank_many_businesses_of_one_text(spark):
    ratings = lambda i: None if i % 50 == 0 else float(i * 37 % 101)
    rows = [(f"b{i:03d}", None, None, ("Pizza", "Pizza, Bars", None)[i % 3], ratings(i), 1) for i in range(400)]
    biz = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, categories string, stars double, review_count int")
    typed = spark.createDataFrame([(1, "pizza", None, None), (2, None, None, None)],
                                  "search_id long, category_pattern string, place string, radius_km double")
    located = spark.createDataFrame([], "search_id long, resolved boolean, lat double, lon double")
    for disjoint in (False, True):
        got = market.market_cohorts(typed, located, biz, 3, disjoint).collect()
        for search in (1, 2):
            held = [(r[4], r[0]) for r in rows if search == 2 or r[3]]
            order = lambda sign: [b for _, b in sorted((float("inf") if v is None else sign * v, b) for v, b in held)]
            top = order(-1)[:3]
            bottom = [b for b in order(1) if not disjoint or b not in top][:3]
            for cohort, expected in (("top", top), ("bottom", bottom)):
                assert [r.business_id for r in sorted((r for r in got if (r.search_id, r.cohort) == (search, cohort)), key=lambda r: r.position)] == expected
