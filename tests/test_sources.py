"""Other storage formats yield the same typed rows; loader quarantine works."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from sitelens import schemas
from sitelens.operators import market, profiles
from sitelens.sources import formats, loaders, opinion_files
from sitelens.sources.tables import read_table


def test_business_csv_round_trip(spark, sf001, tmp_path):
    pdf = pd.read_parquet(os.path.join(sf001, "business.parquet"))
    pdf.insert(0, "", range(len(pdf)))  # an unnamed index column first, as pandas exports do
    path = str(tmp_path / "business.csv")
    pdf.to_csv(path, index=False)
    got = formats.read_business_csv(spark, path)
    want = read_table(spark, sf001, "business")
    assert got.schema == want.schema
    # A CSV export writes empty and missing text the same way.
    blank = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in want.dtypes]
    got, want = got.select(*blank), want.select(*blank)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reviews_csv_keeps_multiline_text(spark, tmp_path):
    # Made-up review text with a comma, doubled quotes and a line break.
    text = 'Great, "really" great\nsecond line'
    pdf = pd.DataFrame([{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4.0,
                         "useful": 0, "funny": 0, "cool": 0, "text": text, "date": "2020-01-01 10:00:00"}])
    path = str(tmp_path / "reviews.csv")
    pdf.to_csv(path, index=False)
    row = formats.read_reviews_csv(spark, path).first()
    assert row.text == text and row.stars == 4.0 and row.date is not None


def test_business_json_maps(spark, tmp_path):
    path = str(tmp_path / "business.json")
    with open(path, "w") as fh:
        fh.write(json.dumps({"business_id": "b1", "stars": 4.5, "review_count": 10, "is_open": 1,
                             "attributes": {"WiFi": "u'free'", "BusinessParking": "{'lot': True}"},
                             "hours": {"Monday": "8:0-18:30"}, "extra": 1}) + "\n")
        fh.write(json.dumps({"business_id": "b2", "attributes": None, "hours": None}) + "\n")
    rows = {r.business_id: r for r in formats.read_business_json(spark, path).collect()}
    assert rows["b1"].attributes == {"WiFi": "u'free'", "BusinessParking": "{'lot': True}"}
    assert rows["b1"].ratings == 45.0 and rows["b2"].attributes is None


def test_catalog_table(spark, sf001):
    read_table(spark, sf001, "tips").createOrReplaceTempView("tips_view")
    df = formats.read_catalog_table(spark, "tips_view", schemas.TIPS)
    assert df.count() == read_table(spark, sf001, "tips").count()


def test_business_quarantine(spark):
    raw = spark.createDataFrame(
        [("a", "{'WiFi': 'free'}", "{'Monday': '8:0-9:0'}"), ("b", "{'WiFi': oops}", None),
         ("c", None, "not a dict")],
        "business_id string, attributes string, hours string")
    for c in schemas.BUSINESS.fieldNames():
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast(schemas.BUSINESS[c].dataType))
    good, bad = loaders.load_business(raw.select(*schemas.BUSINESS.fieldNames()))
    assert [r.business_id for r in good.collect()] == ["a"]
    assert sorted((r.business_id, r.reason) for r in bad.collect()) == [
        ("b", "unreadable attributes"), ("c", "unreadable hours")]


def test_category_modes(spark):
    biz = spark.createDataFrame([("a", "Pets, Vets"), ("b", "Carpet Cleaning"), ("c", "C++ (Dev)")],
                                "business_id string, categories string")
    s = spark.createDataFrame([(1, "pet"), (2, "(dev)"), (3, " PETS ")], "search_id long, category_pattern string")
    lit = sorted(tuple(r) for r in market.category_filter(s, biz, "literal").collect())
    assert lit == [(1, "a"), (1, "b"), (2, "c")]
    tag = sorted(tuple(r) for r in market.category_filter(s, biz, "tag").collect())
    assert tag == [(3, "a")]


def test_common_attributes_least(spark):
    pairs = spark.createDataFrame([(1, "top", "WiFi", "free", 5), (1, "top", "WiFi", "no", 3),
                                   (1, "top", "Noise", "quiet", 4)],
                                  "search_id long, cohort string, key string, value string, n long")
    most = {r.key: (r.value, r.position) for r in profiles.common_attributes(pairs).collect()}
    least = {r.key: (r.value, r.position) for r in profiles.common_attributes(pairs, "least").collect()}
    assert most == {"WiFi": ("free", 1), "Noise": ("quiet", 2)}
    assert least == {"WiFi": ("no", 1), "Noise": ("quiet", 2)}


def test_tips_csv_and_feedback_of(spark, sf001, tmp_path):
    pdf = pd.read_parquet(os.path.join(sf001, "tips.parquet"))
    path = str(tmp_path / "tips.csv")
    pdf.to_csv(path, index=False)
    tips = formats.read_tips_csv(spark, path)
    assert tips.count() == len(pdf)
    ids = spark.createDataFrame([(b,) for b in pdf.business_id.unique()[:5]], "business_id string")
    picked = formats.feedback_of(tips, ids)
    assert picked.count() == int(pdf.business_id.isin(pdf.business_id.unique()[:5]).sum())


def test_opinion_files_keep_blanks_and_backslashes(spark, tmp_path):
    rows = [(1, "top", 0, "food", "  blanks around  ", 0.5), (1, "top", 1, None, "\\N", -0.5),
            (1, "top", 2, "x", 'two\nlines, "quoted"', 0.1), (1, "top", 3, "y", "", 0.2)]
    schema = "batch_id long, cohort string, row_idx long, feature string, sentence string, sentiment double"
    opinion_files.write_opinions(spark.createDataFrame(rows, schema), str(tmp_path / "opinions"))
    back = opinion_files.read_opinions(spark, str(tmp_path / "opinions")).orderBy("row_idx").collect()
    assert [tuple(r) for r in back] == [(b, c, i, f, s, v) for b, c, i, f, s, v in rows]


def test_every_search_is_geocoded(spark, tmp_path):
    from sitelens.plans import market_jobs

    spark.createDataFrame([(1, "Paris", "5"), (2, " paris ", "ten"), (3, " ", "5")],
                          "search_id long, address string, distance string") \
        .selectExpr("*", "timestamp'2024-01-01' AS submitted_at", "cast(null AS string) AS category") \
        .write.parquet(str(tmp_path / "searches.parquet"))
    spark.createDataFrame([("Paris", 1, 2.35, 48.86)], "place string, rank int, lon double, lat double") \
        .write.parquet(str(tmp_path / "gazetteer.parquet"))
    got = market_jobs.geocode_searches_job(spark, str(tmp_path)).orderBy("search_id").collect()
    assert [(r["search_id"], r["resolved"]) for r in got] == [(1, True), (2, True), (3, False)]
