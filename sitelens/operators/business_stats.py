"""Listing-wide statistics: cities, category labels, feedback reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.text import strip_unicode


def category_labels(business: DataFrame) -> DataFrame:
    """(business_id, label): labels split at every comma, trimmed, empty ones dropped."""
    labels = F.array_distinct(F.filter(
        F.transform(F.split(F.col("categories"), ","), lambda x: strip_unicode(x)),
        lambda x: x != ""))
    return business.where(F.col("categories").isNotNull()) \
        .select("business_id", F.explode(labels).alias("label"))


def category_vocabulary(business: DataFrame) -> DataFrame:
    """(label, n): distinct labels with the number of businesses holding each."""
    return category_labels(business).groupBy("label").agg(F.count("*").alias("n"))


def city_vocabulary(business: DataFrame) -> DataFrame:
    """(city, n): distinct trimmed cities, case kept, empty dropped."""
    city = strip_unicode(F.col("city"))
    return (business.where(F.col("city").isNotNull()).select(city.alias("city"))
            .where(F.col("city") != "").groupBy("city").agg(F.count("*").alias("n")))


def _city_label_rows(business: DataFrame, *more: str) -> DataFrame:
    city_key = F.lower(strip_unicode(F.col("city")))
    base = business.select("business_id", "categories", "stars", "review_count", "is_open", *more,
                           city_key.alias("city_key"))
    base = base.where(F.col("city_key").isNotNull() & (F.col("city_key") != ""))
    return category_labels(base).join(base, "business_id")


def city_category_stats(business: DataFrame) -> DataFrame:
    return (_city_label_rows(business).groupBy("city_key", "label")
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col("is_open") == 1).alias("open"),
                 F.avg("stars").alias("mean_stars"),
                 F.sum("review_count").alias("reviews")))


def city_category_leaderboard(business: DataFrame, k: int = 10) -> DataFrame:
    rows = _city_label_rows(business).withColumn(
        "ratings", F.col("stars") * F.col("review_count").cast("double"))
    w = Window.partitionBy("city_key", "label").orderBy(
        F.col("ratings").desc_nulls_last(), F.col("business_id"))
    return (rows.select("city_key", "label", "business_id", "ratings",
                        F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("city_key", "label", "business_id", "rank", "ratings"))


def site_gaps(business: DataFrame) -> DataFrame:
    """Cells of 0.01 degree where a category of a city has more demand than its average cell, and no
    more open competitors.

    Coordinates are cut as the decimals they print as.  Only cells are ranked, never businesses.
    """
    cell = lambda c: F.floor(F.col(c).cast("string").cast("decimal(30,20)") * 100).cast("long")
    has = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    located = has("latitude") & has("longitude")
    cells = (_city_label_rows(business.where(located), "latitude", "longitude")
             .groupBy("city_key", "label", cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"))
             .agg(F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("demand"),
                  F.count_if(F.col("is_open") == 1).alias("competitors")))
    group = Window.partitionBy("city_key", "label")
    best = group.orderBy(F.desc("demand"), "competitors", "cell_lat", "cell_lon")
    above = lambda c: F.col(c) * F.count("*").over(group) > F.sum(c).over(group)
    return (cells.withColumn("is_gap", above("demand") & ~above("competitors")).where("is_gap")
            .withColumn("position", F.row_number().over(best)).drop("is_gap"))


def customer_affinity(business: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Per ordered pair of labels: customers who went to one business for each, and their share.

    A customer's businesses of one label shrink to the smallest and largest id: only when both labels
    have a single business, and the same one, is there no second business.
    """
    visits = reviews.select("user_id", "business_id").unionAll(tips.select("user_id", "business_id")) \
        .where("user_id is not null").distinct()
    tastes = visits.join(category_labels(business), "business_id").groupBy("user_id", "label") \
        .agg(F.min("business_id").alias("low"), F.max("business_id").alias("high"))
    others = tastes.select("user_id", F.col("label").alias("other_label"), F.col("low").alias("other_low"),
                           F.col("high").alias("other_high"))
    shared = (tastes.join(others, "user_id").where("label <> other_label")
              .where("low <> high or other_low <> other_high or low <> other_low")
              .groupBy("label", "other_label").agg(F.count("*").alias("shared")))
    customers = tastes.groupBy("label").agg(F.count("*").alias("customers"))
    return shared.join(customers, "label").select(
        "label", "other_label", "shared", (F.col("shared") * 100 / F.col("customers")).alias("pct"))


def review_count_reconciliation(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed review_count against distinct delivered reviews per business."""
    delivered = (reviews.select("business_id", "review_id").distinct()
                 .groupBy("business_id").agg(F.count("*").alias("delivered")))
    return (business.select("business_id", F.col("review_count").alias("listed"))
            .join(delivered, "business_id", "left")
            .select("business_id", "listed",
                    F.coalesce("delivered", F.lit(0)).alias("delivered"))
            .withColumn("gap", F.col("listed") - F.col("delivered")))


def feedback_orphans(business: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Reviews and tips naming an unlisted business, per source and business."""
    ids = business.select("business_id")
    r = (reviews.join(ids, "business_id", "left_anti")
         .groupBy("business_id")
         .agg(F.count("*").alias("rows"), F.count_distinct("review_id").alias("distinct_reviews"))
         .select(F.lit("review").alias("source"), "business_id", "rows", "distinct_reviews"))
    t = (tips.join(ids, "business_id", "left_anti")
         .groupBy("business_id").agg(F.count("*").alias("rows"))
         .select(F.lit("tip").alias("source"), "business_id", "rows",
                 F.lit(None).cast("long").alias("distinct_reviews")))
    return r.unionByName(t)


def business_feedback_summary(business: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Per business: distinct reviews, their mean stars and date range, tip rows."""
    r = (reviews.dropDuplicates(["review_id"])
         .groupBy("business_id")
         .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_review_stars"),
              F.min("date").alias("first_review"), F.max("date").alias("last_review")))
    t = tips.groupBy("business_id").agg(F.count("*").alias("n_tips"))
    return (business.select("business_id").join(r, "business_id", "left").join(t, "business_id", "left")
            .select("business_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
                    "mean_review_stars", "first_review", "last_review",
                    F.coalesce("n_tips", F.lit(0)).alias("n_tips")))
