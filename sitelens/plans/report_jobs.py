"""The market report and site scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import strip_unicode
from sitelens.operators import aggregates, areas, cohorts, market, opinions, profiles
from sitelens.plans.inputs import Inputs
from sitelens.sources.workspace import run_dir, written_table

SITE_RADIUS_KM = 5.0


def batch_positive_share(saved_opinions: DataFrame, batch_id: int | None = None) -> DataFrame:
    """positive_pct of one batch (the earliest when not given), as one row."""
    share = opinions.positive_share(saved_opinions)
    if batch_id is None:
        chosen = share.agg(F.min("batch_id").alias("batch_id"))
    else:
        chosen = share.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    return share.join(chosen, "batch_id").select("batch_id", "positive_pct")


def report_summary(typed_searches: DataFrame, located: DataFrame, stats: DataFrame,
                   positive: DataFrame) -> DataFrame:
    """One summary row per usable search.

    ``stats`` holds the non-empty markets' sizes and percentages (see
    ``market.market_stats``).  status is ``unresolved`` when a radius
    applies but the place was not found, ``empty`` when the market has no
    rows, else ``ok``.  Percentages skip NULLs; the score is NULL when any
    part is.
    """
    s = typed_searches.select("search_id", "place", "radius_km") \
        .join(located.select("search_id", "resolved"), "search_id", "left")
    radius_applies = F.col("place").isNotNull() & F.col("radius_km").isNotNull()
    size = F.coalesce("market_size", F.lit(0)).cast("long")
    status = (F.when(radius_applies & ~F.coalesce("resolved", F.lit(False)), "unresolved")
              .when(size == 0, "empty").otherwise("ok"))
    positive_pct = positive.select(F.max("positive_pct")).scalar()  # one value per report
    out = (s.join(stats, "search_id", "left")
           .select("search_id", status.alias("status"), size.alias("market_size"),
                   F.coalesce("open_count", F.lit(0)).cast("long").alias("open_count"),
                   F.coalesce("closed_count", F.lit(0)).cast("long").alias("closed_count"),
                   "open_pct", "stars_pct", positive_pct.alias("positive_pct")))
    score = aggregates.success_score(F.col("open_pct"), F.col("stars_pct"), F.col("positive_pct"))
    return out.withColumn("success_score", score) \
        .withColumn("band", aggregates.score_band(F.col("success_score")))


def summary_rows(inp: Inputs, positive: DataFrame) -> DataFrame:
    return report_summary(inp.typed_searches, inp.located, inp.stats, positive)


def success_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    positive = batch_positive_share(inp.table("saved_opinions"))
    return summary_rows(inp, positive).select(
        "search_id", "open_pct", "stars_pct", "positive_pct",
        F.col("success_score").alias("score"), "band")


def market_report(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10,
                  batch_id: int | None = None) -> DataFrame:
    """Answer every search and write the report tables under ``out_dir``.

    Written tables: ``market``, ``cohorts`` (top, bottom, other with
    details), ``typical_hours``, ``common_attributes``, ``keywords`` (per
    batch and cohort), ``summary`` and ``quarantine``.  The two listings hold a
    row per search and business of its market; they go straight to their
    tables, and no other step reads or shuffles them.  Returns the summary read
    back.
    """
    inp = Inputs(spark, data_dir, k)
    inp.market_rows.write.mode("overwrite").parquet(os.path.join(out_dir, "market"))
    inp.search_quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    profiles.business_listing(inp.listed_cohorts, "position") \
        .write.mode("overwrite").partitionBy("cohort").parquet(os.path.join(out_dir, "cohorts"))
    profiles.typical_hours(inp.top, profiles.opening_hours(inp.member_maps, hyphen_needed=False), inp.searches_with_market) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "typical_hours"))
    profiles.common_attributes(profiles.attribute_pair_counts(inp.members, inp.member_maps)) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "common_attributes"))
    saved = inp.table("saved_opinions")
    opinions.review_insights(saved).write.mode("overwrite") \
        .partitionBy("batch_id", "cohort").parquet(os.path.join(out_dir, "keywords"))
    positive = batch_positive_share(saved, batch_id)
    summary_rows(inp, positive) \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "summary"))


def market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_report(spark, data_dir, run_dir(spark, "market_report", data_dir))


def alternative_report(spark: SparkSession, data_dir: str, out_dir: str, k: int = 10,
                       batch_id: int | None = None, hi: float = 0.7, lo: float = -0.4) -> DataFrame:
    """Answer every search with cohorts that never overlap and keywords in order of their sentiment.

    One row per search and cohort.  Written under ``out_dir``: ``cohorts``,
    ``common_attributes``, ``keywords`` and ``quarantine``.  Keywords come from
    one saved batch, the earliest when none is given.
    """
    inp = Inputs(spark, data_dir, k)
    saved = inp.table("saved_opinions")
    if batch_id is None:
        batch = saved.join(saved.agg(F.min("batch_id").alias("batch_id")), "batch_id", "left_semi")
    else:
        batch = saved.where(F.col("batch_id") == batch_id)
    written_table(inp.search_quarantine, os.path.join(out_dir, "quarantine"))
    members = written_table(market.market_cohorts(inp.typed_searches, inp.located, inp.placed, k, disjoint=True),
                            os.path.join(out_dir, "cohorts"), by=("cohort",))
    written_table(profiles.common_attributes(profiles.attribute_pair_counts(members, inp.maps_of(members))),
                  os.path.join(out_dir, "common_attributes"))
    keywords = written_table(
        opinions.keywords_by_sentiment(opinions.keyword_summary(opinions.strong_opinions(batch, hi, lo))),
        os.path.join(out_dir, "keywords"), by=("cohort",))

    def listed(rows: DataFrame, keys: list[str], item: str, name: str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("position", item)))
        return rows.groupBy(*keys).agg(F.transform(in_order, lambda x: x[item]).alias(name))

    empty = F.array().cast("array<string>")
    return (summary_rows(inp, batch_positive_share(saved, batch_id))
            .select("search_id", F.explode(F.array(F.lit(cohorts.TOP), F.lit(cohorts.BOTTOM))).alias("cohort"),
                    "status", "success_score")
            .join(listed(members, ["search_id", "cohort"], "business_id", "members"), ["search_id", "cohort"], "left")
            .join(listed(keywords, ["cohort"], "feature", "keywords"), "cohort", "left")
            .select("search_id", "cohort", "status", "success_score", F.coalesce("members", empty).alias("members"),
                    F.coalesce("keywords", empty).alias("keywords")))


def alternative_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alternative_report(spark, data_dir, run_dir(spark, "alternative_report", data_dir))


def score_all_sites(business: DataFrame, radius_km: float = SITE_RADIUS_KM) -> DataFrame:
    """Every business as a candidate site for its first category label.

    The market of a site is every business within ``radius_km`` (rounded
    haversine) whose categories contain the label, ignoring case.  Areas
    inside a circle are summed once per label, so work grows with the
    number of sites and not with the number of pairs in a city.
    """
    b = areas.with_areas(market.popularity_score(business))
    label = strip_unicode(F.substring_index(F.col("categories"), ",", 1))
    sites = b.where("area is not null").select(
        F.col("business_id").alias("search_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.lit(radius_km).alias("radius_km"), label.alias("category_pattern")).where(F.col("category_pattern") != "")
    parts = [F.count("*").alias("n"), *(F.sum(c).alias(f"sum_{c}") for c in ("is_open", "stars", "ratings")),
             *(F.count(c).alias(f"n_{c}") for c in ("is_open", "stars", "ratings"))]
    mean = lambda c: F.try_divide(F.col(f"sum_{c}").cast("double"), F.col(f"n_{c}"))
    return market.near_sums(sites, b, parts, mode="literal") \
        .join(sites.select("search_id", F.col("category_pattern").alias("label")), "search_id").select(
            F.col("search_id").alias("business_id"), "label", F.col("n").alias("market_size"),
            (mean("is_open") * 100).alias("open_pct"), (mean("stars") * 100 / 5).alias("stars_pct"),
            mean("ratings").alias("mean_ratings"))


def score_all_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_all_sites(Inputs(spark, data_dir).table("business"))
