"""Jobs around search markets: typing, geocoding, markets, cohorts, profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.literals import decode_quote_swapped_json
from sitelens.functions.text import strip_unicode
from sitelens.operators import cohorts, market, profiles, searches
from sitelens.operators.business_stats import city_vocabulary
from sitelens.plans.inputs import Inputs
from sitelens.sources import loaders
from sitelens.sources.workspace import run_dir, written_table


def popularity_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).business.select("business_id", "ratings")


def geocode_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search, whatever its radius text."""
    inp = Inputs(spark, data_dir)
    place = strip_unicode(F.col("address"))
    typed = inp.table("searches").select("search_id", F.when(place != "", place).alias("place"))
    return searches.geocode(typed, inp.table("gazetteer"))


def radius_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    centres = (inp.typed_searches.where(F.col("place").isNotNull() & F.col("radius_km").isNotNull())
               .join(inp.located.where("resolved"), "search_id")
               .select("search_id", "lat", "lon", "radius_km"))
    return market.radius_join(centres, inp.business)


def category_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return market.category_filter(inp.typed_searches, inp.business)


def search_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).market


def market_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    n = F.coalesce(F.col("market_size"), F.lit(0)).cast("long")
    return (inp.typed_searches.select("search_id")
            .join(inp.stats.select("search_id", "market_size"), "search_id", "left")
            .select("search_id", n.alias("n"), (n == 0).alias("is_empty")))


def star_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return market.market_star_bins(inp.typed_searches, inp.located, inp.placed)


def open_closed_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stats.select(
        "search_id", F.col("open_count").alias("open"), F.col("closed_count").alias("closed"))


def _cohort(inp: Inputs, name: str) -> DataFrame:
    return inp.members.where(F.col("cohort") == name).select(
        "search_id", "business_id", F.col("position").alias("rank"), "ratings")


def top_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(Inputs(spark, data_dir), cohorts.TOP)


def bottom_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(Inputs(spark, data_dir), cohorts.BOTTOM)


def bottom_businesses_disjoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    members = market.market_cohorts(inp.typed_searches, inp.located, inp.placed, inp.k,
                                    disjoint=True)
    return members.where(F.col("cohort") == cohorts.BOTTOM).select(
        "search_id", "business_id", F.col("position").alias("rank"), "ratings")


def other_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return cohorts.others(inp.market_rows, inp.members).select("search_id", "business_id")


def cohort_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market by cohort, written for the report."""
    inp = Inputs(spark, data_dir)
    return written_table(cohorts.profile_of(inp.market_rows, inp.members),
                         run_dir(spark, "cohort_profile", data_dir))


def market_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewed businesses and mean stars of every market, year by year."""
    inp = Inputs(spark, data_dir)
    return market.market_trend(inp.typed_searches, inp.located, inp.placed, inp.table("reviews"))


def business_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.business_listing(Inputs(spark, data_dir).listed_cohorts)


def parse_opening_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.opening_hours(Inputs(spark, data_dir).business_maps)


def typical_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return profiles.typical_hours(inp.top, profiles.opening_hours(inp.member_maps, hyphen_needed=False),
                                  inp.searches_with_market)


def attribute_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return profiles.attribute_pair_counts(inp.members, inp.member_maps)


def common_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return profiles.common_attributes(profiles.attribute_pair_counts(inp.members, inp.member_maps))


def decode_business_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened map rows; the count of unreadable texts per field is written
    beside them as ``unreadable_map_counts``."""
    inp = Inputs(spark, data_dir)
    loaders.unreadable_map_counts(inp.table("business")).write.mode("overwrite").parquet(
        os.path.join(run_dir(spark, "decode_business_maps", data_dir), "unreadable_map_counts"))
    maps = inp.business_maps
    return maps.select("business_id", F.inline(F.array(
        F.struct(F.lit("attributes").alias("field"), F.col("attributes").alias("m")),
        F.struct(F.lit("hours").alias("field"), F.col("hours").alias("m"))))) \
        .select("business_id", "field", F.explode("m").alias("key", "value"))


def decode_attributes_quote_swap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Inputs(spark, data_dir).table("business").where(F.col("attributes").isNotNull())
    parsed, as_map = decode_quote_swapped_json(F.col("attributes"))
    return b.select("business_id", parsed.alias("parsed"), as_map.alias("attributes"))


def duplicate_search_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.duplicate_posts(Inputs(spark, data_dir).table("searches"))


def validate_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return searches.validate_categories(inp.table("searches"), inp.table("category_terms"))


def suggest_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return searches.suggest_terms(inp.table("searches"), inp.table("category_terms"),
                                  city_vocabulary(inp.table("business")))
