"""Listing-wide jobs: vocabularies, city and label statistics, feedback checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import business_stats as bs
from sitelens.operators import duplicates
from sitelens.plans.inputs import Inputs


def category_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bs.category_vocabulary(Inputs(spark, data_dir).table("business"))


def city_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bs.city_category_stats(Inputs(spark, data_dir).table("business"))


def city_category_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bs.city_category_leaderboard(Inputs(spark, data_dir).table("business"))


def review_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return bs.review_count_reconciliation(inp.table("business"), inp.table("reviews"))


def feedback_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return bs.feedback_orphans(inp.table("business"), inp.table("reviews"), inp.table("tips"))


def business_feedback_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return bs.business_feedback_summary(inp.table("business"), inp.table("reviews"), inp.table("tips"))


def site_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bs.site_gaps(Inputs(spark, data_dir).table("business"))


def customer_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return bs.customer_affinity(inp.table("business"), inp.table("reviews"), inp.table("tips"))


def duplicate_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses listed more than once, so that markets do not count them twice."""
    return duplicates.duplicate_listings(Inputs(spark, data_dir).table("business"))


DUPLICATE_LISTINGS_SQL = """
WITH RECURSIVE b AS (
  SELECT business_id AS id, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name, latitude AS lat, longitude AS lon
  FROM business WHERE isfinite(latitude) AND isfinite(longitude)),
links AS (
  SELECT DISTINCT x.id AS a, y.id AS b FROM b x JOIN b y ON x.name = y.name AND x.name <> '' AND x.id <> y.id
  WHERE round(12742 * asin(least(1, sqrt(sin(radians(y.lat - x.lat) / 2) ** 2
        + cos(radians(x.lat)) * cos(radians(y.lat)) * sin(radians(y.lon - x.lon) / 2) ** 2))), 2) <= 0.1),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS business_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT business_id, group_id, count(*) OVER (PARTITION BY group_id) AS n FROM groups"""
