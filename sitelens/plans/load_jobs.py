"""Loading jobs that write tables under the shared folder and read them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators.business_stats import city_vocabulary
from sitelens.plans.inputs import Inputs
from sitelens.sources import loaders, opinion_files
from sitelens.sources.workspace import data_key, output_dir, run_dir


def load_business_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed business table and its quarantine; return the table."""
    good, bad = loaders.load_business(Inputs(spark, data_dir).table("business"))
    good.write.mode("overwrite").parquet(os.path.join(out_dir, "business"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "business_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "business"))


def load_searches_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed searches and the quarantined rows with their reason."""
    good, bad = loaders.load_searches(Inputs(spark, data_dir).table("searches"))
    good.write.mode("overwrite").parquet(os.path.join(out_dir, "searches"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "search_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "searches"))


def load_reviews_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge a review delivery into the review table keyed by review_id.

    Known reviews merge into ``reviews``; reviews of unknown businesses
    merge into ``review_quarantine``.  Both merges add only new keys, so a
    rerun over the same or an overlapping delivery changes nothing.
    """
    inp = Inputs(spark, data_dir)
    good, bad = loaders.load_reviews(inp.table("reviews"), inp.table("business"))
    loaders.merge_by_key(spark, good, os.path.join(out_dir, "reviews"), "review_id")
    loaders.merge_by_key(spark, bad, os.path.join(out_dir, "review_quarantine"), "review_id")
    return spark.read.parquet(os.path.join(out_dir, "reviews"))


def load_tips_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every delivered tip of a known business; quarantine the rest."""
    inp = Inputs(spark, data_dir)
    good, bad = loaders.load_tips(inp.table("tips"), inp.table("business"))
    good.write.mode("overwrite").parquet(os.path.join(out_dir, "tips"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "tip_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "tips"))


def load_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_business_tables(spark, data_dir, run_dir(spark, "load_business", data_dir))


def load_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_searches_tables(spark, data_dir, run_dir(spark, "load_searches", data_dir))


def load_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reviews_tables(spark, data_dir, output_dir(spark, "load_reviews", data_key(data_dir)))


def load_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tips_tables(spark, data_dir, run_dir(spark, "load_tips", data_dir))


def write_opinions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every opinion row into per-batch, per-cohort files and read them back."""
    path = run_dir(spark, "opinion_files", data_dir)
    opinion_files.write_opinions(Inputs(spark, data_dir).table("saved_opinions"), path)
    return opinion_files.read_opinions_typed(spark, path)


def read_saved_opinions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read opinion files as saved by a mining run, bound by header name."""
    path = run_dir(spark, "saved_opinion_files", data_dir)
    opinion_files.write_opinions(Inputs(spark, data_dir).table("saved_opinions"), path)
    return opinion_files.read_opinions_typed(spark, path)


def city_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city list offered to users (JSON lines) and return it."""
    path = run_dir(spark, "city_vocabulary", data_dir)
    city_vocabulary(Inputs(spark, data_dir).table("business")).write.mode("overwrite").json(path)
    return spark.read.schema("city string, n bigint").json(path)
