"""Jobs over saved opinion files: rounding, keyword tables, positive share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import clean_sentence
from sitelens.operators import opinions as op
from sitelens.plans.inputs import Inputs
from sitelens.sources.workspace import run_dir, written_table


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("saved_opinions")


def rounded_opinions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.rounded_opinions(_saved(spark, data_dir))


def positive_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.positive_share(_saved(spark, data_dir))


def strong_opinions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.strong_opinions(_saved(spark, data_dir))


def feature_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.feature_counts(op.strong_opinions(_saved(spark, data_dir)))


def first_opinion_per_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.first_opinion_per_feature(op.strong_opinions(_saved(spark, data_dir)))


def keyword_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.keyword_summary(op.strong_opinions(_saved(spark, data_dir)))


def keywords_by_occurrences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = op.keyword_summary(op.strong_opinions(_saved(spark, data_dir)))
    return op.keywords_by_occurrences(s).select("batch_id", "cohort", "feature", "occurrences", "position")


def keywords_by_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = op.keyword_summary(op.strong_opinions(_saved(spark, data_dir)))
    return op.keywords_by_sentiment(s).select("batch_id", "cohort", "feature", "sentiment", "position")


def keyword_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.keyword_rank(op.keyword_summary(op.strong_opinions(_saved(spark, data_dir))))


def keyword_intensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.keyword_intensity(op.keyword_summary(op.strong_opinions(_saved(spark, data_dir))))


def modal_sentiment_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.modal_sentiment_rows(_saved(spark, data_dir))


def clean_sentence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, data_dir).select("batch_id", "cohort", "row_idx",
                                          clean_sentence(F.col("sentence")).alias("cleaned"))


def review_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword table of every saved file; the positive share of every run is written beside it."""
    saved = _saved(spark, data_dir)
    folder = run_dir(spark, "review_insights", data_dir)
    written_table(op.positive_share(saved), os.path.join(folder, "positive_share"))
    return written_table(op.review_insights(saved), os.path.join(folder, "keywords"), by=("batch_id", "cohort"))
