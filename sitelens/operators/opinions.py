"""Keyword tables and positive share from saved opinion rows.

Opinion rows carry ``(batch_id, cohort, row_idx)``: a mining run, the
cohort file and the row position in it.  Every threshold reads the
sentiment rounded to one decimal, half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.numeric import round_half_even
from sitelens.functions.text import clean_sentence

POSITIVE = 0.4
STRONG_HIGH = 0.9
STRONG_LOW = -0.7

FILE_KEY = ["batch_id", "cohort"]


def rounded_opinions(opinions: DataFrame) -> DataFrame:
    return opinions.withColumn("rounded", round_half_even(F.col("sentiment"), 1))


def positive_share(opinions: DataFrame, positive: float = POSITIVE) -> DataFrame:
    """Per batch, pooling both cohorts: 100 * count(rounded > positive) / count(*)."""
    r = round_half_even(F.col("sentiment"), 1)
    return (opinions.groupBy("batch_id")
            .agg(F.count("*").alias("mentions"), F.count_if(r > positive).alias("positive"))
            .withColumn("positive_pct",
                        F.try_divide(F.col("positive") * 100.0, F.col("mentions"))))


def strong_opinions(opinions: DataFrame, hi: float = STRONG_HIGH, lo: float = STRONG_LOW) -> DataFrame:
    """Top rows rounding to >= hi and bottom rows rounding to <= lo, rounded in place."""
    r = round_half_even(F.col("sentiment"), 1)
    keep = (((F.col("cohort") == "top") & (r >= hi) & (r != 0))
            | ((F.col("cohort") == "bottom") & (r <= lo) & (r != 0)))
    return opinions.where(keep).withColumn("sentiment", r)


def non_neutral_opinions(opinions: DataFrame) -> DataFrame:
    """Drop mentions whose rounded sentiment is exactly zero.

    After ``strong_opinions`` with the default thresholds this removes
    nothing; it matters with thresholds that admit zero.
    """
    return opinions.where(round_half_even(F.col("sentiment"), 1) != 0)


def feature_counts(strong: DataFrame, min_count: int = 2) -> DataFrame:
    return (strong.where(F.col("feature").isNotNull())
            .groupBy(*FILE_KEY, "feature").agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


def first_opinion_per_feature(strong: DataFrame) -> DataFrame:
    first = F.min(F.struct("row_idx", "sentence", "sentiment")).alias("f")
    return (strong.where(F.col("feature").isNotNull())
            .groupBy(*FILE_KEY, "feature").agg(first)
            .select(*FILE_KEY, "feature", "f.row_idx", "f.sentence", "f.sentiment"))


def keyword_summary(strong: DataFrame, min_count: int = 2) -> DataFrame:
    """Repeated strong features with count and first sentence, in one aggregate."""
    first = F.min(F.struct("row_idx", "sentence", "sentiment")).alias("f")
    return (strong.where(F.col("feature").isNotNull())
            .groupBy(*FILE_KEY, "feature")
            .agg(F.count("*").alias("occurrences"), first)
            .where(F.col("occurrences") >= min_count)
            .select(*FILE_KEY, "feature", "occurrences", "f.sentence", "f.sentiment"))


def keywords_by_occurrences(summary: DataFrame) -> DataFrame:
    w = Window.partitionBy(*FILE_KEY).orderBy(F.col("occurrences").desc(), F.col("feature"))
    return summary.withColumn("position", F.row_number().over(w))


def keywords_by_sentiment(summary: DataFrame) -> DataFrame:
    signed = F.when(F.col("cohort") == "top", -F.col("sentiment")).otherwise(F.col("sentiment"))
    w = Window.partitionBy(*FILE_KEY).orderBy(signed, F.col("feature"))
    return summary.withColumn("position", F.row_number().over(w))


def keyword_rank(summary: DataFrame) -> DataFrame:
    """Dense rank by occurrences ascending; word-cloud font size 20 + rank * 8 / 3."""
    w = Window.partitionBy(*FILE_KEY).orderBy(F.col("occurrences"))
    rank = F.dense_rank().over(w)
    return summary.select(*FILE_KEY, "feature", rank.alias("rank")) \
        .withColumn("font_size", F.lit(20.0) + F.col("rank") * 8.0 / 3.0)


def keyword_intensity(summary: DataFrame) -> DataFrame:
    """Position on the colour scale: weight = max/2 + n/2 placed on [min, max - 3]."""
    w = Window.partitionBy(*FILE_KEY)
    mx = F.max("occurrences").over(w).cast("double")
    mn = F.min("occurrences").over(w).cast("double")
    weight = mx / 2 + F.col("occurrences").cast("double") / 2
    width = (mx - 3) - mn
    return summary.select(*FILE_KEY, "feature", weight.alias("weight"),
                          F.when(width != 0, (weight - mn) / width).alias("intensity"))


def modal_sentiment_rows(opinions: DataFrame) -> DataFrame:
    """Rows whose exact sentiment value is the most frequent in their file, ties kept."""
    counts = opinions.groupBy(*FILE_KEY, "sentiment").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*FILE_KEY)
    modal = (counts.withColumn("mx", F.max("n").over(w)).where(F.col("n") == F.col("mx"))
             .select(*FILE_KEY, "sentiment"))
    return (opinions.join(modal, [*FILE_KEY, "sentiment"], "left_semi")
            .select(*FILE_KEY, "row_idx", "feature", "sentence", "sentiment"))


def review_insights(opinions: DataFrame, hi: float = STRONG_HIGH, lo: float = STRONG_LOW,
                    min_count: int = 2) -> DataFrame:
    """Keyword table per file: repeated strong features, cleaned first sentence, position."""
    summary = keyword_summary(strong_opinions(opinions, hi, lo), min_count)
    return (keywords_by_occurrences(summary)
            .withColumn("sentence", clean_sentence(F.col("sentence")))
            .select(*FILE_KEY, "feature", "occurrences", "sentence", "sentiment", "position"))
