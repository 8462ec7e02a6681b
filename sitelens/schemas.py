"""Declared schemas of the input tables.

Readers bind columns by name with these types, so extra columns in the
files are ignored and a missing column is an error rather than a shift.
"""

from pyspark.sql import types as T

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

TIPS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("compliment_count", T.LongType()),
])

SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("distance", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

CATEGORY_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

SAVED_OPINIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
])

WORD_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("is_stop", T.BooleanType()),
    T.StructField("valence", T.DoubleType()),
])

TABLES = {
    "business": BUSINESS,
    "reviews": REVIEWS,
    "tips": TIPS,
    "searches": SEARCHES,
    "gazetteer": GAZETTEER,
    "category_terms": CATEGORY_TERMS,
    "saved_opinions": SAVED_OPINIONS,
    "word_lexicon": WORD_LEXICON,
}
