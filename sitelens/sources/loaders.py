"""Loaders: typed tables out of raw deliveries, with quarantine.

Each loader returns ``(good, quarantine)`` DataFrames; the ``write_*``
functions persist them.  Writes are idempotent: rerunning a load over the
same delivery leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from sitelens.functions.literals import decode_dict_literal, is_dict_literal
from sitelens.operators.market import popularity_score
from sitelens.operators.searches import type_searches
from sitelens.sources.workspace import shared_dir

BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "is_open",
                    "attributes", "categories", "hours"]


def load_business(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode ``attributes`` and ``hours`` into maps and add ``ratings``.

    Rows whose map texts are present but unreadable go to quarantine with
    the failing field named.
    """
    attrs_ok = is_dict_literal(F.col("attributes"))
    hours_ok = is_dict_literal(F.col("hours"))
    staged = raw.withColumn("_attrs_ok", attrs_ok).withColumn("_hours_ok", hours_ok)
    good = (staged.where(F.col("_attrs_ok") & F.col("_hours_ok"))
            .withColumn("attributes", decode_dict_literal(F.col("attributes")))
            .withColumn("hours", decode_dict_literal(F.col("hours"))))
    good = popularity_score(good.select(*BUSINESS_COLUMNS))
    reason = F.concat_ws("; ",
                         F.when(~F.col("_attrs_ok"), F.lit("unreadable attributes")),
                         F.when(~F.col("_hours_ok"), F.lit("unreadable hours")))
    quarantine = (staged.where(~(F.col("_attrs_ok") & F.col("_hours_ok")))
                  .select(*BUSINESS_COLUMNS, reason.alias("reason")))
    return good, quarantine


def unreadable_map_counts(raw: DataFrame) -> DataFrame:
    """(field, unreadable): texts per map field that do not read as dict literals."""
    return raw.select(
        F.inline(F.array(
            F.struct(F.lit("attributes").alias("field"),
                     (~is_dict_literal(F.col("attributes"))).cast("int").alias("bad")),
            F.struct(F.lit("hours").alias("field"),
                     (~is_dict_literal(F.col("hours"))).cast("int").alias("bad"))))
    ).groupBy("field").agg(F.sum("bad").cast("long").alias("unreadable"))


def load_searches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed search requests; unusable radius texts go to quarantine."""
    return type_searches(raw)


def split_known(feedback: DataFrame, business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows naming a listed business, and the orphans (semi/anti joins)."""
    ids = business.select("business_id")
    return (feedback.join(ids, "business_id", "left_semi"),
            feedback.join(ids, "business_id", "left_anti"))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; re-deliveries are identical copies, any one serves."""
    return reviews.dropDuplicates(["review_id"])


def load_reviews(raw: DataFrame, business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct reviews of known businesses, and distinct orphan reviews."""
    known, orphans = split_known(distinct_reviews(raw), business)
    return known.select(*raw.columns), orphans.select(*raw.columns)


def load_tips(raw: DataFrame, business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tips of known businesses, every delivered row kept; orphans quarantined."""
    known, orphans = split_known(raw, business)
    return known.select(*raw.columns), orphans.select(*raw.columns)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def merge_by_key(spark: SparkSession, delivery: DataFrame, table_path: str, key: str) -> DataFrame:
    """Append the delivery's rows whose key is not yet in the table.

    The table is a folder of Parquet files; each merge appends only new
    keys (anti-join against the keys already stored), so merging the same
    or an overlapping delivery again adds nothing.  Returns the new rows.
    """
    shared_dir(spark)
    fresh = delivery.dropDuplicates([key])
    if _exists(spark, table_path):
        stored = spark.read.parquet(table_path).select(key)
        fresh = fresh.join(stored, key, "left_anti")
    # Materialise before appending: the anti-join reads the folder being written.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(table_path)
    return fresh


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
