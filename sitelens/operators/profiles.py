"""Profiles of cohort members: typical opening hours and shared attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions import hours as H
from sitelens.functions.numeric import round_half_even


def opening_hours(business: DataFrame, hyphen_needed: bool = True) -> DataFrame:
    """(business_id, day, open_hour, close_hour) for each day in the hours map."""
    return (business.select("business_id", F.explode("hours").alias("day", "span"))
            .select("business_id", "day",
                    H.open_hour(F.col("span")).alias("open_hour"),
                    H.close_hour(F.col("span"), hyphen_needed).alias("close_hour")))


def weekday_frame(searches: DataFrame) -> DataFrame:
    """Seven rows per search, Monday (1) to Sunday (7)."""
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(i + 1).alias("day_index"))
                     for i, d in enumerate(H.WEEKDAYS)])
    return searches.select("search_id", F.inline(days))


def typical_hours(members: DataFrame, hours: DataFrame, searches_with_market: DataFrame) -> DataFrame:
    """Mean opening and closing hour per weekday over a cohort.

    Zero hours are dropped from each side independently; means round half
    to even; days nobody reports stay NULL.  No midnight wrap.
    """
    h = (members.select("search_id", "business_id")
         .join(hours, "business_id")
         .groupBy("search_id", "day")
         .agg(F.avg(F.nullif(F.col("open_hour"), F.lit(0))).alias("o"),
              F.avg(F.nullif(F.col("close_hour"), F.lit(0))).alias("c")))
    return (weekday_frame(searches_with_market).join(h, ["search_id", "day"], "left")
            .select("search_id", "day", "day_index",
                    round_half_even(F.col("o"), 0).cast("int").alias("open_hour"),
                    round_half_even(F.col("c"), 0).cast("int").alias("close_hour")))


def attribute_pair_counts(members: DataFrame, business: DataFrame) -> DataFrame:
    """(search_id, cohort, key, value, n) for pairs held by more than one member."""
    pairs = business.select("business_id", F.explode("attributes").alias("key", "value"))
    return (members.select("search_id", "cohort", "business_id")
            .join(pairs, "business_id")
            .groupBy("search_id", "cohort", "key", "value")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def common_attributes(pair_counts: DataFrame, pick: str = "most") -> DataFrame:
    """One value per key, keys ordered by how many members share it.

    ``pick="most"`` keeps the most shared value (ties to the smallest
    value).  ``pick="least"`` keeps the least shared of the repeated values,
    as building a dict from pairs sorted by falling count does, while the
    key keeps the position of its most shared value.
    """
    if pick not in ("most", "least"):
        raise ValueError("pick must be 'most' or 'least'")
    sign = -1 if pick == "most" else 1
    best = (pair_counts.groupBy("search_id", "cohort", "key")
            .agg(F.min(F.struct((F.col("n") * sign).alias("sn"), F.col("value"))).alias("b"),
                 F.max("n").alias("top_n"))
            .select("search_id", "cohort", "key", F.col("b.value").alias("value"),
                    (F.col("b.sn") * sign).alias("n"), "top_n"))
    w = Window.partitionBy("search_id", "cohort").orderBy(F.col("top_n").desc(), F.col("key").asc())
    return best.withColumn("position", F.row_number().over(w)).drop("top_n")


#: What a listing shows of a business, besides its status.
LISTED = ("name", "address", "city", "stars", "review_count", "categories")


def business_listing(rows: DataFrame, *more: str) -> DataFrame:
    """Detail rows for every cohort row, with Open / Permanently Closed status.

    ``rows`` hold search_id, cohort, business_id, distance_km, is_open, the ``LISTED`` columns and ``more`` to keep.
    """
    status = F.when(F.col("is_open") == 1, "Open").otherwise("Permanently Closed")
    return rows.select("search_id", "cohort", "business_id", *LISTED, "distance_km", status.alias("status"), *more)
