"""Cohorts of a market: the k most and least popular businesses, and the rest.

Top-k per search is a ranking window with a limit; Spark plans it as a
partial ``WindowGroupLimit`` before the shuffle, so a search whose market is
every business still sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP, BOTTOM, OTHER = "top", "bottom", "other"


def _ranked(market: DataFrame, k: int, descending: bool) -> DataFrame:
    order = F.col("ratings").desc_nulls_last() if descending else F.col("ratings").asc_nulls_last()
    w = Window.partitionBy("search_id").orderBy(order, F.col("business_id").asc())
    return (market.select("search_id", "business_id", "ratings",
                          F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k))


def top_businesses(market: DataFrame, k: int = 10) -> DataFrame:
    """k highest ``ratings`` per search, NULLs last, ties by business_id."""
    return _ranked(market, k, descending=True).select("search_id", "business_id", "rank", "ratings")


def bottom_businesses(market: DataFrame, k: int = 10, disjoint: bool = False) -> DataFrame:
    """k lowest ``ratings`` per search, NULLs last, ties by business_id.

    Drawn from the whole market (so small markets overlap the top), or with
    ``disjoint=True`` from what the top k leave.  At most k of the 2k lowest are
    among the top, so no more than these are compared with it.
    """
    pool = market
    if disjoint:
        pool = _ranked(market, 2 * k, descending=False).join(
            top_businesses(market, k).select("search_id", "business_id"), ["search_id", "business_id"], "left_anti")
    return _ranked(pool, k, descending=False).select("search_id", "business_id", "rank", "ratings")


def ends_of(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Rows of each group that can be among the ``k`` first or last of any market holding the whole group.

    With disjoint cohorts ``k`` rows at the low end may belong to the top, so that end keeps twice as many.
    """
    place = lambda order: F.row_number().over(Window.partitionBy(*keys).orderBy(order, "business_id"))
    return rows.withColumns({"_first": place(F.col("ratings").desc_nulls_last()), "_last": place(F.col("ratings").asc_nulls_last())}) \
        .where((F.col("_first") <= k) | (F.col("_last") <= 2 * k)).drop("_first", "_last")


def other_businesses(market: DataFrame, k: int = 10) -> DataFrame:
    """Market rows in neither cohort (anti-join, never NOT IN)."""
    members = (top_businesses(market, k).select("search_id", "business_id")
               .unionByName(bottom_businesses(market, k).select("search_id", "business_id")))
    return market.join(members, ["search_id", "business_id"], "left_anti")


def cohort_members(market: DataFrame, k: int = 10, disjoint: bool = False) -> DataFrame:
    """(search_id, cohort, business_id, position, ratings) for top and bottom."""
    top = top_businesses(market, k).select(
        "search_id", F.lit(TOP).alias("cohort"), "business_id",
        F.col("rank").alias("position"), "ratings")
    bottom = bottom_businesses(market, k, disjoint).select(
        "search_id", F.lit(BOTTOM).alias("cohort"), "business_id",
        F.col("rank").alias("position"), "ratings")
    return top.unionByName(bottom)


def shared_cohorts(members: DataFrame) -> DataFrame:
    """(search_id, cohort, shared_id): the first search whose cohort holds the same businesses.

    Searches of one pattern, or around one place, often have the same cohort; what
    follows from its members alone is worked out for ``shared_id`` only.
    """
    held = members.groupBy("search_id", "cohort").agg(F.sort_array(F.collect_list("business_id")).alias("held"))
    first = held.groupBy("cohort", "held").agg(F.min("search_id").alias("shared_id"))
    return held.join(first, ["cohort", "held"]).select("search_id", "cohort", "shared_id")


def to_sharing_searches(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Rows of the cohorts that stand for others, given to every search with that cohort."""
    return rows.withColumnRenamed("search_id", "shared_id").join(shared, ["shared_id", "cohort"]).select(rows.columns)


def _up_to(last: Column, descending: bool) -> Column:
    """Does a market row rank no later than ``last`` (ratings, business_id)?  NULL ratings rank last."""
    rating, limit = F.col("ratings"), last["ratings"]
    earlier = rating > limit if descending else rating < limit
    tied = rating.eqNullSafe(limit) & (F.col("business_id") <= last["business_id"])
    return tied | F.when(limit.isNull(), rating.isNotNull()).otherwise(F.coalesce(earlier, F.lit(False)))


def others(market: DataFrame, members: DataFrame) -> DataFrame:
    """Market rows in neither cohort, given the cohort members.

    The last member of each cohort tells for every row whether it ranks behind,
    so markets are not compared with their members and not shuffled.  Every task
    gets these last members, one row per search.
    """
    last = lambda cohort: F.max_by(F.struct("ratings", "business_id"), F.when(F.col("cohort") == cohort, F.col("position")))
    ends = members.groupBy("search_id").agg(last(TOP).alias("_top"), last(BOTTOM).alias("_bottom"))
    return market.join(F.broadcast(ends), "search_id") \
        .where(~_up_to(F.col("_top"), True) & ~_up_to(F.col("_bottom"), False)).drop("_top", "_bottom")


def profile_of(market: DataFrame, members: DataFrame) -> DataFrame:
    """Members plus the other market rows (NULL position)."""
    rest = others(market, members).select(
        "search_id", F.lit(OTHER).alias("cohort"), "business_id",
        F.lit(None).cast("int").alias("position"), "ratings")
    return members.select("search_id", "cohort", "business_id", "position", "ratings").unionByName(rest)


def cohort_profile(market: DataFrame, k: int = 10) -> DataFrame:
    """Top, bottom and other rows of every market, with popularity position."""
    return profile_of(market, cohort_members(market, k))
