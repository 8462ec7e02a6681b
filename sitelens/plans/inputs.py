"""Shared inputs of the jobs, built lazily from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.literals import decode_dict_literal
from sitelens.operators import areas, cohorts, market, profiles, searches
from sitelens.sources.tables import read_table
from sitelens.sources.workspace import temporary_table


class Inputs:
    """Typed tables and the derived market of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, k: int = 10):
        self.spark = spark
        self.data_dir = data_dir
        self.k = k

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def business(self) -> DataFrame:
        """Raw business rows with ``ratings``."""
        return market.popularity_score(self.table("business"))

    @cached_property
    def placed(self) -> DataFrame:
        """What markets need of each business, with its area on the map."""
        columns = ("business_id", "latitude", "longitude", "categories", "is_open", "stars", "review_count", "ratings")
        return self.reusable(areas.with_areas(self.business.select(*columns)))

    @cached_property
    def business_maps(self) -> DataFrame:
        """(business_id, attributes, hours) decoded; unreadable texts give NULL maps."""
        return self.table("business").select(
            "business_id",
            decode_dict_literal(F.col("attributes")).alias("attributes"),
            decode_dict_literal(F.col("hours")).alias("hours"))

    @cached_property
    def member_maps(self) -> DataFrame:
        return self.maps_of(self.members)

    def maps_of(self, members: DataFrame) -> DataFrame:
        """Decoded maps of cohort members only: the join comes before the decoding."""
        ids = members.select("business_id").distinct()
        raw = self.table("business").select("business_id", "attributes", "hours") \
            .join(ids, "business_id", "left_semi")
        return raw.select(
            "business_id",
            decode_dict_literal(F.col("attributes")).alias("attributes"),
            decode_dict_literal(F.col("hours")).alias("hours"))

    @cached_property
    def typed_searches(self) -> DataFrame:
        return searches.type_searches(self.table("searches"))[0]

    @cached_property
    def search_quarantine(self) -> DataFrame:
        return searches.type_searches(self.table("searches"))[1]

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialise a result that later steps read several times."""
        return temporary_table(df)

    @cached_property
    def located(self) -> DataFrame:
        return self.reusable(searches.geocode(self.typed_searches, self.table("gazetteer")))

    @cached_property
    def market(self) -> DataFrame:
        return self.reusable(self.market_rows)

    @cached_property
    def market_rows(self) -> DataFrame:
        """The market as it comes, for steps that read it once: it is as large as searches times businesses."""
        return market.search_market(self.typed_searches, self.located, self.placed)

    @cached_property
    def listed_cohorts(self) -> DataFrame:
        """Every market row by cohort, with its position and what listings show of the business."""
        shown = [*profiles.LISTED, "is_open"]
        own = market.with_distances(
            self.members.join(self.business.select("business_id", "latitude", "longitude", *shown), "business_id"),
            self.typed_searches, self.located)
        rows = market.search_market(self.typed_searches, self.located, self.business, details=tuple(shown))
        rest = cohorts.others(rows, self.members).withColumns({
            "cohort": F.lit(cohorts.OTHER), "position": F.lit(None).cast("int")})
        columns = ["search_id", "cohort", "business_id", "position", "distance_km", *shown]
        return own.select(columns).unionByName(rest.select(columns))

    @cached_property
    def members(self) -> DataFrame:
        """Top and bottom k per search, ranked per pattern for searches without a radius."""
        return self.reusable(market.market_cohorts(self.typed_searches, self.located,
                                                   self.placed, self.k))

    @cached_property
    def shared_cohorts(self) -> DataFrame:
        """Which search stands for each search's cohort, see ``cohorts.shared_cohorts``."""
        return self.reusable(cohorts.shared_cohorts(self.members))

    @cached_property
    def distinct_members(self) -> DataFrame:
        """Members of each distinct cohort, once."""
        standing = self.shared_cohorts.where("search_id = shared_id").select("search_id", "cohort")
        return self.members.join(standing, ["search_id", "cohort"], "left_semi")

    def to_searches(self, rows: DataFrame) -> DataFrame:
        """Rows found for ``distinct_members``, given to every search with that cohort."""
        return cohorts.to_sharing_searches(rows, self.shared_cohorts)

    @cached_property
    def stats(self) -> DataFrame:
        """Size, open/closed counts and percentages of every non-empty market."""
        return market.market_stats(self.typed_searches, self.located, self.placed)

    @cached_property
    def top(self) -> DataFrame:
        return self.members.where(F.col("cohort") == cohorts.TOP)

    @cached_property
    def searches_with_market(self) -> DataFrame:
        return self.members.select("search_id").distinct()
