"""Businesses that are listed more than once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import geo
from sitelens.functions.text import strip_unicode
from sitelens.operators.components import connected
from sitelens.sources.workspace import temporary_table

_KM_PER_DEGREE = math.pi * geo.EARTH_RADIUS_KM / 180


def _lon_cells(band: Column, height: float, side_km: float) -> Column:
    """How many cells ring the earth in a band of latitude, none wider than ``side_km``."""
    low = band * height - 90
    widest = F.when((low <= 0) & (low + height >= 0), 0.0).otherwise(F.least(F.abs(low), F.abs(low + height)))
    return F.greatest(F.ceil(F.cos(F.radians(widest)) * 360 * _KM_PER_DEGREE / side_km), F.lit(1)).cast("long")


def duplicate_listings(business: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """(business_id, group_id, n) of listings that share a name with others close by.

    Two listings are linked when their names are equal without outer white
    space and case, and their rounded distance is at most ``radius_km``.  A
    group is whatever links connect.  Listings without a point or a name stay
    alone; rows that repeat an id are one listing.

    Cells are so small that listings of one name within a cell are always
    linked, however many they are.  Only different points of neighbouring cells
    are compared, each pair of cells from one side.
    """
    side_km = 0.7 * radius_km
    height = side_km / _KM_PER_DEGREE
    lat, lon = F.col("lat"), F.col("lon")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    band = F.floor((lat + 90) / height).cast("long")
    rows = business.select("business_id", F.lower(strip_unicode(F.col("name"))).alias("name"),
                           F.col("latitude").alias("lat"), F.col("longitude").alias("lon")) \
        .where(finite(lat) & finite(lon) & (F.col("name") != "")) \
        .withColumn("band", band).withColumn("ring", _lon_cells(F.col("band"), height, side_km)) \
        .withColumn("cell", F.pmod(F.floor((lon + 180) / 360 * F.col("ring")).cast("long"), "ring"))
    # Names in a single place need no search; of the rest, a point counts once.
    shared = rows.groupBy("name").agg(F.min("business_id").alias("a"), F.max("business_id").alias("b")).where("a <> b")
    rows = temporary_table(rows.join(shared.select("name"), "name", "left_semi"))
    cells = rows.groupBy("name", "band", "cell").agg(F.min("business_id").alias("node"))
    points = temporary_table(rows.select("name", "band", "cell", "lat", "lon").distinct()
                             .join(cells, ["name", "band", "cell"]))

    dlat, dlon, _ = geo.search_box(lat, F.lit(radius_km))
    reach = points.select("name", "node", "lat", "lon", F.col("band").alias("own_band"), F.col("cell").alias("own_cell"),
                          F.coalesce(dlon, F.lit(180.0)).alias("dlon"),
                          F.explode(F.sequence(F.floor((lat - dlat + 90) / height), F.floor((lat + dlat + 90) / height)))
                          .alias("band")) \
        .withColumn("ring", _lon_cells(F.col("band"), height, side_km))
    place = lambda x: F.floor((x + 180) / 360 * F.col("ring")).cast("long")
    first = place(lon - F.col("dlon"))
    last = F.least(place(lon + F.col("dlon")), first + F.col("ring") - 1)
    reach = reach.withColumn("cell", F.explode(F.sequence(first, last))).withColumn("cell", F.pmod("cell", "ring")) \
        .where("(band, cell) > (own_band, own_cell)")
    there = points.select("name", "band", "cell", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                          F.col("node").alias("other"))
    distance = geo.rounded_km(geo.haversine_km("lat", "lon", "lat2", "lon2"))
    links = reach.join(there, ["name", "band", "cell"]).where(distance <= radius_km) \
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
    members = rows.join(cells, ["name", "band", "cell"]).select(F.col("business_id").alias("a"), F.col("node").alias("b"))
    groups = temporary_table(connected(links.unionAll(members)))
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    return groups.join(sizes, "component").select(F.col("id").alias("business_id"), F.col("component").alias("group_id"), "n")
