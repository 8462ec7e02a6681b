"""Businesses in areas that split where many stand close together.

The map is cut into square cells of degrees.  A cell with more than
``AREA_ROWS`` businesses is cut again, down to about 40 m, so a dense city becomes
many small areas and open country a few large ones; no area grows with the
city.  A search meets the areas its circle touches through one equi-join, and
knows of each whether the circle covers it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import geo

#: Businesses that an area may hold before it is cut.
AREA_ROWS = 1000
#: A cell at level m spans 360 / 2**m degrees; each cut makes 16 cells of one.
LEVELS = range(4, 21, 2)
_FINEST = LEVELS[-1]


def _line(degrees: Column, origin: float) -> Column:
    """Position along one axis in cells of the finest level."""
    return F.floor((degrees + origin) * (2 ** _FINEST / 360)).cast("long")


def _key(level: Column | int, y: Column, x: Column) -> Column:
    """One number for a cell of a level; ``x`` may run around the earth."""
    level = F.lit(level) if isinstance(level, int) else level
    return level.cast("long") * 2 ** 44 + y * 2 ** 22 + F.pmod(x, F.pow(F.lit(2), level).cast("long"))


def _up(position: Column, level: int) -> Column:
    """The position in cells of a coarser level."""
    return F.shiftright(position, _FINEST - level)


def with_areas(business: DataFrame) -> DataFrame:
    """``business`` with the ``area`` of each row; NULL without coordinates."""
    if "area" in business.columns:
        return business
    known = F.abs(F.col("latitude")) + F.abs(F.col("longitude")) < float("inf")
    placed = business.withColumns({"_y": F.when(known, _line(F.col("latitude"), 90.0)),
                                   "_x": F.when(known, _line(F.col("longitude"), 180.0))})
    places = placed.where("_y is not null").groupBy("_y", "_x").agg(F.count("*").alias("n"))
    cells = places.select("_y", "_x", "n", F.explode(F.array(*(
        F.struct(F.lit(m).alias("level"), _key(m, _up(F.col("_y"), m), _up(F.col("_x"), m)).alias("key"))
        for m in LEVELS[:-1]))).alias("cell")).select("_y", "_x", "n", "cell.*")
    crowded = cells.groupBy("key").agg(F.sum("n").alias("total")).where(F.col("total") > AREA_ROWS)
    depth = cells.join(crowded, "key", "left_semi").groupBy("_y", "_x").agg((F.max("level") + 2).alias("level"))
    area = F.when(F.col("_y").isNotNull(), F.coalesce(*(
        F.when(F.coalesce("level", F.lit(LEVELS[0])) == m, _key(m, _up(F.col("_y"), m), _up(F.col("_x"), m))) for m in LEVELS)))
    return placed.join(depth, ["_y", "_x"], "left").withColumn("area", area).select(*business.columns, "area")


def _outlines(placed: DataFrame) -> DataFrame:
    """(area, meets, level, box): each area under its own cell and those above it.

    ``meets`` tells which cells of a search may find it there: a search's own
    cells find areas below them, the cells above a search find areas of their size.
    """
    level, y = F.shiftright("area", 44), F.shiftright("area", 22).bitwiseAND(2 ** 22 - 1)
    x = F.col("area").bitwiseAND(2 ** 22 - 1)
    boxes = placed.where("area is not null").groupBy("area").agg(
        F.struct(F.min("latitude").alias("south"), F.max("latitude").alias("north"),
                 F.min("longitude").alias("west"), F.max("longitude").alias("east")).alias("box"))
    wide = lambda m: F.pow(F.lit(2), level - m)
    at = lambda m: _key(m, F.floor(y / wide(m)), F.floor(x / wide(m)))
    under = F.array_append(F.filter(F.array(*(F.when(level >= m, F.struct(F.lit(True).alias("own"), at(m).alias("key")))
                                              for m in LEVELS)), lambda c: c.isNotNull()),
                           F.struct(F.lit(False).alias("own"), F.col("area").alias("key")))
    return boxes.select("area", "box", F.inline(under))


def _search_cells(centres: DataFrame) -> DataFrame:
    """Each search under the cells of its own size that its circle touches, and those above them."""
    lat = F.col("lat")
    dlat, dlon, _ = geo.search_box(lat, F.col("radius_km"))
    span = F.greatest(2 * dlat, F.coalesce(2 * dlon, F.lit(360.0)))
    own = F.least(F.greatest(2 * F.floor(F.log2(F.lit(720.0) / span) / 2), F.lit(LEVELS[0])), F.lit(_FINEST)).cast("int")
    dlon = F.coalesce(dlon, F.lit(180.0))
    staged = centres.withColumns({
        "_own": own, "_south": _line(F.greatest(lat - dlat, F.lit(-90.0)), 90.0),
        "_north": _line(F.least(lat + dlat, F.lit(90.0)), 90.0),
        "_west": _line(F.col("lon") - dlon, 180.0), "_east": _line(F.col("lon") + dlon, 180.0)})

    def cells(m: int) -> Column:
        west = _up(F.col("_west"), m)
        columns = F.sequence(west, F.least(_up(F.col("_east"), m), west + 2 ** m - 1))
        rows = F.sequence(_up(F.col("_south"), m), _up(F.col("_north"), m))
        keys = F.flatten(F.transform(rows, lambda y: F.transform(columns, lambda x: F.struct(
            (F.col("_own") == m).alias("own"), _key(m, y, x).alias("key")))))
        return F.when(F.col("_own") >= m, keys).otherwise(F.array().cast("array<struct<own:boolean,key:bigint>>"))

    return staged.select(*centres.columns, F.inline(F.flatten(F.array(*map(cells, LEVELS)))))


def covered_areas(centres: DataFrame, placed: DataFrame) -> DataFrame:
    """``centres`` (lat, lon, radius_km and more) with each ``area`` they touch, and whether it lies ``inside`` whole.

    An area lies inside when its farthest point must: the distance to the middle
    of its box plus the way from there to a corner, measured where degrees of
    longitude are longest.
    """
    found = _search_cells(centres.where("radius_km >= 0")).join(_outlines(placed), ["own", "key"])
    south, north, west, east = (F.col(f"box.{side}") for side in ("south", "north", "west", "east"))
    widest = F.when((south <= 0) & (north >= 0), 0.0).otherwise(F.least(F.abs(south), F.abs(north)))
    corner = geo.EARTH_RADIUS_KM * F.sqrt(F.pow(F.radians(north - south) / 2, 2)
                                          + F.pow(F.cos(F.radians(widest)) * F.radians(east - west) / 2, 2))
    middle = geo.haversine_km("lat", "lon", (south + north) / 2, (west + east) / 2)
    # Distances are rounded to 0.01 km before they are compared with the radius.
    slack = 0.0051
    return found.where(middle - corner <= F.col("radius_km") + slack) \
        .select(*centres.columns, "area", (middle + corner <= F.col("radius_km") - slack).alias("inside"))
