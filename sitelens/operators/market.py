"""Markets: the businesses around each search, by radius and category.

The radius join is an equi-join on areas that hold few businesses each (see
``areas``), followed by the exact haversine test, so no search is compared with
every business and a dense city is spread over many tasks.  Sums and rankings
do not list what an area inside the circle holds: it is summed or ranked once for
every category pattern, whatever the number of searches around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions import geo
from sitelens.operators import areas, cohorts, pattern_index
from sitelens.operators.products import dealt_join
from sitelens.sources.workspace import temporary_table


def popularity_score(business: DataFrame) -> DataFrame:
    """Add ``ratings = stars * review_count`` (NULL when either is NULL)."""
    return business.withColumn("ratings", F.col("stars") * F.col("review_count").cast("double"))


def _distance_km() -> F.Column:
    return geo.rounded_km(geo.haversine_km("lat", "lon", "latitude", "longitude"))


def radius_join(centres: DataFrame, business: DataFrame) -> DataFrame:
    """Pairs (search_id, business_id, distance_km) with rounded distance <= radius.

    ``centres`` holds (search_id, lat, lon, radius_km) with non-null values.
    Businesses without coordinates never match; negative radii match nothing.
    """
    placed = areas.with_areas(business.select("business_id", "latitude", "longitude"))
    touched = areas.covered_areas(centres.select("search_id", "lat", "lon", "radius_km"), placed)
    return _in_circles(touched, placed).select("search_id", "business_id", "distance_km")


CATEGORY_MODES = ("regex", "literal", "tag")


def category_matches(mode: str = "regex") -> F.Column:
    """Does ``categories`` satisfy ``category_pattern``?

    ``regex``: case-insensitive, Unicode-aware, unanchored regular
    expression (the form's behaviour; ``pet`` matches ``Carpet``).
    ``literal``: the typed text occurs anywhere, ignoring case, with no
    regex meaning, so a stray ``(`` cannot fail a batch.  ``tag``: the
    typed text equals one comma-separated label, ignoring case and blanks.
    """
    if mode == "regex":
        return F.expr("regexp_like(categories, concat('(?iu)', category_pattern))")
    if mode == "literal":
        return F.contains(F.lower("categories"), F.lower("category_pattern"))
    if mode == "tag":
        labels = F.transform(F.split(F.lower("categories"), ","), lambda x: F.trim(x))
        return F.array_contains(labels, F.trim(F.lower("category_pattern")))
    raise ValueError(f"mode must be one of {CATEGORY_MODES}")


def pattern_is_usable(mode: str = "regex") -> F.Column:
    """False for a category pattern that is not a valid regular expression.

    Compiling the pattern with ``try_reflect`` yields NULL instead of an
    error, so one malformed typed category (say ``(``) gives its own search
    an empty market instead of failing every search of the batch.  Other
    modes take any text.
    """
    if mode != "regex":
        return F.lit(True)
    compiled = F.expr("try_reflect('java.util.regex.Pattern', 'compile', concat('(?iu)', category_pattern))")
    return F.col("category_pattern").isNull() | compiled.isNotNull()


def _match_patterns(patterns: DataFrame, texts: DataFrame, mode: str = "regex") -> DataFrame:
    """(category_pattern, categories) where the pattern selects the text.

    Both sides are distinct values.  A NULL pattern selects every text, NULL
    included, while a NULL text matches no pattern.
    """
    found = pattern_index.candidate_texts(patterns.where(pattern_is_usable(mode)), texts, mode)
    return found.where(F.col("category_pattern").isNull() | F.coalesce(category_matches(mode), F.lit(False)))


def _open_market(searches: DataFrame, business: DataFrame, mode: str) -> DataFrame:
    """``search_id`` and the columns of every business that the search's category selects.

    Each distinct pattern meets the businesses once, through its category texts.
    These rows are dealt out by business before searches multiply them, so a
    common pattern is spread over all tasks and the product is never shuffled.
    Every task gets the searches, two narrow columns.
    """
    s = searches.select("search_id", "category_pattern")
    matched = _pattern_matches(s, business, mode).withColumnRenamed("categories", "_text")
    tasks = int(business.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = business.join(matched, business.categories.eqNullSafe(F.col("_text"))).drop("_text") \
        .repartition(tasks, "business_id")
    return _to_searches(F.broadcast(s), chosen)


def category_market(searches: DataFrame, business: DataFrame, mode: str = "regex") -> DataFrame:
    """(search_id, business_id) for searches matched on category alone.

    NULL keys compare equal, so a search without a pattern reaches every business.
    """
    return _open_market(searches, business.select("business_id", "categories"), mode).select("search_id", "business_id")


def category_filter(searches: DataFrame, business: DataFrame, mode: str = "regex") -> DataFrame:
    """(search_id, business_id) where the search's pattern matches the categories.

    Searches without a pattern give no rows here; NULL categories never match.
    """
    return category_market(searches.where(F.col("category_pattern").isNotNull()), business, mode)


def search_market(typed_searches: DataFrame, located: DataFrame, business: DataFrame,
                  mode: str = "regex", details: tuple[str, ...] = ()) -> DataFrame:
    """Each search's market: (search_id, business_id, distance_km, ratings) and ``details`` of the business.

    The radius condition applies when a search has both a place and a
    radius; then only businesses within the rounded radius of the resolved
    point qualify (none when the place was not found).  Otherwise every
    business qualifies with NULL distance.  The category condition applies
    when the search has a pattern; ``mode`` selects how it matches (see
    ``category_matches``).  Rows come straight out of their last join: take
    what is needed of a business as ``details`` instead of joining it to them.
    """
    placed = areas.with_areas(popularity_score(business))
    centres, open_ = _split_searches(typed_searches, located, mode)
    columns = ["search_id", "business_id", "distance_km", "ratings", *details]
    near = _within(areas.covered_areas(centres, placed), placed, mode).select(columns)
    anywhere = _open_market(open_, placed.select("categories", *(c for c in columns[1:] if c not in ("distance_km", "categories"))), mode)
    return near.unionByName(anywhere.withColumn("distance_km", F.lit(None).cast("double")).select(columns))


def with_distances(rows: DataFrame, typed_searches: DataFrame, located: DataFrame, mode: str = "regex") -> DataFrame:
    """Add ``distance_km`` to rows of markets that hold search_id, latitude and longitude; NULL where no radius applies."""
    centres = _split_searches(typed_searches, located, mode)[0].select("search_id", "lat", "lon")
    return rows.join(centres, "search_id", "left") \
        .withColumn("distance_km", F.when(F.col("lat").isNotNull(), _distance_km())).drop("lat", "lon")


# --------------------------------------------------------------------------
# Market summaries without listing whole markets
#
# A search without a radius has every business (of its pattern) as market,
# so listing its market costs as much as the business table per search.
# Statistics and cohorts only need per-pattern work: searches sharing a
# pattern share a market.  Likewise an area inside several circles is summed or
# ranked once per pattern; only areas on the edge of a circle are listed.


def _split_searches(typed_searches: DataFrame, located: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Searches with a resolved circle, and those without a place or radius."""
    s = typed_searches.select("search_id", "category_pattern", "place", "radius_km")
    radial = s.where(F.col("place").isNotNull() & F.col("radius_km").isNotNull())
    open_ = s.where(F.col("place").isNull() | F.col("radius_km").isNull()) \
        .select("search_id", "category_pattern")
    centres = radial.where(pattern_is_usable(mode)).join(located.where("resolved"), "search_id") \
        .select("search_id", "lat", "lon", "radius_km", "category_pattern")
    return centres, open_


def _fits(mode: str) -> F.Column:
    return F.col("category_pattern").isNull() | F.coalesce(category_matches(mode), F.lit(False))


def _in_circles(touched: DataFrame, placed: DataFrame) -> DataFrame:
    """Businesses of the touched areas that lie in the circle, with ``distance_km``."""
    return dealt_join(placed.where("area is not null"), touched, "area", by="search_id") \
        .withColumn("distance_km", _distance_km()).where(F.col("distance_km") <= F.col("radius_km"))


def _within(touched: DataFrame, placed: DataFrame, mode: str) -> DataFrame:
    """Businesses in the circles that match the pattern of the search, see ``_in_circles``."""
    return _in_circles(touched, placed).where(_fits(mode))


def _inside_once(touched: DataFrame, placed: DataFrame, mode: str) -> DataFrame:
    """Matching businesses of every area that lies inside some circle, once per pattern."""
    return touched.where("inside").select("area", "category_pattern").distinct() \
        .join(placed, "area").where(_fits(mode))


def _to_circles(touched: DataFrame, per_area: DataFrame) -> DataFrame:
    """Attach rows per (category_pattern, area) to every search whose circle covers the area."""
    covered = touched.where("inside").select("search_id", F.col("area").alias("_area"), F.col("category_pattern").alias("_pattern"))
    return covered.join(per_area, (F.col("_area") == F.col("area")) & F.col("_pattern").eqNullSafe(F.col("category_pattern"))) \
        .drop("_area", "_pattern")


def near_sums(centres: DataFrame, placed: DataFrame, sums: list, dims: tuple[str, ...] = (), mode: str = "regex") -> DataFrame:
    """(search_id, *dims, *sums): additive ``sums`` over the businesses of each circle.

    ``centres`` holds (search_id, lat, lon, radius_km, category_pattern);
    ``placed`` may hold several rows per business, one for each value of ``dims``.
    """
    touched = temporary_table(areas.covered_areas(centres, placed))
    edge = _within(touched.where("not inside"), placed, mode).groupBy("search_id", *dims).agg(*sums)
    whole = _inside_once(touched, placed, mode).groupBy("category_pattern", "area", *dims).agg(*sums)
    parts = edge.unionByName(_to_circles(touched, whole).select(edge.columns))
    names = [c for c in edge.columns if c not in ("search_id", *dims)]
    return parts.groupBy("search_id", *dims).agg(*(F.sum(c).alias(c) for c in names))


def _pattern_matches(open_searches: DataFrame, business: DataFrame, mode: str) -> DataFrame:
    patterns = open_searches.select("category_pattern").distinct()
    texts = business.select("categories").distinct()
    return _match_patterns(patterns, texts, mode)


def _to_searches(open_searches: DataFrame, per_pattern: DataFrame) -> DataFrame:
    """Attach per-pattern rows to every search with that pattern (NULL equals NULL)."""
    p = per_pattern.withColumnRenamed("category_pattern", "_pattern")
    return (open_searches.join(p, F.col("category_pattern").eqNullSafe(F.col("_pattern")))
            .drop("_pattern", "category_pattern"))


def _sums() -> list:
    """Additive parts of the market statistics."""
    return [F.count("*").alias("n"), F.count_if(F.col("is_open") == 1).alias("n_open"),
            F.sum("is_open").alias("sum_open"), F.count("is_open").alias("cnt_open"),
            F.sum("stars").alias("sum_stars"), F.count("stars").alias("cnt_stars")]


def market_stats(typed_searches: DataFrame, located: DataFrame, business: DataFrame,
                 mode: str = "regex") -> DataFrame:
    """(search_id, market_size, open_count, closed_count, open_pct, stars_pct).

    One row per search with a non-empty market.  Searches without a radius
    are answered from sums per distinct category text, added up over the
    texts their pattern matches: no search is paired with businesses.
    """
    centres, open_ = _split_searches(typed_searches, located, mode)
    cols = ["n", "n_open", "sum_open", "cnt_open", "sum_stars", "cnt_stars"]
    near = near_sums(centres, areas.with_areas(business), _sums(), mode=mode)
    per_text = business.groupBy("categories").agg(*_sums())
    matched = _pattern_matches(open_, business, mode)
    per_pattern = (matched.join(per_text, matched.categories.eqNullSafe(per_text.categories))
                   .groupBy("category_pattern").agg(*[F.sum(c).alias(c) for c in cols]))
    anywhere = _to_searches(open_, per_pattern).select("search_id", *cols)
    sums = near.unionByName(anywhere).where(F.col("n") > 0)
    return sums.select(
        "search_id", F.col("n").cast("long").alias("market_size"),
        F.col("n_open").cast("long").alias("open_count"),
        (F.col("n") - F.col("n_open")).cast("long").alias("closed_count"),
        (F.try_divide(F.col("sum_open").cast("double"), F.col("cnt_open")) * 100).alias("open_pct"),
        (F.try_divide(F.col("sum_stars"), F.col("cnt_stars")) * 100 / 5).alias("stars_pct"))


def market_star_bins(typed_searches: DataFrame, located: DataFrame, business: DataFrame,
                     width: float = 0.5, mode: str = "regex") -> DataFrame:
    """(search_id, bin, n): businesses per star bin, from per-text bin counts."""
    centres, open_ = _split_searches(typed_searches, located, mode)
    bin_ = (F.floor(F.col("stars") / width) * width).cast("double").alias("bin")
    rated = business.where(F.col("stars").isNotNull())
    near = near_sums(centres, areas.with_areas(rated).select("*", bin_), [F.count("*").alias("n")], ("bin",), mode)
    per_text = rated.groupBy("categories", bin_).agg(F.count("*").alias("n"))
    matched = _pattern_matches(open_, business, mode)
    per_pattern = (matched.join(per_text, matched.categories.eqNullSafe(per_text.categories))
                   .groupBy("category_pattern", "bin").agg(F.sum("n").alias("n")))
    anywhere = _to_searches(open_, per_pattern).select("search_id", "bin", F.col("n").cast("long"))
    return near.unionByName(anywhere)


def market_trend(typed_searches: DataFrame, located: DataFrame, business: DataFrame, reviews: DataFrame,
                 mode: str = "regex") -> DataFrame:
    """(search_id, year, n_reviews, n_businesses, mean_stars) of each search's market.

    Reviews are summed per business and year first, and for searches without a
    radius per category text, so no review is ever paired with a search.
    """
    centres, open_ = _split_searches(typed_searches, located, mode)
    # The calendar year in UTC, whatever the session's time zone.
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("date") / 86400).cast("int")))
    yearly = (reviews.select("review_id", "business_id", "stars", year.alias("year"))
              .dropDuplicates(["review_id"]).where(F.col("year").isNotNull())
              .groupBy("business_id", "year")
              .agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("sum_stars"),
                   F.count("stars").alias("cnt_stars"), F.lit(1).cast("long").alias("n_businesses")))
    sums = [F.sum(c).alias(c) for c in ("n_reviews", "n_businesses", "sum_stars", "cnt_stars")]
    placed = areas.with_areas(business).select("business_id", "latitude", "longitude", "categories", "area")
    near = near_sums(centres, placed.join(yearly, "business_id"), sums, ("year",), mode)
    per_text = business.select("business_id", "categories").join(yearly, "business_id") \
        .groupBy("categories", "year").agg(*sums)
    matched = _pattern_matches(open_, business, mode)
    per_pattern = (matched.join(per_text, matched.categories.eqNullSafe(per_text.categories))
                   .groupBy("category_pattern", "year").agg(*sums))
    return near.unionByName(_to_searches(open_, per_pattern)).select(
        "search_id", "year", "n_reviews", "n_businesses",
        F.try_divide("sum_stars", "cnt_stars").alias("mean_stars"))


def market_cohorts(typed_searches: DataFrame, located: DataFrame, business: DataFrame,
                   k: int = 10, disjoint: bool = False, mode: str = "regex") -> DataFrame:
    """(search_id, cohort, business_id, position, ratings) for top and bottom k.

    Radius searches rank the businesses at the edge of their circle and the
    first and last few of each area inside, once for all searches of the same
    circle and category.  Searches without a radius
    share their pattern's ranking: each distinct pattern ranks the first and
    last few businesses of its matching category texts once (a limited
    window, partially applied before the shuffle), and the k rows per
    pattern are attached to its searches.
    """
    centres, open_ = _split_searches(typed_searches, located, mode)
    biz = popularity_score(business)
    placed = areas.with_areas(biz)
    alike = Window.partitionBy("lat", "lon", "radius_km", "category_pattern")
    centres = temporary_table(centres.withColumn("shared_id", F.min("search_id").over(alike)))
    touched = temporary_table(areas.covered_areas(centres.where("search_id = shared_id").drop("shared_id"), placed))
    edge = _within(touched.where("not inside"), placed, mode).select("search_id", "business_id", "ratings")
    ends = cohorts.ends_of(_inside_once(touched, placed, mode), ["category_pattern", "area"], k)
    near = edge.unionByName(_to_circles(touched, ends).select(edge.columns))
    near_members = cohorts.cohort_members(near, k, disjoint).withColumnRenamed("search_id", "shared_id") \
        .join(centres.select("search_id", "shared_id"), "shared_id") \
        .select("search_id", "cohort", "business_id", "position", "ratings")

    matched = _pattern_matches(open_, business, mode)
    # A text that many businesses carry is cut down in slices first, so no task ranks them all.
    sliced = biz.select("business_id", "categories", "ratings", F.pmod(F.hash("business_id"), F.lit(64)).alias("_slice"))
    b = cohorts.ends_of(cohorts.ends_of(sliced, ["categories", "_slice"], k), ["categories"], k)
    pattern_market = (matched.join(b, matched.categories.eqNullSafe(b.categories))
                      .select(F.col("category_pattern").alias("_key"), "business_id", "ratings"))
    # Rank per pattern; the grouping key is a struct, so a NULL pattern is a
    # group of its own.
    keyed = pattern_market.select(F.struct(F.col("_key").alias("p")).alias("search_id"),
                                  "business_id", "ratings")
    per_pattern = (cohorts.cohort_members(keyed, k, disjoint)
                   .withColumn("category_pattern", F.col("search_id.p")).drop("search_id"))
    anywhere = _to_searches(open_, per_pattern).select(
        "search_id", "cohort", "business_id", "position", "ratings")
    return near_members.unionByName(anywhere)
