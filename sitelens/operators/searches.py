"""Search requests: typing, geocoding, double posts, category checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.numeric import parse_decimal
from sitelens.functions.text import blank_to_null, casefold, strip_unicode

# The search form sends -1 when the user leaves the radius out.
NO_RADIUS_SENTINEL = -1.0


def type_searches(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed search requests and the quarantined rows.

    ``category_pattern`` is the category as typed (NULL when empty);
    ``place`` is the trimmed address; ``radius_km`` the trimmed distance read
    as a finite number, with the form's -1 sentinel meaning "no radius".  A
    non-empty distance that is not a finite number makes the row unusable.
    """
    dist = blank_to_null(strip_unicode(F.col("distance")))
    radius = parse_decimal(dist)
    staged = searches.select(
        "search_id", "submitted_at",
        blank_to_null(F.col("category")).alias("category_pattern"),
        blank_to_null(strip_unicode(F.col("address"))).alias("place"),
        F.when(radius != NO_RADIUS_SENTINEL, radius).alias("radius_km"),
        (dist.isNotNull() & radius.isNull()).alias("_unusable"),
        F.col("distance"),
    )
    typed = staged.where(~F.col("_unusable")).drop("_unusable", "distance")
    quarantine = (staged.where(F.col("_unusable"))
                  .select("search_id", "submitted_at", "distance",
                          F.lit("distance is not a finite number").alias("reason")))
    return typed, quarantine


def place_key(c) -> F.Column:
    """Lookup key of a place text: trimmed, fully case-folded."""
    return casefold(strip_unicode(c))


def best_gazetteer_answers(gazetteer: DataFrame) -> DataFrame:
    """One point per normalised place: smallest rank, then smallest lon, lat.

    Independent of row order and repeats; the aggregate is partial, so a
    place with many answers never gathers its rows in one task.
    """
    return (gazetteer
            .where(F.col("place").isNotNull())
            .select(place_key(F.col("place")).alias("place_key"),
                    F.struct("rank", "lon", "lat").alias("answer"))
            .groupBy("place_key")
            .agg(F.min("answer").alias("answer"))
            .select("place_key", F.col("answer.lat").alias("lat"), F.col("answer.lon").alias("lon")))


def geocode(typed_searches: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each search's place to one point: (search_id, lat, lon, resolved)."""
    answers = best_gazetteer_answers(gazetteer)
    keyed = typed_searches.select("search_id", place_key(F.col("place")).alias("place_key"))
    return (keyed.join(answers, "place_key", "left")
            .select("search_id", "lat", "lon", F.col("lat").isNotNull().alias("resolved")))


def _join_on_group(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Left join on the text columns (NULL equals NULL) and the bucket."""
    extra = [c for c in right.columns if c not in key and c != "bucket"]
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in key], F.col("bucket").alias("_r_bucket"), *extra)
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in key] + [left["bucket"] == r["_r_bucket"]]
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in key], "_r_bucket")


def duplicate_posts(searches: DataFrame, window_seconds: int = 10,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Double submissions: (search_id, original_id).

    A search repeats an earlier one (or one at the same instant with a
    smaller id) that has identical category, address and distance texts and
    lies at most ``window_seconds`` before it.  Its original is the latest
    non-repeat with the same texts submitted no later than it.

    Identical texts can be very common (empty forms), so a text group is
    never sorted in one task: rows are scanned within (texts, time bucket)
    partitions, and what crosses bucket borders (the last post of the
    nearest earlier bucket, the latest earlier non-repeat) is carried by a
    scan over bucket summaries, one row per bucket.  Buckets are longer
    than the window, so only the nearest earlier bucket can hold a post
    within the window.
    """
    key = ["category", "address", "distance"]
    window_us = window_seconds * 1_000_000
    us = F.unix_micros("submitted_at")
    rows = searches.select("search_id", *key, us.alias("t"),
                           F.floor(us / (bucket_seconds * 1_000_000)).alias("bucket"))
    in_bucket = Window.partitionBy(*key, "bucket").orderBy("t", "search_id")
    by_bucket = Window.partitionBy(*key).orderBy("bucket")
    rows = rows.withColumn("prev_t", F.lag("t").over(in_bucket))

    carry = (rows.groupBy(*key, "bucket").agg(F.max("t").alias("last_t"))
             .withColumn("carry_t", F.lag("last_t").over(by_bucket)).drop("last_t"))
    rows = _join_on_group(rows, carry, key)
    prev = F.coalesce(F.col("prev_t"), F.col("carry_t"))
    rows = rows.withColumn("is_repeat", prev.isNotNull() & (F.col("t") - prev <= window_us))

    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    original = F.when(~F.col("is_repeat"), F.col("search_id"))
    rows = rows.withColumn("local_original", F.last(original, ignorenulls=True).over(upto))
    summary = (rows.groupBy(*key, "bucket")
               .agg(F.max_by(original, F.when(~F.col("is_repeat"), F.struct("t", "search_id")))
                    .alias("bucket_original")))
    summary = summary.withColumn("carry_original", F.last("bucket_original", ignorenulls=True).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1))).drop("bucket_original")
    repeats = _join_on_group(rows.where(F.col("is_repeat")), summary, key)
    return repeats.select("search_id",
                          F.coalesce("local_original", "carry_original").alias("original_id"))


def validate_categories(searches: DataFrame, category_terms: DataFrame) -> DataFrame:
    """Is each typed category an offered term, ignoring case (no trimming)?"""
    terms = (category_terms
             .select(F.lower("term").alias("k"), F.struct("position", "term").alias("t"))
             .groupBy("k").agg(F.min("t").alias("t")))
    typed = searches.where(F.col("category").isNotNull() & (F.col("category") != ""))
    return (typed.select("search_id", "category", F.lower("category").alias("k"))
            .join(terms, "k", "left")
            .select("search_id", "category", F.col("t").isNotNull().alias("valid"),
                    F.col("t.term").alias("matched_term")))


def _suffix_heads(text: F.Column) -> F.Column:
    """The first three characters of every suffix of a text (distinct)."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(3))))


def suggest_terms(searches: DataFrame, category_terms: DataFrame, cities: DataFrame) -> DataFrame:
    """Autocomplete suggestions: (search_id, field, suggestion).

    Typed text (untrimmed, at least one character) matches a candidate when
    it occurs case-insensitively anywhere in it, that is, when one of the
    candidate's suffixes begins with it.  Each candidate is indexed by the
    first three characters of its suffixes, at most one entry per character;
    typed text looks up the heads that begin like it, and the candidates
    found are compared in full.
    """
    vocab = (category_terms.select(F.lit("category").alias("field"), F.col("term").alias("suggestion"))
             .unionByName(cities.select(F.lit("address").alias("field"), F.col("city").alias("suggestion")))
             .where(F.col("suggestion").isNotNull())
             .distinct())
    vocab = vocab.withColumn("folded", F.lower("suggestion")).where(F.length("folded") > 0)
    index = vocab.select("field", "suggestion", "folded", F.explode(_suffix_heads(F.col("folded"))).alias("head"))
    starts = index.select("field", "head").distinct().select(
        "field", "head", F.explode(F.transform(F.sequence(F.lit(1), F.length("head")), lambda n: F.substring("head", F.lit(1), n)))
        .alias("start"))
    typed = searches.select("search_id", F.inline(F.array(
        F.struct(F.lit("category").alias("field"), F.col("category").alias("typed")),
        F.struct(F.lit("address").alias("field"), F.col("address").alias("typed")))))
    typed = typed.where(F.length("typed") >= 1).select("search_id", "field", F.lower("typed").alias("typed"))
    return (typed.withColumn("start", F.substring("typed", 1, 3)).join(starts, ["field", "start"])
            .join(index, ["field", "head"]).where(F.contains("folded", "typed"))
            .select("search_id", "field", "suggestion").distinct())
