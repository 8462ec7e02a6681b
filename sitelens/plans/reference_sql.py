"""Reference SQL for DuckDB stating what each job returns.

Each constant is a complete query over the input tables registered as
views under their own names (``business``, ``reviews``, ...).  They are
written from the job descriptions, independently of the Spark code, and the
test suite compares every job with its constant.  Shared steps are common
table expressions.
"""

from __future__ import annotations


def _lit(regex: str) -> str:
    """A SQL string literal holding ``regex``."""
    return "'" + regex.replace("'", "''") + "'"


# Leading/trailing white space.
_STRIP = r"^\s+|\s+$"
# Python dict-literal grammar used by listing exports (see functions.literals).
_STR = r"""(?:[uUrR])?(?:'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*")"""
_BARE = r"""(?:None|True|False|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"""
_PAIR = rf"{_STR}\s*:\s*(?:{_STR}|{_BARE})"
_DICT = rf"\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*\s*,?\s*)?\}}\s*"
_PAIR_CAP = rf"({_STR})\s*:\s*({_STR}|{_BARE})"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

TYPED_SEARCHES_CTE = f"""
typed_raw AS (
  SELECT search_id, submitted_at,
         CASE WHEN category = '' THEN NULL ELSE category END AS category_pattern,
         NULLIF(regexp_replace(address, {_lit(_STRIP)}, '', 'g'), '') AS place,
         NULLIF(regexp_replace(distance, {_lit(_STRIP)}, '', 'g'), '') AS dist
  FROM searches),
typed_num AS (
  SELECT *, CASE WHEN regexp_full_match(dist, {_lit(_NUMBER)}) THEN TRY_CAST(dist AS DOUBLE) END AS num
  FROM typed_raw),
typed_searches AS (
  SELECT search_id, submitted_at, category_pattern, place,
         CASE WHEN num = -1 THEN NULL ELSE num END AS radius_km
  FROM typed_num
  WHERE dist IS NULL OR (num IS NOT NULL AND isfinite(num)))"""

LOCATED_CTE = f"""
gaz AS (
  SELECT replace(lower(regexp_replace(place, {_lit(_STRIP)}, '', 'g')), 'ß', 'ss') AS k, rank, lon, lat
  FROM gazetteer),
gaz_best AS (
  SELECT k, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY rank, lon, lat) AS rn FROM gaz) WHERE rn = 1),
located AS (
  SELECT s.search_id, g.lat, g.lon, g.lat IS NOT NULL AS resolved
  FROM typed_searches s
  LEFT JOIN gaz_best g ON g.k = replace(lower(s.place), 'ß', 'ss'))"""

BIZ_CTE = """
biz AS (SELECT *, stars * CAST(review_count AS DOUBLE) AS ratings FROM business)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    a = f"least(greatest({a}, 0.0), 1.0)"
    return f"(2 * 6371 * atan2(sqrt({a}), sqrt(1 - {a})))"


MARKET_CTE = f"""
market AS (
  SELECT s.search_id, b.business_id,
         round({_haversine('l.lat', 'l.lon', 'b.latitude', 'b.longitude')}, 2) AS distance_km,
         b.ratings
  FROM typed_searches s JOIN located l USING (search_id) JOIN biz b
    ON b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  WHERE s.place IS NOT NULL AND s.radius_km IS NOT NULL AND l.resolved
    AND round({_haversine('l.lat', 'l.lon', 'b.latitude', 'b.longitude')}, 2) <= s.radius_km
    AND (s.category_pattern IS NULL
         OR coalesce(regexp_matches(b.categories, '(?i)' || s.category_pattern), false))
  UNION ALL
  SELECT s.search_id, b.business_id, CAST(NULL AS DOUBLE) AS distance_km, b.ratings
  FROM typed_searches s JOIN biz b ON true
  WHERE (s.place IS NULL OR s.radius_km IS NULL)
    AND (s.category_pattern IS NULL
         OR coalesce(regexp_matches(b.categories, '(?i)' || s.category_pattern), false)))"""

COHORTS_CTE = """
ranked AS (
  SELECT search_id, business_id, ratings,
         row_number() OVER (PARTITION BY search_id ORDER BY ratings DESC NULLS LAST, business_id) AS top_rank,
         row_number() OVER (PARTITION BY search_id ORDER BY ratings ASC NULLS LAST, business_id) AS bottom_rank
  FROM market),
members AS (
  SELECT search_id, 'top' AS cohort, business_id, CAST(top_rank AS INTEGER) AS position, ratings
  FROM ranked WHERE top_rank <= 10
  UNION ALL
  SELECT search_id, 'bottom' AS cohort, business_id, CAST(bottom_rank AS INTEGER) AS position, ratings
  FROM ranked WHERE bottom_rank <= 10)"""

MARKET_WITH = f"WITH {TYPED_SEARCHES_CTE},{LOCATED_CTE},{BIZ_CTE},{MARKET_CTE}"
COHORTS_WITH = f"{MARKET_WITH},{COHORTS_CTE}"


def _decoded_maps_cte(field: str) -> str:
    """(business_id, key, value) of one dict-literal column, last key wins."""
    quoted = r"""^[uUrR]?(?:'(.*)'|"(.*)")$"""
    return f"""
{field}_pairs AS (
  SELECT business_id,
         unnest(regexp_extract_all({field}, {_lit(_PAIR_CAP)}, 1)) AS k_raw,
         unnest(regexp_extract_all({field}, {_lit(_PAIR_CAP)}, 2)) AS v_raw,
         unnest(generate_series(1, len(regexp_extract_all({field}, {_lit(_PAIR_CAP)}, 1)))) AS idx
  FROM business
  WHERE {field} IS NOT NULL AND regexp_full_match({field}, {_lit(_DICT)})),
{field}_text AS (
  SELECT business_id, idx,
         CASE WHEN regexp_matches(k_raw, {_lit(quoted)})
              THEN replace(replace(regexp_extract(k_raw, {_lit('(?s)' + quoted)}, 1) || regexp_extract(k_raw, {_lit('(?s)' + quoted)}, 2), '\\''', ''''), '\\"', '"')
              ELSE k_raw END AS key,
         CASE WHEN regexp_matches(v_raw, {_lit('(?s)' + quoted)})
              THEN replace(replace(regexp_extract(v_raw, {_lit('(?s)' + quoted)}, 1) || regexp_extract(v_raw, {_lit('(?s)' + quoted)}, 2), '\\''', ''''), '\\"', '"')
              ELSE v_raw END AS value
  FROM {field}_pairs),
{field}_map AS (
  SELECT business_id, key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id, key ORDER BY idx DESC) AS rn FROM {field}_text)
  WHERE rn = 1)"""


ATTRIBUTES_CTE = _decoded_maps_cte("attributes")
HOURS_CTE = _decoded_maps_cte("hours")


def _hours_parsed_cte(closes: str) -> str:
    """Hours per business and day; ``closes`` says which spans have a closing part."""
    part = """substr(value, strpos(value, '-') + 1,
                       greatest(length(value) - strpos(reverse(value), ':') - strpos(value, '-'), 0))"""
    number = r"'\s*[+-]?[0-9]+\s*'"
    return f"""
hours_parsed AS (
  SELECT business_id, key AS day,
         CASE WHEN regexp_full_match(split_part(value, ':', 1), {number})
              THEN CAST(trim(split_part(value, ':', 1)) AS INTEGER) END AS open_hour,
         CASE WHEN {closes} AND regexp_full_match({part}, {number})
              THEN CAST(trim({part}) AS INTEGER) END AS close_hour
  FROM hours_map)"""


HOURS_PARSED_CTE = _hours_parsed_cte("contains(value, ':') AND contains(value, '-')")
TYPICAL_PARSED_CTE = _hours_parsed_cte("contains(value, ':')")

# ---------------------------------------------------------------------------
# listing-wide

POPULARITY_SCORE_SQL = """
SELECT business_id, stars * CAST(review_count AS DOUBLE) AS ratings FROM business"""

CITY_VOCABULARY_SQL = f"""
SELECT city, count(*) AS n FROM (
  SELECT regexp_replace(city, {_lit(_STRIP)}, '', 'g') AS city FROM business WHERE city IS NOT NULL)
WHERE city <> '' GROUP BY city"""

_LABELS_CTE = f"""
labels AS (
  SELECT DISTINCT business_id, label FROM (
    SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), {_lit(_STRIP)}, '', 'g') AS label
    FROM business WHERE categories IS NOT NULL)
  WHERE label <> '')"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {_LABELS_CTE}
SELECT label, count(*) AS n FROM labels GROUP BY label"""

_CITY_LABELS_CTE = f"""{_LABELS_CTE},
city_rows AS (
  SELECT b.business_id, l.label, lower(regexp_replace(b.city, {_lit(_STRIP)}, '', 'g')) AS city_key,
         b.is_open, b.stars, b.review_count, b.stars * CAST(b.review_count AS DOUBLE) AS ratings
  FROM business b JOIN labels l USING (business_id)
  WHERE b.city IS NOT NULL AND regexp_replace(b.city, {_lit(_STRIP)}, '', 'g') <> '')"""

CITY_CATEGORY_STATS_SQL = f"""
WITH {_CITY_LABELS_CTE}
SELECT city_key, label, count(*) AS n, count(*) FILTER (WHERE is_open = 1) AS open,
       avg(stars) AS mean_stars, CAST(sum(review_count) AS BIGINT) AS reviews
FROM city_rows GROUP BY city_key, label"""

CITY_CATEGORY_LEADERBOARD_SQL = f"""
WITH {_CITY_LABELS_CTE}
SELECT city_key, label, business_id, CAST(rn AS INTEGER) AS rank, ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key, label
                               ORDER BY ratings DESC NULLS LAST, business_id) AS rn
  FROM city_rows)
WHERE rn <= 10"""

REVIEW_COUNT_RECONCILIATION_SQL = """
SELECT b.business_id, b.review_count AS listed, coalesce(d.n, 0) AS delivered,
       b.review_count - coalesce(d.n, 0) AS gap
FROM business b LEFT JOIN (
  SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id) d
USING (business_id)"""

FEEDBACK_ORPHANS_SQL = """
SELECT 'review' AS source, business_id, count(*) AS rows, count(DISTINCT review_id) AS distinct_reviews
FROM reviews WHERE business_id NOT IN (SELECT business_id FROM business) GROUP BY business_id
UNION ALL
SELECT 'tip' AS source, business_id, count(*) AS rows, CAST(NULL AS BIGINT) AS distinct_reviews
FROM tips WHERE business_id NOT IN (SELECT business_id FROM business) GROUP BY business_id"""

BUSINESS_FEEDBACK_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
ra AS (SELECT business_id, count(*) AS n, avg(stars) AS s, min(date) AS f, max(date) AS l
       FROM r GROUP BY business_id),
ta AS (SELECT business_id, count(*) AS n FROM tips GROUP BY business_id)
SELECT b.business_id, coalesce(ra.n, 0) AS n_reviews, ra.s AS mean_review_stars,
       ra.f AS first_review, ra.l AS last_review, coalesce(ta.n, 0) AS n_tips
FROM business b LEFT JOIN ra USING (business_id) LEFT JOIN ta USING (business_id)"""

LOAD_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews WHERE business_id IN (SELECT business_id FROM business)"""

LOAD_TIPS_SQL = """
SELECT user_id, business_id, text, date, compliment_count
FROM tips WHERE business_id IN (SELECT business_id FROM business)"""

STREAM_BUSINESS_REVIEW_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars, max(date) AS last_review
FROM r GROUP BY business_id"""

# ---------------------------------------------------------------------------
# saved opinions

_STRONG_CTE = """
strong AS (
  SELECT batch_id, cohort, row_idx, feature, sentence, round_even(sentiment, 1) AS sentiment
  FROM saved_opinions
  WHERE (cohort = 'top' AND round_even(sentiment, 1) >= 0.9)
     OR (cohort = 'bottom' AND round_even(sentiment, 1) <= -0.7))"""

_SUMMARY_CTE = f"""{_STRONG_CTE},
summary AS (
  SELECT batch_id, cohort, feature, count(*) AS occurrences,
         arg_min(sentence, row_idx) AS sentence, arg_min(sentiment, row_idx) AS sentiment
  FROM strong WHERE feature IS NOT NULL GROUP BY batch_id, cohort, feature HAVING count(*) > 1)"""

ROUNDED_OPINIONS_SQL = """
SELECT *, round_even(sentiment, 1) AS rounded FROM saved_opinions"""

POSITIVE_SHARE_SQL = """
SELECT batch_id, count(*) AS mentions, count(*) FILTER (WHERE round_even(sentiment, 1) > 0.4) AS positive,
       100.0 * count(*) FILTER (WHERE round_even(sentiment, 1) > 0.4) / count(*) AS positive_pct
FROM saved_opinions GROUP BY batch_id"""

STRONG_OPINIONS_SQL = f"WITH {_STRONG_CTE} SELECT * FROM strong"

FEATURE_COUNTS_SQL = f"""
WITH {_STRONG_CTE}
SELECT batch_id, cohort, feature, count(*) AS occurrences FROM strong
WHERE feature IS NOT NULL GROUP BY batch_id, cohort, feature HAVING count(*) > 1"""

FIRST_OPINION_PER_FEATURE_SQL = f"""
WITH {_STRONG_CTE}
SELECT batch_id, cohort, feature, min(row_idx) AS row_idx, arg_min(sentence, row_idx) AS sentence,
       arg_min(sentiment, row_idx) AS sentiment
FROM strong WHERE feature IS NOT NULL GROUP BY batch_id, cohort, feature"""

KEYWORD_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"

KEYWORDS_BY_OCCURRENCES_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT batch_id, cohort, feature, occurrences,
       CAST(row_number() OVER (PARTITION BY batch_id, cohort ORDER BY occurrences DESC, feature) AS INTEGER) AS position
FROM summary"""

KEYWORDS_BY_SENTIMENT_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT batch_id, cohort, feature, sentiment,
       CAST(row_number() OVER (PARTITION BY batch_id, cohort
            ORDER BY CASE WHEN cohort = 'top' THEN -sentiment ELSE sentiment END, feature) AS INTEGER) AS position
FROM summary"""

KEYWORD_RANK_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT batch_id, cohort, feature, CAST(r AS INTEGER) AS rank, 20 + r * 8.0 / 3 AS font_size FROM (
  SELECT *, dense_rank() OVER (PARTITION BY batch_id, cohort ORDER BY occurrences) AS r FROM summary)"""

KEYWORD_INTENSITY_SQL = f"""
WITH {_SUMMARY_CTE},
scaled AS (
  SELECT *, max(occurrences) OVER (PARTITION BY batch_id, cohort) AS mx,
            min(occurrences) OVER (PARTITION BY batch_id, cohort) AS mn FROM summary)
SELECT batch_id, cohort, feature, mx / 2.0 + occurrences / 2.0 AS weight,
       CASE WHEN (mx - 3) = mn THEN NULL ELSE (mx / 2.0 + occurrences / 2.0 - mn) / ((mx - 3) - mn) END AS intensity
FROM scaled"""

MODAL_SENTIMENT_ROWS_SQL = """
WITH c AS (SELECT batch_id, cohort, sentiment, count(*) AS n FROM saved_opinions GROUP BY ALL),
m AS (SELECT *, max(n) OVER (PARTITION BY batch_id, cohort) AS mx FROM c)
SELECT o.batch_id, o.cohort, o.row_idx, o.feature, o.sentence, o.sentiment
FROM saved_opinions o JOIN m ON o.batch_id = m.batch_id AND o.cohort = m.cohort
  AND o.sentiment = m.sentiment AND m.n = m.mx"""

_CLEAN = ("regexp_replace(replace(replace(replace(replace({s}, '''m', ' am'), '''ve', ' have'), "
          "'''', ''), chr(10), ' '), " + _lit(_STRIP) + ", '', 'g')")

CLEAN_SENTENCE_SQL = f"""
SELECT batch_id, cohort, row_idx, {_CLEAN.format(s='sentence')} AS cleaned FROM saved_opinions"""

REVIEW_INSIGHTS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT batch_id, cohort, feature, occurrences, {_CLEAN.format(s='sentence')} AS sentence, sentiment,
       CAST(row_number() OVER (PARTITION BY batch_id, cohort ORDER BY occurrences DESC, feature) AS INTEGER) AS position
FROM summary"""

SAVED_OPINIONS_SQL = "SELECT * FROM saved_opinions"

# ---------------------------------------------------------------------------
# searches

LOAD_SEARCHES_SQL = f"WITH {TYPED_SEARCHES_CTE} SELECT * FROM typed_searches"

GEOCODE_SEARCHES_SQL = f"WITH {TYPED_SEARCHES_CTE},{LOCATED_CTE} SELECT * FROM located"

VALIDATE_CATEGORIES_SQL = """
SELECT s.search_id, s.category, t.term IS NOT NULL AS valid, t.term AS matched_term
FROM searches s LEFT JOIN (
  SELECT lower(term) AS k, arg_min(term, position) AS term FROM category_terms GROUP BY lower(term)) t
ON t.k = lower(s.category)
WHERE s.category IS NOT NULL AND s.category <> ''"""

SUGGEST_TERMS_SQL = f"""
WITH vocab AS (
  SELECT DISTINCT 'category' AS field, term AS suggestion FROM category_terms
  UNION
  SELECT DISTINCT 'address', city FROM ({CITY_VOCABULARY_SQL})),
typed AS (
  SELECT search_id, 'category' AS field, category AS typed FROM searches
  UNION ALL SELECT search_id, 'address', address FROM searches)
SELECT DISTINCT t.search_id, t.field, v.suggestion
FROM typed t JOIN vocab v ON t.field = v.field
WHERE t.typed IS NOT NULL AND length(t.typed) >= 1 AND contains(lower(v.suggestion), lower(t.typed))"""

DUPLICATE_SEARCH_POSTS_SQL = """
WITH s AS (SELECT search_id, submitted_at, category, address, distance FROM searches),
rep AS (
  SELECT a.search_id, a.submitted_at, a.category, a.address, a.distance,
         EXISTS (SELECT 1 FROM s b
                 WHERE b.category IS NOT DISTINCT FROM a.category
                   AND b.address IS NOT DISTINCT FROM a.address
                   AND b.distance IS NOT DISTINCT FROM a.distance
                   AND (b.submitted_at < a.submitted_at
                        OR (b.submitted_at = a.submitted_at AND b.search_id < a.search_id))
                   AND epoch_us(a.submitted_at) - epoch_us(b.submitted_at) <= 10000000) AS is_repeat
  FROM s a)
SELECT a.search_id,
       (SELECT b.search_id FROM rep b
        WHERE NOT b.is_repeat
          AND b.category IS NOT DISTINCT FROM a.category
          AND b.address IS NOT DISTINCT FROM a.address
          AND b.distance IS NOT DISTINCT FROM a.distance
          AND (b.submitted_at < a.submitted_at
               OR (b.submitted_at = a.submitted_at AND b.search_id < a.search_id))
        ORDER BY b.submitted_at DESC, b.search_id ASC LIMIT 1) AS original_id
FROM rep a WHERE a.is_repeat"""

# ---------------------------------------------------------------------------
# markets and cohorts

RADIUS_JOIN_SQL = f"""
WITH {TYPED_SEARCHES_CTE},{LOCATED_CTE},{BIZ_CTE}
SELECT s.search_id, b.business_id,
       round({_haversine('l.lat', 'l.lon', 'b.latitude', 'b.longitude')}, 2) AS distance_km
FROM typed_searches s JOIN located l USING (search_id) JOIN biz b
  ON b.latitude IS NOT NULL AND b.longitude IS NOT NULL
WHERE s.place IS NOT NULL AND s.radius_km IS NOT NULL AND l.resolved
  AND round({_haversine('l.lat', 'l.lon', 'b.latitude', 'b.longitude')}, 2) <= s.radius_km"""

CATEGORY_FILTER_SQL = f"""
WITH {TYPED_SEARCHES_CTE}
SELECT s.search_id, b.business_id FROM typed_searches s JOIN business b
  ON s.category_pattern IS NOT NULL AND b.categories IS NOT NULL
 AND regexp_matches(b.categories, '(?i)' || s.category_pattern)"""

SEARCH_MARKET_SQL = f"{MARKET_WITH} SELECT * FROM market"

MARKET_SIZE_SQL = f"""
{MARKET_WITH}
SELECT s.search_id, count(m.business_id) AS n, count(m.business_id) = 0 AS is_empty
FROM typed_searches s LEFT JOIN market m USING (search_id) GROUP BY s.search_id"""

STAR_HISTOGRAM_SQL = f"""
{MARKET_WITH}
SELECT m.search_id, floor(b.stars / 0.5) * 0.5 AS bin, count(*) AS n
FROM market m JOIN business b USING (business_id) WHERE b.stars IS NOT NULL GROUP BY ALL"""

OPEN_CLOSED_SPLIT_SQL = f"""
{MARKET_WITH}
SELECT m.search_id, count(*) FILTER (WHERE b.is_open = 1) AS open,
       count(*) - count(*) FILTER (WHERE b.is_open = 1) AS closed
FROM market m JOIN business b USING (business_id) GROUP BY m.search_id"""

TOP_BUSINESSES_SQL = f"""
{COHORTS_WITH}
SELECT search_id, business_id, position AS rank, ratings FROM members WHERE cohort = 'top'"""

BOTTOM_BUSINESSES_SQL = f"""
{COHORTS_WITH}
SELECT search_id, business_id, position AS rank, ratings FROM members WHERE cohort = 'bottom'"""

BOTTOM_BUSINESSES_DISJOINT_SQL = f"""
{COHORTS_WITH}
SELECT search_id, business_id, CAST(rn AS INTEGER) AS rank, ratings FROM (
  SELECT m.*, row_number() OVER (PARTITION BY search_id ORDER BY ratings ASC NULLS LAST, business_id) AS rn
  FROM market m
  WHERE NOT EXISTS (SELECT 1 FROM members t WHERE t.cohort = 'top' AND t.search_id = m.search_id
                    AND t.business_id = m.business_id))
WHERE rn <= 10"""

OTHER_BUSINESSES_SQL = f"""
{COHORTS_WITH}
SELECT m.search_id, m.business_id FROM market m
WHERE NOT EXISTS (SELECT 1 FROM members t WHERE t.search_id = m.search_id AND t.business_id = m.business_id)"""

_PROFILE_CTE = """
profile AS (
  SELECT search_id, cohort, business_id, position, ratings FROM members
  UNION ALL
  SELECT m.search_id, 'other', m.business_id, CAST(NULL AS INTEGER), m.ratings FROM market m
  WHERE NOT EXISTS (SELECT 1 FROM members t WHERE t.search_id = m.search_id AND t.business_id = m.business_id))"""

COHORT_PROFILE_SQL = f"{COHORTS_WITH},{_PROFILE_CTE} SELECT * FROM profile"

BUSINESS_LISTING_SQL = f"""
{COHORTS_WITH},{_PROFILE_CTE}
SELECT p.search_id, p.cohort, p.business_id, b.name, b.address, b.city, b.stars, b.review_count,
       b.categories, m.distance_km,
       CASE WHEN b.is_open = 1 THEN 'Open' ELSE 'Permanently Closed' END AS status
FROM profile p JOIN market m USING (search_id, business_id) JOIN business b USING (business_id)"""

_POSITIVE_CTE = """
positive AS (
  SELECT 100.0 * count(*) FILTER (WHERE round_even(sentiment, 1) > 0.4) / count(*) AS positive_pct
  FROM saved_opinions WHERE batch_id = (SELECT min(batch_id) FROM saved_opinions))"""

_SUMMARY_ROWS_CTE = f"""{_POSITIVE_CTE},
stats AS (
  SELECT m.search_id, count(*) AS market_size, count(*) FILTER (WHERE b.is_open = 1) AS open_count,
         100 * avg(b.is_open) AS open_pct, 100 * avg(b.stars) / 5 AS stars_pct
  FROM market m JOIN business b USING (business_id) GROUP BY m.search_id),
summary_rows AS (
  SELECT s.search_id,
         CASE WHEN s.place IS NOT NULL AND s.radius_km IS NOT NULL AND NOT coalesce(l.resolved, false)
              THEN 'unresolved' WHEN coalesce(st.market_size, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
         coalesce(st.market_size, 0) AS market_size, coalesce(st.open_count, 0) AS open_count,
         coalesce(st.market_size, 0) - coalesce(st.open_count, 0) AS closed_count,
         st.open_pct, st.stars_pct, p.positive_pct,
         round_even((st.open_pct + st.stars_pct + p.positive_pct) / 3, 1) AS success_score
  FROM typed_searches s LEFT JOIN located l USING (search_id) LEFT JOIN stats st USING (search_id)
  CROSS JOIN positive p)"""

_BAND = ("CASE WHEN {s} >= 80 THEN 'green' WHEN {s} > 50 THEN 'yellow' "
         "WHEN {s} IS NOT NULL THEN 'red' END")

MARKET_REPORT_SQL = f"""
{MARKET_WITH},{_SUMMARY_ROWS_CTE}
SELECT *, {_BAND.format(s='success_score')} AS band FROM summary_rows"""

SUCCESS_SCORE_SQL = f"""
{MARKET_WITH},{_SUMMARY_ROWS_CTE}
SELECT search_id, open_pct, stars_pct, positive_pct, success_score AS score,
       {_BAND.format(s='success_score')} AS band FROM summary_rows"""

SCORE_ALL_SITES_SQL = f"""
WITH sites AS (
  SELECT business_id, regexp_replace(split_part(categories, ',', 1), {_lit(_STRIP)}, '', 'g') AS label,
         latitude, longitude
  FROM business WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND categories IS NOT NULL)
SELECT s.business_id, s.label, count(*) AS market_size, 100 * avg(b.is_open) AS open_pct,
       100 * avg(b.stars) / 5 AS stars_pct, avg(b.stars * CAST(b.review_count AS DOUBLE)) AS mean_ratings
FROM sites s JOIN business b
  ON b.latitude IS NOT NULL AND b.longitude IS NOT NULL
 AND round({_haversine('s.latitude', 's.longitude', 'b.latitude', 'b.longitude')}, 2) <= 5
 AND contains(lower(b.categories), lower(s.label))
WHERE s.label <> ''
GROUP BY s.business_id, s.label"""

# ---------------------------------------------------------------------------
# decoded maps and profiles

DECODE_BUSINESS_MAPS_SQL = f"""
WITH {ATTRIBUTES_CTE},{HOURS_CTE}
SELECT business_id, 'attributes' AS field, key, value FROM attributes_map
UNION ALL
SELECT business_id, 'hours' AS field, key, value FROM hours_map"""

PARSE_OPENING_HOURS_SQL = f"WITH {HOURS_CTE},{HOURS_PARSED_CTE} SELECT * FROM hours_parsed"

TYPICAL_HOURS_SQL = f"""
{COHORTS_WITH},{HOURS_CTE},{TYPICAL_PARSED_CTE},
agg AS (
  SELECT t.search_id, h.day, avg(NULLIF(h.open_hour, 0)) AS o, avg(NULLIF(h.close_hour, 0)) AS c
  FROM members t JOIN hours_parsed h USING (business_id) WHERE t.cohort = 'top' GROUP BY ALL),
days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                               ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) d(day, day_index))
SELECT s.search_id, d.day, d.day_index, CAST(round_even(a.o, 0) AS INTEGER) AS open_hour,
       CAST(round_even(a.c, 0) AS INTEGER) AS close_hour
FROM (SELECT DISTINCT search_id FROM market) s CROSS JOIN days d
LEFT JOIN agg a ON a.search_id = s.search_id AND a.day = d.day"""

_PAIR_COUNTS_CTE = """
pair_counts AS (
  SELECT m.search_id, m.cohort, a.key, a.value, count(*) AS n
  FROM members m JOIN attributes_map a USING (business_id) GROUP BY ALL HAVING count(*) > 1)"""

ATTRIBUTE_PAIR_COUNTS_SQL = f"{COHORTS_WITH},{ATTRIBUTES_CTE},{_PAIR_COUNTS_CTE} SELECT * FROM pair_counts"

COMMON_ATTRIBUTES_SQL = f"""
{COHORTS_WITH},{ATTRIBUTES_CTE},{_PAIR_COUNTS_CTE},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, cohort, key ORDER BY n DESC, value) AS rn
    FROM pair_counts) WHERE rn = 1)
SELECT search_id, cohort, key, value, n,
       CAST(row_number() OVER (PARTITION BY search_id, cohort ORDER BY n DESC, key) AS INTEGER) AS position
FROM best"""

DECODE_ATTRIBUTES_QUOTE_SWAP_SQL = r"""
WITH s AS (SELECT business_id, replace(attributes, '''', '"') AS j FROM business WHERE attributes IS NOT NULL),
v AS (SELECT business_id, j, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS parsed FROM s)
SELECT business_id, parsed,
  CASE WHEN parsed THEN map_from_entries(list_transform(json_keys(j), lambda k:
       {'key': k, 'value': CASE WHEN json_type(j, '$."' || k || '"') = 'VARCHAR'
                                THEN json_extract_string(j, '$."' || k || '"')
                                ELSE CAST(json_extract(j, '$."' || k || '"') AS VARCHAR) END})) END AS attributes
FROM v"""

# ---------------------------------------------------------------------------
# feedback corpus and candidate nouns

_CORPUS_CTE = """
corpus AS (
  SELECT m.search_id, m.cohort, r.business_id, 'review' AS source, 0 AS source_rank,
         r.review_id AS doc_id, r.text
  FROM members m JOIN (SELECT DISTINCT ON (review_id) * FROM reviews) r USING (business_id)
  UNION ALL
  SELECT m.search_id, m.cohort, t.business_id, 'tip', 1, CAST(NULL AS VARCHAR), t.text
  FROM members m JOIN tips t USING (business_id))"""

COHORT_FEEDBACK_SQL = f"{COHORTS_WITH},{_CORPUS_CTE} SELECT * FROM corpus"

_NOUNS_CTE = f"""{_CORPUS_CTE},
corpus_rows AS (SELECT row_number() OVER () AS row_key, * FROM corpus),
runs AS (
  SELECT row_key, flatten(list_transform(regexp_extract_all(text, {_lit("[\\p{L}']+")}),
           lambda r: CASE WHEN regexp_full_match(r, '(?i).+n''t') THEN [r[1:length(r) - 3], r[length(r) - 2:]]
                     ELSE [r] END)) AS toks
  FROM corpus_rows),
toks AS (
  SELECT row_key, unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1)) AS tok_idx FROM runs),
noun_lex AS (
  SELECT lower(word) AS k, min(lower(lemma)) AS lemma FROM word_lexicon
  WHERE pos = 'NOUN' AND NOT is_stop GROUP BY lower(word)),
candidate_nouns AS (
  SELECT c.search_id, c.cohort, c.business_id, c.source, c.doc_id, CAST(t.tok_idx AS INTEGER) AS tok_idx, n.lemma
  FROM toks t JOIN corpus_rows c USING (row_key) JOIN noun_lex n ON n.k = lower(t.token)
  WHERE n.lemma NOT IN ('bit', 'lot', 'time', 'items', 'way', 'people', 'person', 'pm', 'am', 'one',
                        'thing', 'today', 'tomorrow', 'yesterday'))"""

CANDIDATE_NOUNS_SQL = f"{COHORTS_WITH},{_NOUNS_CTE} SELECT * FROM candidate_nouns"

NOUN_FREQUENCIES_SQL = f"""
{COHORTS_WITH},{_NOUNS_CTE}
SELECT search_id, cohort, lemma, count(*) AS freq FROM candidate_nouns GROUP BY ALL"""

SELECT_FEATURES_SQL = f"""
{COHORTS_WITH},{_NOUNS_CTE},
freq AS (SELECT search_id, cohort, lemma, count(*) AS freq FROM candidate_nouns GROUP BY ALL HAVING count(*) >= 2),
ranked_f AS (
  SELECT *, row_number() OVER (PARTITION BY search_id, cohort ORDER BY freq DESC, lemma) AS position,
         count(*) OVER (PARTITION BY search_id, cohort) AS n FROM freq)
SELECT search_id, cohort, lemma, freq, CAST(position AS INTEGER) AS position FROM ranked_f
WHERE position <= floor(n / 2)"""

SITE_GAPS_SQL = f"""
WITH {_CITY_LABELS_CTE},
cells AS (
  SELECT c.city_key, c.label,
         CAST(floor(CAST(CAST(b.latitude AS VARCHAR) AS DECIMAL(30, 20)) * 100) AS BIGINT) AS cell_lat,
         CAST(floor(CAST(CAST(b.longitude AS VARCHAR) AS DECIMAL(30, 20)) * 100) AS BIGINT) AS cell_lon,
         CAST(coalesce(sum(b.review_count), 0) AS BIGINT) AS demand,
         count(*) FILTER (WHERE b.is_open = 1) AS competitors
  FROM city_rows c JOIN business b USING (business_id)
  WHERE NOT isnan(b.latitude) AND NOT isnan(b.longitude) GROUP BY ALL),
means AS (SELECT city_key, label, avg(demand) AS d, avg(competitors) AS c FROM cells GROUP BY ALL)
SELECT cells.*, CAST(row_number() OVER (PARTITION BY city_key, label
       ORDER BY demand DESC, competitors, cell_lat, cell_lon) AS INTEGER) AS position
FROM cells JOIN means USING (city_key, label) WHERE demand > d AND competitors <= c"""

CUSTOMER_AFFINITY_SQL = f"""
WITH {_LABELS_CTE},
visits AS (SELECT user_id, business_id FROM reviews UNION SELECT user_id, business_id FROM tips),
tastes AS (SELECT * FROM visits JOIN labels USING (business_id) WHERE user_id IS NOT NULL),
customers AS (SELECT label, count(DISTINCT user_id) AS n FROM tastes GROUP BY label)
SELECT a.label, b.label AS other_label, count(DISTINCT a.user_id) AS shared,
       100.0 * count(DISTINCT a.user_id) / any_value(n) AS pct
FROM tastes a JOIN tastes b ON a.user_id = b.user_id AND a.business_id <> b.business_id AND a.label <> b.label
JOIN customers ON customers.label = a.label GROUP BY a.label, b.label"""

MARKET_TREND_SQL = f"""
WITH market AS ({SEARCH_MARKET_SQL}),
once AS (SELECT DISTINCT review_id, business_id, stars, year(date) AS year FROM reviews)
SELECT search_id, CAST(year AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars
FROM market JOIN once USING (business_id) GROUP BY search_id, year"""

ALTERNATIVE_REPORT_SQL = f"""
WITH report AS ({MARKET_REPORT_SQL}),
members AS (
  SELECT 'top' AS cohort, search_id, business_id, rank FROM ({TOP_BUSINESSES_SQL})
  UNION ALL SELECT 'bottom', search_id, business_id, rank FROM ({BOTTOM_BUSINESSES_DISJOINT_SQL})),
lists AS (SELECT search_id, cohort, list(business_id ORDER BY rank) AS members FROM members GROUP BY ALL),
kept AS (
  SELECT cohort, feature, row_idx, round_even(sentiment, 1) AS r FROM saved_opinions
  WHERE batch_id = (SELECT min(batch_id) FROM saved_opinions) AND feature IS NOT NULL
    AND CASE cohort WHEN 'top' THEN round_even(sentiment, 1) >= 0.7 ELSE round_even(sentiment, 1) <= -0.4 END),
features AS (SELECT cohort, feature, arg_min(r, row_idx) AS r FROM kept GROUP BY ALL HAVING count(*) > 1),
words AS (
  SELECT cohort, list(feature ORDER BY CASE cohort WHEN 'top' THEN -r ELSE r END, feature) AS keywords
  FROM features GROUP BY cohort)
SELECT search_id, cohort, status, success_score, coalesce(members, []) AS members, coalesce(keywords, []) AS keywords
FROM report CROSS JOIN (VALUES ('top'), ('bottom')) c(cohort)
LEFT JOIN lists USING (search_id, cohort) LEFT JOIN words USING (cohort)"""
