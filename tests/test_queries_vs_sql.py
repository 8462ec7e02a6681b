"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from compare import diff_rows, duckdb_rows
from sitelens.plans import (business_jobs, load_jobs, market_jobs, mining_jobs, opinion_jobs,
                            reference_sql as sql, report_jobs, stream_jobs)

CASES = [
    ("duplicate_listings", business_jobs.duplicate_listings_job, business_jobs.DUPLICATE_LISTINGS_SQL),
    ("site_gaps", business_jobs.site_gaps_job, sql.SITE_GAPS_SQL),
    ("customer_affinity", business_jobs.customer_affinity_job, sql.CUSTOMER_AFFINITY_SQL),
    ("market_trend", market_jobs.market_trend_job, sql.MARKET_TREND_SQL),
    ("alternative_report", report_jobs.alternative_report_job, sql.ALTERNATIVE_REPORT_SQL),
    ("score_all_sites", report_jobs.score_all_sites_job, sql.SCORE_ALL_SITES_SQL),
    ("city_category_leaderboard", business_jobs.city_category_leaderboard_job, sql.CITY_CATEGORY_LEADERBOARD_SQL),
    ("city_category_stats", business_jobs.city_category_stats_job, sql.CITY_CATEGORY_STATS_SQL),
    ("review_count_reconciliation", business_jobs.review_count_reconciliation_job,
     sql.REVIEW_COUNT_RECONCILIATION_SQL),
    ("feedback_orphans", business_jobs.feedback_orphans_job, sql.FEEDBACK_ORPHANS_SQL),
    ("business_feedback_summary", business_jobs.business_feedback_summary_job, sql.BUSINESS_FEEDBACK_SUMMARY_SQL),
    ("stream_review_ingest", stream_jobs.stream_review_ingest_job, sql.LOAD_REVIEWS_SQL),
    ("stream_business_review_stats", stream_jobs.stream_business_review_stats_job,
     sql.STREAM_BUSINESS_REVIEW_STATS_SQL),
    ("stream_search_reports", stream_jobs.stream_search_reports_job, sql.MARKET_REPORT_SQL),
    ("duplicate_search_posts", market_jobs.duplicate_search_posts_job, sql.DUPLICATE_SEARCH_POSTS_SQL),
    ("load_searches", load_jobs.load_searches_job, sql.LOAD_SEARCHES_SQL),
    ("load_reviews", load_jobs.load_reviews_job, sql.LOAD_REVIEWS_SQL),
    ("load_tips", load_jobs.load_tips_job, sql.LOAD_TIPS_SQL),
    ("market_report", report_jobs.market_report_job, sql.MARKET_REPORT_SQL),
    ("cohort_profile", market_jobs.cohort_profile_job, sql.COHORT_PROFILE_SQL),
    ("review_insights", opinion_jobs.review_insights_job, sql.REVIEW_INSIGHTS_SQL),
    ("city_vocabulary", load_jobs.city_vocabulary_job, sql.CITY_VOCABULARY_SQL),
    ("category_vocabulary", business_jobs.category_vocabulary_job, sql.CATEGORY_VOCABULARY_SQL),
    ("clean_sentence", opinion_jobs.clean_sentence_job, sql.CLEAN_SENTENCE_SQL),
    ("keywords_by_occurrences", opinion_jobs.keywords_by_occurrences_job, sql.KEYWORDS_BY_OCCURRENCES_SQL),
    ("keywords_by_sentiment", opinion_jobs.keywords_by_sentiment_job, sql.KEYWORDS_BY_SENTIMENT_SQL),
    ("keyword_rank", opinion_jobs.keyword_rank_job, sql.KEYWORD_RANK_SQL),
    ("keyword_intensity", opinion_jobs.keyword_intensity_job, sql.KEYWORD_INTENSITY_SQL),
    ("write_opinions", load_jobs.write_opinions_job, sql.SAVED_OPINIONS_SQL),
    ("read_saved_opinions", load_jobs.read_saved_opinions_job, sql.SAVED_OPINIONS_SQL),
    ("geocode_searches", market_jobs.geocode_searches_job, sql.GEOCODE_SEARCHES_SQL),
    ("radius_join", market_jobs.radius_join_job, sql.RADIUS_JOIN_SQL),
    ("category_filter", market_jobs.category_filter_job, sql.CATEGORY_FILTER_SQL),
    ("search_market", market_jobs.search_market_job, sql.SEARCH_MARKET_SQL),
    ("popularity_score", market_jobs.popularity_score_job, sql.POPULARITY_SCORE_SQL),
    ("market_size", market_jobs.market_size_job, sql.MARKET_SIZE_SQL),
    ("star_histogram", market_jobs.star_histogram_job, sql.STAR_HISTOGRAM_SQL),
    ("open_closed_split", market_jobs.open_closed_split_job, sql.OPEN_CLOSED_SPLIT_SQL),
    ("success_score", report_jobs.success_score_job, sql.SUCCESS_SCORE_SQL),
    ("business_listing", market_jobs.business_listing_job, sql.BUSINESS_LISTING_SQL),
    ("validate_categories", market_jobs.validate_categories_job, sql.VALIDATE_CATEGORIES_SQL),
    ("suggest_terms", market_jobs.suggest_terms_job, sql.SUGGEST_TERMS_SQL),
    ("cohort_feedback", mining_jobs.cohort_feedback_job, sql.COHORT_FEEDBACK_SQL),
    ("rounded_opinions", opinion_jobs.rounded_opinions_job, sql.ROUNDED_OPINIONS_SQL),
    ("positive_share", opinion_jobs.positive_share_job, sql.POSITIVE_SHARE_SQL),
    ("strong_opinions", opinion_jobs.strong_opinions_job, sql.STRONG_OPINIONS_SQL),
    ("feature_counts", opinion_jobs.feature_counts_job, sql.FEATURE_COUNTS_SQL),
    ("first_opinion_per_feature", opinion_jobs.first_opinion_per_feature_job, sql.FIRST_OPINION_PER_FEATURE_SQL),
    ("keyword_summary", opinion_jobs.keyword_summary_job, sql.KEYWORD_SUMMARY_SQL),
    ("modal_sentiment_rows", opinion_jobs.modal_sentiment_rows_job, sql.MODAL_SENTIMENT_ROWS_SQL),
    ("top_businesses", market_jobs.top_businesses_job, sql.TOP_BUSINESSES_SQL),
    ("bottom_businesses", market_jobs.bottom_businesses_job, sql.BOTTOM_BUSINESSES_SQL),
    ("bottom_businesses_disjoint", market_jobs.bottom_businesses_disjoint_job, sql.BOTTOM_BUSINESSES_DISJOINT_SQL),
    ("other_businesses", market_jobs.other_businesses_job, sql.OTHER_BUSINESSES_SQL),
    ("decode_business_maps", market_jobs.decode_business_maps_job, sql.DECODE_BUSINESS_MAPS_SQL),
    ("decode_attributes_quote_swap", market_jobs.decode_attributes_quote_swap_job,
     sql.DECODE_ATTRIBUTES_QUOTE_SWAP_SQL),
    ("parse_opening_hours", market_jobs.parse_opening_hours_job, sql.PARSE_OPENING_HOURS_SQL),
    ("typical_hours", market_jobs.typical_hours_job, sql.TYPICAL_HOURS_SQL),
    ("attribute_pair_counts", market_jobs.attribute_pair_counts_job, sql.ATTRIBUTE_PAIR_COUNTS_SQL),
    ("common_attributes", market_jobs.common_attributes_job, sql.COMMON_ATTRIBUTES_SQL),
    ("candidate_nouns", mining_jobs.candidate_nouns_job, sql.CANDIDATE_NOUNS_SQL),
    ("noun_frequencies", mining_jobs.noun_frequencies_job, sql.NOUN_FREQUENCIES_SQL),
    ("select_features", mining_jobs.select_features_job, sql.SELECT_FEATURES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, job, query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, job, query):
    df = job(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data_dir, query)
    assert df.columns == cols
    assert diff_rows(rows, expected) == []
