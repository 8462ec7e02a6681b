"""Opinion mining: tokens, sentences, sentiment rules and mined opinions."""

from __future__ import annotations

import pandas as pd
import pytest
from sitelens.operators import cohorts
from sitelens.plans import mining_jobs


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("pizza", "pizza", "NOUN", False, None), ("staff", "staff", "NOUN", False, None),
            ("great", "great", "ADJ", False, 0.6), ("rude", "rude", "ADJ", False, -0.65),
            ("not", "not", "PART", True, None), ("very", "very", "ADV", True, None),
            ("was", "be", "AUX", True, None), ("the", "the", "DET", True, None),
            ("but", "but", "ADP", True, None)]
    return spark.createDataFrame(rows, "word string, lemma string, pos string, is_stop boolean, valence double")


@pytest.fixture(scope="module")
def mined(spark, sf001):
    m = mining_jobs.Mining(spark, sf001)
    return m, m.opinions.toPandas(), m.features.toPandas(), m.sentiments.toPandas()


def test_opinions_use_selected_features_and_sentence_scores(mined):
    _, ops, feats, sents = mined
    allowed = set(zip(feats.search_id, feats.cohort, feats.lemma))
    assert all(k in allowed for k in zip(ops.search_id, ops.cohort, ops.feature))
    assert ops.sentiment.between(-1, 1).all()
    magnitudes = set(sents.sentiment.abs().round(4))
    assert set(ops.sentiment.abs().round(4)) <= magnitudes


def test_search_keywords_brute_force(spark, mined):
    m, ops, _, _ = mined
    got = mining_jobs.search_keywords(m.opinions).toPandas()
    ops = ops.assign(r=ops.sentiment.map(lambda x: float(pd.Series([x]).round(1)[0])))
    strong = ops[((ops.cohort == "top") & (ops.r >= 0.9)) | ((ops.cohort == "bottom") & (ops.r <= -0.7))]
    counts = strong.groupby(["search_id", "cohort", "feature"]).size()
    counts = counts[counts > 1]
    assert dict(zip(zip(got.search_id, got.cohort, got.feature), got.occurrences)) == counts.to_dict()


def test_feature_mentions_brute_force(mined):
    m, _, feats, _ = mined
    got = m.mentions.toPandas()
    nouns = m.annotated.where("pos = 'NOUN'").select(
        "doc_key", "business_id", "sent_idx", "tok_idx", "word_key", "lemma").toPandas()
    members = m.inp.members.select("search_id", "cohort", "business_id").toPandas()
    f = {(r.search_id, r.cohort): set() for r in feats.itertuples()}
    for r in feats.itertuples():
        f[(r.search_id, r.cohort)].add(r.lemma)
    rows = nouns.merge(members, on="business_id")
    expected = set()
    for r in rows.itertuples():
        fs = f.get((r.search_id, r.cohort), set())
        feature = r.word_key if r.word_key in fs else (r.lemma if r.lemma in fs else None)
        if feature is not None:
            expected.add((r.search_id, r.cohort, r.doc_key, r.sent_idx, r.tok_idx, feature))
    got_set = set(zip(got.search_id, got.cohort, got.doc_key, got.sent_idx, got.tok_idx, got.feature))
    assert len(got) == len(got_set)
    assert got_set == expected


def test_searches_with_equal_cohorts_share_their_rows(spark):
    rows = [(1, "top", "a"), (1, "top", "b"), (2, "top", "b"), (2, "top", "a"), (2, "bottom", "a"), (3, "top", "a"), (3, "bottom", "a")]
    shared = cohorts.shared_cohorts(spark.createDataFrame(rows, "search_id long, cohort string, business_id string"))
    assert sorted(tuple(r) for r in shared.collect()) == [(1, "top", 1), (2, "bottom", 2), (2, "top", 1), (3, "bottom", 2), (3, "top", 3)]
    found = spark.createDataFrame([(1, "top", "x"), (2, "bottom", "y")], "search_id long, cohort string, lemma string")
    given = cohorts.to_sharing_searches(found, shared)
    assert sorted(tuple(r) for r in given.collect()) == [(1, "top", "x"), (2, "bottom", "y"), (2, "top", "x"), (3, "bottom", "y")]


def test_mentions_are_found_once_for_equal_cohorts(mined):
    m, *_ = mined
    assert m.shared_mentions.count() < m.mentions.count()


def test_flips_are_found_once_for_equal_cohorts(mined):
    m, *_ = mined
    assert m.shared_signed.where("flipped").count() < m.signed.where("flipped").count()
