"""Ranked search against a plain recomputation on invented texts."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from sitelens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    asked = collections.defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * norm)) for t in wanted if c[t])
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc))
        out += [(item, rank + 1, None if doc == math.inf else doc, -score)
                for rank, (score, doc) in enumerate(sorted(scored)[:k])]
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(5)
    words = [*(f"w{k}" for k in range(60)), "Éa", "中文", "A-b", "it's", "_x", "x\x7fy"]
    text = lambda n: " ".join(rng.choice(words, n))
    texts = [None, "", " \n", "w1", "W1", "w2 " * 4000, *(text(n) for n in rng.integers(1, 60, 120))]
    texts += [texts[20]] * 30
    docs = [*enumerate(texts), (20, texts[20]), (None, texts[20])]
    return docs, [(0, text(8)), (1, texts[20]), (1, "w3"), (2, "nowhere"), (3, None), (4, "w1 W1"), (None, "w5"), (6, text(40))]


@pytest.mark.parametrize("block, tile_docs, tile_terms", [(1024, 512, 4096), (2, 7, 5)])
def test_items_get_their_best_documents(spark, corpus, monkeypatch, block, tile_docs, tile_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search, "TILE_DOCS", tile_docs)
    monkeypatch.setattr(ranked_search.term_tiles, "__defaults__", (tile_terms,))
    docs, items = corpus
    docs_df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, score string, rank int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(ranked_search.search_documents(docs_df, items_df, 10).collect()) == order(ranking(docs, items, 10))
    assert ranked_search.search_documents(docs_df.limit(0), items_df).count() == 0
    assert ranked_search.search_documents(docs_df, items_df.limit(0)).count() == 0


def test_term_tiles_keep_sums_exact():
    weights = np.full(5000, 26_000_000, dtype=np.int64)
    tiles = ranked_search.term_tiles(weights)
    assert [a for a, _ in tiles[1:]] == [b for _, b in tiles[:-1]] and tiles[-1][1] == 5000
    assert all(weights[a:b].sum() * 1_000_000 < 1 << 53 for a, b in tiles)
