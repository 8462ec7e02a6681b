"""Hard negatives against a comparison with every vector, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import hard_negatives


def mined(rows):
    """The same by looking at every pair."""
    known = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v] + [0] * (6 - len(v)))
            known[i] = min(known.get(i, row), row)
    out = []
    for a, (label, v) in known.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for p, i, other in [s for s in scored if s[2] == label][:5]:
            near = [(-n, j) for n, j, o in scored if o != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, i, k + 1, j, -p, n) for k, (n, j) in enumerate(near)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    clusters = rng.standard_normal((8, 6))
    vectors = [(clusters[k % 8] + 0.4 * rng.standard_normal(6)).tolist() for k in range(700)]
    rows = [(k, v, int(rng.integers(0, 3))) for k, v in enumerate(vectors)]
    rows += [(700 + k, vectors[3], k % 2) for k in range(200)]
    rows += [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1),
             (904, vectors[5], None), (910, [0.0] * 6, 1), (911, [], 2), (920, vectors[8][:4], 0), (930, [-50.0] * 6, 2)]
    return rows + [rows[0], rows[20], (20, vectors[30], 2)]


@pytest.mark.parametrize("shard, block", [(250_000, 20_000), (150, 30)])
def test_negatives_lie_in_the_windows_of_positives(spark, rows, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 20)
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    anchors = F.col("vec_id") % 10 == 0
    got = hard_negatives.mine_negatives(vectors, anchors).collect()
    assert sorted(map(tuple, got)) == sorted(mined(rows))
    assert hard_negatives.mine_negatives(vectors.limit(0), anchors).count() == 0


def test_cells_come_in_falling_order_and_certified_searches_stop_early():
    rng = np.random.default_rng(1)
    centres = 400 * rng.standard_normal((30, 8))
    x = np.floor(centres[rng.integers(0, 30, 20_000)] + 5 * rng.standard_normal((20_000, 8)))
    index = hard_negatives.MultiIndex(np.arange(len(x)), np.zeros(len(x), dtype=np.int64), x, 6)
    first, second = index.half_bounds(x[:1])
    bounds, cells = zip(*index.cells_by_bound(first[0], second[0]))
    assert list(bounds) == sorted(bounds, reverse=True) and sorted(cells) == list(range(index.size ** 2))
    for cell, bound in zip(cells, bounds):
        inside = index.vectors[index.starts[cell]:index.starts[cell + 1]]
        assert not len(inside) or (inside @ x[0]).max() <= bound
    wide = np.full((50, 1), 1 << 62)
    best, visited = hard_negatives.search_shard(index, np.arange(50), np.zeros(50, dtype=np.int64), x[:50], -wide, wide, 5, True)
    assert len(best.row) == 250 and visited < 50 * index.size ** 2 / 3
