"""Hard negatives: the best-scoring vectors of other labels within a window below each positive.

Scores are inner products of whole numbers, so they are exact.  Vectors are
dealt into shards of about ``SHARD_ROWS``; every shard builds an inverted
multi-index (Babenko and Lempitsky, CVPR 2012): the vector space is cut in two
halves with a codebook each, and a pair of codewords is a cell.  No row of a cell
can score above the sum of its two half bounds (inner product with the
codeword, plus the codeword's radius times the anchor's length).  For each
anchor a heap visits the cells in falling order of that sum, and stops when
every window is certified: it is full of better rows, or lies above the bound.
Anchors that want the same cell share one matrix product.

Two searches run: positives of the same label first, then negatives within the
windows that the positives open.  Both meet all shards in blocks of
``BLOCK_ANCHORS`` anchors and merge the shards' short lists in a limited window,
so the result is exact at any recall of the index.

Defined results: rows with a NULL label or vector, or with NULL or non-finite
components, take no part; nor do rows with a component beyond 2^24 after
scaling, whose scores would not be exact.  Shorter vectors count as filled up
with zeros.  Of rows that share an id, the smallest by label and vector counts.
Equal vectors of one label are searched as one, and named by as many of their
smallest ids as a list can take.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import stored

SHARD_ROWS, BLOCK_ANCHORS = 250_000, 20_000
#: Rows per cell aimed at, rows that train a codebook, and rounds of its training.
CELL_ROWS, TRAINING_ROWS, ROUNDS = 400, 8192, 4
LARGEST = 1 << 24
_FAR = np.int64(1) << 62


def _codebook(x: np.ndarray, size: int) -> np.ndarray:
    """Centres of ``size`` clusters, from evenly spaced rows."""
    sample = x[np.linspace(0, len(x) - 1, min(len(x), TRAINING_ROWS)).astype(int)]
    centres = sample[np.linspace(0, len(sample) - 1, size).astype(int)].copy()
    for _ in range(ROUNDS):
        near = _nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        n = np.bincount(near, minlength=size)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * (x @ centres.T)).argmin(axis=1)


class MultiIndex:
    """The rows of a shard in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, labels, *vectors.T))
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        first = np.ones(len(ids), dtype=bool)
        first[1:] = (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        starts = np.flatnonzero(first)
        # Of equal rows only the ``copies`` smallest ids can enter a list.
        keep = np.arange(len(ids)) - np.repeat(starts, np.diff([*starts, len(ids)])) < copies
        ids, labels, vectors = ids[keep], labels[keep], vectors[keep].astype(np.float64)
        self.cut = vectors.shape[1] // 2
        size = max(1, min(256, round((len(ids) / CELL_ROWS) ** 0.5)))
        self.books, self.radii, codes = [], [], []
        for half in (vectors[:, :self.cut], vectors[:, self.cut:]):
            book = _codebook(half, size)
            code = _nearest(half, book)
            radius = np.zeros(size)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.books.append(book)
            self.radii.append(radius)
            codes.append(code)
        cell = codes[0] * size + codes[1]
        order = np.argsort(cell, kind="stable")
        self.size, self.starts = size, np.searchsorted(cell[order], np.arange(size * size + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Per half: no row under a codeword scores more with the anchor there."""
        halves = (anchors[:, :self.cut], anchors[:, self.cut:])
        return [q @ book.T + np.linalg.norm(q, axis=1)[:, None] * radius + 1e-6 * (1 + np.abs(q) @ np.abs(book).T)
                for q, book, radius in zip(halves, self.books, self.radii)]

    def cells_by_bound(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) in falling order of the bound, by a heap over two sorted lists."""
        a, b = np.argsort(-first), np.argsort(-second)
        u, v, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
        heap = [(-(u[0] + v[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, a[i] * self.size + b[j]
            if j + 1 < len(v):
                heapq.heappush(heap, (-(u[i] + v[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(u):
                heapq.heappush(heap, (-(u[i + 1] + v[0]), i + 1, 0))


class Windows:
    """The ``k`` best rows for each anchor and score window so far."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.slot, self.score, self.row = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        width = self.low.shape[1]
        at, window = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        slots = np.concatenate([self.slot, anchor[at] * width + window])
        scores, rows = np.concatenate([self.score, score[at]]), np.concatenate([self.row, row_id[at]])
        order = np.lexsort((rows, -scores, slots))
        slots, scores, rows = slots[order], scores[order], rows[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        full = place == self.k - 1
        # A full list only takes rows that score as much as its last one; equal ones may have smaller ids.
        self.low.ravel()[slots[full]] = scores[full]
        self.slot, self.score, self.row = slots[place < self.k], scores[place < self.k], rows[place < self.k]


def search_shard(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int, same_label: bool) -> tuple[Windows, int]:
    """The ``k`` best rows in each window of each anchor, and the number of cells visited."""
    best, visited = Windows(low, high, k), 0
    paths = [index.cells_by_bound(u, v) for u, v in zip(*index.half_bounds(anchors))]
    waiting, step = np.arange(len(ids)), 1
    while len(waiting):
        wanted: dict[int, list[int]] = {}
        least, going = best.low.min(axis=1).tolist(), []
        for q in waiting.tolist():
            for _ in range(step):
                bound, cell = next(paths[q], (-np.inf, -1))
                if bound < least[q]:
                    break
                wanted.setdefault(cell, []).append(q)
            else:
                going.append(q)
        found = []
        for cell, asking in wanted.items():
            rows = slice(index.starts[cell], index.starts[cell + 1])
            q = np.array(asking)
            scores = anchors[q] @ index.vectors[rows].T
            fits = (scores >= best.low[q].min(axis=1)[:, None]) & (scores <= best.high[q].max(axis=1)[:, None]) \
                & ((labels[q][:, None] == index.labels[rows]) == same_label) & (ids[q][:, None] != index.ids[rows])
            a, r = np.nonzero(fits)
            found.append((q[a], scores[a, r].astype(np.int64), index.ids[rows][r]))
            visited += len(q)
            if sum(len(f[0]) for f in found) > 1_000_000:
                best.add(*map(np.concatenate, zip(*found)))
                found = []
        if found:
            best.add(*map(np.concatenate, zip(*found)))
        waiting, step = np.array(going, dtype=np.int64), min(2 * step, 64)
    return best, visited


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(-1, width)


def _search(rows: DataFrame, anchors: DataFrame, width: int, n_rows: int, n_anchors: int, k: int,
            same_label: bool) -> DataFrame:
    """(anchor_id, low, high, row_id, score, rank) for ``anchors`` (anchor_id, label, v, lows, highs)."""
    n_shards, n_blocks = n_rows // SHARD_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("shard", part("vec_id", n_shards)).withColumn("block", every(n_blocks))
    right = anchors.withColumn("block", part("anchor_id", n_blocks)).withColumn("shard", every(n_shards))

    def search(shard: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["anchor_id", "low", "high", "row_id", "score"]
        if not shard.num_rows or not asking.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        numbers = lambda table, name: table.column(name).to_numpy()
        index = MultiIndex(numbers(shard, "vec_id"), numbers(shard, "label"), _matrix(shard.column("v"), width), k + 1)
        sizes = asking.column("lows").combine_chunks().value_lengths().to_numpy()
        inside = np.arange(sizes.max()) < sizes[:, None]
        low, high = np.full(inside.shape, _FAR), np.full(inside.shape, -_FAR)
        low[inside], high[inside] = _matrix(asking.column("lows"), 1).ravel(), _matrix(asking.column("highs"), 1).ravel()
        ids = numbers(asking, "anchor_id")
        best, _ = search_shard(index, ids, numbers(asking, "label"), _matrix(asking.column("v"), width).astype(np.float64),
                               low, high, k, same_label)
        columns = (ids[best.slot // low.shape[1]], low.ravel()[best.slot], high.ravel()[best.slot], best.row, best.score)
        return pa.table(dict(zip(names, map(pa.array, columns))))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "anchor_id long, low long, high long, row_id long, score long")
    ranked = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, scale: int = 256,
                   shares: tuple[int, int] = (50, 95), id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` selects anchors by ``vec_id``.  A negative scores between
    ``shares`` percent of its positive.
    """
    v = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    raw = F.col(vector_col).cast("array<double>")
    usable = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & raw.isNotNull()).where(usable) \
        .select(F.col(id_col).cast("long").alias("vec_id"), F.struct(F.col(label_col).cast("long").alias("label"),
                                                                     v.cast("array<int>").alias("v")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows = stored(rows)
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("v"))).first()
    width = max(width or 0, 2)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0), F.lit(width) - F.size("v"))))
    anchors = stored(rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id"))
    everything = {"lows": F.array(F.lit(-int(_FAR))), "highs": F.array(F.lit(int(_FAR)))}
    positives = stored(_search(rows, anchors.withColumns(everything), width, n_rows, n_anchors, n_positives, True)
                       .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")))
    least, most = shares
    positives = positives.withColumns({
        "low": F.ceil(F.lit(least) * F.col("positive_score") / 100).cast("long"),
        "high": F.expr(f"(positive_score * {most} - pmod(positive_score * {most}, 100)) div 100")})
    windows = positives.where("low <= high").groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("w")) \
        .select("anchor_id", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    negatives = _search(rows, anchors.join(windows, "anchor_id"), width, n_rows, n_anchors, n_negatives, False)
    return positives.join(negatives, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
