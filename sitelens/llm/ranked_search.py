"""Ranked lexical search of all documents by blocked matrix multiplication.

A block of search items spans a compact vocabulary: the terms that occur in
them.  Every document becomes a row of term impacts over that vocabulary, every
item a column of term weights, and the scores of a tile of documents are one
dense product.  All factors are whole numbers, and the vocabulary is cut into
tiles whose sums stay below 2^53, so float64 products are exact; tiles add up
in 64-bit integers.  Each task keeps the best documents per item, ties by
smaller id, and a limited window merges the tasks.

Items come to the driver block by block (``BLOCK_ITEMS`` items and
``BLOCK_BYTES`` of text at most, a longer text alone), and each block meets all
documents in two passes: one counts terms, one scores.  No posting is shuffled.

Defined results: items without terms find nothing, rows that share an item's id
are one item with all their terms, rows that repeat a document are ranked once
each, and documents without an id come last among equal scores.  NULL texts have
no terms.  An empty table on either side gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import slices, stored

BLOCK_ITEMS, BLOCK_BYTES = 1024, 8 << 20
#: Documents and terms of a tile.
TILE_DOCS, TILE_TERMS = 512, 4096
#: Length normalisation in percent, and the scale of term impacts.
LENGTH_SHARE, IMPACT_SCALE = 50, 1_000_000_000
_LARGEST_IMPACT = IMPACT_SCALE // 1000
_LAST = np.iinfo(np.int64).max
#: ASCII letters in lower case, other ASCII characters than digits as blanks, all else as it is.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_FOLD).split(b" ")


def _texts(part: pa.RecordBatch, column: int) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column(column).cast(pa.binary()))


@dataclass
class Items:
    """A block of items: ids, the numbered vocabulary and each item's distinct terms in it."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: Iterable) -> Items:
        vocabulary: dict[bytes, int] = {}
        ids, terms = [], []
        for item_id, texts in rows:
            words = {w for text in texts for w in terms_of(text.encode("utf-8", "replace")) if w}
            ids.append(item_id)
            terms.append(np.array(sorted(vocabulary.setdefault(w, len(vocabulary)) for w in words), dtype=np.int64))
        return cls(ids, vocabulary, terms)


def count_terms(part: pa.RecordBatch, column: int, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms per text, and (text, term, times) for each vocabulary term of each text."""
    lengths, places, owners = [], [], []
    for k, text in enumerate(_texts(part, column)):
        words = terms_of(text)
        lengths.append(len(words) - words.count(b""))
        found = np.fromiter(map(vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        found = found[found >= 0]
        places.append(found)
        owners.append(np.full(len(found), k))
    if not lengths:
        return (np.zeros(0, dtype=np.int64),) * 4
    width = max(len(vocabulary), 1)
    keys, times = np.unique(np.concatenate(owners) * width + np.concatenate(places), return_counts=True)
    return np.array(lengths, dtype=np.int64), keys // width, keys % width, times.astype(np.int64)


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Rarer terms weigh more: floor(1000 ln((2N + 2) / (2 df + 1)))."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)


def term_tiles(weights: np.ndarray, size: int = TILE_TERMS) -> list[tuple[int, int]]:
    """Runs of at most ``size`` terms for which no sum of weight times impact reaches 2^53."""
    tiles, first, most = [], 0, 0
    for k, weight in enumerate(weights.tolist()):
        most += weight * _LARGEST_IMPACT
        if k - first == size or most >= 1 << 53:
            tiles.append((first, k))
            first, most = k, weight * _LARGEST_IMPACT
    return [*tiles, (first, len(weights))]


class Best:
    """The ``k`` best (score, document) of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, dtype=np.int64)
        self.item, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores``: a row per document, a column per item.  A tie with the last place may still win by its id."""
        row, item = np.nonzero(scores >= self.least)
        items = np.concatenate([self.item, item])
        found, ids = np.concatenate([self.score, scores[row, item]]), np.concatenate([self.doc, docs[row]])
        order = np.lexsort((ids, -found, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        keep = order[place < self.k]
        last = order[place == self.k - 1]
        self.item, self.score, self.doc = items[place < self.k], found[keep], ids[keep]
        self.least[items[place == self.k - 1]] = found[last]


def _count_block(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms, and how many documents hold each vocabulary term."""
    vocabulary = items.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count the documents with terms and their terms.
        sums = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                lengths, _, term, _ = count_terms(part, 1, vocabulary)
                sums[:-2] += np.bincount(term, minlength=len(vocabulary))
                sums[-2:] += (lengths > 0).sum(), lengths.sum()
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums[place])], names=["place", "n"])

    sums = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for place, n in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _score_block(docs: DataFrame, items: Items, k: int, id_type: str) -> DataFrame:
    n_docs, n_terms, holding = _count_block(docs, items)
    weights = term_weights(n_docs, holding)
    tiles = term_tiles(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), k)
        columns = np.repeat(np.arange(len(items.ids)), [len(t) for t in items.terms])
        terms = np.concatenate(items.terms)
        for batch in batches:
            for part in slices(batch, 1):
                lengths, doc, term, times = count_terms(part, 1, items.vocabulary)
                norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // max(n_terms, 1) for n in lengths.tolist()],
                                dtype=np.int64)
                impact = IMPACT_SCALE * times // (1000 * times + 20 * norm[doc])
                ids = part.column(0).fill_null(_LAST).to_numpy(zero_copy_only=False)
                for top in range(0, len(lengths), TILE_DOCS):
                    here = slice(*np.searchsorted(doc, [top, top + TILE_DOCS]))
                    n_rows = min(TILE_DOCS, len(lengths) - top)
                    total = np.zeros((n_rows, len(items.ids)), dtype=np.int64)
                    for first, end in tiles:
                        left, right = np.zeros((n_rows, end - first)), np.zeros((end - first, len(items.ids)))
                        inside = (term[here] >= first) & (term[here] < end)
                        left[doc[here][inside] - top, term[here][inside] - first] = impact[here][inside]
                        inside = (terms >= first) & (terms < end)
                        right[terms[inside] - first, columns[inside]] = weights[terms[inside]]
                        total += (left @ right).astype(np.int64)
                    best.add(total, ids[top:top + n_rows])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)],
                                         names=["item", "doc_id", "score"])

    found = docs.mapInArrow(score, "item long, doc_id long, score long")
    spark = docs.sparkSession
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {id_type}")
    # A first window over a few tasks' rows each keeps the last one small.
    found = found.withColumn("part", F.spark_partition_id() % 64)
    for keys in (["item", "part"], ["item"]):
        ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != _LAST, F.col("doc_id")).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0."""
    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    asked = items.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_col).alias("item_id")) \
        .agg(F.collect_set(item_text_col).alias("texts"))
    id_type = asked.schema["item_id"].dataType.simpleString()
    results = [docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    block, size = [], 0
    for item_id, texts in stored(asked).toLocalIterator():
        length = sum(map(len, texts))
        if block and (len(block) == BLOCK_ITEMS or size + length > BLOCK_BYTES):
            results.append(stored(_score_block(docs, Items.of(block), k, id_type)))
            block, size = [], 0
        block.append((item_id, texts))
        size += length
    if block:
        results.append(_score_block(docs, Items.of(block), k, id_type))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
