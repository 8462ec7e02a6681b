"""Removes byte strings of ``LENGTH`` bytes or more that the corpus has seen before.

Every window of ``LENGTH`` bytes is represented by its smallest 50-byte hash,
its anchor, which equal windows share wherever they lie.  Neighbouring windows
with one anchor form a run.  Runs meet by anchor first: one that repeats an
earlier run whole is settled there and then, which is nearly all that copies and
common passages hold.  Only where runs around an anchor differ, at the edges of
what texts share, do single windows meet, by their own hash.

Both meetings work alike.  Each slice of texts settles what it can by itself and
sends one row per anchor, or per window, so the most common passage of a corpus
is as light for a task as any other.  What is found travels as spans.

Defined results: NULL is an empty text; texts shorter than a window lose
nothing; of equal texts the one with the smallest id is compared with the rest
and the others go whole; a repeated row counts once, and each of its copies gets
the same result; rows without an id are neither searched nor cut; an empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import slices, stored
from sitelens.llm.shingle_join import _TABLE, _mix, _Powers

LENGTH = 100
#: Bytes of text whose runs one task settles; more text makes more tasks.
TASK_BYTES = 128 << 20

#: ``size`` windows from ``start`` on: runs that share a ``key`` may hold equal windows, those that share
#: their ``kind`` too are equal.  ``mixed`` marks a key for which a slice has seen more than one kind.
RUN = np.dtype([("key", "<u8"), ("kind", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("size", "<i4"), ("mixed", "u1")])
#: Windows of a document that repeat earlier ones, or that have yet to meet others one by one.
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("size", "<i4"), ("repeated", "u1")])


class _Hashes:
    """Hashes of any strings of one text, by where they start and end."""

    def __init__(self, raw: np.ndarray, powers: _Powers):
        up, self.down = powers.upto(len(raw) + 1)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(_TABLE[raw] * up[:-1], dtype=np.uint64)])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.total[ends] - self.total[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        return _mix((self.total[width:] - self.total[:-width]) * self.down[:-width])


def _runs(doc: int, key: np.ndarray, kind: np.ndarray | int, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    runs = np.zeros(len(key), RUN)
    runs["key"], runs["kind"], runs["doc"], runs["start"], runs["size"] = key, kind, doc, start, size
    return runs


def anchor_runs(doc: int, raw: np.ndarray, powers: _Powers) -> np.ndarray:
    """The runs of a text by anchor; their kind is a hash of all their bytes."""
    if len(raw) < LENGTH:
        return np.empty(0, RUN)
    hashes = _Hashes(raw, powers)
    own = low = hashes.windows(LENGTH // 2)
    for step in (1, 2, 4, 8, 16, 19):
        low = np.minimum(low[:-step], low[step:])
    passed = own[:len(low) - 1] == low[:-1]  # the anchor leaves the window; an equal one further on is another
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | passed]))
    after = np.append(first[1:], len(low))
    return _runs(doc, low[first], hashes.at(first, after + LENGTH - 1), first, after - first)


def window_runs(doc: int, raw: np.ndarray, powers: _Powers, spans: bytes) -> np.ndarray:
    """Each window of some spans of a text as a run of its own, by its hash."""
    found = np.unique(np.frombuffer(spans, SPAN))
    at = np.repeat(found["start"] - np.cumsum(found["size"]) + found["size"], found["size"]) + np.arange(found["size"].sum())
    return _runs(doc, _Hashes(raw, powers).at(at, at + LENGTH), 0, at, 1)


def settle(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs in order, with three marks: equal to an earlier run; first of its kind where a key has several
    kinds; first of its key.  The same place in the same document is never earlier than itself."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["kind"], runs["key"]))]
    new_key = np.concatenate([[True], runs["key"][1:] != runs["key"][:-1]])
    new_kind = new_key | np.concatenate([[True], runs["kind"][1:] != runs["kind"][:-1]])
    first = runs[np.maximum.accumulate(np.where(new_kind, np.arange(len(runs)), 0))]
    key = np.cumsum(new_key) - 1
    mixed = np.bincount(key, np.where(new_kind, 1, 0) + 2 * runs["mixed"])[key] > 1
    runs["mixed"] = mixed
    return runs, (runs["doc"] != first["doc"]) | (runs["start"] != first["start"]), new_kind & mixed, new_key


def _spans(runs: np.ndarray, repeated: int) -> np.ndarray:
    """Runs by document and place; those that touch become one span."""
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    ends = runs["start"] + runs["size"]
    apart = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["start"][1:] != ends[:-1])
    first = np.flatnonzero(np.concatenate([[True], apart])[:len(runs)])
    spans = np.zeros(len(first), SPAN)
    spans["doc"], spans["start"], spans["repeated"] = runs["doc"][first], runs["start"][first], repeated
    spans["size"] = ends[np.append(first[1:], len(runs)) - 1] - spans["start"] if len(runs) else 0
    return spans


def _packed(items: np.ndarray) -> bytes:
    """Byte by byte instead of item by item: high bytes, mostly alike, lie together and compress well."""
    return items.view(np.uint8).reshape(len(items), items.itemsize).T.tobytes()


def _unpacked(packed: list[bytes], kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(p, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind)[:, 0]
                                                for p in packed)])


def _dealt(items: np.ndarray, by: str, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Items packed by bucket, which is the same for items that are equal in ``by``."""
    bucket = (_mix(items[by].view(np.uint64)) >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((items["start"], items["doc"], bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((b, _packed(items[order[i:j]])) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i)


def _batch(rows: list[tuple], **types: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def _deal(list_runs: Callable[..., np.ndarray], buckets: int):
    """Settle each slice of texts by itself; one run per key goes on to the bucket of that key, and spans found
    already to that of their document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for part in (part for batch in batches for part in slices(batch, 1)):
            runs = np.concatenate([list_runs(doc_id, _raw(text), powers, *spans) for doc_id, text, *spans
                                   in zip(*(c.to_pylist() for c in part.columns))])
            if len(runs):
                runs, later, wanted, sent = settle(runs)
                found = np.concatenate([_spans(runs[later], 1), _spans(runs[wanted & ~sent], 0)])
                rows = [(b, r, None) for b, r in _dealt(runs[sent], "key", buckets)]
                yield from _batch(rows + [(b, None, s) for b, s in _dealt(found, "doc", buckets)],
                                  bucket=pa.int32(), runs=pa.binary(), spans=pa.binary())
    return run


def _meet(buckets: int):
    """Settle the runs of one bucket; what slices have found already passes through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = []
        for batch in batches:
            packed += batch.column(1).drop_null().to_pylist()
            yield batch.filter(pc.is_valid(batch.column(2))).select(["bucket", "spans"])
        if packed:
            runs, later, wanted, _ = settle(_unpacked(packed, RUN))
            found = np.concatenate([_spans(runs[later], 1), _spans(runs[wanted], 0)])
            yield from _batch(list(_dealt(found, "doc", buckets)), bucket=pa.int32(), spans=pa.binary())
    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of a document in at most two rows: repeated windows, and windows yet to meet."""
    found = _unpacked([s for batch in batches for s in batch.column(1).to_pylist()], SPAN)
    for repeated in (0, 1):
        spans = _spans(found[found["repeated"] == repeated], repeated)
        cuts = np.flatnonzero(np.diff(spans["doc"])) + 1
        yield from _batch([(int(s["doc"][0]), bool(repeated), s.tobytes()) for s in np.split(spans, cuts) if len(s)],
                          doc_id=pa.int64(), repeated=pa.bool_(), spans=pa.binary())


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, 1)):
        out = []
        for doc_id, text, packed in zip(*(c.to_pylist() for c in part.columns)):
            raw = _raw(text)
            edge = np.zeros(len(raw) + 1, np.int64)
            spans = np.frombuffer(b"".join(packed or []), SPAN)
            np.add.at(edge, spans["start"], 1)
            np.add.at(edge, spans["start"] + spans["size"] + LENGTH - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            n_spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(raw) else 0
            out.append((doc_id, len(raw), int(gone.sum()), n_spans, raw[~gone].tobytes()))
        yield from _batch(out, doc_id=pa.int64(), n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept=pa.binary())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that are ``kept``."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    n_bytes = known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // TASK_BYTES + 1)

    def met(rows: DataFrame, list_runs: Callable[..., np.ndarray]) -> DataFrame:
        dealt = rows.mapInArrow(_deal(list_runs, buckets), "bucket int, runs binary, spans binary")
        found = dealt.repartitionById(buckets, "bucket").mapInArrow(_meet(buckets), "bucket int, spans binary")
        return stored(found.repartitionById(buckets, "bucket")
                      .mapInArrow(_by_document, "doc_id long, repeated boolean, spans binary"))

    by_run = met(known, anchor_runs)
    by_window = met(known.join(by_run.where("not repeated"), "doc_id").select("doc_id", "text", "spans"), window_runs)
    gone = by_run.unionByName(by_window).where("repeated").groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "spans") \
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
