"""Exact Jaccard join of word-shingle sets with PartEnum signatures.

Sets that are similar enough differ in few elements.  The element domain is cut
into more parts than that (after Arasu et al., VLDB 2006), so two such sets
agree on a whole part, and one signature per part, band of set sizes and set
finds every pair.  Sets near the upper edge of a band sign for the next one too.

A signature that many sets share, such as one made of a common passage alone,
is not needed by a set that has enough rarer ones: the number of parts on which
it must agree with any partner is known, so as long as its crowded signatures
are fewer, a rarer one is left.  Only the other sets (mostly large groups of
near copies) meet in crowded signatures, where each is compared with a few
leaders first and then with what is still apart.  No link is lost.

Equal sets are one class from the start.  Signatures travel packed, one row per
batch and bucket of signatures.

Defined results: NULL, empty and blank texts have no shingles and link with
nothing; a text shorter than a shingle is one shingle; an empty table gives an
empty table; only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import slices, stored
from sitelens.operators.components import connected

#: Words per shingle, and the least similarity in percent.
WORDS, PERCENT = 5, 75
#: Ratio of set sizes in a band, and elements per part at its upper edge.
BAND, PER_PART = 2.5, 2.2
#: Sets that share a signature from which on it is crowded.
CROWD = 4
LEADERS = 4
#: Documents whose texts are picked by a broadcast of their ids, 24 bytes each.
MAX_BROADCAST_ROWS = 1_000_000
#: Cells of the histogram that rules out most candidates before their sets are compared.
CELLS = 256
#: 64-bit words of the parity sketch that is looked at first.
PARITIES = 8
#: Bytes of text hashed at once.
_CHUNK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D | 3
_TABLE = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest chunk so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            full = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)
            self.up, self.down = full(np.uint64(_BASE)), full(np.uint64(pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


def shingle_sets(texts: list[str | None], powers: _Powers) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").lower() + b" "
        chunk.append(raw)
        size += len(raw)
        if size >= _CHUNK:
            yield from _chunk_sets(chunk, powers)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_sets(chunk, powers)


def _chunk_sets(texts: list[bytes], powers: _Powers) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b"".join(texts), np.uint8)
    up, down = powers.upto(len(raw) + 1)
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate([[np.uint64(0)], np.cumsum(_TABLE[raw] * up[:-1], dtype=np.uint64)])
    words = _mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    n = len(words)
    windows = np.zeros(max(0, n - WORDS + 1), np.uint64)
    for k in range(WORDS):
        windows = _mix(windows * _ODD + words[k:n - WORDS + 1 + k]) if len(windows) else windows
    at = np.searchsorted(starts, np.cumsum([0] + [len(t) for t in texts]))
    for first, last in zip(at[:-1], at[1:]):
        if last - first >= WORDS:
            s = np.sort(windows[first:last - WORDS + 1])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif last > first:
            h = np.zeros(1, np.uint64)
            for w in words[first:last]:
                h = _mix(h * _ODD + w)
            yield _mix(h + np.uint64(last - first))
        else:
            yield np.empty(0, np.uint64)


def set_class(s: np.ndarray) -> int:
    """One number for a whole set."""
    mixed = _mix(s).sum(dtype=np.uint64, keepdims=True) + np.array([len(s)], np.uint64) * _ODD
    return int(_mix(mixed).view(np.int64)[0])


def histogram(s: np.ndarray) -> np.ndarray:
    """Elements per cell, 255 at most.  Two histograms differ by no more than the sets do."""
    return np.minimum(np.bincount((s >> np.uint64(8)).astype(np.int64) % CELLS, minlength=CELLS), 255).astype(np.uint8)


def parities(s: np.ndarray) -> bytes:
    """Whether the number of elements is odd, for each of 64 times ``PARITIES`` cells."""
    cells = np.bincount((s >> np.uint64(20)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES)
    return np.packbits((cells & 1).astype(np.uint8)).tobytes()


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(signature, index of the set, mark) of every part of every set.

    The mark holds 64 times the level (0 own band, 1 next band, 2 single
    elements) plus the number of crowded signatures that the set can spare, at
    most 63.  Sets that agree with no partner for sure at the first levels sign
    with every element too.
    """
    sizes = np.array([len(s) for s in sets])
    joined, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    allowed = sizes * (100 - PERCENT) // PERCENT  # elements in which a partner differs, at most
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(int)
    out, weak = [], np.zeros(len(sets), bool)
    for level in (0, 1):
        upper = BAND ** (band + level + 1)
        parts = np.ceil(upper / PER_PART).astype(np.uint64)
        used = (sizes > 2) & ((level == 0) | (sizes * 100 / PERCENT >= BAND ** (band + 1) * (1 - 1e-9)))
        rows = np.flatnonzero(used[owner])
        if not len(rows):
            continue
        h, o = joined[rows], owner[rows]
        part = ((h >> np.uint64(32)) * parts[o]) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (o[1:] != o[:-1]) | (part[1:] != part[:-1])]))
        who = o[first]
        spare = np.bincount(who, minlength=len(sets)) - allowed - 1
        weak |= used & (spare < 0)
        tag = (band[who] + level).astype(np.uint64) * _ODD + part[first]
        out.append((_mix(np.add.reduceat(_mix(h), first) + _mix(tag)), who,
                    64 * level + np.clip(spare, 0, 63)[who]))
    rows = np.flatnonzero(weak[owner])
    out.append((_mix(joined[rows] + _ODD), owner[rows], 128 + np.clip(sizes - allowed - 1, 0, 63)[owner[rows]]))
    return tuple(np.concatenate(x) for x in zip(*out))


_PACKED = pa.schema([("bucket", pa.int32()), ("signatures", pa.binary()), ("classes", pa.binary()),
                     ("marks", pa.binary()), ("histograms", pa.binary())])
_FOUND = pa.schema([("kind", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64()),
                    ("histogram", pa.binary())])
_FOUND_SQL = "kind int, a long, b long, n long, histogram binary"
#: Kinds of rows: a document and its class, a candidate pair, a set in a crowded signature.
DOCUMENT, PAIR, CROWDED = 0, 1, 2


def _sign(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sets = list(shingle_sets(batch.column(1).to_pylist(), powers))
            classes = np.array([set_class(s) for s in sets])
            sizes = np.array([len(s) for s in sets])
            _, distinct = np.unique(classes, return_index=True)
            distinct = [k for k in distinct if sizes[k]]
            rows = [(-1 - int(ids[0]) % buckets, ids.astype("<i8").tobytes(), classes.astype("<i8").tobytes(),
                     sizes.astype("<i8").tobytes(), b"".join(histogram(s).tobytes() + parities(s) for s in sets))]
            if distinct:
                sig, who, mark = signatures([sets[k] for k in distinct])
                bucket = (sig >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                sig, mark = sig[order].astype("<u4"), mark[order].astype(np.uint8)
                own = classes[distinct][who[order]]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows += [(b, sig[i:j].tobytes(), own[i:j].tobytes(), mark[i:j].tobytes(), None)
                         for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED.types)], schema=_PACKED)
    return run


def _rows(kind: int, a, b, n, histograms: bytes | None = None) -> pa.RecordBatch:
    step = CELLS + 8 * PARITIES
    cells = [histograms[k:k + step] for k in range(0, len(histograms), step)] if histograms else [None] * len(a)
    columns = (np.full(len(a), kind), a, b, n, cells)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND.types)], schema=_FOUND)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among the signatures of one partition."""
    buckets, sigs, classes, marks = [], [], [], []
    for batch in batches:
        for b, s, c, m, h in zip(*(x.to_pylist() for x in batch.columns)):
            if b < 0:
                yield _rows(DOCUMENT, *(np.frombuffer(x, "<i8") for x in (s, c, m)), h)
            else:
                sigs.append((np.frombuffer(s, "<u4").astype(np.uint64)) | np.uint64(b << 32))
                classes.append(np.frombuffer(c, "<i8"))
                marks.append(np.frombuffer(m, np.uint8))
    if not sigs:
        return
    sig, own, mark = map(np.concatenate, (sigs, classes, marks))
    del sigs, classes, marks
    order = np.argsort(sig)
    sig = sig[order]
    twice = np.zeros(len(sig), bool)
    twice[1:] = sig[1:] == sig[:-1]
    twice[:-1] |= twice[1:]
    order, sig = order[twice], sig[twice]
    own, mark = own[order], mark[order]
    order = np.lexsort((own, sig))
    sig, own, mark = sig[order], own[order], mark[order]
    new = np.concatenate([[True], (sig[1:] != sig[:-1]) | (own[1:] != own[:-1])]) if len(sig) else np.empty(0, bool)
    sig, own, mark = sig[new], own[new], mark[new]
    if not len(sig):
        return
    first = np.flatnonzero(np.concatenate([[True], sig[1:] != sig[:-1]]))
    size = np.diff(np.append(first, len(sig)))
    group = np.repeat(size, size)
    pairs = [np.empty((0, 2), np.int64)]
    for step in range(1, CROWD):
        i = np.flatnonzero((group[:-step] < CROWD) & (sig[step:] == sig[:-step])) if len(sig) > step else []
        pairs.append(np.column_stack([own[i], own[np.add(i, step).astype(int)]]))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    yield _rows(PAIR, pairs[:, 0], pairs[:, 1], np.zeros(len(pairs)))
    crowd = group >= CROWD
    yield _rows(CROWDED, sig[crowd].astype(np.int64), own[crowd], mark[crowd])


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = _Powers()
    for batch in (part for whole in batches for part in slices(whole, 1)):
        sets = [s.tobytes() for s in shingle_sets(batch.column(1).to_pylist(), powers)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), batch.column(2)],
                                            ["class", "shingles", "size"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, 2, 3)):
        keep = []
        for x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
            both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            keep.append(100 * both >= PERCENT * ((len(x) + len(y)) // 8 - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose histograms do not differ by more than similar sets can."""
    for batch in batches:
        n = batch.column(2).to_numpy(zero_copy_only=False)
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
                for c in (batch.column(3), batch.column(4)))
        keep = (100 + PERCENT) * np.abs(x - y).sum(axis=1) <= (100 - PERCENT) * n
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _joined(pairs: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the sizes (m, n) and a column (x, y) of both classes, if their sizes are near enough."""
    left = classes.select(F.col("class").alias("a"), F.col("size").alias("m"), F.col(column).alias("x"))
    right = classes.select(F.col("class").alias("b"), F.col("size").alias("n"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b").where(F.least("m", "n") * 100 >= F.greatest("m", "n") * PERCENT)


def _odd_cells(classes: DataFrame) -> DataFrame:
    return classes.select("class", "size", F.array(*(f"odd{k}" for k in range(PARITIES))).alias("odd"))


#: For sets of sizes m and n with parities x and y: whether they can be similar.
_PARITIES_NEAR = (f"{100 + PERCENT} * ({' + '.join(f'bit_count(x[{k}] ^ y[{k}])' for k in range(PARITIES))})"
                  f" <= {100 - PERCENT} * (m + n)")


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are similar."""
    pairs = stored(_joined(pairs, _odd_cells(classes), "odd").where(_PARITIES_NEAR).select("a", "b"))
    near = stored(_joined(pairs, classes, "histogram").select("a", "b", F.col("m") + F.col("n"), "x", "y")
                  .mapInArrow(_near, "a long, b long"))
    if near.isEmpty():
        return near
    wanted = near.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = stored(classes.join(wanted, "class").select("doc_id", "class", "size"))
    if chosen.count() <= MAX_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)  # beyond that, texts are shuffled
    sets = texts.join(chosen, "doc_id").select("class", "text", "size") \
        .mapInArrow(_sets_of, "class long, shingles binary, size long")
    return stored(_joined(near, stored(sets), "shingles").select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long"))


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links reach."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_sign(buckets), "bucket int, signatures binary, classes binary, marks binary, histograms binary")
    found = stored(packed.repartitionById(buckets, F.pmod("bucket", F.lit(buckets))).mapInArrow(_meet, _FOUND_SQL))
    documents = found.where(F.col("kind") == DOCUMENT).select(
        F.col("a").alias("doc_id"), F.when(F.col("n") > 0, F.col("b")).alias("class"), F.col("n").alias("n_shingles"))
    pairs = found.where(F.col("kind") == PAIR).select("a", "b")

    crowded = found.where(F.col("kind") == CROWDED).select(
        F.col("a").alias("signature"), F.col("b").alias("class"), F.shiftright("n", 6).alias("level"),
        F.col("n").bitwiseAND(63).alias("spare"))
    # A set shares more than ``spare`` signatures with any partner; if all of those are crowded, one is among its
    # rarest but for ``spare``.
    crowds = crowded.groupBy("signature").agg(F.count("*").alias("size"))
    of_set = Window.partitionBy("class", "level")
    ranked = crowded.join(crowds, "signature").withColumns({
        "place": F.row_number().over(of_set.orderBy("size", "signature")), "crowds": F.count("*").over(of_set)})
    meeting = stored(ranked.where("place <= crowds - spare").select("signature", "class").distinct())
    leaders = meeting.groupBy("signature").agg(F.array_distinct(F.array(*(
        F.min(F.struct(F.xxhash64("class", F.lit(k)).alias("h"), "class"))["class"]
        for k in range(LEADERS)))).alias("leaders"))
    led = meeting.join(leaders, "signature").select("class", F.explode("leaders").alias("leader")).where("class <> leader")
    order = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    pairs = stored(pairs.unionAll(led.select(*order("class", "leader"))).distinct())

    classes = stored(found.where((F.col("kind") == DOCUMENT) & (F.col("n") > 0)).groupBy(F.col("b").alias("class"))
                     .agg(F.min("a").alias("doc_id"), F.first("n").alias("size"), F.first("histogram").alias("sketch"))
                     .select("class", "doc_id", "size", F.substring("sketch", 1, CELLS).alias("histogram"),
                             *(F.conv(F.hex(F.substring("sketch", CELLS + 1 + 8 * k, 8)), 16, -10).cast("long")
                               .alias(f"odd{k}") for k in range(PARITIES))))
    links = _links(pairs, classes, texts)
    groups = connected(links)

    # Sets that meet in a crowded signature and are still apart: all that is outside its largest group against all.
    placed = meeting.join(groups.withColumnRenamed("id", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    parts = placed.groupBy("signature", "component").count()
    largest = parts.groupBy("signature").agg(F.count("*").alias("parts"), F.max(F.struct("count", "component"))["component"]
                                             .alias("largest")).where("parts > 1")
    apart = stored(placed.join(largest, "signature").join(_odd_cells(classes), "class"))
    inside = apart.select("signature", "class", "component", F.col("size").alias("m"), F.col("odd").alias("x"))
    outside = apart.where("component <> largest").select(
        "signature", F.col("class").alias("other"), F.col("component").alias("other_component"),
        F.col("size").alias("n"), F.col("odd").alias("y"))
    rest = inside.join(outside, "signature").where("component <> other_component").where(_PARITIES_NEAR) \
        .select(*order("class", "other")).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _links(rest, classes, texts)
    if not more.isEmpty():
        groups = connected(links.unionAll(more))
    named = documents.join(groups.withColumnRenamed("id", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    named = stored(named)
    low = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("low"))
    return named.join(low, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))
