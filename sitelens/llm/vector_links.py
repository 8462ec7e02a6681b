"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Unit vectors are projected on random Gaussian directions and quantised into
steps of ``WIDTH`` (the p-stable scheme of Datar et al., SoCG 2004).  Vectors
of one label that agree in all ``PROJECTIONS`` of one of ``TABLES`` tables meet
in a bucket, where cosines are computed in double precision, so no reported
link is below the threshold.  At a cosine of 0.93 a pair is found with a
probability of 0.95, at 0.95 with 0.99.

Equal vectors of one label are one class before hashing.  Buckets of any size
are compared in blocks of ``BLOCK`` vectors, and a pair that meets in several
tables counts once, so no list of pairs is ever made.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite
numbers, and vectors without a label, link with nothing; so do vectors of
different lengths.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored
from sitelens.operators.components import connected

TABLES, PROJECTIONS, WIDTH = 20, 12, 2.0
BLOCK = 500
#: Rows that one call compares, in many buckets.
BATCH_ROWS = 50_000
_SEED = 7


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.frombuffer(v, dtype="<f8") for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_keys(vectors: pd.Series) -> np.ndarray:
    """One 64-bit key per vector and table."""
    x = _unit(vectors)
    rng = np.random.default_rng([_SEED, x.shape[1]])
    a = rng.standard_normal((x.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((x @ a + rng.uniform(0, WIDTH, a.shape[1])) / WIDTH).astype(np.int64)
    mix = np.random.default_rng(_SEED).integers(1, 1 << 62, PROJECTIONS) * 2 + 1
    keys = (steps.reshape(len(x), TABLES, PROJECTIONS) * mix).sum(axis=2)
    return keys ^ (keys >> 29)


def _hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, same in rows.groupby(rows["vector"].str.len()):
            yield pd.DataFrame({"rep": same["rep"], "keys": list(bucket_keys(same["vector"]))})


def _compare(ids: np.ndarray, weights: np.ndarray, x: np.ndarray, keys: np.ndarray, split: int, table: int,
             min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows before ``split`` against the others (all against all if there are none): per row the weight of
    its links that no earlier table found, and the smallest id it connects to."""
    other = slice(split if split < len(ids) else 0, len(ids))
    near = x[:split] @ x[other].T >= min_cosine
    if not other.start:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    new = ~(keys[i, :table] == keys[other][j, :table]).any(axis=1)
    links = np.bincount(i[new], weights[other][j[new]], len(ids))
    if other.start:
        links += np.bincount(j[new] + split, weights[i[new]], len(ids))
    low = ids.copy()
    while len(i):
        before = low.copy()
        least = np.minimum(low[i], low[j + other.start])
        np.minimum.at(low, i, least)
        np.minimum.at(low, j + other.start, least)
        if (low == before).all():
            break
    return links.astype(np.int64), low


def compare_blocks(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Compare the blocks of many buckets, each for itself: (rep, links, low) per vector and block pair."""
    found = []
    for _, same in rows.groupby("size"):
        place = ["label", "table", "key", "first", "second"]
        same = same.sort_values([*place, "side", "rep"], kind="stable")
        x, keys = _unit(same["vector"]), np.stack(same["keys"])
        ids, weights, table, side = (same[c].to_numpy() for c in ("rep", "n", "table", "side"))
        order = same[place].to_numpy()
        starts = np.flatnonzero(np.r_[True, (order[1:] != order[:-1]).any(axis=1), True])
        for a, b in zip(starts[:-1], starts[1:]):
            split, alone = int((side[a:b] == 0).sum()), order[a, 3] == order[a, 4]
            if b - a > 1 and split and alone == (split == b - a):
                found.append((ids[a:b], *_compare(ids[a:b], weights[a:b], x[a:b], keys[a:b], split, table[a], min_cosine)))
    columns = zip(*found) if found else [np.zeros(0, dtype=np.int64)] * 3
    return pd.DataFrame(dict(zip(("rep", "links", "low"), map(np.concatenate, columns) if found else columns)))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` and ``kept`` (it is its component's smallest id)."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    good = F.col("label").isNotNull() & F.coalesce(F.size("v") > 0, F.lit(False)) \
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) \
        & F.exists("v", lambda x: x != 0)
    pack = F.pandas_udf(lambda s: s.map(lambda v: np.asarray(v, dtype="<f8").tobytes()), "binary")
    rows = rows.withColumn("v", F.when(good, F.col("v")))
    alike = F.when(F.col("v").isNotNull(), F.sha2(F.array_join(F.transform("v", lambda x: (x + 0.0).cast("string")), " "), 256))
    thin = stored(rows.select("vec_id", "label", alike.alias("alike")))
    classes = thin.where("alike is not null").groupBy("label", "alike") \
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("n"))
    classes = stored(classes)
    reps = stored(rows.join(classes.select(F.col("rep").alias("vec_id"), "n"), "vec_id")
                  .select(F.col("vec_id").alias("rep"), "label", "n", pack("v").alias("vector")))
    keys = stored(reps.select("rep", "vector").mapInPandas(_hash_batches, "rep long, keys array<long>")
                  .join(reps.select("rep", "label", F.length("vector").alias("size")), "rep"))
    placed = keys.select("rep", "label", "size", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "size", "table", "key"]
    sizes = stored(placed.groupBy(bucket).count().where("count > 1")
                   .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")))
    batches = (sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) // BATCH_ROWS + 1
    met = placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}) \
        .withColumns({"side": (F.col("block") != F.col("first")).cast("int"),
                      "batch": F.pmod(F.xxhash64(*bucket, "first", "second"), F.lit(batches))})
    full = met.join(reps.select("rep", "n", "vector"), "rep").join(keys.select("rep", "keys"), "rep")
    found = stored(full.groupBy("batch").applyInPandas(
        lambda rows: compare_blocks(rows, min_cosine), "rep long, links long, low long"))
    groups = connected(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = classes.join(links, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("label", "alike", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    return thin.join(known, ["label", "alike"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
