"""Mixing sources to target weights with balanced sampling.

Each source gets a share of the mix by weight, at most ``MAX_REPEATS`` times
its own size.  A document is taken as often as the whole part of its source's
rate says, and once more with the rate's fraction as its probability.  Those
last copies are drawn by the cube method (Deville and Tille, Biometrika 2004):
the probabilities of three undecided documents at a time move along a direction
that keeps both the expected number of documents and the expected number of
words, until all but two documents of a block are decided.  What blocks leave
undecided is gathered into new blocks, until one last small problem per source
is left to land.

Defined results: NULL texts have size 0; the NULL source is a source of its own
and comes last; sources without words have target 0; documents of one source
are spread over blocks by a hash of their id, so a source of any size works.
Runs over the same rows agree.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import stored, word_count

#: Documents of one source that one task balances together.
BLOCK_ROWS = 4000
#: Documents that the last step of a source decides together, besides two that the flight leaves.
LANDING = 10
#: A document and a source are taken this often at most.
MAX_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float) -> DataFrame:
    """Per ``source``: ``source_size``, ``target`` and number of documents ``n``.

    Weights repeat over the sources in code point order.  Sources whose share
    is above their limit get the limit, and the others share the rest by
    weight: the common rate per unit of weight is found by going through the
    sources from the lowest limit per weight to the highest.
    """
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")).cast("double")
    limit = MAX_REPEATS * F.col("source_size")
    known = known.withColumn("weight", weight).withColumn("reach", limit / F.col("weight"))
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    lower, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spent, used = F.coalesce(F.sum(limit).over(lower), F.lit(0.0)), F.coalesce(F.sum("weight").over(lower), F.lit(0.0))
    known = known.withColumn("rate", (total_share * F.sum("source_size").over(whole) - spent)
                             / (F.sum("weight").over(whole) - used))
    rate = F.min(F.when(F.col("reach") >= F.col("rate"), F.struct("reach", "rate"))).over(whole)["rate"]
    target = F.least(limit, F.coalesce(rate, F.lit(float("inf"))) * F.col("weight"))
    return known.select("source", "source_size", "n", target.alias("target"))


def balance(sizes: list[float], chances: list[float], rng: random.Random, last: bool) -> list[float]:
    """Chances after the flight: 0 or 1 but for two of them at most.

    Their sum and their sum weighted by size stay as they are.  With ``last``
    the problem lands: those two and ``LANDING`` documents of all sizes, which
    the flight leaves out, are decided together, as near to the expected size
    and number as can be.
    """
    out, open_ = list(chances), []
    order = [k for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)) if 0 < out[k] < 1]
    landing = order[::max(1, -(-len(order) // LANDING))] if last else []
    held = set(landing)
    for k in (k for k in order if k not in held):
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[j] for j in open_)
        move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        up = min(((1 - out[j]) / m if m > 0 else out[j] / -m) for j, m in zip(open_, move) if m)
        down = min((out[j] / m if m > 0 else (1 - out[j]) / -m) for j, m in zip(open_, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for j, m in zip(open_, move):
            out[j] += step * m
            if out[j] < 1e-9 or out[j] > 1 - 1e-9:
                out[j] = round(out[j])
        open_ = [j for j in open_ if 0 < out[j] < 1]
    if last and (open_ or landing):
        open_ += landing
        size, chance = np.array([sizes[k] for k in open_]), np.array([out[k] for k in open_])
        ways = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
        off = np.abs((ways - chance) @ size) + np.abs((ways - chance).sum(axis=1))
        for k, x in zip(open_, ways[int(off.argmin())]):
            out[k] = float(x)
    return out


def _balance_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id", kind="stable")
    rng = random.Random(int(rows["doc_id"].iloc[0]) * 31 + len(rows))
    rows["chance"] = balance(rows["size"].tolist(), rows["chance"].tolist(), rng, bool(rows["last"].iloc[0]))
    return rows


def draw(rows: DataFrame, largest: int, block_rows: int = BLOCK_ROWS) -> Iterator[DataFrame]:
    """Decided rows, in one DataFrame per round; ``chance`` is 0 or 1.

    ``rows`` have doc_id, source, n (rows of the source), size and chance;
    ``largest`` is the most rows of any source.
    """
    scale = 1.0
    while True:
        last = largest * scale <= block_rows
        blocks = F.lit(1) if last else F.ceil(F.col("n") * scale / block_rows) + 1
        dealt = rows.withColumn("last", F.lit(last)).withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit(scale)), blocks.cast("long")))
        dealt = dealt.groupBy("source", "block").applyInPandas(_balance_block, dealt.schema).drop("last", "block")
        if last:
            yield dealt
            return
        dealt = stored(dealt)
        decided = F.col("chance").isin(0.0, 1.0)
        yield dealt.where(decided)
        rows = dealt.where(~decided)
        scale = scale * 2 / block_rows + 2 / max(largest, 1)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and ``copies`` in the mix."""
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    targets = stored(source_targets(sizes, weights, total_share))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(targets, same).select(sizes["*"], "source_size", "n", "target", F.floor(rate).alias("whole"),
                                            (rate - F.floor(rate)).alias("chance"))
    largest = targets.agg(F.max("n")).first()[0] or 0
    parts = list(draw(rows, largest))
    mixed = parts[0]
    for part in parts[1:]:
        mixed = mixed.unionByName(part)
    return mixed.withColumn("copies", (F.col("whole") + F.col("chance")).cast("long")) \
        .drop("n", "whole", "chance")
