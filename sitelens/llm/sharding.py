"""Sharding along a Hilbert curve.

Each metadata dimension is quantised at its own quantiles, the cells are
numbered along a Hilbert curve, and the rows, sorted by that number, are cut
into runs of equal length.  Neighbours on the curve are alike in every
dimension, so readers that filter on any of them skip most files.

Defined results: NULL metadata sorts first; repeated rows are separate rows;
an empty table gives an empty table; only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import stored

#: Bits of each dimension: 2 ** BITS cells along it.
BITS = 5


def with_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the place of each row's whole value among the distinct values of ``column``, NULL first."""
    ranks = rows.groupBy(F.col(column).alias("_value")).count() \
        .select("_value", F.row_number().over(Window.orderBy("_value")).alias(name))
    return rows.join(ranks, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position of a cell along the Hilbert curve (Skilling's transform, AIP 2004).

    ``cells`` are integers from 0 to ``2 ** bits - 1``, one per dimension.
    """
    n = len(cells)
    steps = F.array(*(F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)))

    def untwist(x: Column, s: Column) -> Column:
        low = s["q"] - 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(F.get(x, s["i"])).bitwiseAND(low)
        flipped = F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
        swapped = F.transform(x, lambda v, j: F.when((s["i"] != 0) & ((j == 0) | (j == s["i"])), v.bitwiseXOR(swap))
                              .otherwise(v))
        return F.when(F.get(x, s["i"]).bitwiseAND(s["q"]) != 0, flipped).otherwise(swapped)

    plain = F.aggregate(steps, F.array(*(c.cast("int") for c in cells)), untwist)
    gray = F.aggregate(plain, F.array().cast("array<int>"), lambda a, v: F.concat(a, F.array(
        F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)).bitwiseXOR(v))))

    def even(x: Column) -> Column:
        turns = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1)))
        turn = F.aggregate(turns, F.lit(0), lambda t, q: F.when(
            F.get(x, F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        return _let(turn, lambda t: F.transform(x, lambda v: v.bitwiseXOR(t)))

    picks = F.array(*(F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, -1, -1) for i in range(n)))
    joined = lambda x: F.aggregate(picks, F.lit(0).cast("long"), lambda t, s: t * 2 + F.when(
        F.get(x, s["i"]).bitwiseAND(s["q"]) != 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")))
    return _let(_let(gray, even), joined)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hilbert_shards(rows: DataFrame, id_col: str, dimensions: dict[str, Column], n_shards: int) -> DataFrame:
    """Adds ``curve``, ``shard`` (0 to ``n_shards - 1``) and ``slot`` (place in the shard, from 0).

    Shards differ by one row at most.  Rows are dealt to tasks by (curve,
    id), so a cell that holds most of them still spreads over many tasks;
    ranks follow from the number of rows before each task's run.
    """
    names = list(dimensions)
    rows = stored(rows.select(*(c for c in rows.columns if c not in names),
                              *(F.coalesce(c.cast("double"), F.lit(-1.0)).alias(k) for k, c in dimensions.items())))
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = rows.agg(*(F.percentile_approx(k, steps, 10_000).alias(k) for k in names)).first()
    cell = lambda k: F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts[k] or [])))).cast("array<double>"),
                                     lambda c: c < F.col(k)))
    placed = stored(rows.withColumn("curve", hilbert_index([cell(k) for k in names]))
                    .repartitionByRange("curve", id_col).sortWithinPartitions("curve", id_col)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumns({"run": F.shiftright("at", 33), "at": F.col("at").bitwiseAND((1 << 33) - 1)}))
    runs = placed.groupBy("run").count()
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    total = max(placed.count(), 1)
    return placed.join(runs, "run").withColumn("rank", F.col("first") + F.col("at")) \
        .withColumn("shard", F.expr(f"((rank + 1) * {n_shards} - 1) div {total}").cast("int")) \
        .withColumn("slot", F.expr(f"rank - (shard * {total}L) div {n_shards}")) \
        .drop("run", "at", "first", "rank")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each sorted along the curve.

    A shard may span several files: rows are dealt by range, not by shard.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
