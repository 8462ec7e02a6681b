"""Joins whose result outgrows both of their inputs.

Their cost lies in the pairs and not in the rows, so the pairs are counted first
and decide how the work is cut: neither the time nor the memory of a task grows
with the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.sources.workspace import temporary_table

#: Pairs that one slice of a key may hold, and pairs to a task.
SLICE_PAIRS = 1_000_000
TASK_PAIRS = 4 * SLICE_PAIRS


def tasks_for(pairs: DataFrame) -> int:
    """Tasks for as many pairs as the rows of ``pairs`` (one column) add up to; never fewer than a shuffle has."""
    total = pairs.toDF("n").agg(F.sum("n")).first()[0] or 0
    return max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_PAIRS))


def dealt_join(left: DataFrame, right: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join on ``key``, dealt out to tasks by the number of pairs.

    ``by`` names a column of the side that is cut into slices where a key has many
    pairs; rows of the other side go to every slice.  All pairs of a left row follow
    each other, so its values take little room when the result is written.
    """
    sizes = temporary_table(left.groupBy(key).agg(F.count("*").alias("m")).join(right.groupBy(key).agg(F.count("*").alias("n")), key)
                            .select(key, (F.col("m") * F.col("n")).alias("pairs")))
    tasks = tasks_for(sizes.select("pairs"))
    slices = sizes.select(key, F.ceil(F.col("pairs") / SLICE_PAIRS).alias("_slices"))

    def dealt(side: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))
        own = F.pmod(F.xxhash64(by), "_slices") if by in side.columns else every
        return side.join(slices, key).withColumn("_slice", own).drop("_slices").repartition(tasks, key, "_slice")

    return dealt(left).join(dealt(right), [key, "_slice"]).drop("_slice")
