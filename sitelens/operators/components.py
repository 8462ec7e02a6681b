"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.sources.workspace import temporary_table as stored


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC
    2014).  Each step is an aggregate and a join, so a node with very many
    links is spread over tasks like any hot join key.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .unionAll(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    ends = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionAll(ends.select(F.col("b").alias("id"), F.col("b").alias("component")))
