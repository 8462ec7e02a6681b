"""Streaming review ingest and running review statistics.

Both jobs read a folder of review files as a stream.  Re-deliveries are
dropped by a streaming deduplication on ``review_id`` whose state lives in
the checkpoint, so a restart resumes without re-adding rows.  Sinks write
one folder per micro-batch id and overwrite it when a batch is replayed,
which makes the at-least-once ``foreachBatch`` sink exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens import schemas


def review_stream(spark: SparkSession, source_dir: str, file_glob: str = "reviews*.parquet",
                  files_per_trigger: int = 1) -> DataFrame:
    """Reviews arriving as Parquet files in ``source_dir``, in delivery order.

    A name that fits ``file_glob`` may be a file or a folder of files.
    """
    return (spark.readStream.schema(schemas.REVIEWS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(os.path.join(source_dir, file_glob)))


def _batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id}")


def start_review_ingest(reviews: DataFrame, business: DataFrame, table: str, quarantine: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Deduplicate the review stream and write known and orphan reviews.

    Each micro-batch splits its new reviews against the static business
    listing (semi and anti join) and overwrites its own batch folder in the
    review table and in the quarantine.  The batch is kept between the two
    writes, so its files are read, and the state is changed, only once.
    """
    ids = business.select("business_id")
    fresh = reviews.dropDuplicates(["review_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.join(ids, "business_id", "left_semi").write.mode("overwrite") \
                .parquet(_batch_path(table, batch_id))
            batch.join(ids, "business_id", "left_anti").write.mode("overwrite") \
                .parquet(_batch_path(quarantine, batch_id))
        finally:
            batch.unpersist()

    writer = fresh.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows of a per-batch table, without the batch column."""
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(table).select(*names)


def start_review_stats(reviews: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running per-business statistics over distinct reviews.

    The aggregation runs in update mode: each micro-batch emits only the
    businesses it changed, with their full current values, into its own
    batch folder.  ``read_review_stats`` keeps the latest row per business.
    """
    stats = (reviews.dropDuplicates(["review_id"])
             .groupBy("business_id")
             .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars"),
                  F.max("date").alias("last_review")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(_batch_path(table, batch_id))

    writer = (stats.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_review_stats(spark: SparkSession, table: str) -> DataFrame:
    """Latest statistics per business across the written batches."""
    rows = spark.read.schema(
        "business_id string, n_reviews bigint, mean_stars double, last_review timestamp, "
        "batch_id bigint").parquet(table)
    latest = F.max_by(F.struct("n_reviews", "mean_stars", "last_review"), F.col("batch_id"))
    return (rows.groupBy("business_id").agg(latest.alias("s"))
            .select("business_id", "s.n_reviews", "s.mean_stars", "s.last_review"))
