"""Streaming search reports: answer search forms as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitelens import schemas
from sitelens.operators import areas, market, searches
from sitelens.plans.report_jobs import batch_positive_share, report_summary
from sitelens.sources.workspace import shared_dir, temporary_table


def search_stream(spark: SparkSession, source_dir: str, file_glob: str = "searches*.parquet",
                  files_per_trigger: int = 1) -> DataFrame:
    """Search posts arriving as Parquet files, or folders of them, in ``source_dir``."""
    return (spark.readStream.schema(schemas.SEARCHES)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(os.path.join(source_dir, file_glob)))


def start_search_reports(posts: DataFrame, business: DataFrame, gazetteer: DataFrame,
                         saved_opinions: DataFrame, table: str, quarantine: str, checkpoint: str,
                         batch_id: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Summarise every arriving search against the current listings.

    Each micro-batch is typed (unusable rows to quarantine), geocoded,
    given its market and summarised exactly like the batch report, then
    written to its own batch folder (overwritten on replay).
    """
    shared_dir(posts.sparkSession)
    biz = temporary_table(areas.with_areas(market.popularity_score(business)))
    positive = batch_positive_share(saved_opinions, batch_id)

    def write_batch(batch: DataFrame, micro_batch_id: int) -> None:
        typed, bad = searches.type_searches(batch)
        located = searches.geocode(typed, gazetteer).checkpoint(eager=True)
        stats = market.market_stats(typed, located, biz)
        report_summary(typed, located, stats, positive).write.mode("overwrite") \
            .parquet(os.path.join(table, f"batch={micro_batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={micro_batch_id}"))

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
