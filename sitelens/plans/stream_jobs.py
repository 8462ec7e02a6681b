"""Streaming jobs run to completion over the files present now."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelens import schemas
from sitelens.plans.inputs import Inputs
from sitelens.sources.workspace import data_key, output_dir, shared_dir
from sitelens.streaming import reviews as rs
from sitelens.streaming import searches as ss

REPORT_SCHEMA = ("search_id bigint, status string, market_size bigint, open_count bigint, "
                 "closed_count bigint, open_pct double, stars_pct double, positive_pct double, "
                 "success_score double, band string")


# Version of the streams' state and table layout; a change that makes old
# checkpoints unreadable gets a new version, so restarts never mix layouts.
STREAM_LAYOUT = "v1"

# Files that one micro-batch takes; each batch has a fixed cost, so one file at a time is slow.
FILES_PER_BATCH = 32


def _dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    base = output_dir(spark, "streams", STREAM_LAYOUT, name, data_key(data_dir))
    return (os.path.join(base, "table"), os.path.join(base, "quarantine"),
            os.path.join(base, "checkpoint"))


def stream_review_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    table, quarantine, checkpoint = _dirs(spark, data_dir, "review_ingest")
    inp = Inputs(spark, data_dir)
    q = rs.start_review_ingest(rs.review_stream(spark, data_dir, files_per_trigger=FILES_PER_BATCH), inp.table("business"),
                               table, quarantine, checkpoint)
    q.awaitTermination()
    return rs.read_batches(spark, table, schemas.REVIEWS)


def stream_business_review_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    table, _, checkpoint = _dirs(spark, data_dir, "review_stats")
    q = rs.start_review_stats(rs.review_stream(spark, data_dir, files_per_trigger=FILES_PER_BATCH), table, checkpoint)
    q.awaitTermination()
    return rs.read_review_stats(spark, table)


def stream_search_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    table, quarantine, checkpoint = _dirs(spark, data_dir, "search_reports")
    inp = Inputs(spark, data_dir)
    q = ss.start_search_reports(ss.search_stream(spark, data_dir, files_per_trigger=FILES_PER_BATCH), inp.table("business"),
                                inp.table("gazetteer"), inp.table("saved_opinions"),
                                table, quarantine, checkpoint)
    q.awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).parquet(table).select(
        *[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
