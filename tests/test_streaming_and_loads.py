"""Streams survive restarts; loads are idempotent; files are replaced per batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sitelens import schemas
from sitelens.plans import load_jobs, stream_jobs
from sitelens.sources import loaders
from sitelens.sources.tables import read_table
from sitelens.streaming import reviews as rs


def _deliveries(src: str, folder: str, n: int) -> list[str]:
    """Cut one review file into n delivery files, in row order."""
    table = pq.read_table(src)
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"reviews-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _expected_reviews(spark, data_dir):
    good, _ = loaders.load_reviews(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "business"))
    return sorted(r.review_id for r in good.select("review_id").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_ingest_survives_restarts(spark, data_root, folder, tmp_path):
    sf001 = os.path.join(data_root, folder)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _deliveries(os.path.join(sf001, "reviews.parquet"), str(staged), 6)
    business = read_table(spark, sf001, "business")
    table, quarantine, checkpoint = (str(tmp_path / n) for n in ("table", "quarantine", "checkpoint"))
    for upto in (2, 4, 6):  # three runs, each a restart over more delivered files
        for f in files[:upto]:
            target = incoming / os.path.basename(f)
            if not target.exists():
                os.link(f, target)
        q = rs.start_review_ingest(rs.review_stream(spark, str(incoming)), business, table,
                                   quarantine, checkpoint)
        q.awaitTermination()
    got = rs.read_batches(spark, table, schemas.REVIEWS)
    ids = sorted(r.review_id for r in got.select("review_id").collect())
    assert ids == _expected_reviews(spark, sf001)
    orphans = rs.read_batches(spark, quarantine, schemas.REVIEWS)
    assert orphans.join(business, "business_id", "left_semi").count() == 0

    stats_table, stats_ckpt = str(tmp_path / "stats"), str(tmp_path / "stats_ckpt")
    for _ in range(2):
        rs.start_review_stats(rs.review_stream(spark, str(incoming)), stats_table, stats_ckpt).awaitTermination()
    stats = {r.business_id: r.n_reviews for r in rs.read_review_stats(spark, stats_table).collect()}
    reviews = read_table(spark, sf001, "reviews").dropDuplicates(["review_id"])
    expected = {r.business_id: r["count"] for r in reviews.groupBy("business_id").count().collect()}
    assert stats == expected


def test_load_reviews_rerun_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "tables")
    first = load_jobs.load_reviews_tables(spark, sf001, out).count()
    second = load_jobs.load_reviews_tables(spark, sf001, out).count()
    assert first == second == len(_expected_reviews(spark, sf001))


def test_merge_adds_exactly_new_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("r1", 1), ("r2", 2)], "review_id string, v int")
    b = spark.createDataFrame([("r2", 2), ("r3", 3), ("r3", 3)], "review_id string, v int")
    loaders.merge_by_key(spark, a, path, "review_id")
    loaders.merge_by_key(spark, b, path, "review_id")
    loaders.merge_by_key(spark, b, path, "review_id")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("r1", 1), ("r2", 2), ("r3", 3)]


def test_search_reports_stream_matches_batch(spark, sf001, tmp_path):
    from sitelens.plans import report_jobs
    from sitelens.streaming import searches as ss
    incoming = tmp_path / "posts"
    incoming.mkdir()
    table = pq.read_table(os.path.join(sf001, "searches.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(tmp_path / "searches-000.parquet"))
    pq.write_table(table.slice(half), str(tmp_path / "searches-001.parquet"))
    out, bad, ckpt = (str(tmp_path / n) for n in ("reports", "bad", "ckpt"))
    for name in ("searches-000.parquet", "searches-001.parquet"):  # a restart per delivery
        os.link(str(tmp_path / name), str(incoming / name))
        q = ss.start_search_reports(ss.search_stream(spark, str(incoming)), read_table(spark, sf001, "business"),
                                    read_table(spark, sf001, "gazetteer"),
                                    read_table(spark, sf001, "saved_opinions"), out, bad, ckpt)
        q.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).drop("batch").collect())
    batch = sorted(tuple(r) for r in report_jobs.market_report(spark, sf001, str(tmp_path / "batch")).collect())
    assert streamed == batch


def _folders(spark, source: str, target, names) -> str:
    """A data folder whose tables are folders of two files each."""
    for name in names:
        read_table(spark, source, name).repartition(2).write.parquet(str(target / f"{name}.parquet"))
    return str(target)


def test_review_stats_stream_reads_tables_of_many_files(spark, sf001, tmp_path):
    data = _folders(spark, sf001, tmp_path, ["reviews"])
    stats = {r.business_id: r.n_reviews for r in stream_jobs.stream_business_review_stats_job(spark, data).collect()}
    reviews = read_table(spark, sf001, "reviews").dropDuplicates(["review_id"])
    assert stats == {r.business_id: r["count"] for r in reviews.groupBy("business_id").count().collect()}


def test_search_reports_stream_reads_tables_of_many_files(spark, sf001, tmp_path):
    data = _folders(spark, sf001, tmp_path, ["searches", "business", "gazetteer", "saved_opinions"])
    got = sorted(r.search_id for r in stream_jobs.stream_search_reports_job(spark, data).collect())
    good, _ = loaders.load_searches(read_table(spark, sf001, "searches"))
    assert got == sorted(r.search_id for r in good.collect())


def test_review_ingest_stream_reads_tables_of_many_files(spark, sf001, tmp_path):
    data = _folders(spark, sf001, tmp_path, ["reviews", "business"])
    got = sorted(r.review_id for r in stream_jobs.stream_review_ingest_job(spark, data).collect())
    assert got == _expected_reviews(spark, sf001)


def test_review_ingest_changes_its_state_once_per_batch(spark, sf001, tmp_path):
    table, quarantine, checkpoint = (str(tmp_path / n) for n in ("table", "quarantine", "checkpoint"))
    q = rs.start_review_ingest(rs.review_stream(spark, sf001), read_table(spark, sf001, "business"), table, quarantine, checkpoint)
    q.awaitTermination()
    kept = sum(p.stateOperators[0].numRowsUpdated for p in q.recentProgress)
    assert kept == read_table(spark, sf001, "reviews").select("review_id").distinct().count()
