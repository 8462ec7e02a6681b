"""A job that runs again leaves the result of its first run alone."""

from __future__ import annotations

import pytest

from sitelens.plans import load_jobs, market_jobs, opinion_jobs, report_jobs

JOBS = [market_jobs.cohort_profile_job, opinion_jobs.review_insights_job, load_jobs.load_business_job, load_jobs.city_vocabulary_job,
        load_jobs.load_tips_job, load_jobs.write_opinions_job, load_jobs.read_saved_opinions_job, report_jobs.market_report_job,
        report_jobs.alternative_report_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_of_both_runs_can_be_read(spark, sf001, job):
    first, second = job(spark, sf001), job(spark, sf001)
    assert first.count() == second.count() > 0
    written = [{f for f in df.inputFiles() if "/run=" in f} for df in (first, second)]
    assert all(written) and written[0].isdisjoint(written[1])
