"""End-to-end jobs.  Every job takes ``(spark, data_dir)`` and returns a DataFrame.

* ``market_jobs``   - search typing, geocoding, radius and category markets, cohorts,
  listings, hours and attributes, duplicate posts, category checks, suggestions
* ``report_jobs``   - success score, the written market report, site scoring
* ``mining_jobs``   - opinion mining from review and tip text, per-search keywords
* ``opinion_jobs``  - keyword tables and positive share from saved opinion files
* ``business_jobs`` - listing-wide statistics and feedback checks
* ``load_jobs``     - loads that write typed tables, opinion files and vocabularies
* ``stream_jobs``   - streaming ingest, running statistics and search reports
* ``reference_sql`` - DuckDB SQL stating what the jobs return, used by the tests
"""
