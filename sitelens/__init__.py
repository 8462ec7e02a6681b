"""sitelens: location and market analytics on Spark.

Answers "is this a good place to open this kind of business?" for many
candidate sites at once.  Searches are rows of a table; every operator is
keyed by ``search_id`` so one Spark job scores one site or millions.

Packages:

* ``sitelens.sources``   - typed readers, loaders with quarantine, file sinks
* ``sitelens.functions`` - Column builders (haversine, dict literals, hours, text)
* ``sitelens.operators`` - DataFrame -> DataFrame operators (market, cohorts,
  profiles, opinions, text mining, business statistics)
* ``sitelens.plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``sitelens.streaming`` - Structured Streaming ingest and reporting
"""

__version__ = "0.1.0"
