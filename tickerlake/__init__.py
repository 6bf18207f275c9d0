"""tickerlake: daily market and macro time series as Spark DataFrame jobs.

Landed vendor price bars and macro-series payloads are validated and upserted
into Bronze tables, combined with an external exchange-rate table into Silver
views and Gold marts, guarded by declarative data-quality checks, and served as
history, latest-value and overview queries.

Subpackages:

* ``sources``   -- declared schemas, table readers, versioned table storage,
  catalog and exchange-rate scans, the parallel vendor fetcher.
* ``functions`` -- column expressions (surrogate keys, parsing, labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (upsert, latest per
  key, dimensions, quality checks, serving shapes).
* ``plans``     -- one function per named job, taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming loads and live overview maintenance.
"""

__version__ = "0.1.0"
