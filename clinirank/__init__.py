"""Provider scoring, ranking and search on Apache Spark.

The package turns health-provider registries, landed API responses and the
provider tables (specialties, certifications, priced services, ratings and
broker tasks) into scores, rankings, search results and data-quality reports.
Every operator is a function from DataFrames to DataFrames, built from native
Spark expressions so that Catalyst can prune, push down and plan the work.

Layout:

* ``functions``  column expressions (slugs, keyed random draws, distances).
* ``operators``  reusable table operators (scaling, top-k, sampling, numbering,
  profiling, latest-per-key).
* ``sources``    readers and writers (CSV, JSON, landed API responses, tables).
* ``plans``      the provider pipelines: scoring, search, ranking, registry,
  pricing, tasks and synthetic data.
* ``streaming``  incremental versions of the pipelines on Structured Streaming.
* ``jobs``       one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
