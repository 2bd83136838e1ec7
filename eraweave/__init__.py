"""eraweave: load era-layout observation archives into dated tables and analyse them with Spark.

Subpackages:

* ``functions``  column expressions for tokens, dates, readings and path globs
* ``operators``  layouts, per-line parsing, the latest-delivery merge, typed series
* ``sources``    the landed tables, text archives, catalog tables and views
* ``plans``      the jobs: loads, merged series, quality reports, statistics, models
* ``streaming``  Structured Streaming ingest and reports over the line tables
"""

__version__ = "0.1.0"
