"""editflow: page-edit activity analytics on Spark.

The package turns a change feed of page edits into per-minute rollups and the serving
results a monitoring dashboard shows. Every step is a ``DataFrame -> DataFrame`` function,
so batch backfills and Structured Streaming runs share the same code:

* ``functions``  JVM-side column expressions (JSON decoding, time keys, display text).
* ``operators``  ingest, message decoding, minute rollups and serving views.
* ``sources``    table readers, a file-backed message topic, hour-partitioned rollup storage.
* ``streaming``  watermarked rollup streams with replay-safe sinks, and the feed ingest stream.
* ``plans``      ready-made jobs that read a folder of tables and return a result DataFrame,
                 including operational reports (late-edit loss, activity gaps, bot share
                 trends, page edit bursts, hot-page spans).

``python -m editflow --list`` lists the jobs; ``python -m editflow JOB TABLES_DIR`` runs one.
"""

__version__ = "0.1.0"
