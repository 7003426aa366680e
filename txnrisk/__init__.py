"""Card-payment risk analytics on Spark.

The package turns raw card transactions into quality counters, enriched
features, fraud summaries, per-card profiles, model evaluations and
reconciliations. Every operator takes and returns DataFrames and never
creates a session, so the same code runs on a laptop or a cluster.

Layout:

* ``functions`` -- Column -> Column helpers (features, exact rounding).
* ``sources`` -- readers and writers: tables, landed CSV feeds, catalog.
* ``operators`` -- DataFrame -> DataFrame analytics.
* ``plans`` -- whole jobs composed from operators, one per named query.
* ``streaming`` -- Structured Streaming ingest of the landed feed.
"""

__version__ = "0.1.0"
