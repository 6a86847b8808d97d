"""tidemark: a daily market time-series engine on Spark.

Raw coin snapshots are landed as JSON responses, flattened into an
append-only raw table, staged by keeping the newest load of every coin and
day, rolled into a fact table of trailing 7-row averages, turned into
direction-model features, checked against declared quality rules and used
to train and score a gradient-boosted direction classifier.

Subpackages:

* ``sources``   - table readers, landed-response parsing, HTTP fetch,
  raw-table writes, JDBC.
* ``functions`` - column expressions shared by the jobs.
* ``operators`` - reusable DataFrame operators: newest-row dedupe,
  trailing windows, keyed upserts, distributed ranking, gaps, point-in-time
  facts.
* ``plans``     - the jobs themselves, composed from the operators.
* ``streaming`` - Structured Streaming versions of ingest, fact updates and
  quality monitoring.
"""
