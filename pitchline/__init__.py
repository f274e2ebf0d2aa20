"""pitchline: Spark-native analytics for head-to-head match data.

The package turns raw international match results, ranking releases and
rating histories into clean current-match tables, rolling team form, as-of
rating features, tournament and team summaries, outcome and goal models,
distributed evaluation metrics, and simulated group-stage odds.

Layout:

- ``functions``: column expressions (whitespace cleaning, labels, weights,
  date parsing, Poisson and hashed-uniform helpers).
- ``sources``: declared schemas, table readers, ingestion with quarantine.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (current rows,
  team timelines, skew-safe sequencing, rolling form, as-of joins,
  aggregates, evaluation, simulation).
- ``plans``: composed jobs, each a function of ``(spark, base_dir)`` that
  reads the tables under ``base_dir`` and returns a DataFrame.
- ``streaming``: Structured Streaming jobs that keep current tables up to
  date with durable progress.
"""

__version__ = "0.1.0"
