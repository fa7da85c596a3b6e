"""dugout: baseball play-by-play and pitch-tracking analytics on Spark.

The package turns raw play events, game context, pitch tracking, a player id
register and stored slate pages into scored plays, game facts, running and
rolling form features, contact-quality tables, model frames, fitted models and
their diagnostics. Every operator is a function from DataFrames to a
DataFrame, so a plan stays lazy until the caller writes or collects it.

Layout:

- ``sources``: table readers, sinks (append, season reloads, snapshots),
  key validation and stored-page field extraction.
- ``functions``: column expressions (scoring rules, id and date helpers,
  rates, domain code tables).
- ``operators``: reusable relational building blocks (skew-safe ordered
  scans, feature transforms, statistics, model fitting and evaluation).
- ``plans``: the baseball jobs themselves, each a function of
  ``(spark, data_dir)`` that reads the tables it needs.
- ``streaming``: the incremental pitch-tracking load.
"""

__version__ = "0.1.0"
