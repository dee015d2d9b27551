"""barwise: market time-series analytics for panels of price series on Spark.

Every operator is a ``DataFrame -> DataFrame`` function over a panel keyed by
``series_id`` and ordered by ``ts``. Sub-packages:

- ``functions``: column expressions shared by the operators (trailing windows,
  safe division, a linear-time exponential moving average).
- ``sources``: reading the landed tables, parsing raw API pages, writing and
  reading bar tables and signal ledgers.
- ``operators``: bars, indicators, feature sets, regimes, signals, evaluation
  reports and MLlib models.
- ``plans``: whole jobs that read a folder of tables and return one result.
- ``streaming``: Structured Streaming versions of the ingest and signal jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
