"""marketlens: batch and streaming analytics over a city price survey, user
profiles, two shop exports and a book text, written as Spark DataFrame jobs.

Layout:

* ``functions`` - column expressions (price text parsing, exact half-up
  rounding, ages and birth months, word extraction).
* ``sources``   - typed readers for the tables (Parquet or the delimited
  text exports), external catalog tables, and report/text sinks.
* ``operators`` - reusable DataFrame operators (skew-safe joins, tie-safe
  arg-min/arg-max, ranked top-k).
* ``plans``     - the jobs themselves: price reports, demography reports,
  the shop join, word and prefix counts, and the three-report pipeline.
* ``streaming`` - the same counts kept up to date over arriving files.
* ``session``   - Spark settings sized for the input volume.
* ``cli``       - ``python -m marketlens`` / ``spark-submit marketlens/cli.py``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
