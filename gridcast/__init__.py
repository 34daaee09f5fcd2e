"""gridcast: hourly energy-market forecasting data work on Spark.

The package turns raw day-ahead price, load, generation and weather feeds into
a cleaned hourly table per bidding area, builds a feature table from it, fits
and evaluates forecasters, and validates and scores incoming feature rows in
batch or as a stream.  Every operator is a DataFrame transformation keyed by
``area_code`` (or any other list of series keys), so one call handles any
number of series at once.

Layout:

* ``sources``   - reading the landed tables, CSV export/import, weather
  payload parsing, stored feature tables, result tables and snapshot tables.
* ``functions`` - column expressions: time parsing, calendars, patterns.
* ``operators`` - the reusable series operators (dedupe, grid, gap filling,
  features, baselines, metrics, residual breakdowns, quality reports, ...).
* ``plans``     - the jobs: each function takes ``(spark, data_dir)``, reads
  the landed tables under ``data_dir`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the price table, the
  generation roll-up and request scoring.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
