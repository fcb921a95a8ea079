"""shelfcast: retail demand, pricing and replenishment analytics on Spark.

The package turns raw order lines and a product master into cleaned
staging tables, daily sales facts, segment and feature tables, demand
forecasts, price elasticities and reorder advice. Every step is a
function from DataFrame to DataFrame, so a whole refresh is one Spark
plan per written table.

Subpackages:

- ``sources``: declared schemas, readers and writers (Parquet, CSV, JDBC,
  layer tables, model store).
- ``functions``: reusable column expressions (margins, calendar, class
  rules, policy arithmetic, accuracy metrics).
- ``operators``: the table-level transformations.
- ``plans``: jobs that read the raw tables from a folder and compose
  operators into the library's queries and layer builds.
- ``streaming``: Structured Streaming versions of the daily sales table
  and of the lookup request log.
"""

__version__ = "0.1.0"
