"""basketflow: order and last-mile delivery analytics on Apache Spark.

The package turns raw daily extracts of a grocery shop with home delivery
(catalogue, customers, couriers, orders, order lines, deliveries, stock and
the order event topic) into cleaned tables, merged operational tables, a
star schema, business reports and a live order monitor.  Every job is a
plain function from DataFrames to DataFrames, so Catalyst plans the whole
job and Spark runs it on any cluster size.

Layout:

* ``sources``   declared schemas, readers and writers for extracts and outputs
* ``functions`` shared column rules (tiers, stock status, punctuality, text)
* ``operators`` reusable relational building blocks (latest version, upsert,
  type-2 history, exact quintiles, top-k, statistics)
* ``plans``     the jobs themselves: cleaning, quality, loading, reports,
  dashboard datasets, warehouse and nightly runs
* ``streaming`` the order event stream: decoding, summaries, alerts, totals
"""

__version__ = "0.1.0"
