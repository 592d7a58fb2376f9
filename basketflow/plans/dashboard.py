"""Headline figures and the table browser of the operations dashboard.

The dashboard's chart datasets live with their subjects (sales, timeline,
customers, delivery, inventory); this module holds what spans them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.rules import dmean, dsum
from basketflow.operators.ranking import global_rank
from basketflow.plans import _sql
from basketflow.sources.extracts import Extracts
from basketflow.sources.schemas import EXTRACTS


def kpi_overview(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row: order count, total revenue, customer count (active or not)
    and mean delivery rating.  Three one-row aggregates joined together."""
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"), dsum("final_amount").alias("total_revenue"))
    c = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    d = deliveries.agg(dmean("delivery_rating").alias("avg_delivery_rating"))
    return o.crossJoin(c).crossJoin(d)


KPI_OVERVIEW_SQL = _sql.current("customer_orders", "customers", "deliveries") + f"""
SELECT (SELECT count(*) FROM customer_orders_cur) AS total_orders,
       (SELECT CAST(sum(final_amount) AS DOUBLE) FROM customer_orders_cur) AS total_revenue,
       (SELECT count(*) FROM customers_cur) AS total_customers,
       (SELECT {_sql.mean('delivery_rating')} FROM deliveries_cur) AS avg_delivery_rating
"""


PAGE_ROWS = 100


def table_preview(tables: dict[str, DataFrame], page_rows: int = PAGE_ROWS) -> DataFrame:
    """Every row of every table as JSON, with its place and page by ascending id.

    Ids are the tables' first columns.  Rows are numbered across range
    partitions, so no task holds a table.
    """
    pages = []
    for name, df in tables.items():
        rows = df.select(F.col(df.columns[0]).alias("row_id"), F.to_json(F.struct(*df.columns)).alias("content"))
        pages.append(global_rank(rows, [F.col("row_id").asc(), F.xxhash64("content").asc()]).select(
            F.lit(name).alias("table_name"), "row_id", F.col("_total").cast("long").alias("total_rows"),
            F.col("_rank").cast("long").alias("position"), F.ceil(F.col("_rank") / page_rows).cast("long").alias("page"), "content"))
    return reduce(DataFrame.union, pages)


TABLE_PREVIEW_SQL = _sql.current(*EXTRACTS) + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, {key} AS row_id, count(*) OVER () AS total_rows, row_number() OVER (ORDER BY {key}) AS position,
       (row_number() OVER (ORDER BY {key}) + {PAGE_ROWS - 1}) // {PAGE_ROWS} AS page FROM {table}_cur""" for table, (_, key) in EXTRACTS.items())


def kpi_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return kpi_overview(x.current("customer_orders"), x.current("customers"), x.current("deliveries"))


def table_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return table_preview({table: x.current(table) for table in EXTRACTS})
