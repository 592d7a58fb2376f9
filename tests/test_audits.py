"""Audits, regions, calendar, table browser and forecast against SQL."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.plans import audits, dashboard, forecast, regions, warehouse
from basketflow.sources.extracts import Extracts
from basketflow.sources.outputs import read_latest
from tests.conftest import assert_same_rows, duck

JOBS = {
    "constraints": (audits.operational_constraint_check_job, audits.OPERATIONAL_CONSTRAINT_CHECK_SQL),
    "order_events": (audits.audit_order_events_job, audits.AUDIT_ORDER_EVENTS_SQL),
    "scorecard": (regions.regional_scorecard_job, regions.REGIONAL_SCORECARD_SQL),
    "cube": (regions.sales_cube_job, regions.SALES_CUBE_SQL),
    "calendar": (warehouse.dim_date_job, warehouse.DIM_DATE_SQL),
    "pages": (lambda *a: dashboard.table_preview_job(*a).drop("content"), dashboard.TABLE_PREVIEW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_rows_are_stored_apart_by_verdict(spark, sf001):
    out = tempfile.mkdtemp(prefix="constraints-")
    broken = audits.operational_constraint_check_job(spark, sf001, out)
    products = read_latest(spark, f"{out}/products")
    assert products.count() == Extracts(spark, sf001).current("products").count()
    rejected = {r.product_id for r in products.where("accepted = 'false'").collect()}
    assert rejected == {r.row_id for r in broken.where("table_name = 'products'").collect()} != set()


def test_pages_hold_the_rows(spark, sf001):
    rows = dashboard.table_preview_job(spark, sf001).where("table_name = 'categories'").collect()
    stored = {r.category_id: r.category_name for r in Extracts(spark, sf001).current("categories").collect()}
    assert {r.row_id: json.loads(r.content)["category_name"] for r in rows} == stored


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_month(spark, folder):
    x = Extracts(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    orders, items = x.current("customer_orders"), x.current("order_items")
    predicted = forecast.demand_forecast(orders, items)
    june = orders.where((F.col("order_date") >= "2026-06-01") & (F.col("order_date") < "2026-07-01")).select("order_id")
    actual = items.where("quantity > 0").join(june, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("actual"))
    errors = predicted.join(actual, "product_id", "left").na.fill(0, ["actual"]).agg(
        F.sum(F.abs(F.col("predicted_units") - F.col("actual"))), F.sum(F.abs(F.col("previous_units") - F.col("actual")))).first()
    assert errors[0] < errors[1]


def test_forecast_ignores_later_orders(spark, sf001):
    x = Extracts(spark, sf001)
    orders, items = x.current("customer_orders"), x.current("order_items")
    before = orders.where("order_date < timestamp_ntz'2026-06-01'")
    one, other = (sorted(tuple(r) for r in forecast.demand_forecast(o, items).collect()) for o in (orders, before))
    assert one == other and all(r[2] >= 0 for r in one)


def test_cube_multiplies_neither_orders_nor_customers(spark):
    """Customer 7 has two orders in two months; the first order has two categories, the last no customer."""
    orders = spark.sql("""SELECT * FROM VALUES (1, 7, TIMESTAMP_NTZ '2024-01-05 10:00:00', 'Ulm'), (2, 7, TIMESTAMP_NTZ '2024-02-05 10:00:00', ' ULM '),
                          (3, NULL, TIMESTAMP_NTZ '2024-02-06 10:00:00', 'Bonn') AS t(order_id, customer_id, order_date, delivery_city)""")
    items = spark.createDataFrame([(1, 1, 2, 4.0), (1, 2, 1, 3.0), (2, 1, 1, 2.0), (3, 2, 5, 15.0)], "order_id int, product_id int, quantity int, subtotal double")
    products = spark.createDataFrame([(1, 1), (2, 2)], "product_id int, category_id int")
    categories = spark.createDataFrame([(1, "tea"), (2, None)], "category_id int, category_name string")
    cities = spark.createDataFrame([("ulm", "south", "2024-01-01", 1)], "city string, region string, extract_date string, line_no int")
    cube = regions.sales_cube(orders, items, products, categories, cities)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert got["all", None, None, None] == (3, 1, 9, 24.0)
    assert got["region", None, "south", None] == (2, 1, 4, 9.0) and got["region", None, None, None] == (1, 0, 5, 15.0)
    assert got["category", None, None, "tea"] == (2, 1, 3, 6.0) and got["category", None, None, None] == (2, 1, 6, 18.0)
    assert got["month", "2024-02", None, None] == (2, 1, 6, 17.0) and got["month,region", "2024-02", None, None] == (1, 0, 5, 15.0)
    # Rows are multiplied by the eight subtotals alone, not once more for each kind of thing that is counted.
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
