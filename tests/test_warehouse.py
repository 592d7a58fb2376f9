"""Warehouse tables against SQL statements of their contents, plus history
invariants (one open version per key, no overlapping validity)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketflow.plans import warehouse
from tests.conftest import assert_same_rows, duck, normalize_rows, sort_key

TABLES = {
    "dim_customer": (warehouse.dim_customer_job, warehouse.DIM_CUSTOMER_SQL),
    "dim_product": (warehouse.dim_product_job, warehouse.DIM_PRODUCT_SQL),
    "dim_delivery_personnel": (warehouse.dim_delivery_personnel_job, warehouse.DIM_DELIVERY_PERSONNEL_SQL),
    "dim_location": (warehouse.dim_location_job, warehouse.DIM_LOCATION_SQL),
    "fact_orders": (warehouse.fact_orders_job, warehouse.FACT_ORDERS_SQL),
    "fact_deliveries": (warehouse.fact_deliveries_job, warehouse.FACT_DELIVERIES_SQL),
    "mv_top_products": (warehouse.mv_top_products_job, warehouse.MV_TOP_PRODUCTS_SQL),
    "mv_customer_segments": (warehouse.mv_customer_segments_job, warehouse.MV_CUSTOMER_SEGMENTS_SQL),
    "mv_delivery_performance": (warehouse.mv_delivery_performance_job, warehouse.MV_DELIVERY_PERFORMANCE_SQL),
    "mv_monthly_sales": (warehouse.mv_monthly_sales_job, warehouse.MV_MONTHLY_SALES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_table_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = TABLES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name,key", [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                                      ("dim_delivery_personnel", "personnel_id")])
def test_history_has_one_open_version_per_key(spark, sf001, name, key):
    dim = TABLES[name][0](spark, sf001)
    per_key = dim.groupBy(key).agg(F.count_if("is_current").alias("open"), F.count(F.lit(1)).alias("n"))
    assert per_key.where("open != 1").count() == 0
    assert dim.groupBy(key, "effective_date").count().where("count > 1").count() == 0


def test_spread_discounts_add_up(spark, sf001):
    facts = warehouse.fact_orders_job(spark, sf001)
    from basketflow.sources.extracts import Extracts
    orders = Extracts(spark, sf001).current("customer_orders")
    spread = facts.groupBy("order_id").agg(F.sum("discount_amount").alias("d"), F.sum("tax_amount").alias("t"))
    joined = spread.join(orders, "order_id")
    bad = joined.where((F.col("d") != F.coalesce("discount_amount", F.lit(0)))
                       | (F.col("t") != F.coalesce("tax_amount", F.lit(0))))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extending_a_stored_dimension_equals_a_rebuild(spark, folder):
    """Build from the extracts up to a cut-off date, extend with the later
    ones, and compare with a build over everything."""
    import datetime as dt
    from basketflow.sources.extracts import Extracts
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    x = Extracts(spark, data_dir)
    cut = dt.date(2025, 9, 30)
    orders, cats = x.current("customer_orders"), x.current("categories")
    cases = [
        (warehouse.dim_customer(x.raw("customers"), orders),
         lambda raw: warehouse.dim_customer(raw, orders),
         lambda prev, raw: warehouse.extend_dim_customer(prev, raw, orders), "customers"),
        (warehouse.dim_product(x.raw("products"), cats),
         lambda raw: warehouse.dim_product(raw, cats),
         lambda prev, raw: warehouse.extend_dim_product(prev, raw, cats), "products"),
        (warehouse.dim_delivery_personnel(x.raw("delivery_personnel")),
         warehouse.dim_delivery_personnel,
         warehouse.extend_dim_delivery_personnel, "delivery_personnel"),
    ]
    for whole, build, extend, table in cases:
        raw = x.raw(table)
        prev = build(raw.where(F.col("extract_date") <= cut))
        extended = extend(prev, raw.where(F.col("extract_date") > cut))
        got = sorted(normalize_rows(extended.select(*whole.columns).collect()), key=sort_key)
        want = sorted(normalize_rows(whole.collect()), key=sort_key)
        assert got == want, table


def test_a_large_month_is_stored_in_several_files(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200kb")
    try:
        facts = spark.range(0, 400_000, 1, 8).selectExpr("id", "20250301 AS order_date_key", "xxhash64(id) AS amount")
        stored = warehouse.store_table(spark, facts, str(tmp_path / "facts"), "order_date_key")
        assert stored.count() == 400_000
        assert len(stored.inputFiles()) > 1
    finally:
        spark.conf.set(size, before)


def test_keys_of_different_places_differ(spark):
    places = spark.createDataFrame([("x", "y|0", None), ("x|1y", None, None), ("x", None, "y|0"), ("x", "", None), ("x", None, "")],
                                   "city string, state string, zip string")
    keys = places.select(warehouse.stable_key(F.col("city"), F.col("state"), F.col("zip")).alias("key"))
    assert keys.distinct().count() == places.count()


def test_order_fact_with_odd_rows(spark):
    """Order 1 has a line without subtotal, order 2 no customer, date or discount and lines worth nothing; order 4 is unknown."""
    orders = spark.sql("""SELECT order_id, customer_id, order_date, CAST(d AS DECIMAL(10,2)) AS discount_amount, CAST(t AS DECIMAL(10,2)) AS tax_amount,
                                 'Ulm' AS delivery_city, '89073' AS delivery_zip, 'cash' AS payment_method, 'completed' AS payment_status, 'delivered' AS order_status
                          FROM VALUES (1, 7, TIMESTAMP_NTZ '2024-01-05 10:00:00', 1.00, 0.50), (2, NULL, NULL, NULL, 0.30), (3, 7, TIMESTAMP_NTZ '2024-03-05 10:00:00', 1, 1)
                          AS t(order_id, customer_id, order_date, d, t)""")
    items = spark.sql("""SELECT order_item_id, order_id, product_id, 1 AS quantity, CAST(s AS DECIMAL(10,2)) AS unit_price, CAST(s AS DECIMAL(10,2)) AS subtotal
                         FROM VALUES (1, 1, 5, 1.00), (2, 1, 5, 2.00), (3, 1, 6, NULL), (4, 2, 5, 0.00), (5, 2, 5, 0.00), (6, 4, 5, 9.00), (7, 3, 5, 4.00)
                         AS t(order_item_id, order_id, product_id, s)""")
    customers = spark.createDataFrame([(7, "BW")], "customer_id int, state string")
    versions = "SELECT {0} AS {1}, k AS {2}, CAST(a AS DATE) AS effective_date, CAST(b AS DATE) AS expiry_date FROM VALUES (70, '1900-01-01', '2024-02-01'), (71, '2024-02-01', NULL) AS t(k, a, b)"
    facts = warehouse.fact_orders(orders, items, customers, spark.sql(versions.format(7, "customer_id", "customer_key")),
                                  spark.sql(versions.format(5, "product_id", "product_key")))
    got = {r.order_item_id: (r.customer_key, r.product_key, float(r.discount_amount), float(r.tax_amount), float(r.total_amount)) for r in facts.collect()}
    assert got == {1: (70, 70, 0.33, 0.17, 0.84), 2: (70, 70, 0.67, 0.33, 1.66), 3: (70, None, 0.0, 0.0, 0.0),
                   4: (None, None, 0.0, 0.0, 0.0), 5: (None, None, 0.0, 0.3, 0.3), 7: (71, 71, 1.0, 1.0, 4.0)}


def test_customers_are_looked_up_per_order(spark, sf001):
    """The customer's version meets the orders before their lines do, so the many lines are not dealt out by customer."""
    plan = warehouse.StarSchema(spark, sf001).fact_orders._jdf.queryExecution().optimizedPlan().toString()
    depth = {name: min(len(line) - len(line.lstrip(" :+-")) for line in plan.splitlines() if name in line)
             for name in ("Join LeftOuter, (((customer_id", "Join Inner, (order_id")}
    assert depth["Join LeftOuter, (((customer_id"] > depth["Join Inner, (order_id"]
