"""Cleaning of raw extracts, orphan pruning and cleaning counts.

Each cleaner is a chain of column expressions and filters; the step order is
part of the meaning (for example, customers are de-duplicated on the raw
email before it is normalised, and an invalid first duplicate of a product
eliminates a valid later one).  Only the three de-duplicating cleaners shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.rules import DELIVERY_STATUSES, ORDER_STATUSES, PAYMENT_STATUSES
from basketflow.operators.cleaning_steps import (
    dedup_keep_first, fill_defaults, filter_domain, filter_positive, normalize_email, normalize_phone,
    null_out_of_range, title_case, clamp_non_negative,
)
from basketflow.session import output_dir, run_concurrently
from basketflow.sources.outputs import write_run
from basketflow.sources.extracts import Extracts

# Defaults written into missing cells, per table.
CUSTOMER_DEFAULTS = {"address": "Address not provided", "city": "Unknown", "state": "Unknown", "is_active": True}
PRODUCT_DEFAULTS = {"description": "No description available", "is_active": True}
ORDER_ADDRESS_DEFAULTS = {"delivery_address": "Address not provided", "delivery_city": "Unknown"}
ORDER_AMOUNTS = ["total_amount", "discount_amount", "tax_amount", "final_amount"]
STOCK_QUANTITIES = ["quantity_available", "quantity_reserved", "reorder_level"]
DEFAULT_WAREHOUSE = "Warehouse-A"

FILLED = "_filled"


def _tracked(raw: DataFrame) -> DataFrame:
    return raw.withColumn(FILLED, F.lit(0))


def _finish(df: DataFrame, raw: DataFrame, track: bool) -> DataFrame:
    return df.select(*raw.columns, *([FILLED] if track else []))


def clean_customers(raw: DataFrame, track: bool = False) -> DataFrame:
    """First row per raw email → normalised email (lower, stripped) that must
    look like local@domain.suffix → phone digits and + only → address
    defaults → names title-cased by letter runs.  With ``track`` a column
    ``_filled`` counts the cells of the row that received a default."""
    df = dedup_keep_first(_tracked(raw), ["email"])
    df = normalize_email(df, "email")
    df = normalize_phone(df, "phone", FILLED)
    df = fill_defaults(df, CUSTOMER_DEFAULTS, FILLED)
    df = title_case(df, ["first_name", "last_name"])
    return _finish(df, raw, track)


def clean_products(raw: DataFrame, track: bool = False) -> DataFrame:
    """First row per raw (name, category) → name stripped and title-cased →
    price > 0 → description and activity defaults."""
    df = dedup_keep_first(_tracked(raw), ["product_name", "category_id"])
    df = title_case(df, ["product_name"], strip=True)
    df = filter_positive(df, ["price"])
    return _finish(fill_defaults(df, PRODUCT_DEFAULTS, FILLED), raw, track)


def clean_orders(raw: DataFrame, track: bool = False) -> DataFrame:
    """Drop undated rows → amounts default 0 → final amount > 0 → statuses
    default 'pending' and must be known (exact match) → address defaults.
    No de-duplication and no shuffle."""
    df = _tracked(raw).where(F.col("order_date").isNotNull())
    df = fill_defaults(df, {c: 0 for c in ORDER_AMOUNTS}, FILLED)
    df = filter_positive(df, ["final_amount"])
    df = filter_domain(df, "payment_status", PAYMENT_STATUSES, "pending", FILLED)
    df = filter_domain(df, "order_status", ORDER_STATUSES, "pending", FILLED)
    return _finish(fill_defaults(df, ORDER_ADDRESS_DEFAULTS, FILLED), raw, track)


def clean_order_items(raw: DataFrame, track: bool = False) -> DataFrame:
    """Positive quantity and unit price; subtotal recomputed as their product."""
    df = filter_positive(_tracked(raw), ["quantity", "unit_price"])
    df = df.withColumn("subtotal", (F.col("quantity") * F.col("unit_price")).try_cast("decimal(10,2)"))
    return _finish(df, raw, track)


def clean_deliveries(raw: DataFrame, track: bool = False) -> DataFrame:
    """Distance ≤ 0 and rating outside [0, 5] become NULL; status defaults to
    'pending' and must be known.  Times are kept as given."""
    df = null_out_of_range(_tracked(raw), "distance_km", lo=0, inclusive=False)
    df = null_out_of_range(df, "delivery_rating", 0, 5)
    df = filter_domain(df, "delivery_status", DELIVERY_STATUSES, "pending", FILLED)
    return _finish(df, raw, track)


def clean_inventory(raw: DataFrame, track: bool = False) -> DataFrame:
    """The three quantities become non-negative integers (missing → 0);
    missing warehouse → 'Warehouse-A'.  No row is dropped."""
    df = clamp_non_negative(_tracked(raw), STOCK_QUANTITIES, FILLED)
    df = fill_defaults(df, {"warehouse_location": DEFAULT_WAREHOUSE}, FILLED)
    return _finish(df, raw, track)


def clean_delivery_personnel(raw: DataFrame, track: bool = False) -> DataFrame:
    """Exact duplicate rows count once; rows with any missing value go.
    Values are not changed (a phone keeps its leading +)."""
    df = raw.distinct().na.drop("any")
    return df.withColumn(FILLED, F.lit(0)) if track else df


def prune_orphans(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep cleaned orders of known customers, then lines of kept orders and
    known products.  Deliveries and stock are not pruned.  Set membership is
    a left-semi join, so no column of the parent side is carried."""
    kept_orders = orders.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    kept_items = (items.join(kept_orders.select("order_id").distinct(), "order_id", "left_semi")
                  .join(products.select("product_id").distinct(), "product_id", "left_semi"))
    return kept_orders.select(*orders.columns), kept_items.select(*items.columns)


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "customer_orders": clean_orders,
    "order_items": clean_order_items,
    "deliveries": clean_deliveries,
    "inventory": clean_inventory,
    "delivery_personnel": clean_delivery_personnel,
}


def cleaned_tables(x: Extracts, track: bool = False) -> dict[str, DataFrame]:
    """All cleaned tables of a folder of extracts, orders and lines pruned."""
    out = {name: clean(x.raw(name), track) for name, clean in CLEANERS.items()}
    out["customer_orders"], out["order_items"] = prune_orphans(
        out["customer_orders"], out["customers"], out["order_items"], out["products"])
    return out


def cleaning_counts(x: Extracts) -> DataFrame:
    """Per cleaned table: rows in, rows out (after orphan pruning for orders
    and lines), rows removed, and NULL cells filled with a default in the
    surviving rows.  These are the true counts for every table."""
    parts = []
    for name, cleaned in cleaned_tables(x, track=True).items():
        rows_in = x.raw(name).agg(F.count(F.lit(1)).alias("rows_in"))
        out = cleaned.agg(F.count(F.lit(1)).alias("rows_out"),
                          F.coalesce(F.sum(FILLED), F.lit(0)).cast("bigint").alias("nulls_filled"))
        parts.append(rows_in.crossJoin(out).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"), "nulls_filled"))
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    return result


CLEAN_ORDER = ["customers", "products", "customer_orders", "order_items", "deliveries", "inventory",
               "delivery_personnel"]
CLEAN_LEVELS = [["customers", "products", "deliveries", "inventory", "delivery_personnel"], ["customer_orders"],
                ["order_items"]]
COUNTS_SCHEMA = "table_name string, rows_in bigint, rows_out bigint, rows_removed bigint, nulls_filled bigint"


def store_cleaned(x: Extracts, out_dir: str) -> tuple[dict[str, DataFrame], dict[str, tuple[int, int, int]]]:
    """Clean every extract once, write it under ``out_dir/<table>`` (a new
    run superseding the last) and read the stored copy back.

    Parents are written before children, so orphan pruning joins against the
    stored customers, products and orders instead of recomputing their
    cleaning.  Rows and cells filled with a default are counted as they are
    written, so they are neither kept nor read again for it.  Rows in are
    counted apart, without reading a column: before a shuffle, tasks that are
    run again would count them twice.  Returns the stored tables and the
    counts (rows in, rows out, cells filled).
    """
    spark = x.spark
    base = out_dir.rstrip("/")
    stored: dict[str, DataFrame] = {}
    counts: dict[str, tuple[int, int, int]] = {}

    def clean_one(name: str) -> tuple[DataFrame, tuple[int, int, int]]:
        cleaned = CLEANERS[name](x.raw(name), track=True)
        if name == "customer_orders":
            cleaned = cleaned.join(stored["customers"].select("customer_id").distinct(), "customer_id",
                                   "left_semi").select(*cleaned.columns)
        elif name == "order_items":
            cleaned = (cleaned.join(stored["customer_orders"].select("order_id").distinct(), "order_id", "left_semi")
                       .join(stored["products"].select("product_id").distinct(), "product_id", "left_semi")
                       .select(*cleaned.columns))
        written = Observation()
        counted = cleaned.observe(written, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(FILLED), F.lit(0)).alias("f"))
        path = write_run(counted.drop(FILLED), f"{base}/{name}")
        return spark.read.parquet(path), (x.raw(name).count(), written.get["n"], written.get["f"])

    # Parents before children; tables of one level are cleaned side by side.
    for level in CLEAN_LEVELS:
        for name, (df, count) in run_concurrently({n: (lambda n=n: clean_one(n)) for n in level}).items():
            stored[name], counts[name] = df, count
    return stored, counts


def write_cleaned(x: Extracts, out_dir: str) -> dict[str, str]:
    """Write every cleaned table as Parquet under ``out_dir``, replacing the
    last run; returns the written paths."""
    store_cleaned(x, out_dir)
    return {name: f"{out_dir.rstrip('/')}/{name}" for name in CLEAN_ORDER}


def pruned_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The kept rows of orders and lines as (table_name, line_no)."""
    return (orders.select(F.lit("customer_orders").alias("table_name"), "line_no")
            .unionByName(items.select(F.lit("order_items").alias("table_name"), "line_no")))


# Jobs over a folder of extracts ------------------------------------------------

def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(Extracts(spark, data_dir).raw("customers"))


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(Extracts(spark, data_dir).raw("products"))


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(Extracts(spark, data_dir).raw("customer_orders"))


def clean_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_order_items(Extracts(spark, data_dir).raw("order_items"))


def clean_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deliveries(Extracts(spark, data_dir).raw("deliveries"))


def clean_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_inventory(Extracts(spark, data_dir).raw("inventory"))


def clean_delivery_personnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_delivery_personnel(Extracts(spark, data_dir).raw("delivery_personnel"))


def prune_orphans_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prune the cleaned orders and lines, write both under ``out_dir``
    (default: the session's output folder) and return the kept rows."""
    x = Extracts(spark, data_dir)
    tables = cleaned_tables(x)
    target = out_dir or f"{output_dir(spark)}/pruned"
    written = {n: spark.read.parquet(write_run(tables[n], f"{target}/{n}")) for n in ("customer_orders", "order_items")}
    return pruned_rows(written["customer_orders"], written["order_items"])


def clean_raw_extracts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the seven raw extracts, prune orphans, write the cleaned tables
    (replacing the last run) and return the per-table cleaning counts."""
    _, counts = store_cleaned(Extracts(spark, data_dir), out_dir or f"{output_dir(spark)}/cleaned")
    return spark.createDataFrame([(n, i, o, i - o, f) for n, (i, o, f) in counts.items()], COUNTS_SCHEMA)


# What each cleaner returns, stated in DuckDB SQL over the raw tables. ---------

_TITLE_SQL = ("array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
              "lambda t: upper(t[1]) || lower(t[2:])), '')")
_STRIP_SQL = ("regexp_replace({c}, '^[\\s\\v\\x{{85}}\\p{{Z}}\\x{{1c}}-\\x{{1f}}]+|"
              "[\\s\\v\\x{{85}}\\p{{Z}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g')")

CLEAN_CUSTOMERS_SQL = f"""
WITH f AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY email ORDER BY extract_date, line_no) = 1),
e AS (SELECT * REPLACE (lower({_STRIP_SQL.format(c='email')}) AS email) FROM f)
SELECT customer_id, {_TITLE_SQL.format(c='first_name')} AS first_name, {_TITLE_SQL.format(c='last_name')} AS last_name,
       email, regexp_replace(coalesce(phone, ''), '[^0-9+]', '', 'g') AS phone,
       coalesce(address, 'Address not provided') AS address, coalesce(city, 'Unknown') AS city,
       coalesce(state, 'Unknown') AS state, zip_code, registration_date, coalesce(is_active, true) AS is_active,
       extract_date, line_no
FROM e WHERE coalesce(regexp_full_match(email, '[\\p{{L}}\\p{{N}}_.\\-]+@[\\p{{L}}\\p{{N}}_.\\-]+\\.[\\p{{L}}\\p{{N}}_]+'), false)
"""

CLEAN_PRODUCTS_SQL = f"""
WITH f AS (SELECT * FROM products
           QUALIFY row_number() OVER (PARTITION BY product_name, category_id ORDER BY extract_date, line_no) = 1)
SELECT product_id, {_TITLE_SQL.format(c=_STRIP_SQL.format(c='product_name'))} AS product_name, category_id, price,
       unit, coalesce(description, 'No description available') AS description, coalesce(is_active, true) AS is_active,
       extract_date, line_no
FROM f WHERE price > 0
"""

CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, coalesce(total_amount, 0) AS total_amount,
       coalesce(discount_amount, 0) AS discount_amount, coalesce(tax_amount, 0) AS tax_amount,
       coalesce(final_amount, 0) AS final_amount, payment_method,
       coalesce(payment_status, 'pending') AS payment_status, coalesce(order_status, 'pending') AS order_status,
       coalesce(delivery_address, 'Address not provided') AS delivery_address,
       coalesce(delivery_city, 'Unknown') AS delivery_city, delivery_zip, special_instructions, extract_date, line_no
FROM customer_orders
WHERE order_date IS NOT NULL AND coalesce(final_amount, 0) > 0
  AND coalesce(payment_status, 'pending') IN ('pending', 'completed', 'failed')
  AND coalesce(order_status, 'pending') IN ('pending', 'confirmed', 'processing', 'out_for_delivery', 'delivered',
                                             'cancelled')
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(10,2)) AS subtotal, extract_date, line_no
FROM order_items WHERE quantity > 0 AND unit_price > 0
"""

CLEAN_DELIVERIES_SQL = """
SELECT delivery_id, order_id, personnel_id, pickup_time, estimated_delivery_time, actual_delivery_time,
       coalesce(delivery_status, 'pending') AS delivery_status,
       CASE WHEN distance_km > 0 THEN distance_km END AS distance_km,
       CASE WHEN delivery_rating BETWEEN 0 AND 5 THEN delivery_rating END AS delivery_rating,
       customer_feedback, extract_date, line_no
FROM deliveries
WHERE coalesce(delivery_status, 'pending') IN ('pending', 'assigned', 'picked_up', 'in_transit', 'delivered', 'failed')
"""

CLEAN_INVENTORY_SQL = """
SELECT inventory_id, product_id, greatest(coalesce(quantity_available, 0), 0) AS quantity_available,
       greatest(coalesce(quantity_reserved, 0), 0) AS quantity_reserved,
       greatest(coalesce(reorder_level, 0), 0) AS reorder_level, last_restock_date,
       coalesce(warehouse_location, 'Warehouse-A') AS warehouse_location, extract_date, line_no
FROM inventory
"""

CLEAN_DELIVERY_PERSONNEL_SQL = """
SELECT DISTINCT * FROM delivery_personnel
WHERE personnel_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND phone IS NOT NULL
  AND vehicle_type IS NOT NULL AND license_number IS NOT NULL AND rating IS NOT NULL
  AND total_deliveries IS NOT NULL AND status IS NOT NULL AND hired_date IS NOT NULL AND is_active IS NOT NULL
  AND extract_date IS NOT NULL AND line_no IS NOT NULL
"""

PRUNE_ORPHANS_SQL = f"""
WITH cu AS ({CLEAN_CUSTOMERS_SQL}), pr AS ({CLEAN_PRODUCTS_SQL}), o AS ({CLEAN_ORDERS_SQL}),
i AS ({CLEAN_ORDER_ITEMS_SQL}),
ko AS (SELECT * FROM o WHERE customer_id IN (SELECT customer_id FROM cu)),
ki AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM ko) AND product_id IN (SELECT product_id FROM pr))
SELECT 'customer_orders' AS table_name, line_no FROM ko
UNION ALL SELECT 'order_items' AS table_name, line_no FROM ki
"""

_EMAIL_OK_SQL = ("coalesce(regexp_full_match(lower(" + _STRIP_SQL.format(c="email")
                 + "), '[\\p{L}\\p{N}_.\\-]+@[\\p{L}\\p{N}_.\\-]+\\.[\\p{L}\\p{N}_]+'), false)")


def _nulls_sql(*cols: str) -> str:
    return " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)


CLEAN_RAW_EXTRACTS_SQL = f"""
WITH cu AS ({CLEAN_CUSTOMERS_SQL}), pr AS ({CLEAN_PRODUCTS_SQL}), o AS ({CLEAN_ORDERS_SQL}),
i AS ({CLEAN_ORDER_ITEMS_SQL}),
ko AS (SELECT * FROM o WHERE customer_id IN (SELECT customer_id FROM cu)),
ki AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM ko) AND product_id IN (SELECT product_id FROM pr)),
cu_raw AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY email ORDER BY extract_date, line_no) = 1),
pr_raw AS (SELECT * FROM products
           QUALIFY row_number() OVER (PARTITION BY product_name, category_id ORDER BY extract_date, line_no) = 1),
o_raw AS (SELECT r.* FROM customer_orders r
          WHERE r.order_date IS NOT NULL AND coalesce(r.final_amount, 0) > 0
            AND coalesce(r.payment_status, 'pending') IN ('pending', 'completed', 'failed')
            AND coalesce(r.order_status, 'pending') IN ('pending', 'confirmed', 'processing', 'out_for_delivery',
                                                         'delivered', 'cancelled')
            AND r.customer_id IN (SELECT customer_id FROM cu))
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in, (SELECT count(*) FROM cu) AS rows_out,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM cu) AS rows_removed,
       (SELECT coalesce(sum({_nulls_sql('phone', 'address', 'city', 'state', 'is_active')}), 0) FROM cu_raw
        WHERE {_EMAIL_OK_SQL}) AS nulls_filled
UNION ALL
SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM pr),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM pr),
       (SELECT coalesce(sum({_nulls_sql('description', 'is_active')}), 0) FROM pr_raw WHERE price > 0)
UNION ALL
SELECT 'customer_orders', (SELECT count(*) FROM customer_orders), (SELECT count(*) FROM ko),
       (SELECT count(*) FROM customer_orders) - (SELECT count(*) FROM ko),
       (SELECT coalesce(sum({_nulls_sql('total_amount', 'discount_amount', 'tax_amount', 'final_amount',
                                        'payment_status', 'order_status', 'delivery_address', 'delivery_city')}), 0)
        FROM o_raw)
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM ki),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM ki), 0
UNION ALL
SELECT 'deliveries', (SELECT count(*) FROM deliveries), (SELECT count(*) FROM ({CLEAN_DELIVERIES_SQL})),
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM ({CLEAN_DELIVERIES_SQL})),
       (SELECT count(*) FROM deliveries WHERE delivery_status IS NULL)
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM inventory), 0,
       (SELECT coalesce(sum({_nulls_sql('quantity_available', 'quantity_reserved', 'reorder_level',
                                        'warehouse_location')}), 0) FROM inventory)
UNION ALL
SELECT 'delivery_personnel', (SELECT count(*) FROM delivery_personnel),
       (SELECT count(*) FROM ({CLEAN_DELIVERY_PERSONNEL_SQL})),
       (SELECT count(*) FROM delivery_personnel) - (SELECT count(*) FROM ({CLEAN_DELIVERY_PERSONNEL_SQL})), 0
"""
