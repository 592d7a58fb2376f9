"""Loading: merges into the operational tables and the rules the database
enforced on the way in (stock guard, customer statistics, constraints,
cascading deletes), written as set-based Spark jobs.

Merges follow the row-by-row semantics of the original loader exactly, but
run as one grouped aggregate per table (see ``operators.merge``).  Sources
are taken in file order (``extract_date``, ``line_no``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from basketflow.operators.merge import upsert
from basketflow.operators.versions import FILE_ORDER
from basketflow.plans import _sql
from basketflow.session import checkpoint_dir, output_dir
from basketflow.sources.extracts import Extracts, register_tables
from basketflow.sources.outputs import write_run
from basketflow.sources.schemas import EXTRACTS


CUSTOMER_CONTACT = ["phone", "address", "city", "state", "zip_code"]


class MergeRule(NamedTuple):
    """How rows enter a stored table: its key, the columns that later rows
    overwrite, and what a row must meet to have any effect.  A NULL rating
    passes, as it does a CHECK constraint."""

    key: str
    updates: tuple[str, ...]
    accept: str


MERGE_RULES = {
    "categories": MergeRule("category_name", (), "category_name IS NOT NULL"),
    "products": MergeRule("product_id", ("product_name", "price", "is_active"), "product_name IS NOT NULL AND price >= 0"),
    "customers": MergeRule("email", tuple(CUSTOMER_CONTACT),
                           "email IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL"),
    "delivery_personnel": MergeRule(
        "personnel_id", ("rating", "total_deliveries", "status"),
        "first_name IS NOT NULL AND last_name IS NOT NULL AND phone IS NOT NULL AND coalesce(rating BETWEEN 0 AND 5, true)"),
    "customer_orders": MergeRule(
        "order_id", ("order_status", "payment_status"),
        "total_amount >= 0 AND final_amount IS NOT NULL AND delivery_address IS NOT NULL"),
    "order_items": MergeRule("order_item_id", (), "quantity > 0 AND unit_price IS NOT NULL AND subtotal IS NOT NULL"),
    "deliveries": MergeRule("delivery_id", ("delivery_status", "actual_delivery_time", "delivery_rating"),
                            "coalesce(delivery_rating BETWEEN 0 AND 5, true)"),
    "inventory": MergeRule("inventory_id", ("quantity_available", "quantity_reserved", "last_restock_date"),
                           "quantity_available >= 0"),
}


def _merge(table: str, source: DataFrame, target: DataFrame | None) -> DataFrame:
    rule = MERGE_RULES[table]
    return upsert(source, rule.key, rule.updates, F.expr(rule.accept), target)


def merge_categories(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert categories whose exact name is new; never update."""
    return _merge("categories", source, target).select("category_id", "category_name", "description")


def merge_products(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert by product id; name, price and activity follow the last row."""
    return _merge("products", source, target)


def settle_customer_inserts(rows: DataFrame) -> DataFrame:
    """(email, _ins): the position of the row that inserts each email.

    ``rows`` has email, customer_id and _pos.  A row that would insert a new
    email whose customer id another stored email already holds is rejected.
    Which row of an email inserts it depends on which ids are held at that
    moment, so the inserts are settled in rounds: each round accepts, for every
    unsettled email, its earliest remaining row when no unsettled row of another
    email could claim the same id before it, and rejects rows whose id a settled
    email took earlier.  The earliest unsettled row overall always qualifies, so
    the rounds end; on real data the first round settles every email.
    """
    checkpoint_dir(rows.sparkSession)
    pending = rows.select("email", "customer_id", "_pos").distinct().checkpoint()
    settled = pending.limit(0)
    while not pending.isEmpty():
        first = pending.groupBy("email").agg(F.min("_pos").alias("_first"))
        cand = pending.join(first, "email").where(F.col("_pos") == F.col("_first")).drop("_first")
        claims = pending.groupBy("customer_id").agg(F.min(F.struct("_pos", "email")).alias("_claim"))
        new = cand.join(claims, "customer_id", "left").where(
            F.col("_claim").isNull() | (F.col("_claim.email") == F.col("email")) | (F.col("_claim._pos") >= F.col("_pos")))
        settled = settled.unionByName(new.select("email", "customer_id", "_pos")).checkpoint()
        held = settled.where("customer_id IS NOT NULL").select("customer_id", F.col("_pos").alias("_taken"))
        pending = (pending.join(settled.select("email"), "email", "left_anti").join(held, "customer_id", "left")
                   .where(F.col("_taken").isNull() | (F.col("_taken") > F.col("_pos")))
                   .select("email", "customer_id", "_pos").checkpoint())
    return settled.select("email", F.col("_pos").alias("_ins"))


def merge_customers(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert by exact email; contact fields follow the last accepted row, id,
    names, registration and activity stay from the insert.  Rows before an
    email's insert (see ``settle_customer_inserts``) are rejected."""
    rule = MERGE_RULES["customers"]
    cols = [c for c in source.columns if c not in FILE_ORDER]

    def placed(df: DataFrame, batch: int, order: list[Column]) -> DataFrame:
        return df.select(*cols, F.struct(F.lit(batch).alias("b"), *order).alias("_pos"))

    rows = placed(source.where(rule.accept), 1, [F.col(c) for c in FILE_ORDER])
    if target is not None:
        before = [F.lit(None).cast(source.schema[c].dataType).alias(c) for c in FILE_ORDER]
        rows = placed(target, 0, before).unionByName(rows)
    accepted = rows.join(settle_customer_inserts(rows), "email").where(F.col("_pos") >= F.col("_ins")).select(*cols, "_pos")
    return upsert(accepted, rule.key, rule.updates, order=["_pos"])


def merge_delivery_personnel(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert couriers by id; rating, delivery count and status follow the last row."""
    return _merge("delivery_personnel", source, target)


def merge_orders(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert orders by id: amounts and addresses stay as first loaded, the
    order and payment statuses follow the last row."""
    return _merge("customer_orders", source, target)


def merge_order_items(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert lines whose id is new; existing lines never change."""
    return _merge("order_items", source, target)


def merge_deliveries(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert deliveries by id; status, actual time and rating follow the last row."""
    return _merge("deliveries", source, target)


def merge_inventory(source: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Upsert stock rows by id; available, reserved and restock date follow the last row."""
    return _merge("inventory", source, target)


MERGES = {
    "categories": merge_categories,
    "products": merge_products,
    "customers": merge_customers,
    "delivery_personnel": merge_delivery_personnel,
    "customer_orders": merge_orders,
    "order_items": merge_order_items,
    "deliveries": merge_deliveries,
    "inventory": merge_inventory,
}


def _first_last_sql(table: str, key: str, updates: list[str], accept: str, cols: list[str]) -> str:
    sel = ", ".join(f"l.{c}" if c in updates else f"f.{c}" for c in cols)
    return f"""
WITH a AS (SELECT * FROM {table} WHERE {accept}),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_date, line_no) = 1),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_date DESC, line_no DESC) = 1)
SELECT {sel} FROM f JOIN l USING ({key})
"""


MERGE_CATEGORIES_SQL = _first_last_sql("categories", "category_name", [], "category_name IS NOT NULL",
                                       ["category_id", "category_name", "description"])
MERGE_PRODUCTS_SQL = _first_last_sql(
    "products", "product_id", ["product_name", "price", "is_active"],
    "product_name IS NOT NULL AND price IS NOT NULL AND price >= 0",
    ["product_id", "product_name", "category_id", "price", "unit", "description", "is_active"])
MERGE_DELIVERY_PERSONNEL_SQL = _first_last_sql(
    "delivery_personnel", "personnel_id", ["rating", "total_deliveries", "status"],
    "first_name IS NOT NULL AND last_name IS NOT NULL AND phone IS NOT NULL AND coalesce(rating BETWEEN 0 AND 5, true)",
    ["personnel_id", "first_name", "last_name", "phone", "vehicle_type", "license_number", "rating",
     "total_deliveries", "status", "hired_date", "is_active"])
MERGE_ORDERS_SQL = _first_last_sql(
    "customer_orders", "order_id", ["order_status", "payment_status"],
    "total_amount IS NOT NULL AND final_amount IS NOT NULL AND delivery_address IS NOT NULL AND total_amount >= 0",
    ["order_id", "customer_id", "order_date", "total_amount", "discount_amount", "tax_amount", "final_amount",
     "payment_method", "payment_status", "order_status", "delivery_address", "delivery_city", "delivery_zip",
     "special_instructions"])
MERGE_ORDER_ITEMS_SQL = _first_last_sql(
    "order_items", "order_item_id", [],
    "quantity IS NOT NULL AND unit_price IS NOT NULL AND subtotal IS NOT NULL AND quantity > 0",
    ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"])
MERGE_DELIVERIES_SQL = _first_last_sql(
    "deliveries", "delivery_id", ["delivery_status", "actual_delivery_time", "delivery_rating"],
    "coalesce(delivery_rating BETWEEN 0 AND 5, true)",
    ["delivery_id", "order_id", "personnel_id", "pickup_time", "estimated_delivery_time", "actual_delivery_time",
     "delivery_status", "distance_km", "delivery_rating", "customer_feedback"])
MERGE_INVENTORY_SQL = _first_last_sql(
    "inventory", "inventory_id", ["quantity_available", "quantity_reserved", "last_restock_date"],
    "quantity_available IS NOT NULL AND quantity_available >= 0",
    ["inventory_id", "product_id", "quantity_available", "quantity_reserved", "reorder_level", "last_restock_date",
     "warehouse_location"])


def refresh_customer_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's order count and last inserted order's date, as the
    order-insert trigger maintained them.

    An order is inserted at its first row in file order.  The count is the
    number of distinct orders among rows carrying the customer's id; the date
    is that of the customer's order whose first row comes last, even when an
    earlier-inserted order has a later date.
    """
    firsts = (orders.groupBy("order_id")
              .agg(F.min_by(F.struct("order_date", "extract_date", "line_no"),
                            F.struct("extract_date", "line_no")).alias("_ins")))
    mine = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id").distinct()
    per = (mine.join(firsts, "order_id").groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.max_by(F.col("_ins.order_date"), F.struct("_ins.extract_date", "_ins.line_no"))
                .alias("last_order_date")))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "last_order_date"))


REFRESH_CUSTOMER_STATS_SQL = _sql.current("customers") + """
, firsts AS (SELECT order_id, order_date, extract_date, line_no FROM customer_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_date, line_no) = 1),
mine AS (SELECT DISTINCT customer_id, order_id FROM customer_orders WHERE customer_id IS NOT NULL),
j AS (SELECT m.customer_id, f.* EXCLUDE (order_id), count(*) OVER (PARTITION BY m.customer_id) AS total_orders
      FROM mine m JOIN firsts f USING (order_id)),
per AS (SELECT customer_id, total_orders, order_date AS last_order_date FROM j
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, line_no DESC) = 1)
SELECT c.customer_id, coalesce(p.total_orders, 0) AS total_orders, p.last_order_date
FROM customers_cur c LEFT JOIN per p USING (customer_id)
"""


def inventory_guard(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Judge each line against its product's stock (the stock row with the
    lowest id); reject only when quantity exceeds what is available.  Each
    line is judged alone; stock is never decremented."""
    stock = inventory.groupBy("product_id").agg(
        F.min_by("quantity_available", "inventory_id").alias("quantity_available"))
    return (items.select("order_item_id", "product_id", "quantity").join(stock, "product_id", "left")
            .select("order_item_id", "product_id", "quantity", "quantity_available",
                    (~F.coalesce(F.col("quantity") > F.col("quantity_available"), F.lit(False))).alias("accepted")))


INVENTORY_GUARD_SQL = _sql.current("order_items", "inventory") + """
, stock AS (SELECT product_id, quantity_available FROM inventory_cur
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY inventory_id) = 1)
SELECT i.order_item_id, i.product_id, i.quantity, s.quantity_available,
       NOT coalesce(i.quantity > s.quantity_available, false) AS accepted
FROM order_items_cur i LEFT JOIN stock s USING (product_id)
"""

# Declared limits of the order table: (rule name, condition that breaks it).
ORDER_RULES = [
    ("total_amount_not_null", "total_amount IS NULL"),
    ("final_amount_not_null", "final_amount IS NULL"),
    ("delivery_address_not_null", "delivery_address IS NULL"),
    ("total_amount_non_negative", "total_amount < 0"),
    ("customer_fk", "customer_id IS NOT NULL AND NOT _customer_known"),
    ("payment_method_length", "char_length(payment_method) > 50"),
    ("payment_status_length", "char_length(payment_status) > 20"),
    ("order_status_length", "char_length(order_status) > 20"),
    ("delivery_city_length", "char_length(delivery_city) > 100"),
    ("delivery_zip_length", "char_length(delivery_zip) > 20"),
]


def order_constraint_check(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with the sorted list of declared rules it breaks (NULL
    satisfies a CHECK and a foreign key) and whether it is accepted."""
    known = customers.select("customer_id").distinct().withColumn("_customer_known", F.lit(True))
    checked = orders.join(known, "customer_id", "left").withColumn(
        "_customer_known", F.coalesce("_customer_known", F.lit(False)))
    broken = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)) for name, cond in ORDER_RULES])))
    rest = [c for c in orders.columns if c != "order_id"]
    return (checked.select("order_id", broken.alias("violations"), *rest)
            .withColumn("accepted", F.size("violations") == 0)
            .select("order_id", "violations", "accepted", *rest))


ORDER_CONSTRAINT_CHECK_SQL = _sql.current("customer_orders", "customers") + """
, k AS (SELECT o.*, c.customer_id IS NOT NULL AS _customer_known FROM customer_orders_cur o
        LEFT JOIN (SELECT DISTINCT customer_id FROM customers_cur) c USING (customer_id)),
v AS (SELECT order_id, list_sort(list_filter([
        CASE WHEN total_amount IS NULL THEN 'total_amount_not_null' END,
        CASE WHEN final_amount IS NULL THEN 'final_amount_not_null' END,
        CASE WHEN delivery_address IS NULL THEN 'delivery_address_not_null' END,
        CASE WHEN total_amount < 0 THEN 'total_amount_non_negative' END,
        CASE WHEN customer_id IS NOT NULL AND NOT _customer_known THEN 'customer_fk' END,
        CASE WHEN length(payment_method) > 50 THEN 'payment_method_length' END,
        CASE WHEN length(payment_status) > 20 THEN 'payment_status_length' END,
        CASE WHEN length(order_status) > 20 THEN 'order_status_length' END,
        CASE WHEN length(delivery_city) > 100 THEN 'delivery_city_length' END,
        CASE WHEN length(delivery_zip) > 20 THEN 'delivery_zip_length' END], lambda x: x IS NOT NULL)) AS violations
      FROM k)
SELECT order_id, violations, len(violations) = 0 AS accepted FROM v
"""


def reconcile_order_totals(orders: DataFrame, items: DataFrame, tax_rate: str = "0.05") -> DataFrame:
    """Recompute total, tax and final amount of every order from its lines
    and flag orders whose stored final amount disagrees.  Lines are summed
    per order before they meet the order table."""
    priced = items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    totals = priced.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("items_total"))
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)"))
    tax = F.round((F.col("items_total") - F.col("discount_amount")) * F.lit(tax_rate).cast("decimal(3,2)"), 2)
    return (totals.join(orders.select("order_id", "discount_amount", F.col("final_amount").alias("stored_final")),
                        "order_id", "left")
            .withColumn("discount_amount", discount)
            .withColumn("tax_amount", tax.cast("decimal(20,2)"))
            .withColumn("final_amount", (F.col("items_total") - F.col("discount_amount") + F.col("tax_amount"))
                        .cast("decimal(20,2)"))
            .select("order_id", "items_total", "discount_amount", "tax_amount", "final_amount", "stored_final",
                    F.coalesce(F.col("stored_final") == F.col("final_amount"), F.lit(False)).alias("matches")))


RECONCILE_ORDER_TOTALS_SQL = _sql.current("customer_orders", "order_items") + """
, t AS (SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS items_total FROM order_items_cur
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1),
j AS (SELECT t.order_id, t.items_total, CAST(coalesce(o.discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount,
             o.final_amount AS stored_final FROM t LEFT JOIN customer_orders_cur o USING (order_id)),
x AS (SELECT *, CAST(round((items_total - discount_amount) * 0.05, 2) AS DECIMAL(20,2)) AS tax_amount FROM j)
SELECT order_id, items_total, discount_amount, tax_amount,
       CAST(items_total - discount_amount + tax_amount AS DECIMAL(20,2)) AS final_amount, stored_final,
       coalesce(stored_final = items_total - discount_amount + tax_amount, false) AS matches
FROM x
"""


def delete_orders_cascade(orders: DataFrame, items: DataFrame, deliveries: DataFrame,
                          status: str = "cancelled") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove orders in ``status`` together with their lines, refusing any
    order that has a delivery.  Returns (decisions, remaining orders,
    remaining lines)."""
    candidates = orders.where(F.col("order_status") == status).select("order_id")
    has_delivery = deliveries.select("order_id").distinct().withColumn("_blocked", F.lit(True))
    line_counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    decisions = (candidates.join(has_delivery, "order_id", "left").join(line_counts, "order_id", "left")
                 .select("order_id", F.col("_blocked").isNull().alias("deleted"),
                         F.when(F.col("_blocked").isNull(), F.coalesce("_lines", F.lit(0))).otherwise(0)
                         .cast("bigint").alias("lines_removed")))
    gone = decisions.where("deleted").select("order_id")
    return (decisions, orders.join(gone, "order_id", "left_anti"), items.join(gone, "order_id", "left_anti"))


DELETE_ORDERS_CASCADE_SQL = _sql.current("customer_orders", "order_items", "deliveries") + """
SELECT o.order_id,
       NOT EXISTS (SELECT 1 FROM deliveries_cur d WHERE d.order_id = o.order_id) AS deleted,
       CASE WHEN NOT EXISTS (SELECT 1 FROM deliveries_cur d WHERE d.order_id = o.order_id)
            THEN (SELECT count(*) FROM order_items_cur i WHERE i.order_id = o.order_id) ELSE 0 END AS lines_removed
FROM customer_orders_cur o WHERE o.order_status = 'cancelled'
"""


def fill_missing_by_type(df: DataFrame) -> DataFrame:
    """Loader transform: missing text becomes '' and missing numbers 0;
    dates and times keep their NULLs."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(""))
        elif isinstance(f.dataType, NumericType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)):
            continue
    return df.withColumns(fills)


FILL_MISSING_BY_TYPE_SQL = """
SELECT coalesce(delivery_id, 0) AS delivery_id, coalesce(order_id, 0) AS order_id,
       coalesce(personnel_id, 0) AS personnel_id, pickup_time, estimated_delivery_time, actual_delivery_time,
       coalesce(delivery_status, '') AS delivery_status, coalesce(distance_km, 0) AS distance_km,
       coalesce(delivery_rating, 0) AS delivery_rating, coalesce(customer_feedback, '') AS customer_feedback,
       extract_date, coalesce(line_no, 0) AS line_no
FROM deliveries
"""


def register_current_tables(spark: SparkSession, data_dir: str) -> None:
    """Register the current version of every table under its own name, with
    its declared types, for ad hoc Spark SQL."""
    x = Extracts(spark, data_dir)
    register_tables(spark, {name: x.current(name) for name in EXTRACTS})


# Jobs over a folder of extracts ------------------------------------------------

def merge_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_categories(Extracts(spark, data_dir).raw("categories"))


def merge_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_products(Extracts(spark, data_dir).raw("products"))


def merge_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_customers(Extracts(spark, data_dir).raw("customers"))


def merge_delivery_personnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_delivery_personnel(Extracts(spark, data_dir).raw("delivery_personnel"))


def merge_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_orders(Extracts(spark, data_dir).raw("customer_orders"))


def merge_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_order_items(Extracts(spark, data_dir).raw("order_items"))


def merge_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_deliveries(Extracts(spark, data_dir).raw("deliveries"))


def merge_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_inventory(Extracts(spark, data_dir).raw("inventory"))


def refresh_customer_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return refresh_customer_stats(x.current("customers"), x.raw("customer_orders"))


def inventory_guard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return inventory_guard(x.current("order_items"), x.current("inventory"))


def order_constraint_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the current orders, write accepted and rejected orders apart
    (rejected with their rule names) and return the verdicts."""
    x = Extracts(spark, data_dir)
    checked = order_constraint_check(x.current("customer_orders"), x.current("customers"))
    target = out_dir or f"{output_dir(spark)}/order_constraints"
    stored = spark.read.parquet(write_run(checked, target, partition_by=["accepted"]))
    return stored.select("order_id", "violations", F.col("accepted").cast("boolean").alias("accepted"))


def reconcile_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return reconcile_order_totals(x.current("customer_orders"), x.current("order_items"))


def delete_orders_cascade_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders without deliveries and their lines, write the
    remaining order and line tables and return the decisions."""
    x = Extracts(spark, data_dir)
    decisions, orders, items = delete_orders_cascade(
        x.current("customer_orders"), x.current("order_items"), x.current("deliveries"))
    target = out_dir or f"{output_dir(spark)}/after_delete"
    write_run(orders, f"{target}/customer_orders")
    write_run(items, f"{target}/order_items")
    return decisions


def fill_missing_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_by_type(Extracts(spark, data_dir).raw("deliveries"))
