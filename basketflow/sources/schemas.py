"""Declared schemas of the raw extracts and the order event payload.

Extracts are read with these schemas rather than inferred ones, so a phone
number keeps its leading ``+`` and a zip code stays text.  Each extract ends
with two lineage columns: ``extract_date`` (the day of the file the row came
in) and ``line_no`` (its position in that file).  File order is
(``extract_date``, ``line_no``); rows with equal ``line_no`` are copies.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(10, 2)
DISTANCE = DecimalType(6, 2)
RATING = DecimalType(3, 2)

LINEAGE = [StructField("extract_date", DateType()), StructField("line_no", LongType())]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields] + LINEAGE)


CATEGORIES = _schema(
    ("category_id", LongType()), ("category_name", StringType()), ("description", StringType()))

PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category_id", LongType()),
    ("price", MONEY), ("unit", StringType()), ("description", StringType()),
    ("is_active", BooleanType()))

CUSTOMERS = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("zip_code", StringType()),
    ("registration_date", TimestampNTZType()), ("is_active", BooleanType()))

DELIVERY_PERSONNEL = _schema(
    ("personnel_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("phone", StringType()), ("vehicle_type", StringType()), ("license_number", StringType()),
    ("rating", RATING), ("total_deliveries", IntegerType()), ("status", StringType()),
    ("hired_date", TimestampNTZType()), ("is_active", BooleanType()))

CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("order_date", TimestampNTZType()),
    ("total_amount", MONEY), ("discount_amount", MONEY), ("tax_amount", MONEY),
    ("final_amount", MONEY), ("payment_method", StringType()), ("payment_status", StringType()),
    ("order_status", StringType()), ("delivery_address", StringType()),
    ("delivery_city", StringType()), ("delivery_zip", StringType()),
    ("special_instructions", StringType()))

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("subtotal", MONEY))

DELIVERIES = _schema(
    ("delivery_id", LongType()), ("order_id", LongType()), ("personnel_id", LongType()),
    ("pickup_time", TimestampNTZType()), ("estimated_delivery_time", TimestampNTZType()),
    ("actual_delivery_time", TimestampNTZType()), ("delivery_status", StringType()),
    ("distance_km", DISTANCE), ("delivery_rating", RATING), ("customer_feedback", StringType()))

INVENTORY = _schema(
    ("inventory_id", LongType()), ("product_id", LongType()), ("quantity_available", IntegerType()),
    ("quantity_reserved", IntegerType()), ("reorder_level", IntegerType()),
    ("last_restock_date", TimestampNTZType()), ("warehouse_location", StringType()))

ORDER_EVENT_LOG = StructType([
    StructField("topic", StringType()), StructField("partition_id", IntegerType()),
    StructField("log_offset", LongType()), StructField("log_time", TimestampNTZType()),
    StructField("payload", StringType())])

# Schema, business key and display name of every operational extract.
EXTRACTS: dict[str, tuple[StructType, str]] = {
    "categories": (CATEGORIES, "category_id"),
    "products": (PRODUCTS, "product_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "delivery_personnel": (DELIVERY_PERSONNEL, "personnel_id"),
    "customer_orders": (CUSTOMER_ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "deliveries": (DELIVERIES, "delivery_id"),
    "inventory": (INVENTORY, "inventory_id"),
}

ALL_TABLES: dict[str, StructType] = {
    **{name: schema for name, (schema, _) in EXTRACTS.items()},
    "order_event_log": ORDER_EVENT_LOG,
}

BRANCH_EXTRACTS = _schema(
    ("file_id", LongType()), ("table_name", StringType()), ("header", StringType()), ("record", StringType()))

HOLIDAYS = _schema(("holiday_id", LongType()), ("holiday_date", DateType()), ("holiday_name", StringType()))

CITY_REGIONS = _schema(("city_region_id", LongType()), ("city", StringType()), ("region", StringType()))

# All tables that can be read: those above, the branch shops' files and the lookups.
SOURCE_TABLES: dict[str, StructType] = {
    **ALL_TABLES, "branch_extracts": BRANCH_EXTRACTS, "holidays": HOLIDAYS, "city_regions": CITY_REGIONS,
}

# One line of an order event.
EVENT_ITEM = StructType([
    StructField("product_name", StringType()), StructField("quantity", IntegerType()),
    StructField("unit_price", MONEY), StructField("subtotal", MONEY)])

ADDRESS = StructType([StructField("city", StringType()), StructField("zip", StringType())])

# The JSON document carried by each message of the order topic.
ORDER_EVENT = StructType([
    StructField("order_id", LongType()), StructField("customer_id", LongType()),
    StructField("timestamp", StringType()), StructField("items", ArrayType(EVENT_ITEM)),
    StructField("total_amount", MONEY), StructField("payment_method", StringType()),
    StructField("delivery_address", ADDRESS), StructField("status", StringType())])


def business_columns(table: str) -> list[str]:
    """Columns of an extract without the two lineage columns."""
    return [f.name for f in SOURCE_TABLES[table].fields if f.name not in ("extract_date", "line_no")]
