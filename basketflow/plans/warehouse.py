"""Dimensional warehouse: calendar, versioned dimensions, facts, snapshots.

Dimensions keep type-2 history built from every extract, so a rebuild over
the same extracts gives the same versions and the same surrogate keys (a
hash of natural key and effective date).  Facts look up the version valid
on their own date.  The four summary tables are snapshots replaced on every
build.  Two documented quirks are kept: the summaries join only current
dimension versions, so facts tied to older versions drop out, and their
"average order value" averages lines, not orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.rules import dmean, full_name, spend_tier, whole_minutes
from basketflow.operators.history import extend_history, scd2_history, valid_on
from basketflow.session import output_dir, run_concurrently
from basketflow.sources.outputs import latest_run, read_latest, write_counted, write_run
from basketflow.sources.extracts import Extracts

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Season by month number: December to February winter, then spring, summer, fall.
SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer"}


def date_key(c: Column) -> Column:
    """yyyymmdd of a date or timestamp as an integer; NULL stays NULL."""
    return F.date_format(c, "yyyyMMdd").cast("int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             holidays: DataFrame | None = None) -> DataFrame:
    """One row per day of [start, end] with its calendar attributes.  Without
    ``holidays`` no day is one; a date with two is one day."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    is_holiday = F.lit(False)
    if holidays is not None:
        free = holidays.select(F.col("holiday_date").alias("full_date")).distinct().withColumn("_holiday", F.lit(True))
        days, is_holiday = days.join(free, "full_date", "left"), F.coalesce("_holiday", F.lit(False))
    d = F.col("full_date")
    season = F.lit("Fall")
    for month, name in SEASONS.items():
        season = F.when(F.month(d) == month, name).otherwise(season)
    return days.select(
        date_key(d).alias("date_key"), "full_date", (F.dayofweek(d) - 1).alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d)).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"), F.month(d).alias("month"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)).alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"), is_holiday.alias("is_holiday"), season.alias("season"))


def stable_key(*parts: Column) -> Column:
    """A 60-bit surrogate key from the first 15 hex digits of the MD5 of the
    parts joined by '|', each with its length before it and NULL as '-', so that
    no two lists of parts give the same text.  Deterministic
    across runs and engines (any SQL engine with md5 can recompute it)."""
    text = F.concat_ws("|", *[F.coalesce(F.concat(F.length(p.cast("string")), F.lit(":"), p.cast("string")), F.lit("-"))
                              for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _key(*cols: str) -> Column:
    return stable_key(*[F.col(c) for c in cols])


CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone", "city", "state", "zip_code", "is_active"]
PRODUCT_TRACKED = ["product_name", "category_name", "price", "unit", "is_active"]
PERSONNEL_TRACKED = ["full_name", "vehicle_type", "rating", "total_deliveries", "status"]
LINEAGE = ["extract_date", "line_no"]


def customer_version_rows(customers_raw: DataFrame) -> DataFrame:
    """Customer extract rows in the dimension's shape, file order kept."""
    return customers_raw.select("customer_id", "first_name", "last_name",
                                full_name("first_name", "last_name").alias("full_name"), "email", "phone", "city",
                                "state", "zip_code", "registration_date", "is_active", *LINEAGE)


def product_version_rows(products_raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Product extract rows with the current category name, file order kept."""
    cats = categories.select("category_id", "category_name")
    return products_raw.join(cats, "category_id", "left").select(
        "product_id", "product_name", "category_name", "price", "unit", "is_active", *LINEAGE)


def personnel_version_rows(personnel_raw: DataFrame) -> DataFrame:
    """Courier extract rows in the dimension's shape, file order kept."""
    return personnel_raw.select("personnel_id", full_name("first_name", "last_name").alias("full_name"),
                                "vehicle_type", "rating", "total_deliveries", "status",
                                F.to_date("hired_date").alias("hired_date"), *LINEAGE)


def _with_segment(versions: DataFrame, orders: DataFrame) -> DataFrame:
    spend = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("final_amount").alias("_spend"))
    return (versions.join(spend, "customer_id", "left")
            .select("customer_key", "customer_id", "first_name", "last_name", "full_name", "email", "phone", "city",
                    "state", "zip_code", "registration_date", spend_tier("_spend").alias("customer_segment"),
                    "is_active", "effective_date", "expiry_date", "is_current"))


def dim_customer(customers_raw: DataFrame, orders: DataFrame) -> DataFrame:
    """Versioned customers; the segment is the tier of all-time spend."""
    hist = scd2_history(customer_version_rows(customers_raw), "customer_id", CUSTOMER_TRACKED)
    return _with_segment(hist.withColumn("customer_key", _key("customer_id", "effective_date")), orders)


def dim_product(products_raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Versioned products with the current name of their category."""
    hist = scd2_history(product_version_rows(products_raw, categories), "product_id", PRODUCT_TRACKED)
    return hist.select(_key("product_id", "effective_date").alias("product_key"), "product_id", "product_name",
                       "category_name", "price", "unit", "is_active", "effective_date", "expiry_date", "is_current")


def dim_delivery_personnel(personnel_raw: DataFrame) -> DataFrame:
    """Versioned couriers, versioned on name, vehicle, rating, count and status."""
    hist = scd2_history(personnel_version_rows(personnel_raw), "personnel_id", PERSONNEL_TRACKED)
    return hist.select(_key("personnel_id", "effective_date").alias("personnel_key"), "personnel_id", "full_name",
                       "vehicle_type", "rating", "total_deliveries", "status", "hired_date", "effective_date",
                       "expiry_date", "is_current")


def _surrogate(k: Column, effective: Column) -> Column:
    return stable_key(k, effective)


def extend_dim_customer(prev: DataFrame, customers_new: DataFrame, orders: DataFrame) -> DataFrame:
    """Extend a stored customer dimension with later extract rows only; the
    segment is recomputed from current spend for every version."""
    versions = extend_history(prev.drop("customer_segment"), customer_version_rows(customers_new), "customer_id",
                              CUSTOMER_TRACKED, "customer_key", _surrogate)
    return _with_segment(versions, orders)


def extend_dim_product(prev: DataFrame, products_new: DataFrame, categories: DataFrame) -> DataFrame:
    """Extend a stored product dimension with later extract rows only."""
    return extend_history(prev, product_version_rows(products_new, categories), "product_id", PRODUCT_TRACKED,
                          "product_key", _surrogate)


def extend_dim_delivery_personnel(prev: DataFrame, personnel_new: DataFrame) -> DataFrame:
    """Extend a stored courier dimension with later extract rows only."""
    return extend_history(prev, personnel_version_rows(personnel_new), "personnel_id", PERSONNEL_TRACKED,
                          "personnel_key", _surrogate)


def _location_key() -> Column:
    """Stable key of a (city, state, zip) triple, NULL-aware."""
    return _key("city", "state", "zip_code")


def _order_locations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    states = customers.select("customer_id", "state")
    return (orders.join(states, "customer_id", "left")
            .withColumn("city", F.col("delivery_city")).withColumn("zip_code", F.col("delivery_zip"))
            .withColumn("location_key", _location_key()))


def dim_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct (delivery city, customer state, delivery zip) on orders."""
    return (_order_locations(orders, customers).select("location_key", "city", "state", "zip_code").distinct()
            .select("location_key", "city", "state", "zip_code", F.lit(None).cast("string").alias("region"),
                    F.lit("India").alias("country")))


def fact_orders(orders: DataFrame, items: DataFrame, customers: DataFrame, dim_cust: DataFrame,
                dim_prod: DataFrame) -> DataFrame:
    """One row per order line with dimension keys and the order's discount
    and tax spread over its lines by subtotal share (each part rounded to
    the cent, the last line by id taking the remainder)."""
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal")
    sub = F.coalesce(F.col("subtotal"), F.lit(0).cast("decimal(10,2)"))
    the_day = F.to_date("order_date")

    def spread(total: str) -> Column:
        share = F.when(F.col("_sum") != 0, F.round(F.col(total) * sub / F.col("_sum"), 2)).otherwise(F.lit(0))
        return share.cast("decimal(12,2)")

    # Per-order totals are partial aggregates joined back (no per-order
    # window), so even an order holding a large share of all lines is
    # reduced before the shuffle.  What an order has once, its customer's
    # version included, is looked up per order, before it meets its lines.
    none = F.lit(0).cast("decimal(10,2)")
    orders = orders.withColumn("_disc", F.coalesce("discount_amount", none)).withColumn("_tax", F.coalesce("tax_amount", none))
    per_order = lines.groupBy("order_id").agg(F.sum(sub).alias("_sum"), F.max("order_item_id").alias("_last_id"))
    others = (lines.join(orders.select("order_id", "_disc", "_tax").join(per_order, "order_id"), "order_id")
              .where(F.col("order_item_id") != F.col("_last_id")).groupBy("order_id")
              .agg(F.sum(spread("_disc")).alias("_d_others"), F.sum(spread("_tax")).alias("_t_others")))
    o = valid_on(_order_locations(orders, customers), dim_cust, "customer_id", "customer_id", the_day, "customer_key").select(
        "order_id", "order_date", "customer_key", "location_key", "_disc", "_tax", "payment_method", "payment_status", "order_status")
    j = lines.join(o.join(per_order, "order_id").join(others, "order_id", "left"), "order_id")
    last, zero = F.col("order_item_id") == F.col("_last_id"), F.lit(0).cast("decimal(22,2)")
    j = (j.withColumn("_d_part", F.when(last, F.col("_disc") - F.coalesce("_d_others", zero)).otherwise(spread("_disc")))
         .withColumn("_t_part", F.when(last, F.col("_tax") - F.coalesce("_t_others", zero)).otherwise(spread("_tax"))))
    j = valid_on(j, dim_prod, "product_id", "product_id", the_day, "product_key")
    return j.select(
        "order_item_id", "order_id", date_key(F.col("order_date")).alias("order_date_key"), "customer_key",
        "location_key", "product_key", "quantity", "unit_price", "subtotal",
        F.col("_d_part").cast("decimal(10,2)").alias("discount_amount"),
        F.col("_t_part").cast("decimal(10,2)").alias("tax_amount"),
        (sub - F.col("_d_part") + F.col("_t_part")).cast("decimal(12,2)").alias("total_amount"),
        "payment_method", "payment_status", "order_status")


def fact_deliveries(deliveries: DataFrame, orders: DataFrame, customers: DataFrame, dim_cust: DataFrame,
                    dim_pers: DataFrame) -> DataFrame:
    """One row per delivery of a known order with dimension keys valid on the
    pickup date, whole planned/actual/delay minutes and the on-time flag."""
    o = _order_locations(orders, customers).select("order_id", "customer_id", "location_key")
    j = deliveries.join(o, "order_id")
    the_day = F.to_date("pickup_time")
    j = valid_on(j, dim_cust, "customer_id", "customer_id", the_day, "customer_key")
    j = valid_on(j, dim_pers, "personnel_id", "personnel_id", the_day, "personnel_key")
    return j.select(
        "delivery_id", "order_id", date_key(F.col("pickup_time")).alias("delivery_date_key"), "customer_key",
        "personnel_key", "location_key", "distance_km",
        whole_minutes("pickup_time", "estimated_delivery_time").alias("planned_delivery_minutes"),
        whole_minutes("pickup_time", "actual_delivery_time").alias("actual_delivery_minutes"),
        "delivery_rating",
        whole_minutes("estimated_delivery_time", "actual_delivery_time").alias("delivery_delay_minutes"),
        F.coalesce(F.col("actual_delivery_time") <= F.col("estimated_delivery_time"), F.lit(False))
        .alias("is_on_time"), "delivery_status")


def mv_top_products(facts: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Sales per current product name and category (namesakes merge)."""
    cur = dim_prod.where("is_current").select("product_key", "product_name", "category_name")
    return (facts.join(cur, "product_key").groupBy("product_name", "category_name")
            .agg(F.sum("quantity").alias("total_quantity_sold"), F.sum("total_amount").cast("double")
                 .alias("total_revenue"), F.countDistinct("customer_key").alias("unique_customers"),
                 dmean("unit_price").alias("avg_price"))
            .orderBy(F.desc_nulls_last("total_revenue"), "product_name", "category_name"))


def mv_customer_segments(facts: DataFrame, dim_cust: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per current customer version: orders, spend, mean line value, last
    order day and tier; facts outside the calendar drop."""
    cur = dim_cust.where("is_current").select("customer_key", "customer_id", "full_name", "city", "state")
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), "full_date"))
    return (facts.join(days, "order_date_key").join(cur, "customer_key")
            .groupBy("customer_key", "customer_id", "full_name", "city", "state")
            .agg(F.countDistinct("order_id").alias("total_orders"), F.sum("total_amount").alias("_spent"),
                 dmean("total_amount").alias("avg_order_value"), F.max("full_date").alias("last_order_date"))
            .select("customer_id", "full_name", "city", "state", "total_orders",
                    F.col("_spent").cast("double").alias("total_spent"), "avg_order_value", "last_order_date",
                    spend_tier("_spent").alias("customer_tier")))


def mv_delivery_performance(facts: DataFrame, dim_pers: DataFrame) -> DataFrame:
    """Per current courier name and vehicle (namesakes merge), all statuses."""
    cur = dim_pers.where("is_current").select("personnel_key", F.col("full_name").alias("delivery_person"),
                                              "vehicle_type")
    return (facts.join(cur, "personnel_key").groupBy("delivery_person", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("total_deliveries"),
                 dmean("actual_delivery_minutes").alias("avg_delivery_time"),
                 dmean("delivery_rating").alias("avg_rating"),
                 F.try_divide(F.count_if("is_on_time") * 100.0, F.count(F.lit(1))).alias("on_time_percentage"),
                 F.sum("distance_km").cast("double").alias("total_distance_km")))


def mv_monthly_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales from the order fact and the calendar."""
    days = F.broadcast(calendar.select(F.col("date_key").alias("order_date_key"), "year", "month", "month_name"))
    return (facts.join(days, "order_date_key").groupBy("year", "month", "month_name")
            .agg(F.countDistinct("order_id").alias("total_orders"), F.sum("quantity").alias("total_items_sold"),
                 F.sum("total_amount").cast("double").alias("total_revenue"),
                 dmean("total_amount").alias("avg_order_value"),
                 F.countDistinct("customer_key").alias("unique_customers"))
            .orderBy("year", "month"))


FACT_DATE_KEYS = {"fact_orders": "order_date_key", "fact_deliveries": "delivery_date_key"}


def _store_counted(spark: SparkSession, df: DataFrame, base: str, month_of: str | None = None) -> tuple[DataFrame, int]:
    """``store_table``, with the number of rows stored."""
    if month_of:
        monthly = df.withColumn("month_key", F.floor(F.col(month_of) / 100).cast("int")).hint("rebalance", "month_key")
        path, rows = write_counted(monthly, base, partition_by=["month_key"])
        return spark.read.parquet(path).drop("month_key"), rows
    path, rows = write_counted(df, base)
    return spark.read.parquet(path), rows


def store_table(spark: SparkSession, df: DataFrame, base: str, month_of: str | None = None) -> DataFrame:
    """Write a warehouse table as a new run under ``base`` (superseding the
    previous one) and return the stored table.  Facts are partitioned by the
    month (yyyymm) of their date key so month filters prune whole folders; a
    large month is split over several tasks and files."""
    return _store_counted(spark, df, base, month_of)[0]


class StarSchema:
    """Lazy builder of every warehouse table from one folder of extracts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        x = Extracts(spark, data_dir)
        self.spark = spark
        self.orders = x.current("customer_orders")
        self.customers = x.current("customers")
        self.calendar = dim_date(spark)
        self.dim_customer = dim_customer(x.raw("customers"), self.orders)
        self.dim_product = dim_product(x.raw("products"), x.current("categories"))
        self.dim_delivery_personnel = dim_delivery_personnel(x.raw("delivery_personnel"))
        self.dim_location = dim_location(self.orders, self.customers)
        self.fact_orders = fact_orders(self.orders, x.current("order_items"), self.customers, self.dim_customer,
                                       self.dim_product)
        self.fact_deliveries = fact_deliveries(x.current("deliveries"), self.orders, self.customers,
                                               self.dim_customer, self.dim_delivery_personnel)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.calendar,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_location": self.dim_location,
            "dim_delivery_personnel": self.dim_delivery_personnel,
            "fact_orders": self.fact_orders,
            "fact_deliveries": self.fact_deliveries,
        }


DIM_SOURCES = {"dim_customer": "customers", "dim_product": "products", "dim_delivery_personnel": "delivery_personnel"}


def _later(day: dt.date, line: int) -> Column:
    """Whether an extract row comes after a place in file order."""
    return (F.col("extract_date") > F.lit(day)) | ((F.col("extract_date") == F.lit(day)) & (F.col("line_no") > line))


def _dimensions(spark: SparkSession, x: Extracts, orders: DataFrame, base: str, incremental: bool) -> dict:
    """The three versioned dimensions to store: rebuilt from every extract,
    or, when ``incremental`` and a previous build recorded how far it read,
    the stored dimensions extended with only the later extract rows.  A source
    that has got earlier rows since is read in full again."""
    cats = x.current("categories")
    full = {
        "dim_customer": lambda raw: dim_customer(raw, orders),
        "dim_product": lambda raw: dim_product(raw, cats),
        "dim_delivery_personnel": dim_delivery_personnel,
    }
    extend = {
        "dim_customer": lambda prev, raw: extend_dim_customer(prev, raw, orders),
        "dim_product": lambda prev, raw: extend_dim_product(prev, raw, cats),
        "dim_delivery_personnel": extend_dim_delivery_personnel,
    }
    state = {}
    if incremental and latest_run(spark, f"{base}/_state"):
        state = {r.table_name: r for r in read_latest(spark, f"{base}/_state").collect()}
    out = {}
    for name, source in DIM_SOURCES.items():
        raw = x.raw(source)
        out[name] = full[name](raw)
        read = state.get(source)
        if read is not None and read.through_date is not None and latest_run(spark, f"{base}/{name}"):
            later = _later(read.through_date, read.through_line)
            if raw.agg(F.count(F.lit(1)) - F.count_if(later)).first()[0] == read.rows_read:
                out[name] = extend[name](read_latest(spark, f"{base}/{name}"), raw.where(later))
    return out


def _record_state(spark: SparkSession, x: Extracts, base: str) -> None:
    """Record, per dimension source, the last place in file order that the build read, and how many rows."""
    parts = [x.raw(t).agg(F.max(F.struct("extract_date", "line_no")).alias("last"), F.count(F.lit(1)).alias("rows_read"))
             .select(F.lit(t).alias("table_name"), F.col("last.extract_date").alias("through_date"),
                     F.col("last.line_no").alias("through_line"), "rows_read")
             for t in DIM_SOURCES.values()]
    state = parts[0]
    for p in parts[1:]:
        state = state.unionByName(p)
    write_run(state, f"{base}/_state")


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str, incremental: bool = False) -> DataFrame:
    """Write every warehouse table under ``out_dir`` and return their row
    counts.

    Dimensions are written first and the facts look up the stored copies,
    so no versioning window runs twice; the current orders and customers,
    read by four tables, and the current lines, read several times by their
    fact (kept on disk only), are computed once and kept for the run.  Rows
    are counted as they are written.  Tables of
    one step (the dimensions, the two facts, the four summaries) are written
    side by side as concurrent Spark jobs.  Facts are
    partitioned by the month of their date key.  The four summaries are
    computed from the stored facts and dimensions and replace their previous
    snapshots.  Dimensions are rebuilt from the full extract history, so
    versions and keys carry over from run to run; with ``incremental`` a
    later build extends the stored dimensions with only the extract rows
    newer than the previous build read (same versions and keys, a fraction
    of the reading).
    """
    base = out_dir.rstrip("/")
    x = Extracts(spark, data_dir)
    orders = x.current("customer_orders").persist(StorageLevel.MEMORY_AND_DISK)
    customers = x.current("customers").persist(StorageLevel.MEMORY_AND_DISK)
    items = x.current("order_items").persist(StorageLevel.DISK_ONLY)
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def store_all(tables: dict[str, tuple[DataFrame, str | None]]) -> None:
        written = run_concurrently({
            name: (lambda n=name, d=df, m=month: _store_counted(spark, d, f"{base}/{n}", m))
            for name, (df, month) in tables.items()})
        for name, (table, rows) in written.items():
            stored[name], counts[name] = table, rows

    try:
        dims = _dimensions(spark, x, orders, base, incremental)
        store_all({
            "dim_date": (dim_date(spark), None),
            **{name: (df, None) for name, df in dims.items()},
            "dim_location": (dim_location(orders, customers), None),
        })
        _record_state(spark, x, base)
        store_all({
            "fact_orders": (fact_orders(orders, items, customers, stored["dim_customer"],
                                        stored["dim_product"]), "order_date_key"),
            "fact_deliveries": (fact_deliveries(x.current("deliveries"), orders, customers, stored["dim_customer"],
                                                stored["dim_delivery_personnel"]), "delivery_date_key"),
        })
    finally:
        for kept in (orders, customers, items):
            kept.unpersist()
    store_all({
        "mv_top_products": (mv_top_products(stored["fact_orders"], stored["dim_product"]), None),
        "mv_customer_segments": (mv_customer_segments(stored["fact_orders"], stored["dim_customer"],
                                                      stored["dim_date"]), None),
        "mv_delivery_performance": (mv_delivery_performance(stored["fact_deliveries"],
                                                            stored["dim_delivery_personnel"]), None),
        "mv_monthly_sales": (mv_monthly_sales(stored["fact_orders"], stored["dim_date"]), None),
    })
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# Jobs over a folder of extracts ------------------------------------------------

def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of all years from the first order to the last, with holidays."""
    x = Extracts(spark, data_dir)
    span = x.raw("customer_orders").agg(F.year(F.min("order_date")).alias("first"), F.year(F.max("order_date")).alias("last")).first()
    if span["first"] is None:
        return dim_date(spark).where("false")
    return dim_date(spark, dt.date(span["first"], 1, 1), dt.date(span["last"], 12, 31), x.raw("holidays"))


def dim_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarSchema(spark, data_dir).dim_customer


def dim_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarSchema(spark, data_dir).dim_product


def dim_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarSchema(spark, data_dir).dim_location


def dim_delivery_personnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarSchema(spark, data_dir).dim_delivery_personnel


def _stored(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None) -> DataFrame:
    path = f"{(out_dir or output_dir(spark) + '/warehouse').rstrip('/')}/{name}"
    return store_table(spark, df, path, FACT_DATE_KEYS.get(name))


def fact_orders_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the order fact, store it partitioned by order month, return it."""
    return _stored(spark, "fact_orders", StarSchema(spark, data_dir).fact_orders, out_dir)


def fact_deliveries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the delivery fact, store it partitioned by delivery month, return it."""
    return _stored(spark, "fact_deliveries", StarSchema(spark, data_dir).fact_deliveries, out_dir)


def mv_top_products_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the product sales snapshot (replacing the last one) and return it."""
    s = StarSchema(spark, data_dir)
    return _stored(spark, "mv_top_products", mv_top_products(s.fact_orders, s.dim_product), out_dir)


def mv_customer_segments_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the customer segment snapshot and return it."""
    s = StarSchema(spark, data_dir)
    return _stored(spark, "mv_customer_segments", mv_customer_segments(s.fact_orders, s.dim_customer, s.calendar),
                   out_dir)


def mv_delivery_performance_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the courier performance snapshot and return it."""
    s = StarSchema(spark, data_dir)
    return _stored(spark, "mv_delivery_performance",
                   mv_delivery_performance(s.fact_deliveries, s.dim_delivery_personnel), out_dir)


def mv_monthly_sales_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the monthly sales snapshot and return it."""
    s = StarSchema(spark, data_dir)
    return _stored(spark, "mv_monthly_sales", mv_monthly_sales(s.fact_orders, s.calendar), out_dir)


def build_star_schema_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return build_star_schema(spark, data_dir, out_dir or f"{output_dir(spark)}/warehouse")


# What the warehouse tables hold, stated in DuckDB SQL over the raw tables. ----

def _key_sql(*parts: str) -> str:
    text = " || '|' || ".join(f"coalesce(length(CAST({p} AS VARCHAR)) || ':' || CAST({p} AS VARCHAR), '-')" for p in parts)
    return f"CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"


def _scd2_sql(source: str, key: str, tracked: list[str], p: str) -> str:
    """CTEs {p}s, {p}o, {p}v: the versions of ``source`` per ``key``."""
    cmp = ", ".join(tracked)
    return f"""
{p}s AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY extract_date, line_no) AS rn,
             lag(struct_pack({cmp})) OVER (PARTITION BY {key} ORDER BY extract_date, line_no) AS prev
      FROM {source}),
{p}o AS (SELECT * FROM {p}s WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack({cmp})),
{p}v AS (SELECT *, CASE WHEN rn = 1 THEN DATE '1900-01-01' ELSE extract_date END AS effective_date,
             lead(extract_date) OVER (PARTITION BY {key} ORDER BY extract_date, line_no) AS expiry_date FROM {p}o)"""


def _tier_sql(v: str) -> str:
    return (f"CASE WHEN {v} > 50000 THEN 'Premium' WHEN {v} > 20000 THEN 'Gold' "
            f"WHEN {v} > 10000 THEN 'Silver' ELSE 'Bronze' END")


_CUR_ORDERS = ("co AS (SELECT * FROM customer_orders QUALIFY row_number() OVER "
               "(PARTITION BY order_id ORDER BY extract_date DESC, line_no DESC) = 1)")
_CUR_CUSTOMERS = ("cc AS (SELECT * FROM customers QUALIFY row_number() OVER "
                  "(PARTITION BY customer_id ORDER BY extract_date DESC, line_no DESC) = 1)")
_CUR_ITEMS = ("ci AS (SELECT * FROM order_items QUALIFY row_number() OVER "
              "(PARTITION BY order_item_id ORDER BY extract_date DESC, line_no DESC) = 1)")
_CUR_CATS = ("cat AS (SELECT * FROM categories QUALIFY row_number() OVER "
             "(PARTITION BY category_id ORDER BY extract_date DESC, line_no DESC) = 1)")
_CUR_DELIV = ("cd AS (SELECT * FROM deliveries QUALIFY row_number() OVER "
              "(PARTITION BY delivery_id ORDER BY extract_date DESC, line_no DESC) = 1)")

_DIM_CUSTOMER_CTE = f"""{_CUR_ORDERS},
spend AS (SELECT customer_id, sum(final_amount) AS sp FROM co WHERE customer_id IS NOT NULL GROUP BY 1),
{_scd2_sql("customers", "customer_id", ["first_name", "last_name", "email", "phone", "city", "state", "zip_code",
                                          "is_active"], "h")},
dc AS (SELECT {_key_sql('v.customer_id', 'v.effective_date')} AS customer_key, v.customer_id, v.first_name,
              v.last_name, (v.first_name || ' ' || v.last_name) AS full_name, v.email, v.phone, v.city, v.state,
              v.zip_code, v.registration_date, {_tier_sql('spend.sp')} AS customer_segment, v.is_active,
              v.effective_date, v.expiry_date, v.expiry_date IS NULL AS is_current
       FROM hv v LEFT JOIN spend USING (customer_id))"""

DIM_CUSTOMER_SQL = f"WITH {_DIM_CUSTOMER_CTE}\nSELECT * FROM dc"

_DIM_PRODUCT_CTE = f"""{_CUR_CATS},
pc AS (SELECT p.*, cat.category_name FROM products p LEFT JOIN cat USING (category_id)),
{_scd2_sql("pc", "product_id", ["product_name", "category_name", "price", "unit", "is_active"], "p")},
dp AS (SELECT {_key_sql('product_id', 'effective_date')} AS product_key, product_id, product_name, category_name,
              price, unit, is_active, effective_date, expiry_date, expiry_date IS NULL AS is_current FROM pv)"""

DIM_PRODUCT_SQL = f"WITH {_DIM_PRODUCT_CTE}\nSELECT * FROM dp"

_DIM_PERSONNEL_CTE = f"""
pf AS (SELECT *, (first_name || ' ' || last_name) AS full_name FROM delivery_personnel),
{_scd2_sql("pf", "personnel_id", ["full_name", "vehicle_type", "rating", "total_deliveries", "status"], "r")},
dd AS (SELECT {_key_sql('personnel_id', 'effective_date')} AS personnel_key, personnel_id, full_name, vehicle_type,
              rating, total_deliveries, status, CAST(hired_date AS DATE) AS hired_date, effective_date, expiry_date,
              expiry_date IS NULL AS is_current FROM rv)"""

DIM_DELIVERY_PERSONNEL_SQL = f"WITH {_DIM_PERSONNEL_CTE}\nSELECT * FROM dd"

_LOCATIONS_CTE = f"""{_CUR_ORDERS}, {_CUR_CUSTOMERS},
ol AS (SELECT co.*, co.delivery_city AS city, cc.state, co.delivery_zip AS zip_code,
              {_key_sql('co.delivery_city', 'cc.state', 'co.delivery_zip')} AS location_key
       FROM co LEFT JOIN cc USING (customer_id))"""

DIM_LOCATION_SQL = f"""WITH {_LOCATIONS_CTE}
SELECT DISTINCT location_key, city, state, zip_code, CAST(NULL AS VARCHAR) AS region, 'India' AS country FROM ol"""

_FACT_ORDERS_CTE = f"""{_DIM_CUSTOMER_CTE.replace(_CUR_ORDERS + ',', '', 1)}, {_DIM_PRODUCT_CTE},
{_LOCATIONS_CTE.replace(_CUR_ORDERS + ', ', '', 1)}, {_CUR_ITEMS},
l AS (SELECT ci.order_item_id, ci.order_id, ci.product_id, ci.quantity, ci.unit_price, ci.subtotal,
             coalesce(ci.subtotal, 0) AS sub, ol.customer_id, ol.order_date, ol.location_key,
             coalesce(ol.discount_amount, 0) AS disc, coalesce(ol.tax_amount, 0) AS tax, ol.payment_method,
             ol.payment_status, ol.order_status,
             sum(coalesce(ci.subtotal, 0)) OVER (PARTITION BY ci.order_id) AS tot,
             ci.order_item_id = max(ci.order_item_id) OVER (PARTITION BY ci.order_id) AS is_last
      FROM ci JOIN ol USING (order_id)),
c AS (SELECT *, CAST(disc * 100 AS HUGEINT) AS disc_c, CAST(tax * 100 AS HUGEINT) AS tax_c,
             CAST(sub * 100 AS HUGEINT) AS sub_c, CAST(tot * 100 AS HUGEINT) AS tot_c FROM l),
p AS (SELECT *,
             CASE WHEN tot_c <> 0 THEN sign(disc_c * sub_c) * sign(tot_c)
                  * ((2 * abs(disc_c * sub_c) + abs(tot_c)) // (2 * abs(tot_c))) ELSE 0 END AS dpart,
             CASE WHEN tot_c <> 0 THEN sign(tax_c * sub_c) * sign(tot_c)
                  * ((2 * abs(tax_c * sub_c) + abs(tot_c)) // (2 * abs(tot_c))) ELSE 0 END AS tpart FROM c),
q AS (SELECT *,
             CAST(CASE WHEN is_last THEN disc_c - (sum(dpart) OVER (PARTITION BY order_id) - dpart) ELSE dpart END
                  AS DECIMAL(38,0)) * 0.01 AS d2,
             CAST(CASE WHEN is_last THEN tax_c - (sum(tpart) OVER (PARTITION BY order_id) - tpart) ELSE tpart END
                  AS DECIMAL(38,0)) * 0.01 AS t2
      FROM p),
fo AS (SELECT q.order_item_id, q.order_id, CAST(strftime(q.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
              dc.customer_key, q.location_key, dp.product_key, q.quantity, q.unit_price, q.subtotal,
              CAST(q.d2 AS DECIMAL(10,2)) AS discount_amount, CAST(q.t2 AS DECIMAL(10,2)) AS tax_amount,
              CAST(q.sub - q.d2 + q.t2 AS DECIMAL(12,2)) AS total_amount, q.payment_method, q.payment_status,
              q.order_status
       FROM q
       LEFT JOIN dc ON dc.customer_id = q.customer_id AND dc.effective_date <= CAST(q.order_date AS DATE)
                   AND (dc.expiry_date IS NULL OR CAST(q.order_date AS DATE) < dc.expiry_date)
       LEFT JOIN dp ON dp.product_id = q.product_id AND dp.effective_date <= CAST(q.order_date AS DATE)
                   AND (dp.expiry_date IS NULL OR CAST(q.order_date AS DATE) < dp.expiry_date))"""

FACT_ORDERS_SQL = f"WITH {_CUR_ORDERS}, {_FACT_ORDERS_CTE}\nSELECT * FROM fo"

_FACT_DELIVERIES_CTE = f"""{_DIM_CUSTOMER_CTE.replace(_CUR_ORDERS + ',', '', 1)}, {_DIM_PERSONNEL_CTE},
{_LOCATIONS_CTE.replace(_CUR_ORDERS + ', ', '', 1)}, {_CUR_DELIV},
fd AS (SELECT d.delivery_id, d.order_id, CAST(strftime(d.pickup_time, '%Y%m%d') AS INTEGER) AS delivery_date_key,
              dc.customer_key, dd.personnel_key, ol.location_key, d.distance_km,
              CAST(trunc(epoch_us(d.estimated_delivery_time - d.pickup_time) / 60000000.0) AS INTEGER)
                AS planned_delivery_minutes,
              CAST(trunc(epoch_us(d.actual_delivery_time - d.pickup_time) / 60000000.0) AS INTEGER)
                AS actual_delivery_minutes,
              d.delivery_rating,
              CAST(trunc(epoch_us(d.actual_delivery_time - d.estimated_delivery_time) / 60000000.0) AS INTEGER)
                AS delivery_delay_minutes,
              coalesce(d.actual_delivery_time <= d.estimated_delivery_time, false) AS is_on_time, d.delivery_status
       FROM cd d JOIN ol USING (order_id)
       LEFT JOIN dc ON dc.customer_id = ol.customer_id AND dc.effective_date <= CAST(d.pickup_time AS DATE)
                   AND (dc.expiry_date IS NULL OR CAST(d.pickup_time AS DATE) < dc.expiry_date)
       LEFT JOIN dd ON dd.personnel_id = d.personnel_id AND dd.effective_date <= CAST(d.pickup_time AS DATE)
                   AND (dd.expiry_date IS NULL OR CAST(d.pickup_time AS DATE) < dd.expiry_date))"""

FACT_DELIVERIES_SQL = f"WITH {_CUR_ORDERS}, {_FACT_DELIVERIES_CTE}\nSELECT * FROM fd"

MV_TOP_PRODUCTS_SQL = f"""WITH {_CUR_ORDERS}, {_FACT_ORDERS_CTE}
SELECT dp.product_name, dp.category_name, sum(fo.quantity) AS total_quantity_sold,
       CAST(sum(fo.total_amount) AS DOUBLE) AS total_revenue, count(DISTINCT fo.customer_key) AS unique_customers,
       CAST(sum(fo.unit_price) AS DOUBLE) / NULLIF(count(fo.unit_price), 0) AS avg_price
FROM fo JOIN dp ON dp.product_key = fo.product_key AND dp.is_current
GROUP BY 1, 2 ORDER BY total_revenue DESC"""

MV_CUSTOMER_SEGMENTS_SQL = f"""WITH {_CUR_ORDERS}, {_FACT_ORDERS_CTE},
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
        FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT dc.customer_id, dc.full_name, dc.city, dc.state, count(DISTINCT fo.order_id) AS total_orders,
       CAST(sum(fo.total_amount) AS DOUBLE) AS total_spent,
       CAST(sum(fo.total_amount) AS DOUBLE) / NULLIF(count(fo.total_amount), 0) AS avg_order_value,
       max(cal.full_date) AS last_order_date, {_tier_sql('sum(fo.total_amount)')} AS customer_tier
FROM fo JOIN cal ON cal.date_key = fo.order_date_key JOIN dc ON dc.customer_key = fo.customer_key AND dc.is_current
GROUP BY dc.customer_key, dc.customer_id, dc.full_name, dc.city, dc.state"""

MV_DELIVERY_PERFORMANCE_SQL = f"""WITH {_CUR_ORDERS}, {_FACT_DELIVERIES_CTE}
SELECT dd.full_name AS delivery_person, dd.vehicle_type, count(*) AS total_deliveries,
       CAST(sum(fd.actual_delivery_minutes) AS DOUBLE) / NULLIF(count(fd.actual_delivery_minutes), 0)
         AS avg_delivery_time,
       CAST(sum(fd.delivery_rating) AS DOUBLE) / NULLIF(count(fd.delivery_rating), 0) AS avg_rating,
       100.0 * count(*) FILTER (WHERE fd.is_on_time) / count(*) AS on_time_percentage,
       CAST(sum(fd.distance_km) AS DOUBLE) AS total_distance_km
FROM fd JOIN dd ON dd.personnel_key = fd.personnel_key AND dd.is_current GROUP BY 1, 2"""

MV_MONTHLY_SALES_SQL = f"""WITH {_CUR_ORDERS}, {_FACT_ORDERS_CTE},
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year,
               CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name
        FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT cal.year, cal.month, cal.month_name, count(DISTINCT fo.order_id) AS total_orders,
       sum(fo.quantity) AS total_items_sold, CAST(sum(fo.total_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(fo.total_amount) AS DOUBLE) / NULLIF(count(fo.total_amount), 0) AS avg_order_value,
       count(DISTINCT fo.customer_key) AS unique_customers
FROM fo JOIN cal ON cal.date_key = fo.order_date_key GROUP BY 1, 2, 3 ORDER BY 1, 2"""

DIM_DATE_SQL = """
WITH span AS (SELECT year(min(order_date)) AS a, year(max(order_date)) AS b FROM customer_orders),
days AS (SELECT CAST(unnest(generate_series(make_date(a, 1, 1), make_date(b, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, dayofweek(d) AS day_of_week, dayname(d) AS day_name,
       day(d) AS day_of_month, dayofyear(d) AS day_of_year, week(d) AS week_of_year, month(d) AS month, monthname(d) AS month_name,
       quarter(d) AS quarter, year(d) AS year, dayofweek(d) IN (0, 6) AS is_weekend,
       d IN (SELECT holiday_date FROM holidays) AS is_holiday,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) < 6 THEN 'Spring' WHEN month(d) < 9 THEN 'Summer' ELSE 'Fall' END AS season
FROM days
"""
