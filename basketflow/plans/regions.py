"""Sales regions: orders and deliveries by the region of the city delivered to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.lookup import lookup_join
from basketflow.plans import _sql
from basketflow.sources.extracts import Extracts


def city_key(city: Column) -> Column:
    """A city's name without regard to case and outer blanks."""
    return F.lower(F.trim(city))


def with_region(orders: DataFrame, city_regions: DataFrame) -> DataFrame:
    """``orders`` with the ``region`` of their delivery city, NULL where it has
    none.  Of a city listed again, the last row in file order counts."""
    regions = (city_regions.groupBy(city_key(F.col("city")).alias("_city"))
               .agg(F.max_by("region", F.struct("extract_date", "line_no")).alias("region")))
    return lookup_join(orders.withColumn("_city", city_key(F.col("delivery_city"))), regions, ["_city"]).drop("_city")


def regional_scorecard(orders: DataFrame, deliveries: DataFrame, city_regions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Orders, revenue, holiday trade and punctuality per region and month of order.

    Deliveries are counted per order before they meet the orders, and a date
    with two holidays is one, so no order counts twice.
    """
    done = F.col("delivery_status") == "delivered"
    on_time = done & (F.col("actual_delivery_time") <= F.col("estimated_delivery_time"))
    per_order = deliveries.groupBy("order_id").agg(F.count_if(done).alias("_done"), F.count_if(on_time).alias("_on_time"))
    days = holidays.select(F.col("holiday_date").alias("_day")).distinct().withColumn("_holiday", F.lit(1))
    dated = orders.where(F.col("order_date").isNotNull()).withColumn("_day", F.to_date("order_date"))
    rows = lookup_join(with_region(dated, city_regions), days, ["_day"]).join(per_order, "order_id", "left")
    completed = F.coalesce(F.sum("_done"), F.lit(0))
    return rows.groupBy("region", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("final_amount").cast("double").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"), F.count("_holiday").alias("holiday_orders"),
        completed.alias("completed_deliveries"),
        F.try_divide(100.0 * F.sum("_on_time"), F.sum("_done")).alias("on_time_percentage"))


REGIONS_SQL = """
regions AS (SELECT lower(trim(city)) AS city_key, region FROM city_regions
            QUALIFY row_number() OVER (PARTITION BY lower(trim(city)) ORDER BY extract_date DESC, line_no DESC) = 1)"""
REGIONAL_SCORECARD_SQL = _sql.current("customer_orders", "deliveries") + f""", {REGIONS_SQL},
d AS (SELECT order_id, count(*) FILTER (delivery_status = 'delivered') AS done,
             count(*) FILTER (delivery_status = 'delivered' AND actual_delivery_time <= estimated_delivery_time) AS on_time
      FROM deliveries_cur GROUP BY 1)
SELECT r.region, strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders, CAST(sum(final_amount) AS DOUBLE) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (CAST(order_date AS DATE) IN (SELECT holiday_date FROM holidays)) AS holiday_orders,
       CAST(coalesce(sum(done), 0) AS BIGINT) AS completed_deliveries, 100.0 * sum(on_time) / nullif(sum(done), 0) AS on_time_percentage
FROM customer_orders_cur o LEFT JOIN regions r ON r.city_key = lower(trim(o.delivery_city)) LEFT JOIN d USING (order_id)
WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

CUBE_COLUMNS = ["month", "region", "category"]


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Sales by month, region and category with every subtotal; ``orders`` has one row per id.

    A subtotal counts an order or customer once, however many of its lines fall
    under it.  So that the cube need not tell them apart, they are marked
    before: an order on the first of its categories, a customer, for each
    subtotal, on one of the rows that fall under it.  ``grouped_by`` tells a
    subtotal from a group whose value is NULL.
    """
    named = products.join(categories.select("category_id", F.col("category_name").alias("category")), "category_id", "left")
    lines = (items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
             .join(named.select("product_id", "category"), "product_id", "left")
             .groupBy("order_id", "category").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
             .where("order_id IS NOT NULL")
             .withColumn("_first", F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1))
    placed = with_region(orders, city_regions).select(
        "order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("month"), "region")
    # With a number given, Spark does not merge small parts; each is sorted three times, which takes memory.
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (lines.join(placed, "order_id").groupBy("customer_id", *CUBE_COLUMNS)
            .agg(F.count_if("_first").alias("_orders"), F.count(F.lit(1)).alias("_orders_by_category"),
                 F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
            .repartition(parts, "customer_id"))

    marks = {}  # by subtotal: whether the customer counts on this row
    for i in range(len(CUBE_COLUMNS)):
        turned = CUBE_COLUMNS[i:] + CUBE_COLUMNS[:i]  # the beginnings of all turns are all subsets, and each turn is sorted once
        for size in range(len(turned) if i else len(turned) + 1):
            if size or not i:
                order = turned[size:] or turned
                first = F.row_number().over(Window.partitionBy("customer_id", *turned[:size]).orderBy(*order)) == 1
                marks[",".join(c for c in CUBE_COLUMNS if c in turned[:size]) or "all"] = first & F.col("customer_id").isNotNull()
    rows = rows.select("*", *[mark.alias(f"_{name}") for name, mark in marks.items()])

    level = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in CUBE_COLUMNS])), ",")
    cube = rows.cube(*CUBE_COLUMNS).agg(
        level.alias("grouped_by"), F.sum("_orders").alias("_orders"), F.sum("_orders_by_category").alias("_orders_by_category"),
        *[F.count_if(f"`_{name}`").alias(f"_{name}") for name in marks],
        F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue"))
    return (cube.withColumn("grouped_by", F.when(F.col("grouped_by") == "", "all").otherwise(F.col("grouped_by")))
            .select("grouped_by", *CUBE_COLUMNS,
                    F.when(F.col("grouped_by").contains("category"), F.col("_orders_by_category")).otherwise(F.col("_orders")).alias("total_orders"),
                    F.coalesce(*[F.when(F.col("grouped_by") == name, F.col(f"`_{name}`")) for name in marks]).alias("unique_customers"),
                    "units", "revenue"))


SALES_CUBE_SQL = _sql.current("customer_orders", "order_items", "products", "categories") + f""", {REGIONS_SQL},
rows AS (SELECT o.order_id, o.customer_id, strftime(order_date, '%Y-%m') AS month, r.region, c.category_name AS category, i.quantity, i.subtotal
         FROM order_items_cur i JOIN customer_orders_cur o USING (order_id) LEFT JOIN products_cur p USING (product_id)
         LEFT JOIN categories_cur c USING (category_id) LEFT JOIN regions r ON r.city_key = lower(trim(o.delivery_city)))
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                                 CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'all') AS grouped_by,
       month, region, category, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(subtotal) AS DOUBLE) AS revenue
FROM rows GROUP BY CUBE (month, region, category) HAVING count(*) > 0
"""


# Jobs over a folder of extracts ------------------------------------------------

def regional_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return regional_scorecard(x.current("customer_orders"), x.current("deliveries"), x.raw("city_regions"), x.raw("holidays"))


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return sales_cube(x.current("customer_orders"), x.current("order_items"), x.current("products"), x.current("categories"),
                      x.raw("city_regions"))
