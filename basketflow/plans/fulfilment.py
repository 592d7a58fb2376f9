"""Getting orders out of the door: stock for waiting orders, couriers to staff and delivery times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.rules import minutes_between, strip_ws
from basketflow.operators.ranking import running_total
from basketflow.plans import _sql
from basketflow.sources.extracts import Extracts

WAITING = ("pending", "confirmed", "processing")


def allocate_stock(orders: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Share each product's stock out to the lines of waiting orders, oldest order first.

    A line gets what those before it leave, perhaps a part of its quantity.
    Undated orders come last.  An order is complete when no line runs short.
    """
    waiting = orders.where(F.col("order_status").isin(*WAITING)).select("order_id", "order_date")
    lines = items.where("quantity > 0").select("order_item_id", "order_id", "product_id", "quantity").join(waiting, "order_id")
    stock = inventory.groupBy("product_id").agg(
        F.sum(F.greatest(F.coalesce("quantity_available", F.lit(0)), F.lit(0))).alias("stock"))
    queue = [F.col("order_date").asc_nulls_last(), F.col("order_id"), F.col("order_item_id")]
    left = F.coalesce("stock", F.lit(0)) - (F.col("asked") - F.col("quantity"))
    served = (running_total(lines, ["product_id"], queue, "quantity", "asked").join(stock, "product_id", "left")
              .withColumn("allocated", F.greatest(F.least("quantity", left), F.lit(0)).cast("int"))
              .withColumn("missing", F.col("quantity") - F.col("allocated")))
    return served.select("order_item_id", "order_id", "product_id", "quantity", "allocated", "missing",
                         F.expr("max(missing) OVER (PARTITION BY order_id) = 0").alias("order_complete"))


ALLOCATE_STOCK_SQL = _sql.current("customer_orders", "order_items", "inventory") + """
, stock AS (SELECT product_id, sum(greatest(coalesce(quantity_available, 0), 0)) AS stock FROM inventory_cur GROUP BY 1),
asked AS (SELECT i.*, coalesce(s.stock, 0) - coalesce(sum(quantity) OVER (PARTITION BY i.product_id ORDER BY order_date NULLS LAST, order_id, order_item_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS remaining
          FROM order_items_cur i JOIN customer_orders_cur o USING (order_id) LEFT JOIN stock s ON s.product_id = i.product_id
          WHERE quantity > 0 AND order_status IN ('pending', 'confirmed', 'processing')),
served AS (SELECT *, CAST(greatest(least(quantity, remaining), 0) AS INT) AS allocated FROM asked)
SELECT order_item_id, order_id, product_id, quantity, allocated, quantity - allocated AS missing,
       bool_and(quantity = allocated) OVER (PARTITION BY order_id) AS order_complete
FROM served
"""


def courier_demand(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Per city and day: deliveries under way, the most at one moment, and when that was first reached.

    Every pickup adds one to those under way and every arrival takes one off,
    so the running total over the moments of a day is how many are under way.
    Deliveries begun on an earlier day are counted by their first and last day
    before they are spread over the days between, and open the day at midnight.
    """
    start, end = F.col("pickup_time"), F.col("actual_delivery_time")
    trips = (deliveries.where(end > start)
             .join(orders.select("order_id", F.lower(strip_ws("delivery_city")).alias("city")), "order_id")
             .select("city", start.alias("start"), end.alias("end"), F.to_date(start).alias("first_day"),
                     F.to_date(end - F.expr("INTERVAL '0.000001' SECOND")).alias("last_day")))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    pickups = trips.select("city", F.col("first_day").alias("day"), F.col("start").alias("moment"), one.alias("change"), one.alias("seen"))
    # One that arrives at midnight is not under way on the new day.
    arrivals = trips.where(F.to_date("end") == F.col("last_day")).select("city", "last_day", "end", -one, none)
    carried = (trips.where("last_day > first_day").groupBy("city", "first_day", "last_day").agg(F.count(F.lit(1)).alias("n"))
               .select("city", F.explode(F.sequence(F.date_add("first_day", 1), "last_day")).alias("day"), "n")
               .select("city", "day", F.col("day").cast("timestamp_ntz"), "n", "n"))
    moments = (pickups.union(arrivals).union(carried).groupBy("city", "day", "moment")
               .agg(F.sum("change").alias("change"), F.sum("seen").alias("seen")))
    return (running_total(moments, ["city", "day"], [F.col("moment")], "change", "under_way").groupBy("city", "day")
            .agg(F.sum("seen").alias("deliveries"), F.max("under_way").alias("peak"),
                 F.min_by("moment", F.struct(-F.col("under_way"), F.col("moment"))).alias("peak_time")))


COURIER_DEMAND_SQL = _sql.current("deliveries", "customer_orders") + r"""
, trips AS (SELECT regexp_replace(lower(delivery_city), '^\s+|\s+$', '', 'g') AS city, pickup_time AS s, actual_delivery_time AS e
            FROM deliveries_cur JOIN customer_orders_cur USING (order_id) WHERE actual_delivery_time > pickup_time),
days AS (SELECT city, s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight FROM trips),
spans AS (SELECT city, midnight, greatest(s, midnight) AS s, e FROM days),
moments AS (SELECT m.city, m.midnight, m.s, count(*) AS n
            FROM (SELECT DISTINCT city, midnight, s FROM spans) m
            JOIN spans o ON o.city IS NOT DISTINCT FROM m.city AND o.midnight = m.midnight AND o.s <= m.s AND m.s < o.e GROUP BY ALL),
totals AS (SELECT city, midnight, count(*) AS deliveries FROM spans GROUP BY ALL)
SELECT m.city, CAST(m.midnight AS DATE) AS day, t.deliveries, m.n AS peak, m.s AS peak_time
FROM moments m JOIN totals t ON t.city IS NOT DISTINCT FROM m.city AND t.midnight = m.midnight
QUALIFY row_number() OVER (PARTITION BY m.city, m.midnight ORDER BY m.n DESC, m.s) = 1
"""

ETA_START = dt.date(2026, 6, 1)
ETA_DAYS = 30
#: A courier's own delay counts as much as that of all once they have made this many deliveries.
COURIER_WEIGHT = 500
#: Delays and durations beyond this many minutes are clerical errors; they count as this many.
LONGEST_MINUTES = 360


def delivery_eta(deliveries: DataFrame, start: dt.date = ETA_START, days: int = ETA_DAYS,
                 courier_weight: float = COURIER_WEIGHT) -> DataFrame:
    """Minutes from pickup to the door, planned and predicted, for pickups in the ``days`` from ``start``.

    Plans are late by about the same time whatever the distance or hour.  The
    prediction is the plan plus the median delay of deliveries picked up before
    ``start``, moved towards the courier's own median the more they have
    delivered.  Without a plan it is the median duration; without any past
    delivery it is the plan, or 0.  Medians are taken from counts per minute.
    """
    first, after = F.lit(start), F.date_add(F.lit(start), days)
    planned = minutes_between("pickup_time", "estimated_delivery_time")
    past = (deliveries.where((F.col("pickup_time") < first) & (F.col("delivery_status") == "delivered")
                             & (F.col("actual_delivery_time") >= F.col("pickup_time")))
            .select("personnel_id", planned.alias("planned"), minutes_between("pickup_time", "actual_delivery_time").alias("actual")))

    def minute(value):
        return F.greatest(F.least(F.round(value), F.lit(LONGEST_MINUTES)), F.lit(-LONGEST_MINUTES)).cast("int")

    late = (past.where("planned IS NOT NULL").groupBy("personnel_id", minute(F.col("actual") - F.col("planned")).alias("delay"))
            .agg(F.count(F.lit(1)).alias("n")))
    overall = late.groupBy("delay").agg(F.sum("n").alias("n")).agg(F.expr("percentile(delay, 0.5, n)").alias("delay"))
    duration = (past.groupBy(minute(F.col("actual")).alias("actual")).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.expr("percentile(actual, 0.5, n)").alias("duration")))
    couriers = late.groupBy("personnel_id").agg(F.expr("percentile(delay, 0.5, n)").alias("own_delay"), F.sum("n").alias("made"))
    trust = F.coalesce(F.col("made") / (F.col("made") + courier_weight), F.lit(0.0))
    delay = F.col("delay") + trust * (F.coalesce("own_delay", "delay") - F.col("delay"))
    predicted = F.coalesce(F.col("planned_minutes") + F.coalesce(delay, F.lit(0.0)), "duration", F.lit(0.0))
    return (deliveries.where((F.col("pickup_time") >= first) & (F.col("pickup_time") < after))
            .select("delivery_id", "personnel_id", planned.alias("planned_minutes"))
            .join(couriers, "personnel_id", "left").join(F.broadcast(overall.join(F.broadcast(duration))))  # one row
            .select("delivery_id", "planned_minutes", F.greatest(predicted, F.lit(0.0)).alias("predicted_minutes")))


# Jobs over a folder of extracts ------------------------------------------------

def allocate_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return allocate_stock(x.current("customer_orders"), x.current("order_items"), x.current("inventory"))


def courier_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return courier_demand(x.current("deliveries"), x.current("customer_orders"))


def delivery_eta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_eta(Extracts(spark, data_dir).current("deliveries"))
