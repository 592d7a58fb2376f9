"""Demand per product for the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.extracts import Extracts

FORECAST_START = dt.date(2026, 6, 1)
FORECAST_DAYS = 30
#: A day's sales weigh half as much as those of a day this much later.
HALF_LIFE_DAYS = 90


def demand_forecast(orders: DataFrame, items: DataFrame, start: dt.date = FORECAST_START, days: int = FORECAST_DAYS,
                    half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Units of each product in the ``days`` from ``start``, from orders before it.

    A product's last month is mostly chance.  Its share of all units, averaged
    over the past with more weight on recent days, is steadier; times the units
    of all products that the trend of the last two months leads to, it is the
    forecast.  ``previous_units`` are those of the last ``days``.
    """
    first = F.lit(start)
    dated = orders.where(F.col("order_date") < first).select("order_id", F.datediff(first, F.to_date("order_date")).alias("age"))
    sold = items.where("quantity > 0").join(dated, "order_id").groupBy("product_id", "age").agg(F.sum("quantity").alias("units"))
    weight = F.pow(F.lit(0.5), F.col("age") / half_life)
    recent, earlier = F.col("age") <= days, F.col("age").between(days + 1, 2 * days)
    products = sold.groupBy("product_id").agg(
        F.sum(F.when(recent, F.col("units")).otherwise(0)).alias("previous_units"),
        F.sum(F.when(earlier, F.col("units")).otherwise(0)).alias("_earlier"), F.sum(weight * F.col("units")).alias("_weighted"))
    total = products.agg(F.sum("previous_units").alias("_last"), F.sum("_earlier").alias("_before"), F.sum("_weighted").alias("_all"))
    # A month-to-month change of the whole shop goes on by half of it, within a factor of two.
    growth = F.least(F.greatest(F.sqrt(F.coalesce(F.try_divide(F.col("_last"), F.col("_before")), F.lit(1.0))), F.lit(0.5)), F.lit(2.0))
    return (products.join(F.broadcast(total))  # one row
            .select("product_id", "previous_units",
                    F.round(F.col("_weighted") / F.col("_all") * F.col("_last") * growth, 6).alias("predicted_units")))


# Jobs over a folder of extracts ------------------------------------------------

def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return demand_forecast(x.current("customer_orders"), x.current("order_items"))
