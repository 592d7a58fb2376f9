"""Orders followed from the message to the door, over two streams.

The order monitor stores every accepted message; a second stream stores the
delivery updates as they arrive.  Each resumes at its own checkpoint after a
stop and stores a row once.  They meet in what both have stored so far, so it
makes no difference which is ahead or how late a message or update comes, and
no state has to be kept in memory or given up after a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.rules import minutes_between
from basketflow.operators.versions import latest_version
from basketflow.plans import _sql
from basketflow.sources.schemas import DELIVERIES
from basketflow.streaming import events
from basketflow.streaming.monitor import monitor_for, output_for_files, read_files_as_stream, stream_base

UPDATE_COLUMNS = ["delivery_id", "order_id", "pickup_time", "actual_delivery_time", "delivery_status", "extract_date", "line_no"]


def store_delivery_updates(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           file_name: str = "deliveries.parquet") -> DataFrame:
    """Store the delivery updates that are new in ``source``, then return all stored ones."""
    updates = read_files_as_stream(spark, source, file_name, DELIVERIES).select(*UPDATE_COLUMNS)
    (updates.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(out_dir).awaitTermination())
    return spark.read.schema(updates.schema).parquet(out_dir)


def order_to_door(accepted: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order in the topic: when it was placed, first picked up and delivered.

    An order's first message gives its time, so messages sent again change
    nothing.  Of each delivery the latest update counts; deliveries are summed up
    per order before they meet the messages.
    """
    placed = (accepted.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.min_by("event_time", F.struct(*events.LOG_ORDER)).alias("order_time")))
    delivered = F.when(F.col("delivery_status") == "delivered", F.col("actual_delivery_time"))
    attempts = latest_version(updates, "delivery_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("pickup_time").alias("first_pickup"), F.min(delivered).alias("delivered_time"))
    return (placed.join(attempts, "order_id", "left")
            .select("order_id", "order_time", F.coalesce("attempts", F.lit(0)).alias("attempts"), "first_pickup", "delivered_time",
                    minutes_between("order_time", "delivered_time").alias("minutes_to_door")))


ORDER_TO_DOOR_SQL = _sql.current("deliveries") + f""", {events.ACCEPTED_SQL},
first AS (SELECT order_id, event_time AS order_time FROM ev WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_time, partition_id, log_offset) = 1),
tries AS (SELECT order_id, count(*) AS attempts, min(pickup_time) AS first_pickup,
                 min(actual_delivery_time) FILTER (delivery_status = 'delivered') AS delivered_time FROM deliveries_cur GROUP BY 1)
SELECT order_id, order_time, coalesce(attempts, 0) AS attempts, first_pickup, delivered_time,
       epoch_us(delivered_time - order_time) / 60e6 AS minutes_to_door
FROM first LEFT JOIN tries USING (order_id)
"""


# Jobs over a folder of extracts ------------------------------------------------

def order_to_door_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in what is new in both streams, then return every order's way so far."""
    folder = output_for_files(spark, stream_base(spark, "delivery_updates", data_dir), f"{data_dir.rstrip('/')}/deliveries.parquet")
    updates = store_delivery_updates(spark, data_dir, f"{folder}/out", f"{folder}/checkpoint")
    return order_to_door(monitor_for(spark, data_dir).events(), updates)
