"""Stock allocation, courier demand, delivery times and unified customers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketflow.operators.ranking import running_total
from basketflow.plans import fulfilment
from basketflow.sources.extracts import Extracts


def test_running_total_of_a_key_over_many_partitions(spark):
    """One key holds most rows and so lies in several partitions; NULL is a key too."""
    rows = [(None if i % 10 == 0 else "hot" if i % 10 < 9 else f"k{i}", i, i % 7 - 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    sums, want = {}, {}
    for k, i, v in rows:
        want[i] = sums[k] = sums.get(k, 0) + v
    got = running_total(df, ["k"], [F.col("i")], "v", "total", partitions=13)
    assert got.columns == ["k", "i", "v", "total"]
    assert {r.i: r.total for r in got.collect()} == want


def test_trips_over_midnight(spark):
    """Times made up for the test: one trip over two nights, one that ends at midnight, one that starts as another ends."""
    def at(day, hour):
        return dt.datetime(2026, 5, day, hour)
    trips = [(1, 1, at(1, 20), at(3, 2)), (2, 1, at(1, 22), at(2, 0)), (3, 1, at(2, 5), at(2, 7)), (4, 1, at(2, 7), at(2, 8)), (5, 1, at(2, 9), at(2, 9))]
    deliveries = spark.createDataFrame(trips, "delivery_id long, order_id long, pickup_time timestamp_ntz, actual_delivery_time timestamp_ntz")
    orders = spark.createDataFrame([(1, " Tallis\t")], "order_id long, delivery_city string")
    got = sorted(tuple(r) for r in fulfilment.courier_demand(deliveries, orders).collect())
    assert got == [("tallis", dt.date(2026, 5, 1), 2, 2, at(1, 22)), ("tallis", dt.date(2026, 5, 2), 3, 2, at(2, 5)),
                   ("tallis", dt.date(2026, 5, 3), 1, 1, at(3, 0))]


def test_eta_is_closer_than_the_plan(spark):
    x = Extracts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    deliveries = x.current("deliveries")
    actual = F.expr("timestampdiff(SECOND, pickup_time, actual_delivery_time) / 60")
    known = deliveries.where("delivery_status = 'delivered' AND actual_delivery_time >= pickup_time").select("delivery_id", actual.alias("actual"))
    planned, predicted, n = (fulfilment.delivery_eta(deliveries).join(known, "delivery_id").where("planned_minutes IS NOT NULL")
                             .agg(F.avg(F.abs(F.col("planned_minutes") - F.col("actual"))),
                                  F.avg(F.abs(F.col("predicted_minutes") - F.col("actual"))), F.count("*")).first())
    assert n >= 1000 and predicted < 0.95 * planned


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eta_knows_nothing_of_what_comes_later(spark, folder):
    deliveries = Extracts(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).current("deliveries")
    later = F.col("pickup_time") >= F.lit(dt.date(2026, 6, 1))
    hidden = deliveries.withColumns({
        "actual_delivery_time": F.when(~later, F.col("actual_delivery_time")), "delivery_status": F.when(~later, F.col("delivery_status"))})
    seen, unseen, nothing = (sorted((tuple(r) for r in fulfilment.delivery_eta(d).collect()), key=str)
                             for d in (deliveries, hidden, deliveries.where(later)))
    assert seen == unseen and len(nothing) == len(seen)
    assert all(r[2] is not None and r[2] >= 0 for r in seen + nothing)
