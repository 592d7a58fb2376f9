"""Column rules and loader steps on small rows the tests build, odd ones included."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from basketflow.functions import rules
from basketflow.operators.history import scd2_apply, scd2_history
from basketflow.plans import cleaning, loading
from basketflow.sources.extracts import read_with_fallback


def test_title_case_by_letter_runs(spark):
    # Made-up names for the test: brackets, apostrophes, accents, digits, tabs.
    names = ["tea (green)", "o'hara", "ÉCOLE-du nord", "mcDONALD's 2x", "\tanna", "", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(rules.title_case_runs("s")).collect()]
    assert got == ["Tea (Green)", "O'Hara", "École-Du Nord", "Mcdonald'S 2X", "\tAnna", "", None]


def test_email_normalisation_and_pattern(spark):
    # Made-up addresses for the test.
    rows = [(1, "  Alice@Example.COM\t"), (2, "bob+tag@x.in"), (3, "no-at-sign.in"), (4, None),
            (5, "ünï@dömain.de"), (6, "a@b.c")]
    schema = ("customer_id long, email string")
    df = spark.createDataFrame(rows, schema)
    base = {c: None for c in ["first_name", "last_name", "phone", "address", "city", "state", "zip_code",
                              "registration_date", "is_active"]}
    full = df.select("customer_id", *[F.lit(v).alias(c) for c, v in base.items()], "email",
                     F.lit(dt.date(2025, 1, 1)).alias("extract_date"), F.col("customer_id").alias("line_no"))
    full = full.withColumn("registration_date", F.col("registration_date").cast("timestamp_ntz")) \
        .withColumn("is_active", F.col("is_active").cast("boolean")) \
        .select("customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
                "zip_code", "registration_date", "is_active", "extract_date", "line_no")
    for c in ["first_name", "last_name", "phone", "address", "city", "state", "zip_code"]:
        full = full.withColumn(c, F.col(c).cast("string"))
    out = {r.customer_id: (r.email, r.phone, r.city, r.is_active)
           for r in cleaning.clean_customers(full).collect()}
    assert out == {1: ("alice@example.com", "", "Unknown", True), 5: ("ünï@dömain.de", "", "Unknown", True),
                   6: ("a@b.c", "", "Unknown", True)}


def test_tier_stock_and_on_time_rules(spark):
    df = spark.createDataFrame([(50000.01, 0, 10), (50000.0, 5, 5), (10000.0, 6, 5), (None, None, 5)],
                               "v double, a int, r int")
    got = df.select(rules.spend_tier("v"), rules.stock_status("a", "r")).collect()
    assert [tuple(r) for r in got] == [("Premium", "OUT_OF_STOCK"), ("Gold", "LOW_STOCK"),
                                       ("Bronze", "SUFFICIENT"), ("Bronze", "SUFFICIENT")]
    t = spark.sql("SELECT timestamp_ntz'2025-03-09 01:30:00' AS p, timestamp_ntz'2025-03-09 03:40:30' AS a, "
                  "timestamp_ntz'2025-03-09 03:40:30' AS e, CAST(NULL AS timestamp_ntz) AS n")
    row = t.select(rules.minutes_between("p", "a").alias("m"), rules.whole_minutes("a", "p").alias("w"),
                   rules.is_on_time("a", "e").alias("ok"), rules.is_on_time("n", "e").alias("late")).first()
    assert (row.m, row.w, row.ok, row.late) == (130.5, -130, True, False)


def test_whole_days_truncate_toward_zero(spark):
    t = spark.sql("SELECT timestamp_ntz'2026-06-29 15:00:00' AS last, timestamp_ntz'2026-07-03 12:00:00' AS fut")
    as_of = rules.as_of_ts(dt.datetime(2026, 7, 1))
    row = t.select(rules.whole_days("last", as_of).alias("d"), rules.whole_days("fut", as_of).alias("f"),
                   rules.calendar_days("last", F.to_date(as_of)).alias("c")).first()
    assert (row.d, row.f, row.c) == (1, -2, 2)


def test_read_with_fallback(spark, sf001):
    empty = tempfile.mkdtemp(prefix="no-clean-")
    df = read_with_fallback(spark, "categories", empty, sf001)
    assert df.count() == 16


def test_snapshot_apply_matches_history(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    # Made-up dimension rows for the test: key 1 changes, key 2 stays, key 3 is new.
    first = spark.createDataFrame([(1, "a", d1, 1), (2, "b", d1, 2)], "k long, v string, extract_date date, line_no long")
    second = spark.createDataFrame([(1, "z", d2, 1), (2, "b", d2, 2), (3, "c", d2, 3)],
                                   "k long, v string, extract_date date, line_no long")

    def key(k, e):
        return F.xxhash64(k, e)
    dim = scd2_history(first, "k", ["v"]).withColumn("sk", key(F.col("k"), F.col("effective_date")))
    dim = dim.select("sk", "k", "v", "effective_date", "expiry_date", "is_current")
    applied = scd2_apply(dim, second.drop("extract_date", "line_no"), "k", ["v"], d2, "sk", key)
    whole = scd2_history(first.unionByName(second), "k", ["v"])
    got = sorted((r.k, r.v, r.effective_date, r.expiry_date, r.is_current) for r in applied.collect())
    want = sorted((r.k, r.v, r.effective_date, r.expiry_date, r.is_current) for r in whole.collect())
    assert got == want
