"""Merges replayed row by row in plain Python against the set-based jobs,
plus merge invariants and the cleaning counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from basketflow.operators.merge import upsert
from basketflow.plans import cleaning, loading
from basketflow.sources.extracts import Extracts
from tests.conftest import assert_same_rows, duck, normalize_rows, sort_key

CONTACT = ["phone", "address", "city", "state", "zip_code"]


def replay_customer_merge(rows: list[dict]) -> list[tuple]:
    """The loader's customer merge applied one row at a time in file order."""
    stored: dict[str, dict] = {}
    held: dict[object, str] = {}
    for r in sorted(rows, key=lambda r: (r["extract_date"], r["line_no"])):
        if r["email"] is None or r["first_name"] is None or r["last_name"] is None:
            continue
        if r["email"] in stored:
            stored[r["email"]].update({c: r[c] for c in CONTACT})
            continue
        cid = r["customer_id"]
        if cid is not None and cid in held and held[cid] != r["email"]:
            continue
        stored[r["email"]] = dict(r)
        if cid is not None:
            held[cid] = r["email"]
    cols = ["customer_id", "first_name", "last_name", "email", *CONTACT, "registration_date", "is_active"]
    return [tuple(v[c] for c in cols) for v in stored.values()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_merge_equals_row_by_row_replay(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pq.read_table(os.path.join(data_dir, "customers.parquet")).to_pylist()
    want = normalize_rows(replay_customer_merge(rows))
    got = normalize_rows(loading.merge_customers_job(spark, data_dir).collect())
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_customer_merge_rejects_insert_of_held_id(spark):
    import datetime as dt
    d = dt.date(2025, 1, 1)
    # Made-up customer rows for the test: b@x.in tries to take id 1 (held by
    # a@x.in) and is rejected, then arrives again with the free id 2.
    rows = [
        (1, "A", "One", "a@x.in", "111", None, None, None, None, None, True, d, 1),
        (1, "B", "Two", "b@x.in", "222", None, None, None, None, None, True, d, 2),
        (2, "B", "Two", "b@x.in", "333", None, None, None, None, None, True, d, 3),
        (3, "C", "Three", "c@x.in", "444", None, None, None, None, None, True, d, 4),
        (3, "C", "Three", "c@x.in", None, None, None, None, None, None, False, d, 5),
    ]
    schema = ("customer_id long, first_name string, last_name string, email string, phone string, "
              "address string, city string, state string, zip_code string, registration_date timestamp_ntz, "
              "is_active boolean, extract_date date, line_no long")
    df = spark.createDataFrame(rows, schema)
    got = {r.email: (r.customer_id, r.phone, r.is_active) for r in loading.merge_customers(df).collect()}
    assert got == {"a@x.in": (1, "111", True), "b@x.in": (2, "333", True), "c@x.in": (3, None, True)}


def test_merging_twice_changes_nothing(spark, sf001):
    x = Extracts(spark, sf001)
    raw = x.raw("customer_orders")
    once = loading.merge_orders(raw)
    twice = loading.merge_orders(raw, target=once)
    assert sorted(normalize_rows(once.collect()), key=sort_key) == sorted(
        normalize_rows(twice.collect()), key=sort_key)


def test_upsert_keeps_first_fixed_and_last_updated(spark):
    import datetime as dt
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    # Made-up rows for the test: key 1 arrives three times, the middle one rejected.
    rows = [(1, "first", 10, d1, 1), (1, "second", -1, d1, 2), (1, "third", 30, d2, 1), (2, "only", 5, d1, 3)]
    df = spark.createDataFrame(rows, "k long, fixed string, upd int, extract_date date, line_no long")
    out = {r.k: (r.fixed, r.upd) for r in upsert(df, "k", ["upd"], accept=df.upd >= 0).collect()}
    assert out == {1: ("first", 30), 2: ("only", 5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_counts_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(cleaning.cleaning_counts(Extracts(spark, data_dir)), duck(data_dir),
                     cleaning.CLEAN_RAW_EXTRACTS_SQL)
