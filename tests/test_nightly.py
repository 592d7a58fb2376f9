"""The operational store: its log against SQL and a row-by-row replay, nights
one after another, repeated nights and loads that stop half way."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketflow.plans import loading, nightly
from basketflow.sources.extracts import Extracts
from basketflow.sources.schemas import EXTRACTS
from tests.conftest import assert_same_rows, duck


def rows(df):
    return sorted(map(str, df.collect()))


def replay_customers(path: str) -> list[tuple]:
    """Night by night counts of the customer merge, one row at a time."""
    stored, held, nights = set(), {}, {}
    for r in sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["extract_date"], r["line_no"])):
        night = nights.setdefault(r["extract_date"], [0, 0, 0, 0, 0, 0])
        night[0] += 1
        if None in (r["email"], r["first_name"], r["last_name"]):
            night[1] += 1
        elif r["email"] in stored:
            night[3] += 1
        elif held.get(r["customer_id"], r["email"]) != r["email"]:
            night[1] += 1
        else:
            stored.add(r["email"])
            if r["customer_id"] is not None:
                held[r["customer_id"]] = r["email"]
            night[2] += 1
        night[5] = len(stored)
    return [("customers", day, *counts) for day, counts in nights.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_and_tables(spark, folder):
    data_dir, store = os.path.join(os.environ["TEST_DATA_DIR"], folder), tempfile.mkdtemp(prefix="store-")
    log = nightly.incremental_load(spark, data_dir, store)
    assert_same_rows(log.where("table_name != 'customers'"), duck(data_dir), nightly.INCREMENTAL_LOAD_SQL)
    got = sorted(tuple(r) for r in log.where("table_name = 'customers'").collect())
    assert got == sorted(replay_customers(f"{data_dir}/customers.parquet"))
    extracts = Extracts(spark, data_dir)
    for table, merge in loading.MERGES.items():
        assert rows(nightly.stored_table(spark, store, table)) == rows(merge(extracts.raw(table))), table


def test_nights_in_turn_repeated_and_stopped(spark, monkeypatch):
    """Three loads of some nights each, the second stopped before its log, equal one load of all."""
    whole = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    extracts, store, arrived = Extracts(spark, whole), tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="nights-")
    monkeypatch.setattr(nightly, "MAX_PARTS", 2)
    expected = rows(nightly.incremental_load(spark, whole, tempfile.mkdtemp(prefix="store-")))
    for number, until in enumerate(["2025-06-01", "2026-01-01", "2026-05-01", "2030-01-01"]):
        for table in EXTRACTS:
            extracts.raw(table).where(F.col("extract_date") < until).write.parquet(f"{arrived}/{number}/{table}.parquet")
        before = rows(nightly.load_log(spark, store))
        if number == 1:
            with monkeypatch.context() as patch:
                real = nightly.write_run

                def stop(df, base, *args, **kwargs):
                    if base.endswith("/log"):
                        raise RuntimeError("stopped before the log")
                    return real(df, base, *args, **kwargs)
                patch.setattr(nightly, "write_run", stop)
                with pytest.raises(RuntimeError):
                    nightly.incremental_load(spark, f"{arrived}/{number}", store)
            assert rows(nightly.load_log(spark, store)) == before
        log = rows(nightly.incremental_load(spark, f"{arrived}/{number}", store))
        assert rows(nightly.incremental_load(spark, f"{arrived}/{number}", store)) == log
    assert log == expected
    for table in ("customers", "customer_orders", "categories"):
        assert rows(nightly.stored_table(spark, store, table)) == rows(loading.MERGES[table](extracts.raw(table))), table
