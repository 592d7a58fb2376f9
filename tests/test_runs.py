"""Nightly runs and the warehouse build: their counts agree with the single
queries, written outputs are complete, and a rerun changes nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketflow.plans import loading
from basketflow.plans import warehouse
from basketflow.sources.outputs import latest_run, read_latest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_star_schema_counts_match_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="star-")
    got = {r.table_name: r.row_count for r in warehouse.build_star_schema(spark, sf001, out).collect()}
    singles = {
        "dim_customer": warehouse.dim_customer_job, "dim_product": warehouse.dim_product_job,
        "dim_location": warehouse.dim_location_job, "dim_delivery_personnel": warehouse.dim_delivery_personnel_job,
        "fact_orders": warehouse.fact_orders_job, "fact_deliveries": warehouse.fact_deliveries_job,
        "mv_top_products": warehouse.mv_top_products_job, "mv_monthly_sales": warehouse.mv_monthly_sales_job,
        "mv_customer_segments": warehouse.mv_customer_segments_job,
        "mv_delivery_performance": warehouse.mv_delivery_performance_job,
    }
    assert set(got) == set(singles) | {"dim_date"}
    assert got["dim_date"] == 1096
    for name, job in singles.items():
        assert got[name] == job(spark, sf001).count(), name
    fact_run = latest_run(spark, f"{out}/fact_orders").replace("file:", "")
    months = [p for p in os.listdir(fact_run) if p.startswith("month_key=")]
    assert len(months) > 12
    again = {r.table_name: r.row_count for r in warehouse.build_star_schema(spark, sf001, out).collect()}
    assert again == got


def test_star_schema_reads_lines_once_and_no_table_to_count_it(spark, sf001, monkeypatch):
    kept, whole = [], warehouse.fact_orders
    monkeypatch.setattr(warehouse, "fact_orders", lambda orders, items, *dims: kept.append(items.storageLevel) or whole(orders, items, *dims))
    built = warehouse.build_star_schema(spark, sf001, tempfile.mkdtemp(prefix="star-once-"))
    assert [level.useDisk for level in kept] == [True]
    assert built.inputFiles() == []


def test_star_schema_counts_empty_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="star-empty-")
    for name in os.listdir(sf001):
        table = os.path.join(sf001, name)
        if name in ("products.parquet", "delivery_personnel.parquet"):
            pq.write_table(pq.read_table(table).slice(0, 0), os.path.join(folder, name))
        else:
            os.symlink(table, os.path.join(folder, name))
    got = {r.table_name: r.row_count for r in warehouse.build_star_schema(spark, folder, os.path.join(folder, "out")).collect()}
    assert {name for name, rows in got.items() if not rows} == {
        "dim_product", "dim_delivery_personnel", "mv_top_products", "mv_delivery_performance"}


def test_constraint_check_writes_accepted_and_rejected_apart(spark, sf001):
    out = tempfile.mkdtemp(prefix="constraints-")
    verdicts = loading.order_constraint_check_job(spark, sf001, out)
    stored = read_latest(spark, out)
    assert stored.count() == verdicts.count()
    rejected = stored.where(~F.col("accepted").cast("boolean"))
    assert rejected.where(F.size("violations") == 0).count() == 0


def test_concurrent_steps_return_by_name_and_raise_failures():
    from basketflow.session import run_concurrently
    assert run_concurrently({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}

    def boom():
        raise ValueError("step failed")
    import pytest
    with pytest.raises(ValueError):
        run_concurrently({"ok": lambda: 1, "bad": boom})


def test_incremental_star_schema_keeps_dimensions(spark, sf001):
    from basketflow.sources.outputs import read_latest
    out = tempfile.mkdtemp(prefix="star-inc-")
    first = {r.table_name: r.row_count for r in warehouse.build_star_schema(spark, sf001, out).collect()}
    dims = {n: sorted(tuple(r) for r in read_latest(spark, f"{out}/{n}").collect())
            for n in ("dim_customer", "dim_product", "dim_delivery_personnel")}
    again = {r.table_name: r.row_count
             for r in warehouse.build_star_schema(spark, sf001, out, incremental=True).collect()}
    assert again == first
    for n, rows in dims.items():
        assert sorted(tuple(r) for r in read_latest(spark, f"{out}/{n}").collect()) == rows


def test_incremental_star_schema_takes_rows_that_came_late(spark):
    """Rows come late on the last day that was read, then on an earlier day; no version is missed."""
    whole, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="star-late-")
    for name in os.listdir(whole):
        if name != "products.parquet":
            os.symlink(os.path.join(whole, name), os.path.join(folder, name))
    products = pq.read_table(os.path.join(whole, "products.parquet")).sort_by([("extract_date", "ascending"), ("line_no", "ascending")])
    days = products["extract_date"].to_pylist()
    day = max(d for d in set(days) if days.count(d) > 1)
    products, last = products.slice(0, sum(d <= day for d in days)), days.count(day)
    out = os.path.join(folder, "out")
    for rows in (products.slice(9, products.num_rows - 9 - last // 2), products.slice(9), products):
        pq.write_table(rows, os.path.join(folder, "products.parquet"))
        warehouse.build_star_schema(spark, folder, out, incremental=True)
        got = sorted(map(str, read_latest(spark, f"{out}/dim_product").collect()))
        assert got == sorted(map(str, warehouse.dim_product_job(spark, folder).collect()))
