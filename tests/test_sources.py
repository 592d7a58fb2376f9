"""Readers and writers: CSV and Parquet round trips, declared schemas."""

from __future__ import annotations

import tempfile

from basketflow.sources.extracts import (
    Extracts, materialize, read_csv, read_table, register_tables, write_csv,
)
from basketflow.sources.schemas import CUSTOMERS
from tests.conftest import normalize_rows, sort_key


def test_csv_round_trip_keeps_text_and_types(spark, odd_dir):
    raw = Extracts(spark, odd_dir).raw("customers")
    out = tempfile.mkdtemp(prefix="csv-") + "/customers"
    back = read_csv(spark, write_csv(raw, out), CUSTOMERS)
    assert back.schema == raw.schema
    # Empty strings and NULLs are both written as empty fields in CSV, so the
    # comparison treats them alike; everything else must come back as it was.
    def rows(df):
        return sorted((tuple("" if v is None else v for v in r) for r in normalize_rows(df.collect())),
                      key=sort_key)
    assert rows(back) == rows(raw)


def test_inferred_csv_reading_and_null_tokens(spark):
    # Made-up rows for the test: a phone with a leading + and an NA token.
    path = tempfile.mkdtemp(prefix="csv-in-") + "/x.csv"
    with open(path, "w") as f:
        f.write('id,phone,note\n1,+911234,"said ""hi"""\n2,NA,plain\n')
    df = read_csv(spark, path, null_values=["NA"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0][2] == 'said "hi"' and rows[1][1] is None


def test_materialize_supersedes_without_deleting(spark, sf001):
    from basketflow.sources.outputs import committed_runs, read_latest
    cats = Extracts(spark, sf001).current("categories")
    path = tempfile.mkdtemp(prefix="mat-") + "/snap"
    first = materialize(cats, path).count()
    second = materialize(cats.limit(3), path).count()
    assert (first, second) == (16, 3)
    assert read_latest(spark, path).count() == 3
    runs = committed_runs(spark, path)
    assert len(runs) == 2 and read_table(spark, runs[0], "parquet").count() == 16


def test_register_tables(spark, sf001):
    cats = Extracts(spark, sf001).current("categories")
    register_tables(spark, {"cats_view": cats})
    assert spark.sql("SELECT count(*) FROM cats_view").first()[0] == 16
