"""Branch files: every step against its SQL statement, and records made to break it."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.plans import branches
from basketflow.sources.outputs import read_latest
from tests.conftest import assert_same_rows, duck

JOBS = {
    "parse": (branches.parse_csv_extracts_job, branches.PARSE_CSV_EXTRACTS_SQL),
    "booleans": (branches.infer_booleans_job, branches.INFER_BOOLEANS_SQL),
    "timestamps": (branches.infer_timestamps_job, branches.INFER_TIMESTAMPS_SQL),
    "defaults": (branches.column_defaults_job, branches.COLUMN_DEFAULTS_SQL),
    "stock": (branches.load_branch_stock_job, branches.LOAD_BRANCH_STOCK_SQL),
}
SCHEMA = "file_id long, table_name string, header string, record string, extract_date date, line_no long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_step_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def records(spark, lines, header="a,b,c", table="inventory"):
    """Made-up records for the test, each given twice as a file loaded again would."""
    rows = [(1, table, header, line, dt.date(2026, 1, 1), i) for i, line in enumerate(lines)]
    return branches.parse_records(spark.createDataFrame(rows + rows, SCHEMA))


def test_fields_are_those_of_a_csv_reader(spark):
    random.seed(8)
    texts = ["", "x", " y ", "a,b", 'say "hi"', "two\nlines", '"', "é", "z" * 100_000]
    lines, want = [], []
    for _ in range(200):
        row = random.choices(texts, k=3)
        out = io.StringIO()
        csv.writer(out, quoting=random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]), lineterminator="").writerow(row)
        lines.append(out.getvalue())
        quoted = out.getvalue().startswith('"') and '""' in out.getvalue()
        want.append((row, quoted))
    got = {r.line_no: r for r in records(spark, lines).collect()}
    assert len(got) == len(lines)
    for i, (row, _) in enumerate(want):
        assert got[i].reason is None and [f or "" for f in got[i].fields] == row


def test_missing_values_and_broken_records(spark):
    lines = [',"",x', 'a,b', 'a,b,c,d', 'a,"b,c', 'a,b"",c', '"a"x,b,c', ' "a",b,c', ",,"]
    got = {r.line_no: (r.fields, r.reason) for r in records(spark, lines).collect()}
    assert got[0] == ([None, "", "x"], None) and got[7] == ([None, None, None], None)
    assert [got[i][1] for i in range(1, 7)] == [
        "fewer fields than its header", "more fields than its header", "a quote is not closed",
        "a quote inside a field", "a quote inside a field", "a quote inside a field"]


def test_whole_numbers_and_times(spark):
    texts = ["12", " 12.0 ", "1,200", "n/a", "", None, "12.5", "-3", "99999999999", "2026-02-30", "2026-02-28",
             "2026-02-28T10:11:12.5", "2026-02-28 10:11:12Z", "2026-02-28 25:00:00", "2026-02-28\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", branches.read_whole_number(F.col("t"), "int"), branches.read_timestamp(F.col("t"))).orderBy("i").collect()
    assert [r[1] for r in got[:9]] == [12, 12, None, None, None, None, None, -3, None]
    day = dt.datetime(2026, 2, 28)
    assert [r[2] for r in got[9:]] == [None, day, day.replace(hour=10, minute=11, second=12, microsecond=500_000), None, None, None]


def test_stock_load_stores_rejects_and_can_be_repeated(spark, sf001):
    out = tempfile.mkdtemp(prefix="stock-")
    first = sorted(map(str, branches.load_branch_stock_job(spark, sf001, out).collect()))
    rejected = read_latest(spark, f"{out}/rejected")
    assert {"no readable quantity", "fewer fields than its header"} <= {r.reason for r in rejected.select("reason").distinct().collect()}
    assert sorted(map(str, branches.load_branch_stock_job(spark, sf001, out).collect())) == first
