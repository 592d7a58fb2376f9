"""The operational store: tables that take each night's extracts as they come.

A load reads only the nights after the last one loaded.  Per table it writes a
*part*, one row for each key that the nights touch, and never rewrites what is
stored: reading a table merges its parts by key.  When a table has many parts,
the load merges them into one.

The load log names the parts of every table.  It is written last, as one
folder, so a load either counts with all its tables or not at all: after a stop
the next load starts from the last complete one, and parts that no log names
are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.merge import upsert
from basketflow.operators.versions import FILE_ORDER
from basketflow.plans.loading import MERGE_RULES, settle_customer_inserts
from basketflow.session import output_dir, run_concurrently
from basketflow.sources.extracts import Extracts
from basketflow.sources.outputs import latest_run, new_run_id, read_latest, write_run
from basketflow.sources.schemas import EXTRACTS, business_columns

MAX_PARTS = 30
LOG_COLUMNS = ["table_name", "extract_date", "rows_read", "rejected", "inserted", "updated", "ignored", "stored_rows"]
LOG_SCHEMA = "table_name string, extract_date date, " + ", ".join(f"{c} bigint" for c in LOG_COLUMNS[2:]) + ", parts array<string>"


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per table and loaded night, with the ``parts`` of its table."""
    log = f"{store.rstrip('/')}/log"
    return spark.createDataFrame([], LOG_SCHEMA) if latest_run(spark, log) is None else read_latest(spark, log)


def _merged(spark: SparkSession, table: str, parts: list[str]) -> DataFrame | None:
    """The rows of a table's parts, the newest values of each key."""
    if not parts:
        return None
    rule = MERGE_RULES[table]
    rows = reduce(DataFrame.union, [spark.read.parquet(p).select(*business_columns(table), F.lit(i).alias("_part"))
                                    for i, p in enumerate(parts)])
    return rows.drop("_part") if len(parts) == 1 else upsert(rows, rule.key, rule.updates, order=["_part"])


def stored_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store after the last complete load."""
    found = load_log(spark, store).where(F.col("table_name") == table).select("parts").first()
    merged = _merged(spark, table, list(found.parts) if found else [])
    return merged if merged is not None else spark.createDataFrame([], EXTRACTS[table][0]).select(*business_columns(table))


def _accepted(table: str, rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows that have an effect.  An email's first ones may have none, when
    another stored email holds their customer id."""
    valid = rows.where(MERGE_RULES[table].accept)
    if table != "customers":
        return valid
    placed = valid.select("email", "customer_id", F.struct(F.lit(1).alias("b"), *FILE_ORDER).alias("_pos"))
    if stored is not None:
        before = F.struct(F.lit(0).alias("b"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in FILE_ORDER])
        placed = stored.select("email", "customer_id", before.alias("_pos")).union(placed)
    return (valid.join(settle_customer_inserts(placed), "email")
            .where(F.struct(F.lit(1).alias("b"), *FILE_ORDER) >= F.col("_ins")).select(*rows.columns))


def _load_table(extracts: Extracts, store: str, table: str, log: DataFrame) -> DataFrame | None:
    """Write the part of a table's new nights; returns the table's whole log, None without new nights."""
    spark, rule = extracts.spark, MERGE_RULES[table]
    own = log.where(F.col("table_name") == table)
    last = own.agg(F.max("extract_date").alias("night"), F.max("stored_rows").alias("rows"), F.first("parts").alias("parts")).first()
    rows = extracts.raw(table)
    if last.night is not None:
        rows = rows.where(F.col("extract_date") > F.lit(last.night))
    if rows.isEmpty():
        return None
    parts = list(last.parts or [])
    stored = _merged(spark, table, parts)
    accepted = _accepted(table, rows, stored)
    part = upsert(accepted, rule.key, rule.updates)
    if len(parts) >= MAX_PARTS:
        newest = [stored.withColumn("_part", F.lit(0)), part.withColumn("_part", F.lit(1))]
        part, parts = upsert(newest[0].unionByName(newest[1]), rule.key, rule.updates, order=["_part"]), []
    parts.append(write_run(part, f"{store}/{table}"))

    new = accepted.groupBy(rule.key).agg(F.min("extract_date").alias("extract_date"))
    if stored is not None:
        new = new.join(stored.select(rule.key), rule.key, "left_anti")
    inserted = new.groupBy("extract_date").agg(F.count("*").alias("inserted"))
    taken = accepted.groupBy("extract_date").agg(F.count("*").alias("taken"))
    nights = (rows.groupBy("extract_date").agg(F.count("*").alias("rows_read"))
              .join(taken, "extract_date", "left").join(inserted, "extract_date", "left").na.fill(0))
    known = F.col("taken") - F.col("inserted")
    stored_rows = F.sum("inserted").over(Window.orderBy("extract_date")) + (last.rows or 0)  # a row per night
    new_log = nights.select(
        F.lit(table).alias("table_name"), "extract_date", "rows_read", (F.col("rows_read") - F.col("taken")).alias("rejected"),
        "inserted", (known if rule.updates else F.lit(0)).cast("long").alias("updated"),
        (F.lit(0) if rule.updates else known).cast("long").alias("ignored"), stored_rows.cast("long").alias("stored_rows"))
    return own.select(*LOG_COLUMNS).union(new_log).withColumn("parts", F.array(*map(F.lit, parts)))


def incremental_load(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Load the nights that ``store`` has not seen and return the whole load log.

    Rows of a night are applied in file order under the merge rule of their
    table.  A night counts as loaded with all its rows: extracts for a night
    that is in the log, or before it, change nothing.
    """
    store = store.rstrip("/")
    extracts, log = Extracts(spark, data_dir), load_log(spark, store)
    loaded = run_concurrently({t: (lambda t=t: _load_table(extracts, store, t, log)) for t in MERGE_RULES})
    if any(df is not None for df in loaded.values()):
        whole = [df if df is not None else log.where(F.col("table_name") == t) for t, df in loaded.items()]
        write_run(reduce(DataFrame.unionByName, whole).coalesce(1), f"{store}/log")
    return load_log(spark, store).select(*LOG_COLUMNS)


INCREMENTAL_LOAD_SQL = " UNION ALL ".join(f"""
(WITH marked AS (SELECT *, coalesce({rule.accept}, false) AS ok FROM {table}),
 numbered AS (SELECT *, ok AND row_number() OVER (PARTITION BY {rule.key}, ok ORDER BY extract_date, line_no) = 1 AS new FROM marked),
 nights AS (SELECT extract_date, count(*) AS n, count(*) FILTER (ok) AS taken, count(*) FILTER (new) AS inserted FROM numbered GROUP BY 1)
 SELECT '{table}' AS table_name, extract_date, n AS rows_read, n - taken AS rejected, inserted,
        {'taken - inserted' if rule.updates else '0'} AS updated, {'0' if rule.updates else 'taken - inserted'} AS ignored,
        CAST(sum(inserted) OVER (ORDER BY extract_date) AS BIGINT) AS stored_rows FROM nights)"""
    for table, rule in MERGE_RULES.items() if table != "customers")


# Jobs over a folder of extracts ------------------------------------------------

def incremental_load_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load new nights into ``store``.  Without one, a new store takes all nights."""
    return incremental_load(spark, data_dir, store or f"{output_dir(spark)}/store-{new_run_id()}")
