"""Type-2 (versioned) dimension history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.versions import FILE_ORDER

# Validity start of every key's first version, so old facts still find a row.
FIRST_EFFECTIVE = dt.date(1900, 1, 1)


def scd2_history(rows: DataFrame, key: str, tracked: Sequence[str], order: Sequence[str] = FILE_ORDER,
                 change_date: str = "extract_date") -> DataFrame:
    """Versions of every key from its rows in file order.

    The first row of a key opens a version effective 1900-01-01; a later row
    whose tracked columns differ from the open version (NULL equal to NULL)
    closes it with ``expiry_date`` = that row's ``change_date`` and opens a
    new one effective that day.  Because rows that change nothing match the
    open version, comparing with the previous row is the same test, so one
    ``lag`` per key finds every change.  Other columns come from the row that
    opened the version.  Adds ``effective_date``, ``expiry_date`` (NULL while
    open) and ``is_current``.
    """
    # Copies of a row (same file position) change nothing; collapsing them
    # first is a partial aggregate, so even a huge group of copies reaches
    # the per-key window as one row.
    rows = rows.dropDuplicates([key, *order])
    w = Window.partitionBy(key).orderBy(*order)
    cur = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(cur).over(w)
    opened = (rows.withColumn("_tracked", cur).withColumn("_prev", prev)
              .where(F.col("_prev").isNull() | ~F.col("_tracked").eqNullSafe(F.col("_prev"))))
    v = Window.partitionBy(key).orderBy(*order)
    first = F.row_number().over(v) == 1
    return (opened
            .withColumn("effective_date", F.when(first, F.lit(FIRST_EFFECTIVE)).otherwise(F.col(change_date)))
            .withColumn("expiry_date", F.lead(change_date).over(v))
            .withColumn("is_current", F.col("expiry_date").isNull())
            .drop("_tracked", "_prev"))


def valid_on(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, on_date: Column,
             surrogate: str) -> DataFrame:
    """Attach ``surrogate`` of the ``dim`` version valid on ``on_date``
    (effective ≤ date < expiry, or still open); NULL when none.  An equi-join
    on the natural key with a range condition, so each fact meets only the
    few versions of its own key."""
    d = dim.select(F.col(dim_key).alias("_dk"), F.col("effective_date").alias("_eff"),
                   F.col("expiry_date").alias("_exp"), F.col(surrogate).alias(f"_{surrogate}"))
    cond = ((F.col(fact_key) == F.col("_dk")) & (F.col("_eff") <= on_date)
            & (F.col("_exp").isNull() | (on_date < F.col("_exp"))))
    return (facts.join(d, cond, "left").withColumnRenamed(f"_{surrogate}", surrogate)
            .drop("_dk", "_eff", "_exp"))


def scd2_apply(dim: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], effective: dt.date,
               surrogate: str, make_key) -> DataFrame:
    """Apply one new snapshot to an existing type-2 dimension.

    A key whose tracked columns changed (NULL equal to NULL) has its open
    version closed on ``effective`` and a new version opened that day; a new
    key opens a version effective 1900-01-01 (as its first version always
    is, so older facts still find it); unchanged keys and keys absent from the snapshot are
    untouched.  ``make_key(key_col, effective_col)`` builds the surrogate key.
    Only open versions meet the snapshot, in one join on the natural key.
    """
    eff = F.lit(effective)
    open_rows = dim.where("is_current")
    closed_rows = dim.where(~F.col("is_current"))
    snap = snapshot.select(*[c for c in dim.columns if c in snapshot.columns])
    cur = F.struct(*[F.col(f"d.{c}") for c in tracked])
    new = F.struct(*[F.col(f"s.{c}") for c in tracked])
    joined = open_rows.alias("d").join(snap.alias("s"), F.col(f"d.{key}") == F.col(f"s.{key}"), "full_outer")
    changed = F.col(f"d.{key}").isNotNull() & F.col(f"s.{key}").isNotNull() & ~cur.eqNullSafe(new)
    is_new = F.col(f"d.{key}").isNull()
    keep = joined.where(~changed & ~is_new & F.col(f"d.{key}").isNotNull()).select("d.*")
    closing = joined.where(changed).select("d.*").withColumn("expiry_date", eff).withColumn("is_current", F.lit(False))
    opening_src = joined.where(changed | is_new).select("s.*", is_new.alias("_is_new"))
    opening = opening_src.withColumns({
        "effective_date": F.when(F.col("_is_new"), F.lit(FIRST_EFFECTIVE)).otherwise(eff),
        "expiry_date": F.lit(None).cast("date"), "is_current": F.lit(True)}).drop("_is_new")
    opening = opening.withColumn(surrogate, make_key(F.col(key), F.col("effective_date")))
    missing = [c for c in dim.columns if c not in opening.columns]
    opening = opening.withColumns({c: F.lit(None).cast(dim.schema[c].dataType) for c in missing})
    return (closed_rows.unionByName(keep).unionByName(closing.select(*dim.columns))
            .unionByName(opening.select(*dim.columns)))


def extend_history(prev: DataFrame, new_rows: DataFrame, key: str, tracked: Sequence[str], surrogate: str,
                   make_key, order: Sequence[str] = FILE_ORDER, change_date: str = "extract_date") -> DataFrame:
    """Extend a stored type-2 dimension with rows that arrived after it was built.

    ``prev`` holds the stored versions; ``new_rows`` the later rows, already
    projected to the dimension's columns plus the file-order columns.  Each
    key's open version is placed before its new rows and the same
    change test as ``scd2_history`` runs over them, so the result equals a
    rebuild from the whole history while reading only the new rows.  Closed
    versions are kept as they are.
    """
    cols = [c for c in prev.columns if c not in ("effective_date", "expiry_date", "is_current", surrogate)]
    seeds = (prev.where("is_current")
             .select(*cols, F.lit(0).alias("_src"), F.col("effective_date").alias("_seed_eff"),
                     F.col(surrogate).alias("_seed_key"),
                     *[F.lit(None).cast(new_rows.schema[c].dataType).alias(c) for c in order]))
    fresh = (new_rows.dropDuplicates([key, *order])
             .select(*cols, F.lit(1).alias("_src"), F.lit(None).cast("date").alias("_seed_eff"),
                     F.lit(None).cast("bigint").alias("_seed_key"), *order))
    rows = seeds.unionByName(fresh)
    w = Window.partitionBy(key).orderBy("_src", *order)
    cur = F.struct(*[F.col(c) for c in tracked])
    opened = (rows.withColumn("_tracked", cur).withColumn("_prev", F.lag(cur).over(w))
              .where(F.col("_prev").isNull() | ~F.col("_tracked").eqNullSafe(F.col("_prev"))))
    v = Window.partitionBy(key).orderBy("_src", *order)
    first = F.row_number().over(v) == 1
    effective = (F.when(F.col("_src") == 0, F.col("_seed_eff"))
                 .when(first, F.lit(FIRST_EFFECTIVE)).otherwise(F.col(change_date)))
    extended = (opened.withColumn("effective_date", effective)
                .withColumn("expiry_date", F.lead(change_date).over(v))
                .withColumn("is_current", F.col("expiry_date").isNull())
                .withColumn(surrogate, F.coalesce(F.col("_seed_key"), make_key(F.col(key), F.col("effective_date")))))
    return prev.where(~F.col("is_current")).unionByName(extended.select(*prev.columns))
