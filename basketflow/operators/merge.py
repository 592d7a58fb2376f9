"""Key-based merge of a batch of rows into a table.

The operational tables are loaded row by row in file order: a new key
inserts the whole row, a known key overwrites only a fixed list of columns
(even with NULL), and a rejected row has no effect.  Applied to a whole
batch at once, that means: per key, every column comes from the first
accepted row except the updated columns, which come from the last one.

That is one grouped aggregate (``min_by`` / ``max_by`` over file position),
which Spark runs with a partial aggregate before the shuffle, so a key that
repeats a million times costs one row per task on the wire.  An existing
table is merged by placing its rows before every batch row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.versions import FILE_ORDER


def upsert(source: DataFrame, key: str | Sequence[str], update_cols: Sequence[str],
           accept: Column | None = None, target: DataFrame | None = None,
           order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Merge ``source`` into ``target`` (empty when None) by ``key``.

    ``accept`` is the predicate a row must meet to have any effect.  Returns
    one row per key with the business columns of ``source`` (lineage columns
    dropped) in their original order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in source.columns if c not in order]
    fixed = [c for c in cols if c not in keys and c not in update_cols]
    rows = source if accept is None else source.where(accept)
    rows = rows.select(*cols, F.lit(1).alias("_batch"), *[F.col(c) for c in order])
    if target is not None:
        rows = target.select(*cols, F.lit(0).alias("_batch"),
                             *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in order]
                             ).unionByName(rows)
    pos = F.struct("_batch", *order)
    aggs = []
    if fixed:
        aggs.append(F.min_by(F.struct(*fixed), pos).alias("_first"))
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), pos).alias("_last"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    merged = rows.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.col(f"_last.{c}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return merged.select(*out)


def insert_new(source: DataFrame, key: str | Sequence[str], accept: Column | None = None,
               target: DataFrame | None = None, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Insert rows whose key is new; a known key is ignored, so each key
    keeps its first accepted row."""
    return upsert(source, key, [], accept, target, order)
