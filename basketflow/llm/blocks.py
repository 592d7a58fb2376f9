"""Comparison of all rows of a group in blocks of bounded size.

Rows of a group are dealt into blocks by hash, and every pair of blocks is
one unit of work, so a group of any size is spread over many tasks and none
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def compare_in_blocks(rows: DataFrame, group: str, row_id: str, compare: Callable[[pa.Table, np.ndarray, bool], pa.RecordBatch],
                      schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Call ``compare(rows, is_left, same)`` for every pair of blocks of every group.

    ``is_left`` marks the rows of the first block; ``same`` says that both are
    one block.  Groups of a single row are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows")).where("_rows > 1")
    dealt = (rows.join(sizes, group)
             .withColumn("_blocks", F.ceil(F.col("_rows") / block_rows).cast("int"))
             .withColumn("_own", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_unit", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
             .withColumn("_left", F.col("_own") <= F.col("_other")).withColumn("_same", F.col("_own") == F.col("_other"))
             .drop("_rows", "_blocks", "_own", "_other"))

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "_unit"):
            left, same = (unit[c].to_numpy() for c in ("_left", "_same"))
            if same.any() and not same.all():  # a block's own unit has only its rows
                raise ValueError("two units share a hash")
            yield compare(unit, left, bool(same.all()))

    return dealt.repartition("_unit").sortWithinPartitions("_unit").mapInArrow(units, schema)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with one value of the integer column ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if held and held[-1][key][0].as_py() != values[low]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def component_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column of a link matrix reaches by links."""
    highest = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], highest).min(axis=0, initial=highest))
        new_rows = np.minimum(rows, np.where(linked, new_columns, highest).min(axis=1, initial=highest))
        if np.array_equal(new_rows, rows) and np.array_equal(new_columns, columns):
            return rows, columns
        rows, columns = new_rows, new_columns
