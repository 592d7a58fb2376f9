"""Joins with small tables whose size is checked, not assumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_ROWS = 100_000


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left", max_rows: int = LOOKUP_ROWS) -> DataFrame:
    """Join ``rows`` with ``lookup``, sent to every task when it has at most ``max_rows`` rows.

    A few keys with very many rows each, such as column names or cities, then
    need no shuffle.  A larger lookup is joined by key like any table.
    """
    small = lookup.limit(max_rows + 1).count() <= max_rows
    return rows.join(F.broadcast(lookup) if small else lookup, list(on), how)
