"""Row selection by file order: latest version per id, first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_ORDER = ("extract_date", "line_no")


def latest_version(df: DataFrame, key: str | Sequence[str],
                   order: Sequence[str] = FILE_ORDER, keep_lineage: bool = False) -> DataFrame:
    """Keep the row with the greatest file position for every key.

    Planned as ``row_number() = 1`` over the key; Spark adds a partial group
    limit before the shuffle, so each map task sends at most one row per key
    and a hot key costs no more than a cold one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    out = df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1")
    out = out.drop("_version_rank")
    if not keep_lineage:
        out = out.drop(*[c for c in FILE_ORDER if c in out.columns])
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep the first row per key in file order; NULL keys equal each other."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")
