"""Connected components of a link table, by alternating star contraction.

Each round joins every node's larger neighbours to its smallest one, then its
smaller ones, until all nodes point at the smallest node of their component.
Rounds grow with the logarithm of the graph, and only the links are moved.
A link table that has become small is kept in few partitions, so that late
rounds do not write a file per task for a handful of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import checkpoint_dir

LINKS_PER_PARTITION = 1 << 19


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))  # as many as before


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a")
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node, from rows of two node ids.

    The component is the smallest node reachable, itself included.  Links to
    itself and repeated links change nothing; no links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    now, mark = (links.count(),), None
    while now != mark:
        few = 1 + now[0] // LINKS_PER_PARTITION  # a round never adds links
        mark, links = now, _small_star(_large_star(links.coalesce(few))).coalesce(few).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
