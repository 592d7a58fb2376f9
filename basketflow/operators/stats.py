"""Distribution statistics: exact and approximate quantiles, outlier bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.ranking import global_rank


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row with the exact ``probs`` quantiles of the non-NULL values of
    ``column`` (as double), linearly interpolated between order statistics:
    the p-th quantile sits at position p × (n − 1) of the ascending list.

    The values are first reduced to a histogram (value, count), which Spark
    builds with partial aggregation; the histogram is then ranked across
    partitions (``global_rank``) to get cumulative counts, and only the few
    values at the needed positions are kept.  No task ever holds more than
    its own partition, unlike the built-in exact ``percentile`` whose final
    step gathers every distinct value in one task.  No values gives NULLs.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The histogram ranked across partitions gives each distinct value its
    # 0-based position range [start, end) in the sorted list of all values.
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(hist, [F.asc("v")], "_r")
    cum = _cumulative(ranked)
    total = values.agg(F.count(F.lit(1)).alias("_n"))
    lo_hi = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * float(p)
        lo_hi.append(F.floor(pos).alias(f"_lo{i}"))
        lo_hi.append(F.ceil(pos).alias(f"_hi{i}"))
        lo_hi.append((pos - F.floor(pos)).alias(f"_fr{i}"))
    targets = total.select("_n", *lo_hi)
    # Value at 0-based position k: the histogram row whose [cum - n, cum) holds k.
    picks = []
    for i in range(len(probs)):
        for part in ("lo", "hi"):
            picks.append(F.max(F.when((F.col(f"_{part}{i}") >= F.col("_start")) & (F.col(f"_{part}{i}") < F.col("_end")),
                                      F.col("v"))).alias(f"_{part}v{i}"))
    found = cum.crossJoin(F.broadcast(targets)).agg(*picks)
    out = found.crossJoin(targets)
    return out.select(*[
        (F.col(f"_lov{i}") + (F.col(f"_hiv{i}") - F.col(f"_lov{i}")) * F.col(f"_fr{i}")).alias(name)
        for i, name in enumerate(names)])


def _cumulative(ranked: DataFrame) -> DataFrame:
    """Start and end positions (0-based, end exclusive) of every histogram
    row, from per-partition sums of counts in rank order."""
    spark = ranked.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Blocks of consecutive ranks: sum counts per block, prefix-sum the block
    # totals (one row per block), then prefix-sum inside each block.
    total_rows = F.col("_total")
    block = F.floor((F.col("_r") - 1) * n_parts / total_rows).cast("long")
    with_block = ranked.withColumn("_blk", block)
    block_sums = with_block.groupBy("_blk").agg(F.sum("n").alias("_bn"))
    block_start = block_sums.selectExpr(
        "_blk", "coalesce(sum(_bn) OVER (ORDER BY _blk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _bs")
    inside = Window.partitionBy("_blk").orderBy("_r").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (with_block.join(F.broadcast(block_start), "_blk")
            .withColumn("_end", F.col("_bs") + F.sum("n").over(inside))
            .withColumn("_start", F.col("_end") - F.col("n"))
            .select("v", "n", "_start", "_end"))
