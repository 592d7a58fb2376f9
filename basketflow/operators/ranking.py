"""Ranking operators: top-k, exact equal-count buckets (NTILE) and running totals at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import checkpoint_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``.  Spark plans this as a partial top-k
    in every task plus one final merge (TakeOrderedAndProject), so no task
    ever sorts more than its own rows.  Put a unique key last in ``order``
    so ties resolve the same way on every run."""
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: Sequence[Column], out_col: str = "_rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of every row in ``order`` over the
    whole DataFrame (ROW_NUMBER without a partition), plus ``_total`` = the
    row count.

    A window without a partition runs on one task.  Here rows are
    range-partitioned on the ordering, numbered inside each partition, and
    shifted by the row counts of the partitions before them (one row per
    partition, broadcast back).  The range-partitioned copy is checkpointed
    to the shared checkpoint folder, so its boundaries cannot change between
    the count and the numbering even if an executor is lost.  ``order`` must
    end with a unique key for the numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    # monotonically_increasing_id = (partition << 33) + position in partition.
    ranged = ranged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.selectExpr(
        "_part",
        "coalesce(sum(_cnt) OVER (ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset",
        "sum(_cnt) OVER () AS _total")
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def exact_ntile(df: DataFrame, buckets: int, order: Sequence[Column], out_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = NTILE(buckets) over the whole DataFrame in ``order``.

    Equal to SQL ``ntile(buckets) OVER (ORDER BY ...)``: rows are numbered in
    order and split into buckets whose sizes differ by at most one, the first
    ``n mod buckets`` holding one extra row.  Built on ``global_rank``, so no
    step runs the whole input on one task.  ``order`` must end with a unique key.
    """
    numbered = global_rank(df, order, "_ntile_rank", partitions)
    rank = F.col("_ntile_rank")
    total = F.col("_total")
    size = F.floor(total / buckets)
    rem = total % buckets
    big = rem * (size + 1)
    bucket = F.when(rank <= big, F.floor((rank - 1) / (size + 1)) + 1).otherwise(
        rem + F.floor((rank - big - 1) / F.greatest(size, F.lit(1))) + 1)
    return numbered.withColumn(out_col, bucket.cast("int")).drop("_ntile_rank", "_total")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over the rows of the same ``keys`` up
    to and including this one in ``order``, which must tell the rows of a key apart.

    A window over the keys would send all rows of a hot key to one task.  Here
    rows are range-partitioned on keys and order, summed inside each partition,
    and raised by what the partitions before hold of the key.  Only the first
    key of a partition can have begun earlier, so these sums are at most one row
    per partition and are broadcast.  NULL keys equal each other.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n_parts, *[F.col(k) for k in keys], *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = (parts.withColumn("_before", F.sum("_sum").over(earlier)).where("_before IS NOT NULL")
             .select(F.col("_part").alias("_in"), *[F.col(k).alias(f"_key_{k}") for k in keys], "_before"))
    same = F.col("_part") == F.col("_in")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(out_col, F.sum(value).over(inside)).join(F.broadcast(begun), same, "left")
            .withColumn(out_col, F.col(out_col) + F.coalesce("_before", F.lit(0))).select(*df.columns, out_col))
