"""Mixing of sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, but no document is used
more than ``most_copies`` times; what a small source cannot take goes to the
others.  Within a source every document is expected ``target / size`` times.
The expected copies are summed along the documents from long to short, one
random offset is added, and a document is emitted once for every whole number
that the sum crosses at it.  Neighbours are of like size, so whichever of them
are taken, the words of a source come within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.ranking import running_total
from basketflow.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Words of every source and its target, from rows of (source_key, size).

    Sources in order weigh ``weights`` in turn.  Targets are the level that
    fills ``most_copies`` times each source's size from below: sources sorted
    by size per weight are full up to the first that the remaining words do not fill.
    """
    by_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source_key")) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    room = F.col("source_size") * float(most_copies)
    fill = Window.orderBy(F.col("_room") / F.col("_weight"), "source_key")
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (by_source.withColumn("_weight", weight).withColumn("_room", room).withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_room") / F.col("_weight"), F.col("_level")))
                        .over(everything))
            .select("source_key", "source_size",
                    F.least(F.col("_weight") * F.col("_level"), F.col("_room")).alias("target")))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 17,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes every row of ``docs``: doc_id, size (words),
    source_size, target, taken (words), copies and text_hash.

    A null text has no words, null is a source of its own and comes last, and
    repeated rows are documents of their own.  ``seed`` draws the offset of
    each source; the same rows and seed give the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    text, source = F.col(text_column), F.col(source_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("source_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(rows, weights, most_copies)

    by_size = [F.col("size").desc(), F.xxhash64("doc_id", "text_hash"), F.col("doc_id"), F.col("text_hash")]
    placed = running_total(rows.withColumn("one", F.lit(1)), ["source_key"], by_size, "one", "place").join(targets, "source_key")
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    return (placed.withColumn("copies", copies.cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies", "text_hash"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``plan_mix`` takes
    it.  Rows that repeat an id and text share their copies evenly, rounded up."""
    key = F.struct(F.col(options.get("id_column", "doc_id")).alias("id"),
                   F.xxhash64(options.get("text_column", "text")).alias("text"))
    plan = (plan_mix(docs, **options).groupBy(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("text")).alias("_mix_key"))
            .agg(F.ceil(F.avg("copies")).cast("int").alias("_mix_copies")).where("_mix_copies > 0"))
    return (docs.withColumn("_mix_key", key).join(plan, "_mix_key")
            .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*[docs[c] for c in docs.columns]))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return plan_mix(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
