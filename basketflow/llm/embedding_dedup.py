"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, so a cosine is a distance.  A table hashes
a vector by a few random projections, each shifted and cut into cells of one
width; close vectors share all cells of at least one table with known
probability.  Vectors that do are compared by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.blocks import compare_in_blocks, component_labels
from basketflow.operators.components import connected_components
from basketflow.session import checkpoint_dir

CELL_WIDTH = 1.5
BUCKET_ROWS = 256


def collision(distance: float, width: float = CELL_WIDTH) -> float:
    """Probability that one projection puts two vectors at ``distance`` into one cell."""
    ratio = width / distance
    return (math.erf(ratio / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2)))


def table_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Projections per table and tables: unrelated vectors spread over buckets
    of about ``BUCKET_ROWS``, pairs at the threshold are found with ``recall``."""
    near, far = collision(math.sqrt(2 - 2 * threshold)), collision(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(rows, 1) / BUCKET_ROWS) / -math.log(far)) if rows > BUCKET_ROWS else 1)
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.95, seed: int = 11,
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept (the first of its component) of every vector.

    Two vectors are linked when their cosine is at least ``threshold``; at the
    threshold itself a pair is found with probability ``recall``, closer ones
    more surely.  Null, zero and non-finite vectors, and those whose length is
    not the usual one, link with nothing.  Rows that repeat an id are one
    vector, the smallest in array order; rows without an id are left out.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = (vectors.where(F.col(id_column).isNotNull())
            .groupBy(F.col(id_column).alias("vec_id"))
            .agg(F.min(F.col(vector_column).cast("array<double>")).alias("v")).checkpoint())
    sound = rows.where(
        F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("v", lambda x: x != 0))
    usual = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    width = usual.n
    # Equal vectors are one point with their number, so copies are never compared.
    points = (sound.where(F.size("v") == width).groupBy("v")
              .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")).checkpoint())
    projections, tables = table_plan(points.count(), threshold, recall)

    def to_buckets(batches):
        random = np.random.default_rng(seed)
        directions = random.standard_normal((width, tables * projections))
        shifts = random.uniform(0, CELL_WIDTH, tables * projections)
        weights = random.integers(1, 2**62, projections, dtype=np.int64) | 1
        for batch in batches:
            if batch.num_rows:
                cells = np.floor((unit_vectors(batch["v"]) @ directions + shifts) / CELL_WIDTH).astype(np.int64)
                keys = (cells.reshape(batch.num_rows, tables, projections) * weights).sum(axis=2)
                keys = keys * tables + np.arange(tables)
                buckets = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.reshape(-1))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("point", "copies", "v")), buckets],
                                                 ["point", "copies", "v", "buckets"])

    hashed = (points.mapInArrow(to_buckets, "point long, copies long, v array<double>, buckets array<long>")
              .select("*", F.posexplode("buckets").alias("table", "bucket")))

    def compare(unit, left, same):
        """Links per point and its component here; a pair counts in the first table that holds it."""
        ids, copies, table = unit["point"].to_numpy(), unit["copies"].to_numpy(), unit["table"][0].as_py()
        buckets = unit["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = unit_vectors(unit["v"])
        a, b = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(left), np.flatnonzero(~left))
        linked = units[a] @ units[b].T >= threshold
        if same:
            np.fill_diagonal(linked, False)
        for earlier in range(table):
            linked &= buckets[a, earlier][:, None] != buckets[b, earlier]
        labels = component_labels(linked, ids[a], ids[b])
        out = []
        for own, other, links, label in ((a, b, linked, labels[0]), (b, a, linked.T, labels[1]))[:1 if same else 2]:
            some = links.any(axis=1)
            out.append((ids[own][some], links[some] @ copies[other], label[some]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["point", "links", "label"])

    found = compare_in_blocks(hashed, "bucket", "point", compare, "point long, links long, label long").checkpoint()
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("point", "label"))
    by_point = (points.join(links, "point", "left").join(components.withColumnRenamed("node", "point"), "point", "left")
                .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "point").alias("component_id")))
    return (rows.join(by_point, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return find_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
