"""Exact top-k inner products on a bit-sliced index.

Each component of a vector is a whole number, held as bit slices: bitmap i of
a component has a bit for every row whose value has bit i.  A query's score
is a weighted sum of components, so its bit slices are found by adding the
slices with bitmap arithmetic, 64 rows per machine word.  The best rows are
then read off from the most significant slice downward: rows with the bit
come before rows without.  Rows that are still equal after the last slice
have the same score and are put in order by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.blocks import runs

BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 1 << 7


def bit_slices(values: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of non-negative whole numbers, least significant first."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[:len(values)] = values
    return [np.packbits((padded >> i) & 1, bitorder="little").view(np.uint64)
            for i in range(int(padded.max(initial=0)).bit_length())]


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Bit slices of a sum, from the bitmaps to add at each power of two."""
    total, i = [], 0
    while i < len(columns):
        here = columns[i]
        if i + 1 == len(columns) and len(here) > 1:
            columns.append([])
        while len(here) > 2:  # three bits make a sum and a carry
            a, b, c = here.pop(), here.pop(), here.pop()
            odd = a ^ b
            here.insert(0, odd ^ c)
            columns[i + 1].append((a & b) | (odd & c))
        if len(here) == 2:
            a, b = here
            columns[i + 1].append(a & b)
            here = [a ^ b]
        total.append(here[0] if here else None)
        i += 1
    return total


class BitSlicedIndex:
    """Rows of whole-number vectors, searchable by inner product."""

    def __init__(self, values: np.ndarray):
        self.values, self.least = values, values.min(axis=0)
        self.slices = [bit_slices(column) for column in (values - self.least).T]
        self.everyone = bit_slices(np.ones(len(values), np.int64))[0]

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` highest scores, and all rows that tie with the last
        of them; a negative weight adds the complement of each slice."""
        columns: list[list[np.ndarray]] = [[]]
        for weight, slices in zip(query.tolist(), self.slices):
            size, bit = abs(weight), 0
            while size >> bit:
                if size >> bit & 1:
                    while len(columns) < bit + len(slices):
                        columns.append([])
                    for i, bits in enumerate(slices, bit):
                        columns[i].append(bits if weight > 0 else ~bits)
                bit += 1
        sure, open_ones = np.zeros_like(self.everyone), self.everyone.copy()
        for row in without:
            open_ones[row >> 6] &= ~np.uint64(1 << (int(row) & 63))
        for bits in reversed(add_slices(columns)):
            if bits is None:
                continue
            with_bit = open_ones & bits
            count = int(np.bitwise_count(sure | with_bit).sum())
            if count > k:
                open_ones = with_bit
            else:
                sure, open_ones = sure | with_bit, open_ones & ~bits
                if count == k:
                    open_ones = np.zeros_like(sure)
                    break
        rows = np.flatnonzero(np.unpackbits((sure | open_ones).view(np.uint8), bitorder="little"))
        return rows, self.values[rows] @ query


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows of ``vectors`` for each query.

    Components become floor(scale * x).  A query does not find its own id;
    equal scores go by smaller id; with fewer than ``k`` rows all come back.
    Vectors that are null, hold null or non-finite components or are not as
    long as most take no part.  Rows that repeat an id are one vector, the
    smallest in array order.  Every block of rows meets every block of queries.
    """
    def whole(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("vec_id"))
                .agg(F.min(F.col(vector_column).cast("array<double>")).alias("v"))
                .where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
                .select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v")))

    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = whole(vectors)
    usual = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if usual is None or usual.n == 0:
        return empty
    rows, asked = rows.where(F.size("v") == usual.n), whole(queries).where(F.size("v") == usual.n)
    row_blocks, query_blocks = -(-usual.rows // BLOCK_ROWS), -(-max(asked.count(), 1) // BLOCK_QUERIES)

    def dealt(side: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        block, other = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        unit = F.col("other") * own + F.col("own") if is_query else F.col("own") * others + F.col("other")
        return (side.withColumn("own", block).withColumn("other", other)
                .select("vec_id", "v", F.lit(is_query).alias("is_query"), unit.cast("long").alias("unit")))

    def search(batches):
        for unit in runs(batches, "unit"):
            ids, is_query = unit["vec_id"].to_numpy(), unit["is_query"].to_numpy(zero_copy_only=False)
            values = unit["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            held, asked_ids = ids[~is_query], ids[is_query]
            if not len(held):
                continue
            index, found = BitSlicedIndex(values[~is_query]), []
            for query_id, query in zip(asked_ids, values[is_query]):
                best, scores = index.top(query, k, np.flatnonzero(held == query_id))
                order = np.lexsort((held[best], -scores))[:k]
                found.append((np.full(len(order), query_id), held[best][order], scores[order]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    units = dealt(rows, row_blocks, query_blocks, False).union(dealt(asked, query_blocks, row_blocks, True))
    best = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
