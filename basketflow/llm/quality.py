"""Quality scores by a regularised quadratic discriminant.

A text becomes a few transformed statistics: its length, word length, shares
of capitals, symbols, digits and punctuation, and how much it repeats itself.
Each class is a normal distribution over them, whose covariance is shrunk
towards a multiple of the identity.  The score is the logistic function of
the difference of the two log-densities, from Mahalanobis distances on
Cholesky factors that are computed once and sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.textgrams import text_bytes, word_hashes
from basketflow.llm.tokens import slices
from basketflow.session import checkpoint_dir

KEEP_FROM = 0.3
SHRINKAGE = 0.05

_KINDS = UPPER, LOWER, DIGIT, POINT, SYMBOL, BREAK = range(6)
_KIND = np.full(256, 6, np.uint8)
_KIND[65:91] = UPPER
_KIND[97:123] = _KIND[0xC2:0xF5] = LOWER
_KIND[48:58] = DIGIT
_KIND[list(b".,;:?'\"()-")] = POINT
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = SYMBOL
_KIND[10] = BREAK


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has defined ones too."""
    data, offsets = text_bytes(column)
    kinds = _KIND[data]
    alone = kinds == SYMBOL  # a symbol between spaces, as in menus and tables
    alone[1:] &= data[:-1] == 32
    alone[:-1] &= data[1:] == 32
    marks = [*(kinds == k for k in _KINDS), alone]
    counts = np.stack([np.diff(np.concatenate([[0], np.cumsum(m)])[offsets]) for m in marks], axis=1).astype(float)
    words, bounds = word_hashes(column)
    n = np.diff(bounds).astype(float)
    owner = np.repeat(np.arange(len(n)), np.diff(bounds))
    order = np.lexsort((words, owner))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][fresh], minlength=len(n))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeated = np.bincount(owner[again], minlength=len(n))
    letters, size = counts[:, UPPER] + counts[:, LOWER] + 1, np.diff(offsets) + 1.0
    return np.stack([
        np.log1p(n), np.log((size + 4) / (n + 1)), np.sqrt(counts[:, UPPER] / letters), np.sqrt(counts[:, SYMBOL] / size),
        np.sqrt(counts[:, DIGIT] / size), np.sqrt(counts[:, POINT] / size), np.sqrt(repeated / (n + 1)),
        np.log1p(distinct) / np.log1p(n + 1), np.log((counts[:, BREAK] + 1) / (n + 10)),
        np.sqrt(counts[:, len(_KINDS)] / (n + 1))], axis=1)


FEATURES = 10


@dataclass
class Discriminant:
    """Centre, inverse Cholesky factor and log-density offset of classes 0 and 1."""

    centres: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        logs = [o - 0.5 * (((statistics - c) @ f.T) ** 2).sum(axis=1)
                for c, f, o in zip(self.centres, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes from all rows of (statistics, quality).  The sums come
    from one aggregation.  A class without rows has the centre and spread of all;
    without any rows both classes are alike, so every score is a half."""
    s = [F.col("statistics")[i] for i in range(FEATURES)]
    pairs = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
    sums = rows.groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in s]).alias("first"),
        F.array(*[F.sum(s[i] * s[j]) for i, j in pairs]).alias("second")).collect()
    moments = {int(r.quality): (r.n, np.array(r["first"]), np.array(r.second)) for r in sums}
    if not moments:
        return Discriminant(np.zeros((2, FEATURES)), np.stack([np.eye(FEATURES)] * 2), np.zeros(2))
    every = tuple(sum(m[i] for m in moments.values()) for i in range(3))
    centres, factors, offsets = [], [], []
    upper = np.array(pairs).T
    for label in (0, 1):
        n, first, second = moments.get(label, every)
        square = np.zeros((FEATURES, FEATURES))
        square[upper[0], upper[1]] = square[upper[1], upper[0]] = second
        spread = square / n - np.outer(first / n, first / n)
        even = np.trace(spread) / FEATURES + 1e-6
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * even * np.eye(FEATURES))
        centres.append(first / n)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(n) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(centres), np.array(factors), np.array(offsets))


def score_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``keep_from`` on) of every row.

    ``labels`` has an id and ``quality`` 0 or 1.  A fifth of the ids, by hash,
    is held out: their labels are never learned from, so they can test the
    scores.  Ids labelled both ways are not learned from either.  With nothing
    to learn from, every document scores a half and stays.  Null and
    empty texts are scored; a row without an id counts as not held out.
    """
    return _scored(docs, labels, keep_from, id_column, text_column).drop("text_hash")


def _scored(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score_quality`` and, to tell rows without an id apart, the hash of their texts."""
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                values = text_statistics(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "text_hash", "statistics"])

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = (docs.select(F.col(id_column).alias("doc_id"), _hash_without_id(id_column, text_column).alias("text_hash"), F.col(text_column).alias("text"))
            .mapInArrow(measure, f"doc_id {kind}, text_hash long, statistics array<double>")
            .withColumn("held_out", held_out).checkpoint())
    known = (labels.select(F.col(id_column).alias("doc_id"), "quality").where("quality IN (0, 1)")
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_other"))
             .where("quality = _other").drop("_other"))
    model = fit_discriminant(rows.where(~F.col("held_out")).join(known, "doc_id").select("statistics", "quality"))

    def judge(batches):
        for batch in batches:
            if batch.num_rows:
                score = model.score(np.stack(batch["statistics"].to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_hash"], batch["held_out"], pa.array(score), pa.array((score >= keep_from).astype(np.int32))],
                    ["doc_id", "text_hash", "held_out", "score", "predicted"])

    return rows.mapInArrow(judge, f"doc_id {kind}, text_hash long, held_out boolean, score double, predicted int")


def _hash_without_id(id_column: str, text_column: str) -> Column:
    return F.when(F.col(id_column).isNull(), F.xxhash64(text_column))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are predicted to be good; of rows that repeat an id, all or none.
    Rows without an id are judged by their own text."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    bad = (_scored(docs, labels, **options).where("predicted = 0")
           .select(F.col("doc_id").alias("_bad"), F.col("text_hash").alias("_hash")).distinct())
    same = docs[id_column].eqNullSafe(F.col("_bad")) & _hash_without_id(id_column, text_column).eqNullSafe(F.col("_hash"))
    return docs.join(bad, same, "left_anti")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
