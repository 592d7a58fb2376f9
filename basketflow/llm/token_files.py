"""Token files: a corpus as frequency-ranked ids in a byte-aligned code.

Every id is replaced by its rank by frequency in the corpus, so common ids
are small numbers.  A rank takes one to four bytes in the data stream; two
bits in a separate control stream say how many.  Readers look four lengths
up per control byte and scatter the data bytes with numpy, without a loop.

A folder of token files holds

* ``tokens``: Parquet files in ascending order of document id, one row per
  document with its control and data streams and its position in the corpus;
* ``ranks``: the token id of every rank.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tokens import encoder, slices, tokenizer_file
from basketflow.session import output_dir
from basketflow.sources.outputs import new_run_id

_BYTE = np.arange(4)
#: Lengths minus one of the four ranks that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> (2 * _BYTE)) & 3


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data stream of unsigned 32-bit numbers."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    fours[:len(ranks)] = extra
    control = (fours.reshape(-1, 4) << (2 * _BYTE)).sum(axis=1).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[_BYTE <= extra[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers of a control and a data stream."""
    extra = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[_BYTE <= extra[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.reshape(-1).view("<u4")


def _packed(ids: np.ndarray) -> bytes:
    """Ids by byte planes, compressed: the form in which they are shuffled."""
    return zstandard.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def _unpacked(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1).T).reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text of ``docs`` and write its token files to the new folder ``path``.

    ``end_id`` closes each document.  A null text is empty, a null id comes
    first, and each of several rows with one id is a document of its own;
    their order then follows their contents.  Texts are encoded once; the
    intermediate ids and the final files survive lost executors.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or tokenizer_file()

    def to_ids(batches):
        code = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = code.encode(part["text"])
                blobs = [_packed(np.append(ids[a:b], np.uint32(end_id))) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(blobs, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
     .mapInArrow(to_ids, f"doc_id {kind}, ids binary").write.parquet(f"{path}/ids"))
    coded = spark.read.parquet(f"{path}/ids")

    def occurrences(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for blob in batch["ids"]:
                more = np.bincount(_unpacked(blob.as_py()))
                if len(more) > len(counts):
                    counts, more = more, counts
                counts[:len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    ranked = (coded.select("ids").mapInArrow(occurrences, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select("id"))
    ids_by_rank = [row.id for row in ranked.collect()]  # at most the tokenizer's vocabulary
    (spark.createDataFrame([(ids_by_rank,)], "ids array<long>").write.parquet(f"{path}/ranks"))
    rank_of = np.zeros(max(ids_by_rank, default=0) + 1, np.uint32)
    rank_of[ids_by_rank] = np.arange(len(ids_by_rank))

    def to_streams(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts, starts, controls, streams = [], [], [], []
            for blob in batch["ids"]:
                ranks = rank_of[_unpacked(blob.as_py())]
                control, data = encode_ranks(ranks)
                counts.append(len(ranks))
                starts.append(start)
                controls.append(control)
                streams.append(data)
                start += len(ranks)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(counts), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(controls, pa.binary()), pa.array(streams, pa.binary())],
                ["doc_id", "part", "part_start", "n_tokens", "control", "data"])

    tie = F.xxhash64("ids")
    (coded.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(to_streams, f"doc_id {kind}, part int, part_start long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all
    documents before it), n_tokens, control and data."""
    tokens = spark.read.parquet(f"{path}/tokens")
    offsets = (tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_offset"))  # a row per file
    return (tokens.join(offsets, "part")
            .select("doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "control", "data"))


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and CRC-32 of every document's ids, decoded from its token files."""
    ids_by_rank = np.array(spark.read.parquet(f"{path}/ranks").first().ids, dtype="<u4")

    def digest(batches):
        for batch in batches:
            sums = [zlib.crc32(ids_by_rank[decode_ranks(c.as_py(), d.as_py(), n.as_py())])
                    for c, d, n in zip(batch["control"], batch["data"], batch["n_tokens"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    docs = read_token_files(spark, path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and return what they read back as."""
    path = f"{output_dir(spark)}/token-files-{new_run_id()}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_digest(spark, path)
