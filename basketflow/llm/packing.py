"""Packing of tokenized documents into training sequences of even cost.

Attention costs a document in a sequence a linear and a quadratic share of
its length, so equally long sequences differ in cost.  Documents are taken
in descending order and each goes to the cheapest sequence that has room;
one that does not fit is cut there and goes on in the next cheapest.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tokens import encoder, slices, tokenizer_file

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 1 << 21
QUADRATIC_SHARE = 1 / 4096

Piece = tuple[int, int, int]  # document, start, length


def pack(pieces: Iterable[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``capacity`` tokens and the pieces left over, which
    are fewer than ``capacity`` tokens."""
    waiting = sorted(pieces, key=lambda p: (-p[2], p[0], p[1]))
    sequences: list[list[Piece]] = [[] for _ in range(sum(p[2] for p in waiting) // capacity)]
    open_ones = [(0.0, i, capacity) for i in range(len(sequences))]
    rest = []
    for document, start, length in waiting:
        while length and open_ones:
            cost, i, room = open_ones[0]
            taken = min(length, room)
            sequences[i].append((document, start, taken))
            if taken < room:
                heapq.heapreplace(open_ones, (cost + taken + QUADRATIC_SHARE * taken**2, i, room - taken))
            else:
                heapq.heappop(open_ones)
            start, length = start + taken, length - taken
        if length:
            rest.append((document, start, length))
    return sequences, rest


def pack_rest(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The last pieces as sequences whose lengths are powers of two, so that none needs padding."""
    left = sum(p[2] for p in pieces)
    while left:
        size = 1 << (left.bit_length() - 1)
        sequence, left = [], left - size
        while size:
            document, start, length = pieces.pop()
            taken = min(length, size)
            sequence.append((document, start, taken))
            size -= taken
            if taken < length:
                pieces.append((document, start + taken, length - taken))
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1,
                   capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of ``capacity`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids, doc_tokens, sequence_id and offset in the sequence.  Each task packs
    the documents of its partition in pools of bounded size and carries what
    is left into the next pool, so nothing is shuffled and all sequences are
    full but a partition's last ones, whose lengths are powers of two.  A null
    text is empty; repeated rows and null ids are documents like any other.
    """
    tokenizer = tokenizer or tokenizer_file()
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(names, ids, sizes, sequences, first):
        columns = [[], [], [], [], [], [], []]
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for document, start, length in sequence:
                row = (names[document], start, length, ids[document][start:start + length].astype("<u4").tobytes(),
                       sizes[document], number, offset)
                for column, value in zip(columns, row):
                    column.append(value)
                offset += length
        types = [kinds[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kinds = [None]

    def to_pieces(batches):
        code, number = encoder(tokenizer), TaskContext.get().partitionId() << 33
        names, ids, sizes, waiting, held = {}, {}, {}, [], 0
        count = 0
        for batch in batches:
            kinds[0] = batch["doc_id"].type
            for part in slices(batch):
                flat, bounds = code.encode(part["text"])
                for name, a, b in zip(part["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    names[count], ids[count], sizes[count] = name, np.append(flat[a:b], np.uint32(end_id)), b - a + 1
                    waiting.append((count, 0, b - a + 1))
                    held += b - a + 1
                    count += 1
                if held >= POOL_TOKENS:
                    sequences, waiting = pack(waiting, capacity)
                    yield rows(names, ids, sizes, sequences, number)
                    number += len(sequences)
                    held = sum(p[2] for p in waiting)
                    kept = {p[0] for p in waiting}
                    names, ids, sizes = ({k: d[k] for k in kept} for d in (names, ids, sizes))
        if waiting:
            sequences, waiting = pack(waiting, capacity)
            yield rows(names, ids, sizes, [*sequences, *pack_rest(waiting)], number)

    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(to_pieces, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, with the CRC-32 of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
