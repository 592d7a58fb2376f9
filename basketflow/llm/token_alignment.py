"""Alignment of the tokens of two tokenizers over the bytes of texts.

Where a token of both ends at one byte, the text is cut into groups: the
shortest stretches that both tokenizers divide among their own tokens.  Within
a group two tokens are linked when their bytes overlap.

Any byte range of a text gives a fragment: closed groups, an open prefix up to
its first common end and an open suffix after its last one.  Fragments side by
side compose, in any order of composition, to the fragment of the joint range.
Most texts are one fragment.  Those of very long texts are made by many tasks
and composed as a tree, so no task holds more of a text than a branch's open ends.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.textgrams import text_bytes
from basketflow.llm.tokens import PIECE_BPE, Encoder, encoder, slices, tokenizer_file
from basketflow.session import checkpoint_dir
from basketflow.sources.outputs import new_run_id

#: Texts of more bytes are divided among tasks.
RANGE_BYTES = 1 << 16
#: Bytes of text aligned at once; the work takes some thirty times as much memory.
ALIGNED_BYTES = 1 << 20
#: Fragments that one task composes.
BRANCHES = 16
#: Pairs whose counts are sent to every executor; the others are joined.
TABLE_PAIRS = 4_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokens(NamedTuple):
    """Tokens of both tokenizers in a stretch of text, with the byte where each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def between(self, low: int, high: int) -> "Tokens":
        """The tokens that end after ``low`` and at or before ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], "right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other)))


class Fragment(NamedTuple):
    """Open ends of a byte range and the groups closed since its parts were made.

    Without a common end in the range all its tokens are ``prefix``.
    """

    prefix: Tokens
    closed: list[Tokens]
    suffix: Tokens | None

    def __add__(self, right: "Fragment") -> "Fragment":
        if self.suffix is None:
            return Fragment(self.prefix + right.prefix, right.closed, right.suffix)
        joint = self.suffix + right.prefix
        if right.suffix is None:
            return Fragment(self.prefix, self.closed, joint)
        return Fragment(self.prefix, [*self.closed, joint, *right.closed], right.suffix)


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of a byte range from the tokens that end in it."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, [], None)
    end = np.iinfo(np.int64).max
    inner = [tokens.between(common[0], common[-1])] if len(common) > 1 else []
    return Fragment(tokens.between(-1, common[0]), inner, tokens.between(common[-1], end))


class Vocabulary:
    """Bytes and decimal digits of all ids of an encoder."""

    def __init__(self, code: Encoder):
        pieces = code.pieces()
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        width = len(str(max(len(pieces) - 1, 1)))
        self.digits = np.array([f"{i:{width}d}".encode() for i in range(len(pieces))]).view(np.uint8).reshape(-1, width)


_vocabularies: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The worker's table of a vocabulary, made once per process."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(encoder(path, plain=True))
    return _vocabularies[path]


def _encode(path: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts, the bounds of each text's ids, the byte where each id
    ends, and whether the ids of each text spell its bytes."""
    known = vocabulary(path)
    data, offsets = text_bytes(column)
    ids, bounds = encoder(path, plain=True).encode(column)
    sizes = known.sizes[ids]
    ends = np.cumsum(sizes)
    totals = np.concatenate([[0], ends])[bounds]
    spelled = np.diff(totals) == np.diff(offsets)
    ends = ends + np.repeat(offsets[:-1] - totals[:-1], np.diff(bounds))
    comparable = np.repeat(spelled, np.diff(bounds))
    sizes, first = sizes[comparable], (ends - sizes)[comparable]
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = np.repeat(first, sizes) + step
    wrong = known.bytes[np.repeat(known.begin[ids[comparable]], sizes) + step] != data[places]
    spelled[np.searchsorted(offsets, places[wrong], "right") - 1] = False
    return ids, bounds, ends, spelled


def _group_text(tokens: Tokens, names: tuple[Vocabulary, Vocabulary]) -> tuple[np.ndarray, np.ndarray]:
    """Groups as characters ``a1,a2|b1;`` in a row, and where each token's characters end."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    group_a, group_b = np.searchsorted(common, tokens.a_ends), np.searchsorted(common, tokens.b_ends)
    earlier_b = np.concatenate([[0], np.searchsorted(tokens.b_ends, common, "right")])
    until_a = np.searchsorted(tokens.a_ends, common, "right")
    width = max(n.digits.shape[1] for n in names)
    rows = np.full((len(tokens.a) + len(tokens.b), width + 1), 32, np.uint8)
    for ids, ends, group, shift, last, known in ((tokens.a, tokens.a_ends, group_a, earlier_b, b"|", names[0]),
                                                 (tokens.b, tokens.b_ends, group_b, until_a, b";", names[1])):
        own = np.arange(len(ids)) + shift[group]
        rows[own, width - known.digits.shape[1]:width] = known.digits[ids]
        rows[own, width] = np.where(ends == common[group], last[0], ord(","))
    used = rows != 32
    return rows[used], np.cumsum(used.sum(axis=1))


def _summaries(tokens: Tokens, bounds: np.ndarray, paths: tuple[str, str]) -> list[pa.Array]:
    """For the texts that end at ``bounds``: the four counts, the groups, and
    the distinct links with how often each occurs."""
    names = tuple(vocabulary(p) for p in paths)
    characters, stops = _group_text(tokens, names)
    a, b = (np.concatenate([[0], np.searchsorted(ends, bounds, "right")]) for ends in (tokens.a_ends, tokens.b_ends))
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    groups = np.concatenate([[0], np.searchsorted(common, bounds, "right")])
    # Each stretch between neighbouring ends lies in one token of either side, and each link is one stretch.
    ends = np.union1d(tokens.a_ends, tokens.b_ends)
    links = (tokens.a[np.searchsorted(tokens.a_ends, ends)].astype(np.int64) * len(names[1].sizes)
             + tokens.b[np.searchsorted(tokens.b_ends, ends)])
    owner = np.searchsorted(bounds, ends)
    space = len(names[0].sizes) * len(names[1].sizes)
    pairs, times = np.unique(owner * space + links, return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(len(bounds) + 1) * space)
    pairs = (pairs % space).astype("<i8")
    stops = np.concatenate([[0], stops])[a + b]
    text = characters.tobytes()
    n_links = np.concatenate([[0], np.searchsorted(ends, bounds, "right")])
    return [*(pa.array(np.diff(n), pa.int64()) for n in (a, b, groups, n_links)),
            pa.array([text[x:y - 1] if y > x else b"" for x, y in zip(stops[:-1], stops[1:])], pa.binary()).cast(pa.string()),
            *(pa.array([v[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary())
              for v in (pairs, times.astype("<i4")))]


def _spaced(column: pa.Array) -> pa.Array:
    """Texts with a space before them; null and empty ones stay empty."""
    column = column.fill_null("")
    return pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))


def _both(column: pa.Array, paths: tuple[str, str]) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Tokens of all texts that both tokenizers spell, where each text ends, and which texts are spelled."""
    a, a_bounds, a_ends, a_spelled = _encode(paths[0], column)
    b, b_bounds, b_ends, b_spelled = _encode(paths[1], column)
    spelled = a_spelled & b_spelled
    in_a, in_b = np.repeat(spelled, np.diff(a_bounds)), np.repeat(spelled, np.diff(b_bounds))
    return Tokens(a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]), text_bytes(column)[1][1:], spelled


def _align_batch(batch: pa.RecordBatch, paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``align_tokens`` for whole texts, made part by part so that memory does not grow with the batch."""
    for part in slices(batch, size=ALIGNED_BYTES):
        tokens, ends, _ = _both(_spaced(part["text"]), paths)
        yield pa.RecordBatch.from_arrays([part["doc_id"], *_summaries(tokens, ends, paths)],
                                         ["doc_id", *COUNTS, "groups", "pairs", "times"])


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def align_tokens(docs: DataFrame, tokenizers: tuple[str, str] | None = None, range_bytes: int = RANGE_BYTES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every text, with a space put before it.

    One row per document: doc_id, the numbers of tokens, groups and links,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids by group), and the distinct links as
    ``pairs`` (id of A times the vocabulary of B plus id of B, 64-bit) with
    ``times`` (32-bit).  Texts that are null, empty or not spelled by both
    tokenizers have no tokens.  Repeated rows and null ids are documents like
    any other.  ``groups`` must fit one string, so a text may have some 400 MB.
    """
    paths = tokenizers or (tokenizer_file(), tokenizer_file(PIECE_BPE))
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))

    def to_groups(batches):
        for batch in batches:
            yield from _align_batch(batch, paths)

    short = texts.where(~is_long).mapInArrow(to_groups, f"doc_id {kind}, {SUMMARY}")
    return short.union(_align_long(texts.where(is_long), kind, paths, range_bytes))


def _cut(text: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Parts of about ``size`` bytes that start at a space between printed ASCII
    characters, where both tokenizers start a new token."""
    start, probe = 0, size
    while probe < len(text) - 1:
        at = text.find(b" ", probe)
        if at < 0:
            break
        if 32 < text[at - 1] < 127 and at + 1 < len(text) and 32 < text[at + 1] < 127:
            yield start, text[start:at]
            start, probe = at, at + size
        else:
            probe = at + 1
    yield start, text[start:]


def _align_long(texts: DataFrame, kind: str, paths: tuple[str, str], range_bytes: int) -> DataFrame:
    """``align_tokens`` for long texts, each by many tasks."""
    checkpoint_dir(texts.sparkSession)
    key = f"row long, doc_id {kind}, at long"

    def to_parts(batches):
        for batch in batches:
            for row, name, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                for at, part in _cut(b" " + text.as_py().encode(), range_bytes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()], pa.int64()), pa.array([name.as_py()], name.type),
                         pa.array([at], pa.int64()), pa.array([part], pa.binary()).cast(pa.string())],
                        ["row", "doc_id", "at", "text"])

    def stretches(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
        """Rows of (row, doc_id, at, spelled, open ends, closed tokens)."""
        summaries = [_summaries(t, np.array([max(t.a_ends[-1], t.b_ends[-1])]), paths) if t is not None and len(t.a)
                     else [pa.nulls(1, x) for x in (*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary())]
                     for *_, t in rows]
        keys = [pa.array([r[i] for r in rows], t) for i, t in
                enumerate((pa.int64(), doc_type, pa.int64(), pa.bool_(), pa.binary()))]
        return pa.RecordBatch.from_arrays([*keys, *(pa.concat_arrays(c) for c in zip(*summaries))],
                                          ["row", "doc_id", "at", "spelled", "ends", *COUNTS, "groups", "pairs", "times"])

    def opened(row, name, at, part: Fragment) -> list[tuple]:
        """A row with the open ends of a fragment and one for each of its closed stretches."""
        return [(row, name, at, True, pickle.dumps(part._replace(closed=[])), None),
                *((row, name, int(t.a_ends[0]), True, None, t) for t in part.closed)]

    def to_fragments(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row, name, at = (batch[c][i].as_py() for c in ("row", "doc_id", "at"))
                tokens, ends, spelled = _both(batch["text"].slice(i, 1), paths)
                if not spelled.all():
                    yield stretches([(row, name, at, False, None, None)], batch["doc_id"].type)
                    continue
                tokens = Tokens(tokens.a, tokens.a_ends + at, tokens.b, tokens.b_ends + at)
                for low in range(at, at + int(ends[0]), range_bytes):
                    part = fragment(tokens.between(low, low + range_bytes))
                    yield stretches(opened(row, name, low, part), batch["doc_id"].type)

    def compose(batches):
        """Join the fragments of each row's block; a text's last fragment is closed."""
        held: list = []

        def joined():
            row, name, at, whole = *held[0][:3], held[0][4]
            part = reduce(Fragment.__add__, (pickle.loads(h[3]) for h in held))
            if whole:
                return stretches([(row, name, int(t.a_ends[0]), True, None, t) for t in (part.prefix, *part.closed)], doc_type)
            return stretches(opened(row, name, at, part), doc_type)

        for batch in batches:
            doc_type = batch["doc_id"].type
            for item in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "at", "ends", "whole", "block"))):
                if held and (held[0][0], held[0][5]) != (item[0], item[5]):
                    yield joined()
                    held = []
                held.append(item)
        if held:
            yield joined()

    def whole_texts(batches):
        """Put the closed stretches of each text together, in order."""
        parts: list[dict] = []

        def text():
            good = all(p["spelled"] for p in parts)
            own = [p for p in parts if good and p["n_a"] is not None]
            pairs = np.concatenate([np.zeros(0, "<i8"), *(np.frombuffer(p["pairs"], "<i8") for p in own)])
            times = np.concatenate([np.zeros(0, "<i4"), *(np.frombuffer(p["times"], "<i4") for p in own)])
            pairs, which = np.unique(pairs, return_inverse=True)
            times = np.bincount(which, times, len(pairs)).astype("<i4")
            values = [parts[0]["doc_id"], *(sum(p[c] for p in own) for c in COUNTS),
                      ";".join(p["groups"] for p in own), pairs.tobytes(), times.tobytes()]
            types = [doc_type, *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              ["doc_id", *COUNTS, "groups", "pairs", "times"])

        for batch in batches:
            doc_type = batch["doc_id"].type
            for item in batch.to_pylist():
                if parts and parts[0]["row"] != item["row"]:
                    yield text()
                    parts = []
                parts.append(item)
        if parts:
            yield text()

    schema = f"{key}, spelled boolean, ends binary, {SUMMARY}"
    parts = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(to_parts, f"{key}, text string")
    made = parts.repartition("row", "at").mapInArrow(to_fragments, schema).checkpoint()
    done, reach = made.where("ends IS NULL"), range_bytes
    longest = made.agg(F.max("at")).first()[0]
    while longest is not None and made is not None:
        reach *= BRANCHES
        whole = longest < reach
        blocks = (made.where("ends IS NOT NULL")
                  .select("row", "doc_id", "at", "ends", F.lit(whole).alias("whole"), F.expr(f"at div {reach}").alias("block")))
        made = (blocks.repartition("row", "block").sortWithinPartitions("row", "block", "at")
                .mapInArrow(compose, schema).checkpoint())
        done = done.union(made.where("ends IS NULL"))
        made = None if whole else made
    return (done.repartition("row").sortWithinPartitions("row", "at")
            .mapInArrow(whole_texts, f"doc_id {kind}, {SUMMARY}"))


def count_links(aligned: DataFrame, b_size: int, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Judge the links of ``align_tokens`` by their frequency in the corpus.

    A pair of ids counts the documents that hold it linked.  ``n_best`` is the
    number of a document's links whose pair has the highest count of its A id,
    ties included; ``count_sum`` sums the counts over all links.  The two
    columns replace ``pairs`` and ``times``.

    Counts of the most frequent pairs, ``table_pairs`` at most, go to every
    executor.  Pairs of one document need no look-up, and the rest are joined.
    """
    spark = aligned.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/aligned-{new_run_id()}"
    (aligned.withColumn("_row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)

    def pairs_of(batch) -> tuple[np.ndarray, np.ndarray]:
        lists = batch["pairs"]
        sizes = pc.binary_length(lists).to_numpy() // 8
        return np.frombuffer(b"".join(lists.to_pylist()), "<i8"), np.concatenate([[0], np.cumsum(sizes)])

    def to_counts(batches):
        for batch in batches:
            pairs, docs = np.unique(pairs_of(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    counts = (stored.select("pairs").mapInArrow(to_counts, "pair long, docs long")
              .groupBy("pair").agg(F.sum("docs").alias("docs")).checkpoint())
    best = counts.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.max("docs").alias("docs")).toArrow()  # at most a vocabulary
    best_of = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    best_of[best["a"].to_numpy()] = best["docs"].to_numpy()
    sizes = counts.where("docs > 1").groupBy(F.length(F.bin("docs")).alias("digits")).count().collect()  # at most 63 rows
    least = next(2**n for n in range(1, 64) if sum(s["count"] for s in sizes if s.digits > n) <= table_pairs)
    table = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")  # at most table_pairs rows
    known = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["docs"].to_numpy()))

    def look_up(batch):
        """Pairs, their bounds by document, occurrences, and counts: 1 where unknown."""
        pairs, bounds = pairs_of(batch)
        times = np.frombuffer(b"".join(batch["times"].to_pylist()), "<i4").astype(np.int64)
        keys, docs = known.value
        place = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
        found = keys[place] == pairs if len(keys) else np.zeros(len(pairs), bool)
        return pairs, bounds, times, np.where(found, docs[place] if len(keys) else 1, 1), found

    rest = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]

    def to_sums(batches):
        for batch in batches:
            pairs, bounds, times, docs, _ = look_up(batch)
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[bounds])
                    for v in (times * (docs == best_of[pairs // b_size]), times * docs)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in rest), batch["_row"], *map(pa.array, sums)],
                                             [*(f.name for f in rest), "_row", "n_best", "count_sum"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    judged = stored.mapInArrow(to_sums, f"{columns}, _row long, n_best long, count_sum long")
    if least == 2:
        return judged.drop("_row")

    def to_rest(batches):
        """Occurrences of the pairs whose counts are not in the table."""
        for batch in batches:
            pairs, bounds, times, _, found = look_up(batch)
            rows = np.repeat(batch["_row"].to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(v[~found]) for v in (rows, pairs, times, best_of[pairs // b_size])],
                                             ["_row", "pair", "times", "best"])

    middling = (stored.select("_row", "pairs", "times").mapInArrow(to_rest, "_row long, pair long, times long, best long")
                .join(counts.where((F.col("docs") > 1) & (F.col("docs") < least)), "pair")
                .groupBy("_row").agg(F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                     F.sum(F.expr("times * (docs - 1)")).alias("_more")))
    return (judged.join(middling, "_row", "left")
            .select(*(F.col(f"`{f.name}`") for f in rest), (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("_more", F.lit(0))).alias("count_sum")))


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents, with a hash of each one's groups."""
    paths = tokenizer_file(), tokenizer_file(PIECE_BPE)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), paths)
    judged = count_links(aligned.select("doc_id", *COUNTS, digest, "pairs", "times"), encoder(paths[1]).size)
    return judged.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
