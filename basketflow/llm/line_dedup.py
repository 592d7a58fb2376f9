"""Removal of repeated and nearly repeated lines.

Two lines are near-copies when one word, without digits, is inserted, deleted or replaced.
Each line emits its deletion neighbourhood: itself and every variant without
one word, as hashed keys.  A replaced word leaves equal variants without the
word at one place, an inserted one makes a line equal to the other's variant,
so near-copies meet in an equality join, and the earliest line stays.  Words
with digits are never left out, so all lines that meet are near-copies and it is
enough to look at the earliest; the texts are compared only in case hashes collide.

Most lines are unlike any other.  One edit leaves the first or the last half
of a line untouched, so only lines that share a half emit their variants.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.bitmaps import key_bitmap, may_hold
from basketflow.llm.textgrams import WordSpans, word_hashes, words_with_digits
from basketflow.llm.tokens import slices
from basketflow.session import checkpoint_dir

MIN_WORDS_NEAR = 5


def half_keys(spans: WordSpans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the first and last halves, for lines as long as each or longer by a word."""
    size = ends - starts
    halves = [size // 2, (size + 1) // 2]
    return np.stack([k for h in halves for k in (spans.keys(starts, starts + h), ~spans.keys(ends - h, ends))], axis=1)


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word is inserted, deleted or replaced between two
    lines.  Words with digits must agree: another year is another statement."""
    a, b = (x.encode().lower().split() for x in (a, b))
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = len(a) - same - (len(a) >= len(b)), len(b) - same - (len(b) >= len(a))
    changed = b"".join(a[same:len(a) - rest[0]] + b[same:len(b) - rest[1]])
    return a == b or (a[len(a) - rest[0]:] == b[len(b) - rest[1]:] and not any(48 <= c <= 57 for c in changed))


def repeated_lines(docs: DataFrame, min_words_near: int = MIN_WORDS_NEAR,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_hash, line) of every line that repeats an earlier one.

    Lines count from 0 and are ordered by document id and place.  Lines of any
    length go when their words equal an earlier line's, with A-Z in any case;
    blank lines stay.  From ``min_words_near`` words on lines also go when they are one
    word away from an earlier distinct line, whether or not that one stays.
    Null texts have no lines.  Rows that repeat an id and text are one
    document; rows without an id keep all their lines.
    """
    checkpoint_dir(docs.sparkSession)
    texts = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
             .where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("text_hash", F.xxhash64("text")))

    def split(batch):
        """Each line's row in the batch, its number, and the words of all lines."""
        lines = [text.split("\n") for text in batch["text"].to_pylist()]
        words, bounds = word_hashes(pa.array([line for text in lines for line in text], pa.string()))
        rows = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        return lines, rows, np.concatenate([np.arange(len(x)) for x in lines]), words, bounds

    def to_lines(batches):
        for batch in batches:
            for part in slices(batch):
                _, rows, numbers, words, bounds = split(part)
                chosen = np.flatnonzero(np.diff(bounds))
                rows, keys = pa.array(rows[chosen]), WordSpans(words).keys(bounds[:-1][chosen], bounds[1:][chosen])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(rows), part["text_hash"].take(rows), pa.array(numbers[chosen].astype(np.int32)),
                     pa.array(keys)], ["doc_id", "text_hash", "line", "key"])

    lines = (texts.mapInArrow(to_lines, "doc_id long, text_hash long, line int, key long")
             .select("key", F.struct("doc_id", "text_hash", "line").alias("place")).checkpoint())
    firsts = lines.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("times"))
    exact = lines.join(firsts.where("times > 1").drop("times"), "key").where("place != first").select("place")

    def long_lines(part):
        """What ``split`` gives, the lines that may have near-copies, their keys and the keys of their halves."""
        texts, rows, numbers, words, bounds = split(part)
        chosen, spans = np.flatnonzero(np.diff(bounds) >= min_words_near), WordSpans(words)
        starts, ends = bounds[:-1][chosen], bounds[1:][chosen]
        return texts, rows[chosen], numbers[chosen], spans, starts, ends, spans.keys(starts, ends), half_keys(spans, starts, ends)

    def to_halves(batches):
        for batch in batches:
            for part in slices(batch):
                *_, keys, halves = long_lines(part)
                yield pa.RecordBatch.from_arrays([pa.array(halves.reshape(-1)), pa.array(np.repeat(keys, 4))], ["half", "key"])

    shared = key_bitmap(texts.mapInArrow(to_halves, "half long, key long").groupBy("half")
                        .agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("half"))

    def to_variants(batches):
        """Text, key and variant keys of each line that may share a half; a variant is numbered by the missing word.
        In place of a variant without a word with digits stands the line's own key, which no other line has."""
        for batch in batches:
            for part in slices(batch):
                texts, rows, numbers, spans, starts, ends, keys, halves = long_lines(part)
                near = np.flatnonzero(may_hold(shared.value, halves).any(axis=1))
                sizes = ends[near] - starts[near]
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                places = np.arange(bounds[-1]) + np.repeat(starts[near] - bounds[:-1], sizes)
                variants = spans.keys_without(np.repeat(starts[near], sizes), np.repeat(ends[near], sizes), places)
                lines = pa.array([texts[rows[i]][numbers[i]] for i in near], pa.string())
                variants = np.where(words_with_digits(lines), np.repeat(keys[near], sizes), variants)
                own = pa.array(rows[near])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(own), part["text_hash"].take(own), pa.array(numbers[near].astype(np.int32)),
                     lines, pa.array(keys[near]),
                     pa.ListArray.from_arrays(bounds, variants)],
                    ["doc_id", "text_hash", "line", "text", "key", "variants"])

    emitted = (texts.mapInArrow(to_variants, "doc_id long, text_hash long, line int, text string, key long, variants array<long>")
               .select(F.struct("doc_id", "text_hash", "line").alias("place"), "text", "key", "variants")
               .join(firsts.select("key", F.col("first").alias("place")), ["key", "place"], "left_semi")
               .dropDuplicates(["key"]).checkpoint())
    variants = emitted.select("key", F.explode("variants").alias("variant")).union(emitted.select("key", "key"))
    met = key_bitmap(variants.groupBy("variant").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                     .where("low != high").select("variant"))

    def to_met(batches):
        """The variants that another line may have too."""
        for batch in batches:
            lists = batch["variants"]
            keys, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            kept = np.flatnonzero(may_hold(met.value, keys))
            missing = (kept - bounds[:-1][owner[kept]]).astype(np.int32)
            own = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(own) for c in ("doc_id", "text_hash", "line")), pa.array(missing), pa.array(keys[kept])],
                                             ["doc_id", "text_hash", "line", "missing", "variant"])

    variants = (emitted.select("place.*", "variants")
                .mapInArrow(to_met, "doc_id long, text_hash long, line int, missing int, variant long")
                .select(F.struct("doc_id", "text_hash", "line").alias("place"), "missing", "variant"))
    replaced = variants.groupBy("variant", "missing").agg(F.min("place").alias("first"))
    candidates = (variants.join(replaced, ["variant", "missing"])
                  .union(variants.select("variant", "missing", "place")
                         .join(emitted.select(F.col("key").alias("variant"), F.col("place").alias("first")), "variant"))
                  .select("place", "first"))
    shorter = (variants.groupBy("variant").agg(F.min("place").alias("first"))
               .join(emitted.select(F.col("key").alias("variant"), "place"), "variant").select("place", "first"))
    earliest = candidates.union(shorter).where("first < place").groupBy("place").agg(F.min("first").alias("first"))

    def verify(batches):
        for batch in batches:
            close = [within_one_word(a, b) for a, b in zip(batch["text"].to_pylist(), batch["earlier"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["key"].filter(pa.array(close, pa.bool_()))], ["key"])

    close = (earliest.join(emitted.select("place", "text", "key"), "place")
             .join(emitted.select(F.col("place").alias("first"), F.col("text").alias("earlier")), "first")
             .select("key", "text", "earlier").mapInArrow(verify, "key long"))
    near_copies = lines.select("key", "place").join(close, "key", "left_semi").select("place")
    return exact.union(near_copies).distinct().select("place.*")


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and the column
    ``lines_dropped`` with their number.  Every row stays, if need be with an empty text."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    dropped = (repeated_lines(docs, **options).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_list("line").alias("_dropped")))
    lines = F.split(F.col(text_column), "\n", -1)
    gone = F.map_from_entries(F.transform("_dropped", lambda i: F.struct(i, F.lit(True))))
    kept = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
                    lambda x: F.try_element_at("_gone", x["i"]).isNull())
    joined = docs.join(dropped.hint("shuffle_hash"), (docs[id_column] == F.col("_doc")) & (F.xxhash64(docs[text_column]) == F.col("_hash")), "left")
    text = F.when(F.col("_dropped").isNull(), F.col(text_column)).otherwise(F.array_join(kept["line"], "\n"))
    return (joined.withColumn("_gone", gone)
            .select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns],
                    F.coalesce(F.size("_dropped"), F.lit(0)).alias("lines_dropped")))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "lines_dropped")
