"""Near-duplicate documents: a Jaccard join on word shingles.

Documents and shingles form a sparse matrix; its product with its transpose
holds the overlap of every two documents.  Only the entries that can reach
the threshold are computed:

* Documents with equal shingle sets are one row of the matrix.
* A pair at the threshold shares a shingle among the first few of each, in any
  fixed order of shingles.  Frequent shingles come last, so passages that many
  documents share lead to no candidates.
* Columns of few rows give candidate pairs.  Those outside the bounds of size
  are dropped: the columns are dealt into parts, and two rows share at most
  the smaller of their sizes in each part.  The others are counted exactly,
  every row with its first partner before all others, and pairs that are
  connected by then are left out.
* Rows that meet in a long column are near-copies of one another.  They are
  multiplied block by block, each product accumulated over blocks of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.bitmaps import key_bitmap, may_hold
from basketflow.llm.blocks import compare_in_blocks, component_labels
from basketflow.operators.components import connected_components
from basketflow.llm.textgrams import mix, shingle_sets
from basketflow.llm.tokens import slices
from basketflow.session import checkpoint_dir, shuffle_files_removed

LONG_COLUMN = 32
FREQUENCY_SLOTS = 1 << 22
COUNTED_AT_ONCE = 1 << 22
COLUMNS_AT_ONCE = 1 << 9
PARTS = 64


def needed_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set must share with any partner at the threshold."""
    return -(-size * percent // 100)


def _reaches(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * 100 >= (a + b - shared) * percent


def overlap_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Product of two blocks of the incidence matrix: shared shingles of each pair of sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # other columns add nothing
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        total += part[left] @ part[right].T
    return total.astype(np.int64)


def packed_set(text: pa.Scalar, shingle: int) -> np.ndarray:
    """Shingle set of one compressed text."""
    return next(shingle_sets(pa.array([zstandard.decompress(text.as_buffer())]), shingle))


def join_near_documents(docs: DataFrame, shingle: int = 5, percent: int = 80,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) of every row.

    Two documents are linked when their sets of ``shingle``-word shingles have
    a Jaccard similarity of at least ``percent`` hundredths.  A text of fewer
    words is one shingle; one without words, or null, links with nothing.  Rows
    that repeat an id are parts of one document; rows without an id get no component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    with shuffle_files_removed(docs.sparkSession):
        sets, components = _sets_and_components(texts, shingle, percent)
    return (sets.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def _sets_and_components(texts: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The size ``n`` of every text's shingle set, and (node, component) of all linked documents."""
    spark = texts.sparkSession
    checkpoint_dir(spark)

    def repeated(grams):
        found, times = np.unique(np.concatenate(grams), return_counts=True)
        often = times > 1
        slots = (found[often] & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times[often])], ["slot", "n"])

    def frequent(batches):
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held += shingle_sets(part["text"], shingle)
                size += sum(len(grams) for grams in held[-part.num_rows:])
                if size >= COUNTED_AT_ONCE:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    # Only an order of shingles: any gives the same links, this one few candidates.  Shingles
    # that share a slot count as one, so the table keeps its size however many there are.
    often = texts.select("text").mapInArrow(frequent, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequency[often["slot"].to_numpy()] = often["n"].to_numpy()
    ranking = spark.sparkContext.broadcast(np.minimum(frequency, 2**31 - 1).astype(np.int32))

    def to_sets(batches):
        for batch in batches:
            for part in slices(batch):
                sizes, sums, parts, firsts = [], [], [], []
                for grams in shingle_sets(part["text"], shingle):
                    rarity = ranking.value[grams & np.uint64(FREQUENCY_SLOTS - 1)]
                    length = len(grams) - needed_overlap(len(grams), percent) + 1 if len(grams) else 0
                    sizes.append(len(grams))
                    sums.append((int(mix(grams).sum(dtype=np.uint64).view(np.int64)), int(mix(~grams).sum(dtype=np.uint64).view(np.int64))))
                    parts.append(np.bincount((mix(grams) >> np.uint64(58)).astype(np.int64), minlength=PARTS).astype(np.int32))
                    firsts.append(grams[np.lexsort((grams, rarity))[:length]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(s, pa.int64()) for s in zip(*sums)),
                     pa.array(parts, pa.list_(pa.int32())), pa.array(firsts, pa.list_(pa.int64()))],
                    ["doc_id", "n", "sum_a", "sum_b", "parts", "first"])

    sets = texts.mapInArrow(to_sets, "doc_id long, n long, sum_a long, sum_b long, parts array<int>, first array<long>").checkpoint()
    same = ["n", "sum_a", "sum_b"]
    full = sets.where("doc_id IS NOT NULL AND n > 0")
    rows = full.groupBy(*same).agg(F.min("doc_id").alias("row"))
    copies = full.select("doc_id", *same).join(rows, same).where("doc_id != row").select("doc_id", "row")

    # Only shingles that two different sets, of two documents, have among their first ones are columns of interest.
    firsts = full.select(F.explode("first").alias("gram"), F.col("sum_a").bitwiseAND(2**31 - 1).cast("int").alias("set"), "doc_id")
    met = key_bitmap(firsts.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high"),
                                                F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                     .where("low != high AND least != most").select("gram"))

    def to_entries(batches):
        for batch in batches:
            lists = batch["first"]
            grams = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            kept = may_hold(met.value, grams)
            owner = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(owner) for c in ("row", *same)), pa.array(grams[kept])],
                                             ["row", *same, "gram"])

    entries = (full.selectExpr("doc_id AS row", *same, "first")
               .mapInArrow(to_entries, "row long, n long, sum_a long, sum_b long, gram long")
               .join(rows, ["row", *same], "left_semi").select("row", "n", "gram").distinct().checkpoint())
    columns = entries.groupBy("gram").agg(F.count("*").alias("length"), F.min("row").alias("least")).where("length > 1")
    entries = entries.join(columns, "gram").checkpoint()

    short = entries.where(F.col("length") <= LONG_COLUMN)
    pairs = (short.select("gram", F.col("row").alias("a"), F.col("n").alias("n_a"))
             .join(short.select("gram", F.col("row").alias("b"), F.col("n").alias("n_b")), "gram")
             .where((F.col("a") < F.col("b")) & _reaches(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent))
             .select("a", "b").distinct().checkpoint())
    groups = connected_components(entries.where((F.col("length") > LONG_COLUMN) & (F.col("row") != F.col("least")))
                                  .select("row", "least").distinct())

    of_a, of_b = (full.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    at_most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = (pairs.join(of_a, "a").join(of_b, "b").where(_reaches(at_most, F.col("n_a"), F.col("n_b"), percent))
             .select("a", "b").distinct().checkpoint())

    def packed_texts(rows: DataFrame) -> DataFrame:
        """Compressed texts, smaller than their shingles, of the documents that ``rows`` names and of a few others."""
        wanted = key_bitmap(rows)

        def pack(batches):
            compressor = zstandard.ZstdCompressor()
            for batch in batches:
                held = batch.filter(pa.array(may_hold(wanted.value, batch["row"].to_numpy())))
                packed = [compressor.compress(text.as_buffer()) for text in held["text"]]
                yield pa.RecordBatch.from_arrays([held["row"], pa.array(packed, pa.binary())], ["row", "packed"])

        return (texts.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("row"), "text")
                .mapInArrow(pack, "row long, packed binary"))

    def count_pairs(batches):
        for batch in batches:
            linked = []
            for pair in zip(batch["packed_a"], batch["packed_b"]):
                one, other = (packed_set(text, shingle) for text in pair)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(shared > 0 and shared * 100 >= (len(one) + len(other) - shared) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def linked(some: DataFrame) -> DataFrame:
        """The pairs whose shared shingles, counted exactly, reach the threshold."""
        one, other = (packed_texts(some.select(x)).toDF(x, f"packed_{x}") for x in "ab")
        return some.join(other, "b").join(one, "a").mapInArrow(count_pairs, "a long, b long").distinct().checkpoint()

    def compare(unit, left, is_same):
        ids = unit["row"].to_numpy()
        grams = [packed_set(text, shingle) for text in unit["packed"]]
        a, b = (np.arange(len(ids)),) * 2 if is_same else (np.flatnonzero(left), np.flatnonzero(~left))
        shared, sizes = overlap_counts(grams, a, b), np.array([len(g) for g in grams])
        links = shared * 100 >= (sizes[a][:, None] + sizes[b] - shared) * percent
        labels = component_labels(links, ids[a], ids[b])
        nodes, labels = np.concatenate([ids[a], ids[b]]), np.concatenate(labels)
        return pa.RecordBatch.from_arrays([pa.array(nodes[nodes != labels]), pa.array(labels[nodes != labels])], ["a", "b"])

    in_groups = compare_in_blocks(packed_texts(groups.select("node")).join(groups.withColumnRenamed("node", "row"), "row"),
                                  "component", "row", compare, "a long, b long").checkpoint()
    firsts_met = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = copies.toDF("a", "b").union(in_groups).union(linked(firsts_met))
    known = connected_components(links).checkpoint()
    label_a, label_b = (known.select(F.col("node").alias(x), F.col("component").alias(f"label_{x}")) for x in "ab")
    apart = (pairs.join(firsts_met, ["a", "b"], "left_anti").join(label_a, "a", "left").join(label_b, "b", "left")
             .where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b").checkpoint())
    return sets, connected_components(known.toDF("a", "b").union(linked(apart)))


def keep_one_of_each(docs: DataFrame, compared: DataFrame | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that are the first there of their group of near-duplicates.

    ``compared`` may hold the texts to compare by the same ids, several of one
    id if need be, where those of ``docs`` have been cut.  Rows without an id stay.
    """
    own = docs[options.get("id_column", "doc_id")]
    groups = join_near_documents(docs if compared is None else compared, **options).select(F.col("doc_id").alias("_id"), "component_id")
    firsts = (docs.select(own.cast("long").alias("_id")).where("_id IS NOT NULL").distinct().join(groups.distinct(), "_id", "left")
              .groupBy(F.coalesce("component_id", "_id")).agg(F.min("_id").alias("_first")).select("_first"))
    return docs.join(firsts, own == F.col("_first"), "left").where(own.isNull() | F.col("_first").isNotNull()).drop("_first")


def ngram_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their four-word shingles."""
    return join_near_documents(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, percent=85)
