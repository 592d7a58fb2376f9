"""Deduplication and vector search against brute force on small tables."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import ngram_join
from basketflow.llm.bitmaps import key_bitmap, may_hold
from basketflow.operators.components import connected_components
from basketflow.llm.embedding_dedup import find_near_vectors
from basketflow.llm.line_dedup import drop_repeated_lines, within_one_word
from basketflow.llm.ngram_join import join_near_documents, keep_one_of_each
from basketflow.llm.vector_search import top_inner_products
from basketflow.session import shuffle_files_removed


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_connected_components(spark):
    random.seed(1)
    links = [(random.randint(0, 300), random.randint(0, 300)) for _ in range(150)] + [(500 + i, 501 + i) for i in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({n for pair in links for n in pair}, links)
    assert got == {n: c for n, c in want.items() if any(n in p and p[0] != p[1] for p in links)}


def test_bitmap_holds_every_key(spark):
    """It is sparse whatever the number of keys; where its greatest size would be crowded, all keys pass."""
    rng = np.random.default_rng(5)
    keys, others = (rng.integers(-2**63, 2**63, 3000) for _ in range(2))
    table = spark.createDataFrame([(int(k),) for k in keys], "key long")
    for some, n in ((table, 3000), (table.limit(0), 0)):
        bitmap = key_bitmap(some).value
        assert may_hold(bitmap, keys).sum() == n and may_hold(bitmap, others).mean() < 0.05 and len(bitmap) <= 1 + n
    crowded = key_bitmap(table, most_bits=1 << 12).value
    assert crowded is None and may_hold(crowded, others).all()


@pytest.mark.parametrize("long_column", [32, 3])
def test_ngram_join(spark, monkeypatch, long_column):
    """Near copies with changed words; a low ``LONG_COLUMN`` sends them through the block product."""
    monkeypatch.setattr(ngram_join, "LONG_COLUMN", long_column)
    random.seed(2)
    words = [f"w{i}" for i in range(400)]
    base = random.choices(words, k=120)
    texts = [None, "", "one two", "One  two", "one two three four"]
    for i in range(30):
        copy = list(base)
        for _ in range(i % 4):
            copy[random.randrange(120)] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(random.choices(words, k=60)) for _ in range(20)]

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + 4]) for i in range(len(own) - 3)} if len(own) > 3 else {tuple(own)} - {()}

    sets = dict(enumerate(map(shingles, texts)))
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = join_near_documents(docs, shingle=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets, links)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert keep_one_of_each(docs.where("false")).count() == 0


def test_line_dedup(spark):
    line = "the quick brown fox jumps over the lazy dog again today"
    docs = spark.createDataFrame([
        (1, f"{line}\nshort line"), (2, f"own text\n{line.upper()}\nshort line"), (3, line.replace("lazy", "sleepy")),
        (4, line.replace("quick ", "")), (5, line.replace("quick", "slow").replace("lazy", "sleepy")), (6, None), (7, ""),
        (None, line)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got[1] == (f"{line}\nshort line", 0) and got[2] == ("own text", 2)
    assert got[3] == got[4] == ("", 1)
    assert got[5][1] == 1  # one word from document 3, though that line goes too
    assert got[6] == (None, 0) and got[7] == ("", 0) and got[None] == (line, 0)
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_short_lines_have_near_copies(spark):
    texts = ["Written by the whole team", "Written by the old team", "Written by the whole big team", "by the whole team", "Read by the whole team now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(docs).where("lines_dropped = 1").collect()} == {1, 2}


def test_within_one_word():
    assert within_one_word("a b c", "a b c") and within_one_word("a b c", "A x c") and within_one_word("a b c", "a c")
    assert within_one_word("a a b", "a b") and not within_one_word("a b c", "b c a") and not within_one_word("a b c", "a")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near copies, exact copies, and vectors that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + 0.1 * rng.standard_normal(16)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(5)] + [rows[7]]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_vectors(vectors):
    rows, odd, df = vectors
    held = dict(rows)
    ids, values = np.array(list(held)), np.array(list(held.values()))
    values = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = values @ values.T >= 0.9
    got = {r.vec_id: r for r in find_near_vectors(df, recall=0.999).collect()}
    assert len(got) == len(held) + len(odd) and all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    found = sum(got[i].n_links for i in held)
    assert 0.9 * (linked.sum() - len(ids)) <= found <= linked.sum() - len(ids)
    assert all(got[i].component_id == 7 for i in range(1000, 1005))


def test_vector_search(vectors):
    rows, _, df = vectors
    held = dict(rows) | {2100: [0.0] * 16}
    ids, values = np.array(list(held)), np.floor(1024 * np.array(list(held.values()))).astype(np.int64)
    got = top_inner_products(df, df.where("vec_id % 100 = 0")).collect()
    for query in {r.query_id for r in got} | {0, 100, 200, 1000}:
        scores = values @ values[ids == query][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == [
            (ids[i], scores[i]) for i in best]
    assert top_inner_products(df.where("false"), df).count() == 0


def test_a_changed_number_is_no_small_edit(spark):
    docs = spark.createDataFrame([(1, "he was born in 1950"), (2, "he was born in 1951"), (3, "she was born in 1950")], "doc_id long, text string")
    assert {r.doc_id: r.lines_dropped for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 0, 3: 1}


def test_an_earlier_line_with_another_number_hides_no_near_copy(spark):
    """The first three lines differ from the last in a number, the fourth in a plain word."""
    texts = ["he was born in 1950 at home", "he was born in 1951 at home", "he was born in at home", "he was raised in 1952 at home",
             "he was born in 1952 at home"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(docs).where("lines_dropped = 1").collect()} == {4}


def test_near_lines_match_brute_force(spark):
    """Each line goes when any earlier one is a copy or one word away, whatever other lines lie between."""
    import random
    random.seed(5)
    texts = [" ".join(random.choices(["a", "b", "c7", "8"], k=random.choice([5, 6, 7]))) for _ in range(400)]
    want = {i for i, t in enumerate(texts) if any(within_one_word(t, earlier) for earlier in texts[:i])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id for r in drop_repeated_lines(docs).where("lines_dropped = 1").collect()} == want


def test_shuffle_files_go_when_their_query_ends(spark):
    """Not only when the driver collects its garbage; afterwards the session is as before."""
    def shuffled():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {path for path in blocks.mkString("\n").split("\n") if "/shuffle_" in path}

    def left_by_a_query():
        before = shuffled()
        assert spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().count() == 7
        until = time.monotonic() + 5
        while (left := shuffled() - before) and time.monotonic() < until:
            time.sleep(0.1)
        return left

    with shuffle_files_removed(spark):
        assert not left_by_a_query()
    assert left_by_a_query()
