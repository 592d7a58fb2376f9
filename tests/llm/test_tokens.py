"""Tokens: encoder, token files, packing and counts against the tokenizer library."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketflow.llm.packing import pack, pack_documents, pack_rest
from basketflow.llm.textgrams import WordSpans, word_hashes
from basketflow.llm.token_counts import TokenCounter, count_tokens
from basketflow.llm.token_files import decode_ranks, encode_ranks, token_digest, write_token_files
from basketflow.llm.tokens import encoder, tokenizer_file

PARTS = [" ", "  ", "\n", "\t", "a", "The", "'", "'s", "'re", "1", "é", "日本", "\x85", " ", "\x1c", ".", ",", "!", "<|endoftext|>", "😀"]


def odd_texts(n: int) -> list[str | None]:
    random.seed(5)
    return [None, "", " ", "same text", "same text", "long " * 30_000,
            *("".join(random.choices(PARTS, k=random.randint(1, 30))) for _ in range(n))]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null, repeated and tied ids, and a column named like an output."""
    rows = [(i, t, "x") for i, t in enumerate(odd_texts(40))] + [(None, "no id", "y"), (3, "same text", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def test_encoder_and_counter_agree_with_library(library):
    texts = odd_texts(3000)
    ids, bounds = encoder(tokenizer_file()).encode(pa.array(texts, pa.string()))
    counts = TokenCounter(tokenizer_file()).count(pa.array(texts, pa.string()))
    for text, a, b, n in zip(texts, bounds[:-1], bounds[1:], counts):
        assert np.array_equal(ids[a:b], library(text)) and n == b - a, text


def test_ranks_round_trip():
    for numbers in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], list(range(1001))):
        ranks = np.array(numbers, dtype="<u4")
        assert np.array_equal(decode_ranks(*encode_ranks(ranks), len(ranks)), ranks)


def test_token_files_hold_all_ids_in_order(spark, docs, library):
    path = os.path.join(tempfile.mkdtemp(), "files")
    write_token_files(docs, path)
    got = sorted(token_digest(spark, path).collect(), key=lambda r: r.start)
    want = [(r.doc_id, zlib.crc32(np.append(library(r.text), np.uint32(0)).astype("<u4"))) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_empty_table(spark, docs):
    none, path = docs.where("false"), os.path.join(tempfile.mkdtemp(), "files")
    write_token_files(none, path)
    assert token_digest(spark, path).count() == pack_documents(none).count() == count_tokens(none).count() == 0


def test_counts(docs, library):
    got = [tuple(r) for r in count_tokens(docs).collect()]
    want = [(r.doc_id, len((r.text or "").encode()), len(library(r.text)), len(library(r.text)) > 1024) for r in docs.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_packing_keeps_every_id_once_without_padding(docs, library):
    pieces = pack_documents(docs.where("doc_id <> 3"), capacity=64).collect()
    texts = {r.doc_id: np.append(library(r.text), np.uint32(1)) for r in docs.collect()}
    by_sequence: dict = {}
    for doc_id in {p.doc_id for p in pieces}:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == texts[doc_id].astype("<u4").tobytes()
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_cheapest_sequence_takes_the_next_document():
    sequences, rest = pack([(0, 0, 60), (1, 0, 30), (2, 0, 30), (3, 0, 20), (4, 0, 7)], 70)
    assert [sum(p[2] for p in s) for s in sequences] == [70, 70]
    assert [sum(p[2] for p in s) for s in pack_rest(rest)] == [4, 2, 1]


def test_crafted_texts_stay_apart(library):
    """Made-up texts of two letters or words whose polynomial hashes agree modulo any power of two."""
    order = "a"
    while len(order) < 2048:
        order += order.translate(str.maketrans("ab", "ba"))
    other = order.translate(str.maketrans("ab", "ba"))
    ids, bounds = encoder(tokenizer_file()).encode(pa.array([order, other]))
    for text, a, b in zip((order, other), bounds[:-1], bounds[1:]):
        assert np.array_equal(ids[a:b], library(text))
    words, bounds = word_hashes(pa.array([" ".join(order), " ".join(other), order, other]))
    keys = WordSpans(words).keys(bounds[:-1], bounds[1:])
    assert len(set(keys.tolist())) == 4
