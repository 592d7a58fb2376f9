"""Token alignment against the libraries and a byte-by-byte reading of overlaps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketflow.llm.token_alignment import Fragment, Tokens, _align_batch, align_tokens, count_links, fragment
from basketflow.llm.tokens import PIECE_BPE, encoder, tokenizer_file
from tests.llm.test_tokens import PARTS, odd_texts


@pytest.fixture(scope="module")
def both():
    """Tokens of a text by both libraries as (id, bytes)."""
    a = Tokenizer.from_file(tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE))
    a_pieces, b_pieces = (encoder(tokenizer_file(n), True).pieces() for n in ("byte_bpe_50k.json", PIECE_BPE))

    def tokens(text):
        if not text:
            return [], []
        sides = ([(i, a_pieces[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
                 [(i, b_pieces[i]) for i in b.encode(text)])
        return sides if all(b"".join(p for _, p in s) == (" " + text).encode() for s in sides) else ([], [])

    return tokens


def brute_force(texts, both):
    """Counts, groups and links of each text, byte by byte."""
    rows, docs = [], Counter()
    for text in texts:
        a, b = both(text)
        owners, ends = [], []
        for side in (a, b):
            owners.append([k for k, (_, p) in enumerate(side) for _ in p])
            ends.append(set(np.cumsum([len(p) for _, p in side]).tolist()))
        links = sorted(set(zip(*owners)))
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        docs.update(set(pairs))
        groups, low = [], 0
        for cut in sorted(ends[0] & ends[1]):
            own = [dict.fromkeys(o[low:cut]) for o in owners]
            groups.append("|".join(",".join(str(side[k][0]) for k in o) for side, o in zip((a, b), own)))
            low = cut
        rows.append((len(a), len(b), len(groups), ";".join(groups), pairs))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(*r[:3], len(r[4]), r[3], sum(docs[p] == best[p[0]] for p in r[4]), sum(docs[p] for p in r[4])) for r in rows]


@pytest.mark.parametrize("range_bytes,table_pairs", [(1 << 16, 4_000_000), (40, 20)])
def test_alignment(spark, both, range_bytes, table_pairs):
    """Small limits send most texts through the tree and most counts through the join."""
    random.seed(3)
    texts = [t and t[:3000] for t in odd_texts(150)] + ["x▁y", "日本語" * 60, "the end. " * 30]
    texts += [" ".join("".join(random.choices(PARTS, k=4)) for _ in range(40)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a long").repartition(3)
    aligned = align_tokens(docs, range_bytes=range_bytes)
    judged = count_links(aligned, encoder(tokenizer_file(PIECE_BPE)).size, table_pairs)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in judged.collect()}
    assert got == dict(enumerate(brute_force(texts, both)))
    assert count_links(align_tokens(docs.where("false")), 32_000).count() == 0


def test_fragments_compose_in_any_order():
    ends = [np.unique(np.random.default_rng(s).integers(1, 200, 60)) for s in (1, 2)]
    tokens = Tokens(ends[0], ends[0], ends[1], ends[1])
    parts = [fragment(tokens.between(low, low + 10)) for low in range(0, 200, 10)]

    def groups(part: Fragment):
        stretches = [part.prefix, *part.closed] + ([part.suffix] if part.suffix else [])
        return [x.tolist() for x in stretches[0] + stretches[-1]], sum(len(t.a) for t in stretches)

    left = parts[0]
    for part in parts[1:]:
        left = left + part
    right = parts[-1]
    for part in reversed(parts[:-1]):
        right = part + right
    assert groups(left) == groups(right) and groups(left)[1] == len(ends[0])


def test_memory_does_not_grow_with_the_batch():
    import tracemalloc

    def peak(rows):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(rows)), "text": ["the same words again and again " * 1000] * rows})
        tracemalloc.start()
        try:
            assert sum(part.num_rows for part in _align_batch(batch, (tokenizer_file(), tokenizer_file(PIECE_BPE)))) == rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(1)  # loads the vocabularies
    assert peak(120) < 1.5 * peak(30)
