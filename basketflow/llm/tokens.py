"""Exact token ids of whole texts, from a ``tokenizers`` file, at corpus speed.

A byte-level BPE tokenizer always starts a new piece at certain places, such
as a space before a letter, so the ids of a text are the ids of the units
between such places in a row.  Text repeats its words, so each Python worker
encodes a unit once and afterwards looks it up by its hash.  Tokenizers of
any other kind encode whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from basketflow.llm.textgrams import span_hashes, text_bytes

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
UNITS_KEPT = 3_000_000
SLOTS = 1 << 22
SLICE_BYTES = 4_000_000

_PUNCTUATION = b"!\"#$%&*),.:;?"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13]] = True
_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[list(_PUNCTUATION)] = True
_PRINTED = np.zeros(256, dtype=bool)
_PRINTED[33:127] = True
#: First bytes of characters that are never white space.
_STARTS_PRINTED = _PRINTED.copy()
_STARTS_PRINTED[0xC3:0xF5] = True
_STARTS_PRINTED[[0xE1, 0xE2, 0xE3]] = False

_encoders: dict[tuple, "Encoder"] = {}


def tokenizer_file(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def has_byte_units(spec: dict) -> bool:
    """Whether a tokenizer file splits text as ``unit_starts`` assumes."""
    split = spec.get("pre_tokenizer") or {}
    border = {chr(c) for c in _PUNCTUATION + b" \t\n\v\f\r"}
    plain = all(not border & set(t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                for t in spec.get("added_tokens", []))
    return (plain and spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a new unit begins: texts, a space before a printed
    character, a lone line break and what follows it, and punctuation after a letter."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    before, here = data[:-1], data[1:]
    printed = _STARTS_PRINTED[here]
    starts[:len(data) - 1] |= (before == 32) & printed
    starts[1:len(data)] |= _LETTER[before] & _ENDS_WORD[here]
    alone = _PRINTED[data[:-2]] & _BREAK[data[1:-1]] & printed[1:]
    starts[1:len(data) - 1] |= alone
    starts[2:len(data)] |= alone
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class Encoder:
    """Encodes texts as the ``tokenizers`` library does, without added special tokens.

    Strings of special tokens inside texts become those tokens, the library's
    default, or with ``plain`` ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        with open(path, encoding="utf-8") as file:
            self.by_unit = has_byte_units(json.load(file))
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def pieces(self) -> list[bytes]:
        """Bytes that each id of a byte-level vocabulary stands for."""
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = sorted(set(range(256)) - set(shown))  # written as the characters from U+0100 on
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pieces = [b""] * self.size
        for piece, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            known = all(c in byte_of for c in piece)
            pieces[number] = bytes(byte_of[c] for c in piece) if known else piece.encode()
        return pieces

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return unit_starts(data, offsets)

    def _forget(self) -> None:
        self.known = np.zeros(1, np.uint64)
        self.begin = np.zeros(1, np.int64)
        self.length = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.tables = np.zeros((2, SLOTS), np.int32)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, lengths = array("I"), []
        for start in range(0, len(texts), 10_000):
            for encoding in self.tokenizer.encode_batch_fast(texts[start:start + 10_000], add_special_tokens=False):
                ids = encoding.ids
                flat.extend(ids)
                lengths.append(len(ids))
        return np.frombuffer(flat, dtype=np.uint32) if flat else np.zeros(0, np.uint32), np.array(lengths, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each known unit, 0 for the others.  A unit lies in one of two slots."""
        place = self.tables[0][hashes & np.uint64(SLOTS - 1)]
        other = np.flatnonzero(self.known[place] != hashes)
        second = self.tables[1][(hashes[other] >> np.uint64(32)) & np.uint64(SLOTS - 1)]
        place[other] = np.where(self.known[second] == hashes[other], second, 0)
        return place

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode units that were not found; returns their numbers."""
        raw = data.tobytes()
        ids, lengths = self._library([raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())])
        numbers = len(self.known) + np.arange(len(hashes))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(lengths) - lengths])
        self.length = np.concatenate([self.length, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.known = np.concatenate([self.known, hashes])
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        taken = self.tables[0][slots] > 0
        self.tables[0][slots[~taken]] = numbers[~taken]
        lost = self.tables[0][slots] != numbers
        self.tables[1][(hashes[lost] >> np.uint64(32)) & np.uint64(SLOTS - 1)] = numbers[lost]
        return numbers

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the bounds of each text's ids; null is empty."""
        if not self.by_unit:
            ids, lengths = self._library([text or "" for text in column.to_pylist()])
            return ids, np.concatenate([[0], np.cumsum(lengths)])
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = self._starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        units = self._find(hashes)
        new = np.flatnonzero(units == 0)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            if len(self.known) > 1 and len(self.known) + len(distinct) > UNITS_KEPT:
                self._forget()
                return self.encode(column)
            units[new] = self._learn(data, starts[new[first]], ends[new[first]], distinct)[which]
        lengths = self.length[units]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.begin[units] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


class PieceEncoder(Encoder):
    """Encodes texts as the ``sentencepiece`` library does.

    The library puts a space before a text.  Here texts come with that space,
    so that both kinds of encoder see the same bytes.  Where no piece holds a
    space after another character, each word is a unit.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        text = spec.normalizer_spec
        inner = any("\u2581" in p.piece.lstrip("\u2581") for p in spec.pieces)
        self.by_unit = (spec.trainer_spec.model_type == spec.trainer_spec.BPE and text.add_dummy_prefix and not inner
                        and not text.remove_extra_whitespaces and not text.precompiled_charsmap)
        self._forget()

    def pieces(self) -> list[bytes]:
        """Bytes that each piece stands for: U+2581 is a space, <0xHH> a byte."""
        return [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                else self.model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(self.size)]

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        starts[offsets] = True
        return np.flatnonzero(starts[:-1])

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, lengths = array("I"), []
        for start in range(0, len(texts), 10_000):
            for ids in self.model.encode([t[1:] for t in texts[start:start + 10_000]], num_threads=1):
                ids = ids or [self.model.piece_to_id("\u2581")]  # the library puts no space before an empty text
                flat.extend(ids)
                lengths.append(len(ids))
        return np.frombuffer(flat, dtype=np.uint32) if flat else np.zeros(0, np.uint32), np.array(lengths, np.int64)


def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for ``path``, made once per process."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = PieceEncoder(path) if path.endswith(".model") else Encoder(path, plain)
    return _encoders[path, plain]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have at most ``size`` bytes in all (a longer text
    comes alone), so that memory does not depend on the batch size."""
    _, offsets = text_bytes(batch[column])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
