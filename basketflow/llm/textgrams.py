"""Vectorised word and shingle hashing over Arrow string columns.

Texts are hashed straight from the UTF-8 buffer of an Arrow batch: one pass
of numpy operations over the bytes gives a 64-bit hash per word, whatever
the number of documents in the batch.  Words are maximal runs of bytes other
than space and the controls 0x09-0x0D, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LENGTH = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(2**61 - 1)
_BASE = 0x1E3779B97F4A7C15 % (2**61 - 1)
_BASE_INVERSE = pow(_BASE, -1, 2**61 - 1)
_SLOTS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
#: Masks for the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime 2^61 - 1."""
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.minimum(x, x - _PRIME)  # below the prime the difference wraps round to a larger number


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo 2^61 - 1 of numbers below it, by halves of 31 bits."""
    half, low = np.uint64(31), np.uint64(2**31 - 1)
    a_high, a_low, b_high, b_low = a >> half, a & low, b >> half, b & low
    middle = a_high * b_low + a_low * b_high
    return _reduced(np.uint64(2) * a_high * b_high + (middle >> np.uint64(30))
                    + ((middle & np.uint64(2**30 - 1)) << half) + a_low * b_low)


def _power(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^61 - 1; the longest row made so far is kept."""
    row = _powers.get(base, np.ones(1, np.uint64))
    while len(row) < size:
        step = np.uint64(pow(base, len(row), 2**61 - 1))
        row = np.concatenate([row, times(row, np.full(len(row), step))])
    if len(row) <= 2 * BLOCK_BYTES:
        _powers[base] = row
    return row[:size]


class WordSpans:
    """Order-dependent keys of any spans of a sequence of word hashes: polynomials
    modulo a prime, so that texts made of two words in a crafted order differ too."""

    def __init__(self, words: np.ndarray):
        self.down = _power(_BASE_INVERSE, len(words) + 2)
        terms = times(_reduced(words), _power(_BASE, len(words)))
        low = np.cumsum(terms & np.uint64(2**32 - 1), dtype=np.uint64)
        high = _reduced(np.cumsum(terms >> np.uint64(32), dtype=np.uint64))
        shifted = _reduced((high >> np.uint64(29)) + ((high & np.uint64(2**29 - 1)) << np.uint64(32)))
        self.sums = np.concatenate([[np.uint64(0)], _reduced(shifted + _reduced(low))])

    def _key(self, total: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix(total + lengths.astype(np.uint64) * _LENGTH).view(np.int64)

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _reduced(self.sums[ends] + _PRIME - self.sums[starts])

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Key of the words ``starts[i]:ends[i]``."""
        return self._key(times(self._between(starts, ends), self.down[starts]), ends - starts)

    def keys_without(self, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Key of the words ``starts[i]:ends[i]`` without the one at ``places[i]``."""
        before = times(self._between(starts, places), self.down[starts])
        after = times(self._between(places + 1, ends), self.down[starts + 1])
        return self._key(_reduced(before + after), ends - starts - 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span ``starts[i]:ends[i]``, wherever it lies.

    A span is read eight bytes at a time.  Each eight are mixed with their
    place in the span, and the results are added up; most words need one read.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))
    sizes = ends - starts
    sums = mix((eight[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + _LENGTH)
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) >> 3
        firsts = np.cumsum(more) - more
        place = np.arange(1, firsts[-1] + more[-1] + 1) - np.repeat(firsts, more)
        at = np.repeat(starts[long], more) + 8 * place
        rest = eight[at] & _FIRST_BYTES[np.minimum(np.repeat(ends[long], more) - at, 8)]
        sums[long] += np.add.reduceat(mix(rest + mix((place + 1).astype(np.uint64) * _LENGTH)), firsts)
    return mix(sums + sizes.astype(np.uint64) * _LENGTH)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (relative to the first byte) of a string column; null is empty."""
    column = column.cast(pa.string()).fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about one block that end between words, so a very long
    text is hashed piece by piece in bounded memory."""
    start, size = 0, len(data)
    while start < size:
        end = min(start + BLOCK_BYTES, size)
        if end < size:
            spaces = np.flatnonzero(_is_space(data[start:end]))
            border = offsets[np.searchsorted(offsets, end, "right") - 1]
            end = max(start + int(spaces[-1]) + 1 if len(spaces) else start, int(border))
            while end <= start:  # one word longer than a block
                start_of_rest = start + BLOCK_BYTES
                rest = np.flatnonzero(_is_space(data[start_of_rest:]))
                after = offsets[np.searchsorted(offsets, start_of_rest, "left")]
                end = min(start_of_rest + int(rest[0]) + 1 if len(rest) else size, int(after))
        yield start, end
        start = end


def _word_places(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Block by block: its bytes with A-Z in lower case, where it begins, and where its words start and end in it."""
    for low, high in _cuts(data, offsets):
        part = _lower(data[low:high])
        word = ~_is_space(part)
        fresh = np.ones(len(part) + 1, dtype=bool)
        fresh[1:-1] = ~word[:-1]
        inner = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")]
        fresh[inner - low] = True
        starts = np.flatnonzero(word & fresh[:-1])
        if not len(starts):
            continue
        last = fresh[1:].copy()
        last[:-1] |= ~word[1:]
        yield part, low, starts, np.flatnonzero(word & last) + 1


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the bounds of each text's words:
    text i has the words ``bounds[i]:bounds[i + 1]``."""
    data, offsets = text_bytes(column)
    hashes, starts_all = [], []
    for part, low, starts, ends in _word_places(data, offsets):
        hashes.append(span_hashes(part, starts, ends))
        starts_all.append(starts + low)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_all), offsets)


def words_with_digits(column: pa.Array) -> np.ndarray:
    """Whether each word of ``word_hashes`` holds a digit 0-9."""
    found = [np.zeros(0, bool)]
    for part, _, starts, _ in _word_places(*text_bytes(column)):
        found.append(np.zeros(len(starts), bool))
        digits = np.flatnonzero((part >= 48) & (part <= 57))
        found[-1][np.searchsorted(starts, digits, "right") - 1] = True
    return np.concatenate(found)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``size``-word shingles; a
    text with fewer words has its whole sequence as one, a text without words none."""
    words, bounds = word_hashes(column)
    grams = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        grams += words[k:k + len(grams)] * _SLOTS[k]
    grams = mix(grams)
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= size:
            yield np.unique(grams[low:high - size + 1])
        elif high > low:
            yield WordSpans(words[low:high]).keys(np.array([0]), np.array([high - low])).view(np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)
