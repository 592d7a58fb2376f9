"""Token counts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers read a text without building its tokens.

* The *splitter* reads character classes and marks where the tokenizer's
  pieces (words with their space, numbers, punctuation, white space) begin.
  It has thirteen states, so a chunk of text is a map from the state before it to
  the state after it.  The maps of all chunks of a batch come from one
  vectorised pass and are composed by a parallel prefix scan, which gives
  every chunk its true first state; a second pass emits the marks.
* The *merger* reads the bytes of a piece.  Each transition carries the
  number of tokens by which the count changes, so a piece's count is the sum
  along its path.  Its states are compiled when a text first reaches them.

The merger rests on a property of byte-pair encoding: ids are the encoding of
their bytes exactly if every two neighbours are.  A state therefore only
needs, for each ending of the piece that may still grow into a token, the
last token before that ending and the count up to there.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.textgrams import BLOCK_BYTES, text_bytes
from basketflow.llm.tokens import has_byte_units, slices, tokenizer_file

CHUNK = 128
STATES_KEPT = 1 << 18

# Character classes of the splitter.
CLASSES = LETTER, SHORT, R, V, L, E, NUMBER, SPACE, BLANK, QUOTE, OTHER, END = range(12)
# States: nothing open; inside letters, numbers, other characters; white space of one
# or more characters that ends in a space or in another blank; a quote that
# may open a contraction, also with its first letter.
STATES = (FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK,
          OPEN_QUOTE, QUOTE_R, QUOTE_V, QUOTE_L) = range(12)
#: Marks that a transition emits: a piece begins here, or began one character earlier.
HERE, EARLIER = 1, 2


def _compile_splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by state and class."""
    letters = {LETTER, SHORT, R, V, L, E}
    run = {**{c: IN_LETTERS for c in letters}, NUMBER: IN_NUMBER, OTHER: IN_OTHER,
           SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: OPEN_QUOTE, END: FRESH}
    goes, marks = np.zeros((len(STATES), len(CLASSES)), np.uint8), np.zeros((len(STATES), len(CLASSES)), np.uint8)

    def after(state: int, c: int) -> tuple[int, int]:
        blank = c in (SPACE, BLANK)
        if c == END:
            return FRESH, HERE | (EARLIER if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0)
        if state == IN_LETTERS and c in letters or state == IN_NUMBER and c == NUMBER:
            return state, 0
        if state in (IN_OTHER, OPEN_QUOTE) and c in (OTHER, QUOTE):
            return IN_OTHER, 0
        if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
            if blank:
                return MORE_SPACE if c == SPACE else MORE_BLANK, 0
            joined = IN_OTHER if c == QUOTE else run[c]
            return {ONE_SPACE: (joined, 0), MORE_SPACE: (joined, EARLIER),
                    ONE_BLANK: (run[c], HERE), MORE_BLANK: (run[c], HERE | EARLIER)}[state]
        if state == OPEN_QUOTE and c == SHORT:
            return FRESH, 0
        if state == OPEN_QUOTE and c in (R, V, L):
            return {R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[c], 0
        if state in (QUOTE_R, QUOTE_V, QUOTE_L):
            if c == (L if state == QUOTE_L else E):
                return FRESH, 0
            return run[c], EARLIER if c in letters else EARLIER | HERE
        return run[c], HERE

    for state in STATES:
        for c in CLASSES:
            goes[state, c], marks[state, c] = after(state, c)
    return goes, marks


GOES, MARKS = _compile_splitter()
#: Next state by state and two characters: the classes of both, the first times their number.
GOES_TWICE = GOES[GOES].reshape(len(STATES), -1)


def _character_classes() -> np.ndarray:
    """Class of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.array([by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    for text, c in ((" ", SPACE), ("'", QUOTE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(x) for x in text]] = c
    return table


def chunk_maps(classes: np.ndarray) -> np.ndarray:
    """For each row of classes the state after it, by the state before it."""
    maps = np.tile(np.arange(len(STATES), dtype=np.uint8), (len(classes), 1))
    for pair in (classes[:, ::2] * np.uint8(len(CLASSES)) + classes[:, 1::2]).T:
        maps = GOES_TWICE[maps, pair[:, None]]
    return maps


def prefix_scan(maps: np.ndarray) -> np.ndarray:
    """Composition of each map with all maps before it, in a logarithmic number of steps."""
    done, step = maps.copy(), 1
    while step < len(done):
        done[step:] = np.take_along_axis(done[step:], done[:-step], axis=1)
        step *= 2
    return done


def piece_marks(classes: np.ndarray) -> np.ndarray:
    """Marks of every character of a stream in which each text ends with ``END``."""
    padded = np.full(-(-len(classes) // CHUNK) * CHUNK, END, np.uint8)
    padded[:len(classes)] = classes
    chunks = padded.reshape(-1, CHUNK)
    state = np.full(len(chunks), FRESH, np.uint8)
    state[1:] = prefix_scan(chunk_maps(chunks))[:-1, FRESH]
    marks = np.empty(chunks.shape, np.uint8)
    for i, column in enumerate(chunks.T):
        marks[:, i] = MARKS[state, column]
        state = GOES[state, column]
    return marks.reshape(-1)[:len(classes)]


def _byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merger:
    """Transducer from the bytes of a piece to its number of tokens."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in reversed(list(enumerate(merges)))}
        tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        self.tokens = {t for t in tokens if self._merged([bytes([b]) for b in t]) == [t]}
        self.open = {t[:i] for t in self.tokens for i in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.column, self.columns = np.zeros(256, np.uint8), 0  # of each byte that has occurred
        self.goes = np.full((1024, 32), -1, np.int32)
        self.adds = np.zeros((1024, 32), np.int8)

    def _merged(self, parts: list[bytes]) -> list[bytes]:
        """Apply the merges in order of rank."""
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            joined, i = [], 0
            while i < len(parts):
                pair = tuple(parts[i:i + 2]) == best
                joined.append(parts[i] + parts[i + 1] if pair else parts[i])
                i += 1 + pair
            parts = joined
        return parts

    def _neighbours(self, left: bytes | None, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their bytes."""
        if left is None:
            return True
        if (left, right) not in self.fits:
            self.fits[left, right] = self._merged([bytes([b]) for b in left + right]) == [left, right]
        return self.fits[left, right]

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition from ``state`` by ``byte``.  A state lists the
        endings that may grow into a token, longest first, each with the last
        token before it and the count there less the count of the whole."""
        last = bytes([byte])
        grown = [(ending + last, left, count) for ending, left, count in self.states[state]]
        token, before = next((e, c) for e, left, c in grown if e in self.tokens and self._neighbours(left, e))
        added = before + 1
        after = (*((e, left, count - added) for e, left, count in grown if e in self.open), (b"", token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == len(self.goes):
                self._widen(0)
        self.goes[state, self.column[byte]], self.adds[state, self.column[byte]] = number, added

    def _widen(self, axis: int) -> None:
        self.goes = np.concatenate([self.goes, np.full_like(self.goes, -1)], axis)
        self.adds = np.concatenate([self.adds, np.zeros_like(self.adds)], axis)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of every piece ``starts[i]:ends[i]``."""
        if len(self.states) > STATES_KEPT:
            self._restart()
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if not self.column[byte]:
                self.columns += 1  # column 0 stays unused
                self.column[byte] = self.columns
                if self.columns == self.goes.shape[1]:
                    self._widen(1)
        columns = self.column[data]
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
        for i, n in enumerate(running):
            here, at = state[:n], starts[:n] + i
            column = columns[at]
            following = self.goes[here, column]
            missing = following < 0
            if missing.any():
                for pair in np.unique(here[missing].astype(np.int64) * 256 + data[at[missing]]).tolist():
                    self._compile(*divmod(pair, 256))
                following = self.goes[here, column]
            total[:n] += self.adds[here, column]
            state[:n] = following
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Counts the tokens of texts as the ``tokenizers`` library would for one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not has_byte_units(spec) or spec["model"]["type"] != "BPE" or spec["model"].get("ignore_merges"):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer that merges by rank")
        self.special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self.classes = _character_classes()
        self.merger = Merger(spec)

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of the texts of one block of bytes."""
        first = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
        lead = data[first].astype(np.int64)
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        tail = [padded[first + k].astype(np.int64) & 0x3F for k in (1, 2, 3)]
        code = np.where(lead < 0x80, lead, np.where(
            lead < 0xE0, (lead & 0x1F) << 6 | tail[0], np.where(
                lead < 0xF0, (lead & 0x0F) << 12 | tail[0] << 6 | tail[1],
                (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2])))
        ends = np.searchsorted(first, offsets[1:])
        stream = np.insert(self.classes[code], ends, END)
        marks = piece_marks(stream)
        begins = (marks & HERE) > 0
        begins[:-1] |= (marks[1:] & EARLIER) > 0
        is_end = np.zeros(len(stream), bool)
        is_end[ends + np.arange(len(ends))] = True
        starts = first[begins[~is_end]]
        counts = self.merger.counts(data, starts, np.append(starts[1:], len(data)))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)])

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of every text; null is empty."""
        data, offsets = text_bytes(column)
        raw, found = data.tobytes(), np.zeros(len(offsets) - 1, np.int64)
        cuts, keep = [offsets], None
        for token in self.special:  # a special string in a text is one token and divides it
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                if at + len(token) <= offsets[text + 1]:
                    keep = np.ones(len(data), bool) if keep is None else keep
                    if keep[at:at + len(token)].all():
                        keep[at:at + len(token)] = False
                        found[text] += 1
                        cuts.append(np.array([at]))
                at = raw.find(token, at + (len(token) if keep is not None and not keep[at] else 1))
        if keep is not None:
            bounds = np.sort(np.concatenate(cuts))
            left = np.concatenate([[0], np.cumsum(keep)])
            data, pieces = data[keep], left[bounds]
        else:
            bounds = pieces = offsets
        counts, low = np.zeros(len(pieces) - 1, np.int64), 0
        while low < len(counts):
            high = max(low + 1, int(np.searchsorted(pieces, pieces[low] + BLOCK_BYTES, "right")) - 1)
            part = pieces[low:high + 1]
            counts[low:high] = self._block(data[part[0]:part[-1]], part - part[0])
            low = high
        total = np.concatenate([[0], np.cumsum(counts)])
        firsts = np.searchsorted(bounds, offsets, "left")
        firsts[-1] = len(counts)
        return found + np.diff(total[firsts])


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    A null text is empty; repeated rows and null ids are counted like others.
    """
    tokenizer = tokenizer or tokenizer_file()
    kind = docs.schema[id_column].dataType.simpleString()

    def to_counts(batches):
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, TokenCounter(tokenizer))
        for batch in batches:
            for part in slices(batch):
                counts = counter.count(part["text"])
                sizes = np.diff(text_bytes(part["text"])[1])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(counts > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(to_counts, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
