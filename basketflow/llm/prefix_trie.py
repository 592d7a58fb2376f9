"""The prefix trie of a table of conversations: which beginnings they share.

A node is a distinct sequence of first turns, known by a key chained from its
turns.  Each task builds a z-fast trie of its conversations.  Nodes with one
way on are compacted into edges, and a hash table holds every edge under the
key at its handle: the depth in it that the highest power of two divides.  A
conversation leaves the trie at an edge that a binary search over such depths
finds in a number of look-ups logarithmic in its turns.  The edges are then
expanded, and equal nodes of all tasks are merged by key; so a beginning that
very many conversations share costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import checkpoint_dir

ROOT = bytes(16)
#: Turns that a task's trie holds before it is handed on and a new one begun.
TRIE_TURNS = 1_000_000
BATCH_ROWS = 50_000
#: Parts in which the children of a node look up its smallest member.
SALTS = 16


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Edge:
    """A compacted node: all depths above ``top`` and up to ``end`` have the same members."""

    __slots__ = ("parent", "top", "end", "keys", "words", "below", "least", "sums")

    def __init__(self, parent: "Edge | None", top: int, end: int, keys: list[bytes], words: list[int], width: int):
        self.parent, self.top, self.end, self.keys, self.words = parent, top, end, keys, words
        self.below: dict[bytes, Edge] = {}
        self.least: int | None = None
        self.sums = [0] * width


class PrefixTrie:
    """A z-fast trie of key paths that sums ``width`` numbers over the members of each node."""

    def __init__(self, width: int):
        self.width, self.turns = width, 0
        self.root = Edge(None, -1, 0, [ROOT], [0], width)
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}

    def exit(self, keys: list[bytes]) -> tuple[Edge, int]:
        """The edge where a path leaves the trie, and the depth down to which it follows it."""
        edge, low, high = self.root, 0, len(keys) - 1
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(keys[at])
            if found is None:
                high = at - 1
            elif found.end < len(keys) and found.keys[found.end] == keys[found.end]:
                edge, low = found, found.end
            else:
                return found, self._shared(found, keys, at)
        below = edge.below.get(keys[edge.end + 1]) if edge.end + 1 < len(keys) else None
        return (below, self._shared(below, keys, edge.end + 1)) if below else (edge, edge.end)

    @staticmethod
    def _shared(edge: Edge, keys: list[bytes], low: int) -> int:
        high = min(edge.end, len(keys) - 1)
        while low < high:
            at = (low + high + 1) // 2
            low, high = (at, high) if edge.keys[at] == keys[at] else (low, at - 1)
        return low

    def _hang(self, edge: Edge) -> None:
        """Enter an edge under its parent and its handle."""
        edge.parent.below[edge.keys[edge.top + 1]] = edge
        self.handles[edge.keys[two_fattest(edge.top, edge.end)]] = edge

    def insert(self, keys: list[bytes], words: list[int], member: int, sums: list[int]) -> None:
        """Add a conversation; ``keys`` begins with the root and has an entry for each turn."""
        edge, depth = self.exit(keys)
        if depth < edge.end:
            upper = Edge(edge.parent, edge.top, depth, edge.keys, edge.words, self.width)
            edge.parent, edge.top = upper, depth
            self.edges.append(upper)
            self._hang(upper)
            self._hang(edge)
            edge = upper
        if depth < len(keys) - 1:
            edge = Edge(edge, depth, len(keys) - 1, keys, words, self.width)
            self.edges.append(edge)
            self._hang(edge)
            self.turns += len(keys)
        edge.least = member if edge.least is None else min(edge.least, member)
        edge.sums = [a + b for a, b in zip(edge.sums, sums)]

    def expanded(self) -> Iterator[tuple]:
        """(key, parent's key, depth, words, smallest member, *sums) of every node."""
        for edge in sorted(self.edges, key=lambda e: -e.end):
            if edge.least is None:
                continue  # an empty trie's root
            if edge.parent:
                over = edge.parent
                over.least = edge.least if over.least is None else min(over.least, edge.least)
                over.sums = [a + b for a, b in zip(over.sums, edge.sums)]
            for depth in range(edge.top + 1, edge.end + 1):
                yield (edge.keys[depth], edge.keys[depth - 1] if depth else None, depth, edge.words[depth], edge.least, *edge.sums)


def _conversations(batches: Iterable[pa.RecordBatch], weights: list[str]) -> Iterator[tuple[int, list[bytes], list[int], list[int]]]:
    """(conversation, keys, words, weights) from rows sorted by conversation and turn."""
    current = None
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("conv_id", "turn_hash", "words")]
        extra = list(zip(*(batch[c].to_pylist() for c in weights))) if weights else [()] * batch.num_rows
        for conversation, turn_hash, words, sums in zip(*columns, extra):
            if current is None or current[0] != conversation:
                if current is not None:
                    yield current
                current = conversation, [ROOT], [0], list(sums)
            if turn_hash is not None:
                current[1].append(hashlib.blake2b(current[1][-1] + turn_hash, digest_size=16).digest())
                current[2].append(words)
    if current is not None:
        yield current


def _node_sums(paths: DataFrame, weights: list[str]) -> DataFrame:
    """Every node's smallest member, number of members and sums of ``weights`` over them."""
    sums = ["n_convs", *weights]
    fields = [("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
              ("conv_id", pa.int64()), *((name, pa.int64()) for name in sums)]

    def rows(trie: PrefixTrie) -> Iterator[pa.RecordBatch]:
        held = []
        for node in trie.expanded():
            held.append(node)
            if len(held) == BATCH_ROWS:
                yield batch(held)
                held = []
        if held:
            yield batch(held)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held), fields)], [n for n, _ in fields])

    def to_nodes(batches):
        trie = PrefixTrie(len(sums))
        for member, keys, words, own in _conversations(batches, weights):
            trie.insert(keys, words, member, [1, *own])
            if trie.turns > TRIE_TURNS:
                yield from rows(trie)
                trie = PrefixTrie(len(sums))
        yield from rows(trie)

    columns = "key binary, parent binary, depth long, words long, conv_id long" + "".join(f", {s} long" for s in sums)
    return (paths.mapInArrow(to_nodes, columns).groupBy("key")
            .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
                 F.min("conv_id").alias("conv_id"), *(F.sum(s).alias(s) for s in sums)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Hashed turns in order, stored: what the functions below start from.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``,
    null first, and ties by their hash; a null role or text is empty.  Rows
    without conv_id are left out.  ``conversations`` may name (conv_id) those
    that have no turns.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))).alias("turn_hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        none = conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "turn_hash", "words")))
        rows = rows.union(none)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "turn_hash").checkpoint()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversation_paths``, the root included.

    ``conv_id`` is the smallest member, a conversation that begins with the
    node's turns, and names the node together with ``depth``.  ``n_leaves``
    counts the nodes without children in its subtree, and ``saved_words`` the
    words that need not be read again there when members share their beginnings:
    of each node's last turn, for every member but one.  No conversations
    give no nodes.
    """
    nodes = _node_sums(paths, [])
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").na.fill(0, ["n_children"]).checkpoint()
    # A conversation is the smallest member of the last nodes on its path, from
    # some depth on.  What these nodes save counts for all nodes above them.
    own = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n_convs") - 1) * F.col("words")
    chains = nodes.select("*", F.coalesce(F.sum(saved).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"),
                          (F.lag("depth").over(own).isNull() & F.col("parent").isNotNull()).alias("is_first"))
    totals = nodes.groupBy("conv_id").agg(
        F.max_by((F.col("n_children") == 0).cast("long"), "depth").alias("leaves"), F.sum(saved).alias("saved"))
    sums = _node_sums(paths.join(totals, "conv_id").sortWithinPartitions("conv_id", "turn", "turn_hash"), ["leaves", "saved"])
    salted = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    parents = nodes.where("n_convs > 1").select(F.col("key").alias("parent"), F.col("conv_id").alias("other"), salted.alias("salt"))
    first = (chains.where("is_first").select("key", "parent", F.pmod(F.hash("key"), F.lit(SALTS)).alias("salt"))
             .join(parents, ["parent", "salt"]).select("key", "other"))
    return (chains.join(sums.select("key", "leaves", "saved"), "key").join(first, "key", "left")
            .select("key", "conv_id", "depth", F.when(F.col("parent").isNotNull(), F.coalesce("other", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("above")).alias("saved_words")))


def end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256): for each node where conversations end, the SHA-256
    of their ids, ascending and joined by commas."""

    def to_ends(batches):
        held: list[tuple] = []
        for member, keys, *_ in _conversations(batches, []):
            held.append((keys[-1], member))
            if len(held) == BATCH_ROWS:
                yield ends(held)
                held = []
        if held:
            yield ends(held)

    def ends(held):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), (pa.binary(), pa.int64()))], ["key", "conv_id"])

    def to_digests(batches):
        key, digest = None, None
        for batch in batches:
            done = []
            for at, member in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
                if at == key:
                    digest.update(b",%d" % member)
                    continue
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = at, hashlib.sha256(b"%d" % member)
            if done:
                yield digests(done)
        if key is not None:
            yield digests([(key, digest.hexdigest())])

    def digests(done):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))], ["key", "ends_sha256"])

    return (paths.mapInArrow(to_ends, "key binary, conv_id long").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(to_digests, "key binary, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with the digests of the conversations that end at each."""
    paths = conversation_paths(turns, conversations)
    nothing = hashlib.sha256().hexdigest()
    return (prefix_trie(paths).join(end_digests(paths), "key", "left").drop("key")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))))
