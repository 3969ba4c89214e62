"""The tree of shared beginnings of conversations, by z-fast tries.

Conversations that start with the same turns share a path from the root; each further
turn is a node.  What a model computed for a shared node once can serve all conversations
below it, so the tree tells how much a cache of prompts saves.

Every task inserts its conversations into tries, one batch after the other.  A trie keeps only
compacted nodes, those where paths part or end.  Each is found by the hash of one prefix, its
handle: of the depths on the node's edge, the one that the highest power of two divides.  So a
binary search over depths finds where a conversation leaves the trie, and there it is inserted.
The edges are then expanded to one row a turn, and Spark adds up equal prefixes of all tries.

Sums over subtrees need no walk through the tree, because they add up over conversations: a
conversation owns the nodes where it is the smallest member, which are the end of its path, and
saves the words of all nodes before them.

A null role or text counts as empty.  Conversations without turns belong to the root alone.  Rows
without a ``conv_id`` belong to no conversation and are left out.  If an id repeats, one of its rows
counts, that with the least hashes.  No conversations make no nodes, not even a root.  The hashes of a
conversation's turns must fit in the memory of a task, its texts are only read as they stand in its row.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import RangeHash, bounded_batches, mixed, stored

#: Turns that a trie takes before the next one starts.
BATCH_TURNS = 500_000
WORD = r"[^\x20\x09-\x0D]+"
JOB = "prefix-trie"
KEY = ["depth", "key", "more"]


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text) from a row for each turn, in order of ``turn``, nulls first.

    Turns of equal number follow in order of role and text.
    """
    clean = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", *clean).alias("turn"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the turns above ``start`` up to ``end`` of the path ``keys``."""

    __slots__ = ("keys", "start", "end", "above", "members", "least")

    def __init__(self, keys: list, start: int, end: int, above: Node | None):
        self.keys, self.start, self.end, self.above = keys, start, end, above
        self.members, self.least = 0, None


class ZFastTrie:
    """Paths of prefix hashes (``keys``, that of the root first)."""

    def __init__(self):
        self.root = Node([None], 0, 0, None)
        self.nodes, self.by_handle, self.by_first = [self.root], {}, {}

    def place(self, node: Node) -> None:
        self.by_handle[node.keys[fattest(node.start, node.end)]] = node
        self.by_first[node.keys[node.start + 1]] = node

    def exit_node(self, keys: list) -> tuple[Node, int]:
        """The node on whose edge (or at whose end) a path leaves the trie, and the depth up to which they agree."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.by_handle.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(keys) and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found, self.agreement(found, keys, middle)
        if low + 1 < len(keys) and (below := self.by_first.get(keys[low + 1])):
            return below, self.agreement(below, keys, low + 1)
        return node, low

    @staticmethod
    def agreement(node: Node, keys: list, low: int) -> int:
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        return low

    def insert(self, keys: list, conversation: int) -> None:
        node, depth = self.exit_node(keys)
        if depth < node.end:  # the edge parts here
            upper = Node(node.keys, node.start, depth, node.above)
            node.start, node.above = depth, upper
            self.place(upper)
            self.place(node)
            self.nodes.append(upper)
            node = upper
        if depth < len(keys) - 1:
            node = Node(keys, depth, len(keys) - 1, node)
            self.place(node)
            self.nodes.append(node)
        node.members += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def add_up(self) -> list[Node]:
        """All nodes, each with the members of all nodes below."""
        for node in sorted(self.nodes, key=lambda n: -n.start):
            if node.above is not None and node is not self.root:
                node.above.members += node.members
                node.above.least = node.least if node.above.least is None else min(node.above.least, node.least)
        return self.nodes


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, hashes of all prefixes (``keys`` and ``more``) and the ``words`` of each turn."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            offsets = turns.offsets.to_numpy().astype(np.int64) - turns.offsets[0].as_py()
            flat = turns.flatten()
            starts, ends = np.repeat(offsets[:-1], np.diff(offsets)), np.arange(1, offsets[-1] + 1)
            lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values)) for values in (
                *(RangeHash(mixed(flat.field(c).to_numpy().view(np.uint64))).of(starts, ends).view(np.int64) for c in ("one", "two")),
                flat.field("words").to_numpy())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *lists], ["conv_id", "keys", "more", "words"])

    def of_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
        return F.struct(F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))

    bounded_batches(conversations.sparkSession)
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(F.coalesce("turns", F.array()), of_turn).alias("turns"))
    rows = rows.mapInArrow(prefixes, "conv_id long, keys array<long>, more array<long>, words array<long>")
    return stored(rows.groupBy("conv_id").agg(F.min(F.struct("keys", "more", "words")).alias("path")).select("conv_id", "path.*"), JOB)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """All nodes with their parent's hashes, members and smallest member."""
    def expand(trie: ZFastTrie) -> pa.RecordBatch:
        nodes = [n for n in trie.add_up() if n is not trie.root]
        depth = [d for n in nodes for d in range(n.start + 1, n.end + 1)]
        keys = [k for n in nodes for k in n.keys[n.start + 1: n.end + 1]]
        above = [k or (0, 0) for n in nodes for k in n.keys[n.start: n.end]]
        size = np.array([n.end - n.start for n in nodes], np.int64)
        top = trie.root
        columns = {"depth": [0, *depth], "key": [0, *(k[0] for k in keys)], "more": [0, *(k[1] for k in keys)],
                   "above": [None, *(k[0] for k in above)], "above_more": [None, *(k[1] for k in above)],
                   "n_convs": np.r_[top.members, np.repeat([n.members for n in nodes], size)].astype(np.int64),
                   "conv_id": np.r_[top.least, np.repeat(np.array([n.least for n in nodes], np.int64), size)].astype(np.int64)}
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, turns = ZFastTrie(), 0
        for batch in batches:
            for conversation, keys, more in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "more"))):
                trie.insert([None, *zip(keys, more)], conversation)
                turns += len(keys) + 1
                if turns >= BATCH_TURNS:
                    yield expand(trie)
                    trie, turns = ZFastTrie(), 0
        if turns:
            yield expand(trie)

    rows = paths.select("conv_id", "keys", "more").mapInArrow(
        insert, "depth long, key long, more long, above long, above_more long, n_convs long, conv_id long")
    return stored(rows.groupBy(*KEY).agg(F.first("above").alias("above"), F.first("above_more").alias("above_more"),
                                         F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), JOB)


def subtree_shares(paths: DataFrame) -> DataFrame:
    """What each conversation adds to the subtrees of the nodes on its path: words ``saved`` and a ``leaf``."""
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("words").value_lengths().to_numpy().astype(np.int64)
            owns, leaf = batch.column("owns").to_numpy(), batch.column("leaf").fill_null(0).to_numpy()
            before = np.cumsum(turns) - turns
            keys, more, words = (np.insert(batch.column(c).flatten().to_numpy(), before, 0) for c in ("keys", "more", "words"))
            row = np.repeat(np.arange(len(turns)), turns + 1)
            top = (before + np.arange(len(turns)))[row]
            depth, upto = np.arange(len(row)) - top, np.cumsum(words)
            saved = np.maximum(upto[top + np.maximum(owns[row] - 1, 0)] - upto[top + np.maximum(depth - 1, 0)], 0)
            some = np.flatnonzero((saved > 0) | (leaf[row] > 0))
            yield pa.RecordBatch.from_pydict({"depth": depth[some], "key": keys[some], "more": more[some],
                                              "saved": saved[some], "leaf": leaf[row][some]})

    return paths.select("keys", "more", "words", F.col("owns").cast("long").alias("owns"), "leaf").mapInArrow(
        share, "depth long, key long, more long, saved long, leaf long")


def end_digests(paths: DataFrame) -> DataFrame:
    """For nodes where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids of a node pass through one digest in sorted order and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for *node, conversation in zip(*(batch.column(c).to_pylist() for c in (*KEY, "conv_id"))):
                if node == now:
                    state.update(b",%d" % conversation)
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = node, hashlib.sha256(b"%d" % conversation)
            yield table(done)
        if now:
            yield table([(*now, state.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          [*KEY, "ends_sha256"])

    last = lambda c: F.coalesce(F.try_element_at(c, F.lit(-1)), F.lit(0)).alias("key" if c == "keys" else c)
    ends = paths.select(F.size("keys").cast("long").alias("depth"), last("keys"), last("more"), "conv_id")
    return ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(
        digest, "depth long, key long, more long, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id`` and ``turns``, an array of role and text).

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the number of turns, so both find the
    text; ``parent_conv_id`` is that of the node one turn above.  ``n_convs`` conversations begin so, ``n_children``
    different turns follow, ``n_leaves`` nodes of the subtree have none.  ``saved_tokens`` are the words of the
    subtree's turns that need not be read again, ``ends_sha256`` digests the conversations that end here.
    """
    paths = hashed_turns(conversations)
    nodes = trie_nodes(paths)
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("key"),
                                                 F.col("above_more").alias("more")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), JOB)

    # a conversation owns the end of its path; if nothing follows there, it stands for a leaf
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owns"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = subtree_shares(paths.join(owners, "conv_id", "left").withColumn("owns", F.coalesce("owns", F.size("keys") + 1)))
    shares = shares.groupBy(*KEY).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), F.col("more").alias("above_more"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(shares, KEY, "left").join(end_digests(paths), KEY, "left").join(parents, ["depth", "above", "above_more"], "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
                        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
