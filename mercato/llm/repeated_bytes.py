"""Repeated byte strings, found by interval expansion on Burrows-Wheeler transforms.

Fragments of the texts' bytes are joined by anchor.  Copies of a fragment follow
from its first occurrence.  Where fragments of one anchor differ, one of each
goes to a bucket with the others, and the bucket's Burrows-Wheeler transform
tells which strings of ``SIZE`` bytes they share: backward extension, breadth
first, gives the common prefixes of neighbouring suffixes in order of length,
and stops at ``SIZE``.  Suffixes whose boundary is still open then share more.

An anchor with very many different fragments would fill a bucket by itself; its
windows are compared by hash instead, which spreads them.

A null text is empty; texts with fewer than ``SIZE`` bytes stay whole.  A null id
counts as larger than any other.  Repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import BYTE_CODES, bounded_batches, keyed, own_id, read_table, stored, text_bytes
from mercato.llm.fragments import copies_and_sources, covered, every_fragment, ranges, with_lists
from mercato.llm.repeated_passages import path_edges

SIZE = 100
PIECE = 16
#: Different fragments of one anchor that a bucket takes.
MOST_FRAGMENTS = 20_000
#: Bytes of fragments whose transform is made at once.
BUCKET_BYTES = 2**18


def byte_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least."""
    n = len(text)
    rank, reach = text.astype(np.int64) + 1, 1
    for _ in range(6):  # seven symbols of nine bits fit one number
        rank = rank * 512
        rank[:n - reach] += text[reach:].astype(np.int64) + 1
        reach += 1
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if reach >= depth or rank.max() == n:
            return order
        following = np.zeros(n, np.int64)
        following[:n - reach] = rank[reach:]
        rank = rank * (n + 1) + following
        reach *= 2


def boundaries(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order``, whether the suffix there shares fewer than
    ``length`` first symbols with the one before.

    Each round extends all intervals of suffixes with a common start by the
    symbols before them.  An extended interval whose end is new marks it, and
    goes on to the next round; all others are known already.
    """
    n = len(text)
    before = text[order - 1]
    source = np.argsort(before, kind="stable")
    step = np.empty(n, np.int32)
    step[source] = np.arange(n, dtype=np.int32)
    head = text[order]
    same_head = np.r_[False, head[1:] == head[:-1], False]
    marked = np.zeros(n + 1, bool)
    marked[[0, n]] = True
    owner, number = np.full(n + 2, -1, np.int32), 0
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        places = step[ranges(low, sizes)]
        owners = np.repeat(np.arange(number, number + len(low), dtype=np.int32), sizes)
        number += len(low)
        owner[places + 1] = owners
        left = places[(owner[places] != owners) | ~same_head[places]]
        right = places[(owner[places + 2] != owners) | ~same_head[places + 1]] + 1
        left.sort()
        right.sort()
        new = ~marked[right]
        low, high = left[new], right[new]
        marked[high] = True
        if not len(low):
            break
    return marked[:n]


def later_windows(pieces: list[np.ndarray], size: int) -> np.ndarray:
    """Start, in the joined ``pieces``, of every window that occurs earlier in them."""
    lengths = np.array([len(p) for p in pieces])
    text = np.ones(lengths.sum() + len(pieces), np.uint16)  # 1 parts the pieces, 0 ends the text
    starts = np.cumsum(lengths + 1) - lengths - 1
    text[ranges(starts, lengths)] = np.concatenate(pieces).astype(np.uint16) + 2
    text[-1] = 0
    order = suffix_order(text, size)
    first = np.flatnonzero(boundaries(text, order, size))
    least = np.minimum.reduceat(order, first)
    later = np.zeros(len(text), bool)
    later[order] = order > np.repeat(least, np.diff(np.r_[first, len(order)]))
    whole = np.zeros(len(text), bool)
    whole[ranges(starts, lengths - size + 1)] = True
    return np.flatnonzero(later & whole)


def shared_in_buckets(pieces: DataFrame, size: int) -> DataFrame:
    """``_id``, ``_part``, ``start`` and ``n`` of the windows of ``pieces`` that occur
    earlier, among pieces with the same anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(c).to_numpy() for c in ("anchor", "_id", "_part", "start")])
            table = table.filter(pa.array(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))  # repeated rows
            data, offsets = text_bytes(table.column("bytes"))
            at = later_windows([data[a:b] for a, b in zip(offsets[:-1], offsets[1:])], size)
            begins = offsets[:-1] + np.arange(len(offsets) - 1)
            row = np.searchsorted(begins, at, side="right") - 1
            first = np.flatnonzero(np.r_[True, np.diff(at) != 1]) if len(at) else np.zeros(0, int)
            n = np.diff(np.r_[first, len(at)])
            row, at = row[first], at[first]
            start = table.column("start").to_numpy()[row] + at - begins[row]
            return pa.RecordBatch.from_pydict({
                "_id": table.column("_id").to_numpy()[row], "_part": table.column("_part").to_numpy()[row],
                "start": start.astype(np.int32), "n": n.astype(np.int32)})

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            anchors, sizes = table.column("anchor").to_numpy(), text_bytes(table.column("bytes"))[1]
            changes, begin = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1], 0
            # the last anchor may go on in the next batch
            while begin < changes[-1]:
                end = changes[min(np.searchsorted(sizes[changes], sizes[begin] + BUCKET_BYTES), len(changes) - 1)]
                yield result(table.slice(begin, end - begin).combine_chunks())
                begin = end
            held = table.slice(begin)
        if held is not None:
            yield result(held.combine_chunks())

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "_id", "_part", "start")
    return ordered.mapInArrow(search, "_id long, _part int, start int, n int")


def piece_bytes(docs: DataFrame, sources: DataFrame, size: int) -> DataFrame:
    """``sources`` (fragments of ``docs``) with their ``bytes``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for row in range(batch.num_rows):
                start, n, anchor = (batch.column(c)[row].values.to_numpy() for c in ("start", "n", "anchor"))
                text = data[offsets[row]: offsets[row + 1]].tobytes()
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor, "_id": np.repeat(batch.column("_id")[row].as_py(), len(n)),
                    "_part": np.repeat(np.int32(batch.column("_part")[row].as_py()), len(n)), "start": start,
                    "bytes": pa.array([text[a: a + k + size - 1] for a, k in zip(start, n)], pa.binary())})

    wanted = with_lists(docs, sources, "start", "n", "anchor").filter(F.col("start").isNotNull())
    return wanted.mapInArrow(read, "anchor long, _id long, _part int, start int, bytes binary")


def repeated_strings(docs: DataFrame, size: int = SIZE, piece: int = PIECE) -> DataFrame:
    """``_id``, ``_part``, ``start`` and ``n``: strings of ``size`` bytes that also start earlier."""
    found = copies_and_sources(every_fragment(docs, byte_codes, size, piece))
    copies = found.filter("not branches").select("_id", "_part", "start", "n")
    branching = found.filter("branches").select("anchor", "_id", "_part", "start", "n")
    crowds = stored(branching.groupBy("anchor").count().filter(F.col("count") > MOST_FRAGMENTS).select("anchor"), "fragments")
    if crowds.isEmpty():
        return copies.unionByName(shared_in_buckets(piece_bytes(docs, branching, size), size))
    in_buckets = shared_in_buckets(piece_bytes(docs, branching.join(crowds, "anchor", "left_anti"), size), size)
    edges = path_edges(docs, branching.join(crowds, "anchor", "left_semi"), byte_codes, size)
    first = edges.groupBy("anchor", "hash").agg(F.min(F.struct("_id", "_part", "start")).alias("first"))
    by_hash = edges.join(first, ["anchor", "hash"]).filter(F.struct("_id", "_part", "start") > F.col("first")).select(
        "_id", "_part", "start", F.lit(1).alias("n"))
    return copies.unionByName(in_buckets).unionByName(by_hash)


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Per row of ``docs`` (with ``doc_id`` and ``text``): ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs), and ``kept``, the bytes that stay."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            removed, runs, kept = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), []
            for row in range(batch.num_rows):
                own = data[offsets[row]: offsets[row + 1]]
                if batch.column("start")[row].is_valid:
                    at, n = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("start", "n"))
                    gone = covered(len(own), at, n, size)
                    removed[row], runs[row] = gone.sum(), (gone & ~np.r_[False, gone[:-1]]).sum()
                    own = own[~gone]
                kept.append(own.tobytes())
            yield pa.RecordBatch.from_pydict({"_id": batch.column("_id"), "n_bytes": np.diff(offsets), "n_removed": removed,
                                              "n_spans": runs, "kept": pa.array(kept, pa.binary())})

    bounded_batches(docs.sparkSession)
    named = keyed(docs)
    spans = with_lists(named, repeated_strings(named, size), "start", "n")
    return spans.mapInArrow(strip, "_id long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        own_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those within repeated strings, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
