"""Fragments: runs of neighbouring windows that share one anchor.

A window is a fixed number of consecutive elements (words or bytes) of one
document.  Its anchor is the window's short piece with the least hash, the
leftmost of equals.  Neighbouring windows mostly have the same anchor, so they
travel as one row, and equal windows have equal anchors wherever they stand.
So repeats meet by anchor, with no row for every window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import RangeHash, bounded_batches, row_chunks, stored, text_bytes

#: Makes the element codes of some texts: bytes and row offsets to codes and
#: the offsets of the rows among them.
Coder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of ranges given by start and count."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def least_within(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n, done = len(x) - width + 1, 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:n], x[width - done: width - done + n])


def cut(codes: np.ndarray, offsets: np.ndarray, size: int, piece: int) -> dict[str, np.ndarray]:
    """Fragments of rows of codes: ``row``, ``start`` in the row, ``n`` windows,
    and hashes of the anchor and of all elements that the windows cover."""
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, 0)
    if not counts.any():
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "anchor", "content")}
    hashes = RangeHash(codes)
    pieces = hashes.windows(piece)
    ranked = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    starts = ranges(offsets[:-1], counts)
    anchors = (least_within(ranked, size - piece + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    n = np.diff(np.r_[first, len(anchors)])
    at = starts[first]
    row = np.searchsorted(offsets, at, side="right") - 1
    return {"row": row, "start": at - offsets[row], "n": n, "anchor": pieces[anchors[first]].view(np.int64),
            "content": hashes.of(at, at + n + size - 1).view(np.int64)}


def every_fragment(docs: DataFrame, coder: Coder, size: int, piece: int) -> DataFrame:
    """``anchor``, ``content``, ``_id``, ``_part``, ``start`` and ``n`` of all
    fragments of ``docs`` (a frame from ``keyed``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, parts = batch.column("_id").to_numpy(), batch.column("_part").to_numpy()
            for a, b in row_chunks(offsets):
                codes, inner = coder(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                found = cut(codes, inner, size, piece)
                rows = found["row"] + a
                yield pa.RecordBatch.from_pydict({
                    "anchor": found["anchor"], "content": found["content"], "_id": ids[rows], "_part": parts[rows],
                    "start": found["start"].astype(np.int32), "n": found["n"].astype(np.int32)})

    bounded_batches(docs.sparkSession)
    schema = "anchor long, content long, _id long, _part int, start int, n int"
    return docs.select("_id", "_part", "text").mapInArrow(scan, schema)


def fragments(docs: DataFrame, coder: Coder, size: int, piece: int) -> DataFrame:
    """Those of ``every_fragment`` whose anchor occurs again.

    The texts are scanned twice: anchors alone are counted first, so that the
    many fragments without a partner are never written.
    """
    found = every_fragment(docs, coder, size, piece)
    again = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    return stored(found.join(again, "anchor"), "fragments")


def copies_and_sources(found: DataFrame) -> DataFrame:
    """The rows of ``every_fragment`` that have company, after one shuffle.

    A row that does not ``branch`` is a copy: its content occurs earlier.  A row that
    does is the first of its content, and its anchor has other contents too.  Sorted rows
    pass as a stream, so the many copies of a fragment are never held together.
    """
    columns = ["anchor", "content", "_id", "_part", "start", "n"]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, told = None, False  # the last content's first row, and whether it was given out
        for batch in batches:
            table = pa.Table.from_batches([batch] if source is None else [source, batch]).combine_chunks()
            if table.num_rows == 0:
                continue
            anchor, content, *place = (table.column(c).to_numpy() for c in columns[:5])
            same = np.r_[False, anchor[1:] == anchor[:-1]]
            at = np.flatnonzero(~same | np.r_[True, content[1:] != content[:-1]])
            origin = np.repeat(at, np.diff(np.r_[at, len(same)]))
            copy = np.any([x != x[origin] for x in place], axis=0)  # equal places: repeated rows of one document
            branches = np.zeros(len(same), bool)
            branches[at[1:]] = same[at[1:]]
            branches[at[:-1]] |= same[at[1:]]
            given = copy | branches
            given[0] &= not told
            told = bool(branches[at[-1]] or (told and at[-1] == 0))
            source = table.slice(at[-1], 1).to_batches()[0]
            yield from table.append_column("branches", pa.array(branches)).filter(pa.array(given)).to_batches()

    ordered = found.repartition("anchor").sortWithinPartitions(*columns[:5])
    return stored(ordered.mapInArrow(sift, "anchor long, content long, _id long, _part int, start int, n int, branches boolean"),
                  "fragments")


def paths_of(found: DataFrame) -> DataFrame:
    """For each ``anchor`` and ``content``: its first occurrence as ``source``, its
    ``last``, and whether its anchor ``branches`` into different contents."""
    place = F.struct("_id", "_part", "start", "n")
    paths = found.groupBy("anchor", "content").agg(F.min(place).alias("source"), F.max(place).alias("last"))
    kinds = paths.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("branches"))
    return stored(paths.join(kinds, "anchor"), "fragments")


def with_lists(docs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the values of ``rows`` for each document as lists; all but
    the documents' own columns are null where there are none."""
    lists = rows.groupBy("_id", "_part").agg(F.collect_list(F.struct(*columns)).alias("_rows"))
    return docs.join(lists, ["_id", "_part"], "left").select(*docs.columns, *[F.col("_rows")[c].alias(c) for c in columns])


def covered(n: int, starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` elements lie in windows of ``size`` that start in the ranges."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + counts + size - 1, -1)
    return np.cumsum(steps[:-1]) > 0
