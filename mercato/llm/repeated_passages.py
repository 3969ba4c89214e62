"""Repeated passages of words, found in a compacted De Bruijn graph.

Every window of ``SIZE`` words is an edge of the graph.  Fragments are paths of
such edges; equal fragments are one path with many sources, joined by anchor and
content.  Where all fragments of an anchor are equal, the path does not branch,
and its smallest document owns all its edges.  Where they differ, one source of
each path is looked up again by its coordinates, and its edges are compared one
by one; what holds for them holds wherever the path occurs in the source's
document.  The cost follows the distinct text, not the number of copies.

A null text has no words; texts with fewer words than a window stay whole.  A
null id counts as larger than any other.  Repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import (BYTE_CODES, RangeHash, bounded_batches, keyed, own_id, read_table, stored,
                                text_bytes, word_spans)
from mercato.llm.fragments import covered, fragments, paths_of, ranges, with_lists

SIZE = 50
PIECE = 8


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word of some texts, and the texts' offsets among them."""
    starts, ends, rows = word_spans(data, offsets)
    return RangeHash(BYTE_CODES[data]).of(starts, ends), rows


def path_edges(docs: DataFrame, paths: DataFrame, coder, size: int, *more: str) -> DataFrame:
    """Every window of the given fragments: ``anchor``, ``hash``, ``_id``, ``_part``,
    ``start``, and ``more``, further numbers of its fragment."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                codes, _ = coder(*text_bytes(one.column("text")))
                starts, n, anchors = (one.column(c)[0].values.to_numpy() for c in ("start", "n", "anchor"))
                at = ranges(starts.astype(np.int64), n.astype(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "anchor": np.repeat(anchors, n), "hash": RangeHash(codes).of(at, at + size).view(np.int64),
                    "_id": np.repeat(one.column("_id").to_numpy(), len(at)),
                    "_part": np.repeat(one.column("_part").to_numpy(), len(at)), "start": at.astype(np.int32),
                    **{c: np.repeat(one.column(c)[0].values.to_numpy(), n) for c in more}})

    wanted = with_lists(docs, paths, "start", "n", "anchor", *more).filter(F.col("start").isNotNull())
    return wanted.mapInArrow(edges, ", ".join(["anchor long, hash long, _id long, _part int, start int",
                                               *[f"{c} long" for c in more]]))


def repeated_windows(docs: DataFrame, size: int = SIZE, piece: int = PIECE) -> DataFrame:
    """``_id``, ``_part``, ``start`` and ``n``: windows that also start in a smaller document."""
    found = fragments(docs, word_codes, size, piece)
    paths = paths_of(found)
    owned = paths.filter("source._id < last._id").select(F.col("anchor").alias("_anchor"), F.col("content").alias("_content"),
                                                      F.col("source._id").alias("owner"))
    copies = found.join(owned, (F.col("anchor") == F.col("_anchor")) & (F.col("content") == F.col("_content"))).filter(
        "_id > owner").select("_id", "_part", "start", "n")
    sources = paths.filter("branches").select("anchor", "content", "source.*", F.col("source.start").cast("long").alias("origin"))
    edges = stored(path_edges(docs, sources, word_codes, size, "content", "origin"), "passages")
    first = edges.groupBy("anchor", "hash").agg(F.min("_id").alias("owner"), F.max("_id").alias("last")).filter(
        "owner < last").drop("last")
    known = edges.join(first, ["anchor", "hash"]).filter("_id > owner").groupBy("anchor", "content", "_id").agg(
        F.collect_set((F.col("start") - F.col("origin")).cast("int")).alias("known"))
    again = found.join(known, ["anchor", "content", "_id"]).select("_id", "_part", "start", F.explode("known").alias("at")).select(
        "_id", "_part", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"))
    return copies.unionByName(again)


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Per row of ``docs`` (with ``doc_id`` and ``text``): ``doc_id``, ``n_words``,
    ``n_removed``, and ``kept``, the words that stay, joined by spaces."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, rows = word_spans(data, offsets)
            total, removed, kept = np.diff(rows), np.zeros(batch.num_rows, np.int64), []
            for row in range(batch.num_rows):
                a, b = rows[row], rows[row + 1]
                first, last = starts[a:b], ends[a:b]
                if batch.column("start")[row].is_valid:
                    at, n = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("start", "n"))
                    stay = ~covered(b - a, at, n, size)
                    removed[row] = b - a - stay.sum()
                    first, last = first[stay], last[stay]
                kept.append(data[offsets[row]: offsets[row + 1]].tobytes().split()
                            if len(first) == b - a else [data[x:y].tobytes() for x, y in zip(first, last)])
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id"), "n_words": total, "n_removed": removed,
                "kept": pa.array([b" ".join(words) for words in kept], pa.binary()).cast(pa.string())})

    bounded_batches(docs.sparkSession)
    named = keyed(docs)
    spans = with_lists(named, repeated_windows(named, size), "start", "n")
    return spans.mapInArrow(strip, "_id long, n_words long, n_removed long, kept string").select(
        own_id().alias("doc_id"), "n_words", "n_removed", "kept")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those within repeated passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
