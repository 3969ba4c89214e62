"""Helpers shared by the corpus operators: document keys, shared-folder
writes, bounded broadcasts and numpy routines over Arrow text columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import run_dir

#: A document without an id sorts after every other document.
NO_ID = 2**63 - 1

#: Rows up to which a table of keys and a few numbers may be broadcast.
BROADCAST_ROWS = 200_000

#: Bytes of text that a Python worker takes at once.
ARROW_BYTES = 16 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def clean_text(name: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """``docs`` as ``_id`` (null ids last), ``_part``, ``text`` and ``more``.

    ``_id`` and ``_part`` (a hash of the text) together name a document, so
    rows that repeat an id with another text are kept apart, and rows that
    repeat both are the same document.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.hash(clean_text()).alias("_part"), clean_text().alias("text"), *more)


def own_id(name: str = "_id") -> Column:
    """The id to return for an ``_id``."""
    return F.when(F.col(name) != NO_ID, F.col(name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again."""
    path = f"{run_dir(df.sparkSession, job)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows.

    ``df`` should be stored or cheap, because its rows are counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bounded_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches handed to Python workers by bytes, so that very
    long texts do not add up to more than a worker can hold."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and the offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]


def row_chunks(offsets: np.ndarray, most: int = 2**20) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``most`` bytes; a longer row stands alone."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i in 0..n."""
    both = []
    for b in (BASE, BASE_INVERSE):
        p = np.full(n + 1, b, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        forth, self.back = powers(len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * forth[:-1], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """Of all windows of ``size`` codes, by their start."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])


SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words (runs without white space) of all
    rows, and for each row the number of words before it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word would run on into the next row
    starts[cuts] = True
    ends[cuts] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)
