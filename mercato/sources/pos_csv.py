"""Point-of-sale CSV uploads read from their raw text.

An upload is one row with its whole text (uploads are at most a few tens of
megabytes), so line numbers are exact and quoted line breaks stay within their
field; uploads are spread over tasks.  Header names are trimmed and lower-cased,
may come in any order and among any number of other columns.  An upload is
refused whole if it has no header, lacks a required column, has a line with more
fields than the header, or ends inside quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.pos_ingest import REQUIRED_COLUMNS
from ..store import Store

#: A field and what ends it.  Quotes wrap a field only if they stand at its very
#: start and end; anywhere else they are plain text.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"(?=,|\r?\n|\r?\Z)|([^,\n]*?))(,|\r?\n|\r?\Z)')
_OPEN = re.compile(r'"(?:[^"]|"")*+\Z')

_SCHEMA = ("uploadId bigint, lineNo int, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
           + ", reason string, missing array<string>")


def split_lines(text: str) -> list[list[str]] | None:
    """Fields of all lines that aren't blank; None if the text ends inside quotes."""
    lines, fields, at = [], [], 0
    text = text.removeprefix("﻿")
    while at < len(text):
        if text[at] == '"' and _OPEN.match(text, at):
            return None
        m = _FIELD.match(text, at)
        fields.append(m[2] if m[1] is None else m[1].replace('""', '"'))
        at = m.end()
        if m[3] == "," and at < len(text):
            continue
        if m[3] == ",":
            fields.append("")
        if len(fields) > 1 or m[1] is not None or fields[0].strip():
            lines.append(fields)
        fields = []
    return lines


def read_upload(text: str | None) -> tuple[str | None, list[str], list[list[str | None]]]:
    """Why an upload is refused (None if it isn't), its missing required columns,
    and the required fields of its data lines."""
    lines = split_lines(text or "")
    if lines is None:
        return "ends inside quotes", [], []
    if not lines:
        return "has no header", list(REQUIRED_COLUMNS), []
    header = [name.strip().lower() for name in lines[0]]
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    if missing:
        return "lacks required columns", missing, []
    if any(len(line) > len(header) for line in lines[1:]):
        return "has a line with more fields than the header", [], []
    places = [header.index(c) for c in REQUIRED_COLUMNS]
    return None, [], [[line[i] or None if i < len(line) else None for i in places] for line in lines[1:]]


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Data lines of ``uploads`` (``uploadId``, ``content``); a refused upload gives
    one row with ``reason`` and ``missing`` instead."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["uploadId", "lineNo", *REQUIRED_COLUMNS, "reason", "missing"]
        for batch in batches:
            for upload, text in zip(batch["uploadId"], batch["content"]):
                reason, missing, lines = read_upload(text)
                rows = [[upload, n, *line, None, None] for n, line in enumerate(lines, 2)]
                if reason:
                    rows = [[upload, 1, *[None] * len(REQUIRED_COLUMNS), reason, missing]]
                yield pd.DataFrame(rows, columns=names)

    return uploads.select("uploadId", "content").mapInPandas(parse, _SCHEMA)


def data_lines(uploads: DataFrame) -> DataFrame:
    """One row per data line of the accepted uploads; the first is line 2."""
    return parse_uploads(uploads).filter(F.col("reason").isNull()).drop("reason", "missing")


def load_uploads(uploads: DataFrame, store: Store) -> DataFrame:
    """Parse uploads once and store their data lines, the refused uploads with their reasons, and the
    number of data lines of each accepted one; returns the data lines."""
    load = store.load()
    parsed, _ = load.write("stage/parsed", parse_uploads(uploads))
    lines = load.replace("dataLines", parsed.filter(F.col("reason").isNull()).drop("reason", "missing"))
    refused = load.replace("refusedUploads", parsed.filter(F.col("reason").isNotNull()).select("uploadId", "reason", "missing"))
    accepted = uploads.select("uploadId").join(refused, "uploadId", "left_anti")
    counts = lines.groupBy("uploadId").agg(F.count(F.lit(1)).alias("dataLines"))
    load.replace("uploadCounts", accepted.join(counts, "uploadId", "left").select("uploadId", F.coalesce("dataLines", F.lit(0)).alias("dataLines")))
    load.publish()
    return lines


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """``uploadId``, ``reason`` and ``missing`` columns of the refused uploads."""
    return parse_uploads(uploads).filter(F.col("reason").isNotNull()).select("uploadId", "reason", "missing")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files below ``path`` as uploads: ``uploadId`` (a hash of the file's
    path), ``fileName``, ``receivedAt`` (when the file was last written) and ``content``."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("uploadId"), F.col("_metadata.file_path").alias("fileName"),
        F.col("_metadata.file_modification_time").alias("receivedAt"), F.col("value").alias("content"))


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the accepted files below ``path``, in the shape of ``pos_csv_rows``."""
    files = read_files(spark, path)
    return data_lines(files).join(files.drop("content"), "uploadId").select(
        "fileName", "lineNo", "receivedAt", *REQUIRED_COLUMNS)


def preview(uploads: DataFrame, n: int = 5) -> DataFrame:
    """Header, first ``n`` data lines and missing required columns of each upload, as
    the upload form shows them before the file is read properly: lines end at every
    line break, and fields at every comma."""
    def pieces(line):
        blanks = r"[\s\u001C-\u001F\u0085   -     　﻿]+"
        bare = F.transform(F.split(line, ",", -1), lambda x: F.regexp_replace(x, f"^{blanks}|{blanks}$", ""))
        return F.transform(bare, lambda x: F.regexp_replace(x, r'\A"|"\z', ""))

    text = F.regexp_replace(F.coalesce("content", F.lit("")), r"\A﻿", "")
    lines = uploads.select("uploadId", F.array_remove(F.split(text, "\r?\n", -1), "").alias("lines"))
    first = F.coalesce(F.get("lines", F.lit(0)), F.lit(""))
    shown = lines.select("uploadId", F.transform(pieces(first), F.lower).alias("headers"),
                         F.transform(F.slice("lines", 2, n), pieces).alias("previewRows"),
                         F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("dataLines"))
    return shown.select("uploadId", "headers", "previewRows", F.array_except(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), "headers").alias("missingColumns"), "dataLines")
