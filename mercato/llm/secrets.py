"""Secrets in texts: fixed patterns, and strings whose characters look random.

Both parts are column expressions over whole texts.  Positions are counted in
code points, ends are exclusive.  A null or empty text has no secrets; repeated
rows get equal results; other columns of the input are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import clean_text, read_table

#: kind, pattern, group that is measured, characters that it needs at least.
#: A run of characters that is too short has no longer run within it, so where
#: the whole match is measured, the pattern itself asks for the length.
PATTERNS = (
    ("assign", r"""(?=[pstaPSTA])(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = tuple(p[0] for p in PATTERNS) + ("random",)

#: Characters of a candidate for the entropy test, and its least length.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: Character class of a whole candidate, and the entropy in bits that a window
#: of it needs; the first class that fits counts.
CLASSES = (
    (r"^[0-9]+$", 9.0),
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^[A-Za-z]+$", 4.05),
    (r"^[A-Za-z0-9+/_=-]+$", 3.7),
)

#: Candidates that are no secrets, however random they look.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # identifiers
    r"^(?!.*[A-Za-z][A-Z])(?=.*[A-Za-z][+/_=-])[A-Za-z+/_=-]+$",  # paths and joined words
)
#: Words of samples; a candidate that holds one counts if the rest is still random.
SAMPLES = r"(?i)[A-Za-z0-9]*?(?:example|abcdefgh|01234567)[A-Za-z0-9]*"

SPAN = "array<struct<start:int,rank:int,end:int>>"


def pattern_spans(text: Column, pattern: str, rank: int, group: int, least: int) -> Column:
    """Leftmost matches of ``pattern`` whose ``group`` is long enough.

    The pieces between the matches have known lengths, so running sums of both
    give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(step["part"]) >= least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    empty = F.array().cast(SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def random_range(candidate: Column, needed: Column) -> Column:
    """Start of the first and end of the last window of ``candidate`` whose
    Shannon entropy reaches ``needed``; null if none does.

    The counts of the window's characters are kept from step to step: one
    character enters and one leaves.  With ``s`` the sum of n*log2(n) over the
    counts, the entropy is log2(WINDOW) - s/WINDOW.
    """
    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    steps = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(0), WINDOW), codes).alias("old"))

    def slide(now: Column, step: Column) -> Column:
        def changed(code: Column, by: int) -> Column:
            n = F.get(now["counts"], code)
            return F.when(code > 0, F.get(weight, n + by) - F.get(weight, n)).otherwise(0.0)

        new, old = step["new"], step["old"]
        same = new == old
        s = F.when(same, now["s"]).otherwise(now["s"] + changed(new, 1) + changed(old, -1))
        counts = F.when(same, now["counts"]).otherwise(F.transform(
            now["counts"], lambda n, i: n + (i == new).cast("int") - (i == old).cast("int")))
        at = now["at"] + 1
        hit = (at >= WINDOW) & (F.lit(math.log2(WINDOW)) - s / WINDOW >= needed)
        return F.struct(at.alias("at"), counts.alias("counts"), s.alias("s"),
                        F.when(hit, F.coalesce(now["first"], at - WINDOW)).otherwise(now["first"]).alias("first"),
                        F.when(hit, at).otherwise(now["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("at"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("s"), F.lit(None).cast("int").alias("first"),
                     F.lit(None).cast("int").alias("last"))
    inside = F.filter(steps, lambda step: step["new"].isNotNull())
    return F.aggregate(inside, start, slide,
                       lambda now: F.when(now["last"].isNotNull(), F.struct(now["first"], now["last"])))


def random_spans(text: Column, rank: int, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Ranges of high entropy within the candidate strings of ``text``."""
    def range_in(piece: Column) -> Column:
        needed = F.lit(99.0)
        for pattern, bits in reversed(CLASSES):
            needed = F.when(piece.rlike(pattern), bits).otherwise(needed)
        for pattern in allowed:
            needed = F.when(piece.rlike(pattern), 99.0).otherwise(needed)
        rest = F.regexp_replace(piece, SAMPLES, "")
        real = ~piece.rlike(SAMPLES) | random_range(rest, needed).isNotNull()
        return F.when((needed <= math.log2(WINDOW)) & real, random_range(piece, needed))

    pieces = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    steps = F.arrays_zip(F.split(text, CANDIDATE, -1).alias("gap"), pieces.alias("piece"),
                         F.transform(pieces, range_in).alias("range"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        found = step["range"]
        span = F.array(F.struct((start + found["first"]).alias("start"), F.lit(rank).alias("rank"),
                                (start + found["last"]).alias("end")))
        return F.struct((start + F.coalesce(F.length(step["piece"]), F.lit(0))).alias("at"),
                        F.when(found.isNotNull(), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    empty = F.array().cast(SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(CANDIDATE), found).otherwise(empty)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans``: arrays of start, rank (place of the kind
    in ``KINDS``) and end, in order of start, then kind."""
    text = clean_text()
    found = [pattern_spans(text, pattern, rank, group, least)
             for rank, (_, pattern, group, least) in enumerate(PATTERNS)]
    return docs.withColumn("secret_spans", F.array_sort(F.concat(*found, random_spans(text, len(PATTERNS)))))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; secrets that
    touch or overlap get one mark."""
    text = F.col("text")

    def add(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] > done["at"], F.concat(text.substr(done["at"] + 1, span["start"] - done["at"]),
                                                          F.lit(mark)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], F.coalesce(gap, F.when(done["at"] == 0, mark), F.lit(""))).alias("out"))

    cleaned = F.aggregate(F.col("secret_spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                          lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))))
    found = find_secrets(docs.select("text", F.struct(*docs.columns).alias("_row")))
    clean = F.when(F.size("secret_spans") > 0, cleaned).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])),
                        ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each fixed kind, a digest of their positions,
    and the positions of all secrets."""
    spans = F.col("secret_spans")
    fixed = F.filter(spans, lambda s: s["rank"] < len(PATTERNS))
    def number_of(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

    counts = [number_of(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(PATTERNS)]
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(joined_spans(fixed), 256).alias("base_sha256"),
                        joined_spans(spans).alias("spans"))
