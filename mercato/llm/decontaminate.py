"""Benchmark decontamination: words of documents that repeat benchmark windows.

Benchmark texts are cut into windows of ten words; a shorter text is one window.
Hashes of all windows of the documents meet the benchmark's in a broadcast hash
join; then the words of the windows that met are compared.  A benchmark too large for one
broadcast is dealt into blocks, each joined in a pass of its own.

Null and empty texts have no words and no hits.  A window that several items
share is a hit of each.  Repeated rows get the same result once for each row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import clean_text, keyed, own_id, read_table, small_side, stored

WINDOW = 10
#: Windows of the benchmark that are broadcast at once.
BLOCK_WINDOWS = 1_000_000
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of letters and digits, A-Z in lower case; all characters beyond ASCII are letters."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, BREAKS), "")


def window_hashes(codes: Column, size: int) -> Column:
    """A hash of every ``size`` consecutive word hashes."""
    n = F.greatest(F.size(codes) - (size - 1), F.lit(0))
    return F.transform(F.arrays_zip(*[F.slice(codes, k + 1, n).alias(f"w{k}") for k in range(size)]),
                       lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct ``item``, ``gram`` (its words), ``length`` and ``hash``."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(clean_text()).alias("words"))
    words = words.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    grams = words.select("item", "length", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, F.col("length")))).alias("gram")).distinct()
    coded = F.transform("gram", lambda w: F.xxhash64(w))
    hashes = reduce(lambda rest, n: F.when(F.col("length") == n, F.get(window_hashes(coded, n), 0)).otherwise(rest),
                    range(1, size + 1), F.lit(None).cast("long"))
    return grams.withColumn("hash", hashes)


def find_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``_id``, ``_part``, ``at`` (0 is the first word), ``length`` and ``item`` of
    every benchmark window in ``docs``, a frame from ``keyed``."""
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    words = docs.select("_id", "_part", plain_words(F.col("text")).alias("words"))
    coded = words.select("_id", "_part", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    met = []
    for length, count in sorted(lengths.items()):
        spread = coded.select("_id", "_part", F.posexplode(window_hashes(F.col("codes"), length)).alias("at", "hash"))
        blocks = -(-count // BLOCK_WINDOWS)
        for k in range(blocks):
            block = windows.filter((F.col("length") == length) & (F.pmod("hash", F.lit(blocks)) == k))
            met.append(spread.join(F.broadcast(block.select("hash", "length").distinct()), "hash").select(
                "_id", "_part", F.struct("at", "length", "hash").alias("place")))
    empty = docs.sparkSession.createDataFrame([], "_id long, _part int, place struct<at:int,length:int,hash:bigint>")
    places = stored(reduce(DataFrame.unionByName, met, empty).groupBy("_id", "_part").agg(F.collect_set("place").alias("places")), "benchmark-hits")
    grams = words.join(small_side(places), ["_id", "_part"]).select("_id", "_part", F.explode(F.transform(
        "places", lambda p: F.struct(p.at.alias("at"), p.hash.alias("hash"), F.slice("words", p.at + 1, p.length).alias("gram")))).alias("hit"))
    return grams.select("_id", "_part", "hit.*").distinct().join(windows, ["hash", "gram"]).select("_id", "_part", "at", "length", "item")


def covered_words(spans: Column) -> Column:
    """Words in an ordered array of ``at`` and ``length``, overlaps once."""
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda now, s: F.struct(
        F.greatest(now["end"], s["at"] + s["length"]).alias("end"),
        (now["n"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(s["at"], now["end"]))).alias("n")),
        lambda now: now["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``, a frame from ``keyed``: all its columns but ``text``,
    ``n_words``, ``n_hit`` (words within benchmark windows) and ``items``."""
    hits = find_hits(docs, benchmark).groupBy("_id", "_part").agg(
        F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    counts = docs.select(*[c for c in docs.columns if c != "text"],
                         F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(hits, ["_id", "_part"], "left").select(
        *counts.columns, F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    hit = find_hits(keyed(docs), benchmark).select("_id", "_part").distinct()
    named = keyed(docs, *[F.col(c).alias(f"_of_{c}") for c in docs.columns])
    return named.join(hit, ["_id", "_part"], "left_anti").select(*[F.col(f"_of_{c}").alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words within benchmark windows, and a digest of the items hit."""
    docs = keyed(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(own_id().alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
