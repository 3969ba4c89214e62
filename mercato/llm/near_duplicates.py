"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is a set of word shingles, each weighing as often as it occurs; the
similarity of two texts is the probability Jaccard of these weights.  In a
signature, the arrivals of each shingle form a Poisson process with its weight
as rate, every arrival falls on a random register, and the first arrival wins.
A shingle stops once it can win no register any more.  Texts that agree in a
band of registers are candidates, and candidates are compared in full.

Texts with equal words are one from the start.  In a bucket of candidates, all
are compared with its hub, the document that shares the most buckets with others,
as the original of many edited copies does.  Those that differ from the hub go on
to the next round among themselves, until a round links no more documents.  So no
pairs within a group of copies are listed.  Buckets whose texts are still in several
classes are then searched by what sets each text apart from the hub: similar texts
share rare ones of these differences, which finds every similar pair of different classes
in a bucket.  Links are then joined to classes.

Texts with fewer words than a shingle are one shingle.  Null texts and those
without words are in a class of their own each.  A null id counts as larger than
any other.  Repeated rows are in the same class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import RangeHash, bounded_batches, keyed, mixed, own_id, read_table, row_chunks, stored, text_bytes
from mercato.llm.fragments import ranges
from mercato.llm.repeated_passages import word_codes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
#: What sums of rounded fractions may lack.
ROUNDING = 1e-9
#: Counters that shingles share when their frequency is estimated.
COUNTERS = 2**20


def weighted_shingles(codes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row``, ``shingle`` and ``weight`` of the distinct shingles of some texts, in order of row."""
    words = np.diff(offsets)
    counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    starts = ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(len(words)), counts)
    shingles = RangeHash(codes).of(starts, np.minimum(starts + size, offsets[rows + 1]))
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])]) if len(rows) else order
    return rows[first], shingles[first], np.diff(np.r_[first, len(rows)]).astype(float)


def signatures(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """For each of ``n`` texts, the shingle that arrives first at each register."""
    best, winner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    times, turn = np.zeros(len(rows)), 0
    while len(rows):
        turn += 1
        random = mixed(shingles + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        times = times - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights
        at = rows * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, at, times)
        won = best[at] == times
        winner[at[won]] = shingles[won]
        go_on = times < best.reshape(n, registers).max(axis=1)[rows]
        rows, shingles, weights, times = rows[go_on], shingles[go_on], weights[go_on], times[go_on]
    return winner.reshape(n, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts, given as sorted distinct shingles and their weights."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])] = a[1]
    y[np.searchsorted(every, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    low, high = np.r_[0, np.cumsum(x)], np.r_[np.cumsum(y[::-1])[::-1], 0]
    both = (x > 0) & (y > 0)
    upto = np.searchsorted(ratio, ratio[both], side="right")
    return float((1 / (low[upto] / x[both] + high[upto] / y[both])).sum())


def signed(docs: DataFrame, size: int) -> DataFrame:
    """``_id``, ``_part``, two hashes of all words, and the bands of every text with words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                codes, words = word_codes(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                found = signatures(*weighted_shingles(codes, words, size), b - a, BANDS * ROWS)
                ends = np.arange(0, found.size + 1, ROWS)
                bands = RangeHash(found.ravel()).of(ends[:-1], ends[1:]).view(np.int64)
                filled = np.flatnonzero(np.diff(words))
                yield pa.RecordBatch.from_pydict({
                    "_id": batch.column("_id").slice(a, b - a).take(pa.array(filled)),
                    "_part": batch.column("_part").slice(a, b - a).take(pa.array(filled)),
                    "same": RangeHash(codes).of(words[:-1], words[1:])[filled].view(np.int64),
                    "too": RangeHash(mixed(codes)).of(words[:-1], words[1:])[filled].view(np.int64),
                    "bands": pa.array(list(bands.reshape(b - a, BANDS)[filled]), pa.list_(pa.int64()))})

    bounded_batches(docs.sparkSession)
    return stored(docs.select("_id", "_part", "text").mapInArrow(
        sign, "_id long, _part int, same long, too long, bands array<long>"), "near-duplicates")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the ``text`` of the ``member`` and the ``other`` text, that of the ``leader``."""
    return pairs.join(texts, F.col("member") == F.col("key")).drop("key").join(
        texts.withColumnRenamed("text", "other"), F.col("leader") == F.col("key")).drop("key")


def verified(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The ``pairs`` (``member``, ``leader``) whose ``texts`` (``key``, ``text``) are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text", "other"):
                rows, shingles, weights = weighted_shingles(*word_codes(*text_bytes(batch.column(name))), size)
                sides.append((shingles, weights, np.searchsorted(rows, np.arange(batch.num_rows + 1))))
            near = [probability_jaccard(*[(s[c[i]: c[i + 1]], w[c[i]: c[i + 1]]) for s, w, c in sides]) >= similarity - ROUNDING
                    for i in range(batch.num_rows)]
            yield batch.select(["member", "leader"]).filter(pa.array(near, pa.bool_()))

    return with_texts(pairs, texts).mapInArrow(compare, pairs.select("member", "leader").schema)


def differences(crowds: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """What sets each ``member`` of ``crowds`` apart from its ``leader``.

    ``elements`` are hashes of the leader with a shingle that only one of the two has.
    ``changes`` holds the weight of a shingle that only the member has, and -1 for one that
    only the leader has.  One more element, with a change of 0, is common to all
    members of a leader.  ``total`` is the weight of all shingles of the member.
    """
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            own, theirs = [weighted_shingles(*word_codes(*text_bytes(batch.column(name))), size) for name in ("text", "other")]
            ids, parts = [np.asarray(x.to_numpy(zero_copy_only=False)).astype(np.int64).view(np.uint64)
                          for x in batch.column("leader").flatten()]
            salt = mixed(mixed(ids) + parts)
            rows, shingles = np.r_[own[0], theirs[0]], np.r_[own[1], theirs[1]]
            changes = np.r_[own[2], np.full(len(theirs[0]), -1.0)]
            order = np.lexsort((shingles, rows))
            rows, shingles, changes = rows[order], shingles[order], changes[order]
            twice = (rows[1:] == rows[:-1]) & (shingles[1:] == shingles[:-1])
            alone = ~(np.r_[False, twice] | np.r_[twice, False])[:len(rows)]
            rows, elements, changes = rows[alone], mixed(shingles[alone] + salt[rows[alone]]), changes[alone]
            ends = np.searchsorted(rows, np.arange(n), side="right")
            elements, changes = np.insert(elements, ends, mixed(salt)), np.insert(changes, ends, 0.0)
            offsets = pa.array(np.r_[0, ends + np.arange(1, n + 1)].astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("member"), "root": batch.column("root"), "leader": batch.column("leader"),
                "total": np.bincount(own[0], own[2], n), "elements": pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64))),
                "changes": pa.ListArray.from_arrays(offsets, pa.array(changes))})

    key = texts.schema["key"].dataType.simpleString()
    return with_texts(crowds, texts).mapInArrow(
        differ, f"key {key}, root {key}, leader {key}, total double, elements array<long>, changes array<double>")


def rare_differences(apart: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``root``, ``element`` and ``excess`` for the rarest of the ``differences`` of each text.

    Let a and b be the shares of two texts' weights on shingles that the other lacks.
    Their similarity is at most 1 / (1 + a/(1-a) + b/(1-b)).  Take the differences
    from a leader of both, in any order that holds for all texts.  Those of one text before
    the first common one are shingles that just one of the two texts has: a gained shingle
    counts in the text itself, a lost one at least once in the other, whose total is
    at most that of the heaviest member.  With what they add to the sum as ``excess``,
    similar texts have a common difference where both add up to 1/similarity - 1 at most.
    Rare ones come first, so edits that few copies share decide, not the text that all share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            elements = batch.column("elements").flatten().to_numpy().view(np.uint64)
            total += np.bincount((elements % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": at.astype(np.int32), "n": total[at]})

    counted = apart.select("elements").mapInArrow(count, "counter int, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).filter("n > 1").toArrow()
    often = np.ones(COUNTERS, np.int64)
    often[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    shared = apart.sparkSession.sparkContext.broadcast(often)

    def odds(share: np.ndarray) -> np.ndarray:
        return np.where(share < 1, share / np.maximum(1 - share, ROUNDING), np.inf)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("elements").value_lengths().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            elements = batch.column("elements").flatten().to_numpy().view(np.uint64)
            n = shared.value[(elements % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((elements, n, rows))
            elements, n, changes = elements[order], n[order], batch.column("changes").flatten().to_numpy()[order]
            first = (np.cumsum(sizes) - sizes)[rows]
            gained, lost = [np.r_[0, np.cumsum(x)] for x in (np.maximum(changes, 0), np.maximum(-changes, 0))]
            total, heaviest = [batch.column(name).to_numpy()[rows] for name in ("total", "heaviest")]
            excess = odds((gained[:-1] - gained[first]) / total) + odds((lost[:-1] - lost[first]) / heaviest)
            rare = np.flatnonzero((excess <= 1 / similarity - 1 + ROUNDING) & (n > 1))
            at = pa.array(rows[rare])
            yield pa.RecordBatch.from_pydict({"key": batch.column("key").take(at), "root": batch.column("root").take(at),
                                              "element": elements[rare].view(np.int64), "excess": excess[rare]})

    key = apart.schema["key"].dataType.simpleString()
    heaviest = apart.groupBy("leader").agg(F.max("total").alias("heaviest"))
    return apart.join(heaviest, "leader").select("key", "root", "total", "heaviest", "elements", "changes").mapInArrow(
        choose, f"key {key}, root {key}, element long, excess double")


def pairs_between(crowds: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """``member`` and ``leader``: texts of one leader and different ``root`` that may be similar enough."""
    most = 1 / similarity - 1 + 2 * ROUNDING
    rare = stored(rare_differences(stored(differences(crowds, texts, size), "near-duplicates"), similarity), "near-duplicates")
    groups = stored(rare.groupBy("element", "root").agg(F.min("excess").alias("least")), "near-duplicates")
    # one of the two has at most half of the sum
    low = groups.filter(F.col("least") <= most / 2).select("element", F.struct("root", "least").alias("low"))
    high = groups.select("element", F.struct("root", "least").alias("high"))
    met = low.join(high, "element").filter((F.col("low.root") != F.col("high.root")) & (F.col("low.least") + F.col("high.least") <= most))
    met = met.select("element", F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct().select(
        "element", F.col("a.root").alias("one"), F.col("a.least").alias("least_one"), F.col("b.root").alias("two"), F.col("b.least").alias("least_two"))
    ones, twos = rare.toDF("member", "one", "element", "excess"), rare.toDF("leader", "two", "element", "other")
    first = met.join(ones, ["element", "one"]).filter(F.col("excess") + F.col("least_two") <= most)
    return first.join(twos, ["element", "two"]).filter(F.col("excess") + F.col("other") <= most).select("member", "leader").distinct()


def links(signs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``member`` and ``leader`` of verified candidates among texts with different words."""
    every = signs.select(F.struct("_id", "_part").alias("member"), F.posexplode("bands").alias("band", "value"))
    shared = every.groupBy("band", "value").agg(F.count(F.lit(1)).alias("others")).filter("others > 1")
    buckets = stored(every.join(shared, ["band", "value"]), "near-duplicates")
    company = buckets.groupBy("member").agg((-F.sum("others")).alias("rank"))
    buckets = stored(buckets.drop("others").join(company, "member"), "near-duplicates")
    keys = buckets.select(F.col("member").alias("key")).distinct()
    texts = stored(docs.select(F.struct("_id", "_part").alias("key"), "text").join(keys, "key", "left_semi")
                   .dropDuplicates(["key"]), "near-duplicates")
    found, led_first = None, None
    while True:
        led = buckets.groupBy("band", "value").agg(F.min(F.struct("rank", "member")).alias("first"))
        led = led.select("band", "value", F.col("first.member").alias("leader"))
        open_pairs = stored(buckets.join(led, ["band", "value"]).filter("member != leader"), "near-duplicates")
        led_first = open_pairs if led_first is None else led_first
        near = stored(verified(open_pairs.select("member", "leader").distinct(), texts, size, similarity), "near-duplicates")
        found = near if found is None else found.unionByName(near)
        if near.isEmpty():
            break
        buckets = open_pairs.join(near, ["member", "leader"], "left_anti").drop("leader")
    roots = components(found).select(F.col("node").alias("member"), "root")
    crowds = stored(led_first.join(roots, "member", "left").select(
        "band", "value", "member", "leader", F.coalesce("root", "member").alias("root")), "near-duplicates")
    parted = crowds.groupBy("band", "value").agg(F.min("root").alias("a"), F.max("root").alias("b")).filter("a < b")
    crowds = stored(crowds.join(parted.select("band", "value"), ["band", "value"], "left_semi").select(
        "member", "leader", "root").distinct(), "near-duplicates")
    pairs = stored(pairs_between(crowds, texts, size, similarity), "near-duplicates")
    return found.unionByName(stored(verified(pairs, texts, size, similarity), "near-duplicates"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links lead to."""
    both = stored(edges.toDF("node", "near").unionByName(edges.select(
        edges.columns[1], edges.columns[0]).toDF("node", "near")).distinct(), "near-duplicates")
    roots = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "near-duplicates")
    while True:
        seen = both.join(roots.select(F.col("node").alias("near"), "root"), "near").groupBy("node").agg(F.min("root").alias("by"))
        closer = roots.join(seen, "node").select("node", F.least("root", "by").alias("next"), "root")
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        moved = stored(closer.join(jump, "next").select("node", F.least("next", "far").alias("root"),
                                                        (F.least("next", "far") < F.col("root")).alias("moved")), "near-duplicates")
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots


def classes(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``_id``, ``_part`` and ``root`` (the key of the first document of the class) of
    every distinct document of ``docs``, a frame from ``keyed``."""
    signs = signed(docs, size)
    key = F.struct("_id", "_part")
    firsts = stored(signs.groupBy("same", "too").agg(F.min(F.struct("_id", "_part", "bands")).alias("first")), "near-duplicates")
    roots = components(links(firsts.select("first.*"), docs, size, similarity))
    own = firsts.select("same", "too", F.struct("first._id", "first._part").alias("node")).join(roots, "node", "left")
    worded = signs.select("_id", "_part", "same", "too").distinct().join(own, ["same", "too"]).select(
        "_id", "_part", F.coalesce("root", "node").alias("root"))
    return docs.select("_id", "_part").distinct().join(worded, ["_id", "_part"], "left").select(
        "_id", "_part", F.coalesce("root", key).alias("root"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class, that of the least ``doc_id``."""
    first = classes(keyed(docs)).filter(F.struct("_id", "_part") == F.col("root")).select("_id", "_part")
    named = keyed(docs, *[F.col(c).alias(f"_of_{c}") for c in docs.columns])
    kept = named.join(first, ["_id", "_part"], "left_semi").dropDuplicates(["_id", "_part"])
    return kept.select(*[F.col(f"_of_{c}").alias(c) for c in docs.columns])


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the least id of its class of near-duplicates."""
    docs = keyed(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("_id", "_part").join(classes(docs), ["_id", "_part"]).select(
        own_id().alias("doc_id"), own_id("root._id").alias("class_id"))
