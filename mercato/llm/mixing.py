"""Mixing sources to target weights by pivotal rounding of copy numbers.

Every source gets a share of words; a document's expected number of copies is
its source's target over the source's size.  The whole part is taken for sure.
The fractions are settled in pairs: one document passes mass to another at
random until one of the two is whole, and the other goes on to the next pair.
So the sum of the fractions stays, and each document keeps its expectation.

Sources are dealt into leaves of bounded size by a hash of the document.  A
leaf pairs documents of like size and leaves at most one fraction open; open
fractions meet in the next level of the tree, until one per source is left.
All random numbers come from hashes, so reruns agree on any cluster.

Null and empty texts have size 0 and are never taken.  A null source is a source
of its own.  Repeated rows are treated alike and get the same number of copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.common import clean_text, read_table, small_side, stored

#: Documents that are paired within one task call.
LEAF = 20_000
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from ``source`` and ``size``.

    Weights repeat along the sources in order.  A source's target stops at
    ``most`` times its size, and the excess goes to the others by weight.  With
    sources in order of cap over weight, those that stop are the first, so
    running sums tell how many.  The table has one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = F.array(*[F.lit(w) for w in weights])
    table = table.withColumn("weight", F.get(given, (F.row_number().over(order) - 1) % len(weights)))
    table = table.withColumns({"cap": most * F.col("source_size"), "rank": most * F.col("source_size") / F.col("weight")})
    rising = Window.orderBy("rank", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumns({
        "left": share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "open": F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))})
    level = F.col("left") / F.col("open")
    first = F.min(F.when(F.col("rank") > level, F.struct(F.col("rank"), level.alias("level")))).over(whole)
    table = table.withColumn("level", first["level"])
    return table.select("source", "source_size", F.when(
        F.col("level").isNull() | (F.col("rank") <= F.col("level")), F.col("cap")).otherwise(
        F.col("level") * F.col("weight")).alias("target"))


def taken_share() -> Column:
    """What a source's target takes of its words, 0 if it has none."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Pair the fractions of one leaf, all pairs of a level at once."""
    group = group.sort_values(["size", "key"], kind="stable").reset_index(drop=True)
    p, u = group["part"].to_numpy(float).copy(), group["u"].to_numpy(float)
    alive = np.flatnonzero((p > 1e-12) & (p < 1 - 1e-12))
    while len(alive) > 1:
        odd = alive[len(alive) // 2 * 2:]
        a, b = alive[: len(alive) // 2 * 2].reshape(-1, 2).T
        total = p[a] + p[b]
        # below 1, one of the two goes to 0; from 1 on, one goes to 1
        low = total < 1
        first = np.where(low, u[a] * total < p[a], u[a] * (2 - total) < 1 - p[b])
        whole, rest = np.where(low, 0.0, 1.0), np.where(low, total, total - 1)
        p[a] = np.where(first == low, rest, whole)
        p[b] = np.where(first == low, whole, rest)
        alive = np.concatenate([np.where(first == low, a, b), odd])
        alive = alive[(p[alive] > 1e-12) & (p[alive] < 1 - 1e-12)]
        u = (u * 7919.0 + 0.6180339887498949) % 1.0
    group["part"] = np.where(p < 1e-12, 0.0, np.where(p > 1 - 1e-12, 1.0, p))
    return group


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``."""
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.lit(None).cast("string"))
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), clean_text())
    named = docs.withColumns({"_key": key, "size": word_count(clean_text())})
    sizes = stored(named.select("source", "size", F.col("_key").alias("key")), "mixing")
    targets = stored(source_targets(sizes), "mixing")
    rate = targets.select(F.col("source").alias("_source"), taken_share().alias("rate"))
    parts = sizes.filter("size > 0").distinct().join(small_side(rate), F.col("source").eqNullSafe(F.col("_source")))
    columns = "source string, key long, size long, part double, u double, leaf long"
    part = F.col("rate") - F.floor("rate")
    settled = []
    level = parts.select("source", "key", "size", part.alias("part"),
                         ((F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2**40)) + 0.5) / 2.0**40).alias("u"))
    count = level.groupBy("source").count()
    last = False
    while not last:
        leaves = stored(count.select(F.col("source").alias("_source"), F.ceil(F.col("count") / LEAF).alias("leaves")), "mixing")
        last = leaves.filter("leaves > 1").limit(1).count() == 0
        dealt = level.join(small_side(leaves), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
            "leaf", F.pmod(F.xxhash64("key", F.lit(2)), "leaves")).drop("_source", "leaves")
        done = stored(dealt.groupBy("source", "leaf").applyInPandas(settle, columns), "mixing")
        open_part = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(done if last else done.filter(~open_part))
        level = done.filter(open_part).drop("leaf")
        count = level.groupBy("source").count()
    more = settled[0]
    for other in settled[1:]:
        more = more.unionByName(other)
    more = more.select(F.col("key").alias("_key"), (F.col("u") < F.col("part")).cast("long").alias("_more"))
    out = named.join(small_side(targets.withColumnRenamed("source", "_source")),
                     F.col("source").eqNullSafe(F.col("_source"))).join(more, "_key", "left")
    whole = F.floor(taken_share())
    return out.withColumn("copies", F.coalesce(whole + F.col("_more"), F.lit(0)).cast("long")).drop("_source", "_key", "_more")


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; ``copy`` counts from 1."""
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    packed = docs.select("doc_id", "text", source.alias("source"), F.struct(*docs.columns).alias("_row"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mix(packed).filter("copies > 0").select("_row", copies.alias("copy")).select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c != "copy"], "copy")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
