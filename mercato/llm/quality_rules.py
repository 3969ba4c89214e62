"""Quality rules: fixed limits, then robust outliers of text statistics.

Every document gets counts from column expressions over its whole text.  A
document that passes the fixed limits is judged beside the others of its
language and source: minimum-covariance-determinant estimates of centre and
scatter give the Mahalanobis distance of its transformed statistics, and a
distance beyond the cutoff rejects it.

Null and empty texts have no words and fail the fixed limits.  Null languages
and sources form groups of their own.  Groups with few documents use the
estimates of their language, and those with few again the estimates of all.
Repeated rows count as often as they occur and get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.common import clean_text, keyed, read_table, small_side, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

#: Documents of a group below which the next wider group gives the estimates.
MIN_GROUP = 200
#: Share of a group's documents that the estimates are fitted to.
CORE_SHARE = 0.75
STEPS = 4
#: Squared distance that rejects, in units in which the median document has
#: the median of a chi-square distribution with as many degrees of freedom.
CUTOFF = 100.0
CHI2_MEDIAN = 3.36  # with four degrees of freedom

#: Words that are added, with the group's mean, to each document's own before
#: a mean is taken, so that short documents don't stand out by chance.
PRIOR_WORDS = 60.0

#: Standard deviation that each transformed statistic has at least.
STATISTICS = {"word_length": 0.05, "symbols": 0.05, "upper": 0.05, "marks": 0.05}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def shifted(codes: str, places: tuple[int, ...]) -> Column:
    """For every window of ``REPEAT_WINDOW`` words, the codes of the words at ``places``."""
    n = F.greatest(F.size(codes) - (REPEAT_WINDOW - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(codes, k + 1, n).alias(f"w{k}") for k in places])


def repeated_words(windows: Column) -> Column:
    """Words within ``windows`` that occur more than once, from window hashes.

    Windows are sorted together with their positions, so equal ones are neighbours.
    """
    def count(pairs: Column) -> Column:
        h, none = pairs["h"], F.array(F.lit(None).cast("long"))
        beside = F.arrays_zip(h.alias("h"), pairs["i"].alias("i"), F.concat(none, h).alias("before"),
                              F.slice(h, 2, F.size(h)).alias("after"))
        again = F.filter(beside, lambda p: (p["h"] == p["before"]) | (p["h"] == p["after"]))
        at = F.sort_array(again["i"])
        return F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda now, i: F.struct(
            (i + REPEAT_WINDOW).alias("end"),
            (now["n"] + i + REPEAT_WINDOW - F.greatest(i, now["end"])).alias("n")), lambda now: now["n"])

    pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i"))))
    return F.get(F.transform(F.array(pairs), count), 0)  # so the sorted pairs have a name and are made once


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its whole texts, and without ``text``."""
    others = [c for c in docs.columns if c != "text"]
    text = clean_text()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*others, F.length(text).alias("_length"), words_of(text).alias("_words"), lines.alias("_lines"),
                        F.regexp_replace(text, r"[^\x00-\x60{|}~]+", "").alias("_rest"))

    def among(characters: str) -> Column:
        return F.length(F.regexp_replace("_rest", f"[^{characters}]+", "")).cast("long")

    coded = split.select(
        *others, F.size("_words").cast("long").alias("n_words"),
        (F.col("_length") - among(r"\x20\x09-\x0D")).alias("word_chars"), among(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        among("A-Z").alias("_upper"), among("!?.,;:|").alias("_marks"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_codes"))
    # most texts repeat no window: fewer words of each window tell that for less work
    marked = coded.withColumn("_some", F.transform(shifted("_codes", (0, 2, 4)), lambda w: F.xxhash64(w)))
    repeats = F.when(F.size(F.array_distinct("_some")) < F.size("_some"),
                     repeated_words(shifted("_codes", tuple(range(REPEAT_WINDOW))))).otherwise(0)
    return marked.select(*others, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         repeats.cast("long").alias("n_repeat_words"), "_upper", "_marks")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def group_keys() -> list[Column]:
    """The groups of a document: its language and source, its language, all (0)."""
    lang, source = F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0"))
    return [F.xxhash64(F.lit(2), lang, source), F.xxhash64(F.lit(1), lang), F.lit(0).cast("long")]


def log_rates(prior: dict[str, Column]) -> list[Column]:
    """The transformed statistics: logarithms of characters a word, each text
    lengthened by ``PRIOR_WORDS`` words of the prior rate."""
    def log_rate(name: str, floor: float) -> Column:
        return F.log(floor + (F.col(name) + PRIOR_WORDS * prior[name]) / (F.col("n_words") + PRIOR_WORDS))

    return [log_rate("word_chars", 0.0).alias("word_length"), log_rate("n_symbols", 0.1).alias("symbols"),
            log_rate("_upper", 0.1).alias("upper"), log_rate("_marks", 0.1).alias("marks")]


def vectors(counts: DataFrame) -> DataFrame:
    """``counts`` with the transformed statistics; the prior is the mean of the language."""
    names = ("word_chars", "n_symbols", "_upper", "_marks")
    means = stored(counts.groupBy(F.col("lang").alias("_lang")).agg(
        *[(F.sum(c) / F.sum("n_words")).alias(f"_mean{c}") for c in names]), "quality-means")
    both = counts.join(small_side(means), F.col("lang").eqNullSafe(F.col("_lang")))
    return both.select(*counts.columns, *log_rates({c: F.col(f"_mean{c}") for c in names}))


def distance(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_d``, the squared Mahalanobis distance by its ``_m`` (means)
    and ``_c`` (covariances) columns: the factor of the covariance matrix and
    the solution of the triangular system are columns, too."""
    names, before = list(STATISTICS), rows.columns
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"_m_{a}")
        for k in range(i):
            rest = rest - F.col(f"_z{k}") * F.col(f"_l{i}{k}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    total = sum((F.col(f"_z{i}") ** 2 for i in range(1, len(names))), F.col("_z0") ** 2)
    return rows.select(*before, total.alias("_d"))


def factored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor ``_l`` of its covariances."""
    names = list(STATISTICS)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"_c_{b}_{a}")
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            floor = F.lit(STATISTICS[a] ** 2)
            estimates = estimates.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, floor)) if i == j
                                             else rest / F.col(f"_l{j}{j}"))
    return stored(estimates, "quality-estimates")


def nearest_moments(near: DataFrame) -> DataFrame:
    """Centre and scatter of the ``CORE_SHARE`` of each group with the least
    ``_d``, and the group's size and median distance.

    Distances fall into narrow bins, whose sums are added up from the nearest
    bin on; so one pass over the documents does, whatever a group's size.
    """
    names = list(STATISTICS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    bins = near.groupBy("_group", F.round(F.log(F.col("_d") + 1e-6) * 20).alias("_bin")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_d").alias("_far"), *[F.sum(a).alias(f"_s_{a}") for a in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"_s_{a}_{b}") for a, b in pairs])
    upto = Window.partitionBy("_group").orderBy("_bin")
    ranked = bins.withColumns({"_before": F.sum("_n").over(upto) - F.col("_n"),
                               "_all": F.sum("_n").over(Window.partitionBy("_group"))})
    core = F.col("_before") < CORE_SHARE * F.col("_all")
    n = F.sum(F.when(core, F.col("_n")))
    mean = {a: F.sum(F.when(core, F.col(f"_s_{a}"))) / n for a in names}
    return ranked.groupBy("_group").agg(
        F.max("_all").alias("_size"), F.max(F.when(F.col("_before") < F.col("_all") / 2, F.col("_far"))).alias("_median"),
        *[mean[a].alias(f"_m_{a}") for a in names],
        *[(F.sum(F.when(core, F.col(f"_s_{a}_{b}"))) / n - mean[a] * mean[b]).alias(f"_c_{a}_{b}") for a, b in pairs])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of every ``_group`` of ``rows``.

    The first core lies around the medians.  Each step takes the documents
    nearest by the estimates so far and estimates again, which never enlarges
    the determinant of the covariances.
    """
    names = list(STATISTICS)
    middle = rows.groupBy("_group").agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"_q_{a}") for a in names])
    guess = middle.select("_group", *[F.get(f"_q_{a}", 1).alias(f"_m_{a}") for a in names], *[
        (((F.get(f"_q_{a}", 2) - F.get(f"_q_{a}", 0)) / 1.35) ** 2 if a == b else F.lit(0.0)).alias(f"_c_{a}_{b}")
        for i, a in enumerate(names) for b in names[i:]])
    for _ in range(STEPS):
        guess = factored(guess)
        guess = nearest_moments(distance(rows.join(small_side(guess), "_group")))
    return factored(guess)


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its columns but ``text``, the counts, ``base_failed``,
    ``distance`` (null if the fixed limits failed) and ``kept``."""
    for c in ("lang", "source"):
        if c not in docs.columns:
            docs = docs.withColumn(c, F.lit(None).cast("string"))
    counts = stored(text_counts(docs).withColumn("base_failed", base_failed()), "quality-counts")
    names = list(STATISTICS)
    passed = vectors(counts.filter(~F.col("base_failed")))
    estimates = robust_estimates(passed.select(F.explode(F.array(*group_keys())).alias("_group"), *names))
    usable = small_side(estimates.filter((F.col("_size") >= MIN_GROUP) | (F.col("_group") == 0)))
    out = passed
    for group, key in zip(("_narrow", "_wide", "_all"), group_keys()):
        found = distance(out.join(usable, key == F.col("_group"), "left"))
        out = found.withColumn(group, F.col("_d") * CHI2_MEDIAN / F.greatest("_median", F.lit(CHI2_MEDIAN / 4))).select(
            *out.columns, group)
    columns = [c for c in counts.columns if c not in ("_upper", "_marks")]
    judged = out.select(*columns, F.coalesce("_narrow", "_wide", "_all").alias("distance"))
    failed = counts.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and are no outliers."""
    others = [F.col(c) for c in ("lang", "source") if c in docs.columns]
    kept = judge(keyed(docs, *others)).filter("kept").select("_id", "_part").distinct()
    named = keyed(docs, *[F.col(c).alias(f"_of_{c}") for c in docs.columns])
    return named.join(kept, ["_id", "_part"], "left_semi").select(*[F.col(f"_of_{c}").alias(c) for c in docs.columns])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts, whether the fixed limits failed, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "distance")
