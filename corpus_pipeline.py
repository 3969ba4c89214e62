"""A training corpus from raw documents, stage by stage.

Low quality goes first, then near-duplicates, documents that hold benchmark
text, and secrets within texts; at last the sources are mixed by weight.  Every
stage is written as Parquet in the shared folder, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.common import read_table, stored
from mercato.llm.decontaminate import drop_contaminated
from mercato.llm.mixing import mixed_corpus
from mercato.llm.near_duplicates import drop_near_duplicates
from mercato.llm.quality_rules import keep_good
from mercato.llm.secrets import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark text."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with marks in place of secrets."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_corpus(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("source mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
