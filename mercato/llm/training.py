"""What the text classifiers share: labelled samples, scoring and fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import bounded_batches, clean_text, row_chunks, text_bytes

#: Labelled documents that a model is fitted to at most, and bytes of their
#: texts; a hash of the id picks them.
SAMPLE = 4_000
SAMPLE_BYTES = 64 * 2**20


def held_out() -> Column:
    """A quarter of the documents, by id, whose labels no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, row offsets and 0/1 labels of the sample."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", label)
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = docs.select("doc_id", clean_text().alias("text")).join(F.broadcast(picked), "doc_id")
    size = F.sum(F.length(F.encode("text", "utf-8"))).cast("double")
    share = SAMPLE_BYTES / max(1.0, rows.agg(size).first()[0] or 1.0)
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    table = rows.select("doc_id", "text", F.col(label).cast("double").alias("label")).toArrow().sort_by("doc_id")
    return *text_bytes(table.column("text")), table.column("label").to_numpy()


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts = [score(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]) for a, b in row_chunks(offsets, 2**19)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                              "score": np.concatenate([np.zeros(0), *parts]).astype(float)})

    bounded_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out().alias("held_out"), clean_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps for a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= self.rate * (self.mean[k] / (1 - 0.9**self.turn)) / (
                np.sqrt(self.square[k] / (1 - 0.999**self.turn)) + 1e-8)


def calibrated(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into log odds, by Newton's method
    with a weak prior towards the scores as they are."""
    x, w = np.c_[raw, np.ones(len(raw))], np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ w)
        slope = x.T @ (p - label) + 0.1 * (w - [1.0, 0.0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        w = np.clip(w, [0.05, -20.0], [20.0, 20.0])
    return float(w[0]), float(w[1])
