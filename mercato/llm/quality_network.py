"""Quality of texts by a convolutional network over bytes.

Learned filters slide over the bytes of overlapping chunks that cover the whole
text.  The highest answer of each filter in a chunk goes through a small hidden
layer, and the mean over the chunks gives the document's probability.  A chunk
of few different strings answers weakly to most filters, so monotony shows, too.
Training and scoring use numpy.

Null and empty texts are scored as one chunk without bytes.  Without labels of
both kinds, every text scores the share of good ones.  Repeated rows get equal
scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.common import read_table
from mercato.llm.fragments import ranges
from mercato.llm.training import Adam, calibrated, labelled_sample, scored, sigmoid

CHUNK, HOP = 256, 192
WIDTH, FILTERS, HIDDEN = 6, 16, 12
#: Chunks of a text that a training round looks at.
TRAINED_CHUNKS = 3
THRESHOLD = 0.7


def chunks(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and length of the overlapping chunks of all texts."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - CHUNK) // HOP), 0) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    at = HOP * ranges(np.zeros(len(sizes), np.int64), counts)
    return text, offsets[text] + at, np.minimum(sizes[text] - at, CHUNK)


def chunk_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Chunks as rows of bytes, 0 beyond their end."""
    at = starts[:, None] + np.arange(CHUNK)
    return np.where(np.arange(CHUNK) < lengths[:, None], np.r_[data, np.zeros(CHUNK, np.uint8)][np.minimum(at, len(data))], 0)


def answers(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Answer of every filter at every place of the chunks."""
    places = CHUNK - WIDTH + 1
    total = filters[0][rows[:, :places]]
    for k in range(1, WIDTH):
        total += filters[k][rows[:, k: k + places]]
    return total


def chunk_odds(pooled: np.ndarray, lengths: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seen = np.c_[np.tanh(pooled), lengths / CHUNK].astype(np.float32)
    hidden = np.tanh(seen @ w["hidden"] + w["lean"])
    return hidden @ w["out"] + w["shift"], seen, hidden


def fit(data: np.ndarray, offsets: np.ndarray, label: np.ndarray, epochs: int = 10) -> dict | float:
    """A model from labelled texts, or the share of label 1 if only one label occurs."""
    if not 0 < label.sum() < len(label):
        return float(label.mean()) if len(label) else 1.0
    rng = np.random.default_rng(7)
    w = {"filters": rng.normal(0, 0.25, (WIDTH, 256, FILTERS)), "hidden": rng.normal(0, 0.3, (FILTERS + 1, HIDDEN)),
         "lean": np.zeros(HIDDEN), "out": rng.normal(0, 0.3, HIDDEN), "shift": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    adam = Adam(w, 0.01)
    of, starts, lengths = chunks(offsets)
    first, count = np.searchsorted(of, np.arange(len(label))), np.bincount(of, minlength=len(label))
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    rounds = max(epochs, -(-epochs * 1500 // len(label)))
    for turn in range(rounds):
        adam.rate = 0.01 * (1 - turn / rounds) + 0.0005
        picked = np.repeat(np.arange(len(label)), np.minimum(count, TRAINED_CHUNKS))
        picked = rng.permutation(first[picked] + (rng.random(len(picked)) * count[picked]).astype(int))
        for a in range(0, len(picked), 128):
            at = picked[a: a + 128]
            rows = chunk_bytes(data, starts[at], lengths[at])
            all_answers = answers(rows, w["filters"])
            where = all_answers.argmax(axis=1)
            pooled = np.take_along_axis(all_answers, where[:, None], axis=1)[:, 0]
            raw, seen, hidden = chunk_odds(pooled, lengths[at], w)
            d = ((sigmoid(raw) - label[of[at]]) * weight[of[at]] / len(at)).astype(np.float32)
            d_hidden = d[:, None] * w["out"] * (1 - hidden**2)
            d_pooled = (d_hidden @ w["hidden"].T)[:, :-1] * (1 - seen[:, :-1] ** 2)
            d_filters = 1e-5 * w["filters"]
            for k in range(WIDTH):
                np.add.at(d_filters[k], (np.take_along_axis(rows, where + k, axis=1), np.arange(FILTERS)), d_pooled)
            adam.step({"filters": d_filters, "hidden": seen.T @ d_hidden, "lean": d_hidden.sum(axis=0),
                       "out": hidden.T @ d, "shift": d.sum(keepdims=True)})
    model = {"weights": w, "scale": (1.0, 0.0)}
    some = np.sort(rng.permutation(len(label))[:1000])
    pieces = [raw_scores(model, data[offsets[i]: offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]])) for i in some]
    return model | {"scale": calibrated(np.concatenate(pieces), label[some])}


def raw_scores(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean log odds over the chunks of each text."""
    of, starts, lengths = chunks(offsets)
    odds = []
    for a in range(0, len(of), 64):
        rows = chunk_bytes(data[starts[a]: starts[a: a + 64][-1] + CHUNK], starts[a: a + 64] - starts[a], lengths[a: a + 64])
        odds.append(chunk_odds(answers(rows, model["weights"]["filters"]).max(axis=1), lengths[a: a + 64], model["weights"])[0])
    counts = np.bincount(of, minlength=len(offsets) - 1)
    return np.bincount(of, np.concatenate(odds), minlength=len(offsets) - 1) / counts


def predict(model: dict | float, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is good."""
    if isinstance(model, float):
        return np.full(len(offsets) - 1, model)
    slope, shift = model["scale"]
    return sigmoid(slope * raw_scores(model, data, offsets) + shift)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its quality is good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(*labelled_sample(docs, read_table(spark, folder, "labels"), "quality"))
    return scored(docs, lambda data, offsets: predict(model, data, offsets), THRESHOLD)
