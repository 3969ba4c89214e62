"""Toxicity of texts by a bidirectional gated recurrent network.

Every word enters with what the labelled texts tell about the word itself and
about its three-character pieces.  The network reads overlapping windows of
words in both directions, attention pools each window, and a document scores as
its most toxic window.  Training and scoring use numpy; whole texts are scored.

Null and empty texts, and those without letters, score as a window without
words.  Without labels of both kinds, every text scores the share of toxic ones.
Repeated rows get equal scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.common import BYTE_CODES, RangeHash, read_table
from mercato.llm.fragments import ranges
from mercato.llm.training import Adam, calibrated, labelled_sample, scored, sigmoid

WINDOW, HOP = 24, 12
HIDDEN = 8
INPUTS = 4
#: Entries of the hashed tables of words and of character pieces.
WORDS, PIECES = 2**19, 2**16
THRESHOLD = 0.3

#: Letters in lower case (A-Z only), and 0 for what parts words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 0 for i in range(128)]


class Reader:
    """Words of some texts, as places in the hashed tables."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        text = LETTERS[data]
        inside = np.r_[False, text > 0, False]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = ends[cuts] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.rows = np.searchsorted(self.starts, offsets)
        hashes = RangeHash(BYTE_CODES[text])
        self.words = (hashes.of(self.starts, self.ends) % np.uint64(WORDS)).astype(np.int64)
        self.counts = np.maximum(self.ends - self.starts - 2, 1)
        at = ranges(self.starts, self.counts)
        self.pieces = (hashes.of(at, np.minimum(at + 3, len(data))) % np.uint64(PIECES)).astype(np.int64)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def inputs(self, word_odds: np.ndarray, piece_odds: np.ndarray) -> np.ndarray:
        """Per word: log odds of the word, mean and highest of its pieces, length."""
        if not len(self.words):
            return np.zeros((0, INPUTS), np.float32)
        odds, first = piece_odds[self.pieces], np.r_[0, np.cumsum(self.counts)[:-1]]
        return np.c_[word_odds, np.add.reduceat(odds, first) / self.counts, np.maximum.reduceat(odds, first),
                     np.log1p(self.ends - self.starts) / 2 - 1].astype(np.float32)


def document_counts(codes: np.ndarray, rows: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
    """For each code, the documents of label 0 and of label 1 that hold it."""
    both = np.unique(rows * size + codes)
    rows, codes = both // size, both % size
    return np.stack([np.bincount(codes[label[rows] == k], minlength=size) for k in (0, 1)]).astype(float)


def log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed log odds, 0 for what was never seen; few sightings count little."""
    share = totals[1] / totals.sum()
    seen = counts.sum(axis=0)
    expected = (counts[1] + 2 * share) / (seen + 2)
    return np.log(expected / (1 - expected)) - np.log(share / (1 - share))


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of the overlapping windows of all texts; a
    text without words has one empty window."""
    words = np.diff(rows)
    counts = np.maximum(-(-(words - WINDOW) // HOP), 0) + 1
    text = np.repeat(np.arange(len(words)), counts)
    at = HOP * ranges(np.zeros(len(words), np.int64), counts)
    return text, rows[text] + at, np.minimum(words[text] - at, WINDOW)


def padded(inputs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows as steps x windows x inputs, and which steps hold words."""
    real = np.arange(WINDOW)[:, None] < lengths
    at = np.where(real, starts + np.arange(WINDOW)[:, None], len(inputs))
    return np.r_[inputs, np.zeros((1, inputs.shape[1]), np.float32)][at], real


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    sizes = {"attend": (2 * HIDDEN, HIDDEN), "focus": (HIDDEN,), "out": (2 * HIDDEN,), "shift": (1,)}
    for side in "fb":
        sizes |= {f"in_{side}": (INPUTS, 3 * HIDDEN), f"back_{side}": (HIDDEN, 3 * HIDDEN), f"bias_{side}": (3 * HIDDEN,)}
    return {k: (rng.normal(0, 0.3, s) * (k[:4] not in ("bias", "shif"))).astype(np.float32) for k, s in sizes.items()}


def recur(x: np.ndarray, w: dict[str, np.ndarray], side: str, keep: bool) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer after each step."""
    state, states, gone = np.zeros((x.shape[1], HIDDEN), np.float32), [], []
    entering = x @ w[f"in_{side}"] + w[f"bias_{side}"]
    for now in entering:
        back = state @ w[f"back_{side}"]
        gates = sigmoid(now[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(now[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
        if keep:
            gone.append((state, update, reset, fresh, back[:, 2 * HIDDEN:]))
        state = state + update * (fresh - state)
        states.append(state)
    return np.stack(states), gone


def recur_slopes(x: np.ndarray, w: dict[str, np.ndarray], side: str, gone: list, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the layer's weights from those of its states."""
    back, later = np.zeros_like(w[f"back_{side}"]), np.zeros_like(slope[0])
    entering = np.zeros((*slope.shape[:2], 3 * HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        state, update, reset, fresh, mixed_in = gone[t]
        d = slope[t] + later
        d_fresh = d * update * (1 - fresh**2)
        gates = np.c_[d * (fresh - state) * update * (1 - update), d_fresh * mixed_in * reset * (1 - reset)]
        entering[t] = np.c_[gates, d_fresh]
        through = np.c_[gates, d_fresh * reset]
        back += state.T @ through
        later = d * (1 - update) + through @ w[f"back_{side}"].T
    return {f"in_{side}": np.einsum("tbi,tbo->io", x, entering), f"back_{side}": back, f"bias_{side}": entering.sum((0, 1))}


def forward(x: np.ndarray, real: np.ndarray, w: dict[str, np.ndarray], keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Log odds of windows."""
    ahead, gone_f = recur(x, w, "f", keep)
    behind, gone_b = recur(x[::-1], w, "b", keep)
    states = np.concatenate([ahead, behind[::-1]], axis=2)
    looks = np.tanh(states @ w["attend"])
    focus = np.where(real, looks @ w["focus"], -30)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = (focus[..., None] * states).sum(axis=0)
    return pooled @ w["out"] + w["shift"], (gone_f, gone_b, states, looks, focus, pooled)


def slopes(x: np.ndarray, w: dict[str, np.ndarray], held: tuple, d: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of all weights from those of the windows' log odds."""
    gone_f, gone_b, states, looks, focus, pooled = held
    d_pooled = d[:, None] * w["out"]
    d_focus = (states * d_pooled).sum(axis=2)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    d_looks = d_focus[..., None] * w["focus"] * (1 - looks**2)
    d_states = focus[..., None] * d_pooled + d_looks @ w["attend"].T
    return {"out": pooled.T @ d, "shift": d.sum(keepdims=True), "focus": np.einsum("tb,tbh->h", d_focus, looks),
            "attend": np.einsum("tbs,tbh->sh", states, d_looks),
            **recur_slopes(x, w, "f", gone_f, d_states[..., :HIDDEN]),
            **recur_slopes(x[::-1], w, "b", gone_b, d_states[::-1, :, HIDDEN:])}


def fit(data: np.ndarray, offsets: np.ndarray, label: np.ndarray, epochs: int = 12) -> dict | float:
    """A model from labelled texts, or the share of label 1 if only one label occurs.

    A label holds for a whole text.  So each text is seen through its window with
    the most telling word and, if it is not toxic, through a random one, too.
    What a text itself adds to the log odds of its words is left out.
    """
    if not 0 < label.sum() < len(label):
        return float(label.mean()) if len(label) else 0.0
    rng, text = np.random.default_rng(5), Reader(data, offsets)
    row, totals = text.row_of(), np.array([(label == 0).sum(), label.sum()])
    counts = document_counts(text.words, row, label, WORDS)
    pieces = document_counts(text.pieces, np.repeat(row, text.counts), label, PIECES)
    model = {"words": log_odds(counts, totals).astype(np.float32), "pieces": log_odds(pieces, totals).astype(np.float32)}
    others = counts[:, text.words] - np.stack([label[row] == 0, label[row] == 1])
    inputs = text.inputs(log_odds(others, totals), model["pieces"])
    of, starts, lengths = windows(text.rows)
    x, real = padded(inputs, starts, lengths)
    peak = np.where(real, x[..., 0], -9).max(axis=0)
    best = np.lexsort((peak, of))[np.r_[np.flatnonzero(np.diff(of)), len(of) - 1]]
    first = np.searchsorted(of, np.arange(len(label)))
    w = new_weights(rng)
    adam = Adam(w, 0.01)
    for _ in range(epochs):
        some = first + (rng.random(len(label)) * np.bincount(of, minlength=len(label))).astype(int)
        picked = rng.permutation(np.r_[best, some[label == 0]])
        for a in range(0, len(picked), 128):
            at = picked[a: a + 128]
            raw, held = forward(x[:, at], real[:, at], w, keep=True)
            adam.step(slopes(x[:, at], w, held, ((sigmoid(raw) - label[of[at]]) / len(at)).astype(np.float32)))
    raw, _ = forward(x[:, best], real[:, best], w)
    return model | {"weights": w, "scale": calibrated(raw, label)}


def predict(model: dict | float, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    if isinstance(model, float):
        return np.full(len(offsets) - 1, model)
    text = Reader(data, offsets)
    inputs = text.inputs(model["words"][text.words], model["pieces"])
    of, starts, lengths = windows(text.rows)
    raw = np.concatenate([forward(*padded(inputs, starts[a: a + 2048], lengths[a: a + 2048]), model["weights"])[0]
                          for a in range(0, len(of), 2048)])
    slope, shift = model["scale"]
    return sigmoid(slope * np.maximum.reduceat(raw, np.searchsorted(of, np.arange(len(offsets) - 1))) + shift)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(*labelled_sample(docs, read_table(spark, folder, "labels"), "toxic"))
    return scored(docs, lambda data, offsets: predict(model, data, offsets), THRESHOLD)
