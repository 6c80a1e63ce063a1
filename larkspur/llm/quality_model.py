"""A quality classifier: a linear support vector machine over n-gram indicators scaled by naive Bayes.

Features are the distinct words, word pairs, runs of equal words and three-byte
strings of a whole text, hashed into ``SLOTS`` places. Each is scaled by the log-ratio of its
smoothed frequencies in the two classes. A linear hinge-loss model is fitted to
the scaled indicators by dual coordinate descent, and a logistic curve turns
its margins into scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import WordHasher, mix, rows_where, slices, text_bytes, windows

SLOTS = 1 << 19


def features(hasher: WordHasher, text: bytes) -> np.ndarray:
    """Sorted distinct slots of the text's words, word pairs and three-byte strings."""
    words = hasher.words(text)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triples = np.flatnonzero(np.bincount((data[:-2] << 10 ^ data[1:-1] << 5 ^ data[2:]) & 0x3FFFF, minlength=1)) if len(data) > 2 else np.empty(0, np.int64)
    # Runs of two to five equal words count as n-grams whatever the word.
    same, runs = words[1:] == words[:-1], []
    while len(runs) < 4 and same.any():
        runs.append(len(runs))
        same = same[1:] & same[:-1]
    slots = np.concatenate([words, windows(words, 2), mix(np.array(runs, np.uint64) + np.uint64(1))]) >> np.uint64(64 - 18)
    return np.concatenate([triples, np.unique(slots).astype(np.int64) + SLOTS // 2]).astype(np.int32)


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; the score is a logistic function of the margin."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, slots: np.ndarray) -> float:
        margin = float(self.weights[slots].sum()) / np.sqrt(max(len(slots), 1))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, epochs: int, draw: np.random.Generator) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; each row is scaled by the root of its number of features."""
    weights, duals = np.zeros(SLOTS), np.zeros(len(rows))
    scaled = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([max(float(v @ v), 1e-12) for v in scaled])
    for _ in range(epochs):
        largest = 0.0
        for i in draw.permutation(len(rows)):
            slope = signs[i] * float(weights[rows[i]] @ scaled[i]) - 1
            new = min(max(duals[i] - slope / norms[i], 0.0), cost)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * scaled[i]
                largest = max(largest, abs(new - duals[i]))
                duals[i] = new
        if largest < 1e-3 * cost:
            break
    return weights * ratios


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 40, smoothing: float = 1.0, seed: int = 11) -> QualityModel:
    """Fit to feature rows and 0/1 labels; with fewer than two classes every score is the share of label 1."""
    good = labels == 1
    if good.all() or not good.any():
        share = np.clip((good.sum() + 0.5) / (len(good) + 1), 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(SLOTS), 1.0, float(np.log(share / (1 - share))))
    draw = np.random.default_rng(seed)
    signs = np.where(good, 1.0, -1.0)

    def learned(some: np.ndarray) -> np.ndarray:
        logs = []
        for kind in (True, False):
            own = [rows[i] for i in some if good[i] == kind]
            counts = smoothing + np.bincount(np.concatenate([np.empty(0, np.int32), *own]), minlength=SLOTS)
            logs.append(np.log(counts / counts.sum()))
        return _descend([rows[i] for i in some], signs[some], logs[0] - logs[1], cost, epochs, draw)

    # Margins for the logistic curve come from rows that their model hasn't seen.
    folds = draw.permutation(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        weights = learned(np.flatnonzero(folds != k))
        for i in np.flatnonzero(folds == k):
            margins[i] = weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1))
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, curve = np.stack([margins, np.ones(len(rows))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve = curve - np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - targets) + 1e-3 * curve)
    return QualityModel(learned(np.arange(len(rows))), float(curve[0]), float(curve[1]))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in slices(batches, "text"):
        found = [features(hasher, t or b"").tobytes() for t in text_bytes(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["slots", "label"])


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, **options) -> QualityModel:
    """Fit on at most ``most_rows`` documents of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, label).

    The labelled documents are taken in the order of a hash of doc_id. Tasks
    extract their features; only those reach the fit.
    """
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).where("doc_id is not null and label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # At most most_rows short rows are broadcast, whatever the corpus.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(_featurize, "slots binary, label int").collect()
    rows.sort(key=lambda r: (r["slots"], r["label"]))
    return fit([np.frombuffer(r["slots"], np.int32) for r in rows], np.array([r["label"] for r in rows], np.int64), **options)


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            scores = [model.score(features(hasher, t or b"")) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 is likelier) and predicted (1 from ``threshold`` on) per row, without a shuffle.

    Whole texts are scored; null and empty ones get the score of a text
    without features. Null and repeated doc_ids get their own rows; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = docs.mapInArrow(_score(model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores at least ``threshold``."""
    hashers: list[WordHasher] = []

    def judge(text: bytes) -> bool:
        if not hashers:
            hashers.append(WordHasher())
        return model.score(features(hashers[0], text)) >= threshold

    return rows_where(docs, judge)
