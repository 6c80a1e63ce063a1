"""Language identification by a small convolutional network over bytes, trained and applied in numpy.

Filters of several widths slide over fixed-length windows of a text's bytes.
Each filter's largest response in a window feeds a softmax over the languages.
A text's language is the one with the greatest total log-probability over all
its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import staged
from larkspur.llm.words import slices

@dataclass
class ByteNetwork:
    """``filters[w]``: (w, 256, n), the weight of each byte at each place of n filters of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    window: int
    training: bool = False

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window (rows of bytes), not below zero, and its place."""
        best, places = [], []
        for width, weights in self.filters.items():
            size = windows.shape[1] - width + 1
            total = np.take(weights[0], windows[:, :size], axis=0)
            for k in range(1, width):
                total += np.take(weights[k], windows[:, k : k + size], axis=0)
            places.append(total.argmax(axis=1) if self.training else None)
            best.append(total.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), np.concatenate(places, axis=1) if self.training else None

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.output_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def cut_windows(text: bytes, size: int) -> np.ndarray:
    """The whole text as rows of ``size`` bytes, the last filled up with NUL."""
    data = np.frombuffer(text, np.uint8)
    return np.pad(data, (0, -len(data) % size)).reshape(-1, size)


def train(
    texts: list[bytes], languages: list[str], window: int = 128, widths: tuple[int, ...] = (2, 3, 4), per_width: int = 16, steps: int = 500, batch: int = 64, seed: int = 5
) -> ByteNetwork:
    """Fit by Adam on random windows, some cut short, with every language drawn equally often."""
    draw = np.random.default_rng(seed)
    names = sorted(set(languages))
    by_language = [[t for t, n in zip(texts, languages) if n == name] for name in names]
    n = per_width * len(widths)
    model = ByteNetwork(names, {w: draw.normal(0, 0.1, (w, 256, per_width)).astype(np.float32) for w in widths}, np.zeros(n, np.float32), draw.normal(0, 0.3, (n, len(names))).astype(np.float32), np.zeros(len(names), np.float32), window)
    model.training = True
    values = [*model.filters.values(), model.bias, model.output, model.output_bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        labels = draw.integers(0, len(names), batch)
        rows = np.zeros((batch, window), np.uint8)
        for row, label in zip(rows, labels):
            text = by_language[label][draw.integers(len(by_language[label]))]
            at = draw.integers(max(1, len(text) - window + 1))
            size = window if draw.random() < 0.7 else draw.integers(16, window)
            part = np.frombuffer(text[at : at + size], np.uint8)
            row[: len(part)] = part
        pooled, places = model.pooled(rows)
        error = np.exp(model.log_probabilities(pooled))
        error[np.arange(batch), labels] -= 1
        error /= batch
        back = (error @ model.output.T) * (pooled > 0)
        slopes = []
        for i, width in enumerate(widths):
            own = slice(i * per_width, (i + 1) * per_width)
            slope = np.zeros((width, 256, per_width), np.float32)
            for k in range(width):
                seen = np.take_along_axis(rows, places[:, own] + k, axis=1)
                np.add.at(slope[k], (seen, np.arange(per_width)[None, :]), back[:, own])
            slopes.append(slope)
        slopes += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    model.training = False
    return model


def _predict(model: ByteNetwork | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def classify(texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        cut = [cut_windows(texts[i].encode(), model.window) for i in known]
        if known:
            rows = np.concatenate(cut)
            logs = np.concatenate([model.log_probabilities(model.pooled(rows[k : k + 128])[0]) for k in range(0, len(rows), 128)])
            starts = np.cumsum([0, *map(len, cut)])[:-1]
            means = np.add.reduceat(logs, starts, axis=0) / np.diff(np.r_[starts, len(logs)])[:, None]
            shares = np.exp(means - means.max(axis=1, keepdims=True))
            for i, share in zip(known, shares / shares.sum(axis=1, keepdims=True)):
                names[i], scores[i] = model.languages[int(share.argmax())], float(share.max())
        return names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = classify(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def equal_share(counts: list[int], most: int) -> int:
    """The greatest n for which n of each group, or all of a smaller one, make up ``most`` or fewer; at least 1."""
    share, left = 0, most
    for i, count in enumerate(sorted(counts)):
        share = left // (len(counts) - i)
        if count > share:
            break
        left -= count
    return max(1, share)


def learn_languages(labelled: DataFrame, most_rows: int = 2000, most_chars: int = 20_000, **options) -> ByteNetwork | None:
    """Fit on at most ``most_rows`` different texts of the rows (text, lang); None without labelled text.

    Every language gives equally many texts, or all it has, chosen by a hash.
    Copies count once, under their commonest label. Only with more languages
    than ``most_rows`` do the rarest give none.

    The fit's memory is bounded: of a longer text it learns from
    ``most_chars`` characters in a row, from a place that the hash chooses.
    Prediction always reads whole texts.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text != '' and lang is not null")
    labelled = labelled.withColumn("h", F.xxhash64("text"))
    texts = staged(labelled.groupBy("h").agg(F.mode("lang", deterministic=True).alias("lang")), "labelled")
    counts = dict(map(tuple, texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_rows).collect()))
    if not counts:
        return None
    share = equal_share(list(counts.values()), most_rows)
    # Of a large language only a few times its share reaches the driver; fewer than the share is as good as impossible.
    sizes = texts.sparkSession.createDataFrame([(k, (3 * share + 50) / n) for k, n in counts.items()], "lang string, part double")
    near = texts.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("h"), F.lit(1 << 30)) < F.col("part") * (1 << 30))
    chosen: dict[str, list[int]] = {}
    for r in near.select("lang", "h").collect():
        chosen.setdefault(r["lang"], []).append(r["h"])
    languages = {h: name for name, hashes in chosen.items() for h in sorted(hashes)[:share]}

    wanted = texts.sparkSession.createDataFrame([(h,) for h in languages], "h long")
    start = F.pmod("h", F.greatest(F.char_length("text") - most_chars + 1, F.lit(1))).cast("int") + 1
    parts = labelled.join(F.broadcast(wanted), "h").select("h", F.col("text").substr(start, F.lit(most_chars)).alias("text"))
    rows = sorted(parts.groupBy("h").agg(F.min("text").alias("text")).collect())
    return train([r["text"].encode() for r in rows], [languages[r["h"]] for r in rows], **options)


def identify(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id: long, text: string), without a shuffle.

    All windows of a text count. Null texts, texts without a letter, and all
    texts when there is no model are ``und`` with score 0. Null and repeated
    doc_ids get their own rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")
