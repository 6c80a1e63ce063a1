"""The Pitman-Yor model on small made-up texts: counts by plain Python, seatings by enumeration, probabilities that add up to one."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm.language_model import PitmanYor, score_texts

SCHEMA = "doc_id long, text string, score boolean"


def partitions(n):
    """All ways to split n numbered customers into tables, as lists of table sizes."""
    if n == 0:
        yield []
        return
    for tables in partitions(n - 1):
        yield [*tables, 1]
        for k in range(len(tables)):
            yield [*tables[:k], tables[k] + 1, *tables[k + 1 :]]


def test_seatings_equal_enumeration():
    model = PitmanYor(discount=0.4, room=7)
    ways = np.exp(model.seatings())
    for c in range(1, 7):
        want = Counter()
        for tables in partitions(c):
            want[len(tables)] += math.prod(j - 0.4 for size in tables for j in range(1, size))
        assert np.allclose([ways[c, t] for t in range(1, c + 1)], [want[t] for t in range(1, c + 1)])


def test_words_of_one_context_sit_together_and_common_words_apart():
    model, own, shared = PitmanYor(samples=20), np.arange(200) + 10, np.tile(np.arange(10), 20)
    context, word = np.r_[np.arange(200) // 10, np.arange(200) // 10], np.r_[own, shared]
    tables = model.seat(context, word, np.r_[np.full(200, 30), np.full(190, 5), np.full(10, 1)], 0)
    assert tables[:200].mean() < 2 < tables[200:390].mean() < 5 and np.allclose(tables[390:], 1)
    assert len(model.seat(*np.zeros((3, 0), np.int64), 0)) == 0
    # More customers than a room holds.
    context, word = np.r_[0, np.arange(20_000) % 300], np.r_[0, 1 + np.arange(20_000) % 7000]
    assert 5 <= model.seat(context, word, np.r_[5000, np.ones(20_000, np.int64)], 0)[0] < 20


def test_base_counts_and_scores_of_odd_rows(spark):
    draw = random.Random(3)
    texts = [None, "", " \t", "The the THE É é", *(" ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 60))) for _ in range(60)), "new words", "x " * 30_000]
    rows = [(None if i == 5 else i // 2, t, None if i == 7 else i % 3 > 0) for i, t in enumerate(texts)]
    # é and É are different words: only A to Z change case.
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in (t or "").split()] + [""]
    counts = Counter(w for _, t, learned in rows if learned for w in split(t))
    total = sum(counts.values())
    want = sorted((i or -1, len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in split(t)), 6)) for i, t, _ in rows)
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("score")).collect()
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == want
    assert all(r["score"] <= 0 for r in found)
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("score")).count() == 0


def test_probabilities_of_all_texts_add_up_to_one(spark):
    texts = ["", "a", "b", "a b", "b", "a", "a a", ""] * 5
    every = [" ".join(t) for n in range(7) for t in product(["a", "b", "unseen"], repeat=n)]
    docs = spark.createDataFrame([(i, t, i < len(texts)) for i, t in enumerate(texts + every)], SCHEMA)
    found = score_texts(docs, F.col("score")).where(f"doc_id >= {len(texts)}")
    assert found.select(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] == pytest.approx(1, abs=0.01)


def test_word_order_counts(spark):
    draw = random.Random(8)
    chain = {w: draw.sample("abcdefghijklmnop", 2) for w in "abcdefghijklmnop"}

    def text():
        words = ["a"]
        for _ in range(80):
            words.append(draw.choice(chain[words[-1]]))
        return words

    rows = [(i, " ".join(text()), i > 20) for i in range(120)]
    rows += [(1000 + i, " ".join(draw.sample(t.split(), len(t.split()))), False) for i, t, _ in rows[:20]]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.col("score")).collect()}
    assert all(found[i] > found[1000 + i] + 20 for i in range(20))
