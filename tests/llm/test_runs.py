"""Runs of repeated words against a plain search over all periods."""

import numpy as np
import pytest

from larkspur.llm.runs import COVER, MODULUS, CommonExtensions, RunFinder, find_runs


def plain_runs(words, least):
    """Every maximal stretch with smallest period q and length >= max(least, 2 q), found period by period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_cover_meets_every_difference():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_common_extensions_equal_plain_comparison():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 40, 300):
        for kinds in (1, 2, 5):
            words = draw.integers(0, kinds, size)
            i, j = (x.ravel() for x in np.meshgrid(np.arange(size), np.arange(size)))
            i, j = i[i != j], j[i != j]
            want = [next((k for k in range(size) if max(a, b) + k >= size or words[a + k] != words[b + k]), 0) for a, b in zip(i, j)]
            assert CommonExtensions(words)(i, j).tolist() == want


def sequences():
    draw = np.random.default_rng(5)
    for _ in range(400):
        words = draw.integers(0, int(draw.integers(1, 6)), int(draw.integers(0, 120)))
        if len(words) and draw.random() < 0.7:
            at, period = int(draw.integers(0, len(words))), int(draw.integers(1, 20))
            words[at:] = words[at + np.arange(len(words) - at) % min(period, len(words) - at)]
        yield words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_the_plain_search(least):
    texts = list(sequences())
    text, start, length, period = RunFinder(least)(np.concatenate(texts), np.array([len(t) for t in texts]))
    for k, words in enumerate(texts):
        some = text == k
        assert list(zip(start[some], period[some], length[some])) == plain_runs(words.tolist(), least)


def test_places_beyond_one_block():
    finder = RunFinder()
    finder.BLOCK = 16
    for words in list(sequences())[:100]:
        text, start, length, period = finder(words, np.array([len(words)]))
        assert list(zip(start, period, length)) == plain_runs(words.tolist(), 12)


def test_odd_rows(spark):
    texts = [None, "", " \t ", "one", " a b  c\n" * 5, "x " * 3000, "é é " * 13 + "end", "a b c d e f g"]
    docs = spark.createDataFrame([(i % 7 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in find_runs(docs).collect()}
    assert rows == {
        (None, ""): [], (1, ""): [], (2, ""): [], (3, "one"): [], (4, "a b c"): [(0, 15, 3)], (5, "x"): [(0, 3000, 1)],
        (6, "é é end"): [(0, 13, 1)], (None, "a b c d e f g"): [],
    }
    assert find_runs(docs.limit(0)).count() == 0
