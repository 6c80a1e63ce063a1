"""Finds every run of repeated words in a text and collapses it to one period.

A run is a stretch of consecutive words that repeats with a smallest period
and can't be extended. To find the runs of period p it is enough to look at the
words p, 2p, 3p … apart from each other (a harmonic grid, n log n pairs in
all): how far two places agree to the right and to the left gives the run's
ends. These common extensions come from a sparse suffix structure: only
suffixes that start in a difference cover are sorted; two places are compared
word by word until both have moved onto the cover, and from there a range
minimum over the neighbours' common prefixes answers at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import slices, split_words

#: For any two places, some shift below 16 moves both onto places that are one of these modulo 16.
COVER = np.array([0, 1, 2, 5, 8])
MODULUS = 16
PAIRS = 1 << 20


def shifts() -> np.ndarray:
    """``shifts()[a, b]``: the least number of steps that takes residues a and b both into the cover."""
    table = np.full((MODULUS, MODULUS), MODULUS)
    for step in range(MODULUS - 1, -1, -1):
        on = np.isin((np.arange(MODULUS) + step) % MODULUS, COVER)
        table[np.ix_(on, on)] = step
    return table


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words agree from i and j on (to the left with ``step`` -1), compared one by one, at most ``most``."""
    common = np.zeros(len(i), np.int64)
    left = np.flatnonzero(most > 0)
    while len(left):
        at = step * common[left]
        left = left[words[i[left] + at] == words[j[left] + at]]
        common[left] += 1
        left = left[common[left] < most[left]]
    return common


class CommonExtensions:
    """How many words agree from two places of ``words`` on; no stretch reaches past a word that occurs only once."""

    SHIFTS = shifts()

    def __init__(self, words: np.ndarray):
        self.size = size = len(words)
        # Past the end lie numbers that are all different, so every comparison stops there at the latest.
        top = int(words.max(initial=0)) + 1
        self.words = np.concatenate([words.astype(np.int64), top + np.arange(2 * MODULUS)])
        starts = np.concatenate([np.arange(r, size + MODULUS, MODULUS) for r in COVER])
        # Names of the blocks of words at the sampled places; a sampled suffix is a row of blocks within its residue.
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[starts]
        order = np.lexsort(blocks.T[::-1])
        names = np.empty(len(starts), np.int64)
        names[order] = np.cumsum(np.r_[0, (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)])
        levels = self._sort(names)
        rank = levels[-1]
        self.rank = np.full(size + 2 * MODULUS, -1)
        self.rank[starts] = rank
        place = np.empty_like(rank)
        place[rank] = np.arange(len(rank))
        self._minima(self._neighbours(levels, place, starts))

    @staticmethod
    def _sort(names: np.ndarray) -> list[np.ndarray]:
        """Ranks of the suffixes of ``names`` by their first 1, 2, 4 … names, until all differ."""
        levels, step = [names], 1
        while len(names) and levels[-1].max() + 1 < len(names):
            last = levels[-1]
            after = np.zeros_like(last)
            after[:-step] = last[step:] + 1
            _, ranks = np.unique(last * (len(names) + 1) + after, return_inverse=True)
            levels.append(ranks)
            step *= 2
        return levels

    def _neighbours(self, levels: list[np.ndarray], place: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Words that each sampled suffix has in common with the next one in order."""
        a, b = place[:-1].copy(), place[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][a] == levels[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
            common[same] += MODULUS << k
        # The blocks agree; a last few words may, too.
        i, j = starts[place[:-1]] + common, starts[place[1:]] + common
        return common + agreeing(self.words, i, j, np.full(len(i), MODULUS))

    def _minima(self, common: np.ndarray) -> None:
        """Least common prefix over 1, 2, 4 … neighbours, for range minima."""
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= len(common):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common extension of every pair of different places i and j."""
        shift = self.SHIFTS[i % MODULUS, j % MODULUS]
        common = agreeing(self.words, i, j, shift)
        far = np.flatnonzero(common == shift)
        if len(far):
            a, b = self.rank[i[far] + shift[far]], self.rank[j[far] + shift[far]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            least = np.empty(len(far), np.int64)
            for k in np.unique(level):
                some = level == k
                least[some] = np.minimum(self.minima[k][low[some]], self.minima[k][high[some] - (1 << k)])
            common[far] += least
        return common


def grid(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (place, period) with ``low <= place < high`` and the place a multiple of the period, by place."""
    periods = np.arange(1, high)
    first = np.maximum(-(-low // periods), 1)
    sizes = np.maximum((high - 1) // periods - first + 1, 0)
    period = np.repeat(periods, sizes)
    place = period * (np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(period)))
    order = np.argsort(place, kind="stable")
    return place[order], period[order]


class RunFinder:
    """Finds the runs of many short sequences of numbers at once."""

    BLOCK = 1 << 14

    def __init__(self, least_words: int = 12):
        self.least_words = least_words
        self.grids: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _grid(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places and periods of block ``k`` of places, and how many of them lie before each place."""
        if k not in self.grids:
            if len(self.grids) > 8:
                self.grids.clear()
            place, period = grid(k * self.BLOCK, (k + 1) * self.BLOCK)
            self.grids[k] = place, period, np.searchsorted(place, np.arange(k * self.BLOCK, (k + 1) * self.BLOCK + 1))
        return self.grids[k]

    def _pairs(self, words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and periods, for which a run may hold the place and the one a period before."""
        for k in range(int(sizes.max(initial=0) - 1) // self.BLOCK + 1):
            place, period, before = self._grid(k)
            some = np.flatnonzero(sizes > k * self.BLOCK)
            counts = before[np.minimum(sizes[some] - k * self.BLOCK, self.BLOCK)]
            group = np.cumsum(counts) // PAIRS
            for g in np.unique(group):
                of, n = some[group == g], counts[group == g]
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                j = place[at] + np.repeat(begins[of], n)
                same = np.flatnonzero(words[j] == words[j - period[at]])
                j, p = j[same], period[at[same]]
                # Most pairs differ within a few words on both sides.
                most = np.full(len(j), MODULUS)
                near = agreeing(words, j, j - p, most) + agreeing(words, j - 1, j - p - 1, most, -1)
                may = near >= np.minimum(np.maximum(self.least_words - p, p), MODULUS)
                yield j[may], p[may]

    def __call__(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sequence number, start, length and period of every run, by sequence, start and period.

        ``words`` holds the sequences one after the other, ``sizes[k]`` numbers
        (0 or more) for sequence k.
        """
        # A number of its own before, between and after the sequences keeps runs within them.
        own = np.arange(len(sizes) + 1) + int(words.max(initial=0)) + 1
        begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1
        spaced = np.insert(words.astype(np.int64), np.r_[0, np.cumsum(sizes)], own)
        found = list(self._pairs(np.concatenate([spaced, own[-1] + 1 + np.arange(MODULUS)]), begins, sizes))
        j, period = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
        if not len(j):
            return tuple(np.empty(0, np.int64) for _ in range(4))
        # The suffixes of texts with such pairs are sorted, all other texts are done.
        text = np.searchsorted(begins, j, side="right") - 1
        some = np.unique(text)
        size = sizes[some] + 1
        new_begins = np.cumsum(size) - size
        moved = new_begins[np.searchsorted(some, text)] - begins[text]
        kept = spaced[np.repeat(begins[some] - new_begins, size) + np.arange(size.sum())]
        right, left = CommonExtensions(kept), CommonExtensions(kept[::-1])
        start, end = [], []
        for k in range(0, len(j), PAIRS):
            b = j[k : k + PAIRS] + moved[k : k + PAIRS]
            a = b - period[k : k + PAIRS]
            end.append(b + right(b, a))
            start.append(a - left(len(kept) - b, len(kept) - a))
        start, end = np.concatenate(start), np.concatenate(end)
        long = end - start >= np.maximum(self.least_words, 2 * period)
        start, end, period, text = start[long], end[long], period[long], text[long]
        order = np.lexsort((period, end, start))
        start, end, period, text = start[order], end[order], period[order], text[order]
        # A run is also found with multiples of its period.
        first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])] if len(start) else np.empty(0, bool)
        start, end, period, text = start[first], end[first], period[first], text[first]
        order = np.lexsort((period, start))
        start, end, period, text = start[order], end[order], period[order], text[order]
        return text, start - new_begins[np.searchsorted(some, text)], end - start, period


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _find(least_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(least_words)
        for batch in slices(batches, "text"):
            words, ends = split_words(batch.column(1))
            text, start, length, period = finder(words.dictionary_encode().indices.to_numpy(), np.diff(ends))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, ends[text] + start + period, 1)
            np.add.at(change, ends[text] + start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)][ends], pa.int32()), words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], fields=list(RUN))
            places = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(places), runs), pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return run


def find_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """doc_id, runs and collapsed text for every row of ``docs`` (doc_id: long, text: string), without a shuffle.

    A run has at least ``least_words`` words and two periods. ``runs`` lists
    start (word number from 0), length and period in words, by start, then
    period. ``collapsed`` joins with single spaces the words left when every
    run keeps its first period only. Words are runs of characters other than
    ASCII white space. Null and empty texts have no runs and an empty
    ``collapsed``; null and repeated doc_ids keep their rows; other columns are
    ignored. A task needs memory for some hundred bytes per word of its
    longest text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_find(least_words), SCHEMA)
