"""Whole-text helpers for Arrow tasks: bytes of a text column, and 64-bit hashes of words and word pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SEED = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; null stays None."""
    return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``max_bytes`` of text (a longer text stays whole), so task memory is bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(column.cast(pa.binary()).fill_null(b"").to_pandas().map(len).to_numpy(dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` one after the other, and before how many of them each text begins and the last one ends."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, offsets = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    # White space at either end of a text leaves an empty word there.
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(real)), np.r_[0, np.cumsum(real)][offsets]


def rows_where(docs: DataFrame, judge: Callable[[bytes], bool]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text passes ``judge``; null counts as empty. No shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array([judge(t or b"") for t in text_bytes(batch.column("text"))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits (a bijection)."""
    x = (x ^ (x >> _SHIFT)) * _ODD
    x = (x ^ (x >> _SHIFT)) * _ODD
    return x ^ (x >> _SHIFT)


class WordHasher:
    """Stable 64-bit word hashes: one polynomial sum over random byte values per text, differences per word.

    Words are maximal runs of bytes other than space, tab, line breaks,
    vertical tab and form feed.
    """

    def __init__(self, block: int = 1 << 16):
        draws = np.random.default_rng(SEED)
        self.values = draws.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.space = np.zeros(256, dtype=bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.base = 0x2545F4914F6CDD1D
        self.inverse = pow(self.base, -1, 2**64)
        self.powers, self.inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self._grow(block)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers))
            up, down = np.full(size, self.base, np.uint64), np.full(size, self.inverse, np.uint64)
            up[0] = down[0] = 1
            self.powers, self.inverses = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def words(self, text: bytes) -> np.ndarray:
        """One hash per word, in order."""
        data = np.frombuffer(text, np.uint8)
        if not len(data):
            return np.empty(0, np.uint64)
        edge = np.flatnonzero(np.diff(self.space[data], prepend=True, append=True))
        starts, ends = edge[::2], edge[1::2]
        sums, inverses = self.sums(data)
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def sums(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``sums`` and ``inverses`` such that (sums[j] - sums[i]) * inverses[i] depends on the bytes from i to j alone."""
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return sums, self.inverses


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none when there are fewer words."""
    if len(hashes) < size or not len(hashes):
        return np.empty(0, np.uint64)
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(3) + hashes[k : len(hashes) - size + 1 + k])
    return total
