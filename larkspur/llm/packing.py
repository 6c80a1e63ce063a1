"""Packs documents into fixed-length training sequences, in order, by dynamic programming over window cuts.

A cut after id j costs nothing at a document's end, ``sentence_cost`` at a
sentence's end and ``cut_cost`` elsewhere; a window also costs its padding. The
least cost up to j is that of the best cut at most ``length`` ids before it:
a sliding minimum, kept as a monotone queue (the suffix minima of the last
``length`` positions) and advanced by ``length`` positions at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.tokens import byte_letters, text_encoder
from larkspur.llm.words import slices

CHUNK = 1 << 21
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def least_costs(costs: np.ndarray, length: int) -> np.ndarray:
    """``best[j]``: least cost of cutting after the first j ids plus j, given ``costs[j]`` of a cut there."""
    size = len(costs) - 1
    best = np.full(size + 1 + length, np.iinfo(np.int64).max // 2, np.int64)
    best[length] = 0  # position j lies at best[length + j]
    for s in range(0, size, length):
        cut = costs[s + 1 : s + 1 + length] + length
        # The monotone queue: from each position on, the least cost up to s.
        queue = np.minimum.accumulate(best[s + 1 : s + 1 + length][::-1])[::-1][: len(cut)]
        while True:
            here = cut + queue
            newer = np.minimum.accumulate(here[:-1])
            if not (newer < queue[1:]).any():
                break
            queue = np.concatenate([queue[:1], np.minimum(queue[1:], newer)])
        best[length + s + 1 : length + s + 1 + len(cut)] = here
    return best[length:]


def window_cuts(costs: np.ndarray, length: int) -> np.ndarray:
    """Cuts, from 0 on, of least total cost; the last lies within ``length`` ids of the end."""
    size = len(costs) - 1
    best = least_costs(costs, length)
    low = max(0, size - length + 1)
    at = low + int(np.argmin(best[low:]))
    cuts = [at]
    while at:
        low = max(0, at - length)
        at = low + int(np.argmin(best[low:at]))
        cuts.append(at)
    return np.array(cuts[::-1], np.int64)


class SentenceEnds:
    """Finds the ids after which a sentence ends: at a sentence mark and the closing quotes or brackets after it, or at a line break."""

    MARK = re.compile("[.!?。！？।॥؟۔…\n][\"'”’»)\\]」』）]*$")
    CLOSING = re.compile("[\"'”’»)\\]」』）]+$")

    def __init__(self, vocabulary: dict[str, int], size: int):
        letters = byte_letters()
        self.texts = [b""] * size
        for token, i in vocabulary.items():
            token = token.removesuffix("</w>")
            self.texts[i] = bytes(map(letters.__getitem__, token)) if all(map(letters.__contains__, token)) else token.encode()
        self.marks = np.array([self._found(self.MARK.search, t) for t in self.texts])
        self.closing = np.array([self._found(self.CLOSING.match, t) for t in self.texts])
        # Tokens that begin within a character, whose meaning depends on the tokens before.
        self.parts = np.array([0x80 <= t[0] < 0xC0 if t else False for t in self.texts])
        self.joined: dict[bytes, tuple[bool, bool]] = {}

    @staticmethod
    def _found(search: Callable, text: bytes) -> bool:
        return search(text.decode(errors="replace")) is not None

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        ends, closing = self.marks[ids], self.closing[ids]
        for i in np.flatnonzero(self.parts[ids]).tolist():
            text = b"".join([self.texts[k] for k in ids[max(0, i - 3) : i + 1]])[-8:]
            if text not in self.joined:
                self.joined[text] = self._found(self.MARK.search, text), self._found(self.CLOSING.search, text)
            ends[i], closing[i] = self.joined[text]
        for _ in range(2):
            after = closing[1:] & ends[:-1]
            ends[1:] |= after
            ends[:-1] &= ~after
        return ends


def _pack(definition: str, end_id: int, length: int, sentence_cost: int, cut_cost: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        vocabulary = encoder.tokenizer.get_vocab()
        sentence_ends = SentenceEnds(vocabulary, max(*vocabulary.values(), end_id) + 1)
        sequence = TaskContext.get().partitionId() << 33
        # Of each waiting document: doc_id, its number of ids, how many were packed before, and the ids left.
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            ids = np.concatenate([w[3] for w in waiting])
            ends = np.cumsum([len(w[3]) for w in waiting])
            costs = np.full(len(ids) + 1, cut_cost, np.int64)
            costs[1:][sentence_ends(ids)] = sentence_cost
            costs[ends] = 0
            cuts = window_cuts(costs, length)
            if last:  # what is left fills sequences whose lengths are powers of two, which need no padding
                rest = len(ids) - cuts[-1]
                cuts = np.concatenate([cuts, cuts[-1] + np.cumsum([1 << k for k in range(length.bit_length(), -1, -1) if rest >> k & 1], dtype=np.int64)])
            begins = ends - [len(w[3]) for w in waiting]
            bounds = np.union1d(cuts, ends[ends < cuts[-1]])
            froms, lengths = bounds[:-1], np.diff(bounds)
            doc = np.searchsorted(ends, froms, side="right")
            window = np.searchsorted(cuts, froms, side="right") - 1
            before = np.array([w[2] for w in waiting])
            data = pa.Array.from_buffers(pa.binary(), len(froms), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array([waiting[d][0] for d in doc], pa.int64()),
                    pa.array(froms - begins[doc] + before[doc]),
                    pa.array(lengths),
                    data,
                    pa.array(np.array([w[1] for w in waiting])[doc]),
                    pa.array(window + sequence),
                    pa.array(froms - cuts[window]),
                ],
                [c.split()[0] for c in PIECES.split(", ")],
            )
            sequence += len(cuts) - 1
            first = int(np.searchsorted(ends, cuts[-1], side="right"))
            waiting = [(w[0], w[1], w[2] + max(0, int(cuts[-1] - b)), w[3][max(0, int(cuts[-1] - b)) :]) for w, b in zip(waiting[first:], begins[first:])]
            return batch

        for batch in slices(batches, "text", 16 << 20):
            texts = encoder.encode(batch.column(1).fill_null(""))
            for doc, ids in zip(batch.column(0).to_pylist(), texts):
                ids = np.frombuffer(ids + np.uint32(end_id).tobytes(), np.uint32)
                waiting.append((doc, len(ids), 0, ids))
            if sum(len(w[3]) for w in waiting) >= CHUNK:
                yield packed(last=False)
        if waiting:
            yield packed(last=True)

    return run


def pack(docs: DataFrame, definition: str, end_id: int, length: int = 1024, sentence_cost: int = 4, cut_cost: int = 8) -> DataFrame:
    """Pieces of documents by sequence and offset: every id of every whole text lies in exactly one piece.

    A document's ids (tokenizer file content ``definition``, nothing added)
    end with ``end_id``; a null text has only that id. Sequences hold at most
    ``length`` ids; shorter ones are padded by the reader, except the few at a
    task's end, whose lengths are powers of two. Each task packs its own rows
    in the order in which they lie, so nothing is shuffled; at most about two
    million ids are planned at a time. Null and repeated doc_ids are packed
    like others; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_pack(definition, end_id, length, sentence_cost, cut_cost), PIECES)
