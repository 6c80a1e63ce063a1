"""Byte-pair encoding by a compiled automaton over tokens.

The automaton has one state per token: the token read last. It starts with an
arc from every state for every byte. Each merge (u, v), in order, is a gadget
that gives its new token w the arcs that lead out of v, lays an arc for w
wherever one for u is followed by one for v, and takes the arc for v out of
state u. What remains accepts exactly one token sequence per word: its
encoding. The arcs number in the billions, so a table of the gadgets is
compiled, and an arc's state is derived from it when a word first asks for it
and kept in the transition table. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.tokens import PieceEncoder, byte_letters
from larkspur.llm.words import slices

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenAutomaton:
    """Encodes and decodes with the merges of a byte-level BPE file; states are numbered bytes first, then merges."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        label = {bytes([b]): b for b in range(256)}
        names = {c: b for c, b in letters.items()}
        self.first, self.second = list(range(256)), list(range(256))
        self.gadget: dict[tuple[int, int], int] = {}
        self.ids = [0] * 256
        for c, b in letters.items():
            self.ids[b] = vocabulary.get(c, -1)
        texts = [bytes([b]) for b in range(256)]
        self.arcs: dict[tuple[int, int], bool] = {}
        for left, right in merges:
            u, v, state = names[left], names[right], len(texts)
            if left + right in names or not self._passable(u, v, state):
                continue  # this merge never finds its pair
            self.first.append(u)
            self.second.append(v)
            self.gadget[u, v] = state
            texts.append(texts[u] + texts[v])
            self.ids.append(vocabulary[left + right])
            names[left + right] = label[texts[-1]] = state
        self.states = label
        self.long: dict[bytes, set[int]] = {}
        for text in texts:
            if len(text) > 3:
                self.long.setdefault(text[:4], set()).add(len(text))
        self.lengths: dict[bytes, list[int]] = {}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.labels = {i: t for i, t in zip(self.ids, texts)} | {i: t.encode() for t, i in self.special.items()}
        self.packed = [np.uint32(max(i, 0)).tobytes() for i in self.ids]
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _passable(self, u: int, v: int, before: int) -> bool:
        """Whether state ``u`` has an arc for ``v`` when the gadgets up to number ``before`` (not included) are laid."""
        while True:
            if self.gadget.get((u, v), before) < before:
                return False
            if u < 256 and v < 256:
                return True
            if u >= v:
                before = u
                u, v = self.second[u], self.first[v] if u == v else v
            else:
                # The leftmost pair merges first, so a gadget's token can't follow the first half of its own pair.
                before = v + 1
                v = self.first[v]

    def _arc(self, u: int, v: int) -> bool:
        """The same once all gadgets are laid, entered in the transition table."""
        if len(self.arcs) > 2_000_000:
            self.arcs.clear()
        found = self.arcs[u, v] = self._passable(u, v, len(self.first))
        return found

    def _reach(self, start: bytes) -> list[int]:
        """Lengths of the tokens that begin like ``start`` (up to four bytes of a text), longest first."""
        if len(self.lengths) > 1_000_000:
            self.lengths.clear()
        short = [n for n in range(min(3, len(start)), 0, -1) if start[:n] in self.states]
        found = self.lengths[start] = sorted(self.long.get(start, ()), reverse=True) + short
        return found

    def word(self, text: bytes) -> list[int]:
        """The states on the only accepted path that spells ``text``: the longest arc first, back from dead ends."""
        path, last, at, dead, size = [], None, 0, set(), len(text)
        states, lengths, arcs, cut = self.states, self.lengths, self.arcs, size + 1
        while at < size:
            start = text[at : at + 4]
            for n in lengths.get(start) or self._reach(start):
                if n < cut and (s := states.get(text[at : at + n])) is not None and at + n <= size and at + n not in dead:
                    if last is None or (arcs[last, s] if (last, s) in arcs else self._arc(last, s)):
                        path.append(s)
                        last, at, cut = s, at + n, size + 1
                        break
            else:
                dead.add(at)
                cut = self._size(path.pop())
                last, at = path[-1] if path else None, at - cut
        return path

    def _size(self, state: int) -> int:
        return len(self.labels[self.ids[state]])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit bytes; special tokens are single ids."""
        out = []
        for piece in pieces:
            ids = []
            for part in self.specials.split(piece) if self.specials and self.specials.search(piece) else (piece,):
                if part in self.special:
                    ids.append(np.uint32(self.special[part]).tobytes())
                else:
                    ids += [self.packed[s] for w in self.words.findall(part) for s in self.word(w.encode())]
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> bytes:
        """The text of ids as UTF-8; bytes that are not valid UTF-8 become U+FFFD."""
        text = b"".join(map(self.labels.__getitem__, np.frombuffer(ids, np.uint32).tolist()))
        try:
            text.decode()
            return text
        except UnicodeDecodeError:
            return text.decode(errors="replace").encode()


def _round_trip(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(definition)
        encoder = PieceEncoder(automaton.encode_pieces)
        for batch in slices(batches, "text"):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(automaton.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and decoded (UTF-8 of the text decoded from them) per row.

    ``definition`` is the content of a byte-level BPE file of the
    ``tokenizers`` library. Null and empty texts have no ids; rows keep null
    and repeated doc_ids; other columns are ignored. There is no shuffle.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_round_trip(definition), "doc_id long, ids binary, decoded binary")
