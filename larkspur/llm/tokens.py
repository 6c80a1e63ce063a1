"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Steps of a tokenizer file that give the same ids when a text is cut before a space that follows a visible character.
LOCAL_NORMALIZERS = {"NFC", "Lowercase", "Replace"}
LOCAL_SPLITTERS = {"ByteLevel", "Split"}
_SPACE = r"\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts that can't simply be cut at spaces and line breaks: those with runs of white space (other than one blank line) or NUL. For Arrow.
RUNS_OF_SPACE = rf"[\t-\r {_SPACE}] |[\t\x0b-\r {_SPACE}]\n|\n\n[\t-\r {_SPACE}]|\n\n\z|\x{{0}}"
CUTS = re.compile(r"(?<=\S)(?= )")
#: A word of Latin letters and the sentence marks after it, which are merged apart.
WORD_AND_MARKS = r"^(?P<word>\n?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"
WORD = re.compile(r"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of tokenizer file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def largest_id(definition: str) -> int:
    """The greatest id that a tokenizer file gives."""
    parts = json.loads(definition)
    return max([*parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"])])


def steps(part: dict | None, key: str) -> list[dict]:
    """The steps of a tokenizer file's normalizer or pre-tokenizer."""
    return [] if part is None else part[key] if part["type"] == "Sequence" else [part]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files: itself where printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def cuts_at_spaces(definition: str) -> bool:
    """Whether each space-separated piece of a text has the same ids alone as in its text."""
    parts = json.loads(definition)
    splitters = steps(parts["pre_tokenizer"], "pretokenizers")
    return (
        all(s["type"] in LOCAL_NORMALIZERS for s in steps(parts["normalizer"], "normalizers"))
        and bool(splitters)
        and all(s["type"] in LOCAL_SPLITTERS and not s.get("add_prefix_space") for s in splitters)
        and (any(s.get("use_regex") for s in splitters) or any(s["type"] == "Split" and s["behavior"] == "Removed" for s in splitters))
        and parts["post_processor"] is None
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"])
    )


def gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``ids`` that begin at ``starts``, one after the other."""
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    places += np.arange(len(places))
    return ids[places]


class PieceEncoder:
    """Ids of texts as little-endian 32-bit bytes; the ids of each distinct piece are worked out once.

    A piece runs from a space or line break to the next one; with
    ``marks_apart``, sentence marks after a Latin word are a piece of their
    own. ``encode_pieces`` maps new pieces to their ids as bytes. Pieces stay
    known until there are more than ``most``. Texts are cut, and equal pieces
    found, in Arrow; only a call's distinct pieces become Python objects.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], marks_apart: bool = True, most: int = 1_000_000):
        self.encode_pieces, self.marks_apart, self.most = encode_pieces, marks_apart, most
        self._forget()

    def _forget(self) -> None:
        # Piece number i has sizes[i] ids from starts[i] on in ids.
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = (np.empty(0, k) for k in (np.uint32, np.int64, np.int64))

    def _numbers(self, keys: list[str]) -> np.ndarray:
        """The numbers of pieces by key; one that begins with NUL holds a piece as it is, one with a line break is the piece, any other follows a space."""
        new = list({k for k in keys if k not in self.known})
        if new:
            found = self.encode_pieces([k[1:] if k[:1] == "\0" else k if k[:1] == "\n" else " " + k for k in new])
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after the other, and how many each has."""
        if not self.marks_apart:
            numbers = self._numbers(words.to_pylist())
            return gathered(self.ids, self.starts[numbers], self.sizes[numbers]), self.sizes[numbers]
        split = pc.extract_regex(words, WORD_AND_MARKS)
        whole = split.is_null().to_numpy(zero_copy_only=False)
        pairs = np.empty((len(words), 2), np.int64)
        for k, before in enumerate(("", "\0")):
            part = pc.struct_field(split, k).filter(pa.array(~whole)).dictionary_encode()
            numbers = self._numbers([before + key for key in part.dictionary.to_pylist()])
            pairs[~whole, k] = numbers[part.indices.to_numpy()]
        pairs[whole, 0] = self._numbers(words.filter(pa.array(whole)).to_pylist())
        pairs[whole, 1] = self._numbers(["\0"])
        sizes = self.sizes[pairs]
        return gathered(self.ids, self.starts[pairs].ravel(), sizes.ravel()), sizes.sum(axis=1)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        if not len(texts):
            return []
        if len(self.known) > self.most:
            self._forget()
        column = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(column, RUNS_OF_SPACE).to_numpy(zero_copy_only=False)
        out: list[bytes] = [b""] * len(texts)

        def place(rows: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
            data, ends = ids.tobytes(), (4 * ends).tolist()
            for row, i, j in zip(rows.tolist(), [0, *ends], ends):
                out[row] = data[i:j]

        if not odd.all():
            cut = pc.split_pattern(pc.replace_substring(column.filter(pa.array(~odd)), "\n", " \n"), " ")
            offsets, words = cut.offsets.to_numpy() - cut.offsets[0].as_py(), cut.flatten()
            # The first word of a text follows no space.
            firsts = self._numbers(["\0" + w for w in words.take(pa.array(offsets[:-1])).to_pylist()])
            coded = words.dictionary_encode()
            ids, sizes = self._words(coded.dictionary)
            words, first_ids = coded.indices.to_numpy().astype(np.int64), len(ids)
            words[offsets[:-1]] = len(sizes) + np.arange(len(firsts))
            starts = np.concatenate([np.cumsum(sizes) - sizes, first_ids + self.starts[firsts]])
            sizes = np.concatenate([sizes, self.sizes[firsts]])[words]
            place(np.flatnonzero(~odd), gathered(np.concatenate([ids, self.ids]), starts[words], sizes), np.cumsum(sizes)[offsets[1:] - 1])
        if odd.any():
            cuts = [["\0" + piece for piece in CUTS.split(text)] for text in column.filter(pa.array(odd)).to_pylist()]
            pieces = self._numbers(list(chain(*cuts)))
            sizes = self.sizes[pieces]
            place(np.flatnonzero(odd), gathered(self.ids, self.starts[pieces], sizes), np.cumsum(sizes)[np.cumsum([len(c) for c in cuts]) - 1])
        return out


class TextEncoder:
    """Ids of whole texts, without special tokens added, as little-endian 32-bit bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.lower = any(n["type"] == "Lowercase" for n in steps(json.loads(definition)["normalizer"], "normalizers"))
        letters = {b: c for c, b in byte_letters().items()}
        self.letters = [letters[b] for b in range(256)]
        self.before = {c: list(self.tokenizer.encode(c, add_special_tokens=False).ids) for c in " \n"}
        probes = [" Then", "éTÉ", " over", "don", "\nNew", " ÿ"]
        # The merging model can be asked directly for words of letters where that gives the ids of the whole tokenizer.
        self.direct = self._encode(probes) == [self._merge(p) for p in probes]
        apart = self._encode([" over.", " end?!"]) == [a + b for a, b in zip(self._encode([" over", " end"]), self._encode([".", "?!"]))]
        self.encode = PieceEncoder(self._encode_pieces, apart).encode if cuts_at_spaces(definition) else self._encode

    def _encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> bytes:
        """Ids of one word of letters, after a space, a line break or nothing."""
        ids = []
        if word[0] == "\n" or word[0] == " " and not self.before[" "]:
            ids, word = self.before[word[0]], word[1:]
        if self.lower:
            word = word.lower()
        if not word.isascii() or word[0] == " ":
            word = "".join([self.letters[b] for b in word.encode()])
        return array("I", ids + [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The same for short pieces: words of Latin letters go straight to the merging model."""
        if not self.direct:
            return self._encode(pieces)
        out = [self._merge(p) if WORD.fullmatch(p) else None for p in pieces]
        other = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(other, self._encode([pieces[i] for i in other])):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer, so that pieces stay known from task to task."""
    return TextEncoder(definition)
