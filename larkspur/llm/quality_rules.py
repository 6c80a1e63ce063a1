"""Line-first cleaning: judge each line by simple rules, remove the lines that fail, reject texts that lose too much."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import WordHasher, slices, text_bytes, windows

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
#: Bytes that continue a character in UTF-8, so what is left after deleting them counts characters.
CONTINUED = bytes(range(0x80, 0xC0))
#: What ends a sentence, also inside closing quotes and brackets.
ENDS = tuple(x.encode() for x in ".!?:;…。！？।॥؟۔።\"'”’»)]")
#: Marks that stand alone between the entries of a menu or a trail of pages.
SEPARATORS = re.compile(" (?:[|>/•·»]|::|->) | [|>/•·»]$".encode())
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    rb"\b(?:all rights reserved|(?:we|site|website) uses? cookies|accept (?:all )?cookies|cookie (?:policy|settings|notice)|privacy policy|terms of (?:use|service)|"
    rb"(?:enable|requires?) javascript|subscribe (?:to|now|today)|(?:sign|log) ?(?:in|up) (?:to|with|or|here|now)|newsletter|share (?:this|on)|click here|read more|"
    rb"back to top|powered by|skip to content)\b|^\W*(?:subscribe|(?:sign|log) ?(?:in|up))\W*$"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, and the share of a text's words that must be left.

    A line fails when marks between menu entries follow over ``separators`` of
    its words, symbols make up over ``symbols`` of its bytes, capitals over
    ``capitals`` of its letters (from ``least_words`` words on), exclamation
    marks follow over ``separators`` of its words, over ``stutter`` of its words
    equal the word before, it is short and holds a boilerplate phrase, it is
    long and ends without a sentence mark, or its last ``unmarked_words`` words
    hold no such mark, as in a list of keywords.
    """

    separators: float = 0.2
    symbols: float = 0.1
    capitals: float = 0.6
    stutter: float = 0.4
    least_words: int = 4
    boilerplate_words: int = 20
    unended_words: int = 400
    unmarked_words: int = 60
    kept_share: float = 0.5

    def passes(self, line: bytes, parts: list[bytes]) -> bool:
        words = len(parts)
        if len(line) - len(line.translate(None, SYMBOLS)) > self.symbols * len(line):
            return False
        if words >= self.least_words:
            letters = len(line) - len(line.translate(None, LETTERS))
            if len(line) - len(line.translate(None, CAPITALS)) > self.capitals * letters:
                return False
            if line.count(b"!") > self.separators * words or len(SEPARATORS.findall(line)) > self.separators * words:
                return False
            if sum(map(eq, parts, parts[1:])) > self.stutter * words:
                return False
        if words <= self.boilerplate_words and BOILERPLATE.search(line.lower()):
            return False
        if words >= self.unmarked_words and not any(p.endswith(ENDS) for p in reversed(parts[-self.unmarked_words :])):
            return False
        return words < self.unended_words or line.rstrip(SPACES).endswith(ENDS)


def measure(hasher: WordHasher, rules: LineRules, text: bytes) -> tuple[int, int, int, int, int, int, bytes]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, words of passing lines, and the text without failing lines."""
    hashes = hasher.words(text)
    every = [(line, line.split()) for line in text.split(b"\n")]
    lines = [(line, parts) for line, parts in every if parts]
    left = [(line, len(parts)) for line, parts in every if not parts or rules.passes(line, parts)]
    repeated = 0
    if len(runs := windows(hashes, 8)) > 1:
        _, place, counts = np.unique(runs, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(counts[place] > 1)
        change = np.bincount(twice, minlength=len(hashes) + 1) - np.bincount(twice + 8, minlength=len(hashes) + 1)
        repeated = int(np.count_nonzero(np.cumsum(change)))
    return (
        len(hashes),
        len(text.translate(None, SPACES + CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len({line for line, _ in lines}),
        repeated,
        sum(n for _, n in left),
        b"\n".join(line for line, _ in left),
    )


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "left_words long, cleaned string, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class TextRules:
    """Fewest words of a text, most percent of its words in repeated 8-word runs, and the rules for its lines."""

    least_words: int = 20
    most_repeated: int = 30
    lines: LineRules = LineRules()

    def judge(self, hasher: WordHasher, text: bytes) -> tuple:
        """The counts of ``measure``, then whether the base limits fail and whether the text is kept."""
        found = measure(hasher, self.lines, text)
        failed = found[0] < self.least_words or 100 * found[4] > self.most_repeated * found[0]
        return *found, failed, not failed and found[5] >= self.lines.kept_share * found[0]


def _judge(rules: TextRules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        kinds = [pa.int64()] * 6 + [pa.binary(), pa.bool_(), pa.bool_()]
        for batch in slices(batches, "text"):
            found = zip(*(rules.judge(hasher, t or b"") for t in text_bytes(batch.column(1))))
            columns = [pa.array(c, k) for c, k in zip(found, kinds)]
            columns[6] = columns[6].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [c.split()[0] for c in SCHEMA.split(", ")])

    return run


def judge_lines(docs: DataFrame, rules: TextRules = TextRules()) -> DataFrame:
    """Counts, cleaned text and verdict for every row of ``docs`` (doc_id: long, text: string), without a shuffle.

    Words are runs of characters other than ASCII white space. ``base_failed``
    marks texts of too few words and those with too many words in 8-word runs
    that occur twice. ``cleaned`` holds the lines that pass and the blank ones. ``kept`` is true
    for texts that pass the base limits and don't lose too many of their words
    with the failing lines. Null and empty texts have no words and aren't kept;
    null and repeated doc_ids get their own rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_judge(rules), SCHEMA)


def keep_clean(docs: DataFrame, rules: TextRules = TextRules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_lines`` would keep, without the lines that fail.

    Other lines, blank ones too, and other columns stay as they are, except
    that ``n_chars``, if there is one, counts the characters that are left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            at, texts = batch.schema.get_field_index("text"), text_bytes(batch.column("text"))
            found = [rules.judge(hasher, t or b"") for t in texts]
            cleaned = pa.array([None if t is None else f[6] for t, f in zip(texts, found)], pa.binary())
            batch = batch.set_column(at, batch.schema.field(at), cleaned.cast(batch.schema.field(at).type))
            yield batch.filter(pa.array([f[-1] for f in found], pa.bool_()))

    kept = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
