"""Scores texts with a hierarchical Pitman-Yor model of word pairs.

Every word is the restaurant of the words that follow it. A word's occurrences
there are customers who sit at tables, and every table is one customer of the
root restaurant, the parent that all contexts share. Gibbs sampling redraws, for
every dish of every restaurant, at how many tables its customers sit, given all
other tables; the predictive probabilities are averaged over the last sweeps.

Texts are handled in parts of some megabytes. A part counts its own words and
pairs first and sends each of them once, in packed arrays, to the bucket that
adds them up; what the buckets find goes back to the parts in the same order.
So no word, however common, brings more than one number per part to a task, and
no table of words has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import staged
from larkspur.llm.words import WordHasher, mix, slices, split_words

#: Stands for a text's end, which is also the context of its first word.
END = np.uint64(0)
#: Contexts of a larger share of all words than one in so many are dealt to several buckets.
COMMON = 1000
PAIRS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class PitmanYor:
    """Discount and strength of the context restaurants and of the root, and the sampler's sweeps.

    ``room`` customers at most who eat the same are seated together; larger
    crowds fill several rooms.
    """

    discount: float = 0.75
    strength: float = 1.0
    root_discount: float = 0.75
    root_strength: float = 1.0
    warm_up: int = 3
    samples: int = 5
    room: int = 1024
    seed: int = 1

    def root(self, served: np.ndarray, tables: float, words: float) -> np.ndarray:
        """The root's probability of words with ``served`` of all ``tables``; at 0, that of any unknown word."""
        known = np.maximum(served - self.root_discount, 0)
        return np.where(served > 0, known, self.root_strength + self.root_discount * words) / (self.root_strength + tables)

    def seatings(self) -> np.ndarray:
        """``seatings()[c, t]``: log of the weight of all ways to seat c customers at t tables (generalised Stirling numbers)."""
        table = np.full((self.room + 1, self.room + 1), -np.inf)
        table[0, 0] = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            for c in range(self.room):
                join = np.log(np.maximum(c - self.discount * np.arange(self.room + 1), 0)) + table[c]
                table[c + 1] = np.logaddexp(np.r_[-np.inf, table[c, :-1]], join)
        return table

    def seat(self, context: np.ndarray, word: np.ndarray, count: np.ndarray, seed: int) -> np.ndarray:
        """Mean number of tables for ``count`` customers each who eat ``word`` in restaurant ``context``."""
        draw, ways = np.random.default_rng([self.seed, seed]), self.seatings()
        tables = np.minimum(count, 1).astype(np.float64)
        crowded = np.flatnonzero(count > 1)
        rooms = -(-count[crowded] // self.room)
        pair = np.repeat(crowded, rooms)
        size = np.full(len(pair), self.room)
        size[np.cumsum(rooms) - 1] = count[crowded] - (rooms - 1) * self.room
        order = np.argsort(size, kind="stable")
        pair, size = pair[order], size[order]
        own, mean = np.ones(len(pair)), np.zeros(len(count))
        np.add.at(tables, pair, own)
        tables[crowded] -= 1
        # Rooms of equal size are drawn together, some million customers at a time.
        cuts = np.unique(np.r_[0, 1 + np.flatnonzero((np.diff(size) > 0) | (np.diff(np.cumsum(size) >> 20) > 0)), len(size)])
        for sweep in range(self.warm_up + self.samples):
            here, served = np.bincount(context, tables), np.bincount(word, tables)
            # Tables of all others: in the same restaurant, and at the root for the same word.
            near, same = (np.maximum(x, 0) for x in (here[context[pair]] - own, served[word[pair]] - own))
            everywhere = self.root_strength + served.sum()
            for a, b in zip(cuts[:-1], cuts[1:]):
                c = size[a]
                more, before = np.arange(c), same[a:b, None]
                # Each further table costs its place in the restaurant and one more customer at the root; a word's first there always comes.
                place = (self.strength + self.discount * (near[a:b, None] + more)) / (everywhere + more)
                place *= np.where(before + more > 0.5, before + more - self.root_discount, 1)
                weight = ways[c, 1 : c + 1] + np.cumsum(np.log(place), axis=1)
                weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
                own[a:b] = 1 + (weight < draw.random((b - a, 1)) * weight[:, -1:]).sum(axis=1)
            tables[crowded] = np.bincount(pair, own, len(count))[crowded]
            if sweep >= self.warm_up:
                mean += tables / self.samples
        return mean


PARTS = "part long, doc_id array<long>, learned array<boolean>, sizes array<int>, vocabulary binary, codes binary"
MESSAGE = "bucket int, part long, kind int, keys binary, words binary, counts binary, tables binary"


def message(bucket: int, part: int, kind: int, keys: np.ndarray | None = None, words: np.ndarray | None = None, counts: np.ndarray | None = None, tables: np.ndarray | None = None) -> dict:
    """One row of packed arrays between parts and buckets."""
    packed = [None if x is None else x.tobytes() for x in (keys, words, counts, tables)]
    return dict(zip(("bucket", "part", "kind", "keys", "words", "counts", "tables"), (bucket, part, kind, *packed)))


MESSAGES = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("kind", pa.int32()), *((c, pa.binary()) for c in ("keys", "words", "counts", "tables"))])


def joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    """A packed array column of several rows, one after the other."""
    return np.frombuffer(b"".join(r[column] or b"" for r in rows), kind)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of texts: the distinct words' hashes, and each text's words and end by number among them."""
    hasher, part = WordHasher(), TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text", 8 << 20):
        words, ends = split_words(pc.ascii_lower(batch.column(1)))
        coded = words.dictionary_encode()
        vocabulary = np.r_[hasher.words(" ".join(coded.dictionary.to_pylist()).encode()), END]
        codes = np.insert(coded.indices.to_numpy(), ends[1:], len(vocabulary) - 1).astype(np.uint32)
        values = [[part], [batch.column(0)], [batch.column(2)], [np.diff(ends) + 1], [vocabulary.tobytes()], [codes.tobytes()]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(k)) for k in (0, 2)]
        arrays = [lists[k - 1] if k in (1, 2) else pa.array(v, kind) for k, (v, kind) in enumerate(zip(values, kinds))]
        yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in PARTS.split(", ")])
        part += 1


class Part:
    """A row of PARTS: its words, and its distinct pairs (context, word) in the order in which buckets get them."""

    def __init__(self, row: dict, buckets: int, common: dict[int, int]):
        self.vocabulary, self.codes = np.frombuffer(row["vocabulary"], np.uint64), np.frombuffer(row["codes"], np.uint32).astype(np.int64)
        self.sizes = np.array(row["sizes"], np.int64)
        self.learned = np.repeat(np.array([bool(x) for x in row["learned"]]), self.sizes)
        size = len(self.vocabulary)
        distinct, self.pair = np.unique(np.r_[size - 1, self.codes[:-1]] * size + self.codes, return_inverse=True)
        context, word = np.divmod(distinct, size)
        # A context goes to one bucket with all its pairs; a common one to several, with some of its words each.
        sections = np.array([common.get(h, 1) for h in self.vocabulary.tolist()] if common else np.ones(size), np.uint64)
        section = mix(self.vocabulary)[word] % sections[context]
        bucket = (mix(self.vocabulary[context] + section) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.pair = np.argsort(order)[self.pair]
        self.context, self.word = context[order], word[order]
        self.ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        self.word_bucket = (self.vocabulary % np.uint64(buckets)).astype(np.int64)
        self.word_order = np.argsort(self.word_bucket, kind="stable")
        self.word_ends = np.searchsorted(self.word_bucket[self.word_order], np.arange(buckets + 1))

    def pairs(self, part: int) -> Iterator[dict]:
        counts = np.bincount(self.pair, self.learned, len(self.context)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(self.ends[:-1], self.ends[1:])):
            if b > a:
                yield message(k, part, 0, self.vocabulary[self.context[a:b]], self.vocabulary[self.word[a:b]], counts[a:b])

    def words(self, part: int) -> Iterator[dict]:
        counts = np.bincount(self.codes, self.learned, len(self.vocabulary)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(self.word_ends[:-1], self.word_ends[1:])):
            if b > a:
                some = self.word_order[a:b]
                yield message(k, part, 0, self.vocabulary[some], counts=counts[some])


def _send(buckets: int, common: dict[int, int], what: Callable[[Part, int], Iterator[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                for sent in what(Part(row, buckets, common), row["part"]):
                    yield pa.RecordBatch.from_pylist([sent], MESSAGES)

    return run


def _seat(model: PitmanYor, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Seats a bucket's restaurants; returns (kind 1) each part's customers less discounts, and (kind 2) tables by word for the words' buckets."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        context, word, count = joined(rows, "keys", np.uint64), joined(rows, "words", np.uint64), joined(rows, "counts", np.uint32)
        _, first, pair = np.unique(mix(context) * np.uint64(3) + word, return_index=True, return_inverse=True)
        count = np.bincount(pair, count).astype(np.int64)
        contexts, context = np.unique(context[first], return_inverse=True)
        words, word = np.unique(word[first], return_inverse=True)
        tables = model.seat(context, word, count, rows[0]["bucket"])
        left = (count - model.discount * tables).astype(np.float32)[pair]
        out, at = [], 0
        for r in rows:
            size = len(r["counts"]) // 4
            out.append(message(r["bucket"], r["part"], 1, tables=left[at : at + size]))
            at += size
        # Tables that serve a word (counted at the root), then tables in a word's own restaurant.
        for column, (keys, sums) in enumerate(((words, np.bincount(word, tables)), (contexts, np.bincount(context, tables)))):
            some = np.flatnonzero(sums)
            to = (keys[some] % np.uint64(buckets)).astype(np.int64)
            some = some[np.argsort(to, kind="stable")]
            ends = np.searchsorted(np.sort(to), np.arange(buckets + 1))
            out += [message(k, -1, 2 + column, keys[some[a:b]], tables=sums[some[a:b]].astype(np.float32)) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        return pa.Table.from_pylist(out, MESSAGES)

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of a bucket's words, back to each part (kind 4: count, tables at the root, tables of its own), and those of all words (kind 5)."""
    rows = table.to_pylist()
    keys, number = np.unique(joined(rows, "keys", np.uint64), return_inverse=True)
    totals, at = np.zeros((3, len(keys))), 0
    for r in rows:
        r["numbers"] = number[at : at + len(r["keys"]) // 8]
        at += len(r["numbers"])
        # Within one row every word stands once.
        column = max(r["kind"] - 1, 0)
        totals[column, r["numbers"]] += np.frombuffer(r["tables"], np.float32) if column else np.frombuffer(r["counts"], np.uint32)
    out = [message(r["bucket"], r["part"], 4, tables=totals[:, r["numbers"]]) for r in rows if r["kind"] == 0]
    out.append(message(rows[0]["bucket"], -1, 5, tables=np.r_[totals.sum(axis=1), np.count_nonzero(totals[0])]))
    return pa.Table.from_pylist(out, MESSAGES)


SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(model: PitmanYor, buckets: int, common: dict[int, int], totals: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    n_tokens, n_tables, _, n_words = totals

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["kind"] or 0, r["bucket"] or 0))
        part = Part(rows[0], buckets, common)
        left = joined([r for r in rows if r["kind"] == 1], "tables", np.float32).astype(np.float64)
        words = np.empty((3, len(part.vocabulary)))
        words[:, part.word_order] = np.concatenate([np.frombuffer(r["tables"]).reshape(3, -1) for r in rows if r["kind"] == 4], axis=1)
        count, served, own = words
        root = model.root(served, n_tables, n_words)
        backed_off = (model.strength + model.discount * own)[part.context] * root[part.word]
        chance = np.log10((left + backed_off) / (model.strength + count[part.context]))[part.pair]
        base = np.log10((count + 0.5) / (n_tokens + 0.5 * (n_words + 1)))[part.codes]
        starts = np.cumsum(part.sizes) - part.sizes
        known = np.add.reduceat((count > 0)[part.codes].astype(np.int64), starts)
        columns = [rows[0]["doc_id"], rows[0]["learned"], part.sizes, known, np.full(len(starts), int(n_tokens)), np.add.reduceat(base, starts), np.add.reduceat(chance, starts)]
        kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SCORES.split(", ")])

    return run


def score_texts(docs: DataFrame, learned: Column, model: PitmanYor = PitmanYor()) -> DataFrame:
    """Log10 probabilities of every row's whole text (doc_id: long, text: string), learned from the rows where ``learned`` holds.

    Tokens are words, runs of characters other than ASCII white space with A to
    Z in lower case, and one end per text. ``n_known`` of the ``n_tokens`` occur
    among the ``train_tokens`` learned from. ``base_score`` is that of single
    words with half a count added, ``score`` the model's; perplexity is 10 to
    the power of minus score by token. All words never learned count as one.
    Null texts are empty, null ``learned`` is false; null and repeated doc_ids
    keep their rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned"))
    parts = staged(docs.mapInArrow(_cut, PARTS), "parts", compression="zstd")
    n_tokens = parts.select(F.sum(F.octet_length("codes") / 4)).first()[0] or 0
    buckets = int(n_tokens // PAIRS_PER_BUCKET) + 1
    common = _common_contexts(parts, int(n_tokens))
    pairs = parts.mapInArrow(_send(buckets, common, Part.pairs), MESSAGE)
    seated = staged(pairs.groupBy("bucket").applyInArrow(_seat(model, buckets), MESSAGE), "seats", compression="zstd")
    words = parts.mapInArrow(_send(buckets, {}, Part.words), MESSAGE).union(seated.where("kind in (2, 3)"))
    words = staged(words.groupBy("bucket").applyInArrow(_add_up, MESSAGE), "word_totals", compression="zstd")
    # One row per bucket.
    totals = np.sum([np.frombuffer(r[0]) for r in words.where("kind = 5").select("tables").collect()] or np.zeros((1, 4)), axis=0)
    found = seated.where("kind = 1").union(words.where("kind = 4")).select("part", "bucket", "kind", "tables")
    return parts.unionByName(found, allowMissingColumns=True).groupBy("part").applyInArrow(_score(model, buckets, common, totals), SCORES)


def _common_contexts(parts: DataFrame, n_tokens: int) -> dict[int, int]:
    """In how many sections the most common words' restaurants are dealt out; at most ``COMMON`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vocabulary, codes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.bincount(np.frombuffer(codes, np.uint32))
                some = np.flatnonzero(counts * COMMON >= counts.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(vocabulary, np.uint64)[some].view(np.int64)), pa.array(counts[some])], ["word", "n"])

    found = parts.select("vocabulary", "codes").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] % 2**64: -(-r["n"] * COMMON // n_tokens) for r in found.where(F.col("n") * COMMON >= n_tokens).collect()}
