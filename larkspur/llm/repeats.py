"""Removes passages that an earlier document already holds, with a logarithmic family of suffix arrays.

Every ``length``-byte string that starts in a document with a smaller doc_id is
removed. Each such string is filed under its smallest short hash (the least of
its ``SEED_BYTES``-byte strings), so equal strings always meet in one bucket.
Strings under a hash that very many have, such as those around a common phrase,
are dealt over the buckets by a hash of their own bytes instead:

1. Documents are written in batches of a few MB. Each batch names the short
   hashes it holds and about how many strings each has; those found in two
   documents or more are reported back, with a mark on the crowded ones.
2. Only strings under such hashes travel. A bucket takes them part by part:
   a new part gets a suffix array, which is merge-scanned against the arrays
   of the existing levels; levels of like size then merge into a larger one.
3. The covered bytes return to their batch, where texts are cut.

Exact copies are settled by a digest of the whole text and don't travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import staged
from larkspur.llm.words import WordHasher, mix, slices, text_bytes

SEED_BYTES = 20
# Bytes of travelling strings that a task puts into one record.
SENT_BYTES = 4 << 20
# Parts in which a bucket's strings join its suffix arrays.
PARTS = 4
BATCHES = "batch long, doc_ids array<long>, sizes array<long>, digests array<binary>, text binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
SPANS = "batch long, starts binary, stops binary"
NAMED = "bucket long, batch long, tags binary, marks binary"
SHARED = "batch long, bucket long, tags binary, crowded binary, size long"
STRINGS = "bucket long, batch long, docs binary, starts binary, counts binary, text binary"


def _record(schema: str, *rows: tuple) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
    fields = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _columns(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


def _packed(numbers: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two neighbouring ``edges``."""
    offsets = (edges * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(numbers.tobytes())])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary column, one value after the other, and how many each value has."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    numbers = np.frombuffer(data.slice(edges[0], edges[-1] - edges[0]).to_pybytes() if data else b"", kind)
    return numbers, np.diff(edges) // numbers.itemsize


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys starts, and the end."""
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0), True]) if len(keys[0]) else np.zeros(1, np.int64)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(3)
    for batch in slices(batches, "text"):
        texts = [t or b"" for t in text_bytes(batch.column(1))]
        rest = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(2)]))
        record = _record(BATCHES, (number, batch.column(0).to_pylist(), [len(t) for t in texts], [hashlib.blake2b(t, digest_size=16).digest() for t in texts], packer.compress(b"".join(texts))))
        yield record.append_column("rest", rest)
        number += 1


class Filing:
    """For each ``length``-byte string of a text, the least hash of the short strings in it."""

    def __init__(self, length: int):
        self.length, self.hasher = length, WordHasher()
        self.seed = min(SEED_BYTES, length)

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of consecutive strings under one hash: first string, number of strings, that hash, and a hash of all their bytes."""
        count = len(data) - self.length + 1
        if count < 1:
            return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
        sums, inverses = self.hasher.sums(data)
        least = mix((sums[self.seed :] - sums[: -self.seed]) * inverses[: len(sums) - self.seed])
        span, wanted = 1, self.length - self.seed + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        counts = np.diff(np.r_[starts, count])
        return starts, counts, least[starts], self._contents(sums, inverses, starts, counts)

    def _contents(self, sums: np.ndarray, inverses: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return mix((sums[starts + counts + self.length - 1] - sums[starts]) * inverses[starts] + counts.astype(np.uint64))

    def singles(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first byte of every string of some runs, and a hash of each string's bytes."""
        starts = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return starts, self._contents(*self.hasher.sums(data), starts, np.ones(len(starts), np.int64))


def _texts(row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, first byte within the batch and bytes of each text of a batch."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"]), np.uint8)
    ends = np.cumsum(row["sizes"])
    return zip(row["doc_ids"], (ends - row["sizes"]).tolist(), np.split(data, ends[:-1]))


def _rows(batches: Iterator[pa.RecordBatch], packed: str | None = None) -> Iterator[dict]:
    """Rows as Python values; those in the list column ``packed`` stay in Arrow, since there can be very many."""
    for batch in batches:
        others = batch.select([c for c in batch.schema.names if c != packed])
        for i in range(batch.num_rows):
            row = others.slice(i, 1).to_pylist()[0]
            yield {**row, packed: batch.column(packed)[i].values} if packed else row


def _tags(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket in the upper half, 32 other bits of it in the lower half."""
    return (keys % np.uint64(buckets)) << np.uint64(32) | keys >> np.uint64(32)


def _name_hashes(length: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's hashes by bucket; a byte for each tells whether two documents hold it (lowest bit) and the number of different strings, rounded up to a power of two."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filing = Filing(length)
        for row in _rows(batches):
            runs = [filing.runs(data)[1:] for _, _, data in _texts(row)]
            tags, holders = np.unique(np.concatenate([np.unique(_tags(keys, buckets)) for _, keys, _ in runs]), return_counts=True)
            if not len(tags):
                continue
            counts, keys, contents = (np.concatenate(p) for p in zip(*runs))
            different = np.unique(contents, return_index=True)[1]
            strings = np.bincount(np.searchsorted(tags, _tags(keys[different], buckets)), counts[different], len(tags))
            marks = (np.ceil(np.log2(np.maximum(strings, 1))).astype(np.uint8) << 1) | (holders > 1)
            bucket = (tags >> np.uint64(32)).astype(np.int64)
            edges = _changes(bucket)
            yield _columns(NAMED, bucket[edges[:-1]], np.full(len(edges) - 1, row["batch"]), _packed(tags.astype(np.uint32), edges), _packed(marks.astype(np.uint8), edges))

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of each bucket of a task whose rows lie by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        edges = _changes(buckets)
        for i, j in zip(edges, edges[1:]):
            if held and held[0].column("bucket")[0].as_py() != buckets[i]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.concat_batches(held)


def _shared_hashes(length: int, most_strings: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's hashes that two documents or more hold, whether over ``most_strings`` strings have them, and about how many bytes will travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(batches):
            parts, sizes = _unpacked(rows.column("tags"), np.uint32)
            marks, _ = _unpacked(rows.column("marks"), np.uint8)
            place = np.unique(parts, return_inverse=True)[1]
            shared = np.bincount(place, 1 + (marks & 1)) > 1
            strings = np.exp2((marks >> 1).astype(float))
            crowded = np.bincount(place, strings) > most_strings
            own = np.flatnonzero(shared[place])
            if len(own):
                spread, row = crowded[place[own]], np.repeat(np.arange(len(sizes)), sizes)[own]
                edges = _changes(row)
                size = length * np.add.reduceat(np.where(spread, strings[own], 2.0), edges[:-1])
                batch, bucket = (rows.column(c).to_numpy()[row[edges[:-1]]] for c in ("batch", "bucket"))
                yield _columns(SHARED, batch, bucket, _packed(parts[own], edges), _packed(spread, edges), size.astype(np.int64))

    return run


def _send_strings(length: int, buckets: int, targets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filing = Filing(length)
        for row in _rows(batches, "shared"):
            tags, sizes = _unpacked(row["shared"].field("tags"), np.uint32)
            shared = tags | np.repeat(row["shared"].field("bucket").to_numpy().astype(np.uint64) << np.uint64(32), sizes)
            order = np.argsort(shared)
            shared, crowded = shared[order], _unpacked(row["shared"].field("crowded"), bool)[0][order]
            copies, held, texts = set(row["copies"] or ()), [], list(_texts(row))
            for number, (doc, begin, data) in enumerate(texts):
                if number in copies:
                    continue
                starts, counts, keys, contents = filing.runs(data)
                tags = _tags(keys, buckets)
                place = np.minimum(np.searchsorted(shared, tags), len(shared) - 1)
                found = shared[place] == tags
                at, spread = np.flatnonzero(found & ~crowded[place]), np.flatnonzero(found & crowded[place])
                starts, counts, keys, contents, runs = starts[at], counts[at], keys[at], contents[at], (starts[spread], counts[spread])
                if len(spread):
                    single, own = filing.singles(data, *runs)
                    starts, counts = np.r_[starts, single], np.r_[counts, np.ones(len(single), np.int64)]
                    keys, contents = np.r_[keys, own], np.r_[contents, own]
                if len(starts):
                    held.append((np.full(len(starts), doc), starts + begin, counts, mix(keys) % np.uint64(targets), contents))
            if not held:
                continue
            docs, starts, counts, bucket, contents = (np.concatenate(p) for p in zip(*held))
            # Of equal runs in a batch only those of the first document travel; the others are covered by it.
            order = np.lexsort((docs, contents))
            group = np.cumsum(np.r_[True, contents[order][1:] != contents[order][:-1]]) - 1
            first = docs[order][np.flatnonzero(np.r_[True, group[1:] != group[:-1]])][group]
            later = np.zeros(len(docs), bool)
            later[order] = docs[order] > first
            if later.any():
                # Strings that overlap or touch are reported as one; such rows are dealt by batch.
                at = np.flatnonzero(later)[np.argsort(starts[later])]
                gone, ends = starts[at], np.maximum.accumulate(starts[at] + counts[at] + length - 1)
                new = np.flatnonzero(np.r_[True, gone[1:] > ends[:-1]])
                gone, ends = gone[new], ends[np.r_[new[1:], len(at)] - 1]
                home = int(mix(np.array([row["batch"]], np.uint64))[0] % np.uint64(targets))
                yield _record(STRINGS, (home, row["batch"], None, gone.tobytes(), (ends - gone - length + 1).tobytes(), None))
            text = np.concatenate([data for _, _, data in texts])
            sent = np.flatnonzero(~later)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            # One record for all buckets, or several when the strings take many bytes.
            pieces = _changes(np.cumsum(counts[sent] + length - 1) // SENT_BYTES)
            for some in (sent[i:j] for i, j in zip(pieces, pieces[1:])):
                sizes, edges = counts[some] + length - 1, _changes(bucket[some])
                places = np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                numbers = (_packed(c[some], edges) for c in (docs, starts, counts))
                yield _columns(STRINGS, bucket[some[edges[:-1]]].astype(np.int64), np.full(len(edges) - 1, row["batch"]), *numbers, _packed(text[places], np.r_[0, np.cumsum(sizes)][edges]))

    return run


class SuffixFamily:
    """Suffix arrays of geometrically growing size over strings of one length; ``covered`` marks strings that an earlier document holds."""

    def __init__(self, docs: np.ndarray):
        self.docs, self.covered = docs, np.zeros(len(docs), bool)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, numbers: np.ndarray) -> None:
        """Take in a batch: ``suffixes`` are fixed-length byte strings, ``numbers`` their places in ``docs``."""
        # Levels merge only now, so the last ones never do.
        while len(self.levels) > 1 and len(self.levels[-2][1]) <= 2 * len(self.levels[-1][1]):
            new, old = self.levels.pop(), self.levels.pop()
            self.levels.append(self._level(np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]])))
        new = self._level(suffixes, numbers)
        self._cover(new, np.arange(len(new[3])), new[3])
        for level in self.levels:
            self._scan(level, new)
        self.levels.append(new)

    def _level(self, suffixes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """The suffixes in order, their places in ``docs``, where each group of equal ones starts, and its first document."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, numbers = suffixes[order], numbers[order]
        starts = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        return suffixes, numbers, np.r_[starts, len(suffixes)], np.minimum.reduceat(self.docs[numbers], starts)

    def _scan(self, old: tuple[np.ndarray, ...], new: tuple[np.ndarray, ...]) -> None:
        """Compare two levels in order; on either side, strings that the other has in an earlier document are covered."""
        wanted = new[0][new[2][:-1]]
        at = np.minimum(np.searchsorted(old[0], wanted), len(old[0]) - 1)
        same = np.flatnonzero(old[0][at] == wanted)
        group = np.searchsorted(old[2], at[same], side="right") - 1
        self._cover(old, group, new[3][same])
        self._cover(new, same, old[3][group])

    def _cover(self, level: tuple[np.ndarray, ...], groups: np.ndarray, first: np.ndarray) -> None:
        """Mark the strings of ``groups`` whose document comes after the one in ``first``."""
        sizes = level[2][groups + 1] - level[2][groups]
        numbers = level[1][np.repeat(level[2][groups] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        self.covered[numbers] |= self.docs[numbers] > np.repeat(first, sizes)


def _match(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Covered spans of the batch's bytes (starts and stops as 64-bit integers) for each row of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(batches):
            sent = rows.column("text").is_valid()
            known, rows = rows.filter(pc.invert(sent)), rows.filter(sent)
            if known.num_rows:
                (starts, sizes), (counts, _) = (_unpacked(known.column(c), np.int64) for c in ("starts", "counts"))
                edges = np.r_[0, np.cumsum(sizes)]
                yield _columns(SPANS, known.column("batch"), _packed(starts, edges), _packed(starts + counts + length - 1, edges))
            if not rows.num_rows:
                continue
            (docs, sizes), (starts, _), (counts, _) = (_unpacked(rows.column(c), np.int64) for c in ("docs", "starts", "counts"))
            text, ends = _unpacked(rows.column("text"), np.uint8)[0], np.cumsum(counts)
            family, windows = SuffixFamily(np.repeat(docs, counts)), np.lib.stride_tricks.sliding_window_view(text, length)
            parts = np.unique(np.linspace(0, ends[-1], PARTS + 1).astype(np.int64))
            for i, j in zip(parts, parts[1:]):
                numbers = np.arange(i, j)
                # A run's text is longer than its number of strings by all but one byte of a string.
                begins = numbers + np.searchsorted(ends, numbers, side="right") * (length - 1)
                family.add(windows[begins].view(f"S{length}").ravel(), numbers)
            hit = np.flatnonzero(family.covered)
            if len(hit):
                run_of = np.searchsorted(ends, hit, side="right")
                place = hit - (ends - counts)[run_of] + starts[run_of]
                edges = _changes(hit - np.arange(len(hit)), run_of)
                first, last = edges[:-1], edges[1:] - 1
                row = np.repeat(np.arange(len(sizes)), sizes)[run_of[first]]
                edges = _changes(row)
                yield _columns(SPANS, rows.column("batch").to_numpy()[row[edges[:-1]]], _packed(place[first], edges), _packed(place[last] + length, edges))

    return run


def _cut(whole_characters: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kind = first.schema.field("rest").type.value_type
        for row in _rows(chain([first], batches), "spans"):
            copies, spans = set(row["copies"] or ()), row["spans"]
            starts, stops = (np.empty(0, np.int64) if spans is None else _unpacked(spans.field(c), np.int64)[0] for c in ("starts", "stops"))
            total = sum(row["sizes"]) + 1
            covered = np.cumsum(np.bincount(starts, minlength=total) - np.bincount(stops, minlength=total)) > 0
            out = []
            for number, (doc, begin, data) in enumerate(_texts(row)):
                gone = np.ones(len(data), bool) if number in copies else covered[begin : begin + len(data)]
                if whole_characters and gone.any():
                    character = np.cumsum((data & 0xC0) != 0x80)
                    gone = np.bincount(character, gone)[character] > 0
                out.append((doc, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            yield _record(RESULT, *out).append_column("rest", pa.array(row["rest"], kind))

    return run


def strings_by_bucket(batches: DataFrame, copies: DataFrame, length: int, bucket_bytes: int, string_bytes: int) -> DataFrame:
    """The strings that two documents or more may hold, in rows of one batch and bucket; equal strings have one bucket."""
    buckets = 1 + (batches.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // bucket_bytes
    whole = batches.select("batch", "doc_ids", "sizes", "text")
    named = whole.mapInArrow(_name_hashes(length, buckets), NAMED)
    shared = named.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_hashes(length, string_bytes // length), SHARED)
    shared = staged(shared, "shared")
    targets = 1 + (shared.agg(F.sum("size")).first()[0] or 0) // string_bytes
    shared = shared.groupBy("batch").agg(F.collect_list(F.struct("bucket", "tags", "crowded")).alias("shared"))
    return whole.join(shared, "batch").join(copies, "batch", "left").mapInArrow(_send_strings(length, buckets, targets), STRINGS)


def remove_repeats(docs: DataFrame, length: int = 50, carried: tuple[str, ...] = (), bucket_bytes: int = 32 << 20, string_bytes: int = 4 << 20, whole_characters: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining UTF-8 bytes) for every row of ``docs`` (doc_id: long, text: string).

    A byte goes if a ``length``-byte string that covers it also starts in a
    document with a smaller doc_id; strings never cross documents and are
    judged on the input. ``n_spans`` counts the removed runs. Null texts are
    empty. Texts with a null doc_id are returned whole and take no part. Rows
    that repeat a doc_id don't remove from each other. Columns named in
    ``carried`` come back as they are in struct ``rest``, and others are
    ignored. Characters can be cut in two; with ``whole_characters`` the rest of
    such a character goes too, so that ``kept`` is valid text.

    The number of buckets follows the data: about ``bucket_bytes`` of text and
    ``string_bytes`` of travelling strings each. A passage common to very many
    documents travels once per batch of documents, not once per document, and
    the different strings around it are spread over the buckets.
    """
    rest = F.struct(F.lit(0).alias("_"), *carried).alias("rest")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest)
    result = f"{RESULT}, rest {docs.schema['rest'].dataType.simpleString()}"
    size, none = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.lit(0).cast("long")
    nameless = docs.where("doc_id is null").select("doc_id", size, none, none, F.coalesce("text", F.lit("")).cast("binary"), "rest")
    batches = docs.where("doc_id is not null").mapInArrow(_gather, f"{BATCHES}, rest array<{docs.schema['rest'].dataType.simpleString()}>")
    batches = staged(batches, "batches", compression="uncompressed")

    texts = batches.select("batch", F.posexplode(F.arrays_zip("doc_ids", "digests", "sizes")).alias("number", "d")).select("batch", "number", "d.*").where(f"sizes >= {length}")
    firsts = texts.groupBy("digests").agg(F.min("doc_ids").alias("least"), F.max("doc_ids").alias("most")).where("least != most")
    copies = texts.join(firsts, "digests").where("doc_ids > least").groupBy("batch").agg(F.collect_list("number").alias("copies"))
    copies = staged(copies, "copies")

    strings = strings_by_bucket(batches, copies, length, bucket_bytes, string_bytes)
    spans = strings.repartition("bucket").sortWithinPartitions("bucket", "batch").mapInArrow(_match(length), SPANS)
    spans = staged(spans, "spans").groupBy("batch").agg(F.collect_list(F.struct("starts", "stops")).alias("spans"))
    whole = batches.select("batch", "doc_ids", "sizes", "text", "rest")
    cut = whole.join(spans, "batch", "left").join(copies, "batch", "left").mapInArrow(_cut(whole_characters), result).union(nameless)
    return cut if carried else cut.drop("rest")
