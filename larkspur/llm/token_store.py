"""Token ids on disk, coded by a static range asymmetric numeral system.

A store is a folder of two Parquet tables. ``frequencies`` is the one table of
token frequencies that all blocks share. ``blocks`` holds whole documents in
ascending doc_id order, about ``BLOCK_TOKENS`` ids a block. A block is coded on
its own: id i belongs to lane i mod ``LANES``, all lanes write to one stream of
32-bit words, and every ``CHECKPOINT`` rounds the lanes' states and their place
in the stream are noted, so that tasks can decode blocks, or parts of one,
side by side. A checksum covers each block's bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.staging import staged
from larkspur.llm.tokens import text_encoder, largest_id
from larkspur.llm.words import slices

LANES = 1024
CHECKPOINT = 64
BLOCK_TOKENS = 1 << 17
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)

BLOCKS = "shard int, block int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, words binary, states binary, places array<long>, crc32 long"


class Coder:
    """Codes ids by how often each occurs; frequencies are scaled to a power of two with no used id at zero."""

    def __init__(self, counts: np.ndarray):
        used = int(np.count_nonzero(counts))
        self.bits = max(20, used.bit_length() + 4)
        scaled = np.floor(counts / max(counts.sum(), 1) * ((1 << self.bits) - used)).astype(np.int64)
        scaled[(counts > 0) & (scaled == 0)] = 1
        scaled[np.argmax(scaled)] += (1 << self.bits) - scaled.sum()
        self.share = scaled.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(counts), dtype=np.uint32), scaled)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The 32-bit words, the lanes' states at each checkpoint, and the word at which each checkpoint reads on."""
        bits, full = np.uint64(self.bits), np.uint64(63 - self.bits)
        lanes = np.full(LANES, LOW, np.uint64)
        written, states, places, total = [], [], [], 0
        for step in range((len(ids) - 1) // LANES, -1, -1):
            some = ids[step * LANES : (step + 1) * LANES]
            share, x = self.share[some], lanes[: len(some)]
            over = x >= share << full
            if over.any():
                written.append(x[over].astype(np.uint32))
                total += len(written[-1])
                x[over] >>= WORD
            high, low = np.divmod(x, share)
            x[:] = (high << bits) + low + self.below[some]
            if step % CHECKPOINT == 0:
                states.append(lanes.copy())
                places.append(total)
        words = np.concatenate(written[::-1]) if written else np.empty(0, np.uint32)
        return words, np.array(states[::-1], np.uint64).reshape(-1, LANES), [total - p for p in places[::-1]]

    def decode(self, words: np.ndarray, states: np.ndarray, places: list[int], start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a block, read from the last checkpoint before ``start``."""
        bits, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        span = LANES * CHECKPOINT
        origin = start // span * span
        out = np.empty(max(stop - origin, 0), np.uint32)
        if not len(out):
            return out
        lanes, at = states[start // span].copy(), places[start // span]
        for k in range(0, len(out), LANES):
            x = lanes[: min(LANES, len(out) - k)]
            slot = x & mask
            out[k : k + LANES] = some = self.slots[slot]
            x[:] = self.share[some] * (x >> bits) + slot - self.below[some]
            low = np.flatnonzero(x < LOW)
            if len(low):
                x[low] = (x[low] << WORD) | words[at : at + len(low)]
                at += len(low)
        return out[start - origin :]


def _tokenize(definition: str, end_id: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), np.uint32(end_id).tobytes()
        for batch in slices(batches, "text", 16 << 20):
            ids = encoder.encode(batch.column(1).fill_null(""))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.frombuffer(i + end, np.uint32).astype(kind).tobytes() for i in ids], pa.binary())], ["doc_id", "ids"])

    return run


def _count(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                more = np.bincount(np.frombuffer(ids, kind))
                if len(more) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(more) - len(counts), np.int64)])
                counts[: len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    return run


def _encode(counts: np.ndarray, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, before, block = Coder(counts), TaskContext.get().partitionId(), 0, 0
        docs, held, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            words, states, places = coder.encode(ids)
            words, states = words.tobytes(), states.tobytes()
            values = [shard, block, before, len(ids), docs, [len(h) for h in held], words, states, places, zlib.crc32(states, zlib.crc32(words))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                held.append(np.frombuffer(ids, kind))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield row()
                    before, block, docs, held, size = before + size, block + 1, [], [], 0
        if docs:
            yield row()

    return run


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id: long, text: string) and write a new store at ``path``.

    Each document's ids are followed by ``end_id``; a null text has only that
    id. Documents lie in ascending doc_id order, null doc_ids first; rows that
    repeat a doc_id are all stored. Other columns are ignored. Texts are
    tokenized once; ids then move in one shuffle by ranges of doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Between the steps an id takes two bytes where the vocabulary allows it.
    kind = "<u2" if max(largest_id(definition), end_id) < 1 << 16 else "<u4"
    tokens = staged(docs.mapInArrow(_tokenize(definition, end_id, kind), "doc_id long, ids binary"), "tokens", compression="zstd")
    counted = tokens.select("ids").mapInArrow(_count(kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row per token of the vocabulary, whatever the number of texts.
    frequencies = staged(counted, "frequencies", f"{path}/frequencies")
    ranged = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ranged.mapInArrow(_encode(_frequencies(frequencies), kind), BLOCKS).write.parquet(f"{path}/blocks")


def _frequencies(table: DataFrame) -> np.ndarray:
    rows = table.toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def _decode(counts: np.ndarray, starts: dict[int, int], first: int, last: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(counts)
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                before = starts[r["shard"]] + r["first_token"]
                start, stop = max(first - before, 0), r["n_tokens"] if last is None else min(last - before, r["n_tokens"])
                if start >= stop:
                    continue
                if zlib.crc32(r["states"], zlib.crc32(r["words"])) != r["crc32"]:
                    raise ValueError(f"shard {r['shard']}, block {r['block']}: the bytes don't match their checksum")
                states = np.frombuffer(r["states"], np.uint64).reshape(-1, LANES)
                ids = coder.decode(np.frombuffer(r["words"], np.uint32), states, r["places"], start, stop)
                ends = np.cumsum(r["doc_tokens"])
                begins = ends - r["doc_tokens"]
                some = np.flatnonzero((ends > start) & (begins < stop))
                begins, ends = np.maximum(begins[some], start), np.minimum(ends[some], stop)
                texts = [ids[a:b].tobytes() for a, b in zip(begins - start, ends - start)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()).take(pa.array(some)), pa.array(begins + before), pa.array(ends - begins), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_tokens(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit) per document of a store.

    With ``first`` and ``last``, only ids from the one up to the other, counted
    over the whole store, are decoded, from the checkpoint before them;
    documents at the edges are cut. Blocks decode in parallel; one that doesn't
    match its checksum fails the job. The driver holds one number per shard.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    starts, total = {}, 0
    for shard, n in blocks.groupBy("shard").agg(F.sum("n_tokens")).orderBy("shard").collect():
        starts[shard], total = total, total + n
    counts = _frequencies(spark.read.schema("token long, n long").parquet(f"{path}/frequencies"))
    return blocks.mapInArrow(_decode(counts, starts, first, last), "doc_id long, start long, n_tokens long, ids binary")
