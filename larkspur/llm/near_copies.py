"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard verification.

One random permutation places a text's word shingles on a ring of slots. A
second permutation numbers the ring, and its circular shifts give all
coordinates of the signature: coordinate k is the smallest number found k
slots after the shingles. Texts that agree on a whole band of coordinates are
candidates; they are then compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import components, find, staged, union
from larkspur.llm.words import WordHasher, mix, slices, text_bytes, windows


class CirculantMinHash:
    """Signatures of ``bands * rows`` coordinates from two permutations of ``slots`` slots."""

    def __init__(self, bands: int = 48, rows: int = 6, slots: int = 1 << 20, seed: int = 7):
        self.bands, self.rows, self.slots = bands, rows, np.uint64(slots)
        size = bands * rows
        ring = np.random.default_rng(seed).permutation(slots).astype(np.uint32)
        self.shifts = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[: size - 1]]), size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        slots = mix(shingles) % self.slots
        return np.min([self.shifts[slots[i : i + 2048]].min(axis=0) for i in range(0, len(slots), 2048)], axis=0)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; the band's number is part of it."""
        parts = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in parts.T:
            keys = mix(keys * np.uint64(31) + row)
        return keys


def shingle_set(hasher: WordHasher, text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words``-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    hashes = hasher.words(text.lower())
    return np.unique(windows(hashes, min(words, len(hashes))))


def _prints(words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, minhash = WordHasher(), CirculantMinHash(bands, rows)
        for batch in slices(batches, "text"):
            sizes, sets, keys = [], [], []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(hasher, text or b"", words)
                sizes.append(len(shingles))
                # Two independent sums over the set, 128 bits in all, stand for the whole set.
                with np.errstate(over="ignore"):
                    sets.append(np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BF03635)).sum()], np.uint64).tobytes())
                keys.append(minhash.band_keys(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, "text"):
            sets = [shingle_set(hasher, text or b"", words).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(sets, pa.binary())], ["doc_id", "area", "tiles", "shingles"])

    return run


def linked_sets(ids: list[int], sets: list[np.ndarray], percent: int, dense: int = 16) -> dict[int, int]:
    """Each id's smallest linked id, where sets link at 100 * intersection >= percent * union.

    Intersections are counted over the shingles that two sets share: rare ones
    pair by pair, those in over ``dense`` sets by a 0/1 matrix product.
    """
    parent: dict[int, int] = {i: i for i in ids}
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    counts = np.diff(np.r_[starts, len(flat)])
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for n in range(2, dense + 1):
        if len(at := starts[counts == n]):
            members = owner[at[:, None] + np.arange(n)]
            for i in range(n):
                for j in range(i + 1, n):
                    shared += np.bincount(members[:, i] * len(sets) + members[:, j], minlength=shared.size).reshape(shared.shape)
    common = np.flatnonzero(counts > dense)
    for k in range(0, len(common), 4096):
        some = common[k : k + 4096]
        column = np.repeat(np.arange(len(some)), counts[some])
        rows = np.concatenate([owner[starts[c] : starts[c] + counts[c]] for c in some])
        has = np.zeros((len(sets), len(some)), np.float32)
        has[rows, column] = 1
        shared += np.triu(has @ has.T, 1)
    both = shared.astype(np.int64)
    a, b = np.nonzero(100 * both >= percent * np.maximum(sizes[:, None] + sizes[None, :] - both, 1))
    for i, j in zip(a.tolist(), b.tolist()):
        union(parent, ids[i], ids[j])
    return {i: find(parent, i) for i in ids}


def _links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the sets of each (area, i, j) of a task sorted by them; yields (a, b, area, tiles) forest links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                pairs = [(a, b) for a, b in linked_sets(ids, sets, percent).items() if a != b]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64()), pa.array([key[3]] * len(pairs), pa.int64())], ["a", "b", "tiles"])

        for batch in batches:
            columns = batch.to_pydict()
            for doc, shingles, *at in zip(columns["doc_id"], columns["shingles"], columns["area"], columns["i"], columns["j"], columns["tiles"]):
                if at != key:
                    yield from links()
                    key, ids, sets = at, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield from links()

    return run


def near_copies(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 48, rows: int = 6, tile_docs: int = 512, tile_shingles: int = 1_000_000
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id: long, text: string).

    Two documents link when 100 * intersection >= ``percent`` * union of their
    distinct ``words``-word shingles. ``component_id`` is the smallest doc_id
    reachable over links, ``kept`` marks the documents that carry it. With 48
    bands of 6 rows, a link at exactly 0.8 escapes banding once in two million.

    Documents with equal sets are one candidate. Candidates that share a band
    key, directly or over others, form an area; only texts in areas are read
    again. An area is cut into tiles by a hash of doc_id, and each pair of
    tiles is compared in one task, which returns a forest of links, never all
    pairs. Task memory is bounded by two tiles.

    Null and blank texts have no shingles and link with nothing. A null
    doc_id gives a row without component_id, with kept false. Rows that repeat
    a doc_id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = staged(docs.mapInArrow(_prints(words, bands, rows), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "prints")
    usable = prints.where("n_shingles > 0 and doc_id is not null")
    unique = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    unique = staged(unique, "unique")
    keys = unique.select("first_id", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("first_id").alias("leader"), F.max("first_id").alias("last")).where("leader != last")
    areas = components(keys.join(leaders, "key").where("first_id != leader").select(F.col("first_id").alias("a"), F.col("leader").alias("b")).distinct())
    areas = areas.union(areas.select("root", "root").distinct())
    members = areas.join(unique.select(F.col("first_id").alias("node"), "n"), "node")
    sizes = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / tile_docs), F.ceil(F.sum("n") / tile_shingles)).alias("tiles"))
    members = members.select("node", "root").distinct().join(sizes, "root").select(F.col("node").alias("doc_id"), F.col("root").alias("area"), "tiles")

    sets = docs.join(members, "doc_id").select("doc_id", "text", "area", "tiles").mapInArrow(_sets(words), "doc_id long, area long, tiles long, shingles binary")
    tile = F.pmod(F.xxhash64("doc_id"), "tiles")
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.struct(F.least(t, tile).alias("i"), F.greatest(t, tile).alias("j")))
    paired = sets.select("*", F.explode(others).alias("p")).select("doc_id", "area", "tiles", "shingles", "p.i", "p.j")
    links = paired.repartition("area", "i", "j").sortWithinPartitions("area", "i", "j").mapInArrow(_links(percent), "a long, b long, tiles long")
    links = staged(links, "verified")
    # An area of one tile is settled by its task; links of larger areas meet over all their tasks.
    roots = links.where("tiles = 1").select(F.col("a").alias("first_id"), F.col("b").alias("root"))
    roots = roots.union(components(links.where("tiles > 1"))).distinct()

    groups = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")).join(roots, "first_id", "left")
    groups = groups.select("set_key", F.coalesce("root", "first_id").alias("component_id"))
    found = prints.drop("bands").join(groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
