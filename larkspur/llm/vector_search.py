"""Exact search for the vectors with the greatest inner product, by one k-d tree per shard.

A tree splits its vectors at the median of their widest dimension and keeps
the tight bounding box of every node. A query visits nodes best first, by the
greatest inner product that a vector in the box could have, and stops when no
box can beat its k-th score so far. That score carries over from shard to
shard: a first pass searches one shard per query, and the rest starts from
what it found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import staged


class BoxTree:
    """A k-d tree over integer vectors; leaves hold at most ``leaf`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 64):
        order = np.arange(len(ids))
        self.spans, self.children, lows, highs, stack = [], [], [], [], [(0, len(ids), -1)]
        while stack:
            start, stop, above = stack.pop()
            rows = vectors[order[start:stop]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            node = len(self.spans)
            self.spans.append((start, stop))
            self.children.append([])
            lows.append(low)
            highs.append(high)
            if above >= 0:
                self.children[above].append(node)
            if stop - start > leaf and (high > low).any():
                half = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(rows[:, np.argmax(high - low)], half)]
                stack += [(start, start + half, node), (start + half, stop, node)]
        self.low, self.high = np.array(lows, np.float64), np.array(highs, np.float64)
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` (score, id) that reach ``floor``, best first, ties to smaller ids; ``own`` is left out."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        waiting, best = [(-bounds[0], 0)], []
        while waiting and -waiting[0][0] >= floor:
            _, node = heapq.heappop(waiting)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, stop = self.spans[node]
            scores = self.vectors[start:stop] @ query
            for i in np.flatnonzero(scores >= floor):
                if self.ids[start + i] != own:
                    best.append((int(scores[i]), -int(self.ids[start + i])))
            if len(best) >= k:
                best = heapq.nlargest(k, best)
                floor = max(floor, best[-1][0])
        return [(s, -i) for s, i in heapq.nlargest(k, best)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of a task lie by shard, its vectors before the queries sent to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, vectors, tree = None, [], [], None
        for whole in batches:
            edges = np.flatnonzero(np.diff(whole.column("shard").to_numpy()) | np.diff(whole.column("asks").to_numpy(zero_copy_only=False).astype(np.int8)))
            for start, stop in zip([0, *(edges + 1)], [*(edges + 1), whole.num_rows]):
                batch = whole.slice(start, stop - start)
                if batch.column("shard")[0].as_py() != shard:
                    shard, ids, vectors, tree = batch.column("shard")[0].as_py(), [], [], None
                if not batch.column("asks")[0].as_py():
                    ids.append(batch.column("vec_id").to_numpy())
                    vectors.append(_matrix(batch.column("vector")))
                    continue
                if tree is None:
                    if not ids:
                        continue
                    tree = BoxTree(np.concatenate(ids), np.concatenate(vectors))
                floors = batch.column("floor").to_numpy(zero_copy_only=False)
                found = [
                    (int(q), s, i)
                    for q, query, floor in zip(batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")).astype(np.float64), floors)
                    for s, i in tree.search(query, int(q), k, -np.inf if np.isnan(floor) else floor)
                ]
                yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in range(3)], ["query_id", "score", "vec_id"])

    return run


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` greatest inner products, ties to smaller vec_id.

    ``vectors`` and ``queries`` have vec_id (long) and vector (array of
    integers, small enough that products stay below 2**53). A query's own
    vec_id isn't a candidate, and only vectors of the query's length are. Rows
    with a null id, and vectors that are null, empty or hold a null take no part;
    of rows that repeat a vec_id, one with the least vector does. Other columns are ignored.

    Vectors are dealt by a hash of their id to shards of about ``shard_rows``.
    Every query is sent to every shard of its length and brings its k-th score
    of the first pass with it, which spares it the boxes that can't beat that
    score; vectors without any preferred direction leave few such boxes.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        table = table.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return table.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = staged(usable(vectors), "vectors"), staged(usable(queries), "queries")
    shards = -(-vectors.count() // shard_rows) or 1
    # Vectors of each length have shards of their own.
    before = F.size("vector").cast("long") * shards
    home = before + F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    stored = vectors.select(home.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(None).cast("double").alias("floor"))

    def search(asked: DataFrame) -> DataFrame:
        both = stored.union(asked.select("shard", F.lit(True), "vec_id", "vector", "floor"))
        return both.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(_search(k), "query_id long, score long, vec_id long")

    first = staged(search(queries.select("vec_id", "vector", home.alias("shard"), F.lit(None).cast("double").alias("floor"))), "first")
    found = first
    if shards > 1:
        floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
        others = queries.join(floors, F.col("vec_id") == F.col("query_id"), "left")
        others = others.select("vec_id", "vector", "floor", F.explode(F.sequence(before, before + (shards - 1))).alias("shard")).where(F.col("shard") != home)
        found = first.union(search(others))
    # At most k rows per query and shard; each partial list keeps k.
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("all"))
    ranked = best.select("query_id", F.posexplode(F.slice("all", 1, k)).alias("rank", "b"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
