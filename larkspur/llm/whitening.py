"""Whitens vectors by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X stay distributed. A step maps a right vector v to y = Xv and
the unit vector u along y back to Xᵀu, in one pass over the rows whose sums of a
few numbers per dimension reach the driver. A left vector u has a number per
row, but it is always X times some coefficients; keeping those instead lets
every new vector be made orthogonal to all earlier ones on both sides. The
small bidiagonal matrix that relates both sides has the singular values of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.staging import staged

#: A vector that is a smaller share than this of all rows' length is a rounding error.
LEAST_SHARE = 1e-11


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors of ``size`` integers as rows."""
    return vectors.flatten().to_numpy().astype(np.int64, copy=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of equal length packed together, with their number and the sum of each dimension."""
    for batch in batches:
        vectors = batch.column(0)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            rows = matrix(vectors.filter(pa.array(sizes == size)), size) if size else np.empty((0, 0), np.int64)
            values = [[int(size)], [len(rows)], [rows.sum(axis=0)], [rows.tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()))], ["size", "n", "sums", "rows"])


@dataclass(frozen=True)
class Rows:
    """Distinct vectors of one length in packed blocks, with their number and the sum of each dimension."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean, exact up to one division."""
        return (rows * self.n - self.sums) / self.n

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of ``of(centred rows)``, a vector of fixed length: summed within tasks, then by place."""
        size, centred = len(self.sums), Rows(None, self.n, self.sums).centred

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [of(centred(np.frombuffer(rows, np.int64).reshape(-1, size))) for batch in batches for rows in batch.column(0).to_pylist()]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts[0]))), pa.array(np.sum(parts, axis=0))], ["place", "value"])

        rows = self.blocks.select("rows").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        return rows.sort_values("place")["value"].to_numpy()


@dataclass(frozen=True)
class Components:
    """Unit components as columns, by falling standard deviation, and each one's share of the variance."""

    vectors: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def orthogonal(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``v`` without its parts along the unit columns of ``to``; twice, against rounding."""
    for _ in range(2):
        v = v - to @ (to.T @ v)
    return v


def principal_components(rows: Rows, most: int, seed: int = 1) -> Components:
    """The ``most`` leading principal components of ``rows``; fewer if the rows span fewer dimensions.

    Steps end when there is one per dimension, or when the leading components
    have settled and as many steps from a new random direction have turned up
    no other, as they would where deviations are equal.
    """
    size, draw = len(rows.sums), np.random.default_rng(seed)
    trace = rows.total(lambda x: np.array([(x * x).sum()]))[0]
    least = LEAST_SHARE * np.sqrt(trace)
    right, left, columns, settled = np.empty((size, 0)), np.empty((size, 0)), [], 0
    if not trace:
        return Components(right, np.empty(0), np.empty(0))
    v, coupling = draw.standard_normal(size), np.empty(0)
    v /= np.linalg.norm(v)
    while True:
        # u = Xv without its parts along the earlier left vectors, of which all but the last are rounding errors.
        w = v - left @ coupling
        for attempt in range(3):
            found = rows.total(lambda x, w=w: np.r_[(x @ left).T @ (x @ w), (x @ w) @ (x @ w), x.T @ (x @ w)])
            along, length, back = found[: len(coupling)], np.sqrt(found[len(coupling)]), found[len(coupling) + 1 :]
            if attempt == 2 or np.abs(along).max(initial=0) <= 1e-14 * length:
                break
            w, coupling = w - left @ along, coupling + along
        if length <= least:
            # X takes v into what the left vectors cover already.
            length, w, back = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, back = w / length, back / length
        right, left = np.column_stack([right, v]), np.column_stack([left, w])
        columns.append(np.r_[coupling, length])
        small = np.column_stack([np.r_[c, np.zeros(len(columns) - len(c))] for c in columns])
        turned, deviations, turns = np.linalg.svd(small)
        v = orthogonal(back, right)
        beta = np.linalg.norm(v)
        if len(columns) == size:
            break
        done = len(columns) >= most and (beta * np.abs(turned[-1, :most]) <= 1e-14 * deviations[0]).all()
        if done and settled and len(columns) >= 2 * settled:
            break
        coupling = np.r_[np.zeros(len(columns) - 1), beta]
        if beta <= least or done and not settled:
            v, coupling = orthogonal(draw.standard_normal(size), right), np.zeros(len(columns))
        if done and not settled:
            settled = len(columns)
        v = orthogonal(v / np.linalg.norm(v), right)
        v /= np.linalg.norm(v)
    kept = deviations > LEAST_SHARE * deviations[0]
    kept[most:] = False
    return Components(right @ turns[kept].T, deviations[kept] / np.sqrt(rows.n), deviations[kept] ** 2 / trace)


SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whiten(models: dict[int, tuple[Rows, Components, float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                if size not in models or not len(models[size][1].deviations):
                    continue
                rows, found, error = models[size]
                some = batch.filter(pa.array(sizes == size))
                x = matrix(some.column(1), size)
                apart = x * rows.n - rows.sums
                squares = (apart.astype(np.float64) ** 2).sum(axis=1)
                k = len(found.deviations)
                columns = [
                    np.repeat(some.column(0).to_numpy(zero_copy_only=False), k),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    np.full(len(x) * k, rows.n),
                    np.repeat((apart * apart).sum(axis=1), k),
                    (rows.centred(x) @ found.vectors / found.deviations).ravel(),
                    np.tile(found.explained, len(x)),
                    np.full(len(x) * k, error),
                ]
                arrays = [pa.array(c) for c in columns]
                arrays[0] = some.column(0).take(pa.array(np.repeat(np.arange(len(x)), k)))
                arrays[3] = pa.array(columns[3], mask=np.repeat(squares >= 2.0**63, k))
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in SCHEMA.split(", ")])

    return run


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """A row per row of ``vectors`` (vec_id: long, vector: array<long>) and leading component, at most ``most``.

    Mean and components are those of the distinct vectors, ``n`` in number.
    ``whitened`` is the centred vector's part along the component over the
    component's standard deviation, ``explained`` the component's share of all
    variance, ``identity_error`` how far the covariance of the whitened
    distinct vectors is from the identity at most. ``deviation`` is n² times the
    squared distance from the mean, exactly; null where a long can't hold it.
    Vectors of each length are whitened by themselves. Those that don't differ
    from one another have no components and no rows, like null and empty ones;
    vectors hold no nulls. Null and repeated vec_ids keep their rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where("vector is not null")
    blocks = staged(vectors.select("vector").distinct().mapInArrow(_blocks, "size int, n long, sums array<long>, rows binary"), "vectors")
    sums = blocks.select("size", "n", F.posexplode("sums").alias("place", "value")).groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    models = {}
    # One number per length and dimension.
    for size, own in sums.toPandas().sort_values("place").groupby("size"):
        rows = Rows(blocks.where(F.col("size") == int(size)), int(own["n"].iloc[0]), own["value"].to_numpy(np.int64))
        found = principal_components(rows, most) if rows.n > 1 else Components(np.empty((size, 0)), np.empty(0), np.empty(0))
        k, error = len(found.deviations), 0.0
        if k:
            turn = found.vectors / found.deviations
            error = float(np.abs(rows.total(lambda x: ((x @ turn).T @ (x @ turn)).ravel()).reshape(k, k) / rows.n - np.eye(k)).max())
        models[size] = Rows(None, rows.n, rows.sums), found, error
    return vectors.mapInArrow(_whiten(models), SCHEMA)
