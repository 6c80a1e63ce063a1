"""Intermediate tables in the cluster's shared work folder, and connected components over links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import work_dir

#: Spark's setting for deleting the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(table: DataFrame, name: str, path: str | None = None, **options: str) -> DataFrame:
    """``table`` written as Parquet to the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only. What was shuffled for the table is
    deleted once it is written, so that the steps of a job don't add up on disk.
    """
    spark = table.sparkSession
    path = path or work_dir(spark, name)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        table.write.options(**options).parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(table.schema).parquet(path)


def find(parent: dict[int, int], node: int) -> int:
    """The root of ``node``, halving the path on the way."""
    while (up := parent.setdefault(node, node)) != node:
        parent[node] = node = parent[up]
    return node


def union(parent: dict[int, int], a: int, b: int) -> None:
    """Join two sets under the smaller root."""
    a, b = find(parent, a), find(parent, b)
    if a != b:
        parent[max(a, b)] = min(a, b)


def _contract(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Links of a task replaced by (node, smallest node it reaches within the task), at most ``most`` links at a time."""
    parent: dict[int, int] = {}

    def flush() -> pa.RecordBatch:
        pairs = [(n, r) for n in list(parent) if (r := find(parent, n)) != n]
        parent.clear()
        return pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            union(parent, a, b)
        if len(parent) > most:
            yield flush()
    if parent:
        yield flush()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) that isn't its component's smallest node.

    Links first shrink to a forest within each task. Then rounds of large
    stars and small stars (each node hands its neighbours to the smallest node
    near it) run until nothing moves; every round is written out, so the plan
    stays one round long. No round gathers a component in one task: minima are
    pre-aggregated, and Spark can split the joins on a hot node.
    """
    edges = staged(links.select("a", "b").mapInArrow(_contract, "a long, b long").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = staged(small.select("e.a", "e.b").where("a != b").distinct(), "links")
