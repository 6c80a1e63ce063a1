"""Numbering, running totals and exact splits over many buckets, against plain Python."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from larkspur.functions.columns import seeded_hash
from larkspur.operators.ordering import exact_split, hash_buckets, order_buckets, renumber_rows, running_before


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(n=3000):
    """Made-up rows: one name holds a third of them, names hold quotes and accents, days and sizes repeat."""
    draw = random.Random(3)
    names = ['"a", b', "é\\n", "", "z"]
    day = datetime.datetime(2024, 1, 1)
    sizes = [float("inf"), -0.5, 1e-9, 7.25]
    return [
        (i, "hot" if i % 3 == 0 else draw.choice(names), day + datetime.timedelta(microseconds=draw.randrange(500)), draw.choice(sizes))
        for i in range(n)
    ]


def test_numbers_follow_mixed_orders_of_any_type(spark, many_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, name string, at timestamp, size double").repartition(7)
    got = renumber_rows(df, ["name", ("at", False), "size", ("id", False)]).collect()
    want = sorted(rows, key=lambda r: (r[1].encode(), -r[2].timestamp(), r[3], -r[0]))
    assert [r["id"] for r in sorted(got, key=lambda r: r["position"])] == [r[0] for r in want]
    assert sorted(r["position"] for r in got) == list(range(len(rows)))


def test_buckets_are_even_and_their_plan_has_a_fixed_size(spark):
    df = spark.range(20_000).withColumn("v", F.xxhash64("id"))
    few, many = (df.select("v", order_buckets(df, ["v"], parts).alias("b")) for parts in (8, 1000))
    lengths = [len(d._jdf.queryExecution().analyzed().expressions().mkString().split("THEN")) for d in (few, many)]
    assert lengths[0] == lengths[1]
    rows = sorted(tuple(r) for r in many.collect())
    assert [b for _, b in rows] == sorted(b for _, b in rows)
    sizes = many.groupBy("b").count().agg(F.count("*"), F.max("count")).first()
    assert sizes[0] > 900 and sizes[1] < 100


def test_hashes_fill_their_buckets_evenly(spark):
    buckets = spark.range(10_000).select(seeded_hash(4, "id").alias("h")).select(hash_buckets("h", 20).alias("b"))
    sizes = {r["b"]: r["count"] for r in buckets.groupBy("b").count().collect()}
    assert sorted(sizes) == list(range(20)) and 400 < min(sizes.values()) and max(sizes.values()) < 600


def test_running_totals_within_a_hot_key(spark, many_partitions):
    rows = _rows()
    got = running_before(spark.createDataFrame(rows, "id long, name string, at timestamp, size double"), "name", "id", "id").collect()
    so_far: dict[str, int] = {}
    for r in sorted(got, key=lambda r: r["id"]):
        assert r["_before"] == so_far.get(r["name"], 0)
        so_far[r["name"]] = so_far.get(r["name"], 0) + r["id"]
    assert len(got) == len(rows)


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_splits_have_their_exact_size(spark, many_partitions, n):
    split = exact_split(spark.range(n), "id", 11, 0.2)
    sides = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sides.get("test", 0) == -(-n // 5) and sides.get("train", 0) == n - -(-n // 5)
