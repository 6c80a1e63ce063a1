"""Order-dependent operators that stay distributed: gap-free renumbering, exact-size splits and samples."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions.columns import HASH_RANGE, seeded_hash


OrderKey = str | tuple[str, bool]


def _order_specs(order: Sequence[OrderKey]) -> list[tuple[str, bool]]:
    return [(o, True) if isinstance(o, str) else (o[0], bool(o[1])) for o in order]


def _sort_cols(specs: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in specs]


# Sampled rows per bucket when choosing bucket boundaries.
SAMPLE_PER_BUCKET = 64


def order_buckets(df: DataFrame, order: Sequence[OrderKey], parts: int, seed: int = 0, n: int | None = None) -> Column:
    """A deterministic 0-based bucket of each row, non-decreasing in ``order``, about n / parts rows each.

    Boundaries are rows of a seeded sample of at most ``SAMPLE_PER_BUCKET``
    rows per bucket (a bounded, model-sized collect). They travel as one
    constant array in which each row looks up its bucket by binary search, so
    the plan is as long for thousands of buckets as for eight. Unlike reading
    ``spark_partition_id()`` after a range repartition, every branch of a plan
    computes the same bucket for a row, because nothing is resampled. Rows
    equal in ``order`` share a bucket; the order columns must be non-NULL.
    """
    specs = _order_specs(order)
    n = df.count() if n is None else n
    if n == 0 or parts <= 1:
        return F.lit(0)
    frac = min(1.0, 2.0 * SAMPLE_PER_BUCKET * parts / n)
    keys = df.select(*[F.col(c).alias(f"k{i}") for i, (c, _) in enumerate(specs)])
    drawn = keys.sample(False, frac, seed).orderBy(*_sort_cols([(f"k{i}", asc) for i, (_, asc) in enumerate(specs)]))
    # written as JSON by Spark and read back by it, whatever the types of the order columns
    sample = [r[0] for r in drawn.select(F.to_json(F.struct(*keys.columns))).collect()]
    if not sample:
        return F.lit(0)
    bounds = list(dict.fromkeys(sample[len(sample) * i // parts] for i in range(1, parts)))
    array = F.from_json(F.lit(f"[{','.join(bounds)}]"), T.ArrayType(keys.schema))

    def after(bound: Column) -> Column:
        expr = F.lit(False)
        for i, (c, asc) in reversed(list(enumerate(specs))):
            value = bound[f"k{i}"]
            expr = (F.col(c) > value if asc else F.col(c) < value) | ((F.col(c) == value) & expr)
        return expr

    def halve(span: Column, _: Column) -> Column:
        low, high = span["low"], span["high"]
        middle = F.shiftright(low + high, 1)
        beyond = after(F.get(array, middle))
        return (
            F.when(low >= high, span)
            .when(beyond, F.struct((middle + 1).alias("low"), high.alias("high")))
            .otherwise(F.struct(low.alias("low"), middle.alias("high")))
        )

    whole = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    steps = F.sequence(F.lit(1), F.lit(len(bounds).bit_length()))
    return F.aggregate(steps, whole, halve, lambda span: span["low"])


def hash_buckets(hashed: str, parts: int) -> Column:
    """``parts`` 0-based buckets of equal width over a ``seeded_hash`` column, non-decreasing in it."""
    return F.least(F.floor(F.col(hashed) / F.lit(HASH_RANGE) * parts), F.lit(parts - 1)).cast("int")


def renumber_rows(
    df: DataFrame, order: Sequence[OrderKey], name: str = "position", n: int | None = None, hashed: bool = False
) -> DataFrame:
    """Add a 0-based, gap-free ``name`` in ``order`` without a one-partition window.

    ``order`` lists column names, or (name, ascending) pairs; it must be total
    (end in a unique key) and non-NULL. Rows are split into ordered buckets
    (``order_buckets``), numbered within their bucket, and shifted by the sizes
    of the buckets before it; the offsets table has one row per bucket.
    ``n``, the row count when already known, saves a counting pass. With
    ``hashed`` the first order column is a ``seeded_hash``, ascending, that gives
    the bucket by itself, without a sample.
    """
    specs = _order_specs(order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = df.withColumn("_b", hash_buckets(specs[0][0], parts) if hashed else order_buckets(df, specs, parts, n=n))
    local = base.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy(*_sort_cols(specs))) - 1)
    sizes = base.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_b")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_b", "_local", "_off")
    )


def running_before(
    rows: DataFrame, key: str, order: str | Sequence[OrderKey], value: str,
    total: Callable[[Column], Column] = F.sum, add: Callable[[Column, Column], Column] = operator.add, none: object = 0,
) -> DataFrame:
    """Add ``_before``: the ``total`` of ``value`` over rows of the same ``key`` earlier in ``order``, ``none`` for the first.

    ``add`` joins two totals.
    """
    return running_totals(rows, key, order, {"_before": (value, total, add, none)})


def running_totals(rows: DataFrame, key: str, order: str | Sequence[OrderKey], totals: Mapping[str, tuple], hashed: bool = False) -> DataFrame:
    """Several ``running_before`` in one pass: ``totals`` has the arguments from ``value`` on by name of the new column.

    (key, order) must be unique and non-NULL. Rows are
    bucketed on (key, order) so a key holding most of the rows still spreads over
    many tasks; each bucket totals its own rows, and the total of earlier buckets
    of the same key is added from an offsets table of at most (buckets x keys) rows.
    With ``hashed`` the first order column is a ``seeded_hash``, ascending, that gives
    the bucket by itself, without a sample or a lookup; keys must be few then.
    """
    specs = _order_specs([order] if isinstance(order, str) else order)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = rows.withColumn("_b", hash_buckets(specs[0][0], parts) if hashed else order_buckets(rows, [key, *specs], parts))
    wanted = [(name, *given, *(F.sum, operator.add, 0)[len(given) - 1 :]) for name, given in totals.items()]

    def earlier(column: str, window: WindowSpec, total: Callable[[Column], Column], none: object) -> Column:
        return F.coalesce(total(F.col(column)).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(none))

    within = Window.partitionBy("_b", key).orderBy(*_sort_cols(specs))
    local = base.select("*", *[earlier(value, within, total, none).alias(f"_local{i}") for i, (_, value, total, _, none) in enumerate(wanted)])
    sums = base.groupBy("_b", key).agg(*[total(F.col(value)).alias(f"_part{i}") for i, (_, value, total, _, _) in enumerate(wanted)])
    across = Window.partitionBy(key).orderBy("_b")
    offsets = sums.select(
        F.col("_b").alias("_ob"), F.col(key).alias("_okey"),
        *[earlier(f"_part{i}", across, total, none).alias(f"_off{i}") for i, (_, _, total, _, none) in enumerate(wanted)],
    )
    joined = local.join(offsets, (F.col("_b") == F.col("_ob")) & (F.col(key) == F.col("_okey")))
    return joined.select(*rows.columns, *[add(F.col(f"_off{i}"), F.col(f"_local{i}")).alias(name) for i, (name, _, _, add, _) in enumerate(wanted)])


def running_counts(counts: DataFrame, key: str, order: str | Sequence[OrderKey], count: str = "_cnt") -> DataFrame:
    """Add ``_before``: the sum of the whole numbers ``count`` over rows of the same ``key`` earlier in ``order``."""
    return running_before(counts, key, order, count).withColumn("_before", F.col("_before").cast("bigint"))


def exact_split(df: DataFrame, key: str, seed: int, test_share: float, name: str = "split") -> DataFrame:
    """Mark exactly ``ceil(test_share * n)`` rows 'test' and the rest 'train'.

    Rows are ranked by a seeded hash of ``key`` (ties by the key), so the
    split depends only on the seed and the keys, not on layout or order.
    """
    n = df.count()
    ranked = renumber_rows(df.withColumn("_h", seeded_hash(seed, key)), ["_h", key], "_rank", hashed=True)
    n_test = _ceil(n * test_share)
    return ranked.withColumn(name, F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_h", "_rank")


def _ceil(x: float) -> int:
    i = int(x)
    # guard against 0.2 * n landing a hair above an integer in binary floating point
    if abs(x - round(x)) < 1e-9:
        return int(round(x))
    return i + 1 if x > i else i


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` via gap-free positions (no single-task global limit)."""
    return renumber_rows(df, order, "_pos").filter(F.col("_pos") < n).drop("_pos")


def sample_per_group(df: DataFrame, keys: Sequence[str], ident: Sequence[str], n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows of each group of ``keys`` holding more than ``n``, uniformly without replacement.

    Each row gets a seeded hash of its identity; the ``n`` smallest hashes of a
    group win. ``WindowGroupLimit`` keeps only ``n`` candidates per group in
    each map task before the shuffle, so a huge group never sits whole in one
    task. Groups with ``n`` or fewer rows give nothing.
    """
    h = seeded_hash(seed, *ident)
    w = Window.partitionBy(*keys).orderBy(F.col("_h"), *[F.col(c) for c in ident])
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") > n)
    picked = df.withColumn("_h", h).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return picked.join(sizes, list(keys), "left_semi").drop("_h", "_r")


def cumulative_weight(df: DataFrame, order: Sequence[str], col: str, name: str = "cumulative") -> DataFrame:
    """Add ``name``: the running total of ``col`` in ``order`` over the whole table.

    ``order`` must be total and non-NULL. The total of earlier rows comes from
    ``running_before`` on range buckets, so no window holds the whole table in
    one partition.
    """
    keyed = df.withColumn("_all", F.lit(0)).withColumn("_w", F.coalesce(F.col(col).cast("double"), F.lit(0.0)))
    out = running_before(keyed, "_all", list(order), "_w", none=0.0)
    return out.withColumn(name, F.col("_before") + F.col("_w")).drop("_all", "_w", "_before")
