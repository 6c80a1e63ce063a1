"""Column profiling: exact and approximate quantiles, summaries, correlations, densities, fences.

Every operator here is one or two Spark jobs whose only driver-side results are
model-sized (a handful of numbers per column). Exact quantiles never gather a
column in one task: values are counted, range-partitioned, and ranked with
per-partition offsets, so the work spreads over the cluster however the values
are distributed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ordering import running_counts

# Broadcasting the rank targets is safe while their row count stays below this.
MAX_BROADCAST_TARGETS = 200_000


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column, the values cast to double (an ``Expand``, no shuffle)."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name, value
    )


def exact_quantiles(long: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact percentiles per ``key`` with linear interpolation between order statistics.

    For the ``n`` non-NULL values of a key sorted as v0..v(n-1), the result at
    ``p`` is ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])`` with
    ``h = p * (n - 1)``. Keys with no value give no rows.

    Values are first counted per (key, value), which map-side aggregation
    shrinks when values repeat. Each distinct value then gets the count of
    smaller values (``running_counts``), and the two order statistics each
    target needs are found with a broadcast hash join on the key and a rank
    range; the targets table has (keys x probabilities x 2) rows.
    """
    probs = [float(p) for p in probs]
    counts = (
        long.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ranked = running_counts(counts, key, [value])
    sizes = counts.groupBy(key).agg(F.sum("_cnt").alias("_n"))
    h = F.col("prob") * (F.col("_n") - 1)
    targets = (
        sizes.select(key, "_n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("prob"))
        .withColumn("_h", h)
        .withColumn("_frac", F.col("_h") - F.floor("_h"))
        .select(
            key,
            "prob",
            "_frac",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("_end"), F.floor("_h").cast("bigint").alias("_rank")),
                    F.struct(F.lit(1).alias("_end"), F.ceil("_h").cast("bigint").alias("_rank")),
                )
            ).alias("_t"),
        )
        .select(F.col(key).alias("_tkey"), "prob", "_frac", "_t._end", "_t._rank")
    )
    n_targets = sizes.count() * len(probs) * 2
    side = F.broadcast(targets) if n_targets <= MAX_BROADCAST_TARGETS else targets
    cond = (
        (F.col(key) == F.col("_tkey"))
        & (F.col("_rank") >= F.col("_before"))
        & (F.col("_rank") < F.col("_before") + F.col("_cnt"))
    )
    hit = ranked.join(side, cond).select(F.col("_tkey").alias(key), "prob", "_frac", "_end", F.col(value).alias("_v"))
    agg = hit.groupBy(key, "prob").agg(
        F.max(F.when(F.col("_end") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_end") == 1, F.col("_v"))).alias("_hi"),
        F.first("_frac").alias("_frac"),
    )
    return agg.select(key, "prob", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(value))


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact percentiles of each column: ``column_name, prob, value``; an all-NULL column gives NULL."""
    long = to_long(df, [], cols, "column_name", "value")
    q = exact_quantiles(long, "column_name", "value", probs)
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, float(p)) for c in cols for p in probs], "column_name string, prob double"
    )
    return grid.join(F.broadcast(q), ["column_name", "prob"], "left").select("column_name", "prob", "value")


def approx_quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles of each column: rank error at most ``n / accuracy``.

    One aggregation pass with mergeable sketches; the sketch size depends on
    ``accuracy``, not on the table, so it suits any table size.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols]
    row = df.agg(*aggs)
    parts = [
        row.select(
            F.lit(c).alias("column_name"),
            F.posexplode(F.col(c)).alias("_i", "value"),
        ).select("column_name", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("prob"), "value")
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column over non-NULL values: n, mean, sample sd, min, exact quartiles, max.

    The moments come from one aggregation pass (partial aggregates merged
    after the shuffle); the quartiles from ``exact_quantiles``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    moments = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("sd"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")
    q = quantile_table(df, cols, [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("p75"),
    )
    return moments.join(q, "column_name", "left").select(
        "column_name", F.col("n").cast("bigint").alias("n"), "mean", "sd", "min", "p25", "p50", "p75", "max"
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are non-NULL, in one aggregation pass.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows with a NULL on either
    side; ``try_divide`` turns a zero sum of squares into NULL.
    """
    aggs = []
    pairs = [(a, b) for a in cols for b in cols]
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n = F.col(f"n{i}")
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when((n >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0), F.col(f"sxy{i}") / denom)
        rows.append(
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                n.cast("bigint").alias("n"),
                r.alias("r"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def kernel_density(values: DataFrame, key: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per ``key`` on ``points`` grid points from its minimum to maximum.

    Bandwidth ``h = s * n^(-1/5)`` (sample sd). Values are first counted per
    distinct value, then each distinct value adds its weighted kernel to every
    grid point through an in-stage ``explode`` of the grid index, and the
    partial aggregation folds that to ``points`` rows per key in each task.
    Keys with fewer than two values or ``h = 0`` give no rows.
    """
    stats = (
        values.groupBy(key)
        .agg(
            F.count(value).alias("_n"),
            F.stddev_samp(value).alias("_s"),
            F.min(value).alias("_lo"),
            F.max(value).alias("_hi"),
        )
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .filter((F.col("_n") >= 2) & (F.col("_h") > 0))
    )
    distinct = values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_w"))
    step = F.when(F.lit(points) > 1, (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)).otherwise(F.lit(0.0))
    grid_x = F.col("_lo") + F.col("grid_index") * step
    joined = distinct.join(F.broadcast(stats), key).select(
        key, value, "_w", "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    )
    z = (grid_x - F.col(value)) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (
        joined.withColumn("x", grid_x)
        .groupBy(key, "grid_index", "x", "_n", "_h")
        .agg(F.sum(kernel).alias("_k"))
        .select(key, F.col("grid_index").cast("int"), "x", (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))
    )


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins of [lo, hi], the last one closed; a constant column gives 1."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    b = F.floor((x - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1
    return F.when(x.isNotNull(), F.least(F.greatest(b, F.lit(1)), F.lit(bins)))


def column_extents(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column from one aggregation; a model-sized dict."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Row counts per 2-D cell for each unordered column pair, over rows where both are non-NULL.

    Each axis splits [min, max] of its column into ``bins`` equal bins. The
    extents are one aggregation; every row then emits its (pair, cell) keys in
    the same stage and a count with map-side combining finishes the job.
    """
    ext = column_extents(df, cols)
    binned = df.select(*[equal_width_bin(F.col(c).cast("double"), *ext[c], bins).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = binned.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                    for a, b in pairs
                ]
            )
        ).alias("c")
    ).select("c.*")
    return (
        cells.filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("column_a", "column_b", "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 25) -> DataFrame:
    """Equal-width histogram of each column from its minimum to maximum, empty bins as 0.

    Bin b spans [lo + (b-1)w, lo + bw), the last one also holding the maximum;
    a constant column uses the range [lo - 0.5, lo + 0.5]. One aggregation
    gives the extents, one counting pass the counts; the bin grid (``bins``
    rows per column) fills the empty bins.
    """
    ext = column_extents(df, cols)
    ranges = {}
    for c, (lo, hi) in ext.items():
        if lo is None:
            continue
        ranges[c] = (lo - 0.5, lo + 0.5) if hi == lo else (lo, hi)

    def bin_of(c: str) -> Column:
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        b = F.floor((x - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1
        # least and greatest skip NULLs, so a missing value must be kept out explicitly
        return F.when(x.isNotNull(), F.least(F.greatest(b, F.lit(1)), F.lit(bins))).alias(c)

    kept = [c for c in cols if c in ranges]
    spark = df.sparkSession
    rows = []
    for c in kept:
        lo, hi = ranges[c]
        width = (hi - lo) / bins
        for b in range(1, bins + 1):
            rows.append((c, b, lo + (b - 1) * width, lo + b * width if b < bins else hi))
    grid = spark.createDataFrame(rows, "column_name string, bin int, bin_lo double, bin_hi double")
    if not kept:
        return grid.withColumn("n", F.lit(0).cast("bigint"))
    counts = (
        df.select(*[bin_of(c) for c in kept])
        .unpivot([], kept, "column_name", "bin")
        .filter(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def tukey_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    """Per column: (Q1 - k*IQR, Q3 + k*IQR) from exact quartiles; a model-sized dict."""
    q = quantile_table(df, cols, [0.25, 0.75]).collect()
    quart = {(r["column_name"], r["prob"]): r["value"] for r in q}
    out = {}
    for c in cols:
        q1, q3 = quart.get((c, 0.25)), quart.get((c, 0.75))
        if q1 is None or q3 is None:
            continue
        iqr = q3 - q1
        out[c] = (q1 - k * iqr, q3 + k * iqr)
    return out


def tukey_outliers(df: DataFrame, id_col: str, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """(id, feature) pairs strictly outside the feature's Tukey fences; NULLs are never flagged."""
    fences = tukey_fences(df, cols, k)
    flags = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(c).cast("double").alias("log_value"),
            F.lit(fences[c][0]).alias("fence_lo"),
            F.lit(fences[c][1]).alias("fence_hi"),
        )
        for c in cols
        if c in fences
    ]
    return (
        df.select(id_col, F.explode(F.array(*flags)).alias("f"))
        .select(id_col, "f.*")
        .filter((F.col("log_value") < F.col("fence_lo")) | (F.col("log_value") > F.col("fence_hi")))
    )


def repeat_outliers(flags: DataFrame, id_col: str, order: Sequence[str], min_features: int = 2) -> DataFrame:
    """Ids flagged on at least ``min_features`` distinct features, with the features in ``order``.

    A row has at most ``len(order)`` flags, so the per-id list is bounded.
    """
    idx = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("feature"))
    return (
        flags.groupBy(id_col)
        .agg(
            F.count_distinct("feature").cast("int").alias("n_features"),
            F.array_sort(F.collect_set(F.struct(idx.alias("i"), F.col("feature").alias("f")))).alias("_fs"),
        )
        .filter(F.col("n_features") >= min_features)
        .select(id_col, "n_features", F.transform("_fs", lambda s: s["f"]).alias("features"))
    )
