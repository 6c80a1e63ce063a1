"""Wholesale customer spend: profiling, outlier removal and the comparisons behind the segment study.

Every job reads ``customer_spend`` and keeps the spend in six BIGINT columns.
Logged spend drops a row when any of its six values is NULL or not positive,
because the logarithm is undefined there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.ordering import renumber_rows
from larkspur.operators.profile import (
    approx_quantile_table,
    correlation_matrix,
    describe,
    exact_quantiles,
    kernel_density,
    pair_density,
    quantile_table,
    repeat_outliers,
    to_long,
    tukey_outliers,
)
from larkspur.tables import SPEND_COLUMNS, read_table

# Probabilities reported by the percentile tables.
PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# 0-based positions, in customer_id order, of the three customers tracked against the population.
TRACKED_POSITIONS = [106, 289, 392]

COLS = SPEND_COLUMNS
_COLS_SQL = ", ".join(COLS)


def spend(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_spend")


def logged_spend(df: DataFrame) -> DataFrame:
    """Rows with all six spends positive, each replaced by its natural log."""
    keep = F.lit(True)
    for c in COLS:
        keep = keep & F.col(c).isNotNull() & (F.col(c) > 0)
    return df.filter(keep).select("customer_id", "channel", *[F.log(F.col(c).cast("double")).alias(c) for c in COLS])


def spend_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each spend column."""
    return describe(spend(spark, folder), COLS)


def _unpivot_sql(expr: str = "{c}", where: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({expr.format(c=c)} AS DOUBLE) AS v FROM customer_spend {where.format(c=c)}"
        for c in COLS
    )


SPEND_DESCRIBE_SQL = f"""
WITH l AS ({_unpivot_sql()})
SELECT column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name
"""


def spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, linearly interpolated percentiles of each spend column at ``PROBS``."""
    return quantile_table(spend(spark, folder), COLS, PROBS)


SPEND_QUANTILES_SQL = f"WITH l AS ({_unpivot_sql()})\n" + "\nUNION ALL\n".join(
    f"SELECT column_name, CAST({p} AS DOUBLE) AS prob, quantile_cont(v, {p}) AS value FROM l GROUP BY column_name"
    for p in PROBS
)


def spend_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of each spend column from one sketch pass, rank error at most n / 10,000."""
    return approx_quantile_table(spend(spark, folder), COLS, PROBS, accuracy=10_000)


def spend_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of spend columns, over rows where both exist."""
    return correlation_matrix(spend(spark, folder), COLS)


SPEND_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({b}, {a}) AS n,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM customer_spend"""
    for a in COLS
    for b in COLS
)


def spend_log_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of each logged spend column on 100 grid points."""
    df = spend(spark, folder)
    long = df.select(
        *[F.when(F.col(c) > 0, F.log(F.col(c).cast("double"))).alias(c) for c in COLS]
    ).unpivot([], COLS, "column_name", "value")
    return kernel_density(long.filter(F.col("value").isNotNull()), "column_name", "value", 100)


SPEND_LOG_DENSITY_SQL = f"""
WITH l AS ({_unpivot_sql("ln({c})", "WHERE {c} > 0")}),
s AS (SELECT column_name, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM l GROUP BY column_name HAVING count(*) >= 2 AND stddev_samp(v) * pow(count(*), -0.2) > 0),
g AS (SELECT column_name, n, h, i AS grid_index, lo + i * (hi - lo) / 99.0 AS x FROM s, range(100) t(i))
SELECT g.column_name, CAST(g.grid_index AS INTEGER) AS grid_index, g.x,
       sum(exp(-0.5 * ((g.x - l.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN l ON g.column_name = l.column_name
GROUP BY g.column_name, g.grid_index, g.x, g.n, g.h
"""


def spend_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Counts on a 20 x 20 grid for each pair of logged spend columns."""
    df = spend(spark, folder)
    logs = df.select(*[F.when(F.col(c) > 0, F.log(F.col(c).cast("double"))).alias(c) for c in COLS])
    out = pair_density(logs, COLS, 20)
    return out.select("column_a", "column_b", F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), F.col("n").cast("bigint"))


def _bin_sql(c: str) -> str:
    return (
        f"CASE WHEN {c}_hi = {c}_lo THEN 1 ELSE "
        f"least(greatest(CAST(floor((ln({c}) - {c}_lo) / (({c}_hi - {c}_lo) / 20.0)) AS INTEGER) + 1, 1), 20) END"
    )


SPEND_PAIR_DENSITY_SQL = f"""
WITH e AS (SELECT {', '.join(f'min(CASE WHEN {c} > 0 THEN ln({c}) END) AS {c}_lo, max(CASE WHEN {c} > 0 THEN ln({c}) END) AS {c}_hi' for c in COLS)}
           FROM customer_spend),
b AS (SELECT {', '.join(f'CASE WHEN {c} > 0 THEN {_bin_sql(c)} END AS {c}' for c in COLS)} FROM customer_spend, e)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS bin_a, {b} AS bin_b, count(*) AS n FROM b "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
    for i, a in enumerate(COLS)
    for b in COLS[i + 1:]
)


def spend_tukey_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and feature pairs whose logged spend lies strictly outside the feature's Tukey fences."""
    return tukey_outliers(logged_spend(spend(spark, folder)), "customer_id", COLS, 1.5)


_LOGGED_SQL = (
    f"SELECT customer_id, channel, {', '.join(f'ln({c}) AS {c}' for c in COLS)} FROM customer_spend WHERE "
    + " AND ".join(f"{c} > 0" for c in COLS)
)

SPEND_TUKEY_OUTLIERS_SQL = f"""
WITH k AS ({_LOGGED_SQL}),
l AS ({' UNION ALL '.join(f"SELECT customer_id, '{c}' AS feature, {c} AS v FROM k" for c in COLS)}),
q AS (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY feature),
f AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.customer_id, l.feature, l.v AS log_value, f.lo AS fence_lo, f.hi AS fence_hi
FROM l JOIN f USING (feature) WHERE l.v < f.lo OR l.v > f.hi
"""


def repeat_outlier_ids(logged: DataFrame) -> DataFrame:
    """Customers flagged on two or more features: ``customer_id, n_features, features``."""
    return repeat_outliers(tukey_outliers(logged, "customer_id", COLS, 1.5), "customer_id", COLS, 2)


def spend_repeat_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that are Tukey outliers on two or more features, most flags first."""
    rep = repeat_outlier_ids(logged_spend(spend(spark, folder)))
    ranked = renumber_rows(rep, [("n_features", False), "customer_id"], "_pos")
    return ranked.select("customer_id", "n_features", "features", (F.col("_pos") + 1).cast("int").alias("rank"))


SPEND_REPEAT_OUTLIERS_SQL = f"""
WITH t AS ({SPEND_TUKEY_OUTLIERS_SQL}),
r AS (SELECT customer_id, CAST(count(DISTINCT feature) AS INTEGER) AS n_features,
             list(feature ORDER BY list_position({COLS}, feature)) AS features
      FROM t GROUP BY customer_id HAVING count(DISTINCT feature) >= 2)
SELECT customer_id, n_features, features,
       CAST(row_number() OVER (ORDER BY n_features DESC, customer_id) AS INTEGER) AS rank FROM r
"""


def outlier_free(logged: DataFrame) -> DataFrame:
    """Logged rows minus the repeat outliers (an anti join on the id)."""
    return logged.join(repeat_outlier_ids(logged).select("customer_id"), "customer_id", "left_anti")


def spend_outlier_free(spark: SparkSession, folder: str) -> DataFrame:
    """Logged spend without repeat outliers, with a gap-free position in customer_id order."""
    kept = outlier_free(logged_spend(spend(spark, folder)))
    return renumber_rows(kept, ["customer_id"], "position").select("customer_id", "channel", "position", *COLS)


SPEND_OUTLIER_FREE_SQL = f"""
WITH k AS ({_LOGGED_SQL}), r AS ({SPEND_REPEAT_OUTLIERS_SQL})
SELECT customer_id, channel, row_number() OVER (ORDER BY customer_id) - 1 AS position, {_COLS_SQL}
FROM k WHERE customer_id NOT IN (SELECT customer_id FROM r)
"""


def tracked_customers(customers: DataFrame, positions: Sequence[int]) -> DataFrame:
    """The customers at ``positions`` in customer_id order, counted on from the start past the end."""
    n = customers.count()
    wanted = sorted({p % n for p in positions}) if n else []
    return renumber_rows(customers, ["customer_id"], "position", n=n).filter(F.col("position").isin(wanted))


def spend_vs_population(spark: SparkSession, folder: str, positions=TRACKED_POSITIONS) -> DataFrame:
    """Three tracked customers' spends beside each column's mean and median over all rows."""
    df = spend(spark, folder)
    tracked = tracked_customers(df, positions)
    tracked_long = to_long(tracked, ["position", "customer_id"], COLS, "feature", "value")
    means = to_long(df, [], COLS, "feature", "value").groupBy("feature").agg(F.avg("value").alias("mean"))
    medians = exact_quantiles(to_long(df, [], COLS, "feature", "value"), "feature", "value", [0.5]).select(
        "feature", F.col("value").alias("median")
    )
    stats = means.join(medians, "feature", "left")
    return tracked_long.join(F.broadcast(stats), "feature", "left").select(
        F.col("position").cast("int"),
        "customer_id",
        "feature",
        "value",
        "mean",
        "median",
        (F.col("value") - F.col("mean")).alias("diff_mean"),
        (F.col("value") - F.col("median")).alias("diff_median"),
        (F.col("value") > F.col("median")).alias("above_median"),
    )


SPEND_VS_POPULATION_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM customer_spend),
p AS (SELECT DISTINCT pos % n AS pos FROM n, (SELECT unnest({TRACKED_POSITIONS}) AS pos) WHERE n > 0),
r AS (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS position FROM customer_spend),
t AS (SELECT r.* FROM r JOIN p ON r.position = p.pos),
l AS ({_unpivot_sql().replace("AS column_name", "AS feature")}),
s AS (SELECT feature, avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM l GROUP BY feature),
tl AS ({' UNION ALL '.join(f"SELECT position, customer_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM t" for c in COLS)})
SELECT CAST(tl.position AS INTEGER) AS position, tl.customer_id, tl.feature, tl.value, s.mean, s.median,
       tl.value - s.mean AS diff_mean, tl.value - s.median AS diff_median, tl.value > s.median AS above_median
FROM tl LEFT JOIN s USING (feature)
"""
