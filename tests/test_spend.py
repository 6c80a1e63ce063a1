"""Customer spend: profiling against DuckDB, and laws of the PCA, clusterers and silhouettes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators.profile import approx_quantile_table, exact_quantiles, tukey_outliers
from larkspur.plans import spend
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    (spend.spend_describe, spend.SPEND_DESCRIBE_SQL),
    (spend.spend_quantiles, spend.SPEND_QUANTILES_SQL),
    (spend.spend_correlations, spend.SPEND_CORRELATIONS_SQL),
    (spend.spend_log_density, spend.SPEND_LOG_DENSITY_SQL),
    (spend.spend_pair_density, spend.SPEND_PAIR_DENSITY_SQL),
    (spend.spend_tukey_outliers, spend.SPEND_TUKEY_OUTLIERS_SQL),
    (spend.spend_repeat_outliers, spend.SPEND_REPEAT_OUTLIERS_SQL),
    (spend.spend_outlier_free, spend.SPEND_OUTLIER_FREE_SQL),
    (spend.spend_vs_population, spend.SPEND_VS_POPULATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_exact_quantiles_interpolate_and_spread_a_hot_key(spark):
    # one key holds almost every row, with many repeats
    rows = [("hot", float(i % 97)) for i in range(5000)] + [("cold", 1.0), ("cold", 2.0), ("cold", 3.0), ("cold", 10.0)]
    rows += [("cold", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r["k"], r["prob"]): r["v"] for r in exact_quantiles(df, "k", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    hot = np.array([i % 97 for i in range(5000)], dtype=float)
    for p in [0.0, 0.25, 0.5, 0.75, 1.0]:
        assert got[("hot", p)] == pytest.approx(np.quantile(hot, p))
    assert got[("cold", 0.25)] == pytest.approx(1.75)
    assert got[("cold", 0.75)] == pytest.approx(4.75)
    assert ("empty", 0.5) not in got


def test_tukey_known_answer(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "id long, x double")
    rows = tukey_outliers(df, "id", ["x"]).collect()
    assert [(r["id"], r["fence_lo"], r["fence_hi"]) for r in rows] == [(4, -2.75, 9.25)]


def test_approx_quantiles_within_rank_error(spark, small):
    df = spend.spend(spark, small)
    got = approx_quantile_table(df, spend.COLS, spend.PROBS).collect()
    pdf = df.toPandas()
    by_col = {}
    for r in got:
        vals = pdf[r["column_name"]].dropna().to_numpy(dtype=float)
        n = len(vals)
        rank = (vals <= r["value"]).sum()
        assert r["value"] in set(vals)
        assert abs(rank - r["prob"] * n) <= 0.001 * n + 1
        by_col.setdefault(r["column_name"], []).append((r["prob"], r["value"]))
    for pairs in by_col.values():
        vals = [v for _, v in sorted(pairs)]
        assert vals == sorted(vals)


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)
