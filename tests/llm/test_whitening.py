"""Whitened vectors against a plain eigendecomposition of the covariance."""

import numpy as np

from larkspur.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def whitened(spark, vectors, most=16):
    rows = [(i, None if v is None else [int(x) for x in v], "clash") for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), most).toPandas()


def check(found, vectors, most=16):
    """Against numpy; components may differ in sign, and equal deviations in direction."""
    x = np.unique(np.array(vectors), axis=0)
    centre = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centre.T @ centre / len(x))
    values, parts = values[::-1], parts[:, ::-1]
    k = min(most, int((values > 1e-18 * values[0]).sum()), np.linalg.matrix_rank(centre))
    assert sorted(found["component"].unique()) == list(range(1, k + 1)) and len(found) == k * len(vectors)
    assert (found["n"] == len(x)).all() and found["identity_error"].max() < 1e-8
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values[:k] / values.sum(), rtol=1e-9)
    want = [int(((len(x) * np.array(v) - x.sum(axis=0)) ** 2).sum()) for v in vectors]
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == want
    gaps = np.diff(values[: k + 1] if k < len(values) else np.r_[values, 0])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = (np.array(vectors) - x.mean(axis=0)) @ parts[:, :k] / np.sqrt(values[:k])
    if (np.abs(gaps) > 1e-3 * values[0]).all():
        assert np.allclose(np.abs(got), np.abs(plain), atol=1e-7)


def test_components_equal_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = 1_000_000 + (draw.standard_normal((300, 7)) * [90, 70, 50, 40, 30, 20, 10]).astype(int)
    vectors = np.concatenate([vectors, vectors[:40]])
    check(whitened(spark, vectors), vectors)
    check(whitened(spark, vectors, most=2), vectors, most=2)


def test_few_leading_components_of_many_dimensions(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((400, 60)) * np.r_[3000, 2000, 2000, 1000, np.full(56, 20)]).astype(int)
    check(whitened(spark, vectors, most=3), vectors, most=3)


def test_equal_deviations_and_missing_dimensions(spark):
    corners = [[s * (k == i) * 5 for k in range(4)] + [7, 7] for i in range(4) for s in (-1, 1)]
    found = whitened(spark, corners)
    check(found, corners)
    assert found["component"].max() == 4


def test_odd_vectors(spark):
    found = whitened(spark, [None, [], [1, 2], [3, 5], [3, 5], [4, 4, 4], None])
    assert sorted(zip(found["vec_id"], found["component"], found["whitened"].abs().round(9))) == [(2, 1, 1.0), (3, 1, 1.0), (4, 1, 1.0)]
    assert len(whitened(spark, [[1, 2]] * 3)) == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
