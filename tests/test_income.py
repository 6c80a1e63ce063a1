"""Census income jobs: reference SQL, the exact split, and held-out accuracy of the boosted model."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from larkspur.operators.ordering import exact_split
from larkspur.plans import income
from tests.conftest import assert_matches_sql

CASES = [
    (income.income_class_balance, income.INCOME_CLASS_BALANCE_SQL),
    (income.income_naive_baseline, income.INCOME_NAIVE_BASELINE_SQL),
    (income.income_rule_metrics, income.INCOME_RULE_METRICS_SQL),
    (income.census_features, income.CENSUS_FEATURES_SQL),
    (income.census_histograms, income.CENSUS_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_split_is_exact_and_independent_of_layout(spark, odd):
    split = income.income_train_test_split(spark, odd)
    rows = {r.record_id: r.split for r in split.collect()}
    n = income.census_prepared(income.census(spark, odd)).filter(F.col("label").isNotNull()).count()
    assert len(rows) == n
    assert sum(v == "test" for v in rows.values()) == math.ceil(n * income.TEST_SHARE)
    # The same keys in another partition layout get the same sides.
    shuffled = income.census_prepared(income.census(spark, odd)).filter(F.col("label").isNotNull()).repartition(7, "age")
    again = {r.record_id: r.split for r in exact_split(shuffled, "record_id", income.SPLIT_SEED, income.TEST_SHARE).collect()}
    assert again == rows


def test_boosted_model_beats_the_naive_baseline_on_test_rows(spark, medium):
    result = income.income_adaboost_model(spark, medium).filter(F.col("round") == 0).first()
    naive = income.income_naive_baseline(spark, medium).first()
    assert result.accuracy > naive.accuracy + 0.1
    assert result.f_score > naive.f_score


def test_threshold_curve_agrees_with_the_boosted_model(spark, small):
    curve = income.income_threshold_curve(spark, small).collect()
    model = income.income_adaboost_model(spark, small).filter("round = 0").first()
    above = [r for r in curve if r.threshold > 0]
    n_test = income.prepare(spark, small).test.filter(F.col("label").isNotNull()).count()
    assert max(r.predicted_positive for r in curve) == n_test
    if above:
        at_zero = min(above, key=lambda r: r.threshold)
        assert math.isclose(at_zero.f_score, model.f_score, abs_tol=1e-12)
    else:
        assert model.f_score == 0.0


def test_rows_are_encoded_after_they_are_numbered(spark, small):
    plan = income.prepare(spark, small).train._jdf.queryExecution().analyzed().toString()
    assert plan.index(" AS x#") < plan.index("Window [")
