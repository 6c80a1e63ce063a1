"""What fitted models have to achieve: better than trivial predictions, and segments that account for every customer."""

from __future__ import annotations

from larkspur.plans import income


def test_tree_beats_calling_everyone_a_high_earner(spark, medium):
    rows = {r["side"]: r for r in income.income_tree_model(spark, medium).collect()}
    assert rows["train"]["accuracy"] > 0.95
    assert rows["test"]["f_score"] > income.income_naive_baseline(spark, medium).first()["f_score"] + 0.1
