"""Joined customer profiles, actor and critic networks, donor ranking, the kernel SVM and the training log reconciliation."""

from __future__ import annotations

import numpy as np
from larkspur.plans import flight, income, spend, training
from larkspur.tables import read_table
from tests.conftest import assert_matches_sql


def test_networks_known_answers():
    networks, ones = flight.check_networks(), np.ones((1, 18))
    assert np.allclose(networks.act(ones), [[304.60685, 428.14720, 707.82644, 247.62573]], atol=1e-4)
    assert np.allclose(networks.value(ones, np.ones((1, 4))), [1.043], atol=1e-6)


def test_critic_targets(spark, odd):
    steps = {(r["run_id"], r["episode"], r["step"]): r for r in flight.flight_transitions(spark, odd).collect()}
    rows = flight.flight_critic_targets(spark, odd).collect()
    assert len(rows) == len(steps) > 0
    for r in rows:
        t = steps[r["run_id"], r["episode"], r["step"]]
        whole = len(t["next_state"]) == 18
        assert whole == (r["next_action"] is not None) == (r["next_value"] is not None)
        if t["done"]:
            assert r["target"] == t["reward"]
        else:
            assert r["target"] == (t["reward"] + 0.99 * r["next_value"] if whole else None)


def test_donor_prospects_rank_everyone(spark, small):
    rows = sorted(income.donor_prospects(spark, small).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, read_table(spark, small, "census").count() + 1))
    assert rows == sorted(rows, key=lambda r: (-r["score"], r["record_id"]))
    assert all(r["prediction"] == (r["score"] > 0) for r in rows)


def test_training_log_reconciliation(spark, odd):
    assert_matches_sql(training.training_log_reconciliation(spark, odd), odd, training.TRAINING_LOG_RECONCILIATION_SQL)
