"""Cart-pole transitions and training logs: against DuckDB, plus the sampler's laws and the parser's edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.operators.episodes import layered_network
from larkspur.operators.replay import fitted_q, td_targets, trailing_mean_by_number
from larkspur.plans import cartpole, training
from larkspur.sources.progress_log import parse_records, split_records
from tests.conftest import assert_matches_sql

CASES = [
    (cartpole.cartpole_td_targets, cartpole.CARTPOLE_TD_TARGETS_SQL),
    (cartpole.cartpole_td_loss, cartpole.CARTPOLE_TD_LOSS_SQL),
    (cartpole.cartpole_greedy_actions, cartpole.CARTPOLE_GREEDY_ACTIONS_SQL),
    (cartpole.cartpole_exploration_report, cartpole.CARTPOLE_EXPLORATION_REPORT_SQL),
    (cartpole.cartpole_episode_returns, cartpole.CARTPOLE_EPISODE_RETURNS_SQL),
    (cartpole.cartpole_recent_transitions, cartpole.CARTPOLE_RECENT_TRANSITIONS_SQL),
    (cartpole.cartpole_fitted_q, cartpole.CARTPOLE_FITTED_Q_SQL),
    (training.training_log_ingest, training.TRAINING_LOG_INGEST_SQL),
    (training.training_reward_trailing_mean, training.TRAINING_REWARD_TRAILING_MEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_td_target_known_answer(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, 1.0, False, [0.0, 0.0]), (1, 1, 1, 1.0, True, [2.0, 3.0]), (1, 2, 0, 1.0, False, [1.0, 1.0])],
        "run_id long, episode int, step int, reward double, done boolean, q_values array<double>",
    )
    got = {(r["episode"], r["step"]): r["target"] for r in td_targets(df, 0.95).collect()}
    assert got[(1, 0)] == pytest.approx(3.85)
    assert got[(1, 1)] == 1.0
    assert got[(2, 0)] is None


def test_replay_sample_is_exact_uniform_keyed_and_layout_free(spark, medium):
    t = cartpole.cartpole_transitions(spark, medium)
    sizes = {r["run_id"]: r["count"] for r in t.groupBy("run_id").count().collect()}
    a = cartpole.cartpole_replay_sample(spark, medium, n=64, seed=5)
    counts = {r["run_id"]: r["count"] for r in a.groupBy("run_id").count().collect()}
    assert counts == {run: 64 for run, n in sizes.items() if n > 64}
    assert a.select("run_id", "episode", "step").distinct().count() == a.count()
    keys_a = sorted((r["run_id"], r["episode"], r["step"]) for r in a.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = cartpole.cartpole_replay_sample(spark, medium, n=64, seed=5)
        keys_b = sorted((r["run_id"], r["episode"], r["step"]) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert keys_a == keys_b
    other = sorted((r["run_id"], r["episode"], r["step"]) for r in cartpole.cartpole_replay_sample(spark, medium, n=64, seed=6).collect())
    assert other != keys_a


def test_trailing_mean_known_answer(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 13)], "run long, k int, v double")
    rows = sorted(trailing_mean_by_number(df, "run", "k", "v", 10).collect(), key=lambda r: r["k"])
    assert [r["trailing_mean"] for r in rows] == [5.5, 6.5, 7.5]


def test_parser_takes_only_full_records(spark):
    # made-up progress lines for the test, with cut-off, blank and malformed records
    lines = spark.createDataFrame(
        [
            (1, 9, "Episode: 3 Total reward: 12.0 Training loss: 0.5 Explore P: 0.98"),
            (2, 9, "Episode: 4 Total reward: 7 Training loss: nan Explore P: 0.97\r  Episode: 5 Total reward: -2.5 Training loss: 1.25 Explore P: 0.96  \r"),
            (3, 9, "Episode: 6 Total reward: 3.0 Training lo"),
            (4, 9, "Episode: 7 Total reward: 3.0  Training loss: 1.0 Explore P: 0.9"),
            (5, 9, ""),
        ],
        "line_id long, run_id long, line string",
    )
    rows = parse_records(split_records(lines)).collect()
    good = sorted((r["line_id"], r["position"], r["episode"], r["total_reward"]) for r in rows if r["parsed"])
    assert good == [(1, 0, 3, 12.0), (2, 1, 5, -2.5)]
    assert sum(1 for r in rows if not r["parsed"]) == 5


def test_ingest_writes_side_output(spark, small, tmp_path):
    out = str(tmp_path / "ingest")
    parsed = training.training_log_ingest(spark, small, out).count()
    unparsed = spark.read.parquet(f"{out}/unparsed").count()
    total = split_records(spark.read.parquet(f"{small}/training_log.parquet")).count()
    assert parsed + unparsed == total
    assert spark.read.parquet(f"{out}/unparsed_counts").agg(F.sum("n_unparsed")).first()[0] == (unparsed or None)


def test_fitted_q_counts_an_unseen_action_as_zero(spark):
    """A next state whose only seen action has a negative value passes on 0, that of the action never tried."""
    rows = [([0.5] * 4, 0, 1.0, [1.5] * 4, False), ([1.5] * 4, 1, -10.0, [2.5] * 4, True), ([3.5] * 4, 0, 1.0, [4.5] * 4, False)]
    rows += [([4.5] * 4, a, -4.0 - a, [5.5] * 4, True) for a in (0, 1)]
    df = spark.createDataFrame(rows, "state array<double>, action int, reward double, next_state array<double>, done boolean")
    found = {(r["s0"], r["action"]): r["q"] for r in fitted_q(df, gamma=0.5, rounds=3, width=1.0).collect()}
    assert found == {(0, 0): 1.0, (1, 1): -10.0, (3, 0): -1.0, (4, 0): -4.0, (4, 1): -5.0}


def test_network_gives_known_outputs(spark, small):
    rows = [([1.0, -2.0, 3.0, -4.0],), ([2.0, -4.0, 6.0, -8.0],), ([0.0] * 4,)]
    df = spark.createDataFrame(rows, "state array<double>")
    found = [r["q"] for r in df.select(layered_network(F.col("state"), cartpole.patterned_weights()).alias("q")).collect()]
    assert found[0] == pytest.approx([0.345, -0.06]) and found[1] == pytest.approx([0.69, -0.12]) and found[2] == [0.0, 0.0]


def test_network_actions_equal_numpy(spark, small):
    states = {(r["run_id"], r["episode"], r["step"]): r for r in cartpole.cartpole_transitions(spark, small).collect()}
    rows = cartpole.cartpole_network_actions(spark, small).collect()
    assert len(rows) == len(states)
    for r in rows:
        logged = states[r["run_id"], r["episode"], r["step"]]
        x = np.array(logged["state"])
        for n, w in enumerate(cartpole.patterned_weights()):
            x = x @ np.array(w) if n == 2 else np.maximum(x @ np.array(w), 0)
        assert r["network_q"] == pytest.approx(x.tolist(), abs=1e-12)
        assert r["network_action"] == int(np.argmax(r["network_q"])) and r["agrees"] == (logged["action"] == r["network_action"])
