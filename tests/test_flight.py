"""Flight telemetry: reports and curves against DuckDB, known answers of the rewards and curves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators.episodes import centered_mean, distance_reward, running_best, shaped_reward
from larkspur.plans import flight
from tests.conftest import assert_matches_sql

CASES = [
    (flight.flight_tick_rewards, flight.FLIGHT_TICK_REWARDS_SQL),
    (flight.flight_log_report, flight.FLIGHT_LOG_REPORT_SQL),
    (flight.flight_step_frames, flight.FLIGHT_STEP_FRAMES_SQL),
    (flight.flight_transitions, flight.FLIGHT_TRANSITIONS_SQL),
    (flight.flight_running_best, flight.FLIGHT_RUNNING_BEST_SQL),
    (flight.flight_centered_reward, flight.FLIGHT_CENTERED_REWARD_SQL),
    (flight.flight_tail_mean, flight.FLIGHT_TAIL_MEAN_SQL),
    (flight.flight_extents, flight.FLIGHT_EXTENTS_SQL),
    (flight.flight_policy_comparison, flight.FLIGHT_POLICY_COMPARISON_SQL),
    (flight.flight_policy_scores, flight.FLIGHT_POLICY_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_reward_known_answers(spark):
    df = spark.createDataFrame(
        [(1.0, -2.0, 7.0, 0.0), (1.0, -2.0, 11.0, -0.5)], "x double, y double, z double, z_velocity double"
    ).withColumns({"tx": F.lit(0.0), "ty": F.lit(0.0), "tz": F.lit(10.0)})
    rows = shaped_reward(distance_reward(df)).collect()
    assert rows[0]["distance"] == pytest.approx(6.0) and rows[0]["reward"] == pytest.approx(-0.8)
    assert rows[1]["shaped_reward"] == pytest.approx(48.3) and rows[1]["goal"] is True


def test_centered_mean_known_answer(spark):
    df = spark.createDataFrame([(1, e, 1.0) for e in range(40)], "run long, ep int, score double")
    rows = sorted(centered_mean(df, "run", "ep", "score").collect(), key=lambda r: r["position"])
    assert len(rows) == 29
    assert rows[0]["smoothed"] == pytest.approx(11 / 21)
    assert all(r["smoothed"] == pytest.approx(1.0) for r in rows[10:])


def test_running_best_ties_are_not_improvements(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 4, 5.0), (1, 9, 7.0), (1, 12, 3.0)], "run long, ep int, score double")
    rows = sorted(running_best(df, "run", "ep", "score").collect(), key=lambda r: r["ep"])
    assert [r["improved"] for r in rows] == [True, False, True, False]
    assert [r["best_so_far"] for r in rows] == [5.0, 5.0, 7.0, 7.0]


def test_csv_export_reads_back_and_replaces(spark, small, tmp_path):
    out = str(tmp_path / "export")
    first = flight.flight_episode_csv_export(spark, small, out).count()
    again = flight.flight_episode_csv_export(spark, small, out)
    assert_matches_sql(again, small, flight.FLIGHT_LOG_REPORT_SQL)
    assert first == again.count()
    assert again.inputFiles() and all(f.endswith(".csv") for f in again.inputFiles())
