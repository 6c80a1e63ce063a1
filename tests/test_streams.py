"""Streaming jobs: the drained result equals the batch report, across stops, late rows and re-sent copies."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larkspur.plans import cartpole, flight, streams
from larkspur.tables import read_table
from tests.conftest import assert_matches_sql, normalized


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="larkspur-stream-")


def _rows(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()])


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("ticks_stream_ingest", streams.TICKS_STREAM_INGEST_SQL),
        ("flight_stream_episode_summary", streams.FLIGHT_STREAM_EPISODE_SUMMARY_SQL),
        ("flight_stream_best_score", streams.FLIGHT_STREAM_BEST_SCORE_SQL),
        ("cartpole_stream_returns", streams.CARTPOLE_STREAM_RETURNS_SQL),
        ("flight_stream_policy_scores", streams.FLIGHT_STREAM_POLICY_SCORES_SQL),
    ],
)
def test_stream_jobs_match_sql(spark, data_root, scratch, folder_name, name, sql):
    folder = os.path.join(data_root, folder_name)
    df = getattr(streams, name)(spark, folder, os.path.join(scratch, name))
    assert_matches_sql(df, folder, sql)


def test_ingest_resumes_and_drops_copies_across_restarts(spark, odd, scratch):
    ticks = read_table(spark, odd, "ticks")
    landing, table, progress = (os.path.join(scratch, p) for p in ("landing", "table", "progress"))
    first = ticks.filter(F.col("tick") % 2 == 0)
    first.write.mode("append").parquet(landing)
    streams.ingest_ticks(spark, landing, table, progress)
    after_first = spark.read.parquet(table).count()
    assert after_first == first.dropDuplicates(streams.TICK_KEYS).count()
    # The second drop re-sends every row of the first, plus the rest.
    ticks.write.mode("append").parquet(landing)
    streams.ingest_ticks(spark, landing, table, progress)
    # A run with nothing new writes nothing.
    streams.ingest_ticks(spark, landing, table, progress)
    out = spark.read.parquet(table)
    assert out.count() == out.dropDuplicates(streams.TICK_KEYS).count()
    assert _rows(out, out.columns) == _rows(ticks.distinct(), out.columns)


def test_flight_episodes_wait_for_late_ticks(spark, odd, scratch):
    ticks = read_table(spark, odd, "ticks")
    runs = read_table(spark, odd, "flight_runs")
    landing, emitted, drained, progress = (os.path.join(scratch, p) for p in ("landing", "emitted", "drained", "progress"))
    # The first drop lacks each episode's first three ticks, so no episode can be complete yet.
    ticks.filter(F.col("tick") >= 3).write.mode("append").parquet(landing)
    streams.summarize_flight_stream(spark, landing, runs, emitted, progress)
    assert spark.read.parquet(emitted).count() == 0
    # The late ticks arrive with copies of rows already seen.
    ticks.filter(F.col("tick") < 6).write.mode("append").parquet(landing)
    streams.summarize_flight_stream(spark, landing, runs, emitted, progress)
    streams.drain_flight_episodes(spark, landing, runs, emitted, drained)
    out = spark.read.parquet(emitted).unionByName(spark.read.parquet(drained))
    assert out.count() == out.select("run_id", "episode").distinct().count()
    cols = ["run_id", "episode", "n_ticks", "reason", "total_reward"]
    assert _rows(out, cols) == _rows(flight.log_report(spark, odd), cols)


def test_closed_episode_ignores_later_copies(spark, odd, scratch):
    ticks = read_table(spark, odd, "ticks")
    runs = read_table(spark, odd, "flight_runs")
    landing, emitted, progress = (os.path.join(scratch, p) for p in ("landing", "emitted", "progress"))
    ticks.write.mode("append").parquet(landing)
    streams.summarize_flight_stream(spark, landing, runs, emitted, progress)
    before = _rows(spark.read.parquet(emitted), ["run_id", "episode", "n_ticks", "total_reward"])
    ticks.write.mode("append").parquet(landing)
    streams.summarize_flight_stream(spark, landing, runs, emitted, progress)
    assert _rows(spark.read.parquet(emitted), ["run_id", "episode", "n_ticks", "total_reward"]) == before


def test_cartpole_returns_across_restarts(spark, odd, scratch):
    rows = read_table(spark, odd, "transitions")
    landing, emitted, drained, progress = (os.path.join(scratch, p) for p in ("landing", "emitted", "drained", "progress"))
    # Done steps arrive before the early steps of their episodes.
    rows.filter(F.col("step") >= 2).write.mode("append").parquet(landing)
    streams.summarize_cartpole_stream(spark, landing, emitted, progress)
    rows.write.mode("append").parquet(landing)
    streams.summarize_cartpole_stream(spark, landing, emitted, progress)
    streams.drain_cartpole_episodes(spark, landing, emitted, drained)
    out = spark.read.parquet(emitted).unionByName(spark.read.parquet(drained))
    cols = ["run_id", "episode", "n_steps", "total_reward", "ended"]
    assert out.count() == out.select("run_id", "episode").distinct().count()
    assert _rows(out, cols) == _rows(cartpole.cartpole_episode_returns(spark, odd), cols)


def test_best_score_equals_running_best(spark, odd, scratch):
    best = streams.flight_stream_best_score(spark, odd, os.path.join(scratch, "best"))
    running = flight.flight_running_best(spark, odd)
    last = running.groupBy("run_id").agg(
        F.max_by("best_so_far", "episode").alias("best_score"), F.count(F.lit(1)).alias("n_episodes")
    )
    assert _rows(best, ["run_id", "best_score", "n_episodes"]) == _rows(last, ["run_id", "best_score", "n_episodes"])


def test_policy_scores_are_revised_by_late_and_repeated_ticks(spark, odd, scratch):
    ticks = read_table(spark, odd, "ticks")
    landing, table, progress = (os.path.join(scratch, p) for p in ("landing", "table", "progress"))
    late = F.pmod(F.xxhash64("run_id", "episode", "tick"), F.lit(3))
    seen = None
    # Ticks come in three drops with gaps between them; the last one repeats some of the first. Each run resumes the same stream.
    for drop in (late == 0, late == 1, (late == 2) | (F.col("tick") % 7 == 0)):
        ticks.filter(drop).repartition(3, F.rand(1)).write.mode("append").parquet(landing)
        seen = drop if seen is None else seen | drop
        streams.track_policy_scores(spark, landing, table, progress, max_files_per_trigger=2)
        found = streams.newest_results(spark, table, streams.EPISODE_KEYS)
        distinct = ticks.filter(seen).dropDuplicates(streams.TICK_KEYS).withColumn("reward", F.lit(0.0))
        want = flight.score_steps(distinct, flight.policy_weights())
        assert found.columns == want.columns
        assert _rows(found, want.columns) == _rows(want, want.columns)
