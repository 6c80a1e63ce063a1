"""Stateful stream operators over logged episodes.

Rows of an episode may arrive in any order, late and more than once. Each
operator keeps a small state per (run, episode): the distinct positions seen
so far and their rewards, never more than one episode's length. An episode is
emitted once its end is known and every position up to the end has arrived;
its rows are then dropped from the state and only a closed marker stays, so
later copies or stray rows of that episode emit nothing.

Rows are hash-partitioned by (run, episode) for the state store, so the work
spreads over episodes; a run with many episodes does not make a hot task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larkspur.operators.episodes import out_of_bounds

FLIGHT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("n_ticks", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("total_reward", T.DoubleType()),
    ]
)

CARTPOLE_RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("n_steps", T.LongType()),
        T.StructField("total_reward", T.DoubleType()),
        T.StructField("ended", T.BooleanType()),
    ]
)

# Per-episode state: closed marker, distinct positions with their rewards, and the end found so far.
_EPISODE_STATE = T.StructType(
    [
        T.StructField("closed", T.BooleanType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("rewards", T.ArrayType(T.DoubleType())),
        T.StructField("end", T.IntegerType()),
        T.StructField("end_bounds", T.BooleanType()),
    ]
)


def _load(state: GroupState):
    if state.exists:
        closed, positions, rewards, end, end_bounds = state.get
        return bool(closed), list(positions or []), list(rewards or []), end, end_bounds
    return False, [], [], None, None


def _merge(positions, rewards, batches: Iterator[pd.DataFrame], pos: str) -> pd.DataFrame:
    """Stored rows first, then new ones; the first row of a position wins."""
    frames = [pd.DataFrame({pos: pd.Series(positions, dtype="int64"), "reward": pd.Series(rewards, dtype="float64"), "ends": False, "bounds": False})]
    for pdf in batches:
        frames.append(pdf[[pos, "reward", "ends", "bounds"]].astype({pos: "int64", "reward": "float64", "ends": bool, "bounds": bool}))
    return pd.concat(frames, ignore_index=True).drop_duplicates(pos, keep="first")


def _flight_episode(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Track one flight episode's ticks; emit its summary once the end tick and all ticks before it are in."""
    closed, positions, rewards, end, end_bounds = _load(state)
    if closed:
        for _ in batches:
            pass
        return
    df = _merge(positions, rewards, batches, "tick")
    ends = df[df["ends"]]
    if len(ends):
        first = ends.loc[ends["tick"].idxmin()]
        if end is None or int(first["tick"]) < end:
            end, end_bounds = int(first["tick"]), bool(first["bounds"])
    if end is not None:
        df = df[df["tick"] <= end]
    if end is not None and len(df) == end + 1:
        total = float(df.sort_values("tick")["reward"].sum())
        state.update((True, [], [], end, end_bounds))
        yield pd.DataFrame(
            {
                "run_id": [int(key[0])],
                "episode": [int(key[1])],
                "n_ticks": [end + 1],
                "reason": ["bounds" if end_bounds else "time"],
                "total_reward": [total],
            }
        )
    else:
        state.update((False, df["tick"].astype(int).tolist(), df["reward"].astype(float).tolist(), end, end_bounds))


def _cartpole_episode(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Track one cart-pole episode's steps; emit its return once the done step and all steps before it are in."""
    closed, positions, rewards, end, _ = _load(state)
    if closed:
        for _ in batches:
            pass
        return
    df = _merge(positions, rewards, batches, "step")
    done = df[df["ends"]]
    if len(done):
        first = int(done["step"].min())
        end = first if end is None else min(end, first)
    if end is not None and int((df["step"] <= end).sum()) == end + 1:
        total = float(df.sort_values("step")["reward"].sum())
        state.update((True, [], [], end, None))
        yield pd.DataFrame(
            {"run_id": [int(key[0])], "episode": [int(key[1])], "n_steps": [len(df)], "total_reward": [total], "ended": [True]}
        )
    else:
        state.update((False, df["step"].astype(int).tolist(), df["reward"].astype(float).tolist(), end, None))


def flight_episode_stream(ticks: DataFrame) -> DataFrame:
    """Per-episode flight summaries from a tick stream that carries ``reward``, ``time`` and ``runtime``.

    The end of an episode is its first tick, by number, out of bounds or past
    the runtime; 'bounds' wins when both hold. Output rows have the columns
    of ``FLIGHT_SUMMARY_SCHEMA`` and are final: append mode, one per episode.
    """
    bounds = out_of_bounds()
    prepared = ticks.select(
        "run_id",
        "episode",
        F.col("tick").cast("int").alias("tick"),
        "reward",
        (bounds | (F.col("time") > F.col("runtime"))).alias("ends"),
        bounds.alias("bounds"),
    )
    return prepared.groupBy("run_id", "episode").applyInPandasWithState(
        _flight_episode, FLIGHT_SUMMARY_SCHEMA, _EPISODE_STATE, "append", GroupStateTimeout.NoTimeout
    )


def cartpole_return_stream(transitions: DataFrame) -> DataFrame:
    """Per-episode cart-pole returns from a transition stream; one final row per finished episode."""
    prepared = transitions.select(
        "run_id",
        "episode",
        F.col("step").cast("int").alias("step"),
        F.col("reward").cast("double").alias("reward"),
        F.col("done").alias("ends"),
        F.lit(False).alias("bounds"),
    )
    return prepared.groupBy("run_id", "episode").applyInPandasWithState(
        _cartpole_episode, CARTPOLE_RETURNS_SCHEMA, _EPISODE_STATE, "append", GroupStateTimeout.NoTimeout
    )


def best_score_updates(episodes: DataFrame, score: str = "total_reward") -> DataFrame:
    """Streaming per-run best score, the first episode reaching it, and the episodes seen.

    The maximum of (score, -episode) picks the highest score and, among equal
    scores, the smallest episode, so the result does not depend on arrival
    order. In update mode each micro-batch yields only the runs it changed.
    """
    best = F.max(F.struct(F.col(score).alias("s"), (-F.col("episode")).alias("e")))
    return episodes.groupBy("run_id").agg(best.alias("_best"), F.count(F.lit(1)).alias("n_episodes")).select(
        "run_id",
        F.col("_best.s").alias("best_score"),
        (-F.col("_best.e")).cast("int").alias("best_episode"),
        "n_episodes",
    )


def latest_by_batch(updates: DataFrame, key: str, batch: str = "batch_id") -> DataFrame:
    """The newest row of each key across per-batch update folders (largest batch id wins)."""
    cols = [c for c in updates.columns if c not in (key, batch)]
    last = F.max_by(F.struct(*cols), F.col(batch))
    return updates.groupBy(key).agg(last.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def unmatched(rows: DataFrame, emitted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys have no emitted row: the episodes still open when a stream is drained."""
    return rows.join(emitted.select(*keys).distinct(), keys, "left_anti")

