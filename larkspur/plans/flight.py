"""Flight telemetry jobs: tick rewards, the per-episode log report, agent steps, transitions and score curves.

Every job starts from ``ticks`` with re-sent copies dropped and the run's
target joined in (``flight_ticks``); the per-episode report feeds the score
curves and the policy comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.actor_critic import ActorCritic, critic_targets
from larkspur.operators.episodes import (
    POSE,
    ROTORS,
    VELOCITIES,
    build_transitions,
    centered_mean,
    distance_reward,
    distinct_ticks,
    episode_report,
    linear_policy,
    running_best,
    shaped_reward,
    stack_frames,
    tail_mean,
    with_targets,
)
from larkspur.session import ensure_checkpoint_dir, work_dir
from larkspur.sources.delimited import read_csv, write_csv
from larkspur.tables import read_table

# Telemetry measurements profiled by the extents job.
MEASUREMENTS = ["time"] + POSE + VELOCITIES + ROTORS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("episode", T.IntegerType()),
        T.StructField("n_ticks", T.LongType()),
        T.StructField("end_tick", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("total_reward", T.DoubleType()),
        T.StructField("mean_reward", T.DoubleType()),
        T.StructField("reward_per_second", T.DoubleType()),
        T.StructField("final_x", T.DoubleType()),
        T.StructField("final_y", T.DoubleType()),
        T.StructField("final_z", T.DoubleType()),
        T.StructField("final_distance", T.DoubleType()),
    ]
)


def policy_weights(n_in: int = 18, n_out: int = 4) -> list[list[float]]:
    """The fixed check weights W[i][j] = (((i + 2j) mod 5) - 2) / 10 of a linear policy."""
    return [[(((i + 2 * j) % 5) - 2) / 10.0 for j in range(n_out)] for i in range(n_in)]


def flight_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ticks with target, runtime, policy, distance, plain and shaped reward."""
    ticks = distinct_ticks(read_table(spark, folder, "ticks"))
    runs = read_table(spark, folder, "flight_runs")
    return shaped_reward(distance_reward(with_targets(ticks, runs)))


def flight_tick_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct tick: distance to the run's target, plain reward, shaped reward and goal flag."""
    return flight_ticks(spark, folder).select(
        "run_id", F.col("episode").cast("int"), F.col("tick").cast("int"), "distance", "reward", "shaped_reward", "goal"
    )


_TICKS_SQL = """
WITH t AS (SELECT DISTINCT ON (run_id, episode, tick) * FROM ticks),
r AS (SELECT t.*, coalesce(f.target_x, 0.0) AS tx, coalesce(f.target_y, 0.0) AS ty, coalesce(f.target_z, 10.0) AS tz,
             coalesce(f.runtime, 5.0) AS runtime, f.policy
      FROM t LEFT JOIN flight_runs f USING (run_id)),
d AS (SELECT *, abs(x - tx) AS dx, abs(y - ty) AS dy, abs(x - tx) + abs(y - ty) + abs(z - tz) AS distance FROM r),
w AS (SELECT *, 1 - 0.3 * distance AS reward FROM d)
"""

FLIGHT_TICK_REWARDS_SQL = _TICKS_SQL + """
SELECT run_id, CAST(episode AS INTEGER) AS episode, CAST(tick AS INTEGER) AS tick, distance, reward,
       reward + 20 * abs(z_velocity) - 0.5 * (dx + dy) + CASE WHEN z >= tz THEN 40 ELSE 0 END AS shaped_reward,
       z >= tz AS goal
FROM w
"""


def log_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-episode report as a lazy plan (see ``episode_report``)."""
    return episode_report(flight_ticks(spark, folder))


def flight_log_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-episode report as Parquet under ``out_dir`` and return it read back."""
    out_dir = out_dir or work_dir(spark, "flight_log_report")
    log_report(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/episodes")
    return spark.read.parquet(f"{out_dir}/episodes")


FLIGHT_LOG_REPORT_SQL = _TICKS_SQL + """,
b AS (SELECT *, (x <= -150 OR x >= 150 OR y <= -150 OR y >= 150 OR z <= 0 OR z >= 300) AS oob FROM w),
e AS (SELECT *, min(CASE WHEN oob OR time > runtime THEN tick END) OVER (PARTITION BY run_id, episode) AS end_tick FROM b),
c AS (SELECT * FROM e WHERE end_tick IS NULL OR tick <= end_tick)
SELECT run_id, CAST(episode AS INTEGER) AS episode, count(*) AS n_ticks, CAST(any_value(end_tick) AS INTEGER) AS end_tick,
       CASE WHEN any_value(end_tick) IS NULL THEN 'open' WHEN arg_max(oob, tick) THEN 'bounds' ELSE 'time' END AS reason,
       sum(reward) AS total_reward, sum(reward) / count(*) AS mean_reward, sum(reward) / any_value(runtime) AS reward_per_second,
       arg_max(x, tick) AS final_x, arg_max(y, tick) AS final_y, arg_max(z, tick) AS final_z,
       arg_max(distance, tick) AS final_distance
FROM c GROUP BY run_id, episode
"""


def flight_step_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every three ticks of an episode as one agent step: stacked poses and summed reward."""
    return stack_frames(flight_ticks(spark, folder)).select("run_id", "episode", "step", "n_ticks", "state", "reward")


_FRAMES_SQL = _TICKS_SQL + """,
n AS (SELECT *, CAST(floor((row_number() OVER (PARTITION BY run_id, episode ORDER BY tick) - 1) / 3) AS INTEGER) AS step FROM w),
s AS (SELECT run_id, CAST(episode AS INTEGER) AS episode, step, CAST(count(*) AS INTEGER) AS n_ticks,
             flatten(list([x, y, z, phi, theta, psi] ORDER BY tick)) AS state, sum(reward) AS reward,
             arg_min([rotor_speed1, rotor_speed2, rotor_speed3, rotor_speed4], tick) AS action
      FROM n GROUP BY run_id, episode, step)
"""

FLIGHT_STEP_FRAMES_SQL = _FRAMES_SQL + "SELECT run_id, episode, step, n_ticks, state, reward FROM s"


def flight_transitions(spark: SparkSession, folder: str, terminal_reward: float | None = None) -> DataFrame:
    """Consecutive agent steps of each episode paired into (state, action, reward, next_state, done)."""
    ticks = flight_ticks(spark, folder)
    steps = stack_frames(ticks)
    ended = episode_report(ticks).filter(F.col("end_tick").isNotNull()).select("run_id", "episode")
    return build_transitions(steps, ended, terminal_reward=terminal_reward)


FLIGHT_TRANSITIONS_SQL = (
    "WITH rep AS (" + FLIGHT_LOG_REPORT_SQL + "), frames AS (" + FLIGHT_STEP_FRAMES_SQL.replace("SELECT run_id, episode, step, n_ticks, state, reward FROM s", "SELECT * FROM s") + """)
SELECT f.run_id, f.episode, f.step,
       coalesce(lag(f.state) OVER (PARTITION BY f.run_id, f.episode ORDER BY f.step),
                flatten([f.state[1:6], f.state[1:6], f.state[1:6]])) AS state,
       f.action, f.reward, f.state AS next_state,
       (f.step = max(f.step) OVER (PARTITION BY f.run_id, f.episode) AND coalesce(rep.end_tick IS NOT NULL, false)) AS done
FROM frames f LEFT JOIN rep ON f.run_id = rep.run_id AND f.episode = rep.episode
"""
)


def episode_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(run_id, episode, score) with the episode's total reward as its score."""
    return log_report(spark, folder).select("run_id", "episode", F.col("total_reward").alias("score"))


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``episode_scores`` from the written report, for jobs that read the scores several times."""
    return flight_log_report(spark, folder).select("run_id", "episode", F.col("total_reward").alias("score"))


def flight_running_best(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, each episode's score beside the best so far and whether it strictly improved."""
    return running_best(stored_scores(spark, folder), "run_id", "episode", "score").select(
        "run_id", "episode", "score", "best_so_far", "improved"
    )


_SCORES_SQL = "WITH rep AS (" + FLIGHT_LOG_REPORT_SQL + "), sc AS (SELECT run_id, episode, total_reward AS score FROM rep)\n"

FLIGHT_RUNNING_BEST_SQL = _SCORES_SQL + """
SELECT run_id, episode, score,
       max(score) OVER (PARTITION BY run_id ORDER BY episode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       coalesce(score > max(score) OVER (PARTITION BY run_id ORDER BY episode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
FROM sc
"""


def flight_centered_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, a centred 21-episode moving average of scores, zero-padded at the start."""
    return centered_mean(stored_scores(spark, folder), "run_id", "episode", "score", 21).select(
        "run_id", "position", "episode", "smoothed"
    )


FLIGHT_CENTERED_REWARD_SQL = _SCORES_SQL + """,
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY episode) - 1 AS INTEGER) AS position,
             count(*) OVER (PARTITION BY run_id) AS m,
             sum(score) OVER (PARTITION BY run_id ORDER BY episode ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) / 21.0 AS smoothed
      FROM sc)
SELECT run_id, position, episode, smoothed FROM p WHERE position <= m - 12
"""


def flight_tail_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the mean score of its ten highest-numbered episodes."""
    return tail_mean(episode_scores(spark, folder), ["run_id"], "episode", "score", 10)


FLIGHT_TAIL_MEAN_SQL = _SCORES_SQL + """
SELECT run_id, CAST(count(*) AS INTEGER) AS n_episodes, avg(score) AS tail_mean
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY episode DESC) AS r FROM sc) WHERE r <= 10
GROUP BY run_id
"""


def flight_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, count and ticks at a bound of every measurement, per policy and over all ticks ('all').

    One aggregation finds every extent per policy; those few rows are joined
    back to count the ticks at a bound, and the rows for 'all' follow from both.
    """
    ticks = flight_ticks(spark, folder).select("policy", *[F.col(c).cast("double").alias(c) for c in MEASUREMENTS])
    extents = ticks.groupBy("policy").agg(
        *[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).alias(c) for c in MEASUREMENTS]
    )
    # A row per policy, used three times below; the ticks are read twice in all.
    ensure_checkpoint_dir(spark)
    extents = extents.checkpoint()
    overall = extents.groupBy().agg(
        *[F.struct(F.min(f"{c}.lo").alias("lo"), F.max(f"{c}.hi").alias("hi")).alias(c) for c in MEASUREMENTS]
    )
    bounds = extents.select(F.col("policy").alias("_policy"), F.struct(*MEASUREMENTS).alias("own")).join(
        overall.select(F.struct(*MEASUREMENTS).alias("every"))
    )

    def at_bound(c: str, side: str) -> Column:
        return F.count_if((F.col(c) == F.col(f"{side}.{c}.lo")) | (F.col(c) == F.col(f"{side}.{c}.hi")))

    # Only counts are kept per policy while the ticks are read; the few bounds join them afterwards.
    same = F.col("policy").eqNullSafe(F.col("_policy"))
    counts = ticks.join(bounds, same).groupBy("policy").agg(*[at_bound(c, side).alias(f"{side}_{c}") for c in MEASUREMENTS for side in ("own", "every")])
    facts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"own.{c}").alias("own"), F.col(f"own_{c}").alias("own_at_bound"),
            F.col(f"every.{c}").alias("every"), F.col(f"every_{c}").alias("every_at_bound"),
        )
        for c in MEASUREMENTS
    ]
    counted = counts.join(bounds, same).select("policy", F.array(*facts).alias("facts"))
    rows = counted.select("policy", F.inline("facts"))
    own = rows.select("policy", "column_name", F.col("own.lo").alias("min_value"), F.col("own.hi").alias("max_value"), "own.n", F.col("own_at_bound").alias("n_at_bound"))
    every = rows.groupBy(F.lit("all").alias("policy"), "column_name").agg(
        F.first("every.lo").alias("min_value"), F.first("every.hi").alias("max_value"),
        F.sum("own.n").alias("n"), F.sum("every_at_bound").alias("n_at_bound"),
    )
    return own.unionByName(every)


FLIGHT_EXTENTS_SQL = _TICKS_SQL + ",\nl AS (" + " UNION ALL ".join(
    f"SELECT policy, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM w" for c in MEASUREMENTS
) + """),
b AS (SELECT policy, column_name, value FROM l UNION ALL SELECT 'all', column_name, value FROM l),
s AS (SELECT policy, column_name, min(value) AS lo, max(value) AS hi, count(value) AS n FROM b GROUP BY policy, column_name)
SELECT s.policy, s.column_name, s.lo AS min_value, s.hi AS max_value, s.n,
       (SELECT count(*) FROM b WHERE b.policy IS NOT DISTINCT FROM s.policy AND b.column_name = s.column_name
          AND (b.value = s.lo OR b.value = s.hi)) AS n_at_bound
FROM s
"""


def flight_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy: runs, episodes, mean score, share ended out of bounds, and gain over the random policy."""
    rep = log_report(spark, folder)
    runs = read_table(spark, folder, "flight_runs").select("run_id", "policy")
    per = rep.join(runs, "run_id", "left").groupBy("policy").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg("total_reward").alias("mean_score"),
        F.avg(F.when(F.col("reason") == "bounds", 1.0).otherwise(0.0)).alias("share_bounds"),
    )
    return _with_gain(per)


def _with_gain(per: DataFrame) -> DataFrame:
    """Add ``gain_vs_random``: the random policy's mean score is one value, read as a scalar subquery."""
    rand = per.filter(F.col("policy") == "random").agg(F.max("mean_score").alias("_random"))
    return per.join(F.broadcast(rand), how="left").select(
        "policy",
        F.col("n_runs").cast("bigint"),
        F.col("n_episodes").cast("bigint"),
        "mean_score",
        "share_bounds",
        (F.col("mean_score") - F.col("_random")).alias("gain_vs_random"),
    )


FLIGHT_POLICY_COMPARISON_SQL = "WITH rep AS (" + FLIGHT_LOG_REPORT_SQL + """),
p AS (SELECT f.policy, count(DISTINCT rep.run_id) AS n_runs, count(*) AS n_episodes, avg(total_reward) AS mean_score,
             avg(CASE WHEN reason = 'bounds' THEN 1.0 ELSE 0.0 END) AS share_bounds
      FROM rep LEFT JOIN flight_runs f USING (run_id) GROUP BY f.policy)
SELECT policy, n_runs, n_episodes, mean_score, share_bounds,
       mean_score - (SELECT max(mean_score) FROM p WHERE policy = 'random') AS gain_vs_random
FROM p
"""


def flight_policy_scores(spark: SparkSession, folder: str, weights=None, low: float = 0.0, high: float = 900.0) -> DataFrame:
    """Linear policy actions for every full 18-value step state: raw and sigmoid-scaled to [low, high]."""
    return score_steps(flight_ticks(spark, folder), weights or policy_weights(), low, high)


def score_steps(ticks: DataFrame, weights, low: float = 0.0, high: float = 900.0) -> DataFrame:
    """The same from distinct ticks with a ``reward``."""
    steps = stack_frames(ticks).filter(F.size("state") == len(weights))
    lin, scaled = linear_policy(F.col("state"), weights, low, high)
    return steps.select("run_id", "episode", "step", lin.alias("linear"), scaled.alias("scaled"))


def check_networks(state: int = 18, action: int = 4) -> ActorCritic:
    """Stand-in actor and critic networks whose layers all hold ``policy_weights``."""
    def layers(*sizes: int) -> list[np.ndarray]:
        return [np.array(policy_weights(a, b)) for a, b in zip(sizes, sizes[1:])]

    return ActorCritic(layers(state, 32, 64, 32, action), layers(state, 32, 64), layers(action, 32, 64), *layers(64, 1))


def flight_critic_targets(spark: SparkSession, folder: str, networks: ActorCritic | None = None, gamma: float = 0.99) -> DataFrame:
    """The critic's value of every logged flight transition beside its training target."""
    return critic_targets(flight_transitions(spark, folder), networks or check_networks(), gamma)


def _policy_scores_sql() -> str:
    w = policy_weights()
    lins = [" + ".join(f"state[{i + 1}] * {w[i][j]}" for i in range(18)) for j in range(4)]
    return _FRAMES_SQL + f"""
, l AS (SELECT run_id, episode, step, [{', '.join(lins)}] AS linear FROM s WHERE len(state) = 18)
SELECT run_id, episode, step, linear, list_transform(linear, lambda v: 0.0 + 900.0 / (1 + exp(-v))) AS scaled FROM l
"""


FLIGHT_POLICY_SCORES_SQL = _policy_scores_sql()


def flight_episode_csv_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite a headered CSV folder with the per-episode report and return the export read back."""
    out_dir = out_dir or work_dir(spark, "flight_episode_csv")
    path = f"{out_dir}/episodes_csv"
    write_csv(log_report(spark, folder), path)
    return read_csv(spark, path, REPORT_SCHEMA)


FLIGHT_EPISODE_CSV_EXPORT_SQL = FLIGHT_LOG_REPORT_SQL
