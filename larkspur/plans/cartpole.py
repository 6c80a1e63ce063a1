"""Cart-pole transition jobs: Bellman targets and loss, greedy actions, exploration, returns, replay and fitted Q.

Every job reads ``transitions`` with re-logged copies of a (run, episode,
step) dropped (``cartpole_transitions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.episodes import layered_network
from larkspur.operators.ordering import sample_per_group
from larkspur.operators.replay import (
    TRANSITION_KEYS,
    distinct_transitions,
    exploration_rates,
    fitted_q,
    greedy_action,
    newest_transitions,
    prefix_counts,
    td_targets,
)
from larkspur.tables import read_table

# Discount of the Bellman targets.
GAMMA = 0.95
# Transitions kept per run in the replay history, and drawn per run in a training batch.
HISTORY_SIZE = 2000
BATCH_SIZE = 64
# Seed of the training batch draw.
BATCH_SEED = 17
# Fitted Q iteration: rounds of backups and the width of a state bin.
FQ_ROUNDS = 20
FQ_BIN_WIDTH = 0.1


def cartpole_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_transitions(read_table(spark, folder, "transitions"))


_DISTINCT_SQL = "WITH t AS (SELECT DISTINCT ON (run_id, episode, step) * FROM transitions)\n"


def cartpole_td_targets(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """Each transition's Bellman target from the logged values of the following step."""
    return td_targets(cartpole_transitions(spark, folder), gamma).select(
        "run_id", F.col("episode").cast("int"), F.col("step").cast("int"), F.col("action").cast("int"),
        "reward", "done", "target",
    )


_TARGETS_SQL = _DISTINCT_SQL + """,
g AS (SELECT t.*, CASE WHEN t.done THEN t.reward ELSE t.reward + 0.95 * list_max(n.q_values) END AS target
      FROM t LEFT JOIN t n ON n.run_id = t.run_id AND n.episode = t.episode AND n.step = t.step + 1)
"""

CARTPOLE_TD_TARGETS_SQL = _TARGETS_SQL + """
SELECT run_id, CAST(episode AS INTEGER) AS episode, CAST(step AS INTEGER) AS step, CAST(action AS INTEGER) AS action,
       reward, done, target FROM g
"""


def cartpole_td_loss(spark: SparkSession, folder: str, gamma: float = GAMMA) -> DataFrame:
    """Per run, the mean squared gap between Bellman targets and the logged value of the taken action."""
    t = td_targets(cartpole_transitions(spark, folder), gamma)
    err = F.col("target") - F.element_at(F.col("q_values"), F.col("action").cast("int") + 1)
    return t.groupBy("run_id").agg(
        F.count("target").alias("n"),
        F.avg(F.when(F.col("target").isNotNull(), err * err)).alias("loss"),
    )


CARTPOLE_TD_LOSS_SQL = _TARGETS_SQL + """
SELECT run_id, count(target) AS n, avg(CASE WHEN target IS NOT NULL THEN (target - q_values[action + 1]) ^ 2 END) AS loss
FROM g GROUP BY run_id
"""


def cartpole_greedy_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Per transition: the greedy action under its logged values, the largest value, and whether it was taken."""
    t = cartpole_transitions(spark, folder)
    g = greedy_action(F.col("q_values"))
    return t.select(
        "run_id", F.col("episode").cast("int"), F.col("step").cast("int"),
        g.alias("greedy_action"), F.array_max("q_values").alias("max_q"), (F.col("action") == g).alias("greedy"),
    )


CARTPOLE_GREEDY_ACTIONS_SQL = _DISTINCT_SQL + """
SELECT run_id, CAST(episode AS INTEGER) AS episode, CAST(step AS INTEGER) AS step,
       CAST(list_position(q_values, list_max(q_values)) - 1 AS INTEGER) AS greedy_action, list_max(q_values) AS max_q,
       action = list_position(q_values, list_max(q_values)) - 1 AS greedy
FROM t
"""


def patterned_weights(sizes: Sequence[int] = (4, 24, 24, 2)) -> list[list[list[float]]]:
    """Stand-in network weights between layers of ``sizes``: (((i + 2 j) mod 5) - 2) / 10 from input i to output j."""
    return [[[((i + 2 * j) % 5 - 2) / 10 for j in range(b)] for i in range(a)] for a, b in zip(sizes, sizes[1:])]


def cartpole_network_actions(spark: SparkSession, folder: str, layers: Sequence[Sequence[Sequence[float]]] | None = None) -> DataFrame:
    """Each logged state scored by a layered network: its action values, its choice, and whether that was taken."""
    t = cartpole_transitions(spark, folder)
    scored = t.withColumn("network_q", layered_network(F.col("state"), layers or patterned_weights()))
    return scored.select(
        "run_id", F.col("episode").cast("int"), F.col("step").cast("int"), "network_q",
        greedy_action(F.col("network_q")).cast("int").alias("network_action"),
        (F.col("action") == greedy_action(F.col("network_q"))).alias("agrees"),
    )


def cartpole_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode: the scheduled exploration rate at its start beside the share of non-greedy actions.

    ``t`` (transitions of the run before the episode) is a distributed prefix
    sum over the per-episode counts, so a run with many episodes is spread
    over many tasks.
    """
    t = cartpole_transitions(spark, folder)
    per_ep = t.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(F.when(F.col("action") != greedy_action(F.col("q_values")), 1.0).otherwise(0.0)).alias("non_greedy_share"),
    )
    with_t = prefix_counts(per_ep, "run_id", "episode", "n_steps")
    rate_exp, rate_pow = exploration_rates(F.col("before"))
    return with_t.select(
        "run_id", F.col("episode").cast("int"), F.col("n_steps").cast("bigint"), F.col("before").cast("bigint").alias("t"),
        rate_exp.alias("rate_exp"), rate_pow.alias("rate_pow"), "non_greedy_share",
    )


CARTPOLE_EXPLORATION_REPORT_SQL = _DISTINCT_SQL + """,
e AS (SELECT run_id, episode, count(*) AS n_steps,
             avg(CASE WHEN action <> list_position(q_values, list_max(q_values)) - 1 THEN 1.0 ELSE 0.0 END) AS non_greedy_share
      FROM t GROUP BY run_id, episode),
c AS (SELECT *, coalesce(sum(n_steps) OVER (PARTITION BY run_id ORDER BY episode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS t
      FROM e)
SELECT run_id, CAST(episode AS INTEGER) AS episode, n_steps, CAST(t AS BIGINT) AS t,
       0.01 + 0.99 * exp(-0.0001 * t) AS rate_exp, pow(0.995, least(t, 919)) AS rate_pow, non_greedy_share
FROM c
"""


def cartpole_episode_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode: steps, total reward, whether it ended, last step and its reward."""
    t = cartpole_transitions(spark, folder)
    return t.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("reward").alias("total_reward"),
        F.bool_or("done").alias("ended"),
        F.max("step").cast("int").alias("last_step"),
        F.max_by("reward", "step").alias("last_reward"),
    ).select("run_id", F.col("episode").cast("int"), "n_steps", "total_reward", "ended", "last_step", "last_reward")


CARTPOLE_EPISODE_RETURNS_SQL = _DISTINCT_SQL + """
SELECT run_id, CAST(episode AS INTEGER) AS episode, count(*) AS n_steps, sum(reward) AS total_reward, bool_or(done) AS ended,
       CAST(max(step) AS INTEGER) AS last_step, arg_max(reward, step) AS last_reward
FROM t GROUP BY run_id, episode
"""

_ALL_COLUMNS = ["run_id", "episode", "step", "state", "action", "reward", "next_state", "done", "q_values", "logged_at"]


def cartpole_recent_transitions(spark: SparkSession, folder: str, n: int = HISTORY_SIZE) -> DataFrame:
    """The newest ``n`` distinct transitions of each run by (episode, step), numbered by recency."""
    kept = newest_transitions(cartpole_transitions(spark, folder), n)
    return kept.select(
        "run_id", F.col("episode").cast("int"), F.col("step").cast("int"), "state", F.col("action").cast("int"),
        "reward", "next_state", "done", "q_values", "logged_at", "recency",
    )


CARTPOLE_RECENT_TRANSITIONS_SQL = _DISTINCT_SQL + f"""
SELECT run_id, CAST(episode AS INTEGER) AS episode, CAST(step AS INTEGER) AS step, state, CAST(action AS INTEGER) AS action,
       reward, next_state, done, q_values, logged_at, CAST(recency AS INTEGER) AS recency
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY episode DESC, step DESC) AS recency FROM t)
WHERE recency <= {HISTORY_SIZE}
"""


def cartpole_replay_sample(spark: SparkSession, folder: str, n: int = BATCH_SIZE, seed: int = BATCH_SEED) -> DataFrame:
    """Exactly ``n`` distinct transitions per run holding more than ``n``, drawn uniformly from a seeded key hash."""
    t = cartpole_transitions(spark, folder)
    picked = sample_per_group(t, ["run_id"], TRANSITION_KEYS, n, seed)
    return picked.select(
        "run_id", F.col("episode").cast("int"), F.col("step").cast("int"), "state", F.col("action").cast("int"),
        "reward", "next_state", "done",
    )


def cartpole_fitted_q(
    spark: SparkSession, folder: str, gamma: float = GAMMA, rounds: int = FQ_ROUNDS, width: float = FQ_BIN_WIDTH
) -> DataFrame:
    """Action values learned offline by fitted Q iteration over binned states, after the last round."""
    q = fitted_q(cartpole_transitions(spark, folder), gamma, rounds, width)
    return q.select("s0", "s1", "s2", "s3", F.col("action").cast("int"), F.col("n").cast("bigint"), "q")


def _fitted_q_sql(gamma: float = GAMMA, rounds: int = FQ_ROUNDS, width: float = FQ_BIN_WIDTH) -> str:
    """Reference SQL for fitted Q: the rounds unrolled as chained CTEs over the raw transitions."""
    bins = ", ".join(f"CAST(floor(state[{i + 1}] / {width}) AS BIGINT) AS s{i}" for i in range(4))
    nbins = ", ".join(f"CAST(floor(next_state[{i + 1}] / {width}) AS BIGINT) AS n{i}" for i in range(4))
    parts = [_DISTINCT_SQL + f", b AS (SELECT {bins}, {nbins}, CAST(action AS INTEGER) AS action, reward, done FROM t)",
             "q0 AS (SELECT s0, s1, s2, s3, action, count(*) AS n, 0.0 AS q FROM b GROUP BY ALL)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"""v{i} AS (SELECT s0, s1, s2, s3, CASE WHEN count(*) < 2 THEN greatest(max(q), 0.0) ELSE max(q) END AS v FROM q{i - 1} GROUP BY ALL),
q{i} AS (SELECT b.s0, b.s1, b.s2, b.s3, b.action, count(*) AS n,
               avg(CASE WHEN b.done THEN b.reward ELSE b.reward + {gamma} * coalesce(v.v, 0.0) END) AS q
        FROM b LEFT JOIN v{i} v ON v.s0 = b.n0 AND v.s1 = b.n1 AND v.s2 = b.n2 AND v.s3 = b.n3
        GROUP BY b.s0, b.s1, b.s2, b.s3, b.action)"""
        )
    return ",\n".join(parts) + f"\nSELECT s0, s1, s2, s3, action, n, q FROM q{rounds}"


CARTPOLE_FITTED_Q_SQL = _fitted_q_sql()
