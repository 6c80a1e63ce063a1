"""Operators over logged discrete-action transitions: Bellman targets, greedy actions, schedules and fitted Q.

A transition row holds ``state``, ``action``, ``reward``, ``next_state``,
``done`` and the logged action values ``q_values``. Episodes are short (a
step cap bounds them), so per-episode windows are safe; anything across a
whole run goes through distributed prefix counts, because one run may hold a
large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import running_counts
from larkspur.session import ensure_checkpoint_dir

TRANSITION_KEYS = ["run_id", "episode", "step"]


def distinct_transitions(df: DataFrame) -> DataFrame:
    """Transitions hash-partitioned by (run, episode), re-logged copies of a (run, episode, step) dropped."""
    return df.repartition("run_id", "episode").dropDuplicates(TRANSITION_KEYS)


def max_value(q: Column) -> Column:
    return F.array_max(q)


def greedy_action(q: Column) -> Column:
    """0-based index of the largest value, the first one on ties."""
    return (F.array_position(q, F.array_max(q)) - 1).cast("int")


def td_targets(df: DataFrame, gamma: float) -> DataFrame:
    """Add ``target``: reward when done, else reward + gamma * max(q_values of step + 1); NULL without a next row.

    The next row is found with ``lead`` inside the (run, episode) partition
    and must carry step + 1 exactly.
    """
    w = Window.partitionBy("run_id", "episode").orderBy("step")
    nxt_step = F.lead("step").over(w)
    nxt_q = F.lead("q_values").over(w)
    q_next = F.when(nxt_step == F.col("step") + 1, F.array_max(nxt_q))
    target = F.when(F.col("done"), F.col("reward")).otherwise(F.col("reward") + F.lit(gamma) * q_next)
    return df.withColumn("target", target)


def prefix_counts(df: DataFrame, key: str, order: str | Sequence[str], count: str) -> DataFrame:
    """Add ``before``: the sum of ``count`` over rows of the same ``key`` earlier in ``order`` (unique per key).

    Range-partitioned, so a key holding most rows is still spread out.
    """
    return running_counts(df, key, order, count).withColumnRenamed("_before", "before")


def trailing_mean_by_number(df: DataFrame, key: str, number: str, value: str, n: int) -> DataFrame:
    """Mean of ``value`` over rows ``number - n + 1 .. number`` of each key, full windows only.

    Each row is copied into the ``n`` windows that contain it and the windows
    are summed with a map-side combined aggregation, so no task ever holds a
    whole key.
    """
    copies = df.select(key, value, number, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_shift")).select(
        key, value, (F.col(number) + F.col("_shift")).alias("_end")
    )
    sums = copies.groupBy(key, "_end").agg(F.count(F.lit(1)).alias("_k"), F.avg(value).alias("trailing_mean"))
    full = sums.filter(F.col("_k") == n).select(key, F.col("_end").alias(number), "trailing_mean")
    return df.join(full, [key, number])


def state_bins(col: str, width: float, size: int = 4, prefix: str = "s") -> list[Column]:
    """floor(component / width) of each state component, as BIGINTs."""
    return [F.floor(F.element_at(F.col(col), i + 1) / F.lit(width)).cast("bigint").alias(f"{prefix}{i}") for i in range(size)]


def fitted_q(transitions: DataFrame, gamma: float, rounds: int, width: float, checkpoint_every: int = 5, actions: int = 2) -> DataFrame:
    """Fitted Q iteration over binned states: ``rounds`` Bellman backups of a (bin, action) table.

    Q0 is 0. In a round each transition's target is its reward when done,
    else reward + gamma * max over both actions of Q(next bin), where an
    action never seen in a bin counts 0; Q(bin, action) is the mean target. Because the target is
    linear in the previous Q, the transitions are first folded into
    (bin, action) totals and (bin, action, next bin) edge counts; each round
    is then a join of the edges with the per-bin maxima and one aggregation.
    The folded tables are checkpointed once; each round's Q table is
    persisted for the next one and checkpointed
    every few rounds, so the plan and the recomputation after a lost executor
    stay short.
    """
    s = [f"s{i}" for i in range(4)]
    n = [f"n{i}" for i in range(4)]
    binned = transitions.select(
        *state_bins("state", width, prefix="s"),
        *state_bins("next_state", width, prefix="n"),
        F.col("action").cast("int").alias("action"),
        F.col("reward"),
        F.col("done"),
    )
    totals = binned.groupBy(*s, "action").agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("_r"))
    edges = (
        binned.filter(~F.col("done"))
        .groupBy(*s, "action", *n)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    spark = transitions.sparkSession
    ensure_checkpoint_dir(spark)
    # the folded tables feed every round: write them once so no round re-reads or re-deduplicates the log
    totals = totals.checkpoint()
    edges = edges.checkpoint()
    q = totals.select(*s, "action", "n", F.lit(0.0).alias("q"))
    best_value = F.when(F.count("q") < actions, F.greatest(F.max("q"), F.lit(0.0))).otherwise(F.max("q"))
    held = None
    for i in range(rounds):
        best = q.groupBy(*s).agg(best_value.alias("_v")).select(*[F.col(c).alias(m) for c, m in zip(s, n)], "_v")
        backed = (
            edges.join(best, n, "left")
            .groupBy(*s, "action")
            .agg(F.sum(F.col("_m") * F.coalesce(F.col("_v"), F.lit(0.0))).alias("_future"))
        )
        q = totals.join(backed, [*s, "action"], "left").select(
            *s, "action", "n", ((F.col("_r") + F.lit(gamma) * F.coalesce(F.col("_future"), F.lit(0.0))) / F.col("n")).alias("q")
        )
        if i + 1 < rounds:
            if (i + 1) % checkpoint_every == 0:
                q = q.checkpoint()
            else:
                q = q.persist()
                q.count()
            if held is not None:
                held.unpersist()
            held = q
    return q


def exploration_rates(t: Column, floor_steps: int = 919) -> tuple[Column, Column]:
    """The two logged schedules: 0.01 + 0.99 exp(-0.0001 t) and 0.995^min(t, floor_steps)."""
    rate_exp = F.lit(0.01) + F.lit(0.99) * F.exp(F.lit(-0.0001) * t)
    rate_pow = F.pow(F.lit(0.995), F.least(t, F.lit(floor_steps)))
    return rate_exp, rate_pow


def newest_transitions(transitions: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest transitions of each run by (episode, step), with ``recency`` from 1.

    The steps of all later episodes are counted first, so only episodes that
    reach into the newest ``n`` rows are read whole, each in one task.
    """
    episode = ["run_id", "episode"]
    sizes = transitions.groupBy(*episode).agg(F.count(F.lit(1)).alias("_size"))
    later = running_counts(sizes, "run_id", [("episode", False)], "_size").filter(F.col("_before") < n).drop("_size")
    newest_first = Window.partitionBy(*episode).orderBy(F.col("step").desc())
    numbered = transitions.join(later, episode).withColumn("recency", (F.col("_before") + F.row_number().over(newest_first)).cast("int"))
    return numbered.filter(F.col("recency") <= n).drop("_before")
