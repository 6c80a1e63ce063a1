"""Analytics over logged control episodes: rewards, endings, frame stacking, transitions and score curves.

The tables hold telemetry that was already recorded, for many runs at once.
An episode is short (hundreds of ticks), so the jobs hash-partition the rows
once by (run, episode) and let every later window and aggregation keyed by the
episode reuse that layout: one shuffle per table, however many runs there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import running_before, running_counts

POSE = ["x", "y", "z", "phi", "theta", "psi"]
VELOCITIES = ["x_velocity", "y_velocity", "z_velocity", "phi_velocity", "theta_velocity", "psi_velocity"]
ROTORS = ["rotor_speed1", "rotor_speed2", "rotor_speed3", "rotor_speed4"]

# Default target of a flight when a run names none: hover at (0, 0, 10).
DEFAULT_TARGET = (0.0, 0.0, 10.0)
# Runtime limit in seconds assumed for runs missing from the run table.
DEFAULT_RUNTIME = 5.0
# Position bounds of the flight volume: x and y within +-150, z within 0..300.
LOWER_BOUNDS = (-150.0, -150.0, 0.0)
UPPER_BOUNDS = (150.0, 150.0, 300.0)


def distinct_ticks(ticks: DataFrame, keys: Sequence[str] = ("run_id", "episode", "tick")) -> DataFrame:
    """Ticks hash-partitioned by (run, episode) with re-sent copies dropped.

    Rows equal in the key are copies, so any one may stay. The deduplication
    runs on the (run, episode) partitioning, which later episode windows reuse.
    """
    keys = list(keys)
    return ticks.repartition(*keys[:2]).dropDuplicates(keys)


def with_targets(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's target ``tx, ty, tz`` and ``runtime``, defaults for NULL parts and unknown runs.

    The run table has one row per run; the join is planned by Spark (a
    broadcast while the run table is small).
    """
    r = runs.select(
        "run_id",
        F.col("target_x").alias("_tx"),
        F.col("target_y").alias("_ty"),
        F.col("target_z").alias("_tz"),
        F.col("runtime").alias("_rt"),
        F.col("policy").alias("_policy"),
    )
    return (
        ticks.join(r, "run_id", "left")
        .withColumn("tx", F.coalesce("_tx", F.lit(DEFAULT_TARGET[0])))
        .withColumn("ty", F.coalesce("_ty", F.lit(DEFAULT_TARGET[1])))
        .withColumn("tz", F.coalesce("_tz", F.lit(DEFAULT_TARGET[2])))
        .withColumn("runtime", F.coalesce("_rt", F.lit(DEFAULT_RUNTIME)))
        .withColumnRenamed("_policy", "policy")
        .drop("_tx", "_ty", "_tz", "_rt")
    )


def distance_reward(df: DataFrame) -> DataFrame:
    """L1 distance to the target and the plain reward ``1 - 0.3 * distance``."""
    dx = F.abs(F.col("x") - F.col("tx"))
    dy = F.abs(F.col("y") - F.col("ty"))
    dz = F.abs(F.col("z") - F.col("tz"))
    return (
        df.withColumn("_dx", dx)
        .withColumn("_dy", dy)
        .withColumn("distance", F.col("_dx") + F.col("_dy") + dz)
        .withColumn("reward", F.lit(1.0) - F.lit(0.3) * F.col("distance"))
    )


def shaped_reward(df: DataFrame, speed_weight: float = 20.0, drift_weight: float = 0.5, goal_bonus: float = 40.0) -> DataFrame:
    """The shaped reward: plain reward + 20|vz| - 0.5(dx + dy), plus 40 and a goal flag once z >= target z."""
    goal = F.col("z") >= F.col("tz")
    shaped = (
        F.col("reward")
        + F.lit(speed_weight) * F.abs(F.col("z_velocity"))
        - F.lit(drift_weight) * (F.col("_dx") + F.col("_dy"))
        + F.when(goal, F.lit(goal_bonus)).otherwise(F.lit(0.0))
    )
    return df.withColumn("shaped_reward", shaped).withColumn("goal", goal)


def out_of_bounds(lower=LOWER_BOUNDS, upper=UPPER_BOUNDS) -> Column:
    """A coordinate at or beyond a bound; logged positions are clamped, so reaching it counts."""
    cond = F.lit(False)
    for c, lo, hi in zip(["x", "y", "z"], lower, upper):
        cond = cond | (F.col(c) <= F.lit(lo)) | (F.col(c) >= F.lit(hi))
    return cond


def episode_report(ticks: DataFrame) -> DataFrame:
    """One row per (run, episode): counted ticks up to the end tick, reason, rewards, final pose and distance.

    Input: distinct ticks with targets, runtime and ``reward``/``distance``,
    partitioned by (run, episode). The end tick is a whole-episode window
    minimum, so the cut and the aggregation run in the same stage.
    """
    ep = Window.partitionBy("run_id", "episode")
    bounds = out_of_bounds()
    ended = bounds | (F.col("time") > F.col("runtime"))
    marked = ticks.withColumn("_bounds", bounds).withColumn("end_tick", F.min(F.when(ended, F.col("tick"))).over(ep))
    counted = marked.filter(F.col("end_tick").isNull() | (F.col("tick") <= F.col("end_tick")))
    last = F.max_by(F.struct("x", "y", "z", "distance", "_bounds"), F.col("tick"))
    agg = counted.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.first("end_tick").alias("end_tick"),
        F.sum("reward").alias("total_reward"),
        F.first("runtime").alias("_runtime"),
        last.alias("_last"),
    )
    return agg.select(
        "run_id",
        F.col("episode").cast("int"),
        F.col("n_ticks").cast("bigint"),
        F.col("end_tick").cast("int"),
        F.when(F.col("end_tick").isNull(), "open").when(F.col("_last._bounds"), "bounds").otherwise("time").alias("reason"),
        "total_reward",
        (F.col("total_reward") / F.col("n_ticks")).alias("mean_reward"),
        (F.col("total_reward") / F.col("_runtime")).alias("reward_per_second"),
        F.col("_last.x").alias("final_x"),
        F.col("_last.y").alias("final_y"),
        F.col("_last.z").alias("final_z"),
        F.col("_last.distance").alias("final_distance"),
    )


def stack_frames(ticks: DataFrame, repeat: int = 3, pose: Sequence[str] = POSE, reward: str = "reward") -> DataFrame:
    """Every ``repeat`` ticks of an episode become one agent step.

    Ticks are numbered from 0 in tick order (closing gaps); step =
    number // repeat. ``state`` concatenates the poses in tick order, ``reward``
    sums the ticks' rewards, ``action`` is the rotor speeds of the step's first
    tick. A step holds at most ``repeat`` ticks, so its lists stay small.
    """
    ep = Window.partitionBy("run_id", "episode").orderBy("tick")
    numbered = ticks.withColumn("step", F.floor((F.row_number().over(ep) - 1) / repeat).cast("int"))
    grouped = numbered.groupBy("run_id", "episode", "step").agg(
        F.count(F.lit(1)).cast("int").alias("n_ticks"),
        F.array_sort(F.collect_list(F.struct(F.col("tick"), F.array(*[F.col(c) for c in pose]).alias("p")))).alias("_ps"),
        F.sum(reward).alias("reward"),
        F.min_by(F.array(*[F.col(c) for c in ROTORS]), F.col("tick")).alias("action"),
    )
    return grouped.select(
        "run_id",
        F.col("episode").cast("int"),
        "step",
        "n_ticks",
        F.flatten(F.transform("_ps", lambda s: s["p"])).alias("state"),
        "reward",
        "action",
    )


def build_transitions(steps: DataFrame, ended: DataFrame, repeat: int = 3, pose_size: int = 6, terminal_reward: float | None = None) -> DataFrame:
    """Pair consecutive steps: (state before, action, reward, state after, done).

    The state before step 0 is the first pose repeated ``repeat`` times.
    ``ended`` lists (run_id, episode) with an ending; the last step of such an
    episode is done. ``terminal_reward`` replaces the reward of done steps.
    """
    ep = Window.partitionBy("run_id", "episode")
    ordered = ep.orderBy("step")
    initial = F.flatten(F.array_repeat(F.slice("state", 1, pose_size), repeat))
    marked = (
        steps.withColumn("_prev", F.lag("state").over(ordered))
        .withColumn("_last", F.max("step").over(ep))
        .join(ended.select("run_id", "episode", F.lit(True).alias("_ended")), ["run_id", "episode"], "left")
    )
    done = (F.col("step") == F.col("_last")) & F.coalesce(F.col("_ended"), F.lit(False))
    reward = F.col("reward") if terminal_reward is None else F.when(done, F.lit(float(terminal_reward))).otherwise(F.col("reward"))
    return marked.select(
        "run_id",
        "episode",
        "step",
        F.coalesce(F.col("_prev"), initial).alias("state"),
        "action",
        reward.alias("reward"),
        F.col("state").alias("next_state"),
        done.alias("done"),
    )


def running_best(df: DataFrame, key: str, order: str, score: str) -> DataFrame:
    """Best score so far, and whether the row strictly beat every earlier row (the first row does).

    A key's rows are spread over many tasks, so one run may hold most episodes.
    """
    rows = running_before(df, key, order, score, F.max, F.greatest, None)
    return rows.withColumn("best_so_far", F.greatest("_before", score)).withColumn(
        "improved", F.when(F.col("_before").isNull(), F.lit(True)).otherwise(F.col(score) > F.col("_before"))
    ).drop("_before")


def centered_mean(df: DataFrame, key: str, order: str, col: str, n: int = 21, block: int = 4096) -> DataFrame:
    """Centred ``n``-row moving sum / n over positions 0..m-1; missing rows count 0; the last n//2+1 rows are cut.

    Windows run over blocks of ``block`` positions, each with a copy of the
    ``n // 2`` rows on either side, so no task needs a whole key.
    """
    half = n // 2
    numbered = running_counts(df.withColumn("_one", F.lit(1)), key, order, "_one").withColumn("position", F.col("_before").cast("int"))
    reached = F.array_distinct(F.array(*[F.floor((F.col("position") + d) / block) for d in (-half, 0, half)]))
    near = Window.partitionBy(key, "_block").orderBy("position").rowsBetween(-half, half)
    smoothed = (
        numbered.withColumn("_block", F.explode(reached))
        .withColumn("smoothed", F.sum(col).over(near) / F.lit(float(n)))
        .filter(F.col("_block") == F.floor(F.col("position") / block))
    )
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    return smoothed.join(sizes, key).filter(F.col("position") <= F.col("_m") - (half + 2)).drop("_m", "_one", "_before", "_block")


def trailing_mean(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int = 10) -> DataFrame:
    """Mean of the last ``n`` rows up to each row, full windows only (len - n + 1 rows)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        df.withColumn("_pos", F.row_number().over(w))
        .withColumn("trailing_mean", F.avg(col).over(w.rowsBetween(1 - n, 0)))
        .filter(F.col("_pos") >= n)
        .drop("_pos")
    )


def tail_mean(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int = 10) -> DataFrame:
    """Per group, the mean of ``col`` over its ``n`` rows last in ``order`` (all if fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (
        df.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= n)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("n_episodes"), F.avg(col).alias("tail_mean"))
    )


def linear_policy(state: Column, weights: Sequence[Sequence[float]], low: float, high: float) -> tuple[Column, Column]:
    """``linear[j] = sum_i state[i] * W[i][j]`` and its sigmoid scaled to [low, high], as array expressions."""
    n_out = len(weights[0])
    linear = []
    for j in range(n_out):
        col_j = F.array(*[F.lit(float(weights[i][j])) for i in range(len(weights))])
        linear.append(F.aggregate(F.zip_with(state, col_j, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))
    lin = F.array(*linear)
    scaled = F.transform(lin, lambda v: F.lit(low) + F.lit(high - low) / (F.lit(1.0) + F.exp(-v)))
    return lin, scaled


def layered_network(inputs: Column, layers: Sequence[Sequence[Sequence[float]]]) -> Column:
    """Outputs of a dense network without biases: ``layers[n][i][j]`` weighs input i for output j.

    Negative values between layers become 0; the last layer is linear. Every
    layer is one ``transform`` over its weights, so the row stays in the JVM.
    """

    def dense(weights: Sequence[Sequence[float]], last: bool):
        by_output = F.array(*[F.array(*[F.lit(float(w)) for w in column]) for column in zip(*weights)])

        def outputs(x: Column) -> Column:
            total = lambda w: F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
            return F.transform(by_output, total if last else lambda w: F.greatest(total(w), F.lit(0.0)))

        return outputs

    values = inputs
    for n, weights in enumerate(layers):
        # the one-element array gives the layer's inputs a name, so they are worked out once per row
        values = F.element_at(F.transform(F.array(values), dense(weights, n + 1 == len(layers))), 1)
    return values
