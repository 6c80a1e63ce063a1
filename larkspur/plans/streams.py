"""Streaming jobs over telemetry and transition logs: ingest with de-duplication, episode summaries, best scores.

Each job reads a table's Parquet files as a file stream, so files landing
later in the same folder are read by later runs. Progress lives in a
checkpoint folder; running a job again with the same folders resumes after
the last committed micro-batch, and the Parquet file sink commits each batch
once, so nothing is lost and nothing is written twice.

Each job here processes everything available and stops (``availableNow``);
``drain_*`` then closes the episodes still open when the input is finished
for good. On a cluster the de-duplication and episode state can grow with the
number of keys; the RocksDB state store provider keeps it on local disk
(``spark.sql.streaming.stateStore.providerClass``), and the number of state
partitions is fixed by ``spark.sql.shuffle.partitions`` at the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.episodes import distance_reward, distinct_ticks, episode_report, with_targets
from larkspur.operators.replay import distinct_transitions
from larkspur.plans.cartpole import CARTPOLE_EPISODE_RETURNS_SQL
from larkspur.plans.flight import FLIGHT_LOG_REPORT_SQL, FLIGHT_POLICY_SCORES_SQL, policy_weights, score_steps
from larkspur.session import work_dir
from larkspur.streaming.episodes import (
    CARTPOLE_RETURNS_SCHEMA,
    FLIGHT_SUMMARY_SCHEMA,
    best_score_updates,
    cartpole_return_stream,
    flight_episode_stream,
    latest_by_batch,
    unmatched,
)
from larkspur.streaming.revisions import newest_results, revise_results
from larkspur.streaming.sources import parquet_stream, run_available
from larkspur.tables import read_table

TICK_KEYS = ["run_id", "episode", "tick"]
EPISODE_KEYS = ["run_id", "episode"]


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- ingest


def ingest_ticks(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Append every tick of ``source`` whose (run, episode, tick) was not accepted before to ``table``.

    The de-duplication state keeps every accepted key, so a re-sent row is
    dropped however late it comes and across restarts; the first arrival is
    kept unchanged with all its columns.
    """
    ticks = parquet_stream(spark, source, max_files_per_trigger)
    writer = ticks.dropDuplicates(TICK_KEYS).writeStream.format("parquet").option("path", table).outputMode("append")
    return run_available(writer, checkpoint)


def ticks_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the folder's ticks into a de-duplicated table and return that table."""
    out_dir = out_dir or work_dir(spark, "ticks_stream_ingest")
    ingest_ticks(spark, _table_path(folder, "ticks"), f"{out_dir}/ticks", f"{out_dir}/_progress")
    return spark.read.parquet(f"{out_dir}/ticks")


# Once drained, the ingested table holds the distinct rows of the source.
TICKS_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM ticks"


# ---------------------------------------------------------------- flight episodes


def _rewarded(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    return distance_reward(with_targets(ticks, runs))


def summarize_flight_stream(
    spark: SparkSession, source: str, runs: DataFrame, table: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Append one summary row per flight episode to ``table`` as soon as the episode is complete.

    ``runs`` is the static run table that supplies targets and runtimes.
    """
    ticks = parquet_stream(spark, source, max_files_per_trigger)
    episodes = flight_episode_stream(_rewarded(ticks, runs))
    writer = episodes.writeStream.format("parquet").option("path", table).outputMode("append")
    return run_available(writer, checkpoint)


def drain_flight_episodes(spark: SparkSession, source: str, runs: DataFrame, emitted: str, table: str) -> None:
    """Write the summaries of episodes the stream never closed, from all ticks at ``source``, to ``table``.

    Call once the input is finished for good. Only ticks of unclosed
    episodes are read into the report, which counts them as the batch report
    does: ticks up to the first end tick, or all of them when none ended.
    """
    done = spark.read.parquet(emitted)
    ticks = unmatched(spark.read.parquet(source), done, EPISODE_KEYS)
    report = episode_report(_rewarded(distinct_ticks(ticks), runs))
    report.select(*FLIGHT_SUMMARY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(table)


def flight_stream_episode_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Episode summaries (ticks counted, end reason, total reward) from the folder's ticks read as a stream."""
    out_dir = out_dir or work_dir(spark, "flight_stream_episode_summary")
    runs = read_table(spark, folder, "flight_runs")
    source = _table_path(folder, "ticks")
    summarize_flight_stream(spark, source, runs, f"{out_dir}/emitted", f"{out_dir}/_progress")
    drain_flight_episodes(spark, source, runs, f"{out_dir}/emitted", f"{out_dir}/drained")
    return episode_summaries(spark, out_dir)


def episode_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Emitted and drained episode rows of a summary job's folder."""
    return spark.read.parquet(f"{out_dir}/emitted").unionByName(spark.read.parquet(f"{out_dir}/drained"))


# Once drained, the summaries equal the batch episode report's counts, reasons and totals.
FLIGHT_STREAM_EPISODE_SUMMARY_SQL = f"""
SELECT run_id, episode, n_ticks, reason, total_reward FROM ({FLIGHT_LOG_REPORT_SQL})
"""


def track_best_scores(spark: SparkSession, episode_folders: list[str], table: str, checkpoint: str):
    """Keep each run's best episode score up to date in ``table`` as episode rows arrive.

    Every micro-batch writes the runs it changed to ``table/batch_id=N``,
    replacing that folder if the batch is run again, so a retried batch does
    not duplicate rows; ``read_best_scores`` keeps the newest row per run.
    """
    streams = [spark.readStream.schema(FLIGHT_SUMMARY_SCHEMA).parquet(f) for f in episode_folders]
    episodes = streams[0]
    for s in streams[1:]:
        episodes = episodes.unionByName(s)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = best_score_updates(episodes).writeStream.outputMode("update").foreachBatch(write_batch)
    return run_available(writer, checkpoint)


def read_best_scores(spark: SparkSession, table: str) -> DataFrame:
    """The current best score of every run: the newest update row per run."""
    return latest_by_batch(spark.read.parquet(table), "run_id").select("run_id", "best_score", "best_episode", "n_episodes")


def flight_stream_best_score(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per run, the best episode score and first episode reaching it, fed by the episode summary stream."""
    out_dir = out_dir or work_dir(spark, "flight_stream_best_score")
    summary_dir = f"{out_dir}/episodes"
    flight_stream_episode_summary(spark, folder, summary_dir)
    track_best_scores(spark, [f"{summary_dir}/emitted", f"{summary_dir}/drained"], f"{out_dir}/best", f"{out_dir}/_progress")
    return read_best_scores(spark, f"{out_dir}/best")


# The best score per run over all episodes, the smallest episode reaching it, and the episode count.
FLIGHT_STREAM_BEST_SCORE_SQL = f"""
WITH r AS (SELECT run_id, episode, total_reward FROM ({FLIGHT_LOG_REPORT_SQL})),
m AS (SELECT run_id, max(total_reward) AS best_score, count(*) AS n_episodes FROM r GROUP BY run_id)
SELECT m.run_id, m.best_score, CAST(min(r.episode) AS INTEGER) AS best_episode, m.n_episodes
FROM m JOIN r ON r.run_id = m.run_id AND r.total_reward = m.best_score
GROUP BY m.run_id, m.best_score, m.n_episodes
"""


# ---------------------------------------------------------------- policy scores


def track_policy_scores(spark: SparkSession, source: str, table: str, checkpoint: str, weights=None, max_files_per_trigger: int | None = None):
    """Keep the policy scores of every episode's agent steps up to date in ``table`` as ticks arrive.

    A late tick moves the ticks after it to other steps, so the whole episode is scored again.
    """
    weights = weights or policy_weights()
    ticks = parquet_stream(spark, source, max_files_per_trigger)
    score = lambda rows: score_steps(distinct_ticks(rows).withColumn("reward", F.lit(0.0)), weights)
    return revise_results(ticks, EPISODE_KEYS, score, table, checkpoint)


def flight_stream_policy_scores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw and range-scaled policy actions of every full agent step, from the folder's ticks read as a stream."""
    out_dir = out_dir or work_dir(spark, "flight_stream_policy_scores")
    track_policy_scores(spark, _table_path(folder, "ticks"), f"{out_dir}/scores", f"{out_dir}/_progress")
    return newest_results(spark, f"{out_dir}/scores", EPISODE_KEYS)


# Once drained, the scores equal those of the whole table.
FLIGHT_STREAM_POLICY_SCORES_SQL = FLIGHT_POLICY_SCORES_SQL


# ---------------------------------------------------------------- cart-pole episodes


def summarize_cartpole_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Append each cart-pole episode's steps and total reward to ``table`` once it is done and complete."""
    transitions = parquet_stream(spark, source, max_files_per_trigger)
    writer = cartpole_return_stream(transitions).writeStream.format("parquet").option("path", table).outputMode("append")
    return run_available(writer, checkpoint)


def drain_cartpole_episodes(spark: SparkSession, source: str, emitted: str, table: str) -> None:
    """Write the returns of episodes the stream never closed, from all transitions at ``source``."""
    done = spark.read.parquet(emitted)
    rows = distinct_transitions(unmatched(spark.read.parquet(source), done, EPISODE_KEYS))
    returns = rows.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum("reward").alias("total_reward"), F.bool_or("done").alias("ended")
    )
    returns.select(
        *[F.col(f.name).cast(f.dataType) for f in CARTPOLE_RETURNS_SCHEMA.fields]
    ).write.mode("overwrite").parquet(table)


def cartpole_stream_returns(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per cart-pole episode, steps, total reward and whether it ended, from transitions read as a stream."""
    out_dir = out_dir or work_dir(spark, "cartpole_stream_returns")
    source = _table_path(folder, "transitions")
    summarize_cartpole_stream(spark, source, f"{out_dir}/emitted", f"{out_dir}/_progress")
    drain_cartpole_episodes(spark, source, f"{out_dir}/emitted", f"{out_dir}/drained")
    return spark.read.parquet(f"{out_dir}/emitted").unionByName(spark.read.parquet(f"{out_dir}/drained"))


# Once drained, the returns equal the batch per-episode returns.
CARTPOLE_STREAM_RETURNS_SQL = f"""
SELECT run_id, episode, n_steps, total_reward, ended FROM ({CARTPOLE_EPISODE_RETURNS_SQL})
"""
