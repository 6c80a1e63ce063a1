"""Training progress logs: parse printed progress records and smooth the reward curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.replay import prefix_counts, trailing_mean_by_number
from larkspur.plans.cartpole import CARTPOLE_EPISODE_RETURNS_SQL, cartpole_episode_returns
from larkspur.session import work_dir
from larkspur.sources.progress_log import RECORD_PATTERN, parse_records, split_records
from larkspur.tables import read_table

# Records per window of the trailing reward mean.
TRAILING_WINDOW = 10


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every line with its parsed fields and a ``parsed`` flag."""
    return parse_records(split_records(read_table(spark, folder, "training_log")))


def progress_records(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed records only, as typed rows."""
    return parsed_records(spark, folder).filter("parsed").select(
        "line_id", "position", "run_id", "episode", "total_reward", "loss", "explore_p"
    )


def training_log_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse progress lines into typed records; write the parsed table and the unparsed side output.

    Under ``out_dir`` (a fresh folder under the checkpoint folder by default):
    ``records`` holds the parsed rows, ``unparsed`` every record that did not
    parse with its line id, position and text, and ``unparsed_counts`` the
    number of such records per line. The result is ``records`` read back.
    """
    out_dir = out_dir or work_dir(spark, "training_log_ingest")
    rows = parsed_records(spark, folder)
    rows.filter("parsed").select(
        "line_id", "position", "run_id", "episode", "total_reward", "loss", "explore_p"
    ).write.mode("overwrite").parquet(f"{out_dir}/records")
    bad = rows.filter(~F.col("parsed")).select("line_id", "run_id", "position", "record")
    bad.write.mode("overwrite").parquet(f"{out_dir}/unparsed")
    spark.read.parquet(f"{out_dir}/unparsed").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_unparsed")
    ).write.mode("overwrite").parquet(f"{out_dir}/unparsed_counts")
    return spark.read.parquet(f"{out_dir}/records")


def _ingest_sql() -> str:
    pattern = RECORD_PATTERN.replace("'", "''")
    return f"""
WITH r AS (SELECT line_id, run_id, CAST(u.i - 1 AS INTEGER) AS position, trim(u.rec) AS record
           FROM training_log, unnest(string_split(line, chr(13))) WITH ORDINALITY AS u(rec, i)),
p AS (SELECT *, regexp_full_match(record, '{pattern}') AS ok FROM r)
SELECT line_id, position, run_id,
       TRY_CAST(regexp_extract(record, '{pattern}', 1) AS INTEGER) AS episode,
       CAST(regexp_extract(record, '{pattern}', 2) AS DOUBLE) AS total_reward,
       CAST(regexp_extract(record, '{pattern}', 3) AS DOUBLE) AS loss,
       CAST(regexp_extract(record, '{pattern}', 4) AS DOUBLE) AS explore_p
FROM p WHERE ok AND TRY_CAST(regexp_extract(record, '{pattern}', 1) AS INTEGER) IS NOT NULL
"""


TRAINING_LOG_INGEST_SQL = _ingest_sql()


def training_reward_trailing_mean(spark: SparkSession, folder: str, n: int = TRAILING_WINDOW) -> DataFrame:
    """Per run, the mean total reward of each run of ``n`` consecutive parsed records, full windows only.

    Records are numbered within their run in (episode, line_id, position)
    order by a distributed prefix count, and each window mean comes from
    ``trailing_mean_by_number``; no step gathers a whole run.
    """
    recs = progress_records(spark, folder)
    order = ["episode", "line_id", "position"]
    numbered = prefix_counts(recs.withColumn("_one", F.lit(1)), "run_id", order, "_one").withColumn(
        "record_number", (F.col("before") + 1).cast("int")
    )
    out = trailing_mean_by_number(numbered.select("run_id", "record_number", "episode", "total_reward"), "run_id", "record_number", "total_reward", n)
    return out.select("run_id", "record_number", "episode", "trailing_mean")


TRAINING_REWARD_TRAILING_MEAN_SQL = f"""
WITH rec AS ({TRAINING_LOG_INGEST_SQL}),
num AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY episode, line_id, position) AS record_number FROM rec),
m AS (SELECT *, avg(total_reward) OVER (PARTITION BY run_id ORDER BY record_number ROWS BETWEEN {TRAILING_WINDOW - 1} PRECEDING AND CURRENT ROW) AS trailing_mean FROM num)
SELECT run_id, CAST(record_number AS INTEGER) AS record_number, episode, trailing_mean FROM m WHERE record_number >= {TRAILING_WINDOW}
"""


def training_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Printed progress beside the logged transitions, per run and episode found on either side.

    An episode printed more than once counts with its last record. Records
    that don't parse count nowhere.
    """
    logged = cartpole_episode_returns(spark, folder).select(
        "run_id", "episode", F.col("n_steps").alias("logged_steps"), F.col("total_reward").alias("logged_reward"), "ended"
    )
    printed = progress_records(spark, folder).groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("n_printed"),
        F.max_by("total_reward", F.struct("line_id", "position")).alias("printed_reward"),
    )
    found_in = F.when(F.col("n_printed").isNull(), "transitions").when(F.col("logged_steps").isNull(), "training_log").otherwise("both")
    return logged.join(printed, ["run_id", "episode"], "full_outer").select(
        "run_id", "episode", found_in.alias("found_in"), "logged_steps", "logged_reward", "ended",
        F.coalesce("n_printed", F.lit(0)).alias("n_printed"), "printed_reward",
        (F.col("printed_reward") - F.col("logged_reward")).alias("difference"),
    )


TRAINING_LOG_RECONCILIATION_SQL = f"""
WITH printed AS (SELECT run_id, episode, count(*) AS n, arg_max(total_reward, (line_id, position)) AS reward
                 FROM ({TRAINING_LOG_INGEST_SQL}) GROUP BY run_id, episode),
logged AS ({CARTPOLE_EPISODE_RETURNS_SQL})
SELECT run_id, episode,
       CASE WHEN p.n IS NULL THEN 'transitions' WHEN l.n_steps IS NULL THEN 'training_log' ELSE 'both' END AS found_in,
       l.n_steps AS logged_steps, l.total_reward AS logged_reward, l.ended, coalesce(p.n, 0) AS n_printed,
       p.reward AS printed_reward, p.reward - l.total_reward AS difference
FROM logged l FULL JOIN printed p USING (run_id, episode)
"""
