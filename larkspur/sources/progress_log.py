"""Printed training progress lines as a table.

A line may hold several records separated by carriage returns, and records
may be blank, cut off or malformed. Parsing is one regular expression per
record, run inside the JVM; nothing is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A full progress record: episode, total reward, training loss and exploration probability.
_NUMBER = r"[+-]?\d+(?:\.\d+)?"
RECORD_PATTERN = (
    rf"\AEpisode: ([+-]?\d+) Total reward: ({_NUMBER}) Training loss: ({_NUMBER}) Explore P: ({_NUMBER})\z"
)


def split_records(lines: DataFrame) -> DataFrame:
    """One row per carriage-return separated record of each line: line_id, run_id, position, record (trimmed)."""
    return lines.select(
        "line_id",
        "run_id",
        F.posexplode(F.split(F.col("line"), "\r", -1)).alias("position", "_raw"),
    ).select("line_id", "run_id", F.col("position").cast("int"), F.trim(F.col("_raw")).alias("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed fields and ``parsed`` (the record matches the full pattern)."""
    ok = F.col("record").rlike(RECORD_PATTERN)

    def group(i: int):
        return F.when(ok, F.regexp_extract("record", RECORD_PATTERN, i))

    return records.select(
        "*",
        ok.alias("parsed"),
        group(1).try_cast("int").alias("episode"),
        group(2).cast("double").alias("total_reward"),
        group(3).cast("double").alias("loss"),
        group(4).cast("double").alias("explore_p"),
    ).withColumn("parsed", F.col("parsed") & F.col("episode").isNotNull())
