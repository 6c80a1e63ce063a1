"""The data set's tables: names and a reader for a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOOD_TABLES = ["food_groups", "nutrient_defs", "foods", "nutrient_values"]
PROJECT_TABLES = FOOD_TABLES + [
    "people",
    "census",
    "customer_spend",
    "flight_runs",
    "ticks",
    "transitions",
    "training_log",
]

SPEND_COLUMNS = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicatessen"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
