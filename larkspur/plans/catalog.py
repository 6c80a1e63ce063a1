"""Shapes of the data set's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.tables import PROJECT_TABLES, read_table


def table_shapes(spark: SparkSession, folder: str, names=PROJECT_TABLES) -> DataFrame:
    """Rows (repeats counted) and top-level columns of each table.

    Each count is a global aggregate that reads no column values, so Parquet
    answers it from row-group metadata; the per-table counts are unioned into
    one result.
    """
    parts = []
    for name in names:
        df = read_table(spark, folder, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
