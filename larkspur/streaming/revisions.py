"""Result tables that follow a stream whose late rows change what was already computed.

Every micro-batch adds its rows to a table split by key bucket, reads all rows
so far of the keys that it touched, and computes those keys' results anew.
Nothing is kept in stream state, so a row may be any time late. A key's newest
results stand for it; older ones are replaced, or withdrawn if none are left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from larkspur.streaming.sources import run_available


def revise_results(
    stream: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, buckets: int = 64
) -> StreamingQuery:
    """Keep ``compute(all rows so far)`` up to date in folder ``table`` for every key, and return the finished query.

    ``compute`` works on each key's rows by themselves and keeps the columns
    ``keys``; it gets repeated rows as they came. A batch that is run again
    writes the same folders again. Only the buckets of a batch's keys are read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{table}/rows/batch={batch_id}"
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(own)
        stored = StructType([*batch.schema.fields, StructField("bucket", IntegerType()), StructField("batch", LongType())])
        touched = spark.read.schema(StructType(stored.fields[:-1])).parquet(own).select("bucket", *keys).distinct()
        touched.drop("bucket").write.mode("overwrite").parquet(f"{table}/revised/batch={batch_id}")
        some = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        rows = spark.read.schema(stored).parquet(f"{table}/rows")
        # Later batches are there only when this one is run again.
        rows = rows.where(F.col("bucket").isin(some) & (F.col("batch") <= batch_id)).drop("bucket", "batch")
        same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in keys]
        rows = rows.alias("rows").join(touched.drop("bucket").alias("touched"), same, "left_semi")
        compute(rows).write.mode("overwrite").parquet(f"{table}/results/batch={batch_id}")

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def newest_results(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Every key's results from the last batch that touched it."""
    last = spark.read.parquet(f"{table}/revised").groupBy(*keys).agg(F.max("batch").alias("batch")).alias("last")
    results = spark.read.parquet(f"{table}/results").alias("results")
    same = [F.col(f"results.{k}").eqNullSafe(F.col(f"last.{k}")) for k in [*keys, "batch"]]
    return results.join(last, same, "left_semi").drop("batch")
