"""Stream sources and a run-to-the-end helper for file-based streams.

A landing folder of Parquet files becomes a streaming DataFrame. Files that
appear later are picked up by later micro-batches; the query's checkpoint
records which files were read, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_path(path: str) -> str:
    """``path`` as a one-alternative glob, so a single file and a folder of part files both stream.

    A file stream source otherwise takes a non-glob path as its base folder
    and rejects a file.
    """
    path = path.rstrip("/")
    return f"{posixpath.dirname(path)}/{{{posixpath.basename(path)}}}"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` with the schema of those files.

    The schema is read once from the current files' footers, as a stream
    source needs it fixed. ``max_files_per_trigger`` bounds each micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait until it is processed, and return the query.

    With the same ``checkpoint`` a later call resumes after the last committed
    micro-batch: files already read are skipped and a batch cut short by a
    failure is run again, so sinks that commit per batch see each row once.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    return query
