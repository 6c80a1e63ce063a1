"""larkspur: table preparation, profiling, classification, segmentation and
episode analytics as Spark DataFrame jobs.

Every operator is a ``DataFrame -> DataFrame`` function (or a small
``pyspark.ml``-style fit/apply pair); the jobs in :mod:`larkspur.plans` bind
them to Parquet tables in a folder.
"""

__all__ = ["session", "tables"]
