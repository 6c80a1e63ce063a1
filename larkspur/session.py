"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    master: str = "local[8]", partitions: int = 8, app: str = "larkspur", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session tuned for one machine: few shuffle partitions, AQE, no UI, UTC.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; on a
    cluster that setting comes from the cluster's own configuration.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, else a folder under the warehouse.

    The checkpoint setting is read from the session. Only when it is unset
    does the job fall back to ``<spark.sql.warehouse.dir>/_larkspur_work``,
    which a cluster also names on shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; pass an explicit path")
        base = f"{warehouse.rstrip('/')}/_larkspur_work"
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared work folder (``shared_dir``).

    Jobs that must write intermediate tables or stream progress use this when
    the caller gives no path. The folder is shared storage named by the
    cluster, never a machine-local temporary folder.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared work folder for ``checkpoint()`` when it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
