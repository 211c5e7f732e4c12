"""Session helpers: where scratch output lives, and a session for local runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for scratch tables, logs, stream state and checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster names
    shared storage that every executor and the driver can reach.  Only a local-mode session that has
    none gets a fresh temporary folder of its own, registered as its checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception as exc:  # sessions without a local context (Spark Connect) must configure it
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder") from exc
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="assay-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """Path of a scratch object under :func:`scratch_root`."""
    return "/".join([scratch_root(spark), "assay", *parts])


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC clock, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("assay")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
