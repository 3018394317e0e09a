"""Session settings and shared storage locations.

All jobs compute in UTC: raw times are UTC and every "day" or "hour" in the
reports is a UTC one, so the session time zone is pinned before any plan is
built.
"""

from __future__ import annotations

import ctypes
import os
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = "spark.sql.session.timeZone"


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins and aggregations from runtime sizes:
    it coalesces small shuffle partitions, splits skewed join partitions and
    turns a sort-merge join into a broadcast only when the measured size of
    one side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        UTC_CONF: "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Long-running loops (replays, streams) run thousands of small queries;
        # keep the driver's execution history short.
        "spark.sql.ui.retainedExecutions": "50",
        "spark.ui.retainedJobs": "200",
        "spark.ui.retainedStages": "200",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and hours are UTC ones)."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")
    return spark


def return_memory() -> None:
    """Give memory that Python has freed back to the system.

    After work with large arrays the C library on Linux keeps most of it, for as
    long as the process lives. Elsewhere this does nothing.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local session without one gets a private folder; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cartwheel-")
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run."""
    path = os.path.join(checkpoint_root(spark), "cartwheel",
                        f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
