"""Spark session settings and shared work folders.

Every job in this package is plain DataFrame code; the only session-level
requirements are UTC as the session time zone (all billing timestamps are
instants) and a shared checkpoint folder, which jobs use for staged tables,
stream checkpoints and lineage cuts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "burnrate", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for billing analytics.

    AQE is on so small shuffles coalesce and skewed joins split at run time.
    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to
    the data (about 128 MB of shuffle input per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system); a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="burnrate-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder of a running context is itself a unique sub-folder,
    # so its parent is the configured shared root.
    base = root.rsplit("/", 1)[0]
    return f"{base}/burnrate-work/{purpose}-{uuid.uuid4().hex[:12]}"
