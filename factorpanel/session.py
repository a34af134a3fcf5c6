"""Session helpers: building a session and locating durable scratch space.

Stage tables and lineage cuts live under the shared folder the cluster names
in ``spark.checkpoint.dir``.  A session without that setting gets a private
folder only when it runs in local mode (tests, notebooks); on a cluster the
setting is required, because a machine-local folder would vanish with the
executor that wrote it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "factorpanel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured for the panel jobs (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one in local mode only."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    folder = tempfile.mkdtemp(prefix="factorpanel-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the stage tables derived from one folder of landed tables.

    ``spark.factorpanel.warehouse`` overrides the location; otherwise the tables sit
    in the shared checkpoint folder, one subfolder per source folder so runs
    over different inputs never overwrite each other.
    """
    explicit = spark.conf.get("spark.factorpanel.warehouse", None)
    base = explicit.rstrip("/") if explicit else checkpoint_root(spark) + "/tables"
    tag = os.path.basename(os.path.normpath(source_dir)) or "root"
    digest = hashlib.sha1(os.path.normpath(source_dir).encode()).hexdigest()[:10]
    return f"{base}/{tag}-{digest}"
