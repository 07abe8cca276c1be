"""Session helpers: a tuned local session for tests and tools, and the shared
folders a job writes to (checkpoints and layer tables)."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
LAKE_KEY = "tillage.lake.dir"


def local_session(app: str = "tillage", cores: str = "*", partitions: int = 8,
                  checkpoint: str | None = None) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config(CHECKPOINT_KEY, checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The session setting wins.  Only a local session may leave it unset; it gets
    a fresh private folder.  On a cluster executors could not share one.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tillage-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layer tables.

    ``tillage.lake.dir`` if set, else a ``lake`` folder inside the shared
    checkpoint folder.
    """
    root = spark.conf.get(LAKE_KEY, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "lake")
        spark.conf.set(LAKE_KEY, root)
    return root
