"""Session-level helpers: the shared checkpoint folder and scratch paths.

Joins with catalogs and settings are left to Spark's own size check
(``spark.sql.autoBroadcastJoinThreshold``, refined at run time by adaptive
execution): a catalog is broadcast while it is small and joined by shuffle
once it is not.  Explicit broadcasts are used only for tables whose size is
bounded by construction (one row per partition, per date in a window)."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="slotwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name inside the shared checkpoint folder, for jobs
    whose output is files (exports, created tables)."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/slotwise-{name}-{uuid.uuid4().hex}"
