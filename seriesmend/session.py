"""Session helpers: shared folders for checkpoints and job scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for cut lineage.

    The folder named by ``spark.checkpoint.dir`` is used when the session has
    one. Only a local-mode session without that setting gets a private folder,
    because on a cluster a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmend-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/seriesmend/{name}-{uuid.uuid4().hex}"
