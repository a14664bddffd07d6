"""Session helpers: where jobs keep state, scratch output and checkpoints.

Iterative state, side outputs and lineage cuts all live under the session's
checkpoint directory, which on a cluster must be a shared filesystem path
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only a
local-mode session without one gets a fresh temporary folder; a cluster
session without one is an error, because a machine-local folder would not be
visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (set for local sessions that lack one)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory: set spark.checkpoint.dir to a shared folder "
                "before running jobs that keep state or write side outputs."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordino-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one run."""
    return f"{checkpoint_root(spark)}/ordino/{name}-{uuid.uuid4().hex[:12]}"
