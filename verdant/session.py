"""Shared storage for checkpoints and written tables.

Jobs that cut lineage or store intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, S3, a network mount) so any executor can read what another wrote and a
lost executor costs nothing. Only in local mode, where the one machine *is* the
cluster, does the library pick a folder itself when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed.

    Order: the folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets a
    fresh folder on local disk; a cluster session with neither is an error,
    since a machine-local folder would not survive the loss of that machine.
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
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example hdfs:///tmp/checkpoints) before running this job"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared checkpoint folder.

    Writers create the folder themselves; every call gives a different name,
    so concurrent or repeated runs never touch each other's files.
    """
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/verdant-work/{label}-{uuid.uuid4().hex[:12]}"
