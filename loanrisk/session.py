"""Session helpers: where jobs keep checkpoints and stored layers.

Jobs never invent a storage location on their own. They use the shared folder
that the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory). Only a local-mode session with neither set gets a fresh
private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stored tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "No shared storage configured: set spark.checkpoint.dir to a folder that "
                "every executor can reach before running loanrisk jobs on a cluster."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanrisk-"))
        root = spark.sparkContext.getCheckpointDir()  # what later calls find
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/loanrisk/{job}/{uuid.uuid4().hex}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: UTC event time, adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Size post-shuffle partitions by bytes, so small reports and partitioned
        # writes do not fan out into many tiny tasks and files.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
