"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so that dates and rendered times are UTC
# whatever the cluster's zone; adaptive execution so that small shuffle stages
# become broadcasts and skewed join partitions are split at run time.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stage tables and merged tables live under it, so
    that a restarted job on any executor finds them.  Where it is not set, a
    folder in the session's warehouse takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        # The warehouse is the other folder that all executors share.
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_jobs"
    return str(root).rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    return found.get() if found.isDefined() else None


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
