"""Session settings the jobs rely on, and the shared folder they write scratch data to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Event times are UTC instants and every day boundary in the warehouse is a
# UTC day, whatever zone the caller's session arrived with.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session; safe to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs keep reliable checkpoints and scratch tables there, so it must be a
    filesystem every executor sees. A session without that setting keeps them
    beside its tables, in the folder named by `spark.sql.warehouse.dir`.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/eventmart-scratch"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's tables and files."""
    return f"{shared_root(spark)}/eventmart/{label}-{uuid.uuid4().hex[:12]}"
