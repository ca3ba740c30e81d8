"""Spark session settings the library relies on, and shared storage lookup."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (runtime
# broadcast of small statistics tables, skew-join splitting, partition
# coalescing) and Arrow for the pandas UDFs that evaluate tail probabilities.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trialframe", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables (user feature cache, streaming checkpoints, result
    tables) put them under this folder, which a cluster points at shared
    storage. The setting must be present; it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def materialize(df):
    """Reliably checkpoint ``df`` (eagerly) and return the lineage-free copy.

    Used where a derived table feeds several later passes: it is computed
    once, survives executor loss, and keeps later query plans small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
