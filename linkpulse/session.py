"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with skew
# splitting, Arrow for the few pandas steps, and streaming state in RocksDB
# (off-heap, spills to local disk, incremental changelog checkpoints) because
# per-link totals and seen post ids never expire.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "linkpulse", master: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`JOB_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that persist state refuse to run without one."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared checkpoint folder")
    return value


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared checkpoint folder."""
    import uuid

    return f"{require_checkpoint_dir(spark).rstrip('/')}/linkpulse/{name}/{uuid.uuid4().hex}"
