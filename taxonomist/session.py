"""Session defaults shared by jobs, tests and benchmarks."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# SQL settings every job relies on: UTC timestamps, ANSI arithmetic (decimal
# overflow raises instead of returning null) and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the operators assume on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "taxonomist",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults and the web UI off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return apply_session_defaults(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a local-mode session without one gets a new
    private folder. On a cluster an unset folder stays unset (executors need shared
    storage, which only the deployment can name)."""
    current = checkpoint_dir(spark)
    if current or not spark.sparkContext.master.startswith("local"):
        return current
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="taxonomist-"))
    return checkpoint_dir(spark)


def reuse(df):
    """Materialise a DataFrame that several branches of a job read.

    With a checkpoint folder this is a reliable checkpoint (written to shared
    storage, so it survives lost executors, and the plans that read it stay short).
    On a cluster the folder must be configured, since executors need shared storage.
    """
    if not ensure_checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return checkpointed(df)


def checkpointed(df):
    """Reliable eager checkpoint computed once.

    Writing checkpoint files is a second job over the same data; caching the
    DataFrame for the duration means that job reads the cache instead of
    recomputing the plan. The returned DataFrame reads the checkpoint files.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
