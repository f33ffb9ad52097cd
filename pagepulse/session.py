"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence
# because they are only applied to a session this module creates.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after adaptive coalescing; set
    # spark.sql.shuffle.partitions to (largest shuffle bytes / 128 MiB) on a cluster.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HTML rows are large; smaller Arrow batches keep Python workers' memory flat.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Remove a lineage cut's checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pagepulse", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Runtime setting that records a fallback folder when the cluster names none
# (spark.checkpoint.dir is a static setting and cannot be set on a running session).
FALLBACK_KEY = "pagepulse.sharedDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all live under it,
    so every executor can reach them. Without it (and without a fallback set
    by ``ensure_checkpoint_dir``) this is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(FALLBACK_KEY, None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def _align_context(spark: SparkSession, folder: str) -> None:
    """Make ``folder`` the context's checkpoint directory if it has none (DataFrame.checkpoint needs it)."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or record ``fallback`` when none is set."""
    try:
        folder = checkpoint_dir(spark)
    except RuntimeError:
        if "://" not in fallback or fallback.startswith("file:"):
            os.makedirs(fallback.replace("file:", "", 1), exist_ok=True)
        spark.conf.set(FALLBACK_KEY, fallback)
        folder = fallback.rstrip("/")
    _align_context(spark, folder)
    return folder


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder; when the session names none, one under the warehouse.

    The warehouse folder is the other location a cluster configures as
    shared storage, so it is the only fallback used.
    """
    try:
        folder = checkpoint_dir(spark)
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
    _align_context(spark, folder)
    return folder


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder for this library's tables."""
    return "/".join([shared_dir(spark), "pagepulse", *parts])
