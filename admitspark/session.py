"""Session set-up and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins from
# runtime sizes (broadcasting only what measured small) and splits skewed
# partitions; UTC keeps timestamps comparable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "admitspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
               min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and split settings for an input of ``input_bytes``.

    Starts shuffles with about one partition per ``target_partition_bytes``
    of input, so each shuffle partition fits an executor's memory at the
    largest stage, and lets adaptive execution coalesce them when a stage
    turns out smaller; file splits use the same target size.  For 100 TB
    this gives about 400,000 initial partitions of 256 MB.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    size = f"{target_partition_bytes // 1024 ** 2}MB"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or an already set checkpoint
    directory).  There is no local fallback: on a cluster a machine-local
    folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every "
        "executor can read and write")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/admitspark/{name}-{uuid.uuid4().hex}"
