"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC makes calendar days of timestamps
# independent of the machine; adaptive execution re-plans joins and
# aggregates from measured sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for very large inputs (tens of terabytes on hundreds of executors).
# Shuffles start with many partitions and adaptive execution merges them to
# about 256 MB each, so no partition outgrows executor memory whatever the
# data size; input splits are 256 MB; a partition is skewed when it is over
# 5x the median and over 512 MB, and is then split. Broadcasts stay limited
# to sides measured under 64 MB.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    app_name: str = "lessonlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    large_inputs: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``large_inputs`` adds :data:`LARGE_INPUT_CONF`; explicit ``conf`` wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(LARGE_INPUT_CONF if large_inputs else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_PER_PARTITION = 8_000_000  # of compressed columns

# A task that counts distinct completions needs memory for about 20 times the
# compressed bytes it reads, so neither scans nor merged shuffle partitions may
# grow with the table. Spark's defaults allow 128 and 64 MB.
TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def fit_shuffles(spark: SparkSession, table_bytes: int) -> None:
    """Keep a task's share of the data small, and let shuffles start with enough partitions for a table of this size.

    With a fixed number, each task holds more of a larger table. Adaptive
    execution merges small partitions but never makes more, so the number it
    starts from has to grow with the input. It is only ever raised. Limits of a
    task's share that the session has set stay as they are.
    """
    for key, value in TASK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    wanted = math.ceil(table_bytes / BYTES_PER_PARTITION)
    now = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if wanted > int(now):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, checkpoints and default outputs below it.
    On a cluster it must be set to a folder every executor can reach. Only a
    local-mode session (one machine, where a local folder is shared by
    definition) gets a fresh temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="lessonlens-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        directory = sc.getCheckpointDir()
    return directory.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lessonlens/{job}/{run_id or uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` computed once and cut from its lineage, stored in the shared folder.

    A reliable checkpoint survives the loss of executors (unlike a local
    checkpoint); the shared folder is resolved first.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
