"""Batch-keyed tables written from ``foreachBatch``.

A log table is a folder with one ``batch_id=N`` sub-folder per micro-batch
(optionally partitioned further). Writing batch N replaces only its own
folder, which makes every write idempotent under replay; reads can stop
before a given batch to see the state as it was when that batch started.

A snapshot folds all batches up to one into few files. Reads take the newest
snapshot that lies before the batch they stop at, and only the folders after
it. The folded folders stay, since a restart may repeat a batch and then needs
the state before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lessonlens.sinks import hadoop_fs

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{BATCH}={int(batch_id)}")


def read_log(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    before: int | None = None,
    partition_cols: list[T.StructField] | None = None,
    folded_before: int | None = None,
) -> DataFrame:
    """All rows of a log table (``batch_id`` included), optionally only batches ``< before``.

    ``folded_before`` asks for an older snapshot than the newest one that fits.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())] + list(partition_cols or []))
    folded = [n for n in _batches(spark, snapshots(root)) if hadoop_fs.exists(spark, f"{snapshots(root)}/{BATCH}={n}/_SUCCESS")]
    limit = before if folded_before is None else folded_before
    start = max((n for n in folded if limit is None or n < limit), default=None)
    batches = [n for n in _batches(spark, root) if (start is None or n > start) and (before is None or n < before)]
    sources = [(snapshots(root), [start])] * (start is not None) + [(root, batches)] * bool(batches)
    if not sources:
        return spark.createDataFrame([], full)
    parts = [
        spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/{BATCH}={n}" for n in numbers])
        for base, numbers in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def snapshots(root: str) -> str:
    return f"{root}-snapshots"


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in hadoop_fs.list_dirs(spark, folder) if n.startswith(f"{BATCH}=")]


def write_snapshot(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    through: int,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    order_by: str | None = None,
) -> None:
    """Fold all batches up to ``through`` into one snapshot, by ``fold`` or as they are.

    With ``order_by``, the rows are laid out by that column, so that filters on it skip files.
    """
    # A repeated batch writes its snapshot again, so it must not read the one it replaces.
    rows = read_log(spark, root, schema, before=through + 1, folded_before=through)
    folded = (fold(rows) if fold else rows).select(*schema.fieldNames())
    write_batch(folded.repartitionByRange(order_by).sortWithinPartitions(order_by) if order_by else folded, snapshots(root), through)


def committed(df: DataFrame, progress: DataFrame) -> DataFrame:
    """Rows of batches that committed their progress row."""
    return df.join(progress.select(BATCH).distinct(), BATCH, "left_semi")
