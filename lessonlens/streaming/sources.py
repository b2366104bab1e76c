"""Streaming readers over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None = 1
) -> DataFrame:
    """Read files as they land in ``landing_dir``, oldest first.

    With one file per landing period (for example one per UTC day of
    arrival) and ``files_per_batch=1``, each micro-batch is exactly one period,
    processed in landing order.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir)


def run_to_end(query_builder, checkpoint_dir: str):
    """Start a stream with ``availableNow`` (process what has landed, then stop) and wait."""
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
