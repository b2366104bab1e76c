"""Monitoring the landing feed: rows and distinct record ids per hour of arrival.

Every micro-batch writes its own counts per (hour, record id) to a log, and
reading sums the log. No state is held and no watermark applies, so a row
counts however long after newer ones it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.streaming import logs
from lessonlens.streaming.sources import run_to_end

CELLS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("completion_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def hourly_cells(feed: DataFrame) -> DataFrame:
    """Rows per UTC hour of arrival and record id (hours aligned to the epoch, so to UTC)."""
    return (
        feed.groupBy(F.window("arrived_at", "1 hour"), "completion_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "completion_id", "n")
    )


class HourlyArrivals:
    def __init__(self, table_dir: str):
        self.table_dir = table_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(hourly_cells(batch), f"{self.table_dir}/cells", batch_id)

    def per_hour(self, spark: SparkSession) -> DataFrame:
        cells = logs.read_log(spark, f"{self.table_dir}/cells", CELLS)
        ids = cells.groupBy("window_start", "completion_id").agg(F.sum("n").alias("n"))
        return ids.groupBy("window_start").agg(
            F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_ids")
        )


def stream_hourly_arrivals(feed_stream: DataFrame, table_dir: str, checkpoint_dir: str) -> HourlyArrivals:
    """Count everything that has landed, then stop (restartable)."""
    sink = HourlyArrivals(table_dir)
    run_to_end(feed_stream.writeStream.foreachBatch(sink), checkpoint_dir)
    return sink
