"""The learner change log applied as a stream to a current-directory table.

A streaming aggregation keeps, per learner, the newest change seen so far
(``max`` of a struct led by ``changed_at``), so a change that arrives after a
newer one is ignored. Update mode emits only learners touched by a batch;
``foreachBatch`` upserts them into the directory table, whose base is the
exported directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.operators import directory
from lessonlens.streaming import logs
from lessonlens.streaming.sources import run_to_end

UPDATES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("active_status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)


def newest_changes(changes_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: each learner's newest change so far."""
    newest = F.max(F.struct("changed_at", "user_name", "active_status")).alias("v")
    return changes_stream.groupBy("user_id").agg(newest).select(
        "user_id", "v.user_name", "v.active_status", "v.changed_at"
    )


class DirectoryUpserts:
    """Write each batch's changed learners to the update log of the directory."""

    def __init__(self, table_dir: str):
        self.table_dir = table_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch.select(*UPDATES.fieldNames()), f"{self.table_dir}/updates", batch_id)

    def current(self, spark: SparkSession, exported: DataFrame) -> DataFrame:
        """The directory now: the export with every stored update applied."""
        updates = logs.read_log(spark, f"{self.table_dir}/updates", UPDATES).drop(logs.BATCH)
        return directory.current_directory(exported, updates)


def stream_directory_changes(
    changes_stream: DataFrame, table_dir: str, checkpoint_dir: str
) -> DirectoryUpserts:
    """Apply everything that has landed in the change log, then stop (restartable)."""
    sink = DirectoryUpserts(table_dir)
    run_to_end(newest_changes(changes_stream).writeStream.outputMode("update").foreachBatch(sink), checkpoint_dir)
    return sink
