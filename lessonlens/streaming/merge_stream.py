"""Streaming upsert of the landing feed into the completions table, and the
report days it touches.

The completions table is a base (the export, full repeats collapsed, laid
out by day) plus an update log with the newest feed row per id of each
micro-batch. The merged view takes, per id, the latest-arrived update, else
the base row, which is the same rule as the batch merge; a replayed batch
rewrites its own update folder, so there are neither duplicates nor lost
updates after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas
from lessonlens.operators import dedup, feed as feed_ops
from lessonlens.plans.report import lesson_report
from lessonlens.plans.tables import span_days, write_report_days
from lessonlens.session import checkpointed
from lessonlens.sinks import hadoop_fs
from lessonlens.sinks.keyed import KeyedTable, by_range
from lessonlens.sinks.tables import write_table
from lessonlens.streaming import logs
from lessonlens.streaming.sources import run_to_end


class CompletionsTable:
    """Base table plus per-batch feed updates, merged on read."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")

    @property
    def base_path(self) -> str:
        return f"{self.table_dir}/base"

    @property
    def updates_path(self) -> str:
        return f"{self.table_dir}/updates"

    def create(self, export: DataFrame) -> None:
        """Lay out the export by day, full repeats collapsed (once per table).

        The mark of a finished write decides, so an interrupted load is written
        again. Rows are arranged by day first, so each day gets few files.
        """
        if not hadoop_fs.exists(self.spark, f"{self.base_path}/_SUCCESS"):
            rows = dedup.distinct_rows(export).repartitionByRange("completion_date", "completion_id")
            write_table(rows, self.base_path, partition_by=["completion_date"])

    def base(self) -> DataFrame:
        """Rows of the base; ``arrived_at`` is null for those of the export."""
        return self.spark.read.schema(schemas.FEED).parquet(self.base_path).select(*schemas.FEED.fieldNames())

    def updates(self, before: int | None = None) -> DataFrame:
        return logs.read_log(self.spark, self.updates_path, schemas.FEED, before=before)

    def write_updates(self, batch: DataFrame, batch_id: int) -> DataFrame:
        newest = dedup.latest_by(batch.select(*schemas.FEED.fieldNames()), ["completion_id"], "arrived_at")
        logs.write_batch(newest, self.updates_path, batch_id)
        return newest

    def merged(
        self,
        before: int | None = None,
        days: list[dt.date] | None = None,
        ids: DataFrame | None = None,
        keep_arrival: bool = False,
    ) -> DataFrame:
        """The table as of the start of batch ``before`` (all batches if None).

        With ``days``, only those days' base partitions are read; updates are
        always read whole, since an update may move a record into a day. With
        ``ids`` (a one-column frame of ``completion_id``), both sides are cut
        to those ids before the merge, so only they are shuffled.
        """
        base = self.base()
        updates = self.updates(before).drop(logs.BATCH)
        if days is not None:
            base = base.where(F.col("completion_date").isin(days))
        if ids is not None:
            base = base.join(ids, "completion_id", "left_semi")
            updates = updates.join(ids, "completion_id", "left_semi")
        merged = feed_ops.merge_records(base, updates, keep_arrival)
        if days is not None:
            merged = merged.where(F.col("completion_date").isin(days))
        return merged


def compact(table: CompletionsTable, target_dir: str) -> CompletionsTable:
    """Fold the update log into a new day-partitioned base at ``target_dir``.

    The merged view is written once as the new table's base, laid out by a
    range shuffle on (day, id); the new table starts with an empty update
    log, so reads no longer merge every batch folder. The old table is left
    as it is, to be dropped by whoever owns it once readers have moved.
    """
    spark = table.spark
    merged = table.merged(keep_arrival=True)  # an older delivery may still land
    target = CompletionsTable(spark, target_dir)
    write_table(
        merged.repartitionByRange("completion_date", "completion_id"), target.base_path, partition_by=["completion_date"]
    )
    return target


def stream_feed_merge(feed_stream: DataFrame, table: CompletionsTable, checkpoint_dir: str) -> CompletionsTable:
    """Upsert everything that has landed into ``table``, then stop (restartable)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_updates(batch, batch_id)

    run_to_end(feed_stream.writeStream.foreachBatch(upsert), checkpoint_dir)
    return table


DAY_INDEX = T.StructType([f for f in schemas.FEED.fields if f.name in ("completion_id", "completion_date", "arrived_at")])


def day_index(spark: SparkSession, path: str, ids_per_part: int = 10_000_000) -> KeyedTable:
    """The day that each completion record holds, in parts of neighbouring record ids.

    The completions table lies by day, which suits recounting a day but not
    finding a record. A batch looks up its ids here, and only the parts of
    those ids are read.
    """
    return KeyedTable(spark, path, DAY_INDEX, by_range("completion_id", ids_per_part))


def latest_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per record, the day of its latest delivery (the export's, without an arrival, is the oldest)."""
    latest = F.max(F.struct("arrived_at", "completion_date")).alias("v")
    return old.unionByName(new).groupBy("completion_id").agg(latest).select("completion_id", "v.*")


class ReportRefresher:
    """``foreachBatch``: upsert the batch, then rebuild only the report days it touched.

    Touched days are the new days of the batch's records and the days those
    ids held before the batch (a correction can move a record out of a day).
    Each touched day inside the report span is recomputed whole from the
    merged table and overwritten in the Date-partitioned report table. The
    index changes last, so a repeated batch still finds the former days.
    """

    def __init__(
        self,
        table: CompletionsTable,
        index: KeyedTable,
        learners: DataFrame,
        report_path: str,
        span: tuple[dt.date, dt.date],
    ):
        self.table = table
        self.index = index
        self.learners = learners
        self.report_path = report_path
        self.span = span

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = checkpointed(self.table.write_updates(batch, batch_id).select(*DAY_INDEX.fieldNames()))
        before = self.index.matching(newest).join(newest.select("completion_id"), "completion_id", "left_semi")
        days = (
            newest.select("completion_date")
            .union(before.select("completion_date"))
            .where(F.col("completion_date").between(F.lit(self.span[0]), F.lit(self.span[1])))
            .distinct()
        )
        touched = sorted(r.completion_date for r in days.collect())
        if touched:
            merged = self.table.merged(days=touched)
            report = lesson_report(merged, self.learners, touched[0], touched[-1], ordered=False)
            wanted = report.where(F.col("Date").isin([d.isoformat() for d in touched]))
            write_report_days(spark, wanted, self.report_path, touched)
        self.index.update(newest, latest_days)


def stream_report_refresh(
    feed_stream: DataFrame,
    table: CompletionsTable,
    learners: DataFrame,
    report_path: str,
    checkpoint_dir: str,
    span: tuple[dt.date, dt.date],
) -> None:
    """Keep the report table current as feed records land (restartable)."""
    index = day_index(table.spark, f"{table.table_dir}/days")
    if not index.version().number:
        index.update(table.merged(keep_arrival=True).select(*DAY_INDEX.fieldNames()), latest_days)
    filled = f"{checkpoint_dir.rstrip('/')}-report-filled"  # day overwrites leave no mark of their own
    if not hadoop_fs.exists(table.spark, filled):
        report = lesson_report(table.merged(), learners, span[0], span[1], ordered=False)
        write_report_days(table.spark, report, report_path, span_days(*span))
        hadoop_fs.mark(table.spark, filled)
    run_to_end(
        feed_stream.writeStream.foreachBatch(ReportRefresher(table, index, learners, report_path, span)), checkpoint_dir
    )
