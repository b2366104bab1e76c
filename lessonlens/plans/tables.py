"""Jobs that maintain tables: completion ingest and the day-partitioned report table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas, sources
from lessonlens.functions.dates import as_date
from lessonlens.operators import directory, filters
from lessonlens.plans.audits import QUARANTINE_SCHEMA, quarantine_incomplete
from lessonlens.plans.report import SPAN_END, SPAN_START, lesson_report
from lessonlens.plans.sqlbase import report_sql
from lessonlens.session import checkpointed, job_dir
from lessonlens.sinks import hadoop_fs
from lessonlens.sinks.tables import read_table, write_table



def ingest_completions(
    spark: SparkSession, export: DataFrame, table_path: str, quarantine_path: str, partitions: int | None = None
) -> None:
    """Load an export into the day-partitioned completions table.

    Incomplete records go to the quarantine table with their reason; records
    exported twice (equal ``completion_id``, equal rows) are kept once. The
    table and the quarantine are replaced, not appended, so loading the same
    export twice gives the same tables. A range shuffle on (day, id) gives
    each task a contiguous run of days, so each day folder gets a few large
    files even when one day is much bigger than the rest.
    """
    complete = quarantine_incomplete(export, quarantine_path).dropDuplicates(["completion_id"])
    # Without an explicit count, adaptive execution may merge the range
    # partitions to its advisory size, so small exports do not become many
    # tiny files.
    if partitions:
        laid_out = complete.repartitionByRange(partitions, "completion_date", "completion_id")
    else:
        laid_out = complete.repartitionByRange("completion_date", "completion_id")
    write_table(laid_out, table_path, partition_by=["completion_date"])


def completion_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the completions export and return the table's content."""
    folder = out_dir or job_dir(spark, "completion_export_ingest")
    ingest_completions(
        spark, sources.read_completions(spark, data_dir), f"{folder}/lesson_completion", f"{folder}/quarantine"
    )
    return read_table(spark, f"{folder}/lesson_completion", schemas.COMPLETIONS)


COMPLETION_EXPORT_INGEST_SQL = """
SELECT DISTINCT * FROM lesson_completion
WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL AND completion_date IS NOT NULL
"""


def write_report_days(
    spark: SparkSession, report: DataFrame, table_path: str, days: list[dt.date]
) -> None:
    """Replace the given days of the Date-partitioned report table with ``report``'s rows.

    The rows are computed once (checkpointed to the shared folder). Days with
    rows are written by dynamic partition overwrite, which leaves every other
    day untouched. A range shuffle on (day, name) gives each task a contiguous
    run of days, so day folders get few files and a very large day is split
    across tasks instead of landing in one. Requested days that already exist
    but got no rows are overwritten with an empty partition, so stale rows of
    an earlier run disappear.
    """
    wanted = sorted({d.isoformat() for d in days})
    rows = checkpointed(report.where(F.col("Date").isin(wanted)))
    with_rows = {r.Date for r in rows.select("Date").distinct().collect()}
    present = {name.split("=", 1)[1] for name in hadoop_fs.list_dirs(spark, table_path) if name.startswith("Date=")}
    (
        rows.repartitionByRange("Date", "Name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(table_path)
    )
    empty = spark.createDataFrame([], schemas.REPORT).drop("Date")
    for day in sorted((set(wanted) & present) - with_rows):
        empty.write.mode("overwrite").parquet(f"{table_path}/Date={day}")


def span_days(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def report_table_backfill(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, out_dir: str | None = None
) -> DataFrame:
    """Fill the Date-partitioned report table for every day of the span and read it back."""
    table = f"{out_dir or job_dir(spark, 'report_table_backfill')}/report"
    report = lesson_report(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end, ordered=False
    )
    write_report_days(spark, report, table, span_days(start, end))
    return read_table(spark, table, schemas.REPORT)


REPORT_TABLE_BACKFILL_SQL = report_sql(SPAN_START, SPAN_END, ordered=False)


def refresh_report_days(
    spark: SparkSession,
    completions: DataFrame,
    learners: DataFrame,
    table_path: str,
    start: dt.date | str,
    end: dt.date | str,
) -> None:
    """Recompute days ``[start, end]`` of the report table from the given directory."""
    report = lesson_report(completions, learners, start, end, ordered=False)
    write_report_days(spark, report, table_path, span_days(start, end))


def report_table_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_start: str = "2026-03-01",
    refresh_end: str = "2026-03-07",
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill with the export, then refresh a week with the current directory."""
    table = f"{out_dir or job_dir(spark, 'report_table_refresh')}/report"
    completions = sources.read_completions(spark, data_dir)
    learners = sources.read_learners(spark, data_dir)
    refresh_report_days(spark, completions, learners, table, SPAN_START, SPAN_END)
    current = directory.current_directory(learners, sources.read_changes(spark, data_dir))
    refresh_report_days(spark, completions, current, table, refresh_start, refresh_end)
    return read_table(spark, table, schemas.REPORT)


def _refreshed_sql() -> str:
    from lessonlens.plans.directory import CURRENT_DIRECTORY_SQL

    old = report_sql(SPAN_START, SPAN_END, ordered=False)
    new = report_sql("2026-03-01", "2026-03-07", ordered=False).replace(
        "FROM learners\nWHERE lower(active_status) = 'active'",
        f"FROM ({CURRENT_DIRECTORY_SQL})\nWHERE lower(active_status) = 'active'",
    )
    return f"""
SELECT * FROM ({old}) WHERE "Date" NOT BETWEEN '2026-03-01' AND '2026-03-07'
UNION ALL
SELECT * FROM ({new})
"""


REPORT_TABLE_REFRESH_SQL = _refreshed_sql()
