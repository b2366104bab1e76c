"""Report runs that write and publish CSV files.

A run resolves its window on the driver (rejecting bad bounds before any data
is read), builds the report as one lazy plan, checkpoints it once into the
shared folder so the file and the returned rows come from the same
computation, writes one ordered CSV file and copies it to
``{publish_root}/{prefix}/{UTC upload day}/{file name}``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas, sources
from lessonlens.functions.dates import as_date, resolve_window
from lessonlens.plans import requests as request_plans
from lessonlens.plans.archive import last_published
from lessonlens.plans.report import REPORT_END, REPORT_START, lesson_report
from lessonlens.plans.sqlbase import report_sql
from lessonlens.session import checkpointed, job_dir
from lessonlens.sinks.csv import read_report_csv, report_file_name, write_report_csv, write_report_files
from lessonlens.sinks.publish import publish_file, publish_key
from lessonlens.sinks.tables import write_table


def run_report(
    completions: DataFrame,
    learners: DataFrame,
    window: tuple[dt.date, dt.date],
    out_dir: str,
    publish_root: str | None = None,
    prefix: str | None = None,
    upload_day: dt.date | None = None,
) -> tuple[DataFrame, str, str | None]:
    """Build, write and publish the report of one window, from tables of any source.

    Returns the report rows, the written file and the published copy.
    """
    spark, (start, end) = completions.sparkSession, window
    report = checkpointed(lesson_report(completions, learners, start, end))
    path = write_report_csv(spark, report, out_dir, report_file_name(start, end))
    published = None
    if publish_root:
        published = publish_file(spark, path, publish_root, publish_key(path.rsplit("/", 1)[-1], upload_day, prefix))
    return report, path, published


def exported(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The exported completions and learners."""
    return sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir)


def daily_lesson_report(
    spark: SparkSession,
    data_dir: str,
    logical_day: str = "2026-03-16",
    out_dir: str | None = None,
    publish_root: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Scheduled run: the one-day report of the logical day, written and published."""
    folder = out_dir or job_dir(spark, "daily_lesson_report")
    report, _, _ = run_report(
        *exported(spark, data_dir), resolve_window(logical_day), f"{folder}/files", publish_root or f"{folder}/published", prefix
    )
    return report


DAILY_LESSON_REPORT_SQL = report_sql("2026-03-16", "2026-03-16")


def manual_range_report(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2026-3-1",
    end: str | None = "2026-03-15",
    logical_day: str = "2026-06-01",
    out_dir: str | None = None,
    publish_root: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Triggered run with optional text bounds; bad bounds raise before any data is read."""
    window = resolve_window(logical_day, start, end)
    folder = out_dir or job_dir(spark, "manual_range_report")
    report, _, _ = run_report(
        *exported(spark, data_dir), window, f"{folder}/files", publish_root or f"{folder}/published", prefix
    )
    return report


MANUAL_RANGE_REPORT_SQL = report_sql("2026-03-01", "2026-03-15")


def empty_range_report(
    spark: SparkSession, data_dir: str, start: str = "2031-03-01", end: str = "2031-03-31", out_dir: str | None = None
) -> DataFrame:
    """A window without completions: no rows, the three columns, a header-only file."""
    folder = out_dir or job_dir(spark, "empty_range_report")
    report, _, _ = run_report(*exported(spark, data_dir), (as_date(start), as_date(end)), f"{folder}/files")
    return report


EMPTY_RANGE_REPORT_SQL = report_sql("2031-03-01", "2031-03-31")


def report_csv_export(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END, out_dir: str | None = None
) -> DataFrame:
    """Write the range report as one CSV file and read it back record by record."""
    folder = out_dir or job_dir(spark, "report_csv_export")
    _, path, _ = run_report(*exported(spark, data_dir), (as_date(start), as_date(end)), f"{folder}/files")
    return read_report_csv(spark, path)


def daily_report_file_backfill(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-06-01",
    end: str = "2026-06-30",
    out_dir: str | None = None,
    publish_root: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Catch up missed daily runs: one published file per day of the range.

    Days are independent, so the whole range is counted in one plan and split
    into files by day, which the tasks write where they are published; empty
    days still get a header-only file.
    """
    first, last = as_date(start), as_date(end)
    folder = out_dir or job_dir(spark, "daily_report_file_backfill")
    report = lesson_report(*exported(spark, data_dir), first, last, ordered=False)
    day = F.col("Date")
    rows = checkpointed(report.withColumn("file_name", F.format_string("lesson_completion_report_%s_%s.csv", day, day)))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    place = publish_key("", None, prefix)
    published = rows.withColumn("file_name", F.concat(F.lit(place), "file_name"))
    names = [f"{place}{report_file_name(d, d)}" for d in days]
    write_report_files(spark, published, names, publish_root or f"{folder}/published")
    return rows.select("file_name", "Name", "number_of_lessons_completed", "Date")


DAILY_REPORT_FILE_BACKFILL_SQL = f"""
SELECT 'lesson_completion_report_' || "Date" || '_' || "Date" || '.csv' AS file_name, *
FROM ({report_sql('2026-06-01', '2026-06-30', ordered=False)})
"""


REQUESTED_ROWS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("file_name", T.StringType())]
    + list(schemas.REPORT.fields)
)


def requested_rows(
    requests: DataFrame, completions: DataFrame, learners: DataFrame, materialize: bool = False
) -> DataFrame:
    """Report rows of every valid request: ``request_id, file_name`` and the report columns.

    Each window is expanded to its days and joined to per-name daily counts on
    the day, an equi-join instead of a range join. Days are independent, so
    overlapping windows share the counting work and each still gets its rows.
    With ``materialize`` the daily counts (far fewer rows than the per-request
    rows) are checkpointed once, so several consumers do not recount.
    """
    windows = request_plans.valid_windows(requests)
    days = windows.select(
        "request_id", "file_name", F.explode(F.sequence("window_start", "window_end")).alias("Date")
    ).select("request_id", "file_name", F.date_format("Date", "yyyy-MM-dd").alias("Date"))
    # The outer bounds of all windows (one aggregate row of the small request
    # log) become literals, so the date range reaches the completions scan.
    outer = windows.agg(F.min("window_start").alias("lo"), F.max("window_end").alias("hi")).first()
    if outer is None or outer["lo"] is None:
        return completions.sparkSession.createDataFrame([], REQUESTED_ROWS)
    counts = lesson_report(completions, learners, outer["lo"], outer["hi"], ordered=False)
    if materialize:
        counts = checkpointed(counts)
    return days.join(counts, "Date").select("request_id", "file_name", "Name", "number_of_lessons_completed", "Date")


def requested_lesson_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill every recorded request: one file per valid request, failed runs recorded."""
    folder = out_dir or job_dir(spark, "requested_lesson_reports")
    requests = sources.read_requests(spark, data_dir)
    rows = requested_rows(
        requests, sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), materialize=True
    )
    # Requests with the same window share one file: write the rows of one of them.
    one_per_file = request_plans.valid_windows(requests).groupBy("file_name").agg(
        F.min("request_id").alias("request_id")
    )
    names = [r.file_name for r in one_per_file.select("file_name").collect()]
    file_rows = rows.join(one_per_file, ["request_id", "file_name"], "left_semi").drop("request_id")
    write_report_files(spark, file_rows, names, f"{folder}/files")
    failed = request_plans.resolve_windows(requests).where(F.col("status") != request_plans.OK)
    write_table(failed.select("request_id", "status", "start_date", "end_date", "logical_date"), f"{folder}/failed_runs")
    return rows.select("request_id", "Name", "number_of_lessons_completed", "Date")


REQUESTED_LESSON_REPORTS_SQL = f"""
WITH w AS (SELECT * FROM ({request_plans._PARSED_SQL}) WHERE status = 'ok'),
d AS (SELECT request_id, CAST(unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)) AS DATE) AS day FROM w),
r AS ({report_sql(None, None, ordered=False)})
SELECT d.request_id, r."Name", r.number_of_lessons_completed, r."Date"
FROM d JOIN r ON r."Date" = strftime(d.day, '%Y-%m-%d')
"""


def requested_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per recorded run: its window, status, file, report rows and lessons.

    Valid runs whose window has no completions are flagged ``header_only``:
    their published file holds the header line alone.
    """
    requests = sources.read_requests(spark, data_dir)
    rows = requested_rows(requests, sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir))
    per_request = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("number_of_lessons_completed").cast("long").alias("lessons")
    )
    windows = request_plans.resolve_windows(requests)
    file_name = F.when(
        F.col("status") == request_plans.OK,
        F.concat(
            F.lit("lesson_completion_report_"),
            F.date_format("window_start", "yyyy-MM-dd"),
            F.lit("_"),
            F.date_format("window_end", "yyyy-MM-dd"),
            F.lit(".csv"),
        ),
    )
    joined = windows.join(per_request, "request_id", "left")
    report_rows = F.coalesce("report_rows", F.lit(0))
    return joined.select(
        "request_id",
        "window_start",
        "window_end",
        "status",
        file_name.alias("file_name"),
        F.when(F.col("status") == request_plans.OK, report_rows).alias("report_rows"),
        F.when(F.col("status") == request_plans.OK, F.coalesce("lessons", F.lit(0))).alias("lessons"),
        ((F.col("status") == request_plans.OK) & (report_rows == 0)).alias("header_only"),
    )


REQUESTED_REPORT_SUMMARY_SQL = f"""
WITH w AS ({request_plans._PARSED_SQL}),
r AS (SELECT request_id, count(*) AS report_rows, sum(number_of_lessons_completed) AS lessons
      FROM ({REQUESTED_LESSON_REPORTS_SQL}) GROUP BY request_id)
SELECT w.request_id, w.window_start, w.window_end, w.status,
       CASE WHEN w.status = 'ok' THEN 'lesson_completion_report_' || strftime(w.window_start, '%Y-%m-%d') || '_'
                                      || strftime(w.window_end, '%Y-%m-%d') || '.csv' END AS file_name,
       CASE WHEN w.status = 'ok' THEN coalesce(r.report_rows, 0) END AS report_rows,
       CASE WHEN w.status = 'ok' THEN coalesce(r.lessons, 0) END AS lessons,
       w.status = 'ok' AND coalesce(r.report_rows, 0) = 0 AS header_only
FROM w LEFT JOIN r USING (request_id)
"""


def reconcile_files_with_table(spark: SparkSession, published: str, days: list[dt.date], table: DataFrame) -> DataFrame:
    """(name, day) rows where the files published under a folder and the report table disagree.

    A day counts as last published, whatever the window of its file.

    ``status`` is ``missing_in_file``, ``missing_in_table`` or ``count_differs``.
    A CSV file cannot tell a null name from an empty one, so both sides fold
    them together (and add up their counts) before comparing.
    """
    wanted = [d.isoformat() for d in days]
    folded = F.coalesce(F.col("Name"), F.lit(""))
    in_files = (
        last_published(spark, published)
        .where(F.col("Date").isin(wanted))
        .groupBy(folded.alias("name_key"), "Date")
        .agg(F.sum("number_of_lessons_completed").alias("file_count"))
        .alias("f")
    )
    in_table = (
        table.where(F.col("Date").isin(wanted))
        .groupBy(folded.alias("name_key"), "Date")
        .agg(F.sum("number_of_lessons_completed").alias("table_count"))
        .alias("t")
    )
    both = in_files.join(in_table, ["name_key", "Date"], "full_outer")
    status = (
        F.when(F.col("file_count").isNull(), F.lit("missing_in_file"))
        .when(F.col("table_count").isNull(), F.lit("missing_in_table"))
        .when(F.col("file_count") != F.col("table_count"), F.lit("count_differs"))
    )
    return both.select(
        F.concat(F.lit("lesson_completion_report_"), F.col("Date"), F.lit("_"), F.col("Date"), F.lit(".csv")).alias(
            "file_name"
        ),
        F.col("name_key").alias("Name"),
        "Date",
        F.col("file_count").cast("long").alias("file_count"),
        F.col("table_count").cast("long").alias("table_count"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def report_file_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-06-01",
    end: str = "2026-06-30",
    out_dir: str | None = None,
    publish_root: str | None = None,
) -> DataFrame:
    """Published daily files checked against a report table refreshed with the change log.

    The files are those under ``publish_root``. Without one, the days are first
    published from the exported directory. The result lists the rows whose
    files are stale and need publishing again.
    """
    from lessonlens.operators import directory
    from lessonlens.plans.tables import refresh_report_days, span_days
    from lessonlens.sinks.tables import read_table

    folder = out_dir or job_dir(spark, "report_file_reconciliation")
    if publish_root is None:
        publish_root = f"{folder}/published"
        daily_report_file_backfill(spark, data_dir, start, end, publish_root=publish_root)
    completions, learners = exported(spark, data_dir)
    current = directory.current_directory(learners, sources.read_changes(spark, data_dir))
    refresh_report_days(spark, completions, current, f"{folder}/report", start, end)
    table = read_table(spark, f"{folder}/report", schemas.REPORT)
    return reconcile_files_with_table(spark, publish_root, span_days(start, end), table)


def _reconciliation_sql() -> str:
    from lessonlens.plans.directory import CURRENT_DIRECTORY_SQL

    def counts(directory_sql: str) -> str:
        return f"""
SELECT coalesce(a.user_name, '') AS name_key, strftime(k.completion_date, '%Y-%m-%d') AS "Date", count(*) AS n
FROM (SELECT DISTINCT user_id, lesson_id, completion_date FROM lesson_completion
      WHERE user_id IS NOT NULL AND completion_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') k
JOIN ({directory_sql}) a ON a.user_id = k.user_id AND lower(a.active_status) = 'active'
GROUP BY 1, 2
"""

    return f"""
WITH f AS ({counts('SELECT * FROM learners')}), t AS ({counts(CURRENT_DIRECTORY_SQL)})
SELECT 'lesson_completion_report_' || "Date" || '_' || "Date" || '.csv' AS file_name, name_key AS "Name", "Date",
       f.n AS file_count, t.n AS table_count,
       CASE WHEN f.n IS NULL THEN 'missing_in_file' WHEN t.n IS NULL THEN 'missing_in_table'
            ELSE 'count_differs' END AS status
FROM f FULL OUTER JOIN t USING (name_key, "Date")
WHERE f.n IS NULL OR t.n IS NULL OR f.n <> t.n
"""


REPORT_FILE_RECONCILIATION_SQL = _reconciliation_sql()
