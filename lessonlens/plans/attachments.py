"""A report as CSV files that are small enough to mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import schemas, sources
from lessonlens.operators.cutting import with_file_numbers
from lessonlens.plans.report import SPAN_END, SPAN_START, lesson_report
from lessonlens.session import checkpointed, job_dir
from lessonlens.sinks.csv import CSV_WRITE_OPTIONS, csv_line, file_columns

MAIL_LIMIT = 1_000_000  # bytes of one attachment
CHUNK_BITS = 19  # at most 2 ** 19 neighbouring records are cut in one piece of work
HEADER_BYTES = len(",".join(schemas.REPORT_FILE_HEADER)) + 1


def write_attachments(ordered_report: DataFrame, folder: str, limit: int = MAIL_LIMIT) -> DataFrame:
    """Write an ordered report as files of at most ``limit`` bytes, ``{folder}/part=N/*.csv``.

    Every file has the header and takes the next records while they fit, but at
    least one. The files replace all that an earlier run left in ``folder``.
    Returns one row for each file: ``part, records, bytes, first_date, last_date``.
    An empty report gives one file with the header only.
    """
    place = F.monotonically_increasing_id()
    lines = ordered_report.select("*", (F.octet_length(csv_line()) + 1).cast("long").alias("size"), place.alias("id"))
    lines = checkpointed(lines.withColumn("chunk", F.shiftright("id", CHUNK_BITS)))
    parts = checkpointed(with_file_numbers(lines, limit - HEADER_BYTES))
    writer = parts.repartition("part").sortWithinPartitions("part", "id").select("part", *file_columns()).write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_WRITE_OPTIONS).partitionBy("part").csv(folder)
    if parts.isEmpty():
        parts.select(*file_columns()).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/part=1")
        return parts.sparkSession.createDataFrame(
            [(1, 0, HEADER_BYTES, None, None)], "part long, records long, bytes long, first_date string, last_date string"
        )
    return parts.groupBy("part").agg(
        F.count("*").alias("records"),
        (F.sum("size") + HEADER_BYTES).alias("bytes"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def report_mail_attachments(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, out_dir: str | None = None
) -> DataFrame:
    """The half-year's report, too large for one mail, as attachments within the size limit."""
    report = lesson_report(sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end)
    return write_attachments(report, f"{out_dir or job_dir(spark, 'report_mail_attachments')}/files")
