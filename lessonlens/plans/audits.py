"""Audits of the completions log: incomplete and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import sources
from lessonlens.operators import filters
from lessonlens.schemas import COMPLETIONS
from lessonlens.session import job_dir
from lessonlens.sinks.tables import read_table, write_table

QUARANTINE_SCHEMA = T.StructType(list(COMPLETIONS.fields) + [T.StructField("reason", T.StringType())])


def quarantine_incomplete(completions: DataFrame, quarantine_path: str) -> DataFrame:
    """Write records lacking a required value to their own table; return the complete ones.

    The complete records pass on unchanged (same columns, repeats kept), so
    the report reads only records holding every required value.
    """
    write_table(filters.invalid_completions(completions), quarantine_path)
    return filters.complete_completions(completions)


def invalid_completion_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine records lacking a user, lesson or day, with the first missing column as reason."""
    path = f"{out_dir or job_dir(spark, 'invalid_completion_rows')}/quarantine"
    quarantine_incomplete(sources.read_completions(spark, data_dir), path)
    return read_table(spark, path, QUARANTINE_SCHEMA)


INVALID_COMPLETION_ROWS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'user_id' WHEN lesson_id IS NULL THEN 'lesson_id'
               ELSE 'completion_date' END AS reason
FROM lesson_completion
WHERE user_id IS NULL OR lesson_id IS NULL OR completion_date IS NULL
"""


def duplicate_completion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: records, distinct lessons, repeats the report removes, and full copies.

    Three stacked aggregates, each with a partial step: distinct whole rows,
    then distinct (learner, lesson), then the day.
    """
    rows = sources.read_completions(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("completion_date").isNotNull()
    )
    whole = rows.groupBy("completion_date", "user_id", "lesson_id", "completion_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_lesson = whole.groupBy("completion_date", "user_id", "lesson_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_day = per_lesson.groupBy("completion_date").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("completions"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
    )
    return per_day.select(
        "completion_date",
        "records",
        "completions",
        (F.col("records") - F.col("completions")).alias("repeated_records"),
        (F.col("records") - F.col("distinct_rows")).alias("full_copies"),
    )


DUPLICATE_COMPLETION_AUDIT_SQL = """
SELECT completion_date, count(*) AS records,
       count(DISTINCT (user_id, lesson_id)) AS completions,
       count(*) - count(DISTINCT (user_id, lesson_id)) AS repeated_records,
       count(*) - count(DISTINCT (completion_id, user_id, lesson_id, completion_date)) AS full_copies
FROM lesson_completion
WHERE user_id IS NOT NULL AND completion_date IS NOT NULL
GROUP BY completion_date
"""
