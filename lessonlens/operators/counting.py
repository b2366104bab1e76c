"""The counting rules of the lesson report.

A completion is counted once per learner, lesson and day; a null lesson id is
one lesson. The report has one row per exact learner name and day, so learners
sharing a name merge into one row and their shared lessons count once each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.dates import iso_date
from lessonlens.operators.filters import active_learners, completions_in_range
from lessonlens.operators.joins import with_names


def distinct_completions(
    completions: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Distinct ``(user_id, lesson_id, completion_date)`` in the range, learners known or not.

    The range and not-null filters reach the scan. Repeats are removed on the
    whole key before any join, so one learner's rows spread over all tasks.
    """
    in_range = completions_in_range(completions, start, end).where(F.col("user_id").isNotNull())
    return in_range.select("user_id", "lesson_id", "completion_date").distinct()


def base_completions(
    completions: DataFrame,
    learners: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Distinct ``(user_id, user_name, lesson_id, completion_date)`` of active learners.

    For results that need single lessons. Nothing after the join relies on its
    partitioning by learner, so adaptive execution may split a skewed one.
    """
    named = with_names(distinct_completions(completions, start, end), active_learners(learners))
    return named.select("user_id", "user_name", "lesson_id", "completion_date")


def lessons_per_day(keys: DataFrame) -> DataFrame:
    """Distinct completions counted per learner and day: ``user_id, completion_date, lessons``."""
    return keys.groupBy("user_id", "completion_date").agg(F.count(F.lit(1)).alias("lessons"))


def learner_day_counts(
    completions: DataFrame,
    learners: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Lessons per active learner and day: ``user_id, completion_date, lessons, user_name``.

    Names join after counting, so even a login shared by thousands of people
    brings one row per day to the join.
    """
    counts = lessons_per_day(distinct_completions(completions, start, end))
    return with_names(counts, active_learners(learners))


def name_day_counts(learner_days: DataFrame) -> DataFrame:
    """Lessons per exact name and day, summed over the learners of that name."""
    return learner_days.groupBy("user_name", "completion_date").agg(F.sum("lessons").alias("lessons"))


def as_report(counts: DataFrame, *others: str) -> DataFrame:
    """Rename to the report's columns: ``Name, number_of_lessons_completed, Date``, after any others named."""
    return counts.select(
        *others,
        F.col("user_name").alias("Name"),
        F.col("lessons").alias("number_of_lessons_completed"),
        iso_date("completion_date").alias("Date"),
    )


def order_report(report: DataFrame) -> DataFrame:
    """Date, then name in binary UTF-8 order with null first (no ties: it is the key)."""
    return report.orderBy(F.col("Date").asc_nulls_first(), F.col("Name").asc_nulls_first())
