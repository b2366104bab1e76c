"""Row filters: active learners, date windows and incomplete records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.dates import as_date
from lessonlens.functions.status import counts_as_active

REQUIRED_COMPLETION_COLUMNS = ("user_id", "lesson_id", "completion_date")


def active_learners(learners: DataFrame) -> DataFrame:
    """Learners whose status counts as active, with id and name unchanged."""
    return learners.where(counts_as_active("active_status")).select(
        "user_id", "user_name"
    )


def completions_in_range(
    completions: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    date_col: str = "completion_date",
) -> DataFrame:
    """Records whose day lies in ``[start, end]``; null days never match.

    Literal bounds let Catalyst push the range into the Parquet scan (and into
    row-group statistics and date partitions). ``None`` leaves that side open.
    """
    cond = F.col(date_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(as_date(end)))
    return completions.where(cond)


def missing_value_reason() -> F.Column:
    """Name of the first required column that is null, else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_COMPLETION_COLUMNS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return reason


def invalid_completions(completions: DataFrame) -> DataFrame:
    """Records lacking a required value, with the first missing column as reason."""
    return completions.withColumn("reason", missing_value_reason()).where(
        F.col("reason").isNotNull()
    )


def complete_completions(completions: DataFrame) -> DataFrame:
    """Records holding every required value; the complement of the quarantine."""
    cond = F.lit(True)
    for name in REQUIRED_COMPLETION_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return completions.where(cond)
