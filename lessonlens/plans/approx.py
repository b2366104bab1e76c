"""Approximate daily summaries for very large completion tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.dates import as_date, iso_date
from lessonlens.operators import approx, counting, filters, joins
from lessonlens.plans.report import SPAN_END, SPAN_START


def approx_distinct_learners_per_day(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct learners with any completion record, per day (HyperLogLog++)."""
    rows = filters.completions_in_range(sources.read_completions(spark, data_dir), start, end).where(
        F.col("user_id").isNotNull()
    )
    return rows.groupBy("completion_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_learners")
    )


def approx_rolling_active_learners(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Approximate 7-day and 30-day distinct active learners for every day of the span."""
    first = as_date(start) - dt.timedelta(days=29)
    rows = filters.completions_in_range(sources.read_completions(spark, data_dir), first, end).where(
        F.col("user_id").isNotNull()
    )
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    of_active = joins.of_learners(rows.select("user_id", "completion_date"), active)
    rolling = approx.rolling_distinct(
        approx.daily_sketches(of_active), {"learners_7d": 7, "learners_30d": 30}
    )
    days = approx.calendar(spark, start, end)
    return days.join(rolling, "completion_date", "left").select(
        "completion_date",
        F.coalesce("learners_7d", F.lit(0)).alias("learners_7d"),
        F.coalesce("learners_30d", F.lit(0)).alias("learners_30d"),
    )


def approx_daily_count_quantiles(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, accuracy: int = 10000
) -> DataFrame:
    """Per day: report rows and approximate median and 90th percentile of their counts."""
    counts = counting.name_day_counts(
        counting.learner_day_counts(
            sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end
        )
    )
    q = F.percentile_approx("lessons", [0.5, 0.9], accuracy)
    return counts.groupBy("completion_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        iso_date("completion_date").alias("Date"),
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
    )


def approx_top_lessons(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Lessons holding at least ``share`` of all records with a lesson, with their counts.

    One scan: a partial count per lesson in every task (the map-side combine
    is the one pass), a shuffle of one row per lesson and task, then the
    threshold against the total, a scalar subquery over the per-lesson counts.
    The counts are exact, so they are within any tolerance of the truth.
    """
    counts = (
        sources.read_completions(spark, data_dir)
        .where(F.col("lesson_id").isNotNull())
        .groupBy("lesson_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total)
