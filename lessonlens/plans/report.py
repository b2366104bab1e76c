"""The lesson report and the filter, join and deduplication steps it is built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.operators import counting, dedup, filters, joins
from lessonlens.plans.sqlbase import ACTIVE_SQL, base_sql, report_sql

REPORT_START = "2026-02-01"
REPORT_END = "2026-04-30"
SPAN_START = "2026-01-01"
SPAN_END = "2026-06-30"


def lesson_report(
    completions: DataFrame,
    learners: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    ordered: bool = True,
) -> DataFrame:
    """Lessons completed per active learner name and day over ``[start, end]``.

    Plan: filtered scan -> distinct learner, lesson and day -> count per
    learner and day -> join to active learners -> sum per name and day -> ISO
    date -> (optional) sort by date and name. ``None`` bounds report every date
    present.
    """
    days = counting.learner_day_counts(completions, learners, start, end)
    report = counting.as_report(counting.name_day_counts(days))
    return counting.order_report(report) if ordered else report


# --- jobs -----------------------------------------------------------------


def range_lesson_report(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """The published report over an inclusive date range, ordered by date and name."""
    return lesson_report(
        sources.read_completions(spark, data_dir),
        sources.read_learners(spark, data_dir),
        start,
        end,
    )


RANGE_LESSON_REPORT_SQL = report_sql(REPORT_START, REPORT_END)


def lesson_counts_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over every completion date present, odd dates included."""
    return lesson_report(
        sources.read_completions(spark, data_dir),
        sources.read_learners(spark, data_dir),
        None,
        None,
        ordered=False,
    )


LESSON_COUNTS_ALL_DAYS_SQL = report_sql(None, None, ordered=False)


def active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose status counts as active: ``user_id, user_name``."""
    return filters.active_learners(sources.read_learners(spark, data_dir))


ACTIVE_LEARNERS_SQL = ACTIVE_SQL


def completions_in_range(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Completion records dated inside ``[start, end]``, repeats kept."""
    return filters.completions_in_range(sources.read_completions(spark, data_dir), start, end)


COMPLETIONS_IN_RANGE_SQL = f"""
SELECT * FROM lesson_completion
WHERE completion_date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'
"""


def window_completions_source(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """The report's input: in-window records of active learners, unmerged.

    The learner filter is a semi join planned by Spark, not an id list built
    on the driver.
    """
    in_window = filters.completions_in_range(
        sources.read_completions(spark, data_dir), start, end
    ).where(F.col("user_id").isNotNull())
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    return joins.of_learners(in_window, active)


WINDOW_COMPLETIONS_SOURCE_SQL = f"""
SELECT c.* FROM lesson_completion c
WHERE c.completion_date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'
  AND c.user_id IN (SELECT user_id FROM ({ACTIVE_SQL}))
"""


def active_learner_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completion record of an active learner, all dates, repeats kept."""
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    return joins.of_learners(sources.read_completions(spark, data_dir), active)


ACTIVE_LEARNER_COMPLETIONS_SQL = f"""
SELECT c.* FROM lesson_completion c
WHERE c.user_id IN (SELECT user_id FROM ({ACTIVE_SQL}))
"""


def named_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion records of active learners with the learner's name attached."""
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    return joins.with_names(sources.read_completions(spark, data_dir), active).select(
        "completion_id", "user_id", "lesson_id", "completion_date", "user_name"
    )


NAMED_COMPLETIONS_SQL = f"""
SELECT c.completion_id, c.user_id, c.lesson_id, c.completion_date, a.user_name
FROM lesson_completion c JOIN ({ACTIVE_SQL}) a ON a.user_id = c.user_id
"""


def latest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per learner, lesson and day: the one with the highest id."""
    return dedup.latest_completions(sources.read_completions(spark, data_dir))


LATEST_COMPLETIONS_SQL = """
SELECT max(completion_id) AS completion_id, user_id, lesson_id, completion_date
FROM lesson_completion
GROUP BY user_id, lesson_id, completion_date
"""


def daily_counts_by_learner_id(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Daily lessons per active learner id, so namesakes stay apart."""
    days = counting.learner_day_counts(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end
    )
    return days.select("user_id", "completion_date", "user_name", "lessons")


DAILY_COUNTS_BY_LEARNER_ID_SQL = f"""
SELECT user_id, completion_date, any_value(user_name) AS user_name, count(*) AS lessons
FROM ({base_sql(REPORT_START, REPORT_END)}) b
GROUP BY user_id, completion_date
"""
