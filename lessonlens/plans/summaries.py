"""Summaries built on the report's counting rules.

All of them start from distinct (learner, lesson, day) over the completion
span. Each aggregates in layers, every layer a hash aggregate with a partial
step before its shuffle, and results per learner or name join the directory
after counting, so a very active learner brings few rows to the join.
Windows are only partitioned by keys whose partitions are bounded by the
number of days in the span (one learner's days, one name's days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.dates import iso_date, month_start, week_start
from lessonlens.operators import counting, filters, joins, ranking
from lessonlens.plans.report import REPORT_END, REPORT_START, SPAN_END, SPAN_START
from lessonlens.plans.sqlbase import ACTIVE_SQL, base_sql


def _base(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    return counting.base_completions(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end
    )


def _keys(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return counting.distinct_completions(sources.read_completions(spark, data_dir), start, end)


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.active_learners(sources.read_learners(spark, data_dir))


def _learner_days(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return counting.learner_day_counts(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), start, end
    )


def _report_rows(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Report rows as ``Name, Date, lessons`` (unordered)."""
    counts = counting.name_day_counts(_learner_days(spark, data_dir, start, end))
    return counts.select(
        F.col("user_name").alias("Name"), iso_date("completion_date").alias("Date"), "lessons"
    )


def _report_sql(start: str, end: str) -> str:
    return f"""
SELECT user_name AS "Name", strftime(completion_date, '%Y-%m-%d') AS "Date",
       count(*) AS lessons, completion_date
FROM ({base_sql(start, end)}) b
GROUP BY user_name, completion_date
"""


def daily_totals(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per day: lessons, distinct learners and report rows (distinct names, null one)."""
    per_name = _learner_days(spark, data_dir, start, end).groupBy("completion_date", "user_name").agg(
        F.sum("lessons").alias("lessons"), F.count(F.lit(1)).alias("learners")
    )
    return per_name.groupBy("completion_date").agg(
        F.sum("lessons").cast("long").alias("lessons"),
        F.sum("learners").cast("long").alias("learners"),
        F.count(F.lit(1)).alias("report_rows"),
    )


DAILY_TOTALS_SQL = f"""
SELECT completion_date, count(*) AS lessons, count(DISTINCT user_id) AS learners,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS report_rows
FROM ({base_sql(SPAN_START, SPAN_END)}) b
GROUP BY completion_date
"""


def report_rollup(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The report with per-name, per-day and grand-total subtotals (``cube``).

    The cube runs over the already-counted report rows, so its expansion is
    four rows per report row, not per completion.
    """
    rows = _report_rows(spark, data_dir, start, end)
    cubed = rows.cube("Name", "Date").agg(
        F.sum("lessons").cast("long").alias("lessons"),
        F.grouping("Name").alias("g_name"),
        F.grouping("Date").alias("g_date"),
    )
    level = (
        F.when((F.col("g_name") == 0) & (F.col("g_date") == 0), "name_day")
        .when(F.col("g_name") == 0, "name")
        .when(F.col("g_date") == 0, "day")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "Name", "Date", "lessons")


REPORT_ROLLUP_SQL = f"""
WITH r AS ({_report_sql(REPORT_START, REPORT_END)})
SELECT 'name_day' AS level, "Name", "Date", lessons FROM r
UNION ALL SELECT 'name', "Name", NULL, sum(lessons) FROM r GROUP BY "Name"
UNION ALL SELECT 'day', NULL, "Date", sum(lessons) FROM r GROUP BY "Date"
UNION ALL SELECT 'all', NULL, NULL, sum(lessons) FROM r
"""


def _counts_by_name_and(period, period_name: str, spark, data_dir, start, end) -> DataFrame:
    per_day = counting.name_day_counts(_learner_days(spark, data_dir, start, end))
    return per_day.groupBy(F.col("user_name").alias("Name"), period("completion_date").alias(period_name)).agg(
        F.sum("lessons").cast("long").alias("lessons"), F.count(F.lit(1)).alias("active_days")
    )


def weekly_counts_by_name(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Lessons and active days per exact name and Monday-based week."""
    return _counts_by_name_and(week_start, "week_start", spark, data_dir, start, end)


WEEKLY_COUNTS_BY_NAME_SQL = f"""
SELECT user_name AS "Name", CAST(date_trunc('week', completion_date) AS DATE) AS week_start,
       count(*) AS lessons, count(DISTINCT completion_date) AS active_days
FROM ({base_sql(SPAN_START, SPAN_END)}) b
GROUP BY 1, 2
"""


def monthly_counts_by_name(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Lessons and active days per exact name and calendar month."""
    return _counts_by_name_and(month_start, "month_start", spark, data_dir, start, end)


MONTHLY_COUNTS_BY_NAME_SQL = f"""
SELECT user_name AS "Name", CAST(date_trunc('month', completion_date) AS DATE) AS month_start,
       count(*) AS lessons, count(DISTINCT completion_date) AS active_days
FROM ({base_sql(SPAN_START, SPAN_END)}) b
GROUP BY 1, 2
"""


def top_learners_per_day(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, k: int = 10
) -> DataFrame:
    """Per day, the report names with the most lessons, ties at the boundary kept."""
    rows = _report_rows(spark, data_dir, start, end)
    return ranking.top_k_with_ties(rows, "lessons", k, partition_by=["Date"]).select(
        "Date", "Name", "lessons", "rank"
    )


TOP_LEARNERS_PER_DAY_SQL = f"""
SELECT "Date", "Name", lessons, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY "Date" ORDER BY lessons DESC) AS rnk
  FROM ({_report_sql(SPAN_START, SPAN_END)})
) WHERE rnk <= 10
"""


def top_learners_overall(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END, k: int = 100
) -> DataFrame:
    """The active learners (by id) with the most lessons over the span, ties kept."""
    per_learner = _keys(spark, data_dir, start, end).groupBy("user_id").agg(F.count(F.lit(1)).alias("lessons"))
    named = joins.with_names(per_learner, _active(spark, data_dir))
    return ranking.top_k_with_ties(named, "lessons", k).select(
        "user_id", "user_name", "lessons", "rank"
    )


TOP_LEARNERS_OVERALL_SQL = f"""
SELECT user_id, user_name, lessons, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT user_id, any_value(user_name) AS user_name, count(*) AS lessons,
         rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM ({base_sql(SPAN_START, SPAN_END)}) b GROUP BY user_id
) WHERE rnk <= 100
"""


def lesson_popularity(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per lesson: base completions, distinct learners and distinct days."""
    base = _base(spark, data_dir, start, end).where(F.col("lesson_id").isNotNull())
    return base.groupBy("lesson_id").agg(
        F.count(F.lit(1)).alias("completions"),
        F.count_distinct("user_id").alias("learners"),
        F.count_distinct("completion_date").alias("days"),
    )


LESSON_POPULARITY_SQL = f"""
SELECT lesson_id, count(*) AS completions, count(DISTINCT user_id) AS learners,
       count(DISTINCT completion_date) AS days
FROM ({base_sql(SPAN_START, SPAN_END)}) b
WHERE lesson_id IS NOT NULL
GROUP BY lesson_id
"""


def repeat_lesson_completions(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Learner and lesson pairs completed on two or more distinct days."""
    keys = _keys(spark, data_dir, start, end).where(F.col("lesson_id").isNotNull())
    pairs = keys.groupBy("user_id", "lesson_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("completion_date").alias("first_date"),
        F.max("completion_date").alias("last_date"),
    )
    return joins.of_learners(pairs.where(F.col("days") >= 2), _active(spark, data_dir))


REPEAT_LESSON_COMPLETIONS_SQL = f"""
SELECT user_id, lesson_id, count(DISTINCT completion_date) AS days,
       min(completion_date) AS first_date, max(completion_date) AS last_date
FROM ({base_sql(SPAN_START, SPAN_END)}) b
WHERE lesson_id IS NOT NULL
GROUP BY user_id, lesson_id
HAVING count(DISTINCT completion_date) >= 2
"""


def learner_activity_summary(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per active learner: first and last day, active days, lessons, distinct lessons."""
    per_learner = _keys(spark, data_dir, start, end).groupBy("user_id").agg(
        F.min("completion_date").alias("first_date"),
        F.max("completion_date").alias("last_date"),
        F.count_distinct("completion_date").alias("active_days"),
        F.count(F.lit(1)).alias("lessons"),
        F.count_distinct("lesson_id").alias("distinct_lessons"),
    )
    return joins.with_names(per_learner, _active(spark, data_dir)).select(
        "user_id", "user_name", "first_date", "last_date", "active_days", "lessons", "distinct_lessons"
    )


LEARNER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, any_value(user_name) AS user_name, min(completion_date) AS first_date,
       max(completion_date) AS last_date, count(DISTINCT completion_date) AS active_days,
       count(*) AS lessons, count(DISTINCT lesson_id) AS distinct_lessons
FROM ({base_sql(SPAN_START, SPAN_END)}) b
GROUP BY user_id
"""


def _active_days(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Distinct (user_id, completion_date) of active learners in the window."""
    in_window = filters.completions_in_range(
        sources.read_completions(spark, data_dir), start, end
    ).where(F.col("user_id").isNotNull())
    days = in_window.select("user_id", "completion_date").distinct()
    return joins.of_learners(days, _active(spark, data_dir))


def learner_activity_streaks(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per active learner, the longest run of consecutive active days (earliest on ties).

    Gaps and islands: a day minus its position in the learner's ordered days
    is constant along a run. The window holds one learner's distinct days.
    """
    days = _active_days(spark, data_dir, start, end)
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("completion_date"))
    islands = days.withColumn("island", F.date_sub("completion_date", position))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("completion_date").alias("streak_start"),
        F.max("completion_date").alias("streak_end"),
    )
    best = runs.groupBy("user_id").agg(
        F.max(
            F.struct(
                F.col("length"),
                (-F.unix_date("streak_start")).alias("neg_start"),
                F.col("streak_start"),
                F.col("streak_end"),
            )
        ).alias("best")
    )
    return best.select(
        "user_id",
        F.col("best.length").alias("longest_streak"),
        F.col("best.streak_start").alias("streak_start"),
        F.col("best.streak_end").alias("streak_end"),
    )


_ACTIVE_DAYS_SQL = f"""
SELECT DISTINCT c.user_id, c.completion_date
FROM lesson_completion c JOIN ({ACTIVE_SQL}) a ON a.user_id = c.user_id
WHERE c.completion_date BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}'
"""

LEARNER_ACTIVITY_STREAKS_SQL = f"""
WITH d AS ({_ACTIVE_DAYS_SQL}),
i AS (SELECT user_id, completion_date,
             completion_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY completion_date) AS INTEGER) AS island
      FROM d),
r AS (SELECT user_id, CAST(count(*) AS INTEGER) AS len, min(completion_date) AS s, max(completion_date) AS e
      FROM i GROUP BY user_id, island)
SELECT user_id, len AS longest_streak, s AS streak_start, e AS streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s ASC) AS rn FROM r
) WHERE rn = 1
"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Learners per first-activity week and later active week, with cohort size."""
    weeks = _active_days(spark, data_dir, start, end).select(
        "user_id", week_start("completion_date").alias("week")
    ).distinct()
    with_cohort = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    cells = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("learners"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("learners"))).over(
        Window.partitionBy("cohort_week")
    )
    return cells.withColumn("cohort_size", size)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', completion_date) AS DATE) AS week FROM ({_ACTIVE_DAYS_SQL})),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS learners, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY 1, 2
"""


def day_over_day_change(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Each report row with the same name's previous reported day and the change."""
    rows = _report_rows(spark, data_dir, start, end)
    by_name = Window.partitionBy("Name").orderBy("Date")
    return rows.select(
        "Name",
        "Date",
        "lessons",
        F.lag("Date").over(by_name).alias("prev_date"),
        F.lag("lessons").over(by_name).alias("prev_lessons"),
    ).withColumn("change", F.col("lessons") - F.col("prev_lessons"))


DAY_OVER_DAY_CHANGE_SQL = f"""
SELECT "Name", "Date", lessons,
       lag("Date") OVER w AS prev_date, lag(lessons) OVER w AS prev_lessons,
       lessons - lag(lessons) OVER w AS change
FROM ({_report_sql(SPAN_START, SPAN_END)})
WINDOW w AS (PARTITION BY "Name" ORDER BY "Date")
"""


def rolling_7_day_counts(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Each report row with the name's lessons over the seven days ending that day."""
    counts = counting.name_day_counts(_learner_days(spark, data_dir, start, end))
    seven_days = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("completion_date"))
        .rangeBetween(-6, 0)
    )
    return counts.select(
        F.col("user_name").alias("Name"),
        iso_date("completion_date").alias("Date"),
        "lessons",
        F.sum("lessons").over(seven_days).cast("long").alias("lessons_7d"),
    )


ROLLING_7_DAY_COUNTS_SQL = f"""
SELECT "Name", "Date", lessons,
       sum(lessons) OVER (PARTITION BY "Name" ORDER BY completion_date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS lessons_7d
FROM ({_report_sql(SPAN_START, SPAN_END)})
"""


def daily_count_histogram(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per day, how many report rows have each lesson count."""
    rows = _report_rows(spark, data_dir, start, end)
    return rows.groupBy("Date", "lessons").agg(F.count(F.lit(1)).alias("report_rows"))


DAILY_COUNT_HISTOGRAM_SQL = f"""
SELECT "Date", lessons, count(*) AS report_rows
FROM ({_report_sql(SPAN_START, SPAN_END)})
GROUP BY 1, 2
"""
