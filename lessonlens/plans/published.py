"""Reports as they were first published, and what later records changed in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.status import counts_as_active
from lessonlens.operators import counting, filters
from lessonlens.operators.landing import first_publications, held_at, known_state, record_periods


def published_reports(
    publications: DataFrame, learners: DataFrame, changes: DataFrame, completions: DataFrame, feed: DataFrame
) -> DataFrame:
    """Every published day's report from what had landed when its file first appeared.

    A version of a record can only count on its own day, so it is checked
    against that day's cut-off alone. Lessons are counted per learner and day
    before the learner's state at the cut-off is looked up.
    """
    days = first_publications(publications)
    versions = record_periods(completions, feed).where(F.col("user_id").isNotNull())
    lessons = (
        versions.join(days, F.col("completion_date") == F.col("report_date"))
        .where(held_at("first_published_at"))
        .select("user_id", "lesson_id", "completion_date", F.col("first_published_at").alias("moment"))
        .distinct()
    )
    per_day = lessons.groupBy("user_id", "completion_date", "moment").agg(F.count("*").alias("lessons"))
    named = known_state(learners, changes, per_day).where(counts_as_active("active_status"))
    return counting.as_report(counting.name_day_counts(named))


def report_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published daily reports as they stood when first published."""
    return published_reports(
        sources.read_table(spark, data_dir, "report_publications"),
        sources.read_learners(spark, data_dir),
        sources.read_table(spark, data_dir, "learner_change_feed"),
        sources.read_completions(spark, data_dir),
        sources.read_feed(spark, data_dir),
    )


_CUT_OFFS_SQL = "SELECT report_date, min(published_at) AS cut_off FROM report_publications GROUP BY report_date"

# The records of every published day as known at its cut-off.
_PUBLISHED_LESSONS_SQL = f"""
SELECT DISTINCT d.report_date, d.cut_off, r.user_id, r.lesson_id
FROM ({_CUT_OFFS_SQL}) d, LATERAL (
  SELECT * FROM (
    SELECT completion_id, user_id, lesson_id, completion_date,
           row_number() OVER (PARTITION BY completion_id ORDER BY arrived_at DESC NULLS LAST) AS place
    FROM (SELECT completion_id, user_id, lesson_id, completion_date, NULL::TIMESTAMPTZ AS arrived_at
          FROM lesson_completion
          UNION ALL
          SELECT completion_id, user_id, lesson_id, completion_date, arrived_at FROM completion_feed
          WHERE arrived_at <= d.cut_off)
  ) WHERE place = 1 AND completion_date = d.report_date AND user_id IS NOT NULL) r
"""

REPORT_AS_PUBLISHED_SQL = f"""
SELECT s.user_name AS "Name", count(*) AS number_of_lessons_completed, strftime(s.report_date, '%Y-%m-%d') AS "Date"
FROM (
  SELECT l.report_date, l.user_id, l.lesson_id, c.user_name, c.active_status,
         row_number() OVER (PARTITION BY l.report_date, l.user_id, l.lesson_id
                            ORDER BY c.changed_at DESC NULLS LAST, c.landed_at DESC NULLS LAST) AS place
  FROM ({_PUBLISHED_LESSONS_SQL}) l
  JOIN (SELECT user_id, user_name, active_status, NULL::TIMESTAMPTZ AS changed_at, NULL::TIMESTAMPTZ AS landed_at
        FROM learners
        UNION ALL SELECT user_id, user_name, active_status, changed_at, landed_at FROM learner_change_feed) c
    ON c.user_id = l.user_id AND (c.landed_at IS NULL OR c.landed_at <= l.cut_off)) s
WHERE place = 1 AND lower(s.active_status) = 'active'
GROUP BY s.user_name, s.report_date
"""


def late_changes(publications: DataFrame, completions: DataFrame, feed: DataFrame, learners: DataFrame) -> DataFrame:
    """Per published day, lessons and report rows that differ between its first file and today.

    Only record versions that hold at one of the two times and not at the other
    can make a difference. They name the report rows (name and day) to compare;
    all other learners' records are left out before anything is counted.
    """
    days = first_publications(publications)
    active = filters.active_learners(learners)
    versions = (
        record_periods(completions, feed)
        .where(F.col("user_id").isNotNull())
        .join(days, F.col("completion_date") == F.col("report_date"))
        .select("user_id", "lesson_id", "report_date", held_at("first_published_at").alias("was"), F.col("until").isNull().alias("now"))
        .where("was OR now")
    )
    moved = versions.where("was <> now").select("user_id", "report_date").distinct()
    rows = moved.join(active, "user_id").select("user_name", "report_date").distinct().alias("r")
    # All learners of a touched name count towards its report row.
    namesakes = active.alias("a").join(rows, F.col("a.user_name").eqNullSafe(F.col("r.user_name")))
    touched = namesakes.select("user_id", "a.user_name", "report_date")
    lessons = (
        versions.join(touched, ["user_id", "report_date"])
        .groupBy("report_date", "user_name", "user_id", "lesson_id")
        .agg(F.max("was").alias("was"), F.max("now").alias("now"))
    )

    def number(condition: str, name: str) -> F.Column:
        return F.count_if(F.expr(condition)).alias(name)

    per_name = lessons.groupBy("report_date", "user_name").agg(
        number("now AND NOT was", "added"), number("was AND NOT now", "removed"), number("was", "before"), number("now", "after")
    )
    per_day = per_name.groupBy("report_date").agg(
        F.sum("added").alias("lessons_added"),
        F.sum("removed").alias("lessons_removed"),
        number("before = 0 AND after > 0", "rows_added"),
        number("before > 0 AND after = 0", "rows_removed"),
        number("before > 0 AND after > 0 AND before <> after", "rows_changed"),
    )
    counts = [c for c in per_day.columns if c != "report_date"]
    return days.join(per_day, "report_date", "left").select(
        "report_date", "first_published_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What records that arrived after a day's first file changed in its report."""
    return late_changes(
        sources.read_table(spark, data_dir, "report_publications"),
        sources.read_completions(spark, data_dir),
        sources.read_feed(spark, data_dir),
        sources.read_learners(spark, data_dir),
    )


LATE_ARRIVAL_IMPACT_SQL = f"""
WITH was AS (SELECT l.report_date, a.user_name, l.user_id, l.lesson_id FROM ({_PUBLISHED_LESSONS_SQL}) l
             JOIN learners a ON a.user_id = l.user_id AND lower(a.active_status) = 'active'),
newest AS (
  SELECT user_id, lesson_id, completion_date,
         row_number() OVER (PARTITION BY completion_id ORDER BY arrived_at DESC NULLS LAST) AS place
  FROM (SELECT *, NULL::TIMESTAMPTZ AS arrived_at FROM lesson_completion UNION ALL SELECT * FROM completion_feed)),
today AS (SELECT DISTINCT c.completion_date AS report_date, a.user_name, c.user_id, c.lesson_id FROM newest c
          JOIN learners a ON a.user_id = c.user_id AND lower(a.active_status) = 'active' WHERE c.place = 1),
lessons AS (
  SELECT report_date, count(*) FILTER (WHERE side = 2) AS added, count(*) FILTER (WHERE side = 1) AS removed
  FROM (SELECT report_date, sum(s) AS side
        FROM (SELECT report_date, user_id, lesson_id, 1 AS s FROM was UNION ALL SELECT report_date, user_id, lesson_id, 2 FROM today)
        GROUP BY report_date, user_id, lesson_id)
  GROUP BY report_date),
names AS (
  SELECT report_date, count(*) FILTER (WHERE b = 0) AS added, count(*) FILTER (WHERE a = 0) AS removed,
         count(*) FILTER (WHERE a > 0 AND b > 0 AND a <> b) AS changed
  FROM (SELECT report_date, user_name, sum(b) AS b, sum(a) AS a
        FROM (SELECT report_date, user_name, 1 AS b, 0 AS a FROM was UNION ALL SELECT report_date, user_name, 0, 1 FROM today)
        GROUP BY report_date, user_name)
  GROUP BY report_date)
SELECT d.report_date, d.cut_off AS first_published_at, coalesce(l.added, 0) AS lessons_added,
       coalesce(l.removed, 0) AS lessons_removed, coalesce(n.added, 0) AS rows_added,
       coalesce(n.removed, 0) AS rows_removed, coalesce(n.changed, 0) AS rows_changed
FROM ({_CUT_OFFS_SQL}) d LEFT JOIN lessons l USING (report_date) LEFT JOIN names n USING (report_date)
"""
