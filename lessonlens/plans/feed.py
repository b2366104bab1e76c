"""Batch jobs over the landing feed: lag profiles, redeliveries, conflicts and the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import schemas, sources
from lessonlens.operators import feed as feed_ops
from lessonlens.session import checkpointed, job_dir
from lessonlens.sinks.keyed import KeyedTable, by_range


def feed_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completion day: feed rows by arrival lag in whole UTC days."""
    rows = sources.read_feed(spark, data_dir).where(F.col("completion_date").isNotNull())
    lagged = rows.select("completion_date", feed_ops.lag_days().alias("lag"))
    return lagged.groupBy("completion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") <= 0, 1)).alias("same_day"),
        F.count(F.when(F.col("lag").between(1, 2), 1)).alias("lag_1_2"),
        F.count(F.when(F.col("lag") > 2, 1)).alias("lag_over_2"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


FEED_ARRIVAL_LAG_PROFILE_SQL = """
WITH f AS (SELECT completion_date,
                  CAST(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) - completion_date AS INTEGER) AS lag
           FROM completion_feed WHERE completion_date IS NOT NULL)
SELECT completion_date, count(*) AS rows,
       count(*) FILTER (WHERE lag <= 0) AS same_day,
       count(*) FILTER (WHERE lag BETWEEN 1 AND 2) AS lag_1_2,
       count(*) FILTER (WHERE lag > 2) AS lag_over_2,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM f GROUP BY completion_date
"""


def feed_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids the feed delivered more than once, and whether the table held them."""
    repeated = (
        sources.read_feed(spark, data_dir)
        .groupBy("completion_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    held = (
        sources.read_completions(spark, data_dir)
        .select("completion_id")
        .distinct()
        .withColumn("in_snapshot", F.lit(True))
    )
    return repeated.join(held, "completion_id", "left").select(
        "completion_id",
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
    )


FEED_REDELIVERY_AUDIT_SQL = """
SELECT completion_id, count(*) AS deliveries,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_arrived_at,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_arrived_at,
       completion_id IN (SELECT completion_id FROM lesson_completion) AS in_snapshot
FROM completion_feed GROUP BY completion_id HAVING count(*) > 1
"""


def snapshot_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose feed values disagree with the table: the corrections a merge applies."""
    table = sources.read_completions(spark, data_dir).dropDuplicates(["completion_id"]).alias("t")
    landed = (
        sources.read_feed(spark, data_dir)
        .select("completion_id", *feed_ops.RECORD_VALUES)
        .distinct()
        .alias("f")
    )
    pairs = table.join(landed, "completion_id")
    return pairs.where(feed_ops.values_differ("t", "f")).select(
        "completion_id",
        *[F.col(f"t.{c}").alias(f"table_{c}") for c in feed_ops.RECORD_VALUES],
        *[F.col(f"f.{c}").alias(f"feed_{c}") for c in feed_ops.RECORD_VALUES],
    )


SNAPSHOT_FEED_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM lesson_completion),
f AS (SELECT DISTINCT completion_id, user_id, lesson_id, completion_date FROM completion_feed)
SELECT t.completion_id, t.user_id AS table_user_id, t.lesson_id AS table_lesson_id,
       t.completion_date AS table_completion_date, f.user_id AS feed_user_id,
       f.lesson_id AS feed_lesson_id, f.completion_date AS feed_completion_date
FROM t JOIN f ON t.completion_id = f.completion_id
WHERE t.user_id IS DISTINCT FROM f.user_id OR t.lesson_id IS DISTINCT FROM f.lesson_id
   OR t.completion_date IS DISTINCT FROM f.completion_date
"""


def completions_by_id(spark: SparkSession, path: str, ids_per_part: int = 10_000_000) -> KeyedTable:
    """The stored completions table that the feed is merged into, in parts of neighbouring ids."""
    return KeyedTable(spark, path, schemas.FEED, by_range("completion_id", ids_per_part))


def merge_feed(table: KeyedTable, feed: DataFrame) -> int:
    """Merge feed rows into the stored table, in place; return how many of its parts were rewritten.

    The table remembers when each record arrived. So merging a feed again, or an
    older one after a newer one, changes nothing.
    """
    return len(table.update(feed, lambda old, new: feed_ops.merge_records(old, new, keep_arrival=True)))


def merge_completion_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the exported completions table, merge the feed into it and return its records."""
    table = completions_by_id(spark, f"{out_dir or job_dir(spark, 'merge_completion_feed')}/lesson_completion")
    if not table.version().number:
        export = sources.read_completions(spark, data_dir).withColumn("arrived_at", F.lit(None).cast("timestamp"))
        table.update(export, lambda old, new: new.distinct())
    merge_feed(table, sources.read_feed(spark, data_dir))
    return table.read().drop("arrived_at")


MERGED_COMPLETIONS_SQL = """
SELECT completion_id, user_id, lesson_id, completion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY completion_id ORDER BY src DESC, arrived_at DESC) AS rn FROM (
    SELECT completion_id, user_id, lesson_id, completion_date, 0 AS src, NULL::TIMESTAMPTZ AS arrived_at
    FROM lesson_completion
    UNION ALL
    SELECT completion_id, user_id, lesson_id, completion_date, 1, arrived_at FROM completion_feed)
) WHERE rn = 1
"""

MERGE_COMPLETION_FEED_SQL = MERGED_COMPLETIONS_SQL


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per completion day: row count and approximate 50th/95th/99th arrival lag in hours.

    ``percentile_approx`` keeps a mergeable quantile summary per day, so the
    work is one partial aggregate per task and a small merge per day.
    """
    rows = sources.read_feed(spark, data_dir).where(F.col("completion_date").isNotNull())
    lagged = rows.select("completion_date", feed_ops.lag_hours().alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lagged.groupBy("completion_date").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "completion_date",
        "rows",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p95_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def feed_name_day_counts(rows: DataFrame, learners: DataFrame) -> DataFrame:
    """Report counts over feed rows: distinct (learner, lesson, day) of active learners per name and day."""
    from lessonlens.operators import counting, filters

    usable = rows.where(F.col("user_id").isNotNull() & F.col("completion_date").isNotNull())
    keys = usable.select("user_id", "lesson_id", "completion_date").distinct()
    named = counting.lessons_per_day(keys).join(filters.active_learners(learners), "user_id")
    return counting.name_day_counts(named)


def streamed_vs_complete(feed: DataFrame, learners: DataFrame, delay_days: int = 2) -> DataFrame:
    """Per day where the streamed counts fall short of the complete ones.

    ``rows_missing``: report rows absent from the streamed result;
    ``rows_lower``: rows present with a smaller count; ``late_rows``: feed rows
    of that completion day dropped as late. The lateness flags come from the
    same per-arrival-day rule as the streaming job, computed in batch.
    """
    flagged = checkpointed(feed_ops.replay_lateness(feed, delay_days))
    streamed = feed_name_day_counts(flagged.where(~F.col("late")), learners).alias("s")
    complete = feed_name_day_counts(flagged, learners).alias("c")
    cond = F.col("s.user_name").eqNullSafe(F.col("c.user_name")) & (
        F.col("s.completion_date") == F.col("c.completion_date")
    )
    diff = complete.join(streamed, cond, "left").select(
        F.col("c.completion_date").alias("completion_date"),
        F.col("s.lessons").isNull().alias("missing"),
        (F.col("s.lessons") < F.col("c.lessons")).alias("lower"),
    )
    per_day = diff.groupBy("completion_date").agg(
        F.count(F.when(F.col("missing"), 1)).alias("rows_missing"),
        F.count(F.when(F.col("lower"), 1)).alias("rows_lower"),
    ).where((F.col("rows_missing") + F.col("rows_lower")) > 0)
    late = flagged.where(F.col("late")).groupBy("completion_date").agg(F.count(F.lit(1)).alias("late_rows"))
    return per_day.join(late, "completion_date", "left").select(
        F.date_format("completion_date", "yyyy-MM-dd").alias("Date"),
        "rows_missing",
        "rows_lower",
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
    )


def stream_repair_days(spark: SparkSession, data_dir: str, delay_days: int = 2) -> DataFrame:
    """Days whose streamed counts fell short because rows came too late."""
    return streamed_vs_complete(sources.read_feed(spark, data_dir), sources.read_learners(spark, data_dir), delay_days)


# Feed rows flagged late under the per-arrival-day watermark rule (2-day delay).
REPLAY_LATENESS_SQL = """
WITH f AS (SELECT *, CAST(completion_date AS TIMESTAMP) AS event_time,
                  CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day
           FROM completion_feed),
d AS (SELECT arrival_day, max(event_time) AS m FROM f GROUP BY arrival_day),
w AS (SELECT arrival_day,
             max(m) OVER (ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 DAY AS watermark
      FROM d)
SELECT f.*, w.watermark, coalesce(f.event_time <= w.watermark, false) AS late
FROM f JOIN w USING (arrival_day)
"""


def _feed_counts_sql(where: str) -> str:
    return f"""
SELECT a.user_name, k.completion_date, count(*) AS lessons
FROM (SELECT DISTINCT user_id, lesson_id, completion_date FROM ({REPLAY_LATENESS_SQL})
      WHERE user_id IS NOT NULL AND completion_date IS NOT NULL {where}) k
JOIN learners a ON a.user_id = k.user_id AND lower(a.active_status) = 'active'
GROUP BY a.user_name, k.completion_date
"""


STREAMED_COUNTS_SQL = f"""
SELECT user_name AS "Name", lessons AS number_of_lessons_completed,
       strftime(completion_date, '%Y-%m-%d') AS "Date"
FROM ({_feed_counts_sql('AND NOT late')})
"""

STREAM_REPAIR_DAYS_SQL = f"""
WITH s AS ({_feed_counts_sql('AND NOT late')}),
c AS ({_feed_counts_sql('')}),
d AS (SELECT c.completion_date, count(*) FILTER (WHERE s.lessons IS NULL) AS rows_missing,
             count(*) FILTER (WHERE s.lessons < c.lessons) AS rows_lower
      FROM c LEFT JOIN s ON s.user_name IS NOT DISTINCT FROM c.user_name AND s.completion_date = c.completion_date
      GROUP BY c.completion_date),
l AS (SELECT completion_date, count(*) AS late_rows FROM ({REPLAY_LATENESS_SQL}) WHERE late GROUP BY completion_date)
SELECT strftime(d.completion_date, '%Y-%m-%d') AS "Date", rows_missing, rows_lower, coalesce(late_rows, 0) AS late_rows
FROM d LEFT JOIN l USING (completion_date)
WHERE rows_missing + rows_lower > 0
"""
