"""Jobs over the learner directory and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas, sources
from lessonlens.functions.names import is_not_nfc
from lessonlens.functions.status import counts_as_active
from lessonlens.operators import counting, directory, filters, joins
from lessonlens.plans.report import REPORT_END, REPORT_START, SPAN_END, SPAN_START
from lessonlens.plans.sqlbase import ACTIVE_SQL
from lessonlens.session import job_dir
from lessonlens.sinks.keyed import KeyedTable, by_hash
from lessonlens.sinks.tables import read_table, write_table

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("active_status", T.StringType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def apply_learner_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current directory (export upserted with the change log) and read it back."""
    current = directory.current_directory(
        sources.read_learners(spark, data_dir), sources.read_changes(spark, data_dir)
    )
    path = write_table(current, f"{out_dir or job_dir(spark, 'apply_learner_changes')}/learners_current")
    return read_table(spark, path, schemas.LEARNERS)


# Latest change per user (ties are identical copies), else the exported row.
CURRENT_DIRECTORY_SQL = """
SELECT user_id, user_name, active_status FROM (
  SELECT user_id, user_name, active_status,
         row_number() OVER (PARTITION BY user_id ORDER BY src DESC, changed_at DESC) AS rn
  FROM (SELECT user_id, user_name, active_status, 0 AS src, NULL::TIMESTAMPTZ AS changed_at FROM learners
        UNION ALL
        SELECT user_id, user_name, active_status, 1, changed_at FROM learner_changes)
) WHERE rn = 1
"""

APPLY_LEARNER_CHANGES_SQL = CURRENT_DIRECTORY_SQL


def build_history(learners: DataFrame, changes: DataFrame) -> DataFrame:
    """The directory history with validity intervals."""
    return directory.history(directory.versions(learners, changes))


def extend_history(history_table: DataFrame, new_changes: DataFrame) -> DataFrame:
    """History after more changes arrived; untouched users keep their rows as they are.

    Only users with new changes are recomputed: their stored versions plus the
    new ones go through the window again, so the work grows with the new
    changes, not with the whole directory.
    """
    touched = new_changes.select("user_id").distinct()
    kept = joins.not_in_directory(history_table, touched)
    old_versions = joins.of_learners(history_table, touched).select(
        "user_id",
        F.when(F.col("valid_from").isNull(), F.lit(directory.EXPORT_ORDER))
        .otherwise(F.lit(directory.CHANGE_ORDER))
        .alias("source_order"),
        "valid_from",
        "user_name",
        "active_status",
    )
    added = new_changes.dropDuplicates(["user_id", "changed_at"]).select(
        "user_id",
        F.lit(directory.CHANGE_ORDER).alias("source_order"),
        F.col("changed_at").alias("valid_from"),
        "user_name",
        "active_status",
    )
    merged = old_versions.unionByName(added).dropDuplicates(["user_id", "source_order", "valid_from"])
    return kept.unionByName(directory.history(merged))


def history_table(spark: SparkSession, path: str, parts: int = 64) -> KeyedTable:
    """The stored history, in a fixed number of parts by a hash of the learner id."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, by_hash("user_id", parts))


def extend_history_table(table: KeyedTable, new_changes: DataFrame) -> int:
    """Add the versions of newly arrived changes in place; return how many parts were rewritten.

    Parts without a changed learner are neither read nor written. Changes that
    are stored already add nothing.
    """
    return len(table.update(new_changes, extend_history))


def learner_directory_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the exported directory as history, add the change log to it and return all versions."""
    table = history_table(spark, f"{out_dir or job_dir(spark, 'learner_directory_history')}/history")
    changes = sources.read_changes(spark, data_dir)
    if not table.version().number:
        learners = sources.read_learners(spark, data_dir)
        table.update(build_history(learners, changes.limit(0)), lambda old, new: new)
    extend_history_table(table, changes)
    return table.read()


_VERSIONS_SQL = """
SELECT user_id, 0 AS src, NULL::TIMESTAMPTZ AS valid_from, user_name, active_status FROM learners
UNION ALL
SELECT DISTINCT ON (user_id, changed_at) user_id, 1, changed_at, user_name, active_status FROM learner_changes
"""

LEARNER_DIRECTORY_HISTORY_SQL = f"""
SELECT user_id, valid_from AT TIME ZONE 'UTC' AS valid_from, user_name, active_status,
       lead(valid_from) OVER w AT TIME ZONE 'UTC' AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM ({_VERSIONS_SQL})
WINDOW w AS (PARTITION BY user_id ORDER BY src, valid_from)
"""


def learner_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, learners that started or stopped counting as active."""
    return directory.status_transitions(
        directory.versions(sources.read_learners(spark, data_dir), sources.read_changes(spark, data_dir))
    )


LEARNER_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT *, coalesce(lower(active_status) = 'active', false) AS now_active,
         lag(coalesce(lower(active_status) = 'active', false)) OVER (PARTITION BY user_id ORDER BY src, valid_from) AS was_active
  FROM ({_VERSIONS_SQL}))
SELECT CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS change_date,
       count(*) FILTER (WHERE now_active) AS activated,
       count(*) FILTER (WHERE NOT now_active) AS deactivated
FROM v WHERE was_active IS NOT NULL AND now_active <> was_active
GROUP BY 1
"""


def point_in_time_report(
    completions: DataFrame, learners: DataFrame, changes: DataFrame, start, end
) -> DataFrame:
    """Report rows judging each day by the learner's name and status at that day's end.

    Completions are first counted per learner and day; the as-of lookup runs on
    these pairs, and its result joins back on the same composite key.
    """
    days = counting.lessons_per_day(counting.distinct_completions(completions, start, end))
    states = directory.state_by_day(directory.versions(learners, changes), days)
    active_states = states.where(counts_as_active("active_status")).drop("active_status")
    judged = days.join(active_states, ["user_id", "completion_date"])
    return counting.as_report(counting.name_day_counts(judged))


def report_with_point_in_time_status(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Range report with each day judged by the directory as it stood that day."""
    return point_in_time_report(
        sources.read_completions(spark, data_dir),
        sources.read_learners(spark, data_dir),
        sources.read_changes(spark, data_dir),
        start,
        end,
    )


REPORT_WITH_POINT_IN_TIME_STATUS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
b AS (SELECT DISTINCT user_id, lesson_id, completion_date FROM lesson_completion
      WHERE user_id IS NOT NULL AND completion_date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'),
s AS (
  SELECT d.user_id, d.completion_date, v.user_name, v.active_status,
         row_number() OVER (PARTITION BY d.user_id, d.completion_date ORDER BY v.src DESC, v.valid_from DESC) AS rn
  FROM (SELECT DISTINCT user_id, completion_date FROM b) d
  JOIN v ON v.user_id = d.user_id
   AND (v.valid_from IS NULL OR v.valid_from < CAST(d.completion_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'))
SELECT s.user_name AS "Name", count(*) AS number_of_lessons_completed,
       strftime(b.completion_date, '%Y-%m-%d') AS "Date"
FROM b JOIN s ON s.user_id = b.user_id AND s.completion_date = b.completion_date AND s.rn = 1
WHERE lower(s.active_status) = 'active'
GROUP BY s.user_name, b.completion_date
"""


def stale_report_days(
    spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Days whose report changes once the change log is applied, with what changes."""
    learners = sources.read_learners(spark, data_dir)
    current = directory.current_directory(learners, sources.read_changes(spark, data_dir))
    # The counts per learner and day are the same subtree on both sides, so Spark
    # reuses their shuffle: the completions are scanned and deduplicated once.
    days = counting.lessons_per_day(
        counting.distinct_completions(sources.read_completions(spark, data_dir), start, end)
    )
    old = counting.name_day_counts(days.join(filters.active_learners(learners), "user_id")).alias("o")
    new = counting.name_day_counts(days.join(filters.active_learners(current), "user_id")).alias("n")
    cond = F.col("o.user_name").eqNullSafe(F.col("n.user_name")) & (
        F.col("o.completion_date") == F.col("n.completion_date")
    )
    diff = old.join(new, cond, "full_outer").select(
        F.coalesce("o.completion_date", "n.completion_date").alias("completion_date"),
        F.col("o.lessons").isNull().alias("added"),
        F.col("n.lessons").isNull().alias("removed"),
        (F.col("o.lessons") != F.col("n.lessons")).alias("changed"),
    )
    per_day = diff.groupBy("completion_date").agg(
        F.count(F.when(F.col("added"), 1)).alias("rows_added"),
        F.count(F.when(F.col("removed"), 1)).alias("rows_removed"),
        F.count(F.when(F.col("changed"), 1)).alias("rows_changed"),
    )
    return per_day.where(
        (F.col("rows_added") + F.col("rows_removed") + F.col("rows_changed")) > 0
    ).select(F.date_format("completion_date", "yyyy-MM-dd").alias("Date"), "rows_added", "rows_removed", "rows_changed")


def _report_counts_sql(directory_sql: str) -> str:
    return f"""
SELECT a.user_name, c.completion_date, count(*) AS lessons FROM (
  SELECT DISTINCT c.user_id, c.lesson_id, c.completion_date FROM lesson_completion c
  WHERE c.user_id IS NOT NULL AND c.completion_date BETWEEN DATE '{SPAN_START}' AND DATE '{SPAN_END}') c
JOIN ({directory_sql}) a ON a.user_id = c.user_id
WHERE lower(a.active_status) = 'active'
GROUP BY a.user_name, c.completion_date
"""


STALE_REPORT_DAYS_SQL = f"""
WITH o AS ({_report_counts_sql('SELECT * FROM learners')}),
n AS ({_report_counts_sql(CURRENT_DIRECTORY_SQL)}),
d AS (SELECT coalesce(o.completion_date, n.completion_date) AS completion_date,
             o.lessons IS NULL AS added, n.lessons IS NULL AS removed,
             coalesce(o.lessons <> n.lessons, false) AS changed
      FROM o FULL OUTER JOIN n
      ON o.user_name IS NOT DISTINCT FROM n.user_name AND o.completion_date = n.completion_date)
SELECT strftime(completion_date, '%Y-%m-%d') AS "Date",
       count(*) FILTER (WHERE added) AS rows_added,
       count(*) FILTER (WHERE removed) AS rows_removed,
       count(*) FILTER (WHERE changed) AS rows_changed
FROM d GROUP BY completion_date
HAVING count(*) FILTER (WHERE added OR removed OR changed) > 0
"""


def unknown_learner_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion records whose learner is not in the directory export."""
    unknown = joins.not_in_directory(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir)
    )
    later = sources.read_changes(spark, data_dir).select("user_id").distinct().withColumn(
        "known_after_changes", F.lit(True)
    )
    return unknown.join(later, "user_id", "left").select(
        "completion_id",
        "user_id",
        "lesson_id",
        "completion_date",
        F.coalesce("known_after_changes", F.lit(False)).alias("known_after_changes"),
    )


UNKNOWN_LEARNER_COMPLETIONS_SQL = """
SELECT c.*, c.user_id IN (SELECT user_id FROM learner_changes) AS known_after_changes
FROM lesson_completion c
WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM learners)
"""


def status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw status values, how many learners hold each, and whether it counts."""
    return sources.read_learners(spark, data_dir).groupBy("active_status").agg(
        F.count(F.lit(1)).alias("learners")
    ).withColumn("counts_as_active", counts_as_active("active_status"))


STATUS_VALUE_PROFILE_SQL = """
SELECT active_status, count(*) AS learners, coalesce(lower(active_status) = 'active', false) AS counts_as_active
FROM learners GROUP BY active_status
"""


def excluded_status_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-active status value: its learners and their distinct completions."""
    learners = sources.read_learners(spark, data_dir)
    excluded = learners.where(~counts_as_active("active_status")).select("user_id", "active_status")
    done = (
        counting.distinct_completions(sources.read_completions(spark, data_dir))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("completions"))
        .join(excluded, "user_id")
        .groupBy("active_status")
        .agg(F.sum("completions").alias("completions"))
        .alias("d")
    )
    people = excluded.groupBy("active_status").agg(F.count(F.lit(1)).alias("learners")).alias("p")
    return people.join(done, F.col("p.active_status").eqNullSafe(F.col("d.active_status")), "left").select(
        F.col("p.active_status").alias("active_status"),
        F.col("p.learners"),
        F.coalesce(F.col("d.completions"), F.lit(0)).alias("completions"),
    )


EXCLUDED_STATUS_COMPLETIONS_SQL = """
WITH x AS (SELECT user_id, active_status FROM learners WHERE coalesce(lower(active_status) = 'active', false) = false),
d AS (SELECT x.active_status, count(*) AS completions FROM (
        SELECT DISTINCT x.active_status, c.user_id, c.lesson_id, c.completion_date
        FROM lesson_completion c JOIN x ON x.user_id = c.user_id
        WHERE c.completion_date IS NOT NULL) x GROUP BY x.active_status),
p AS (SELECT active_status, count(*) AS learners FROM x GROUP BY active_status)
SELECT p.active_status, p.learners, coalesce(d.completions, 0) AS completions
FROM p LEFT JOIN d ON p.active_status IS NOT DISTINCT FROM d.active_status
"""


def namesake_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by two or more active learners, with their ids ascending."""
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    groups = active.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("learners"), F.sort_array(F.collect_list("user_id")).alias("user_ids")
    )
    return groups.where(F.col("learners") >= 2)


NAMESAKE_ACTIVE_LEARNERS_SQL = f"""
SELECT user_name, count(*) AS learners, list(user_id ORDER BY user_id) AS user_ids
FROM ({ACTIVE_SQL}) GROUP BY user_name HAVING count(*) >= 2
"""


def name_flags(learners: DataFrame) -> DataFrame:
    """Flags on names that print oddly or merge unexpectedly; one row per learner.

    Only names with a non-ASCII character can differ from their NFC form, so
    only those rows go through the Python check; the rest stay on the JVM.
    """
    name = F.col("user_name")

    def flag(cond):
        return F.when(name.isNull(), F.lit(False)).otherwise(F.coalesce(cond, F.lit(False)))

    plain = name.isNull() | name.rlike("^[\\x00-\\x7F]*$")
    ascii_rows = learners.where(plain).withColumn("not_nfc", F.lit(False))
    other_rows = learners.where(~plain).withColumn("not_nfc", flag(is_not_nfc(name)))
    return ascii_rows.unionByName(other_rows).select(
        "user_id",
        "user_name",
        name.isNull().alias("is_null"),
        flag(name == F.lit("")).alias("is_empty"),
        flag(name.startswith(" ") | name.endswith(" ")).alias("edge_blank"),
        flag(name.contains("  ")).alias("inner_double_blank"),
        flag(name.contains("\n") | name.contains("\r")).alias("line_break"),
        "not_nfc",
        flag(name.contains(",") | name.contains('"') | name.contains("\n") | name.contains("\r")).alias(
            "csv_quoting"
        ),
    )


def learner_name_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose name has at least one printing or grouping issue."""
    flags = name_flags(sources.read_learners(spark, data_dir))
    flag_cols = [c for c in flags.columns if c not in ("user_id", "user_name")]
    any_flag = F.lit(False)
    for c in flag_cols:
        any_flag = any_flag | F.col(c)
    return flags.where(any_flag)


def idle_active_learners(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """Active learners with no completion record in the window."""
    active = filters.active_learners(sources.read_learners(spark, data_dir))
    seen = filters.completions_in_range(sources.read_completions(spark, data_dir), start, end).where(
        F.col("user_id").isNotNull()
    )
    # Distinct ids first: a partial aggregate collapses a very active learner
    # to one row per task before the anti join's shuffle.
    return active.join(seen.select("user_id").distinct(), "user_id", "left_anti")


IDLE_ACTIVE_LEARNERS_SQL = f"""
SELECT user_id, user_name FROM ({ACTIVE_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM lesson_completion c WHERE c.user_id = a.user_id
                  AND c.completion_date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}')
"""


LEARNER_NAME_ISSUES_SQL = """
SELECT * FROM (
  SELECT user_id, user_name, user_name IS NULL AS is_null,
         coalesce(user_name = '', false) AS is_empty,
         coalesce(starts_with(user_name, ' ') OR ends_with(user_name, ' '), false) AS edge_blank,
         coalesce(contains(user_name, '  '), false) AS inner_double_blank,
         coalesce(contains(user_name, chr(10)) OR contains(user_name, chr(13)), false) AS line_break,
         coalesce(nfc_normalize(user_name) <> user_name, false) AS not_nfc,
         coalesce(contains(user_name, ',') OR contains(user_name, '"')
                  OR contains(user_name, chr(10)) OR contains(user_name, chr(13)), false) AS csv_quoting
  FROM learners)
WHERE is_null OR is_empty OR edge_blank OR inner_double_blank OR line_break OR not_nfc OR csv_quoting
"""
