"""Declared schemas of every table the jobs read or write.

Schemas are never inferred: exported files can be empty, can hold nulls in
any column, and CSV would otherwise turn ids into strings.
"""

from pyspark.sql import types as T

LEARNERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("active_status", T.StringType()),
    ]
)

COMPLETIONS = T.StructType(
    [
        T.StructField("completion_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lesson_id", T.LongType()),
        T.StructField("completion_date", T.DateType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("completion_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lesson_id", T.LongType()),
        T.StructField("completion_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

LEARNER_CHANGES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("active_status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The change log with the time each change reached the data platform.
LEARNER_CHANGE_FEED = T.StructType(list(LEARNER_CHANGES.fields) + [T.StructField("landed_at", T.TimestampType())])

# Nightly exports of the records added, changed or deleted since the export before.
COMPLETION_EXPORTS = T.StructType(
    list(COMPLETIONS.fields)
    + [
        T.StructField("deleted", T.BooleanType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

# One row for each time a day's report file was published.
REPORT_PUBLICATIONS = T.StructType(
    [
        T.StructField("publication_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The published report: one row per learner name and day.
REPORT = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("number_of_lessons_completed", T.LongType()),
        T.StructField("Date", T.StringType()),
    ]
)

# Column titles of the report as they appear in a written CSV file.
REPORT_FILE_HEADER = ["Name", "Number of lessons completed", "Date"]

TABLE_SCHEMAS = {
    "learners": LEARNERS,
    "lesson_completion": COMPLETIONS,
    "completion_feed": FEED,
    "learner_changes": LEARNER_CHANGES,
    "report_requests": REPORT_REQUESTS,
    "learner_change_feed": LEARNER_CHANGE_FEED,
    "completion_exports": COMPLETION_EXPORTS,
    "report_publications": REPORT_PUBLICATIONS,
    "site_learners": LEARNERS,
}
