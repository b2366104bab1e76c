"""Operators over the landing feed and its relation to the completions table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.dates import utc_date

RECORD_VALUES = ("user_id", "lesson_id", "completion_date")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def lag_days(arrived_at: str = "arrived_at", day: str = "completion_date") -> Column:
    """Whole days from the completion day to the UTC day of arrival."""
    return F.datediff(utc_date(arrived_at), F.col(day))


def lag_hours(arrived_at: str = "arrived_at", day: str = "completion_date") -> Column:
    """Hours from 00:00 UTC of the completion day to arrival, fractions kept."""
    start = F.unix_date(F.col(day)).cast("long") * MICROS_PER_DAY
    return (F.unix_micros(F.col(arrived_at)) - start) / F.lit(float(MICROS_PER_HOUR))


def merge_records(table: DataFrame, feed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Upsert the feed into the completions table by ``completion_id``.

    An id in the feed takes the values of its latest-arrived feed row (even
    nulls); other ids keep their table values, with full repeats collapsed.
    Written as one aggregate over the union, ordered by (source, arrival), so
    it needs a single shuffle by id with a partial step, and merging the same
    feed again changes nothing. Table rows with an ``arrived_at`` came from the
    feed and give way to later arrivals only; ``keep_arrival`` returns it.
    """
    arrived = F.col("arrived_at") if "arrived_at" in table.columns else F.lit(None).cast("timestamp")
    stored = table.select(
        "completion_id",
        arrived.isNotNull().cast("int").alias("source"),
        arrived.alias("arrived_at"),
        *RECORD_VALUES,
    )
    landed = feed.select("completion_id", F.lit(1).alias("source"), "arrived_at", *RECORD_VALUES)
    latest = F.max(F.struct("source", "arrived_at", *RECORD_VALUES)).alias("v")
    return (
        stored.unionByName(landed)
        .groupBy("completion_id")
        .agg(latest)
        .select("completion_id", *[F.col(f"v.{c}").alias(c) for c in (*RECORD_VALUES, *["arrived_at"][: int(keep_arrival)])])
    )


def values_differ(left: str, right: str) -> Column:
    """True when two records differ in any value; two nulls are equal."""
    cond = F.lit(False)
    for c in RECORD_VALUES:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` minus an exact number of 24-hour days (no calendar or daylight-saving shifts)."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(days) * MICROS_PER_DAY))


def with_event_time(feed: DataFrame) -> DataFrame:
    """Add ``event_time`` (00:00 UTC of the completion day) and ``arrival_day`` (UTC)."""
    from lessonlens.functions.dates import midnight_utc

    return feed.withColumn("event_time", midnight_utc("completion_date")).withColumn(
        "arrival_day", utc_date("arrived_at")
    )


def replay_watermarks(feed: DataFrame, delay_days: int) -> DataFrame:
    """Watermark of each arrival-day batch when the feed is replayed one UTC day per batch.

    The watermark of a batch is the largest event time over all rows of
    earlier batches minus the delay; the first batch has none. The running
    maximum runs over one row per arrival day (a calendar-sized table).
    """
    from pyspark.sql import Window

    per_day = (
        with_event_time(feed)
        .groupBy("arrival_day")
        .agg(F.max("event_time").alias("max_event"))
    )
    earlier = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "arrival_day", minus_days(F.max("max_event").over(earlier), delay_days).alias("watermark")
    )


def replay_lateness(feed: DataFrame, delay_days: int) -> DataFrame:
    """Feed rows with their batch's ``watermark`` and a ``late`` flag (batch form of the replay).

    A row is late when its event time is at or before its batch's watermark;
    rows without a completion day are never late.
    """
    marks = replay_watermarks(feed, delay_days)
    rows = with_event_time(feed).join(F.broadcast(marks), "arrival_day", "left")
    late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    return rows.withColumn("late", late)
