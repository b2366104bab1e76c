"""Daily counts kept current while completions arrive, with late and repeated rows.

Rule: the feed lands in periods, one per UTC day of arrival. A period's
watermark is the largest event time (00:00 UTC of the completion day) over
all rows of earlier periods minus the allowed delay; a row whose event time is
at or before it is late. Rows without a day have no event time: never late,
never moving the watermark.

The rule is applied per arrival day, not per micro-batch, so the result does
not depend on how many landed files a trigger picks up: a catch-up batch that
spans a week applies seven successive watermarks, exactly as seven daily
batches would. Spark's own stateful operators drop late rows with the
previous batch's watermark and silently, so the rule is applied here, in
``foreachBatch``. Each batch then:

* writes its late rows, with their watermark, to a quarantine table;
* keeps the first row of each (learner, lesson, day) not seen before; the
  lookup of earlier keys is pruned to days after the watermark, because an
  older key could only come back as a late row;
* upserts the changed (name, day) counts and (day) active-learner counts,
  carrying forward the previous totals of just those keys;
* optionally counts each new row against the directory as it stood at the
  end of the row's arrival day ("live directory" counts);
* commits its progress rows (largest event time per arrival day) last.

Every ``snapshot_every`` batches, the tables are folded into snapshots, so that
later batches and readers open few files however long the stream has run.

A day's watermark uses only strictly earlier arrival days, so a day split
across micro-batches keeps one watermark. The committed per-day maxima (one
entry per arrival day) are kept in memory between batches and read back from
the progress table when a run (re)starts; watermarks are computed from them
as exact UTC durations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas
from lessonlens.functions.dates import iso_date, utc_date
from lessonlens.functions.status import counts_as_active
from lessonlens.operators import directory, filters
from lessonlens.operators.feed import with_event_time
from lessonlens.streaming import logs
from lessonlens.streaming.sources import run_to_end

KEY = ["user_id", "lesson_id", "completion_date"]

PROGRESS = T.StructType(
    [
        T.StructField("arrival_day", T.DateType()),
        T.StructField("max_event_time", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)
DAY_MAX = T.StructType(
    [T.StructField("arrival_day", T.DateType()), T.StructField("day_max", T.TimestampType())]
)
MARKS = T.StructType(
    [T.StructField("arrival_day", T.DateType()), T.StructField("watermark", T.TimestampType())]
)
LATE = T.StructType(list(schemas.FEED.fields) + [T.StructField("watermark", T.TimestampType())])
KEPT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("lesson_id", T.LongType()),
        T.StructField("completion_date", T.DateType()),
        T.StructField("completion_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
COUNTS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("completion_date", T.DateType()),
        T.StructField("lessons", T.LongType()),
    ]
)
LEARNERS_PER_DAY = T.StructType(
    [T.StructField("completion_date", T.DateType()), T.StructField("learners", T.LongType())]
)


class FeedReplay:
    """``foreachBatch`` processor implementing the streaming report."""

    def __init__(
        self,
        state_dir: str,
        learners: DataFrame | None,
        delay_days: int = 2,
        changes: DataFrame | None = None,
        snapshot_every: int = 50,
    ):
        self.snapshot_every = snapshot_every
        self.state_dir = state_dir.rstrip("/")
        self.learners = learners
        self.delay = dt.timedelta(days=delay_days)
        self.changes = changes
        self._days_cache = None

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _committed_days(self, spark: SparkSession, batch_id: int) -> dict:
        """Largest event time per arrival day over committed batches (a calendar-sized map)."""
        if self._days_cache is not None and self._days_cache[0] == batch_id:
            return self._days_cache[1]
        earlier = logs.read_log(spark, self.path("progress"), PROGRESS, before=batch_id)
        per_day = earlier.groupBy("arrival_day").agg(F.max("max_event_time").alias("m")).collect()
        return {r.arrival_day: as_utc(r.m) for r in per_day}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = self._committed_days(spark, batch_id)
        events = with_event_time(batch)
        per_day = events.groupBy("arrival_day").agg(
            F.max("event_time").alias("day_max"), F.count(F.lit(1)).alias("rows")
        ).collect()
        marks = period_watermarks(committed, {r.arrival_day: as_utc(r.day_max) for r in per_day}, self.delay)
        rows = events.join(F.broadcast(spark.createDataFrame(sorted(marks.items()), MARKS)), "arrival_day").persist()
        # Earliest watermark of the batch, for pruning lookups of earlier keys.
        first_mark = None if any(m is None for m in marks.values()) else min(marks.values())
        is_late = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))

        late = rows.where(is_late).select(*LATE.fieldNames())
        logs.write_batch(late, self.path("late"), batch_id)

        on_time = rows.where(F.col("completion_date").isNotNull() & ~is_late)
        first = F.min(F.struct("arrival_day", "arrived_at", "completion_id")).alias("first")
        first_seen = on_time.groupBy(*KEY).agg(first).select(
            *KEY, "first.completion_id", "first.arrived_at"
        )
        seen = logs.read_log(spark, self.path("kept"), KEPT, before=batch_id)
        if first_mark is not None:
            seen = seen.where(F.col("completion_date") > F.lit(first_mark.date()))
        cond = [first_seen[c].eqNullSafe(seen[c]) for c in KEY]
        new = first_seen.join(seen, cond, "left_anti").select(*KEEP_COLUMNS).persist()
        logs.write_batch(new.sortWithinPartitions("completion_date"), self.path("kept"), batch_id)

        if self.learners is not None:
            active = filters.active_learners(self.learners)
            named = new.where(F.col("user_id").isNotNull()).join(active, "user_id")
            self._upsert_counts(spark, batch_id, named, first_mark)
            self._upsert_learners(spark, batch_id, named, first_mark)
        if self.changes is not None and self.learners is not None:
            self._live_counts(spark, batch_id, new, rows)

        progress = [(r.arrival_day, as_utc(r.day_max), r.rows) for r in per_day]
        logs.write_batch(spark.createDataFrame(progress, PROGRESS), self.path("progress"), batch_id)
        days = dict(committed)
        for day, top, _ in progress:
            if top is not None and (days.get(day) is None or top > days[day]):
                days[day] = top
        self._days_cache = (batch_id + 1, days)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(spark, batch_id)
        new.unpersist()
        rows.unpersist()

    def snapshot(self, spark: SparkSession, through: int) -> None:
        """Fold the state of all batches up to a committed one; progress comes last, as in a batch."""

        def newest(*key: str, value: str):
            return lambda rows: rows.groupBy(*key).agg(F.max_by(value, logs.BATCH).alias(value))

        def added_up(rows: DataFrame) -> DataFrame:
            return rows.groupBy("user_name", "completion_date").agg(F.sum("lessons").alias("lessons"))

        day = "completion_date"
        for name, schema, fold, order in [
            ("late", LATE, None, day),
            ("kept", KEPT, None, day),
            ("counts", COUNTS, newest("user_name", day, value="lessons"), day),
            ("learners", LEARNERS_PER_DAY, newest(day, value="learners"), day),
            ("live_counts", COUNTS, added_up, day),
            ("progress", PROGRESS, None, None),
        ]:
            logs.write_snapshot(spark, self.path(name), schema, through, fold, order)

    def _upsert_counts(self, spark, batch_id, named: DataFrame, mark) -> None:
        added = named.groupBy("user_name", "completion_date").agg(F.count(F.lit(1)).alias("added"))
        before = logs.read_log(spark, self.path("counts"), COUNTS, before=batch_id)
        if mark is not None:
            before = before.where(F.col("completion_date") > F.lit(mark.date()))
        previous = before.groupBy("user_name", "completion_date").agg(
            F.max_by("lessons", logs.BATCH).alias("previous")
        )
        cond = [added["user_name"].eqNullSafe(previous["user_name"]), added["completion_date"] == previous["completion_date"]]
        totals = added.join(previous, cond, "left").select(
            added["user_name"], added["completion_date"], (F.col("added") + F.coalesce("previous", F.lit(0))).alias("lessons")
        )
        logs.write_batch(totals.sortWithinPartitions("completion_date"), self.path("counts"), batch_id)

    def _upsert_learners(self, spark, batch_id, named: DataFrame, mark) -> None:
        pairs = named.select("user_id", "completion_date").distinct()
        earlier = logs.read_log(spark, self.path("kept"), KEPT, before=batch_id)
        if mark is not None:
            earlier = earlier.where(F.col("completion_date") > F.lit(mark.date()))
        fresh = pairs.join(earlier.select("user_id", "completion_date"), ["user_id", "completion_date"], "left_anti")
        added = fresh.groupBy("completion_date").agg(F.count(F.lit(1)).alias("added"))
        before = logs.read_log(spark, self.path("learners"), LEARNERS_PER_DAY, before=batch_id)
        previous = before.groupBy("completion_date").agg(F.max_by("learners", logs.BATCH).alias("previous"))
        totals = added.join(previous, "completion_date", "left").select(
            "completion_date", (F.col("added") + F.coalesce("previous", F.lit(0))).alias("learners")
        )
        logs.write_batch(totals.sortWithinPartitions("completion_date"), self.path("learners"), batch_id)

    def _live_counts(self, spark, batch_id, new: DataFrame, rows: DataFrame) -> None:
        """Count new rows against the directory as it stood at the end of their arrival day.

        Each row is judged once, when it is first kept, by the learner's name
        and status in force at the end of its UTC arrival day (the as-of
        lookup runs on distinct learner and arrival-day pairs), so changes to
        the directory during the stream affect only rows arriving after them.
        """
        arriving = new.where(F.col("user_id").isNotNull()).withColumn("arrival_day", utc_date("arrived_at"))
        pairs = arriving.select("user_id", F.col("arrival_day").alias("completion_date")).distinct()
        states = directory.state_by_day(directory.versions(self.learners, self.changes), pairs)
        active = states.where(counts_as_active("active_status")).select(
            "user_id", F.col("completion_date").alias("arrival_day"), "user_name"
        )
        added = (
            arriving.join(active, ["user_id", "arrival_day"])
            .groupBy("user_name", "completion_date")
            .agg(F.count(F.lit(1)).alias("lessons"))
        )
        logs.write_batch(added, self.path("live_counts"), batch_id)

    # --- committed results ---------------------------------------------------

    def progress(self, spark: SparkSession) -> DataFrame:
        return logs.read_log(spark, self.path("progress"), PROGRESS)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        late = logs.committed(logs.read_log(spark, self.path("late"), LATE), self.progress(spark))
        return late.select(*LATE.fieldNames())

    def kept_rows(self, spark: SparkSession) -> DataFrame:
        kept = logs.read_log(spark, self.path("kept"), KEPT)
        return logs.committed(kept, self.progress(spark)).select(
            "user_id", "lesson_id", "completion_date", "completion_id", "arrived_at"
        )

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        counts = logs.committed(
            logs.read_log(spark, self.path("counts"), COUNTS), self.progress(spark)
        )
        latest = counts.groupBy("user_name", "completion_date").agg(F.max_by("lessons", logs.BATCH).alias("lessons"))
        return latest.select(
            F.col("user_name").alias("Name"),
            F.col("lessons").alias("number_of_lessons_completed"),
            iso_date("completion_date").alias("Date"),
        )

    def learners_per_day(self, spark: SparkSession) -> DataFrame:
        totals = logs.committed(
            logs.read_log(spark, self.path("learners"), LEARNERS_PER_DAY), self.progress(spark)
        )
        return totals.groupBy("completion_date").agg(F.max_by("learners", logs.BATCH).alias("learners"))

    def live_counts(self, spark: SparkSession) -> DataFrame:
        added = logs.committed(
            logs.read_log(spark, self.path("live_counts"), COUNTS), self.progress(spark)
        )
        return added.groupBy("user_name", "completion_date").agg(F.sum("lessons").cast("long").alias("lessons")).select(
            F.col("user_name").alias("Name"),
            F.col("lessons").alias("number_of_lessons_completed"),
            iso_date("completion_date").alias("Date"),
        )


KEEP_COLUMNS = ["user_id", "lesson_id", "completion_date", "completion_id", "arrived_at"]


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp as an aware UTC instant (PySpark returns naive local times)."""
    return None if value is None else value.astimezone(dt.timezone.utc)


def period_watermarks(committed: dict, batch_days: dict, delay: dt.timedelta) -> dict:
    """Watermark of each arrival day of a batch: largest event time of earlier days minus the delay.

    Both maps hold one entry per arrival day (calendar-sized) with aware UTC
    instants, so the delay is an exact duration. A day's own rows never count
    towards its watermark, even when the day was split across micro-batches;
    a day with no earlier event time has none.
    """
    events = sorted(
        [(d, m) for d, m in committed.items() if m is not None]
        + [(d, m) for d, m in batch_days.items() if m is not None]
    )
    marks, running, i = {}, None, 0
    for day in sorted(batch_days):
        while i < len(events) and events[i][0] < day:
            running = events[i][1] if running is None else max(running, events[i][1])
            i += 1
        marks[day] = None if running is None else running - delay
    return marks


def replay_feed(
    feed_stream: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    learners: DataFrame | None = None,
    delay_days: int = 2,
    changes: DataFrame | None = None,
    snapshot_every: int = 50,
) -> FeedReplay:
    """Run the streaming report over everything that has landed, then stop.

    Restarting with the same ``checkpoint_dir`` and ``state_dir`` continues
    after the last committed batch.
    """
    processor = FeedReplay(state_dir, learners, delay_days, changes, snapshot_every)
    run_to_end(feed_stream.writeStream.foreachBatch(processor), checkpoint_dir)
    return processor

