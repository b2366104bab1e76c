"""Streaming jobs on small landing folders built by the tests.

Each landed file is one UTC day of arrival; modification times follow the
landing order, which is the order the file stream source reads files in.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lessonlens import schemas
from lessonlens.operators import feed as feed_ops
from lessonlens.plans.feed import feed_name_day_counts
from lessonlens.streaming import arrivals, feed_replay, merge_stream
from lessonlens.streaming.sources import landing_stream
from tests.conftest import SEED_COMPLETIONS, SEED_LEARNERS

D = dt.date


def at(day: dt.date, hour: int = 9) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def land(folder: str, files: list[list[tuple]], schema, first_index: int = 0) -> None:
    """Write one parquet file per entry, in landing order."""
    os.makedirs(folder, exist_ok=True)
    names = schema.fieldNames()
    arrow_types = {"LongType()": pa.int64(), "DateType()": pa.date32(), "StringType()": pa.string(),
                   "TimestampType()": pa.timestamp("us", tz="UTC")}
    for i, rows in enumerate(files, start=first_index):
        cols = {n: pa.array([r[j] for r in rows], arrow_types[repr(schema[n].dataType)]) for j, n in enumerate(names)}
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.table(cols), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def seed_feed() -> list[list[tuple]]:
    """The seed completions arriving on their own day, then a day of stragglers."""
    by_day = collections.defaultdict(list)
    for cid, uid, lid, day in SEED_COMPLETIONS:
        by_day[day].append((cid, uid, lid, day, at(day)))
    days = [by_day[d] for d in sorted(by_day)]
    stragglers = [
        (20, 11, 999, D(2026, 3, 9), at(D(2026, 3, 12))),
        (21, 12, 3, D(2026, 3, 11), at(D(2026, 3, 12), 10)),
        (22, 12, 4, D(2026, 3, 11), at(D(2026, 3, 12), 11)),
        (23, 11, 998, D(2026, 3, 10), at(D(2026, 3, 12), 12)),
    ]
    return days + [stragglers]


def report_of(processor, spark):
    return sorted(tuple(r) for r in processor.daily_counts(spark).collect())


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_late_and_repeated_rows(spark, scratch, files_per_batch):
    land(f"{scratch}/landing", seed_feed(), schemas.FEED)
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    stream = landing_stream(spark, f"{scratch}/landing", schemas.FEED, files_per_batch)
    processor = feed_replay.replay_feed(stream, f"{scratch}/state", f"{scratch}/ck", learners, 2)
    got = report_of(processor, spark)
    assert ("Ivo Brandt", 2, "2026-03-11") in got
    assert ("Noor Haddad", 2, "2026-03-10") in got
    assert ("Noor Haddad", 1, "2026-03-09") in got
    late = processor.late_rows(spark).collect()
    assert [(r.completion_id, r.watermark) for r in late] == [(20, dt.datetime(2026, 3, 9))]
    kept = processor.kept_rows(spark)
    assert kept.where("completion_id = 21").count() == 0
    # 10 distinct seed keys (inactive learners included) plus ids 22 and 23.
    assert kept.count() == 10 + 2
    per_day = {r.completion_date: r.learners for r in processor.learners_per_day(spark).collect()}
    assert per_day == {D(2026, 3, 9): 2, D(2026, 3, 10): 3, D(2026, 3, 11): 1}


def test_matches_batch_rule_and_null_user_moves_watermark(spark, scratch):
    files = seed_feed()
    files[2] = files[2] + [(30, None, 1, D(2026, 3, 21), at(D(2026, 3, 11), 12)), (31, 14, 1, None, at(D(2026, 3, 11), 13))]
    land(f"{scratch}/landing", files, schemas.FEED)
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    stream = landing_stream(spark, f"{scratch}/landing", schemas.FEED, 2)
    processor = feed_replay.replay_feed(stream, f"{scratch}/state", f"{scratch}/ck", learners, 2)
    feed = spark.createDataFrame([r for f in files for r in f], schemas.FEED)
    flagged = feed_ops.replay_lateness(feed, 2)
    want_late = sorted(r.completion_id for r in flagged.where("late").collect())
    assert want_late == [20, 21, 22, 23]
    assert sorted(r.completion_id for r in processor.late_rows(spark).collect()) == want_late
    want = feed_name_day_counts(flagged.where(~F.col("late")), learners)
    want_rows = sorted((r.user_name, r.lessons, r.completion_date.isoformat()) for r in want.collect())
    assert report_of(processor, spark) == want_rows


def test_restart_continues_without_double_counting(spark, scratch):
    files = seed_feed()
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    land(f"{scratch}/landing", files[:2], schemas.FEED)
    stream = landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1)
    feed_replay.replay_feed(stream, f"{scratch}/state", f"{scratch}/ck", learners, 2)
    land(f"{scratch}/landing", files[2:], schemas.FEED, first_index=2)
    stream = landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1)
    resumed = feed_replay.replay_feed(stream, f"{scratch}/state", f"{scratch}/ck", learners, 2)
    land(f"{scratch}/once", files, schemas.FEED)
    once = feed_replay.replay_feed(
        landing_stream(spark, f"{scratch}/once", schemas.FEED, None), f"{scratch}/state2", f"{scratch}/ck2", learners, 2
    )
    assert report_of(resumed, spark) == report_of(once, spark)
    assert sorted(map(tuple, resumed.late_rows(spark).collect())) == sorted(map(tuple, once.late_rows(spark).collect()))


def test_snapshots_keep_the_state_over_restarts(spark, scratch):
    files = seed_feed()
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    changes = spark.createDataFrame([], schemas.LEARNER_CHANGES)
    results = []
    for every in (1, 2, 50):
        root = f"{scratch}/{every}"
        for i in range(len(files)):  # a restart after each landed day
            land(f"{root}/landing", files[i : i + 1], schemas.FEED, first_index=i)
            stream = landing_stream(spark, f"{root}/landing", schemas.FEED, 1)
            processor = feed_replay.replay_feed(stream, f"{root}/state", f"{root}/ck", learners, 2, changes, snapshot_every=every)
        # The last batch runs again, as after a crash before the stream noted it.
        last = spark.createDataFrame(files[-1], schemas.FEED)
        feed_replay.FeedReplay(f"{root}/state", learners, 2, changes, every)(last, len(files) - 1)
        tables = processor.daily_counts, processor.late_rows, processor.kept_rows, processor.learners_per_day, processor.live_counts
        results.append([sorted(map(repr, t(spark).collect())) for t in tables])
    assert results[0] == results[1] == results[2] and all(results[0])
    folders = {f.rsplit("/", 2)[-2] for f in feed_replay.logs.read_log(spark, f"{scratch}/1/state/kept", feed_replay.KEPT).inputFiles()}
    assert folders == {f"batch_id={len(files) - 1}"}  # one snapshot is read in place of all batches


def test_live_directory_counts(spark, scratch):
    land(f"{scratch}/landing", seed_feed(), schemas.FEED)
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    # Mila is renamed on 03-10 after their rows arrived; Ruth comes back early on that day.
    changes = spark.createDataFrame(
        [
            (14, "Mila Falk", "active", dt.datetime(2026, 3, 10, 20, tzinfo=dt.timezone.utc)),
            (13, "Ruth Okafor", "ACTIVE", dt.datetime(2026, 3, 10, 1, tzinfo=dt.timezone.utc)),
        ],
        schemas.LEARNER_CHANGES,
    )
    stream = landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1)
    processor = feed_replay.replay_feed(stream, f"{scratch}/state", f"{scratch}/ck", learners, 2, changes)
    got = sorted(tuple(r) for r in processor.live_counts(spark).collect())
    assert ("Mila Falk", 2, "2026-03-10") in got
    assert ("Ruth Okafor", 1, "2026-03-10") in got
    assert not any(r[0] == "Ruth Okafor" and r[2] == "2026-03-09" for r in got)


def test_small_batch_reads_only_its_ids_in_the_day_index(spark, scratch):
    index = merge_stream.day_index(spark, scratch, ids_per_part=10)
    rows = [(i, D(2026, 3, 1), None) for i in range(1, 40)]
    index.update(spark.createDataFrame(rows, merge_stream.DAY_INDEX), merge_stream.latest_days)
    batch = spark.createDataFrame([(25, D(2026, 3, 9), at(D(2026, 3, 9)))], merge_stream.DAY_INDEX)
    files = index.matching(batch).inputFiles()
    assert files and all("/part=2/" in f for f in files)
    assert index.update(batch, merge_stream.latest_days) == [2]
    assert index.update(batch.withColumn("arrived_at", F.lit(None).cast("timestamp")), merge_stream.latest_days) == [2]
    moved = index.read().where("completion_date <> DATE '2026-03-01'").collect()
    assert [(r.completion_id, r.completion_date) for r in moved] == [(25, D(2026, 3, 9))] and index.read().count() == 39


def test_hourly_arrivals(spark, scratch):
    def h(d, hh, m=0):
        return dt.datetime(2026, 6, d, hh, m, tzinfo=dt.timezone.utc)

    files = [
        [(1, 1, 1, D(2026, 6, 18), h(18, 9)), (1, 1, 1, D(2026, 6, 18), h(18, 9, 30)), (2, 1, 2, D(2026, 6, 18), h(18, 9, 59))],
        [(1, 1, 1, D(2026, 6, 18), h(19, 0)), (3, 2, 2, D(2026, 6, 19), h(19, 10))],
        [(4, 1, 1, D(2026, 6, 15), h(15, 7))],  # lands days behind the others
    ]
    land(f"{scratch}/landing", files, schemas.FEED)
    sink = arrivals.stream_hourly_arrivals(
        landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1), f"{scratch}/hours", f"{scratch}/ck"
    )
    got = sorted((r.window_start, r.rows, r.distinct_ids) for r in sink.per_hour(spark).collect())
    def naive(d, hh):
        return dt.datetime(2026, 6, d, hh)

    assert got == [(naive(15, 7), 1, 1), (naive(18, 9), 3, 2), (naive(19, 0), 1, 1), (naive(19, 10), 1, 1)]


def test_compaction_keeps_the_merged_view(spark, scratch):
    base = spark.createDataFrame(SEED_COMPLETIONS, schemas.COMPLETIONS)
    files = [
        [(4, 1, 105, D(2026, 6, 19), at(D(2026, 6, 20))), (50, 5, 1, None, at(D(2026, 6, 20)))],
        [(4, 1, 106, D(2026, 6, 21), at(D(2026, 6, 22)))],
    ]
    land(f"{scratch}/landing", files, schemas.FEED)
    table = merge_stream.CompletionsTable(spark, f"{scratch}/completions")
    table.create(base)
    merge_stream.stream_feed_merge(landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1), table, f"{scratch}/ck")
    compacted = merge_stream.compact(table, f"{scratch}/compacted")
    assert compacted.updates().count() == 0
    assert sorted(map(tuple, compacted.merged().collect())) == sorted(map(tuple, table.merged().collect()))
    assert (4, 1, 106, D(2026, 6, 21)) in [tuple(r)[:4] for r in compacted.base().collect()]
    # An older delivery that lands after the compaction changes nothing.
    compacted.write_updates(spark.createDataFrame([(4, 1, 105, D(2026, 6, 19), at(D(2026, 6, 21)))], schemas.FEED), 0)
    assert (4, 1, 106, D(2026, 6, 21)) in [tuple(r) for r in compacted.merged().collect()]


def test_a_day_split_across_batches_keeps_one_watermark(spark, scratch):
    files = seed_feed()
    last_day = files[-1]
    # The last arrival day lands as two files; its first half holds a far-future day.
    first_half = last_day[:2] + [(24, 14, 1, D(2026, 3, 21), at(D(2026, 3, 12), 8))]
    files = files[:-1] + [first_half, last_day[2:]]
    land(f"{scratch}/landing", files, schemas.FEED)
    learners = spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS)
    processor = feed_replay.replay_feed(
        landing_stream(spark, f"{scratch}/landing", schemas.FEED, 1), f"{scratch}/state", f"{scratch}/ck", learners, 2
    )
    feed = spark.createDataFrame([r for f in files for r in f], schemas.FEED)
    want_late = sorted(r.completion_id for r in feed_ops.replay_lateness(feed, 2).where("late").collect())
    assert want_late == [20]
    assert sorted(r.completion_id for r in processor.late_rows(spark).collect()) == want_late
    assert ("Noor Haddad", 2, "2026-03-10") in report_of(processor, spark)


def test_period_watermarks_use_earlier_days_only():
    utc = dt.timezone.utc
    committed = {D(2026, 6, 18): dt.datetime(2026, 6, 18, tzinfo=utc), D(2026, 6, 19): dt.datetime(2026, 6, 25, tzinfo=utc)}
    batch = {D(2026, 6, 19): dt.datetime(2026, 6, 30, tzinfo=utc), D(2026, 6, 20): dt.datetime(2026, 6, 19, tzinfo=utc)}
    marks = feed_replay.period_watermarks(committed, batch, dt.timedelta(days=2))
    assert marks == {
        D(2026, 6, 19): dt.datetime(2026, 6, 16, tzinfo=utc),
        D(2026, 6, 20): dt.datetime(2026, 6, 28, tzinfo=utc),
    }
    assert feed_replay.period_watermarks({}, {D(2026, 6, 18): None}, dt.timedelta(days=2)) == {D(2026, 6, 18): None}
