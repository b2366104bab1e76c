"""The stored completions table: in-place merges, incremental exports, and reports of past states.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from operator import itemgetter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lessonlens import schemas
from lessonlens.plans import feed as feed_plans
from lessonlens.plans.exports import CompletionsStore
from lessonlens.plans.published import late_changes, published_reports

D = dt.date
UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2026, 7, day, hour, tzinfo=UTC)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


EXPORT = [(1, 7, 1, D(2026, 7, 1)), (1, 7, 1, D(2026, 7, 1)), (2, 7, 2, D(2026, 7, 1)), (25, 8, 1, D(2026, 7, 1)), (26, None, 1, D(2026, 7, 1))]
NIGHTS = [
    (1, 7, 9, D(2026, 7, 1), False, at(2), at(3)),  # corrected
    (2, None, None, None, True, at(2), at(3)),  # deleted, key only
    (25, 8, None, D(2026, 7, 2), None, at(2), at(3)),  # incomplete: quarantined, the old values stay
    (2, 7, 2, D(2026, 7, 1), False, at(1), at(4)),  # older than the deletion: no effect
    (40, 9, 1, D(2026, 7, 3), None, at(3), at(4)),
    (40, 9, 3, D(2026, 7, 3), False, at(3), at(5)),  # same time of change: the later export holds
    (2, 7, 5, D(2026, 7, 4), False, at(4), at(5)),  # back again
]


def test_nightly_exports(spark, scratch):
    nights = spark.createDataFrame(NIGHTS, schemas.COMPLETION_EXPORTS)
    store = CompletionsStore(spark, scratch, ids_per_part=10)
    store.create(spark.createDataFrame(EXPORT, schemas.COMPLETIONS))
    store.create(spark.createDataFrame(EXPORT[:1], schemas.COMPLETIONS))  # only ever once
    first = nights.where(F.col("exported_at") == F.lit(at(3)))
    assert store.load(first) == 1  # ids from 20 to 29 brought nothing usable
    mine = store.current().drop("modified_at")
    assert rows(mine) == [(1, 7, 9, D(2026, 7, 1)), (25, 8, 1, D(2026, 7, 1))]
    assert store.load(first) == 0 and store.table.version().number == 2
    assert store.load(nights) == 2
    final = [(1, 7, 9, D(2026, 7, 1)), (2, 7, 5, D(2026, 7, 4)), (25, 8, 1, D(2026, 7, 1)), (40, 9, 3, D(2026, 7, 3))]
    assert rows(store.current().drop("modified_at")) == final
    store.load(first, late=True)  # a night delivered again after its successors
    assert rows(store.current().drop("modified_at")) == final and store.load(nights) == 0
    bad = {(r.completion_id, r.reason) for r in store.quarantine().collect()}
    assert bad == {(26, "user_id"), (25, "lesson_id")} and store.quarantine().count() == 2


def test_exports_out_of_order(spark, scratch):
    nights = spark.createDataFrame(NIGHTS, schemas.COMPLETION_EXPORTS)
    store = CompletionsStore(spark, scratch)
    store.create(spark.createDataFrame(EXPORT, schemas.COMPLETIONS))
    for day in (5, 3, 4):
        store.load(nights.where(F.col("exported_at") == F.lit(at(day))), late=True)
    assert [r[:3] for r in rows(store.current())] == [(1, 7, 9), (2, 7, 5), (25, 8, 1), (40, 9, 3)]


def test_feed_merges_in_place(spark, scratch):
    table = feed_plans.completions_by_id(spark, scratch, ids_per_part=10)
    export = spark.createDataFrame(EXPORT, schemas.COMPLETIONS).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    table.update(export, lambda old, new: new.distinct())
    feed = spark.createDataFrame([(1, 7, 3, None, at(3)), (1, 7, 2, None, at(2)), (50, 1, 1, D(2026, 7, 1), at(2))], schemas.FEED)
    assert feed_plans.merge_feed(table, feed) == 2
    merged = table.read().drop("arrived_at")
    want = [(1, 7, 3, None), (2, 7, 2, D(2026, 7, 1)), (25, 8, 1, D(2026, 7, 1)), (26, None, 1, D(2026, 7, 1)), (50, 1, 1, D(2026, 7, 1))]
    order = itemgetter(0)
    assert sorted((tuple(r) for r in merged.collect()), key=order) == want
    feed_plans.merge_feed(table, feed)
    feed_plans.merge_feed(table, feed.where("lesson_id = 2"))  # an older delivery alone
    assert sorted((tuple(r) for r in table.read().drop("arrived_at").collect()), key=order) == want
    assert len(table.unused()) == 4  # each merge left the former files of the parts it rewrote


def test_failed_update_leaves_the_table_as_it_was(spark, scratch):
    table = feed_plans.completions_by_id(spark, scratch)
    feed = spark.createDataFrame([(1, 7, 3, None, at(3))], schemas.FEED)
    feed_plans.merge_feed(table, feed)
    with pytest.raises(PySparkException):
        table.update(feed, lambda old, new: new.withColumn("user_id", F.raise_error(F.lit("disk lost")).cast("long")))
    assert table.version().number == 1 and rows(table.read().select("completion_id", "lesson_id")) == [(1, 3)]


PUBLISHED = [(1, D(2026, 7, 1), at(2, 1)), (2, D(2026, 7, 1), at(5)), (3, D(2026, 7, 2), at(3, 1)), (4, D(2026, 7, 9), at(10))]
LEARNERS = [(7, "Ann", "active"), (8, "Bo", "active"), (9, None, "ACTIVE")]
DELIVERED = [
    (30, 7, 4, D(2026, 7, 1), at(2)),  # in time
    (31, 8, 5, D(2026, 7, 1), at(2, 1)),  # at the very moment of publishing
    (32, 9, 5, D(2026, 7, 1), at(4)),  # too late: a new row of today
    (1, 7, 1, D(2026, 7, 2), at(2, 5)),  # moved to the next day after the first file
    (25, 8, 5, D(2026, 7, 1), at(6)),  # now repeats record 31
]
CHANGES = [
    (7, "Ann Lee", "active", at(1), at(2)),
    (7, "Ann Old", "left", dt.datetime(2026, 6, 30, tzinfo=UTC), at(2, 1)),  # an older change that lands later
    (8, None, None, at(2), at(2, 2)),  # lands after the first day's file
]


def past(spark):
    return (
        spark.createDataFrame(PUBLISHED, schemas.REPORT_PUBLICATIONS),
        spark.createDataFrame(EXPORT, schemas.COMPLETIONS),
        spark.createDataFrame(DELIVERED, schemas.FEED),
        spark.createDataFrame(LEARNERS, schemas.LEARNERS),
    )


def test_reports_as_first_published(spark):
    publications, completions, feed, learners = past(spark)
    changes = spark.createDataFrame(CHANGES, schemas.LEARNER_CHANGE_FEED)
    got = rows(published_reports(publications, learners, changes, completions, feed))
    assert got == [("Ann Lee", 1, "2026-07-02"), ("Ann Lee", 3, "2026-07-01"), ("Bo", 2, "2026-07-01")]


def test_what_late_records_changed(spark):
    publications, completions, feed, learners = past(spark)
    got = rows(late_changes(publications, completions, feed, learners).drop("first_published_at"))
    assert got == [
        (D(2026, 7, 1), 1, 2, 1, 0, 2),  # Ann lost lesson 1, Bo lesson 1, the unnamed learner appeared
        (D(2026, 7, 2), 0, 0, 0, 0, 0),
        (D(2026, 7, 9), 0, 0, 0, 0, 0),
    ]
