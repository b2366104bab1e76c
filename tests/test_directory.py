"""The learner directory over time: history, transitions and as-of lookups."""

from __future__ import annotations

import datetime as dt

from lessonlens import schemas
from lessonlens.plans import directory as directory_plans
from lessonlens.plans.directory import point_in_time_report

D = dt.date


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# Made-up directory and change log.
LEARNERS = [(1, "Ann", "active"), (2, "Ben", "inactive"), (3, "Cy", "Active")]
CHANGES = [
    (1, "Ann", "inactive", ts("2026-03-02T10:00:00")),
    (1, "Ann", "inactive", ts("2026-03-02T10:00:00")),
    (2, "Ben", "ACTIVE", ts("2026-03-01T00:00:00")),
    (1, "Ann B", "active", ts("2026-03-04T23:59:59")),
    (4, "Dee", "active", ts("2026-03-03T08:00:00")),
]


def _key(row):
    return tuple((v is not None, v) for v in row)


def test_history_extends_like_a_rebuild(spark):
    learners = spark.createDataFrame(LEARNERS, schemas.LEARNERS)
    early = spark.createDataFrame(CHANGES[:3], schemas.LEARNER_CHANGES)
    late = spark.createDataFrame(CHANGES[2:], schemas.LEARNER_CHANGES)
    everything = spark.createDataFrame(CHANGES, schemas.LEARNER_CHANGES)
    rebuilt = sorted((tuple(r) for r in directory_plans.build_history(learners, everything).collect()), key=_key)
    extended = directory_plans.extend_history(directory_plans.build_history(learners, early), late)
    assert sorted((tuple(r) for r in extended.collect()), key=_key) == rebuilt
    current = [r for r in rebuilt if r[5]]
    assert len(current) == 4


def test_history_grows_in_place(spark, scratch):
    learners = spark.createDataFrame(LEARNERS, schemas.LEARNERS)
    first = spark.createDataFrame(CHANGES[:2], schemas.LEARNER_CHANGES)
    more = spark.createDataFrame(CHANGES[1:], schemas.LEARNER_CHANGES)
    table = directory_plans.history_table(spark, scratch, parts=5)
    table.update(directory_plans.build_history(learners, first), lambda old, new: new)
    before = table.version().parts
    touched = directory_plans.extend_history_table(table, more)
    want = directory_plans.build_history(learners, spark.createDataFrame(CHANGES, schemas.LEARNER_CHANGES))
    rows = sorted((tuple(r) for r in want.collect()), key=_key)
    assert sorted((tuple(r) for r in table.read().collect()), key=_key) == rows
    kept = {p for p, folder in table.version().parts.items() if before.get(p) == folder}
    assert len(kept) == len(table.version().parts) - touched  # parts without a change keep their files
    directory_plans.extend_history_table(table, more)
    assert sorted((tuple(r) for r in table.read().collect()), key=_key) == rows


def test_point_in_time_report(spark):
    learners = spark.createDataFrame(LEARNERS, schemas.LEARNERS)
    changes = spark.createDataFrame(CHANGES, schemas.LEARNER_CHANGES)
    completions = spark.createDataFrame(
        [
            (1, 1, 10, D(2026, 3, 1)),
            (2, 1, 11, D(2026, 3, 2)),
            (3, 1, 12, D(2026, 3, 4)),
            (4, 2, 20, D(2026, 2, 28)),
            (5, 2, 21, D(2026, 3, 1)),
            (6, 4, 40, D(2026, 3, 2)),
            (7, 4, 41, D(2026, 3, 3)),
        ],
        schemas.COMPLETIONS,
    )
    got = sorted(tuple(r) for r in point_in_time_report(completions, learners, changes, "2026-02-01", "2026-04-30").collect())
    assert got == [
        ("Ann", 1, "2026-03-01"),
        ("Ann B", 1, "2026-03-04"),
        ("Ben", 1, "2026-03-01"),
        ("Dee", 1, "2026-03-03"),
    ]
