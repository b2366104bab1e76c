"""Report windows from optional text bounds, on the driver and as columns."""

from __future__ import annotations

import datetime as dt

import pytest

from lessonlens import schemas
from lessonlens.functions.dates import BoundError, resolve_window

D = dt.date


def test_window_from_bounds():
    assert resolve_window("2026-06-01", "2026-3-1", "2026-03-15") == (D(2026, 3, 1), D(2026, 3, 15))
    assert resolve_window(D(2026, 6, 19)) == (D(2026, 6, 19), D(2026, 6, 19))
    assert resolve_window(D(2026, 6, 19), "2026-06-18", None) == (D(2026, 6, 19), D(2026, 6, 19))
    assert resolve_window(D(2026, 6, 19), "", "2026-06-20") == (D(2026, 6, 19), D(2026, 6, 19))


@pytest.mark.parametrize(
    "start,end",
    [("2026-06-20", "2026-06-18"), ("2026/06/01", "2026-06-10"), ("2026-06-02 ", "2026-06-03"),
     ("2026-02-30", "2026-03-01"), ("26-1-1", "2026-01-02"), ("2026-001-01", "2026-01-02")],
)
def test_bad_bounds_raise(start, end):
    with pytest.raises(BoundError):
        resolve_window("2026-06-01", start, end)


def test_backfill_rows_when_no_request_is_valid(spark, seed):
    from lessonlens.plans.publishing import REQUESTED_ROWS, requested_rows

    learners, completions = seed
    ts = dt.datetime(2026, 6, 21, 8, tzinfo=dt.timezone.utc)
    bad = spark.createDataFrame(
        [(1, D(2026, 6, 20), "2026-06-20", "2026-06-18", ts), (2, D(2026, 6, 20), "2026/06/18", "2026-06-19", ts)],
        schemas.REPORT_REQUESTS,
    )
    rows = requested_rows(bad, completions, learners)
    assert rows.schema == REQUESTED_ROWS
    assert rows.count() == 0


def test_backfill_rows_per_request(spark, seed):
    from lessonlens.plans.publishing import requested_rows

    learners, completions = seed
    ts = dt.datetime(2026, 6, 21, 8, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame(
        [(1, D(2026, 3, 11), "2026-03-09", "2026-03-10", ts), (2, D(2026, 3, 11), None, None, ts),
         (3, D(2026, 3, 11), "2026-03-10", "2026-3-11", ts)],
        schemas.REPORT_REQUESTS,
    )
    got = sorted((r.request_id, r.Name, r.number_of_lessons_completed, r.Date) for r in requested_rows(reqs, completions, learners).collect())
    assert [g for g in got if g[0] == 2] == [(2, "Ivo Brandt", 1, "2026-03-11")]
    assert len([g for g in got if g[0] == 1]) == 5
    assert len([g for g in got if g[0] == 3]) == 4
