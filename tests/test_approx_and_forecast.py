"""Approximate jobs against exact brute force, and the forecast on held-out days."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.operators import counting, feed as feed_ops, filters, joins
from lessonlens.plans import approx, feed, forecast
from tests.conftest import data_dir

ODD = data_dir("odd")
SPAN = (dt.date(2026, 1, 1), dt.date(2026, 6, 30))


def within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def test_distinct_learners_per_day(spark):
    est = {r.completion_date: r.approx_learners for r in approx.approx_distinct_learners_per_day(spark, ODD).collect()}
    rows = filters.completions_in_range(sources.read_completions(spark, ODD), *SPAN).where("user_id is not null")
    exact = {r.completion_date: r.n for r in rows.groupBy("completion_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[d], exact[d], 0.05) for d in exact)


def test_rolling_active_learners(spark):
    got = {r.completion_date: (r.learners_7d, r.learners_30d) for r in approx.approx_rolling_active_learners(spark, ODD).collect()}
    active = filters.active_learners(sources.read_learners(spark, ODD))
    pairs = joins.of_learners(
        sources.read_completions(spark, ODD).where("user_id is not null and completion_date is not null"), active
    ).select("user_id", "completion_date").distinct().collect()
    by_day = collections.defaultdict(set)
    for r in pairs:
        by_day[r.completion_date].add(r.user_id)
    day = SPAN[0]
    assert len(got) == (SPAN[1] - SPAN[0]).days + 1
    while day <= SPAN[1]:
        for k, n in ((0, 7), (1, 30)):
            ids = set().union(*(by_day[day - dt.timedelta(days=i)] for i in range(n)))
            if not ids:
                assert got[day][k] == 0
            else:
                assert within(got[day][k], len(ids), 0.05), (day, n, got[day][k], len(ids))
        day += dt.timedelta(days=1)


def _position_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    return any(
        sorted_values[i - 1] == value for i in range(1, n + 1) if abs(i - target) <= slack
    )


def test_daily_count_quantiles(spark):
    counts = counting.name_day_counts(
        counting.learner_day_counts(sources.read_completions(spark, ODD), sources.read_learners(spark, ODD), *SPAN)
    )
    per_day = collections.defaultdict(list)
    for r in counts.collect():
        per_day[r.completion_date.isoformat()].append(r.lessons)
    for r in approx.approx_daily_count_quantiles(spark, ODD).collect():
        values = sorted(per_day[r.Date])
        assert r.rows == len(values)
        assert _position_ok(values, r.p50, 0.5) and _position_ok(values, r.p90, 0.9)


def test_feed_lag_quantiles(spark):
    rows = sources.read_feed(spark, ODD).where("completion_date is not null")
    lags = rows.select("completion_date", feed_ops.lag_hours().alias("lag")).collect()
    per_day = collections.defaultdict(list)
    for r in lags:
        per_day[r.completion_date].append(r.lag)
    for r in feed.approx_feed_lag_quantiles(spark, ODD).collect():
        values = sorted(per_day[r.completion_date])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_hours), (0.95, r.p95_hours), (0.99, r.p99_hours)):
            assert _position_ok(values, v, q)


def test_top_lessons(spark):
    got = {r.lesson_id: r.approx_count for r in approx.approx_top_lessons(spark, ODD).collect()}
    exact = collections.Counter(
        r.lesson_id for r in sources.read_completions(spark, ODD).where("lesson_id is not null").select("lesson_id").collect()
    )
    total = sum(exact.values())
    for lesson, n in exact.items():
        if n >= 0.01 * total:
            assert lesson in got and within(got[lesson], n, 0.01)
        if n < 0.009 * total:
            assert lesson not in got


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_forecast_beats_recent_mean_on_held_out_weeks(spark, dataset):
    folder = data_dir(dataset)
    base = counting.base_completions(sources.read_completions(spark, folder), sources.read_learners(spark, folder), *SPAN)
    history = forecast.daily_lessons(base, spark, *SPAN)
    actual = {r.completion_date: r.lessons for r in history.collect()}
    cutoff = dt.date(2026, 6, 2)
    predicted = forecast.fit_and_forecast(history.where(F.col("completion_date") <= F.lit(cutoff)), SPAN[0], 28, spark)
    got = {r.forecast_date: r for r in predicted.collect()}
    days = [cutoff + dt.timedelta(days=i) for i in range(1, 29)]
    assert sorted(got) == days
    mape = sum(abs(got[d].predicted_lessons - actual[d]) / actual[d] for d in days) / len(days)
    recent = sum(actual[cutoff - dt.timedelta(days=i)] for i in range(28)) / 28
    naive = sum(abs(recent - actual[d]) / actual[d] for d in days) / len(days)
    covered = sum(got[d].lower_bound <= actual[d] <= got[d].upper_bound for d in days) / len(days)
    assert mape < 0.15 and mape < naive / 2
    assert covered >= 0.8
