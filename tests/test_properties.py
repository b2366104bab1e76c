"""Properties of the counting rules on generated tables (Hypothesis)."""

from __future__ import annotations

import datetime as dt
import collections
import random

from hypothesis import given, HealthCheck, settings
from hypothesis import strategies as st

from lessonlens import schemas
from lessonlens.operators import dedup
from lessonlens.plans.report import lesson_report

DAYS = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(5)]
STATUSES = ["active", "ACTIVE", "active ", "inactive", None]
NAMES = ["Ann", "Ann", "Bo", "", None, "Émile"]

learner_rows = st.lists(
    st.tuples(st.sampled_from(NAMES), st.sampled_from(STATUSES)), min_size=1, max_size=6
)
completion_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 7)),
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.sampled_from(DAYS)),
    ),
    min_size=0,
    max_size=25,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def tables(spark, learners, completions):
    lrn = spark.createDataFrame([(i + 1, n, s) for i, (n, s) in enumerate(learners)], schemas.LEARNERS)
    cmp = spark.createDataFrame([(i + 1, u, les, d) for i, (u, les, d) in enumerate(completions)], schemas.COMPLETIONS)
    return lrn, cmp


def as_set(df):
    return collections.Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(learners=learner_rows, completions=completion_rows, seed=st.integers(0, 1000))
def test_repeats_and_order_do_not_change_the_report(spark, learners, completions, seed):
    lrn, cmp = tables(spark, learners, completions)
    noisy = list(enumerate(completions)) + [(i, completions[i]) for i in range(0, len(completions), 2)]
    random.Random(seed).shuffle(noisy)
    cmp2 = spark.createDataFrame([(i + 1, *row) for i, row in noisy], schemas.COMPLETIONS)
    assert as_set(lesson_report(cmp, lrn, DAYS[0], DAYS[-1])) == as_set(lesson_report(cmp2, lrn, DAYS[0], DAYS[-1]))


@SETTINGS
@given(learners=learner_rows, completions=completion_rows)
def test_range_is_union_of_days_and_dedup_is_idempotent(spark, learners, completions):
    lrn, cmp = tables(spark, learners, completions)
    whole = as_set(lesson_report(cmp, lrn, DAYS[0], DAYS[-1]))
    days = sum((as_set(lesson_report(cmp, lrn, d, d)) for d in DAYS), collections.Counter())
    assert whole == days
    once = dedup.latest_completions(cmp)
    assert as_set(once) == as_set(dedup.latest_completions(once))
