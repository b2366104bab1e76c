"""JDBC sources against an in-memory embedded Derby database (in-process, no server)."""

from __future__ import annotations

import collections
import uuid

import pytest

from lessonlens import sources
from lessonlens.plans.report import lesson_report
from lessonlens.sources import jdbc
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def derby(spark):
    url = f"jdbc:derby:memory:lessons{uuid.uuid4().hex[:8]};create=true"
    folder = data_dir("sf0.001")
    sources.read_learners(spark, folder).write.jdbc(url, "learners", properties=DERBY)
    sources.read_completions(spark, folder).write.jdbc(url, "lesson_completion", properties=DERBY)
    return url, folder


def counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_active_learners_filtered_in_database(spark, derby):
    url, folder = derby
    from lessonlens.operators import filters

    # Spark stores strings in Derby as CLOB, which Derby only compares after a cast.
    got = jdbc.read_active_learners_jdbc(spark, url, properties=DERBY, status_cast="VARCHAR(255)")
    assert counter(got) == counter(filters.active_learners(sources.read_learners(spark, folder)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LOWER" in plan.upper() and "learners_src" in plan


def test_completions_read_in_ranges(spark, derby):
    url, folder = derby
    got = jdbc.read_completions_jdbc(spark, url, "2026-02-01", "2026-04-30", properties=DERBY, num_partitions=4)
    assert got.rdd.getNumPartitions() == 4
    want = sources.read_completions(spark, folder).where(
        "completion_date between date'2026-02-01' and date'2026-04-30'"
    )
    assert counter(got) == counter(want)


def test_report_from_databases_equals_report_from_files(spark, derby):
    url, folder = derby
    completions = jdbc.read_completions_jdbc(spark, url, "2026-02-01", "2026-04-30", properties=DERBY)
    learners = jdbc.read_learners_jdbc(spark, url, properties=DERBY)
    from_db = lesson_report(completions, learners, "2026-02-01", "2026-04-30")
    from_files = lesson_report(
        sources.read_completions(spark, folder), sources.read_learners(spark, folder), "2026-02-01", "2026-04-30"
    )
    assert [tuple(r) for r in from_db.collect()] == [tuple(r) for r in from_files.collect()]


def test_empty_window(spark, derby):
    url, _ = derby
    got = jdbc.read_completions_jdbc(spark, url, "2031-03-01", "2031-03-31", properties=DERBY)
    assert got.count() == 0
