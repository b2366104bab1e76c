"""Physical plans of the query jobs: no all-pairs joins, no per-row Python, narrow scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from lessonlens.plans import approx, audits, directory, feed, forecast, report, summaries
from tests.conftest import data_dir

PURE_JOBS = [
    report.range_lesson_report, report.lesson_counts_all_days, report.window_completions_source,
    report.active_learner_completions, report.named_completions, report.latest_completions,
    report.daily_counts_by_learner_id, summaries.daily_totals, summaries.report_rollup,
    summaries.weekly_counts_by_name, summaries.monthly_counts_by_name, summaries.top_learners_per_day,
    summaries.top_learners_overall, summaries.lesson_popularity, summaries.repeat_lesson_completions,
    summaries.learner_activity_summary, summaries.learner_activity_streaks, summaries.weekly_cohort_retention,
    summaries.day_over_day_change, summaries.rolling_7_day_counts, summaries.daily_count_histogram,
    directory.learner_status_transitions, directory.report_with_point_in_time_status,
    directory.stale_report_days, directory.unknown_learner_completions, directory.excluded_status_completions,
    directory.namesake_active_learners, directory.learner_name_issues, directory.idle_active_learners,
    feed.feed_arrival_lag_profile, feed.feed_redelivery_audit, feed.snapshot_feed_conflicts,
    feed.approx_feed_lag_quantiles, feed.stream_repair_days, audits.invalid_completion_rows,
    audits.duplicate_completion_audit, approx.approx_distinct_learners_per_day,
    approx.approx_rolling_active_learners, approx.approx_daily_count_quantiles, approx.approx_top_lessons,
    forecast.daily_completion_forecast,
]


def plan_text(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, job):
    plan = plan_text(spark, job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if job is not directory.learner_name_issues:
        assert "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if line.startswith("ReadSchema:") and "lesson_completion" in plan:
            assert "completion_id" not in line or job in (
                report.window_completions_source, report.active_learner_completions, report.named_completions,
                report.latest_completions, directory.unknown_learner_completions, audits.invalid_completion_rows,
                audits.duplicate_completion_audit, feed.feed_redelivery_audit, feed.snapshot_feed_conflicts,
                feed.stream_repair_days, feed.feed_arrival_lag_profile, feed.approx_feed_lag_quantiles,
            )
