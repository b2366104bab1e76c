"""The report's counting rules on hand-built tables, checked row by row and in order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lessonlens.operators import dedup, filters, joins
from lessonlens.plans.report import lesson_report

D = dt.date


def plan_text(spark, df) -> str:
    """The formatted physical plan, with metadata strings (pushed filters) untruncated."""
    import contextlib
    import io

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_seed_report_in_order(seed):
    learners, completions = seed
    report = lesson_report(completions, learners, "2026-03-09", "2026-03-11")
    assert report.columns == ["Name", "number_of_lessons_completed", "Date"]
    assert rows(report) == [
        ("Ivo Brandt", 2, "2026-03-09"),
        ("Noor Haddad", 1, "2026-03-09"),
        ("Ivo Brandt", 1, "2026-03-10"),
        ("Mila Sørensen", 2, "2026-03-10"),
        ("Noor Haddad", 1, "2026-03-10"),
        ("Ivo Brandt", 1, "2026-03-11"),
    ]


def test_seed_single_day(seed):
    learners, completions = seed
    assert rows(lesson_report(completions, learners, D(2026, 3, 9), D(2026, 3, 9))) == [
        ("Ivo Brandt", 2, "2026-03-09"),
        ("Noor Haddad", 1, "2026-03-09"),
    ]


def test_seed_steps(seed):
    learners, completions = seed
    active = filters.active_learners(learners)
    assert active.count() == 3
    assert joins.of_learners(completions, active).count() == 9
    latest = dedup.latest_completions(completions)
    assert sorted(r.completion_id for r in latest.collect()) == [i for i in range(1, 12) if i != 5]


def test_empty_range_keeps_schema(seed):
    learners, completions = seed
    report = lesson_report(completions, learners, "2031-03-01", "2031-03-31")
    assert report.count() == 0
    assert [f.dataType.simpleString() for f in report.schema] == ["string", "bigint", "string"]


def test_edge_report(edge):
    learners, completions = edge
    assert rows(lesson_report(completions, learners, "2026-06-18", "2026-06-20")) == [
        ("Sam Roe", 2, "2026-06-18"),
        ("", 1, "2026-06-19"),
        (" Lead", 1, "2026-06-19"),
        ('Doe, "JJ"', 1, "2026-06-19"),
        ("amy", 1, "2026-06-19"),
        ("Émile", 1, "2026-06-19"),
        ("Sam Roe", 1, "2026-06-20"),
    ]


def test_status_rules(spark):
    from lessonlens import schemas

    learners = spark.createDataFrame(
        [(1, "a", "Active"), (2, "b", "ACTIVE"), (3, "c", "active "), (4, "d", " active"),
         (5, "e", ""), (6, "f", None), (7, "g", "inactive"), (8, None, "active")],
        schemas.LEARNERS,
    )
    assert sorted(r.user_id for r in filters.active_learners(learners).collect()) == [1, 2, 8]


def test_null_lesson_and_null_name(spark):
    from lessonlens import schemas

    learners = spark.createDataFrame([(1, None, "active"), (2, None, "active")], schemas.LEARNERS)
    completions = spark.createDataFrame(
        [
            (1, 1, None, D(2026, 3, 1)),
            (2, 1, None, D(2026, 3, 1)),
            (3, 2, None, D(2026, 3, 1)),
            (4, 2, 5, D(2026, 3, 1)),
            (5, None, 5, D(2026, 3, 1)),
            (6, 1, 5, None),
        ],
        schemas.COMPLETIONS,
    )
    # Null lesson ids are one lesson per learner; null names form one row.
    assert rows(lesson_report(completions, learners, "2026-03-01", "2026-03-01")) == [(None, 3, "2026-03-01")]


def test_name_order_is_binary(spark):
    from lessonlens import schemas

    names = ["Émile", "amy", "Doe", "Zed", "zed", None]
    learners = spark.createDataFrame([(i, n, "active") for i, n in enumerate(names)], schemas.LEARNERS)
    completions = spark.createDataFrame(
        [(i, i, 1, D(2026, 3, 1)) for i in range(len(names))], schemas.COMPLETIONS
    )
    got = [r.Name for r in lesson_report(completions, learners, "2026-03-01", "2026-03-01").collect()]
    assert got == [None, "Doe", "Zed", "amy", "zed", "Émile"]


def test_report_plan_pushes_range_and_has_no_python(spark, tmp_path):
    from lessonlens import schemas

    path = str(tmp_path / "lesson_completion.parquet")
    spark.createDataFrame([(1, 1, 1, D(2026, 3, 1))], schemas.COMPLETIONS).write.parquet(path)
    learners = spark.createDataFrame([(1, "a", "active")], schemas.LEARNERS)
    completions = spark.read.schema(schemas.COMPLETIONS).parquet(path)
    plan = plan_text(spark, lesson_report(completions, learners, "2026-02-01", "2026-04-30"))
    assert "GreaterThanOrEqual(completion_date,2026-02-01)" in plan
    assert "LessThanOrEqual(completion_date,2026-04-30)" in plan
    assert "ReadSchema: struct<user_id:bigint,lesson_id:bigint,completion_date:date>" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_latest_completions_idempotent(edge):
    _, completions = edge
    once = dedup.latest_completions(completions)
    twice = dedup.latest_completions(once)
    assert sorted(rows(once)) == sorted(rows(twice))
    assert once.where(F.col("completion_id") == 1).count() == 0


def test_large_input_profile_gives_the_same_report(spark):
    from lessonlens import sources
    from lessonlens.session import LARGE_INPUT_CONF
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")

    def run():
        return rows(
            lesson_report(sources.read_completions(spark, folder), sources.read_learners(spark, folder), "2026-02-01", "2026-04-30")
        )

    baseline = run()
    saved = {k: spark.conf.get(k, None) for k in LARGE_INPUT_CONF}
    try:
        for key, value in LARGE_INPUT_CONF.items():
            spark.conf.set(key, value)
        assert run() == baseline
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_busy_learner_brings_one_row_per_day_to_the_join(spark):
    completions = spark.range(20_000).select(
        F.col("id").alias("completion_id"),
        F.when(F.col("id") % 10 == 0, F.col("id") % 50).otherwise(1).alias("user_id"),
        (F.col("id") % 700).alias("lesson_id"),
        F.date_add(F.lit(D(2026, 3, 1)), (F.col("id") % 3).cast("int")).alias("completion_date"),
    )
    learners = spark.range(50).select(
        F.col("id").alias("user_id"), F.lit("Same Name").alias("user_name"), F.lit("active").alias("active_status")
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = lesson_report(completions, learners, "2026-03-01", "2026-03-03")
        out = spark._jvm.PythonSQLUtils.explainString(report._jdf.queryExecution(), "simple")
        got = rows(report)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below_join = out[out.index("Join ") :]
    keys = below_join[below_join.index("HashAggregate(keys=[") :].split("]")[0]
    assert "user_id" in keys and "completion_date" in keys and "lesson_id" not in keys
    want = completions.select("user_id", "lesson_id", "completion_date").distinct().groupBy("completion_date").count()
    assert [(n, d) for _, n, d in got] == sorted(((r["count"], str(r.completion_date)) for r in want.collect()), key=lambda x: x[1])
