"""What was known when: records and learner states by the time they landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.operators.feed import RECORD_VALUES


def record_periods(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every completion with the period [since, until) in which it held.

    Rows of the table hold from the start (``since`` null) until the first
    delivery of their id; a delivery holds until the next one, the last one
    for good (``until`` null). Only the feed is ordered; the table meets one
    row per delivered id.
    """
    deliveries = Window.partitionBy("completion_id").orderBy("arrived_at")
    landed = feed.select(
        "completion_id",
        *RECORD_VALUES,
        F.col("arrived_at").alias("since"),
        F.lead("arrived_at").over(deliveries).alias("until"),
    )
    first = feed.groupBy("completion_id").agg(F.min("arrived_at").alias("until"))
    start = F.lit(None).cast("timestamp").alias("since")
    held = table.join(first, "completion_id", "left").select("completion_id", *RECORD_VALUES, start, "until")
    return held.unionByName(landed)


def held_at(moment: Column | str) -> Column:
    """True if a period includes a moment."""
    at = F.col(moment) if isinstance(moment, str) else moment
    return (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (F.col("until") > at))


def first_publications(publications: DataFrame) -> DataFrame:
    """``report_date`` and the time its file was first published."""
    return publications.groupBy("report_date").agg(F.min("published_at").alias("first_published_at"))


def known_state(learners: DataFrame, changes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` rows (user_id, moment, ...) with the learner's name and status as known then.

    Of the changes landed by a moment, the one made last counts (ties: landed
    last), so a change that lands after a newer one has no effect. Changes and
    moments are put in one order per learner and the newest change so far is
    carried along. No change is paired with all moments. Learners unknown at a
    moment get no row.
    """
    others = [c for c in wanted.columns if c not in ("user_id", "moment")]
    state = F.struct("changed_at", "landed_at", "user_name", "active_status").alias("state")
    none = F.lit(None)
    exported = learners.withColumns({"changed_at": none.cast("timestamp"), "landed_at": none.cast("timestamp")})
    versions = exported.unionByName(changes.select(*exported.columns)).select(
        "user_id", F.col("landed_at").alias("moment"), F.lit(0).alias("asked"), state
    )
    questions = wanted.select("user_id", "moment", F.lit(1).alias("asked"), F.struct(*others).alias("rest"))
    so_far = (
        Window.partitionBy("user_id")
        .orderBy(F.asc_nulls_first("moment"), "asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        versions.unionByName(questions, allowMissingColumns=True)
        .withColumn("known", F.max("state").over(so_far))
        .where((F.col("asked") == 1) & F.col("known").isNotNull())
        .select("user_id", "moment", "rest.*", "known.user_name", "known.active_status")
    )
