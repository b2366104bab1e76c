"""Removal of repeated completion records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETION_KEY = ("user_id", "lesson_id", "completion_date")


def latest_completions(completions: DataFrame) -> DataFrame:
    """One row per learner, lesson and day, keeping the highest completion id.

    A hash aggregate with a map-side partial ``max``; nulls in the key group
    together. Idempotent: its output has one row per key already.
    """
    return completions.groupBy(*COMPLETION_KEY).agg(
        F.max("completion_id").alias("completion_id")
    ).select("completion_id", *COMPLETION_KEY)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse rows repeated in full (for example overlapping exports)."""
    return df.dropDuplicates()


def latest_by(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per ``key``.

    Written as ``max_by`` over a struct, an aggregate with a partial step
    before the shuffle, which keeps hot keys cheap: each map task forwards one
    candidate per key.
    """
    value_cols = [c for c in df.columns if c not in key]
    picked = F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_latest")
    return df.groupBy(*key).agg(picked).select(*key, "_latest.*")
