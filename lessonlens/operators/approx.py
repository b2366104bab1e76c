"""Approximate aggregates built on Spark's mergeable sketches.

Each per-group summary (HyperLogLog for distinct counts, a quantile summary
for percentiles) is built with a partial aggregate in every task and merged
after the shuffle, so cost grows with the number of groups, not the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.dates import as_date

# 2^16 registers: about 0.4% relative standard error per estimate.
HLL_LG_K = 16


def daily_sketches(rows: DataFrame, key: str = "user_id", day: str = "completion_date") -> DataFrame:
    """One HyperLogLog sketch of ``key`` per day (binary, mergeable)."""
    return rows.groupBy(day).agg(F.hll_sketch_agg(F.col(key), HLL_LG_K).alias("sketch"))


def calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "completion_date") -> DataFrame:
    """Every day of ``[start, end]``, generated by Spark (no driver-side list)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(name)
    )


def rolling_distinct(
    sketches: DataFrame, windows: dict[str, int], day: str = "completion_date"
) -> DataFrame:
    """Distinct-count estimates over trailing windows of days, from daily sketches.

    Each day's sketch is sent to the days whose trailing window contains it
    (at most the longest window of them), then sketches are unioned per target
    day and window. The fan-out is bounded by the window length, not the data.
    """
    longest = max(windows.values())
    fanned = sketches.select(
        F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("offset"), day, "sketch"
    ).select(F.date_add(F.col(day), F.col("offset")).alias(day), "offset", "sketch")
    unions = [
        F.hll_union_agg(F.when(F.col("offset") < length, F.col("sketch")), True).alias(name)
        for name, length in windows.items()
    ]
    merged = fanned.groupBy(day).agg(*unions)
    return merged.select(
        day,
        *[
            F.coalesce(F.hll_sketch_estimate(F.col(name)), F.lit(0)).cast("long").alias(name)
            for name in windows
        ],
    )
