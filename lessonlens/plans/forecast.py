"""Forecast of daily lessons completed by active learners.

Model: a linear trend over the day index plus an additive effect per day of
week, fitted by least squares on the daily totals of the history (days without
completions count as zero), with a band of +/- 1.96 residual standard
deviations. The expensive part is the daily-totals aggregate over the
completions; the fit itself runs over one row per day, and every step is a
Spark aggregate or a window over that calendar-sized table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.dates import as_date
from lessonlens.operators import approx, counting
from lessonlens.plans.report import SPAN_END, SPAN_START


def daily_lessons(base: DataFrame, spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Lessons per day over ``[start, end]``, zero on days without completions."""
    totals = base.groupBy("completion_date").agg(F.count(F.lit(1)).alias("lessons"))
    return approx.calendar(spark, start, end).join(totals, "completion_date", "left").select(
        "completion_date", F.coalesce("lessons", F.lit(0)).cast("double").alias("lessons")
    )


def fit_and_forecast(history: DataFrame, origin: dt.date, horizon_days: int, spark: SparkSession) -> DataFrame:
    """Fit trend + weekday effects on ``history`` and forecast the next days."""
    everything = Window.partitionBy()
    indexed = history.select(
        "completion_date",
        "lessons",
        F.datediff("completion_date", F.lit(origin)).cast("double").alias("t"),
        F.dayofweek("completion_date").alias("weekday"),
    )
    trended = indexed.select(
        "*",
        F.regr_slope("lessons", "t").over(everything).alias("slope"),
        F.regr_intercept("lessons", "t").over(everything).alias("intercept"),
    ).withColumn("detrended", F.col("lessons") - (F.col("intercept") + F.col("slope") * F.col("t")))
    effects = trended.groupBy("weekday").agg(F.avg("detrended").alias("effect"))
    fitted = trended.join(effects, "weekday").withColumn(
        "residual", F.col("detrended") - F.col("effect")
    ).withColumn("sd", F.stddev_samp("residual").over(everything))
    params = fitted.groupBy("weekday").agg(
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.first("effect").alias("effect"),
        F.first("sd").alias("sd"),
    )
    last = history.agg(F.max("completion_date").alias("last"))
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("forecast_date")
    ).select(
        "forecast_date",
        F.datediff("forecast_date", F.lit(origin)).cast("double").alias("t"),
        F.dayofweek("forecast_date").alias("weekday"),
    )
    predicted = future.join(params, "weekday").withColumn(
        "point", F.col("intercept") + F.col("slope") * F.col("t") + F.col("effect")
    )
    band = F.coalesce(F.col("sd"), F.lit(0.0)) * 1.96
    return predicted.select(
        "forecast_date",
        F.greatest(F.col("point"), F.lit(0.0)).alias("predicted_lessons"),
        F.greatest(F.col("point") - band, F.lit(0.0)).alias("lower_bound"),
        F.greatest(F.col("point") + band, F.lit(0.0)).alias("upper_bound"),
    )


def daily_completion_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = SPAN_START,
    end: str = SPAN_END,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast the next ``horizon_days`` of daily lessons from the history ``[start, end]``."""
    first, last = as_date(start), as_date(end)
    base = counting.base_completions(
        sources.read_completions(spark, data_dir), sources.read_learners(spark, data_dir), first, last
    )
    history = daily_lessons(base, spark, first, last)
    return fit_and_forecast(history, first, horizon_days, spark)
