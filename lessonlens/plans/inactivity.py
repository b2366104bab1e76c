"""Which active learners are likely to stop: a model of the coming month from past months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.dates import as_date
from lessonlens.operators import filters, joins
from lessonlens.session import checkpointed

MONTH = 30  # days that a prediction looks ahead
PAST_MONTHS = 2  # months before the last day that the model learns from
SPANS = (7, 14, 30, 60, 90)  # days before the last day in which active days are counted
FEATURES = ["away", "known", "pace", *(f"days_{n}" for n in SPANS)]


def activity(days: DataFrame, last: dt.date) -> DataFrame:
    """What the days up to ``last`` say about each learner, and whether they came in the month after it.

    ``days`` holds distinct (user_id, completion_date). Only learners with a
    day up to ``last`` are returned. All measures are logarithms of day counts.
    """
    ago = F.datediff(F.lit(last), "completion_date")
    seen = days.select("user_id", ago.alias("ago")).where(F.col("ago") >= -MONTH)
    past = F.col("ago") >= 0
    counts = [F.count_if(past & (F.col("ago") < n)).alias(f"days_{n}") for n in SPANS]
    learners = seen.groupBy("user_id").agg(
        F.min(F.when(past, F.col("ago"))).alias("away"),
        F.max("ago").alias("known"),
        F.count_if(past).alias("active_days"),
        F.count_if(~past).alias("later"),
        *counts,
    )
    learners = learners.where("away IS NOT NULL").withColumn("pace", F.col("known") / F.col("active_days"))
    return learners.select("user_id", (F.col("later") == 0).cast("double").alias("stopped"), *(F.log1p(c).alias(c) for c in FEATURES))


def stop_risks(days: DataFrame, last: dt.date) -> DataFrame:
    """The probability that a learner has no completion in the month after ``last``: ``user_id, stop_risk``.

    A logistic regression learns from the same learners as they stood one and
    two months earlier, when what followed is known. Days after ``last`` are
    not used. Without both outcomes in these months, all learners get the same
    smoothed share.
    """
    days = checkpointed(days.where(F.col("completion_date") <= F.lit(last)))
    earlier = [activity(days, last - dt.timedelta(days=MONTH * k)) for k in range(1, PAST_MONTHS + 1)]
    known = earlier[0]
    for month in earlier[1:]:
        known = known.unionByName(month)
    now = activity(days, last)
    known = checkpointed(known)
    seen, stopped = known.agg(F.count("*"), F.coalesce(F.sum("stopped"), F.lit(0.0))).first()
    if not 0 < stopped < seen:
        return now.select("user_id", F.lit((stopped + 1) / (seen + 2)).alias("stop_risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="stopped", regParam=0.001).fit(vectors.transform(known))
    return model.transform(vectors.transform(now)).select("user_id", vector_to_array("probability")[1].alias("stop_risk"))


def learner_inactivity_risk(
    spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-05-31"
) -> DataFrame:
    """Active learners with a completion in ``[start, end]``, and the risk that none follows in the next month."""
    rows = filters.completions_in_range(sources.read_completions(spark, data_dir), as_date(start), as_date(end))
    days = rows.where("user_id IS NOT NULL").select("user_id", "completion_date").distinct()
    return stop_risks(joins.of_learners(days, filters.active_learners(sources.read_learners(spark, data_dir))), as_date(end))
