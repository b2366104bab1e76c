"""What the spelling of names does to the report: rows that would merge, and names one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens import sources
from lessonlens.functions.dates import iso_date
from lessonlens.functions.names import clean_name
from lessonlens.operators import counting, filters
from lessonlens.plans.report import REPORT_END, REPORT_START
from lessonlens.session import checkpointed


def with_clean_names(report: DataFrame) -> DataFrame:
    """Report rows (Name, Date, lessons) beside what they would be if names were cleaned.

    ``clean_lessons`` and ``merged_rows`` are the lessons and the number of the
    day's rows with the same clean name. Each distinct name is cleaned once.
    """
    names = report.select("Name").distinct().select("Name", clean_name("Name").alias("clean_name")).alias("n")
    rows = report.alias("r").join(names, F.col("r.Name").eqNullSafe(F.col("n.Name")))
    same = Window.partitionBy("Date", "clean_name")
    return rows.select(
        "r.Name",
        "Date",
        "lessons",
        "clean_name",
        F.sum("lessons").over(same).alias("clean_lessons"),
        F.count("*").over(same).alias("merged_rows"),
    )


def normalized_name_report(
    spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """The report of the training sites' own directory by exact and by cleaned name."""
    learners = sources.read_table(spark, data_dir, "site_learners")
    days = counting.learner_day_counts(sources.read_completions(spark, data_dir), learners, start, end)
    exact = counting.name_day_counts(days)
    return with_clean_names(exact.select(F.col("user_name").alias("Name"), iso_date("completion_date").alias("Date"), "lessons"))


def one_error_apart(names: DataFrame) -> DataFrame:
    """Pairs of distinct names (``name``) that differ by one character inserted, removed or replaced.

    Two names of the same length are such a pair if they agree once the same
    place is left out of both, and others if leaving out one place of the longer
    gives the shorter. So names meet on what is left, and are never compared
    with all others.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    rest = F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    shorter = names.where(F.length("name") > 0).select("name", place).withColumn("rest", rest)
    left, right = shorter.alias("a"), shorter.alias("b")
    replaced = left.join(right, ["place", "rest"]).where("a.name < b.name").select(F.col("a.name").alias("x"), F.col("b.name").alias("y"))
    removed = shorter.join(names.select(F.col("name").alias("rest")), "rest").select(F.col("name").alias("x"), F.col("rest").alias("y"))
    pairs = replaced.unionByName(removed)
    return pairs.select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b")).distinct()


def misspelt_learner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active learners' clean names one typing error apart, with their logins and the days that both have lessons."""
    active = filters.active_learners(sources.read_table(spark, data_dir, "site_learners"))
    names = active.select("user_name").distinct().select("user_name", clean_name("user_name").alias("name"))
    logins = checkpointed(active.join(names.where("name <> ''"), "user_name").select("user_id", "name"))
    counts = logins.groupBy("name").agg(F.count("*").alias("logins"))
    pairs = checkpointed(one_error_apart(counts.select("name")))
    suspect = pairs.select(F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    # Only learners of the names found are looked up among the completions.
    completions = sources.read_completions(spark, data_dir).where("completion_date IS NOT NULL")
    days = completions.select("user_id", "completion_date").distinct()
    active_days = days.join(logins.join(suspect, "name"), "user_id").select("name", "completion_date").distinct()
    split = (
        pairs.join(active_days.withColumnRenamed("name", "name_a"), "name_a")
        .join(active_days.withColumnRenamed("name", "name_b"), ["name_b", "completion_date"])
        .groupBy("name_a", "name_b")
        .agg(F.count("*").alias("split_days"))
    )
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("name").alias(f"name_{side}"), F.col("logins").alias(f"logins_{side}")), f"name_{side}")
    return pairs.join(split, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "logins_a", "logins_b", F.coalesce("split_days", F.lit(0)).alias("split_days")
    )
