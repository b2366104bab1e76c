"""Joins between the completions log and the learner directory.

Learner ids are unique in the directory, so every join here is many-to-one
and never multiplies completion rows. The directory side is left to the
optimizer: it is broadcast when its measured or estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks that
from runtime sizes), and otherwise both sides are shuffled by ``user_id``.
Adaptive execution splits a very active id, such as a shared login, only if no
later step relies on that partitioning. Jobs that count therefore aggregate per
learner and day first and join afterwards.
Ids are never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_learners(completions: DataFrame, learners: DataFrame) -> DataFrame:
    """Semi join: completion rows whose ``user_id`` is in ``learners``."""
    return completions.join(learners.select("user_id"), "user_id", "left_semi").select(
        *completions.columns
    )


def with_names(completions: DataFrame, learners: DataFrame) -> DataFrame:
    """Inner join attaching ``user_name``; unknown and null ids drop out."""
    return completions.join(learners.select("user_id", "user_name"), "user_id")


def not_in_directory(completions: DataFrame, learners: DataFrame) -> DataFrame:
    """Anti join: rows with a non-null ``user_id`` missing from ``learners``."""
    return (
        completions.where(F.col("user_id").isNotNull())
        .join(learners.select("user_id"), "user_id", "left_anti")
        .select(*completions.columns)
    )
