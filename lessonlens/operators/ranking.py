"""Top-k with ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame, value_col: str, k: int, partition_by: list[str] | None = None
) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger value) is at most ``k``.

    ``rank() <= k`` lets Spark insert a partial window-group limit before the
    shuffle, so each task forwards only its own top rows (plus ties) per
    group; even the global ranking moves only that bounded set into one task.
    """
    window = Window.orderBy(F.col(value_col).desc())
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.col(value_col).desc())
    return df.withColumn("rank", F.rank().over(window)).where(F.col("rank") <= k)
