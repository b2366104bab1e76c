"""Exported tables read from Parquet (or CSV) files with declared schemas.

Each reader only declares the scan; column pruning and filters written by the
callers reach the Parquet reader through Catalyst (``PushedFilters`` and a
narrowed ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlens import schemas
from lessonlens.session import fit_shuffles
from lessonlens.sinks import hadoop_fs


def table_path(data_dir: str, name: str) -> str:
    """Location of an exported table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one exported table by name with its declared schema.

    The session's shuffles start with more partitions once a large table is read.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    fit_shuffles(spark, hadoop_fs.size(spark, f"{data_dir.rstrip('/')}/{name}.{file_format}"))
    reader = spark.read.schema(schema)
    if file_format == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if file_format == "csv":
        # Blanks are data here (a status of 'active ' does not count as active),
        # so nothing is trimmed.
        return reader.options(
            header=True,
            escape='"',
            multiLine=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(f"{data_dir.rstrip('/')}/{name}.csv")
    raise ValueError(f"unsupported format {file_format!r}")


def read_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learners")


def read_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesson_completion")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "completion_feed")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learner_changes")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")
