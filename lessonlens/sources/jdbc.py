"""The learner directory and the completions log read straight from their databases.

* The status filter runs inside the database (a ``dbtable`` subquery): Spark
  does not push ``lower(...)`` into a JDBC scan on its own. Some databases
  ignore trailing blanks when comparing text, so the database filter is a
  superset there and the exact rule is applied once more in Spark.
* Completions are read in parallel id ranges. Range bounds only split the
  read, they do not filter it, so they are taken from the ids inside the
  date window (one aggregate row read by the driver); the window itself is
  in the subquery, so each task reads only its range of in-window rows.
* Learner ids are never collected: the report joins the two sources in
  Spark. Ranges are separate queries, so they do not share one snapshot of a
  table that is being written to.

Column values are cast to the declared schemas. Credentials are passed in
``properties`` by the caller and are not logged here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import schemas
from lessonlens.functions.dates import as_date
from lessonlens.functions.status import counts_as_active


# Rows fetched per round trip; some drivers otherwise buffer a whole result set.
DEFAULT_FETCH_SIZE = "10000"


def _props(properties: dict[str, str] | None) -> dict[str, str]:
    return {"fetchsize": DEFAULT_FETCH_SIZE, **(properties or {})}


def _q(name: str, quote: str) -> str:
    return f"{quote}{name}{quote}"


def _cast(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_learners_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "learners",
    properties: dict[str, str] | None = None,
    quote: str = '"',
    active_only: bool = False,
    status_cast: str | None = None,
) -> DataFrame:
    """The directory; with ``active_only`` the status test runs in the database.

    ``status_cast`` wraps the status column in ``CAST(... AS <type>)`` for
    databases whose text type cannot be compared directly (large-object
    columns).
    """
    cols = ", ".join(_q(c, quote) for c in schemas.LEARNERS.fieldNames())
    status = _q("active_status", quote)
    if status_cast:
        status = f"CAST({status} AS {status_cast})"
    where = f" WHERE LOWER({status}) = 'active'" if active_only else ""
    query = f"(SELECT {cols} FROM {table}{where}) learners_src"
    df = _cast(spark.read.jdbc(url, query, properties=_props(properties)), schemas.LEARNERS)
    if active_only:
        # Databases that compare text with PAD SPACE semantics also return
        # 'active ' here; the exact rule (no trimming) is applied again.
        df = df.where(counts_as_active("active_status"))
    return df


def read_active_learners_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "learners",
    properties: dict[str, str] | None = None,
    quote: str = '"',
    status_cast: str | None = None,
) -> DataFrame:
    """Active learners (``user_id, user_name``), filtered by the database."""
    return read_learners_jdbc(spark, url, table, properties, quote, True, status_cast).select("user_id", "user_name")


def read_completions_jdbc(
    spark: SparkSession,
    url: str,
    start: dt.date | str,
    end: dt.date | str,
    table: str = "lesson_completion",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    quote: str = '"',
) -> DataFrame:
    """Completion records dated in ``[start, end]``, read in ``num_partitions`` id ranges."""
    first, last = as_date(start), as_date(end)
    cols = ", ".join(_q(c, quote) for c in schemas.COMPLETIONS.fieldNames())
    day = _q("completion_date", quote)
    cid = _q("completion_id", quote)
    window = f"{day} BETWEEN DATE('{first.isoformat()}') AND DATE('{last.isoformat()}')"
    bounds_query = f"(SELECT MIN({cid}) AS lo, MAX({cid}) AS hi FROM {table} WHERE {window}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=_props(properties)).first()
    query = f"(SELECT {cols} FROM {table} WHERE {window}) completions_src"
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, query, properties=_props(properties))
    else:
        df = spark.read.jdbc(
            url,
            query,
            column="completion_id",
            lowerBound=int(bounds[0]),
            upperBound=int(bounds[1]) + 1,
            numPartitions=num_partitions,
            properties=_props(properties),
        )
    return _cast(df, schemas.COMPLETIONS)
