"""The completions table kept current from nightly incremental exports.

The first full export creates the table. Each nightly export then brings the
records added, changed or deleted since, and rewrites only the parts of the
table that hold their ids. A deleted record stays in the table as a hidden
row, so that an older version that comes late can't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens import schemas, sources
from lessonlens.operators import filters
from lessonlens.plans.audits import QUARANTINE_SCHEMA
from lessonlens.session import checkpointed, job_dir
from lessonlens.sinks.keyed import KeyedTable, by_range
from lessonlens.sinks.tables import read_table, write_table

IDS_PER_PART = 10_000_000
LAST_EXPORT = "last_export_micros"
FINAL_COLUMNS = [*schemas.COMPLETIONS.fieldNames(), "modified_at"]


class CompletionsStore:
    """The stored completions table and its quarantine."""

    def __init__(self, spark: SparkSession, folder: str, ids_per_part: int = IDS_PER_PART):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.table = KeyedTable(
            spark, f"{self.folder}/completions", schemas.COMPLETION_EXPORTS, by_range("completion_id", ids_per_part)
        )

    def create(self, full_export: DataFrame) -> None:
        """Start from a full export, whose records are older than those of any nightly one."""
        if self.table.version().number:
            return
        never = F.lit(None).cast("timestamp")
        rows = full_export.withColumns({"deleted": F.lit(False), "modified_at": never, "exported_at": never})
        self._load(rows, "full", {})

    def load(self, exports: DataFrame, late: bool = False) -> int:
        """Merge the exports newer than the last one loaded; return how many parts were rewritten.

        Several waiting exports are merged in one go, with the same result as one
        by one, since a record's greatest ``modified_at`` holds in any order.
        ``late`` also takes exports older than the last one, for a night that
        was delivered after its successor.
        """
        last = self.table.version().marks.get(LAST_EXPORT)
        new = exports if late or last is None else exports.where(F.col("exported_at") > F.timestamp_micros(F.lit(int(last))))
        rows = checkpointed(new.select(*schemas.COMPLETION_EXPORTS.fieldNames()))
        first, newest = rows.agg(*[F.unix_micros(f("exported_at")) for f in (F.min, F.max)]).first()
        if newest is None:
            return 0
        return self._load(rows, f"{first}-{newest}", {LAST_EXPORT: str(max(newest, int(last or newest)))})

    def _load(self, rows: DataFrame, name: str, marks: dict[str, str]) -> int:
        rows = rows.withColumn("deleted", F.coalesce("deleted", F.lit(False)))
        # Loading the same exports again replaces their own quarantine folder.
        bad = filters.invalid_completions(rows.where(~F.col("deleted"))).select(*QUARANTINE_SCHEMA.fieldNames())
        write_table(bad, f"{self.folder}/quarantine/load={name}")
        good = rows.where(F.col("deleted") | filters.missing_value_reason().isNull())
        return len(self.table.update(good, lambda old, new: newest_versions(old.unionByName(new)), marks))

    def current(self) -> DataFrame:
        """The records that exist now; ``modified_at`` is null for those of the full export."""
        return self.table.read().where(~F.col("deleted")).select(*FINAL_COLUMNS)

    def quarantine(self) -> DataFrame:
        schema = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("load", T.StringType())])
        return read_table(self.spark, f"{self.folder}/quarantine", schema)


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per record, the row with the greatest ``modified_at`` (ties: latest export; nulls are oldest).

    The maximum of a struct has a partial step, so each task sends one row per record.
    """
    order = ["modified_at", "exported_at", "deleted", "user_id", "lesson_id", "completion_date"]
    return rows.groupBy("completion_id").agg(F.max(F.struct(*order)).alias("v")).select("completion_id", "v.*")


def incremental_export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the completions table from the full export, load all nightly exports, return its records."""
    store = CompletionsStore(spark, out_dir or job_dir(spark, "incremental_export_ingest"))
    store.create(sources.read_completions(spark, data_dir))
    store.load(sources.read_table(spark, data_dir, "completion_exports"))
    return store.current()


INCREMENTAL_EXPORT_INGEST_SQL = """
WITH rows AS (
  SELECT completion_id, user_id, lesson_id, completion_date, false AS gone, NULL::TIMESTAMPTZ AS modified_at,
         NULL::TIMESTAMPTZ AS exported_at
  FROM lesson_completion
  UNION ALL
  SELECT completion_id, user_id, lesson_id, completion_date, coalesce(deleted, false), modified_at, exported_at
  FROM completion_exports),
held AS (
  SELECT *, row_number() OVER (PARTITION BY completion_id
                               ORDER BY modified_at DESC NULLS LAST, exported_at DESC NULLS LAST) AS place
  FROM rows
  WHERE gone OR (user_id IS NOT NULL AND lesson_id IS NOT NULL AND completion_date IS NOT NULL))
SELECT completion_id, user_id, lesson_id, completion_date, modified_at
FROM held WHERE place = 1 AND NOT gone
"""
