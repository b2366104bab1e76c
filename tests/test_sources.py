"""Exported tables read with their declared schemas, from Parquet and from CSV."""

from __future__ import annotations

from lessonlens import schemas
from lessonlens.session import BYTES_PER_PARTITION, INITIAL_PARTITIONS, fit_shuffles
from lessonlens.sources import files
from tests.conftest import EDGE_LEARNERS


def test_csv_export_reads_with_declared_schema(spark, scratch):
    learners = spark.createDataFrame(EDGE_LEARNERS + [(11, "two\nlines", None)], schemas.LEARNERS)
    learners.write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{scratch}/learners.csv")
    got = files.read_table(spark, scratch, "learners", file_format="csv")
    assert got.schema == schemas.LEARNERS
    rows = {r.user_id: (r.user_name, r.active_status) for r in got.collect()}
    assert rows[6] == ('Doe, "JJ"', "active")
    assert rows[11] == ("two\nlines", None)
    assert rows[3] == ("Pat Pad", "active ")


def test_parquet_export_reads_with_declared_schema(spark, scratch):
    spark.createDataFrame(EDGE_LEARNERS, schemas.LEARNERS).write.parquet(f"{scratch}/learners.parquet")
    got = files.read_learners(spark, scratch)
    assert got.schema == schemas.LEARNERS
    assert got.count() == len(EDGE_LEARNERS)


def test_shuffles_start_with_more_partitions_for_a_larger_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    found = []
    for table_bytes in (0, 8 * BYTES_PER_PARTITION, 90 * BYTES_PER_PARTITION, 20 * BYTES_PER_PARTITION):
        fit_shuffles(session, table_bytes)
        found.append(session.conf.get(INITIAL_PARTITIONS, None))
    assert found == [None, None, "90", "90"]


def test_a_task_reads_a_limited_share_unless_the_session_says_otherwise(spark):
    keys = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    session.conf.set(keys[1], "256m")
    fit_shuffles(session, 0)
    assert [session.conf.get(k) for k in keys] == ["16m", "256m"]
