"""Shared fixtures: a local Spark session and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lessonlens import schemas
from lessonlens.session import build_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lessonlens-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lessonlens-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="lessonlens-test-")


D = dt.date

# Made up for the tests: three days with a day's count above one, one lesson recorded
# twice on a day and one repeated on the next, a learner who left, and a single row on the last day.
SEED_LEARNERS = [
    (11, "Noor Haddad", "active"),
    (12, "Ivo Brandt", "active"),
    (13, "Ruth Okafor", "left"),
    (14, "Mila Sørensen", "Active"),
]
SEED_COMPLETIONS = [
    (1, 11, 1, D(2026, 3, 9)),
    (2, 12, 1, D(2026, 3, 9)),
    (3, 12, 2, D(2026, 3, 9)),
    (4, 13, 1, D(2026, 3, 9)),
    (5, 11, 2, D(2026, 3, 10)),
    (6, 11, 2, D(2026, 3, 10)),
    (7, 14, 5, D(2026, 3, 10)),
    (8, 14, 6, D(2026, 3, 10)),
    (9, 12, 1, D(2026, 3, 10)),
    (10, 13, 2, D(2026, 3, 10)),
    (11, 12, 3, D(2026, 3, 11)),
]

# Made-up edge cases: namesakes, case and blanks in status, odd names, unknown ids.
EDGE_LEARNERS = [
    (1, "Sam Roe", "active"),
    (2, "Sam Roe", "ACTIVE"),
    (3, "Pat Pad", "active "),
    (4, "Ina Off", "inactive"),
    (5, "Idle User", "Active"),
    (6, 'Doe, "JJ"', "active"),
    (7, " Lead", "active"),
    (8, "amy", "active"),
    (9, "Émile", "active"),
    (10, "", "active"),
]
EDGE_COMPLETIONS = [
    (1, 1, 7, D(2026, 6, 18)),
    (9, 1, 7, D(2026, 6, 18)),
    (2, 2, 7, D(2026, 6, 18)),
    (3, 1, 7, D(2026, 6, 20)),
    (4, 1, 8, D(2026, 6, 17)),
    (5, 1, 8, D(2026, 6, 21)),
    (6, 3, 7, D(2026, 6, 18)),
    (7, 4, 7, D(2026, 6, 18)),
    (8, 99, 7, D(2026, 6, 18)),
    (10, 6, 7, D(2026, 6, 19)),
    (11, 7, 7, D(2026, 6, 19)),
    (12, 8, 7, D(2026, 6, 19)),
    (13, 9, 7, D(2026, 6, 19)),
    (14, 10, 7, D(2026, 6, 19)),
]


@pytest.fixture()
def seed(spark):
    return (
        spark.createDataFrame(SEED_LEARNERS, schemas.LEARNERS),
        spark.createDataFrame(SEED_COMPLETIONS, schemas.COMPLETIONS),
    )


@pytest.fixture()
def edge(spark):
    return (
        spark.createDataFrame(EDGE_LEARNERS, schemas.LEARNERS),
        spark.createDataFrame(EDGE_COMPLETIONS, schemas.COMPLETIONS),
    )
