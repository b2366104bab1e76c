"""Recommendations, inactivity risk and mail attachments, each against a plain version or known outcomes."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import duckdb
import pytest

from lessonlens import sources
from lessonlens.operators.cutting import with_file_numbers
from lessonlens.plans import attachments, inactivity
from tests.conftest import data_dir


def files_of(sizes, room):
    """Cut one record after the other."""
    parts, part, free = [], 0, -1
    for size in sizes:
        if size > free:
            part, free = part + 1, room
        free -= size
        parts.append(part)
    return parts


@pytest.mark.parametrize("room", [1, 40, 900, 100_000])
def test_cuts_equal_one_pass_over_all_records(spark, room):
    """Records larger than a file, and chunks in which no file starts, are among them."""
    pick = random.Random(room)
    rows = [(i // pick.choice([50, 51]), i, pick.choice([5, 9, 30, 31, 60])) for i in range(700)]
    rows = [(max(r[0] for r in rows[: i + 1]), *row[1:]) for i, row in enumerate(rows)]
    found = with_file_numbers(spark.createDataFrame(rows, "chunk long, id long, size long"), room).orderBy("id").collect()
    assert [r.part for r in found] == files_of([r[2] for r in rows], room)


def test_attachments_have_the_stated_bytes_and_replace_earlier_ones(spark, scratch):
    names = [None, "", "Doe, J", 'a "b"', "two\nlines", "cr\rx", " lead", "tail ", "#x", "\tt", "Zoë", "\\", "a'b", "0"]
    rows = [(n, 1, f"2026-01-0{d}") for d in range(1, 5) for n in names]
    report = spark.createDataFrame(rows, "Name string, number_of_lessons_completed long, Date string")
    for limit in (150, 400):
        found = {r.part: r for r in attachments.write_attachments(report.coalesce(1), f"{scratch}/files", limit).collect()}
        files = {int(p.split("part=")[1].split("/")[0]): p for p in glob.glob(f"{scratch}/files/part=*/*.csv")}
        assert sorted(found) == sorted(files) == list(range(1, len(files) + 1)) and len(files) > 1
        assert {p: os.path.getsize(f) for p, f in files.items()} == {p: r.bytes for p, r in found.items()}
        assert max(r.bytes for r in found.values()) <= limit and sum(r.records for r in found.values()) == len(rows)
    empty = attachments.write_attachments(report.limit(0), f"{scratch}/files").collect()
    (only,) = glob.glob(f"{scratch}/files/part=*/*.csv")
    assert [tuple(r) for r in empty] == [(1, 0, os.path.getsize(only), None, None)]


def test_a_task_with_many_records_is_cut_in_chunks(spark, scratch, monkeypatch):
    monkeypatch.setattr(attachments, "CHUNK_BITS", 4)
    chunks, cut = [], attachments.with_file_numbers

    def seen(records, room):
        chunks.extend(r["count"] for r in records.groupBy("chunk").count().collect())
        return cut(records, room)

    monkeypatch.setattr(attachments, "with_file_numbers", seen)
    report = spark.createDataFrame([(f"n{i:03}", 1, "2026-01-01") for i in range(100)], "Name string, number_of_lessons_completed long, Date string")
    found = sorted(attachments.write_attachments(report.coalesce(1), f"{scratch}/files", 400).collect())
    assert max(chunks) == 16 and sum(chunks) == 100
    assert [r.part for r in found] == list(range(1, len(found) + 1)) and {r.records for r in found[:-1]} == {found[0].records}


def test_risk_on_the_month_that_followed(spark):
    folder = data_dir("sf0.1")
    found = {r.user_id: r.stop_risk for r in inactivity.learner_inactivity_risk(spark, folder).collect()}
    june = sources.read_completions(spark, folder).where("completion_date BETWEEN '2026-06-01' AND '2026-06-30'")
    came = {r.user_id for r in june.select("user_id").distinct().collect()}
    ranked = sorted(found, key=found.get)
    stopped = [u not in came for u in ranked]
    places = [i for i, s in enumerate(stopped, 1) if s]
    n, m = len(places), len(ranked) - len(places)
    assert (sum(places) - n * (n + 1) / 2) / (n * m) > 0.8
    assert sum((found[u] - (u not in came)) ** 2 for u in ranked) / len(ranked) < 0.16


def test_risk_without_known_outcomes(spark):
    rows = [(1, dt.date(2026, 5, 30)), (2, dt.date(2026, 5, 31)), (2, dt.date(2026, 6, 2))]
    days = spark.createDataFrame(rows, "user_id long, completion_date date")
    found = inactivity.stop_risks(days, dt.date(2026, 5, 31)).collect()
    assert {r.user_id: r.stop_risk for r in found} == {1: 0.5, 2: 0.5}
