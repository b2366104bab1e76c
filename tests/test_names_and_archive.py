"""Cleaned and misspelt names against plain versions, and the archive of published files. All names are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lessonlens import schemas
from lessonlens.functions.names import cleaned
from lessonlens.plans import names, publishing
from tests.conftest import data_dir

D = dt.date
HEADER = "Name,Number of lessons completed,Date\n"


def test_clean_form():
    same = ["Straße", "STRASSE ", " strasse　", "straße\n"]
    assert {cleaned(n) for n in same} == {"strasse"}
    assert cleaned("José") == cleaned("JOSÉ") == "josé" != cleaned("Jose")
    assert cleaned(None) is None and cleaned(" \t") == "" and cleaned("a  b") == "a  b"
    assert cleaned("\x1ca") == "\x1ca"  # a control character, not white space
    assert cleaned("ΟΔΟΣ") == cleaned("οδος") == cleaned("οδοσ")


def test_rows_merge_by_clean_name(spark):
    rows = [("Straße", 2), ("STRASSE", 3), ("", 1), (None, 4), (" ", 5), ("x", 6)]
    report = spark.createDataFrame([(n, "2026-03-01", c) for n, c in rows] + [("x", "2026-03-02", 1)], "Name string, Date string, lessons long")
    got = {(r.Name, r.Date): (r.clean_name, r.clean_lessons, r.merged_rows) for r in names.with_clean_names(report).collect()}
    day = "2026-03-01"
    assert got == {
        ("Straße", day): ("strasse", 5, 2),
        ("STRASSE", day): ("strasse", 5, 2),
        ("", day): ("", 6, 2),
        (" ", day): ("", 6, 2),
        (None, day): (None, 4, 1),
        ("x", day): ("x", 6, 1),
        ("x", "2026-03-02"): ("x", 1, 1),
    }


def site_tables(dataset):
    folder = data_dir(dataset)
    learners = pq.read_table(os.path.join(folder, "site_learners.parquet")).to_pylist()
    active = {r["user_id"]: r["user_name"] for r in learners if (r["active_status"] or "").lower() == "active"}
    return folder, active, pq.read_table(os.path.join(folder, "lesson_completion.parquet")).to_pylist()


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_report_by_clean_name(spark, dataset):
    folder, active, completions = site_tables(dataset)
    span = D(2026, 2, 1), D(2026, 4, 30)
    done = {
        (c["user_id"], c["lesson_id"], c["completion_date"])
        for c in completions
        if c["user_id"] in active and c["completion_date"] and span[0] <= c["completion_date"] <= span[1]
    }
    exact = Counter((active[u], str(day)) for u, _, day in done)
    merged = defaultdict(list)
    for (name, day), n in exact.items():
        merged[cleaned(name), day].append(n)
    want = sorted(
        ((n, d, c, cleaned(n), sum(merged[cleaned(n), d]), len(merged[cleaned(n), d])) for (n, d), c in exact.items()), key=repr
    )
    assert sorted((tuple(r) for r in names.normalized_name_report(spark, folder).collect()), key=repr) == want


def apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_one_error_apart(spark):
    words = ["a", "b", "ab", "ba", "aab", "abb", "aaa", "anna", "ana", "anne", "hanna", "ann a", "😀a", "a😀", "名前", "名", "zzzz"]
    table = spark.createDataFrame([(w,) for w in words], "name string")
    got = sorted(tuple(r) for r in names.one_error_apart(table).collect())
    assert got == sorted((a, b) for a in words for b in words if a.encode() < b.encode() and apart(a, b))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_misspelt_names(spark, dataset):
    folder, active, completions = site_tables(dataset)
    logins, days = Counter(), defaultdict(set)
    for name in active.values():
        logins[cleaned(name)] += 1
    for c in completions:
        if c["user_id"] in active and c["completion_date"]:
            days[cleaned(active[c["user_id"]])].add(c["completion_date"])
    known = sorted((n for n in logins if n), key=str.encode)
    by_length = defaultdict(list)
    for n in known:
        by_length[len(n)].append(n)
    want = sorted(
        (a, b, logins[a], logins[b], len(days[a] & days[b]))
        for a in known
        for k in (-1, 0, 1)
        for b in by_length[len(a) + k]
        if a.encode() < b.encode() and apart(a, b)
    )
    assert sorted(tuple(r) for r in names.misspelt_learner_names(spark, folder).collect()) == want


def test_report_runs_from_any_tables(spark, seed, scratch):
    learners, completions = seed
    report, path, published = publishing.run_report(
        completions, learners, (D(2026, 3, 11), D(2026, 3, 11)), scratch, f"{scratch}/bucket", upload_day=D(2026, 3, 12)
    )
    assert [tuple(r) for r in report.collect()] == [("Ivo Brandt", 1, "2026-03-11")] and report.schema == schemas.REPORT
    assert published.endswith("bucket/reports/2026-03-12/lesson_completion_report_2026-03-11_2026-03-11.csv")
    assert open(path.removeprefix("file:")).read() == open(published.removeprefix("file:")).read() == HEADER + "Ivo Brandt,1,2026-03-11\n"
