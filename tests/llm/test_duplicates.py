"""Near-duplicates and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random

import pytest
from lessonlens.llm import repeated_spans
from lessonlens.llm.common import likely_in

SCHEMA = "doc_id long, text string, n long, component string"


def corpus() -> list[tuple]:
    """A text with many edited copies of it, exact copies, short, blank and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(90)]
    texts = [" ".join(base)] * 3 + ["", None, " \n ", "one", "ONE", "one two", "é"]
    for edits in list(range(1, 8)) * 6:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append("\t".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(60)) for _ in range(20)]
    return [(100 - i, t, i, "x") for i, t in enumerate(texts)]


def groups(rows, size, percent):
    """Smallest linked id of every row, from all pairs."""
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                union = len(sets[a] | sets[b])
                if union and 100 * len(sets[a] & sets[b]) >= percent * union and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("crowded", [0, 5_000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    length, rows = 40, [*corpus(), (7, "é" * 90, 0, ""), (8, "ab" * 45 + "é" * 30, 0, ""), (8, "q" * 40, 0, "")]
    seen = collections.Counter()
    for _, text, *_ in rows:
        data = (text or "").encode()
        seen.update(data[p : p + length] for p in range(len(data) - length + 1))
    want = collections.Counter()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = {q for p in range(len(data) - length + 1) if seen[data[p : p + length]] > 1 for q in range(p, p + length)}
        want[i, len(data), len(gone), bytes(b for q, b in enumerate(data) if q not in gone)] += 1
    found = repeated_spans.without_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == want


def test_rows_without_a_wanted_id_are_left_out_before_a_join(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("nullif(id, 5) AS key", "id")
    marked = likely_in(rows, "key", spark.range(0, 20_000, 100).toDF("wanted"))
    likely = {r.id for r in marked.where("likely").collect()}
    assert set(range(0, 20_000, 100)) <= likely
    assert len(likely) < 220
    assert marked.count() == 40_000
    assert not likely_in(rows, "key", spark.range(0)).where("likely").head(1)
