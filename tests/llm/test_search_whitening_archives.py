"""Word search, whitened vectors and web archives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from lessonlens.llm import lexical_search, warc, whitening

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(CAPITALS) for t in WORDS.findall(text or "")]


def ranking(docs, text, k=10):
    """Every document scored by the formula, best first."""
    held = [(i, Counter(t), len(t)) for i, t in ((i, terms(t)) for i, t in docs) if t]
    n, words = len(held), sum(size for *_, size in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for i, c, size in held:
        m = 10 + 90 * size * n // words
        score = 0
        for t in set(terms(text)) & set(c):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        if score > 0:
            out.append((-score, i is None, i, score))
    return [(i, score) for _, _, i, score in sorted(out)[:k]]


def made_up_docs():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "ÉA", "b", "B", "x1"]
    docs = [(i, " ".join(draw.choices(vocabulary, [1 / (j + 1) for j in range(65)], k=draw.randint(1, 80)))) for i in range(400)]
    return docs + [(400, None), (401, ""), (402, " .;\n"), (403, docs[5][1]), (5, docs[5][1]), (405, "w1 " * 3000)]


def test_search_finds_the_best_documents(spark):
    docs = made_up_docs()
    items = [(1, "w3 w40 ÜNï b"), (2, "B, w1! w59"), (3, None), (4, "unknown"), (2, "B, w1! w59"), (6, " ".join(f"w{i}" for i in range(60)))]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, shard int").repartition(3)
    questions = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, term string")
    got = Counter(tuple(r) for r in lexical_search.search(lexical_search.build_index(table), questions).collect())
    want = Counter((i, r + 1, d, s) for i, t in items for r, (d, s) in enumerate(ranking(docs, t)))
    assert got == want


@pytest.mark.parametrize("window", [7, 2048])
def test_skipped_blocks_change_nothing(monkeypatch, window):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "WINDOW", window)
    docs = [(i, t) for i, t in made_up_docs() if terms(t)]
    shard = lexical_search.Shard(0)
    for i, t in docs:
        shard.add(i, lexical_search.term_counts(t.encode()))
    rows = pa.Table.from_batches([shard.rows()])
    data = rows["data"][len(rows) - 1].as_py()
    ids, lengths = np.frombuffer(data, np.int64, 2 * len(docs)).reshape(2, -1)
    factor = 10 + 90 * lengths * len(docs) // lengths.sum()
    df = Counter(t for _, text in docs for t in set(terms(text)))
    blocks = rows.slice(0, len(rows) - 1)
    weight = [math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) for t in blocks["term"].to_pylist()]
    lists = lexical_search._postings(blocks.append_column("weight", pa.array(weight)), factor)
    read = 0
    for question in ("w3 w50 b", "w0 w1 w58", "ünï w0 w2 w4", "x1"):
        own = [lists[t] for t in terms(question) if t in lists]
        found, scores = lexical_search.best_documents(own, ids, np.ones(len(ids), bool), 3)
        assert list(zip(ids[found], scores)) == ranking(docs, question, 3)
        read += sum(len(p.known) for p in own) < sum(len(p.first) for p in own)
    assert read or window > 7  # with small windows, some blocks stay compressed


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**31 - 1])
    data, offsets = lexical_search.packed(values)
    assert lexical_search.unpacked(data.tobytes()).tolist() == values.tolist() and offsets[-1] == len(data)


def test_long_texts_are_counted_in_sections(monkeypatch):
    monkeypatch.setattr(lexical_search, "SECTION", 5)
    text = "Abc déf, 12 abc" * 9
    assert lexical_search.term_counts(text.encode()) == Counter(t.encode() for t in terms(text))


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.limit(0)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<float>, x double")


def test_whitened_vectors_match_an_eigenvalue_solver(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 40)) * np.linspace(3, 1, 40)).astype(np.float32).astype(float)
    good[7] = good[8]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None), (901, [nan] * 40), (902, [1.0] * 39 + [inf]), (903, [None] + [1.0] * 39), (904, [1.0, 2.0]), (905, [])]
    got = whitening.whitened(vectors(spark, rows + odd).repartition(5), 8).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * good).astype(np.int64) + 100_000
    away = x - x.mean(0)
    values, turn = np.linalg.eigh(away.T @ away / len(x))
    want = away @ turn[:, :-9:-1] / np.sqrt(values[:-9:-1])
    coordinates = got.whitened.to_numpy().reshape(8, 300).T
    assert np.abs(coordinates * np.sign((coordinates * want).sum(0)) - want).max() < 1e-9
    assert got.deviation.tolist() == ((300 * x - x.sum(0)) ** 2).sum(1).tolist() * 8
    assert np.allclose(got.explained.to_numpy()[::300], values[:-9:-1] / values.sum()) and got.identity_error.max() < 1e-9


def test_vectors_without_variance(spark):
    assert whitening.whitened(vectors(spark, [(1, [1.0, 2.0])])).count() == 0
    assert whitening.whitened(vectors(spark, [(1, None)])).count() == 0
    flat = whitening.whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (None, [3e38, 2.0])])).collect()
    assert {(r.vec_id, r.component) for r in flat} == {(1, 1), (2, 1), (None, 1)}


LONG = "<p>same text</p>" * 20


def pages(spark):
    noise = "".join(map(chr, random.Random(1).choices(range(32, 900), k=5000)))
    rows = [(9, "http://a.example/é?x\r\nWARC-Type: no", LONG), (3, None, LONG), (5, "u", LONG), (5, "u", LONG), (1, "u", "short"), (2, "u", "short")]
    rows += [(4, "u", None), (6, "u", ""), (7, "u", noise), (None, "u", LONG), (None, "u", noise + "x"), (8, "u", "\r\n\r\nWARC/1.1\r\n")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string")


def test_archives_hold_every_page_once(spark, scratch):
    got = Counter(
        (r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
        for r in warc.archive(pages(spark).repartition(3), scratch).collect()
    )
    want = Counter()
    for r in pages(spark).collect():
        html = (r.html or "").encode()
        again = r.html == LONG and r.page_id != 3
        want[
            f"urn:page:{'none' if r.page_id is None else r.page_id}",
            "revisit" if again else "response",
            "urn:page:3" if again else None,
            len(html),
            hashlib.sha256(html).hexdigest(),
            None if again else html,
        ] += 1
    assert got == want
    for step in (50, 1000):
        assert spark.read.format("warc").option("rangeBytes", step).load(scratch).count() == 12


def test_records_inside_a_payload_are_not_taken_for_records(tmp_path):
    inner = {"record_id": "a", "record_type": "response", "target_uri": None, "refers_to": None, "payload_digest": "0"}
    plain = warc.member({**inner, "payload_bytes": 3, "payload": b"abc"}, "2026-01-01T00:00:00Z")
    payload = random.Random(2).randbytes(3000) + plain + random.Random(3).randbytes(3000)
    path = tmp_path / "x.warc.gz"
    path.write_bytes(plain + warc.member({**inner, "payload_bytes": len(payload), "payload": payload}, "2026-01-01T00:00:00Z") + plain)
    size = path.stat().st_size
    assert gzip.open(path).read().count(b"WARC/1.1\r\n") == 3
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        for step in (1, 97, 5000, size):
            if step == 1:
                starts = [at for at in range(size) if warc.first_record(file, at, at + 1) is not None]
                assert len(starts) == 3
                continue
            found = [warc.parsed(r)[-1] for a in range(0, size, step) for r in warc.records(file, a, min(a + step, size))]
            assert found == [b"abc", payload, b"abc"]


def test_damaged_and_empty_archives(spark, scratch, tmp_path):
    assert warc.archive(pages(spark).limit(0), scratch).count() == 0
    whole = warc.member({"record_id": "a", "record_type": "response", "target_uri": None, "refers_to": None, "payload_digest": "0", "payload_bytes": 900, "payload": b"abc" * 300}, "")
    (tmp_path / "x.warc.gz").write_bytes(whole[:-20])
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.warc.gz")) as file, pytest.raises(ValueError):
        list(warc.records(file, 0, 10_000))
