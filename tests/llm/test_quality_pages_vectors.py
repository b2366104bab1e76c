"""Quality jobs, page text, vector search and tool calls, on small inputs made up for the tests."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import functions as F

from lessonlens.llm import html_text, nearest_neighbours, quality_classifier, quality_rules, tool_calls


def test_rules_count_and_judge(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{clean} tail{i}", None, "s", 0) for i in range(30)]
    rows += [(50, None, "en", None, 0), (51, "a b c a b c", "en", "s", 0), (52, " ".join(f"w{i}%%%$$$" for i in range(60)), None, "s", 0)]
    found = {r.doc_id: r for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")).collect()}
    assert all(found[i].kept for i in range(30)) and not found[52].kept and not found[52].base_failed
    assert (found[50].n_words, found[50].base_failed) == (0, True)
    assert (found[51].n_repeat_words, found[51].word_chars) == (6, 6)


def test_classifier_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality_classifier.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scores]) > 0.95
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert quality_classifier.quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == 2


def test_page_text(spark):
    page = "<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>OK?</div><article><h1>T &amp; U</h1><p>a\n b<br>c<p>d</p>" \
           "<div id=comments>no</div></article><footer>f</footer>"
    rows = [(1, "http://a.b/c", page), (2, None, None), (3, "http://a.b/d", "<p>only"), (4, "x", "")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & U\na b c\nd", 2: "", 3: "only", 4: ""}


def test_constant_nodes_are_template(spark):
    rows = [(i, "http://h/", f"<body><p>Same line</p><p>text {i}</p></body>") for i in range(8)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found) == [f"text {i}" for i in range(8)]


def test_each_layout_of_a_host_has_a_template(spark):
    """Two layouts share a host whose first page is empty; a lone page of a third layout borrows a template."""
    pages = [f"<body><div><p>Line of news</p><p>text {i}</p></div></body>" for i in range(12)]
    pages += [f"<body><section><h2>Line of shop</h2><p>text {i}</p></section></body>" for i in range(12, 20)]
    pages += ["<body><div><p>Line of news</p><p>text 20</p></div><table></table></body>"]
    rows = [(-1, "http://h/", ""), *((i, "http://h/", page) for i, page in enumerate(pages))]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {-1: "", **{i: f"text {i}" for i in range(21)}}


def test_pages_of_many_elements(spark):
    """Thousands of neighbouring elements, different on every page, between constant ones."""
    pages = []
    for i in range(6):
        body = "".join(f"<p>text {i} {k}</p><h2><b>head {i} {k}</b></h2>" for k in range(10_000 + i))
        pages.append((i, "http://h/", f"<body><p>Same start</p>{body}<div><p>Same end</p></div></body>"))
    found = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    for r in found:
        assert r.text.split("\n") == [f"{w} {r.page_id} {k}" for k in range(10_000 + r.page_id) for w in ("text", "head")]


def test_neighbours_recall_and_odd_vectors(spark):
    data = np.random.default_rng(1).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    found = nearest_neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits / 300 >= 0.9


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [(1, 5, "a", "f", '{"n":3,"q":"x"}', "b"), (1, 7, "b", "f", '{"q":null}', None), (1, 8, "c", "g", "oops", "c")],
        "conv_id long, turn long, call_id string, name string, arguments string, needs string",
    )
    results = spark.createDataFrame([(1, 9, "a", 'say "hi"'), (1, 10, "a", "later")], "conv_id long, turn long, call_id string, text string")
    schemas = spark.createDataFrame([("f", "q", "string", True), ("f", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.linked_calls(calls, results, schemas).collect()}
    assert (found["a"].step, found["b"].step, found["c"].step) == (1, 0, None)
    assert found["a"].valid and json.loads(found["a"].message) == {"arguments": {"n": 3, "q": "x"}, "id": "a", "name": "f", "result": 'say "hi"'}
    assert found["b"].problems == ["ill-typed q"] and "unknown tool" in found["c"].problems and "circle" in found["c"].problems
