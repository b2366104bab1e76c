"""Order, checks and JSON of tool calls, and tags with stray quotes; all made up for the tests."""

from __future__ import annotations

import json
import random

from lessonlens.llm import html_text, tool_calls

SCHEMAS = [("f", "n", "integer", True), ("f", "o", "object", False), ("f", "s", "string", False), ("f", "x", "number", False)]
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>, result string, types string"


def linked(spark, rows, results=()):
    calls = spark.createDataFrame([(*r, "clash", "clash") for r in rows], CALLS)
    answers = spark.createDataFrame(list(results), "conv_id long, turn long, call_id string, text string")
    schemas = spark.createDataFrame([*SCHEMAS, SCHEMAS[0]], "name string, parameter string, type string, required boolean")
    return tool_calls.linked_calls(calls, answers, schemas)


def test_messages_are_json_and_arguments_keep_their_types(spark):
    cases = {
        '{"n": 5, "o": {"b": [1, {"d": 1, "c": null}], "a": "ü\\"\\n"}}': [],
        '{"n": 5, "o": "text"}': ["ill-typed o"],
        '{"n": "5"}': ["ill-typed n"],
        '{"n": 5.5, "x": 5.5}': ["ill-typed n"],
        '{"n": 12345678901234567890, "x": 1e3, "s": "1"}': [],
        '{"n": null, "z": 1}': ["unknown z", "ill-typed n"],
        '{"n": 1, "n": 2}': ["no object", "missing n"],
        "[1]": ["no object", "missing n"],
        "{broken": ["no object", "missing n"],
        None: ["no object", "missing n"],
    }
    rows = [(1, i, f"c{i}", "f", text, None) for i, text in enumerate(cases)]
    found = {r.call_id: r for r in linked(spark, rows + rows[:1], [(1, 9, "c0", 'say "hi"'), (1, 8, "c0", "first")]).collect()}
    assert len(found) == len(cases)
    for i, (text, problems) in enumerate(cases.items()):
        row = found[f"c{i}"]
        message = json.loads(row.message)
        assert (row.problems, row.valid) == (problems, not problems), text
        want = {} if "no object" in problems else json.loads(text)
        assert message == {"arguments": want, "id": f"c{i}", "name": "f", "result": "first" if i == 0 else None}
    assert found["c0"].message.startswith('{"arguments":{"n":5,"o":{"a":"ü\\"\\n","b":[1,{"c":null,"d":1}]}}')


def test_steps_are_the_longest_wait(spark):
    draw = random.Random(8)
    needs = {i: sorted({draw.randrange(i) for _ in range(draw.randint(0, 3))}) if i else [] for i in range(40)}
    needs |= {50: [51], 51: [50, 3], 52: [51], 53: [99]}  # a circle, one that waits for it, and a missing call
    depth = {}
    for i in range(40):
        depth[i] = max((depth[k] + 1 for k in needs[i]), default=0)
    rows = [(7, i, str(i), "f", '{"n":1}', [str(k) for k in v]) for i, v in needs.items()]
    found = {int(r.call_id): r for r in linked(spark, rows).collect()}
    assert {i: r.step for i, r in found.items()} == depth | {50: None, 51: None, 52: None, 53: 0}
    assert found[53].problems == ["needs absent 99"] and found[52].problems == ["circle"]


def test_calls_of_empty_tables(spark):
    assert linked(spark, []).count() == 0


def texts(page):
    def walk(node):
        return "".join(p if isinstance(p, str) else walk(p) for p in node.parts)

    return walk(html_text.parse(page))


def test_quotes_count_only_in_attribute_values():
    assert texts("<a title=it's>one</a> it's <b>two</b>") == "one it's two"
    assert texts('<a title="a > b" x=\'>\'>one</a>') == "one"
    assert texts('<p class="open>one</p><p>two</p>') == "onetwo"
    assert texts("<a " + "='" * 5000) .startswith("<a ")
