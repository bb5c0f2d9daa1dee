"""Quality rules, benchmark search, toxicity, language model and tool calls."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from salesmart.llm.decontamination import allowed_edits, find_leaks
from salesmart.llm.tool_calls import canonical_json, link_tool_calls
from salesmart.llm.toxicity import fit_toxicity, score_toxicity, with_toxicity

NAMES = [f"term{i}" for i in range(400)]


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_edited_benchmark_items_are_found(spark, no_documents):
    # Invented items; documents 0-59 hold one with up to 15 % of its words changed.
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices(NAMES, k=40))) for i in range(12)]
    rows = []
    for i in range(120):
        words = rng.choices(NAMES, k=300)
        if i < 60:
            copy = items[i % 12][1].split()
            for _ in range(i % 7):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
            words[100:100] = copy
        rows.append((i, " ".join(words).replace("term7 ", "Term7, ")))
    rows += [(200, None), (201, ""), (None, items[0][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    wanted = {(i, i % 12) for i in range(60)}
    assert found <= wanted and len(found) >= 0.97 * len(wanted)
    assert find_leaks(no_documents, benchmark).collect() == []


def test_items_of_any_length_are_found_with_as_many_edits_as_allowed(spark):
    # Invented items; each document holds one, edited as often as its length allows.
    rng = random.Random(6)
    names = [f"term{i}" for i in range(3000)]
    items, rows = [], []
    for length in (2, 4, 6, 7, 12, 60, 61, 200, 600):
        for _ in range(10):
            item = rng.choices(names, k=length)
            copy = item.copy()
            for _ in range(int(allowed_edits(length, 0.2))):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
            rows.append((len(items), " ".join([*rng.choices(names, k=50), *copy, *rng.choices(names, k=50)])))
            items.append((len(items), " ".join(item)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    hits = Counter(r.item_words for r in found if r.doc_id == r.item_id)
    assert len(hits) == 9 and min(hits.values()) >= 9
    split_items = [text.split() for _, text in items]
    for r in found:
        assert r.edits == plain_distance(split_items[r.item_id], rows[r.doc_id][1].split())


def plain_distance(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for k, other in enumerate(text, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (word != other)))
        row = new
    return min(row)


def test_toxicity_is_learnt_from_document_labels(spark, no_documents):
    # Invented words stand for insults.
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        words = rng.choices(NAMES, k=80)
        for _ in range(rng.randint(1, 4) if i % 4 == 0 else 0):
            words[rng.randrange(80)] = rng.choice(["vileword,", "Badword", "nastyterm"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id < 800").union(spark.createDataFrame([(3, None)], "doc_id long, toxic int"))
    model = fit_toxicity(table, labels)
    scored = {r.doc_id: r for r in score_toxicity(table.select("doc_id", "text"), model).collect()}
    right = sum((scored[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows[800:])
    assert right >= 0.97 * 400
    # Each row keeps its columns and is judged by its own text, whatever its id.
    twice = spark.createDataFrame([(None, rows[804][1], 5), (7, rows[805][1], 6), (7, rows[804][1], None)], "doc_id long, text string, score int")
    assert sorted((r.doc_id is None, r.score >= 0.7) for r in with_toxicity(twice, model).collect()) == [(False, False), (False, True), (True, True)]
    text = rows[804][1].encode()
    spans = {text[s.start : s.end].decode().lower() for s in scored[804].toxic_spans}
    assert spans and spans <= {"vileword", "badword", "nastyterm"}
    assert score_toxicity(no_documents, fit_toxicity(no_documents, labels)).collect() == []


def test_copies_of_a_toxic_document_leave_its_toxic_words_known(spark):
    # Invented words stand for an insult and for harmless words that only the copies hold.
    rng = random.Random(3)
    harmless = [f"harmless{i}" for i in range(20)]
    copy = " ".join([*rng.choices(NAMES, k=40), "vileword", *harmless])
    rows = [(i, copy, 1) for i in range(300)]
    for i in range(300, 1300):
        words = rng.choices(NAMES, k=60)
        if i % 10 == 0:
            words[rng.randrange(60)] = "vileword"
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    rows.append((1300, " ".join([*rng.choices(NAMES, k=40), *harmless]), 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = {r.doc_id: r.score >= 0.7 for r in score_toxicity(table, model).collect()}
    assert scored == {i: bool(toxic) for i, _, toxic in rows}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls of one long chain and some broken ones.
    schema = {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"], "additionalProperties": False}
    calls = [(1, f"c{i}", f"c{i - 1}", "count", f'{{"n": {i}}}') for i in range(40)]
    calls += [(2, "a", "b", "count", '{"n":1}'), (2, "b", "a", "count", '{"n":1}'), (3, None, None, "count", "{}")]
    calls += [(4, "a", None, "count", '{"n":"x"}'), (4, "b", None, "other", "{}"), (4, "c", None, "count", "{bad")]
    calls += [(4, "d", None, "count", '{ "n" : 2 }'), (4, "e", None, "count", '{"n":true}'), calls[0]]
    results = [(c[0], c[1], "é") for c in calls if c[1] != "d"] + [(9, "z", "alone")]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("count", json.dumps(schema))], "name string, schema string"),
    ).collect()
    by = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(by) == 49
    assert [by[1, f"c{i}"].depth for i in range(40)] == list(range(40))
    assert by[1, "c7"].record == '{"arguments":{"n":7},"id":"c7","name":"count","result":"é"}'
    assert {k: by[k].fault for k in by if by[k].fault} == {
        (2, "a"): "call builds on itself",
        (2, "b"): "call builds on itself",
        (3, None): "call has no id",
        (4, "a"): "arguments.n is not of type integer",
        (4, "b"): "tool is not known",
        (4, "c"): "arguments are not JSON",
        (4, "d"): "call has no result",
        (4, "e"): "arguments.n is not of type integer",
        (9, "z"): "result has no call",
    }


def test_any_arguments_and_schemas_give_a_fault_and_no_crash(spark):
    # Made-up arguments and tool schemas, with the fault that each pair must give.
    schema = {
        "$defs": {"id": {"type": "string", "pattern": "^[a-z]+$"}},
        "properties": {
            "n": {"type": "integer", "minimum": 1},
            "id": {"$ref": "#/$defs/id"},
            "one": {"enum": [1]},
            "any": {"anyOf": [{"type": "null"}, {"const": "x"}]},
        },
        "additionalProperties": {"type": "boolean"},
    }
    cases = [
        ('{"n":2.0,"id":"a","one":1.0,"any":null,"more":true}', schema, None),
        ('{"n":0}', schema, "arguments.n breaks minimum"),
        ('{"id":"A1"}', schema, "arguments.id breaks pattern"),
        ('{"one":true}', schema, "arguments.one breaks enum"),
        ('{"any":"y"}', schema, "arguments.any breaks anyOf"),
        ('{"more":1}', schema, "arguments.more is not of type boolean"),
        ('{"\\ud800":"\\udfff"}', schema, "arguments.\\ud800 is not of type boolean"),
        ("{}", True, None),
        ("{}", False, "arguments is not allowed"),
        ("{}", 5, "tool schema is not valid"),
        ("{}", {"type": "date"}, "tool schema has the unknown type date"),
        ("{}", {"dependentRequired": {}}, "tool schema has the unknown keyword dependentRequired"),
        ("{}", {"$ref": "#"}, "tool schema is not valid"),
        ("{}", {"$ref": "#/$defs/none"}, "tool schema is not valid"),
    ]
    calls = [(1, f"c{i}", None, f"tool{i}", arguments) for i, (arguments, _, _) in enumerate(cases)]
    tools = [(f"tool{i}", json.dumps(schema)) for i, (_, schema, _) in enumerate(cases)]
    calls.append((1, f"c{len(cases)}", None, "broken", "{}"))
    tools.append(("broken", "{not json"))
    types = "conv_id long, call_id string, parent_id string, name string, arguments string"
    results = spark.createDataFrame([(1, c[1], "ok") for c in calls], "conv_id long, call_id string, content string")
    calls, tools = spark.createDataFrame(calls, types), spark.createDataFrame(tools, "name string, schema string")
    found = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    wanted = [*(fault for _, _, fault in cases), "tool schema is not valid"]
    assert [found[f"c{i}"].fault for i in range(len(wanted))] == wanted
    assert '"\\ud800":"\\udfff"' in found["c6"].record
    assert canonical_json({"b": 1.0, "a": [-0.0, 1.5]}) == '{"a":[0,1.5],"b":1}'
    none = link_tool_calls(calls.limit(0), results.limit(0), tools.limit(0))
    assert none.collect() == []
