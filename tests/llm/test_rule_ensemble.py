"""Rules from trees, their compiled score, and what they learn."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from salesmart.llm.rule_ensemble import (
    STATISTICS,
    Condition,
    RuleEnsemble,
    fit_rules,
    score_rules,
    text_statistics,
    tree_rules,
)

NAMES = [f"term{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]


def test_statistics_match_a_plain_count(texts):
    found = text_statistics(pa.array(list(texts.values())))
    for k, text in enumerate(texts.values()):
        words = (text or "").encode().split()
        solid, n = b"".join(words), len(words)
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        expected = {
            "n_words": n,
            "word_bytes": len(solid) / n if n else 0,
            "capitals": sum(65 <= c <= 90 for c in solid) / max(1, len(solid)),
            "digits": sum(48 <= c <= 57 for c in solid) / max(1, len(solid)),
            "stops": sum(chr(c) in ".,;:?'\"()-" for c in solid) / max(1, len(solid)),
            "symbols": sum(chr(c) in "!#$%&*+/<=>@[\\]^_`{|}~" for c in solid) / max(1, len(solid)),
            "repeats": sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, n),
            "distinct": len(set(words)) / max(1, n),
            "line_words": n / max(1, len(lines)),
        }
        assert {c: found[c][k] for c in STATISTICS} == pytest.approx(expected)


def test_every_path_into_a_tree_is_a_rule_with_its_narrowest_conditions():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 5.0)
   If (feature 0 <= 2.5)
    Predict: 1.0
   Else (feature 0 > 2.5)
    Predict: 0.0
  Else (feature 0 > 5.0)
   Predict: 0.0
"""
    low, middle, high, past = (Condition("a", *c) for c in ((False, 2.5), (True, 2.5), (True, 5.0), (False, 5.0)))
    assert set(tree_rules([tree, tree], ("a",))) == {frozenset(r) for r in ([low], [middle, past], [high], [past])}


def test_score_is_the_logistic_sum_of_the_rules_that_hold(spark):
    rule = frozenset([Condition("n_words", True, 2.0), Condition("digits", False, 0.5)])
    model = RuleEnsemble(-1.0, {rule: 3.0, frozenset([Condition("repeats", True, 0.1)]): -2.0})
    docs = spark.createDataFrame([(1, "one two three"), (2, "one"), (3, "a a a a")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_rules(docs, model).collect()}
    assert found == pytest.approx({1: 1 / (1 + math.exp(-2)), 2: 1 / (1 + math.exp(1)), 3: 1 / (1 + math.exp(0))})


def test_quality_is_learnt_from_labels(spark, documents, no_documents):
    # Invented texts: good prose, and bad ones that shout or stutter.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = rng.choices(NAMES, k=rng.randint(20, 120))
        if i % 6 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 6 == 1:
            words = [w for w in words[:10] for _ in range(9)]
        rows.append((i, " ".join(words), int(i % 6 > 1)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    none = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")
    labels = table.select("doc_id", "quality").where("doc_id < 600").union(none)
    model = fit_rules(table, labels, "quality")
    assert 0 < len(model.weights) < 20
    new = score_rules(table.where("doc_id >= 600"), model).join(table.select("doc_id", "quality"), "doc_id")
    assert new.where((F.col("score") >= 0.3).cast("int") != F.col("quality")).count() <= 3
    odd = score_rules(documents, model)
    assert odd.count() == documents.count() and odd.where("score BETWEEN 0 AND 1").count() == documents.count()
    assert score_rules(no_documents, model).collect() == []


def test_labels_that_cannot_teach_give_one_score(spark, documents, no_documents):
    for rows, score in (([], 0.5), ([(10, 1), (11, 1)], 1.0), ([(10, 0)], 0.0)):
        model = fit_rules(documents, spark.createDataFrame(rows, "doc_id long, quality int"), "quality")
        assert np.unique([r.score for r in score_rules(documents, model).collect()]) == [score]
