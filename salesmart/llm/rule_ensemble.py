"""Judge documents by a sparse ensemble of rules over their statistics.

Small decision trees find which conditions go together.  Every path into a tree, a conjunction
of a few conditions, becomes a rule.  A lasso logistic regression over all rules leaves most of
them without weight, and the rest is compiled into one Spark column expression: a score that
can be read, stored and run wherever the statistics are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import bounded_sample, stored
from salesmart.llm.words import slices, words_of

#: What is measured of each text.  Shares are of its bytes other than white space, or of its words.
STATISTICS = (
    "n_words",
    "word_bytes",  # mean length of a word
    "capitals",  # share of A-Z
    "digits",  # share of 0-9
    "stops",  # share of . , ; : ? ' " ( ) -
    "symbols",  # share of all other ASCII marks
    "repeats",  # share of words that equal the word before them
    "distinct",  # distinct words for each word
    "line_words",  # mean number of words in a line with words
)
_CODES = np.arange(128)
_KINDS = {
    "capitals": [chr(c).isupper() for c in _CODES],
    "digits": [chr(c).isdigit() for c in _CODES],
    "stops": [chr(c) in ".,;:?'\"()-" for c in _CODES],
    "symbols": [c > 0x20 and c != 0x7F and not chr(c).isalnum() and chr(c) not in ".,;:?'\"()-" for c in _CODES],
}
_TABLES = {name: np.concatenate([held, np.zeros(128, bool)]) for name, held in _KINDS.items()}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The STATISTICS of each text; all are 0 for one without words."""
    words = words_of(texts)
    counts, data = words.counts, words.data
    edges = np.append(words.text_starts, len(data))

    def inside(marked: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """How many are marked between neighbouring cuts."""
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[cuts])

    held = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    solid = np.maximum(np.diff(held[words.first]), 1)
    some = np.maximum(counts, 1)
    heads = np.zeros(len(words.starts) + 1, bool)
    heads[words.first] = True
    again = np.zeros(len(words.starts), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~heads[1:-1]
    line_ends = np.flatnonzero(data == 10)
    line = np.searchsorted(line_ends, words.starts)
    opens = heads[:-1].copy()
    opens[1:] |= line[1:] != line[:-1]
    distinct = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:], strict=False)]
    return {
        "n_words": counts.astype(float),
        "word_bytes": np.where(counts > 0, solid / some, 0),
        **{name: inside(table[data], edges) / solid for name, table in _TABLES.items()},
        "repeats": inside(again, words.first) / some,
        "distinct": np.array(distinct, float) / some,
        "line_words": counts / np.maximum(inside(opens, words.first), 1),
    }


def with_statistics(documents: DataFrame, *others: str) -> DataFrame:
    """The columns ``others`` of ``documents`` and the STATISTICS of text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_statistics(batch["text"])
            columns = [*(batch[c] for c in others), *(pa.array(found[c]) for c in STATISTICS)]
            yield pa.RecordBatch.from_arrays(columns, [*others, *STATISTICS])

    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in others]
    kinds += [f"{c} double" for c in STATISTICS]
    return documents.select("text", *others).mapInArrow(measure, ", ".join(kinds))


@dataclass(frozen=True, order=True)
class Condition:
    """``statistic`` is at most ``limit``, or above it."""

    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.limit if self.above else F.col(self.statistic) <= self.limit


Rule = frozenset[Condition]


def holds(rule: Rule) -> Column:
    """The rule as a condition on the STATISTICS columns."""
    return reduce(Column.__and__, (c.column() for c in sorted(rule)))


def tree_rules(descriptions: Iterable[str], names: tuple[str, ...]) -> list[Rule]:
    """A rule for every path into the trees, from their printed form, in a fixed order.

    Of several conditions on one side of a statistic, a rule keeps the narrowest.
    """
    rules = set()
    for text in descriptions:
        path: list[Condition] = []
        for indent, number, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", text, re.M):
            path = [*path[: len(indent) - 2], Condition(names[int(number)], sign == ">", float(limit))]
            narrowest = {}
            for c in path:
                held = narrowest.get((c.statistic, c.above), c)
                narrowest[c.statistic, c.above] = max(held, c) if c.above else min(held, c)
            rules.add(frozenset(narrowest.values()))
    return sorted(rules, key=sorted)


@dataclass
class RuleEnsemble:
    """A logistic score; ``weights`` are those of the rules that the lasso kept."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The chance of label 1, as an expression of the STATISTICS columns."""
        terms = [F.when(holds(rule), F.lit(weight)).otherwise(0.0) for rule, weight in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    max_sample: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Learn ``label`` (0 or 1), a column of ``labels`` (doc_id), from ``documents`` (doc_id, text).

    At most ``max_sample`` labelled ids, chosen by a hash, are learnt from; their ids alone are
    broadcast.  Rows with a NULL label or id are ignored, and of several labels of one id the
    greatest counts.  Where all labels are alike or there are none, the score is the same for
    every text: that label, or 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    sample = bounded_sample(known, "doc_id", max_sample)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = stored(with_statistics(labelled, "label").coalesce(8), "labelled-statistics")
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble({0.0: -np.inf, 1.0: np.inf}[kinds[0]] if kinds else 0.0, {})

    measured = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(
        labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=1
    )
    rules = tree_rules((t.toDebugString for t in forest.fit(measured).trees), STATISTICS)
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    held = rows.select("label", *(holds(rule).cast("double").alias(f"rule{k}") for k, rule in enumerate(rules)))
    held = held.groupBy(*held.columns).agg(F.count("*").cast("double").alias("times"))
    held = VectorAssembler(inputCols=held.columns[1:-1], outputCol="features").transform(held)
    # Rows that meet the same rules are one weighted row, so a single task holds all that the many small steps need.
    held = stored(held.select("label", "features", "times").coalesce(1), "labelled-rules")
    lasso = LogisticRegression(
        labelCol="label", weightCol="times", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    )
    found = lasso.fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, found.coefficients, strict=True) if w}
    return RuleEnsemble(float(found.intercept), weights)


def score_rules(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and the STATISTICS for every row of ``documents``.

    NULL and empty texts are judged by statistics of 0.  Other columns are ignored.
    """
    return with_statistics(documents, "doc_id").select("doc_id", model.score().alias("score"), *STATISTICS)
