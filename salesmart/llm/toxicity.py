"""Find toxic words and score documents with a linear-chain conditional random field.

Labels exist for whole documents.  Words and word beginnings that are far more frequent in
toxic documents than in others carry evidence; in a toxic document, such tokens are the
labelled toxic ones.  The field has two states, clean and toxic, with weights for the
evidence and for entering and staying in the toxic state.  Tokens without evidence all
behave alike, so a stretch of them is one power of the transition matrix and only tokens
with evidence are visited, on texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import bounded_sample
from salesmart.llm.words import Words, mix, slices, words_of

#: Lengths in bytes of the word beginnings that may carry evidence.
PREFIXES = (4, 5, 6)
#: Bits of the table that tells at once that most words carry no evidence.
_FILTER_BITS = 22
#: Sets of 64 bits that tell a word's contexts apart; three contexts share bits in all sets once in 10,000 words.
MARKS = ("marks0", "marks1", "marks2")


@dataclass
class Lexicon:
    """Evidence (log odds) of hashed words and word beginnings, sorted by hash."""

    hashes: np.ndarray
    odds: np.ndarray

    def __post_init__(self):
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def evidence(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(hashes.shape)
        maybe = np.nonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        if len(self.hashes) and len(maybe[0]):
            wanted = hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            out[maybe] = np.where(self.hashes[at] == wanted, self.odds[at], 0)
        return out


@dataclass
class Evidence:
    """Tokens with evidence of several documents.

    ``first[i]:first[i + 1]`` are document i's, ``place`` their token numbers, ``odds`` a row
    of evidence for each, and ``length`` the documents' token counts.
    """

    first: np.ndarray
    place: np.ndarray
    odds: np.ndarray
    length: np.ndarray


def _tokens(texts: pa.Array):
    return words_of(texts, lower=True, letters=True, prefixes=PREFIXES)


def find_evidence(texts: pa.Array, lexicon: Lexicon):
    """The tokens with evidence, and all tokens."""
    tokens = _tokens(texts)
    odds = lexicon.evidence(np.vstack([tokens.hashes, tokens.prefixes]))
    at = np.flatnonzero(odds.any(axis=0))
    place = at - tokens.first[tokens.text_of_word()[at]]
    return Evidence(np.searchsorted(at, tokens.first), place, odds[:, at].T, tokens.counts), tokens, at


class Field:
    """Two states; ``weights`` are those of entering and staying toxic, then of the evidence."""

    def __init__(self, weights: np.ndarray):
        self.weights = np.asarray(weights, float)
        enter, stay = np.exp(self.weights[:2])
        step = np.array([[1.0, enter], [1.0, stay]])
        values, vectors = np.linalg.eig(step)
        order = np.argsort(-values.real)
        self._values = values.real[order]
        self._vectors = vectors.real[:, order]
        self._inverse = np.linalg.inv(self._vectors)

    def steps(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-th powers of the transition matrix, scaled, and the logarithms of the scales."""
        ratio = (self._values[1] / self._values[0]) ** n
        scaled = np.stack([np.ones(len(n)), ratio], axis=1)
        return (self._vectors * scaled[:, None, :]) @ self._inverse, n * np.log(self._values[0])

    def marginals(self, found: Evidence) -> tuple[np.ndarray, np.ndarray]:
        """Chance of being toxic for each token with evidence, and each document's log partition."""
        boost = np.exp(np.clip(found.odds @ self.weights[2:], -50, 50))
        counts = np.diff(found.first)
        previous = np.append(-1, found.place[:-1])
        heads = found.first[:-1][counts > 0]
        previous[heads] = -1
        moves, scale = self.steps(found.place - previous)
        documents = len(counts)
        state = np.tile([1.0, 0.0], (documents, 1))
        log_partition = np.zeros(documents)
        forward = np.empty((len(found.place), 2))
        order = np.argsort(-counts, kind="stable")
        sizes = counts[order]
        for k in range(counts.max(initial=0)):
            now = order[: np.searchsorted(-sizes, -k, "left")]
            at = found.first[now] + k
            state[now] = np.einsum("ni,nij->nj", state[now], moves[at])
            state[now, 1] *= boost[at]
            total = state[now].sum(axis=1)
            state[now] /= total[:, None]
            log_partition[now] += np.log(total) + scale[at]
            forward[at] = state[now]
        last = np.full(documents, -1)
        last[counts > 0] = found.place[found.first[1:][counts > 0] - 1]
        ends, scale = self.steps(found.length - 1 - last)
        back = ends.sum(axis=2)
        log_partition += np.log((state * back).sum(axis=1)) + scale
        chance = np.empty(len(found.place))
        for k in range(counts.max(initial=0)):
            now = order[: np.searchsorted(-sizes, -k, "left")]
            at = found.first[now + 1] - 1 - k
            both = forward[at] * back[now]
            chance[at] = both[:, 1] / both.sum(axis=1)
            back[now, 1] *= boost[at]
            back[now] = np.einsum("nij,nj->ni", moves[at], back[now])
            back[now] /= back[now].sum(axis=1)[:, None]
        return chance, log_partition


def fit_field(found: Evidence, toxic: np.ndarray, steps: int = 120) -> Field:
    """Maximise the likelihood of the labelled tokens: in toxic documents, those with evidence."""
    document = np.repeat(np.arange(len(toxic)), np.diff(found.first))
    labelled = toxic[document]
    follows = np.zeros(len(document), bool)
    follows[1:] = labelled[:-1] & (document[1:] == document[:-1]) & (found.place[1:] == found.place[:-1] + 1)
    stays, enters = (labelled & follows).sum(), (labelled & ~follows).sum()
    observed = np.concatenate([[enters, stays], found.odds[labelled].sum(axis=0)])

    def likelihood(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """The mean likelihood with a small penalty, and its slope along the evidence's weights."""
        chance, log_partition = Field(weights).marginals(found)
        value = (observed @ weights - log_partition.sum()) / max(1, len(toxic))
        slope = (observed[2:] - chance @ found.odds) / max(1, len(toxic))
        return value - 0.001 * (weights[2:] ** 2).sum(), slope - 0.002 * weights[2:]

    weights = np.array([-5.0, -2.0, *[0.5] * found.odds.shape[1]])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        here, slope = likelihood(weights)
        moves = [(likelihood(weights + 1e-4 * e)[0] - here) / 1e-4 for e in np.eye(len(weights))[:2]]
        slope = np.concatenate([moves, slope])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return Field(weights)


def _sums(field: Field, found: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Expected toxic tokens of each document as its feature, and each token's chance."""
    chance, _ = field.marginals(found)
    total = np.concatenate([[0.0], np.cumsum(chance)])
    return np.log(total[found.first[1:]] - total[found.first[:-1]] + 0.01), chance


def _fit_scale(feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the feature, by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(feature)), feature])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * w)
    return w


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    field: Field
    scale: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's chance of being toxic, and its toxic tokens as byte offsets."""
        found, tokens, at = find_evidence(texts, self.lexicon)
        feature, chance = _sums(self.field, found)
        scores = 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * feature, -30, 30)))
        spans = []
        for i, (a, b) in enumerate(zip(found.first, found.first[1:], strict=False)):
            bad = at[a:b][chance[a:b] >= 0.5]
            begin = tokens.text_starts[i]
            spans.append([{"start": int(tokens.starts[k] - begin), "end": int(tokens.ends[k] - begin)} for k in bad])
        return scores, spans


def _contexts(tokens: Words) -> np.ndarray:
    """A hash of the words before and after each token in its text."""
    before, after = np.zeros((2, len(tokens.hashes)), np.uint64)
    before[1:], after[:-1] = tokens.hashes[:-1], tokens.hashes[1:]
    some = tokens.counts > 0
    before[tokens.first[:-1][some]] = after[tokens.first[1:][some] - 1] = 0
    return mix(before + np.uint64(3) * after)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that hold each hashed word or word beginning.

    The context of its first occurrence in each toxic document sets a bit in every one of
    the word's ``MARKS``.
    """
    for batch in slices(batches):
        tokens = _tokens(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        contexts = _contexts(tokens)
        hashes, first_contexts = [], [np.empty(0, np.uint64)]
        for a, b, bad in zip(tokens.first, tokens.first[1:], toxic, strict=False):
            held = np.concatenate([tokens.hashes[a:b], tokens.prefixes[:, a:b].ravel()])
            if bad and b > a:
                held, at = np.unique(held, return_index=True)
                first_contexts.append(contexts[a + at % (b - a)])
            else:
                held = np.unique(held)
            hashes.append(held)
        document = np.repeat(toxic, [len(x) for x in hashes])
        words, at = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(at, document, len(words)).astype(np.int64), np.bincount(at, minlength=len(words))
        marks = np.zeros((len(MARKS), len(words)), np.uint64)
        for k, row in enumerate(marks):
            bits = np.concatenate(first_contexts) >> np.uint64(6 * k) & np.uint64(63)
            np.bitwise_or.at(row, at[document], np.uint64(1) << bits)
        columns = [words.view(np.int64), counts[0], counts[1] - counts[0], *marks.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "other", *MARKS])


def build_lexicon(labelled: DataFrame, *, min_contexts: int, max_entries: int) -> Lexicon:
    """The words whose odds of lying in toxic documents are the highest, from all labelled rows.

    ``labelled`` has text, digest (a hash of the text) and toxic.  Copies of one toxic document,
    edited or not, make all of its rare words look toxic; what is toxic by itself turns up in
    different places.  So a word counts once for each context that it has in toxic documents.
    """
    texts = dict(labelled.groupBy("toxic").agg(F.countDistinct("digest")).collect())
    # The number of bits set tells the number of contexts, until all of them are.
    bits = F.greatest(*(F.bit_count(c) for c in MARKS))
    contexts = F.when(bits < 64, F.least("toxic", F.round(-64 * F.log(1 - bits / 64)))).otherwise(F.col("toxic"))
    toxic, other = (F.log((F.col(c) + 0.5) / (texts.get(k, 0) + 1)) for c, k in (("contexts", 1), ("other", 0)))
    found = (
        labelled.select("text", "toxic")
        .mapInArrow(_count_words, "word long, toxic long, other long, " + ", ".join(f"{c} long" for c in MARKS))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), *(F.bit_or(c).alias(c) for c in MARKS))
        .where((F.col("toxic") >= min_contexts) & (F.col("word") != 0))
        .select("word", "other", contexts.alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
        .select("word", (toxic - other).alias("odds"), "contexts")
        .where("odds > 3")
        .orderBy(F.desc("contexts"), "word")
        .limit(max_entries)
        .toPandas()
    )
    hashes = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], found["odds"].to_numpy(float)[order])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    min_contexts: int = 3,
    max_entries: int = 50_000,
    max_labelled: int = 500_000,
    max_sample: int = 4_000,
) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and their ``labels`` (doc_id, toxic 0 or 1).

    Evidence is counted over all labelled documents, or over ``max_labelled`` of them, whose
    ids alone are broadcast.  Of the words with enough of it, in ``min_contexts`` contexts or
    more, the ``max_entries`` with the most contexts are kept.
    Only the field's few weights are fitted on a sample: at most ``max_sample`` toxic and as
    many other documents, chosen by a hash of their id.
    Rows with a NULL label or id are ignored.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = bounded_sample(labels, "doc_id", max_labelled)
    documents = documents.select("doc_id", "text")
    labelled = documents.withColumn("digest", F.xxhash64("text")).join(F.broadcast(labels), "doc_id")
    lexicon = build_lexicon(labelled, min_contexts=min_contexts, max_entries=max_entries)
    kinds = [labels.where(f"toxic = {k}").orderBy(F.xxhash64("doc_id")).limit(max_sample) for k in (0, 1)]
    sample = F.broadcast(kinds[0].union(kinds[1]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, tokens, at = find_evidence(batch["text"], lexicon)
            cut = pa.array(found.first.astype(np.int32))
            listed = [found.place, *np.vstack([tokens.hashes, tokens.prefixes])[:, at].view(np.int64)]
            columns = [pa.ListArray.from_arrays(cut, pa.array(x)) for x in listed]
            fixed = [batch["toxic"].cast(pa.int64()), pa.array(found.length)]
            yield pa.RecordBatch.from_arrays([*fixed, *columns], ["toxic", "length", "place", *features])

    features = [f"feature{k}" for k in range(1 + len(PREFIXES))]
    schema = "toxic long, length long, " + ", ".join(f"{c} array<long>" for c in ("place", *features))
    rows = documents.join(sample, "doc_id").select("text", "toxic").mapInArrow(extract, schema).toArrow()
    if not rows.num_rows:
        return ToxicityModel(lexicon, Field(np.array([-5.0, -2.0, *[0.5] * len(features)])), np.array([-5.0, 1.0]))

    def flat(column: str) -> np.ndarray:
        return rows[column].combine_chunks().flatten().to_numpy()

    hashes = np.column_stack([flat(c) for c in features]).view(np.uint64)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["place"]).to_numpy())])
    found = Evidence(first, flat("place"), lexicon.evidence(hashes), rows["length"].to_numpy())
    toxic = rows["toxic"].to_numpy() == 1
    field = fit_field(found, toxic)
    return ToxicityModel(lexicon, field, _fit_scale(_sums(field, found)[0], toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and toxic_spans for every row of ``documents``.

    Spans are UTF-8 byte offsets of the tokens that are more likely toxic than not.  NULL and
    empty texts have no tokens and get the lowest score.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, spans = model.score(batch["text"])
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "toxic_spans"]
            )

    schema = "doc_id long, score double, toxic_spans array<struct<start: long, end: long>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``documents`` as it is, with its score in the column ``score``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("score", pa.array(model.score(batch["text"])[0]))

    documents = documents.drop("score")
    return documents.mapInArrow(rate, T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))


def fold(doc_id: Column, folds: int) -> Column:
    """The document's part of the corpus, 0 to ``folds`` - 1, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
