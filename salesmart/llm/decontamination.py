"""Find passages of a benchmark in documents, edited ones included.

Items are cut into sections of at most 60 words.  A copy of an item with few edits has a
section with no larger share of them, which still holds a run of three words unchanged, so
only the section-sized windows around such runs are looked at.  A window and its section go
through the random walks of the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016),
which turn a small edit distance into a small Hamming distance: both texts emit a word per
step and a random bit of that word and step says whether to move on.  A pair is a candidate
if one of the repetitions agrees in all of its sampled coordinates.  Candidates are then
confirmed by the exact edit distance in words between the whole item and the text there.

Items too short for any edit are looked up as they are, by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.llm.words import Words, mix, run_hashes, slices, words_of

SEED_WORDS = 3
#: Repetitions of the walk and sampled coordinates of each.  At the largest distance allowed,
#: at least one repetition agrees for 99.9 % of random items of 15 words and 99.5 % of 60.
WALKS, COORDINATES = 24, 2
#: Most words of a section.  Over more words the walks drift apart and fewer repetitions agree.
SECTION_WORDS = 60
#: Pairs of equal seeds that become windows at once, and windows that are embedded at once.
SEED_PAIRS, WINDOWS = 1 << 18, 20_000
#: Benchmark items that are compared in one pass over the documents.
ITEMS_PER_PASS = 50_000


def allowed_edits(words: np.ndarray | int, max_edits: float):
    """Edits allowed for an item of so many words: a share, while an unchanged seed is certain."""
    certain = (words - SEED_WORDS) // (SEED_WORDS + 1)
    return np.maximum(np.minimum(max_edits * words, certain), 0).astype(np.int64)


@dataclass
class Items:
    """Benchmark items, with the seeds and walks of the sections of those that may be edited."""

    ids: np.ndarray
    words: Words
    max_edits: float

    def __post_init__(self):
        self.lengths = self.words.counts
        self.allowed = allowed_edits(self.lengths, self.max_edits)
        editable = np.flatnonzero(self.allowed > 0)
        parts = -(-self.lengths[editable] // SECTION_WORDS)
        self.item_of = np.repeat(editable, parts)
        part = np.arange(len(self.item_of)) - np.repeat(np.cumsum(parts) - parts, parts)
        parts, length = np.repeat(parts, parts), self.lengths[self.item_of]
        self.offset = part * length // parts
        self.size = (part + 1) * length // parts - self.offset
        self.begin = self.words.first[self.item_of] + self.offset

        room = self.size - SEED_WORDS + 1
        self.seed_section = np.repeat(np.arange(len(room)), room)
        self.seed_offset = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
        seeds = run_hashes(self.words.hashes, self.begin[self.seed_section] + self.seed_offset, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.seed_section, self.seed_offset = seeds[order], self.seed_section[order], self.seed_offset[order]
        self.filter = np.zeros(1 << 24, bool)
        self.filter[seeds >> np.uint64(40)] = True
        self.walks = embed(self.words.hashes, self.begin, self.begin + self.size, self.size, np.arange(len(self.size)))

        self.fixed: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in np.unique(self.lengths[(self.allowed == 0) & (self.lengths > 0)]):
            same = np.flatnonzero((self.allowed == 0) & (self.lengths == n))
            hashes = run_hashes(self.words.hashes, self.words.first[same], int(n))
            order = np.argsort(hashes, kind="stable")
            self.fixed[int(n)] = hashes[order], same[order]


def embed(words: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray, section: np.ndarray) -> np.ndarray:
    """Sampled coordinates of the CGK walks over words[start:end]: texts x WALKS x COORDINATES.

    ``length`` and ``section`` fix the coordinates, so a window is sampled as its section is.
    """
    out = np.zeros((len(start), WALKS, COORDINATES), np.uint64)
    if not len(start):
        return out
    walk = np.arange(WALKS, dtype=np.uint64)
    draw = mix(np.arange(WALKS * COORDINATES, dtype=np.uint64).reshape(WALKS, -1) + mix(section)[:, None, None])
    chosen = (draw % np.maximum(length, 1).astype(np.uint64)[:, None, None]).astype(np.int64)
    padded = np.append(words, np.uint64(0))
    at = np.repeat(start[:, None], WALKS, axis=1)
    for step in range(int(length.max())):
        word = padded[np.where(at < end[:, None], at, len(words))]
        np.copyto(out, word[:, :, None], where=chosen == step)
        moves = mix(word + mix(walk * np.uint64(1 << 32) + np.uint64(step))) >> np.uint64(63)
        at = at + moves.astype(np.int64)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn ``item`` into some part of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


def _equal(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, k) with hashes[i] == table[k], where ``table`` is sorted."""
    low, high = (np.searchsorted(table, hashes, side) for side in ("left", "right"))
    counts = high - low
    return np.repeat(np.arange(len(hashes)), counts), np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)


def _exact_matches(words: Words, items: Items) -> Iterator[np.ndarray]:
    """Rows of (text, item) for every text that holds an item as it is, among those without allowed edits."""
    for n, (hashes, item) in items.fixed.items():
        starts, runs = words.runs(n)
        at, k = _equal(runs, hashes)
        yield np.unique(np.column_stack([np.searchsorted(words.first, starts[at], "right") - 1, item[k]]), axis=0)


def _candidates(words: Words, items: Items) -> np.ndarray:
    """Sorted rows (text, item, begin): where an item may begin in a text, judged by one of its sections."""
    starts, runs = words.runs(SEED_WORDS)
    maybe = np.flatnonzero(items.filter[runs >> np.uint64(40)])
    low, high = (np.searchsorted(items.seeds, runs[maybe], side) for side in ("left", "right"))
    block = np.cumsum(high - low) // SEED_PAIRS
    near = [np.empty((0, 3), np.int64)]
    for places in np.split(maybe, np.flatnonzero(np.diff(block)) + 1):
        at, seed = _equal(runs[places], items.seeds)
        place, section = starts[places[at]], items.seed_section[seed]
        text = np.searchsorted(words.first, place, "right") - 1
        begin = np.maximum(place - items.seed_offset[seed], words.first[text])
        windows = np.unique(np.column_stack([text, section, begin]), axis=0)
        for k in range(0, len(windows), WINDOWS):
            text, section, begin = windows[k : k + WINDOWS].T
            end = np.minimum(begin + items.size[section], words.first[text + 1])
            walks = embed(words.hashes, begin, end, items.size[section], section)
            agree = (walks == items.walks[section]).all(axis=2).any(axis=1)
            near.append(np.column_stack([text, items.item_of[section], begin - items.offset[section]])[agree])
    return np.unique(np.concatenate(near), axis=0)


def _matches(words: Words, items: Items) -> Iterator[np.ndarray]:
    """Rows of (text, item, edits) for every item that a text holds."""
    for found in _exact_matches(words, items):
        yield np.column_stack([found, np.zeros(len(found), np.int64)])
    near = _candidates(words, items)
    if not len(near):
        return
    # Places of one item that lie close together are compared as one stretch of text.
    text, item, begin = near.T
    allowed = items.allowed[item]
    new = np.ones(len(near), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > allowed[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(near)) - 1
    low = np.maximum(begin[first] - allowed[first], words.first[text[first]])
    high = np.minimum(begin[last] + items.lengths[item[first]] + allowed[first], words.first[text[first] + 1])
    for t, i, a, b in zip(text[first], item[first], low, high, strict=True):
        own = items.words.hashes[items.words.first[i] : items.words.first[i + 1]]
        edits = edit_distance(own, words.hashes[a:b])
        if edits <= items.allowed[i]:
            yield np.array([[t, i, edits]])


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, max_edits: float = 0.2) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, item_words and edits.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Words are compared in
    lower case without ASCII punctuation.  An item is found if at most ``max_edits`` of its
    words are inserted, deleted or replaced.  Items of fewer than seven words are found only
    as they are; such phrases turn up by chance, so ``item_words`` tells them apart.  NULL
    texts and items without words match nothing, a NULL id is left out, repeated rows give
    one result, and other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    schema = "doc_id long, item_id long, item_words long, edits long"

    def search(block: pa.Table):
        texts = words_of(block["text"].combine_chunks(), lower=True, letters=True)
        sought = Items(block["item_id"].to_numpy(), texts, max_edits)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                for found in _matches(words_of(batch["text"], lower=True, letters=True), sought):
                    text, item, edits = found.T
                    columns = [batch["doc_id"].take(pa.array(text)), sought.ids[item], sought.lengths[item], edits]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["doc_id", "item_id", "item_words", "edits"]
                    )

        return run

    every = None
    for k in range(passes):
        found = documents.mapInArrow(search(items.where(part == k).toArrow()), schema)
        # With several passes each one runs by itself, so the driver holds the items of one only.
        found = stored(found, "leaks") if passes > 1 else found
        every = found if every is None else every.union(found)
    return every.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.min("edits").alias("edits"))
