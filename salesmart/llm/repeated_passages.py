"""Remove passages of 20 words or more that also start earlier in the corpus.

The corpus is a De Bruijn graph: each run of 20 words, a k-mer, is an edge between the runs of
19 words at its ends, and each document a walk.  Few k-mers repeat, and those that do mostly
lie on long paths that all their copies follow, so the work shrinks in three steps:

1. Every k-mer has a minimiser, the least of the 5-word runs in it by hash.  Equal k-mers
   have equal minimisers, so only k-mers whose minimiser occurs twice can repeat.
2. The walks over such k-mers are cut where a k-mer's hash says so, which is at the same
   words in every copy.  A piece between two cuts is a compacted path: one row with its
   content's hash and its source coordinates.  Of equal paths, all but the earliest are
   repeats from end to end.
3. The first occurrence of any k-mer lies on an earliest path.  Only the k-mers of those are
   compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.llm.words import Words, mix, run_hashes, run_starts, slices, words_of

#: Words of a k-mer and of its minimisers; a k-mer holds 16 runs of that length.
EDGE_WORDS, MINIMISER_WORDS = 20, 5
#: One in so many k-mers ends a path.
PATH_CUT = 16
_PLACE_BITS = np.uint64(28)


def minimisers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every k-mer, the first word of its minimiser, and the hashes of 5-word runs."""
    starts = run_starts(words.first, EDGE_WORDS)
    runs = run_hashes(words.hashes, np.arange(max(0, len(words.hashes) - MINIMISER_WORDS + 1)), MINIMISER_WORDS)
    # The place in the low bits makes the leftmost of equal runs the least.
    least = (runs >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(runs), dtype=np.uint64)
    for reach in (1, 2, 4, 8):
        least = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0]
    return starts, (least[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64), runs


def _find_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch["text"])
        _, places, runs = minimisers(words)
        places = np.unique(places)
        text = np.searchsorted(words.first, places, "right") - 1
        columns = [runs[places].view(np.int64), batch["doc_id"].to_numpy()[text], places - words.first[text]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "doc_id", "place"])


def _ragged(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row of each."""
    lists = batch[column]
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths over the k-mers whose minimisers repeat: content, source coordinates and k-mers."""
    for batch in slices(batches):
        words = words_of(batch["text"])
        starts, places, _ = minimisers(words)
        values, rows = _ragged(batch, "places")
        repeated = np.zeros(len(words.hashes) + 1, bool)
        repeated[words.first[rows] + values] = True
        starts = starts[repeated[places]]
        edges = run_hashes(words.hashes, starts, EDGE_WORDS)
        text = np.searchsorted(words.first, starts, "right") - 1
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1]) | (edges[:-1] % np.uint64(PATH_CUT) == 0)
        begin = np.flatnonzero(new)
        sizes = np.diff(np.append(begin, len(starts)))
        ordered = mix(edges + (np.arange(len(edges)) - np.repeat(begin, sizes)).astype(np.uint64))
        content = np.add.reduceat(ordered, begin) if len(begin) else ordered
        listed = pa.ListArray.from_arrays(pa.array(np.append(begin, len(starts)).astype(np.int32)), pa.array(edges.view(np.int64)))
        columns = [content.view(np.int64), batch["doc_id"].to_numpy()[text[begin]], starts[begin] - words.first[text[begin]]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), listed], ["path", "doc_id", "start", "edges"])


def repeated_edges(documents: DataFrame) -> DataFrame:
    """doc_id, start and n: runs of n k-mers from word ``start`` on that also start earlier."""
    found = documents.mapInArrow(_find_minimisers, "run long, doc_id long, place long")
    twice = found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    marked = found.join(twice, "run", "left_semi").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    paths = stored(
        documents.join(marked, "doc_id").mapInArrow(
            _find_paths, "path long, doc_id long, start long, edges array<long>"
        ),
        "paths",
    )
    at = F.struct("doc_id", "start")
    earliest = paths.groupBy("path").agg(F.min(at).alias("earliest"), F.count("*").alias("n"))
    copies = earliest.where("n > 1").select("path", "earliest")
    known = stored(
        paths.join(copies, "path", "left").select(
            "doc_id", "start", F.when(at > F.col("earliest"), F.size("edges")).alias("n"),
            F.when(F.coalesce(at > F.col("earliest"), F.lit(False)), None).otherwise(F.col("edges")).alias("edges"),
        ),
        "known-paths",
    )
    edges = known.where("edges IS NOT NULL").select("doc_id", "start", F.posexplode("edges").alias("i", "edge"))
    edges = edges.select("edge", "doc_id", (F.col("start") + F.col("i")).alias("start"))
    first = edges.groupBy("edge").agg(F.min(at).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = edges.join(first.select("edge", "earliest"), "edge").where(at > F.col("earliest"))
    return known.where("n IS NOT NULL").select("doc_id", "start", "n").union(later.select("doc_id", "start", F.lit(1)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, removed, texts = [], [], []
        for text, starts, sizes in zip(*(batch[c].to_pylist() for c in ("text", "starts", "sizes")), strict=True):
            words = (text or "").encode().split()
            counts.append(len(words))
            if starts:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, np.array(starts) + np.array(sizes) + EDGE_WORDS - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        sums = [hashlib.sha256(t).hexdigest() for t in texts]
        columns = [batch["doc_id"], *map(pa.array, (counts, removed, sums)), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words that repeat an earlier passage of at least 20 words.

    ``documents`` has doc_id and text.  A word goes if it lies in a run of 20 words that also
    starts in a document with a smaller doc_id, or earlier in the same one; overlapping runs
    are all judged on the input.  Returns doc_id, n_words, n_removed, kept_sha256 (of the
    kept words joined by single spaces) and kept_text for every document.  NULL texts have no
    words.  Other columns are ignored, rows with a NULL doc_id are left out, and rows that
    repeat a doc_id are taken for copies and give one result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    removed = (
        repeated_edges(documents)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n")).alias("gone"))
        .select("doc_id", F.col("gone.start").alias("starts"), F.col("gone.n").alias("sizes"))
    )
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return documents.dropDuplicates(["doc_id"]).join(removed, "doc_id", "left").mapInArrow(_remove, schema)
