"""Group documents whose sets of word shingles are nearly equal.

1. Each text becomes a set of shingle hashes with a SuperMinHash signature.  Documents with
   equal sets form a class, and only one row per class goes on.
2. Signatures are cut into bands.  Classes that agree in a band are compared with a few
   members of it, so a band held by n classes costs n comparisons and not their square.
3. Classes which that leaves apart from the largest component of their band are compared
   with all others there, in blocks of bounded size that give out only similar pairs.
4. Every pair is confirmed on the full shingle sets; confirmed links form the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.superminhash import bands, signatures
from salesmart.llm.tables import stored
from salesmart.llm.words import mix, shingle_sets, slices, words_of
from salesmart.operators.components import linked_components
from salesmart.operators.lineage import materialize

#: Slots of a band and bands of a signature: two sets with a similarity of 0.8 agree in no
#: band once in 14,000 pairs, with 0.85 once in a million.
BAND_ROWS, BANDS = 5, 24
#: Different members that a band's classes are compared with at first.
PIVOTS = 3
#: Classes on either side of one block of signature comparisons.
BLOCK = 512
#: A pair is left out if its estimate is this far below the threshold (over four deviations).
MARGIN = 0.16

_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, first = shingle_sets(words_of(batch["text"], lower=True), length)
            sizes = np.diff(first)
            signed = signatures(elements, first, BAND_ROWS * BANDS)
            prints = [
                np.add.reduceat(np.append(mix(elements ^ np.uint64(seed)), np.uint64(0)), first[:-1])
                for seed in (0x243F6A8885A308D3, 0x13198A2E03707344)
            ]
            prints = [np.where(sizes > 0, x, np.uint64(0)).view(np.int64) for x in prints]
            found = bands(signed, BAND_ROWS).view(np.int64)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
            sketches = [row.tobytes() for row in mix(signed).astype(np.uint16)]
            columns = [batch["doc_id"], pa.array(sizes), *map(pa.array, prints)]
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.reshape(-1)))
            names = ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"]
            yield pa.RecordBatch.from_arrays([*columns, listed, pa.array(sketches, pa.binary())], names)

    return sign


def _confirm(length: int, percent: int):
    """Keep the pairs whose texts have 100 * intersection >= percent * union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "text_a"):
                (x, at_x), (y, at_y) = (
                    shingle_sets(words_of(batch[c], lower=True), length) for c in ("text_a", "text_b")
                )
                keep = []
                for i in range(batch.num_rows):
                    a, b = x[at_x[i] : at_x[i + 1]], y[at_y[i] : at_y[i + 1]]
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return confirm


def confirmed_links(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids that are similar enough on their full shingle sets."""
    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(length, percent), "a long, b long"))


def _shingles(length: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, first = shingle_sets(words_of(batch["text"], lower=True), length)
            owners = np.repeat(batch["doc_id"].to_numpy(), np.diff(first))
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(elements.view(np.int64))], ["doc_id", "shingle"])

    return explode


def shared_shingles(texts: DataFrame, length: int) -> DataFrame:
    """doc_id and shared: how many of a document's shingles any other of these documents holds.

    No other document can have more of them, so a document that shares too few has no links.
    """
    held = texts.mapInArrow(_shingles(length), "doc_id long, shingle long")
    common = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    return held.join(common, "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("shared"))


def _short_sets(length: int):
    """Each document's shingle hashes in 32 bits, sorted: exact but for rare collisions."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            elements, first = shingle_sets(words_of(batch["text"], lower=True), length)
            short = (elements >> np.uint64(32)).astype(np.uint32)  # sorted like the 64 bits
            sets = [short[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "elements"])

    return shorten


def _links_in_block(percent: int):
    """Pairs of a stray class and another component's class that are similar on short sets.

    A pair that agrees in several bands is looked at in the first of them only.
    """

    def compare(table: pa.Table) -> pa.Table:
        side = table["stray"].to_numpy()
        ids, labels, sizes, shared = (table[c].to_numpy() for c in ("doc_id", "label", "n_shingles", "shared"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(len(ids), BANDS, BAND_ROWS)
        sets = [np.frombuffer(x, np.uint32) for x in table["elements"].to_pylist()]
        band = table["at"][0].as_py()
        strays, others = np.flatnonzero(side), np.flatnonzero(~side)
        found = [np.empty((0, 2), np.int64)]
        for i in strays:
            most = np.minimum(shared[others], shared[i])
            near = others[(100 * most >= percent * (sizes[others] + sizes[i] - most)) & (labels[others] != labels[i])]
            same = sketch[near] == sketch[i]
            near = near[(same.all(axis=2).argmax(axis=1) == band) & (same.mean(axis=(1, 2)) >= percent / 100 - MARGIN)]
            if not len(near):
                continue
            theirs = np.concatenate([sets[k] for k in near])
            at = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
            begin = np.cumsum([0, *(len(sets[k]) for k in near[:-1])])
            common = np.add.reduceat((sets[i][at] == theirs).astype(np.int64), begin)
            # One shingle of tolerance for collisions; links are confirmed on the texts.
            near = near[100 * (common + 1) >= percent * (sizes[near] + sizes[i] - common - 1)]
            found.append(np.column_stack([np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])]))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def _pairs_between_components(
    members: DataFrame, labels: DataFrame, classes: DataFrame, texts: DataFrame, length: int, percent: int
) -> DataFrame:
    """Similar pairs within bands that still hold several components, found in blocks."""
    labelled = members.join(labels, members["doc_id"] == labels["node"], "left").select(
        "band", "at", "doc_id", F.coalesce("label", "doc_id").alias("label")
    )
    open_bands = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    placed = labelled.join(open_bands.where("least != most").select("band"), "band", "left_semi")
    placed = materialize(placed)
    texts = stored(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "open-texts")
    able = shared_shingles(texts, length).join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
    able = materialize(able.where(F.col("shared") * 100 >= F.col("n_shingles") * percent))
    sets = texts.mapInArrow(_short_sets(length), "doc_id long, elements binary")
    placed = placed.join(able.select("doc_id"), "doc_id")
    placed = materialize(placed)
    sizes = placed.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band")
    apart = sizes.agg(
        F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("strays"), F.max_by("label", F.struct("n", "label")).alias("main")
    )
    placed = placed.join(apart.where("strays > 0"), "band")
    placed = placed.join(able.join(sets, "doc_id"), "doc_id")
    # A band's rows are copied once per block of the other side: few strays cost few copies.
    rows, columns = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("strays", "n"))
    own_row, own_column = (F.pmod(F.xxhash64("doc_id"), blocks).cast("int") for blocks in (rows, columns))
    every_row, every_column = (F.explode(F.sequence(F.lit(0), blocks - 1)) for blocks in (rows, columns))
    common = ["band", "at", "doc_id", "label", "n_shingles", "shared", "sketch", "elements"]
    strays = placed.where("label != main").select(
        *common, own_row.alias("row"), every_column.alias("column"), F.lit(True).alias("stray")
    )
    others = placed.select(*common, every_row.alias("row"), own_column.alias("column"), F.lit(False).alias("stray"))
    return (
        strays.union(others)
        .groupBy("band", "row", "column")
        .applyInArrow(_links_in_block(percent), "a long, b long")
        .distinct()
    )


def near_duplicates(documents: DataFrame, *, length: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    ``documents`` has doc_id and text.  A document's set holds its distinct runs of
    ``length`` words, with A-Z in lower case; with fewer words, the whole sequence as one.
    Two documents are linked if 100 * intersection >= ``percent`` * union.  Returns doc_id,
    n_shingles (size of the set), component_id (the smallest doc_id that links reach) and
    kept (true for that document alone).

    NULL texts and texts without words have an empty set and are linked with nothing.
    Other columns are ignored, rows with a NULL doc_id are left out, and rows that repeat a
    doc_id are taken for copies and give one result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signed = materialize(documents.mapInArrow(_sign(length), _SIGNED).dropDuplicates(["doc_id"]))
    key = ["set_a", "set_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    classes = signed.join(sets.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    members = classes.select("doc_id", F.posexplode("bands").alias("at", "band"))
    order = F.xxhash64("doc_id", F.col("at") % PIVOTS)
    pivots = members.groupBy("band").agg(F.min_by("doc_id", order).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(pivots, "band").select("band", "at", "doc_id", "pivot"))
    pairs = members.where("doc_id != pivot").select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")
    )
    texts = stored(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "similar-texts")
    links = confirmed_links(pairs.distinct(), texts, length, percent)
    labels = materialize(linked_components(links))

    rest = _pairs_between_components(members.drop("pivot"), labels, classes, texts, length, percent)
    links = links.union(confirmed_links(rest.join(pairs, ["a", "b"], "left_anti"), texts, length, percent))
    labels = linked_components(links)

    found = sets.join(labels, sets["class_id"] == labels["node"], "left").select(
        *key, F.coalesce("label", "class_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(found, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
