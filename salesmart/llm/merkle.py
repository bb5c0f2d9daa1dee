"""A Merkle tree over a table's rows: digests that prove which rows a dataset holds.

Every row is a leaf.  The rows of each group make a tree of their own, in the order of a key,
and the groups' roots make one more tree, whose root stands for the whole table.

A parent hashes its children one after another and keeps a copy of the hash state before each
child's slot.  When a child changes, the copy at its slot goes on with the new child and those
to its right: nothing to its left is hashed again, and no other row is read.

Subtrees of four levels (4,096 leaves) are built in one step each, so a table of any size
takes a few steps up and a few down, and no task sees more than one subtree and the way above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.operators.numbering import dense_number

FANOUT = 8
#: Levels of parents that one task builds over its nodes.
LEVELS = 4
SUBTREE = FANOUT**LEVELS
#: Length of a digest as hexadecimal text.
DIGEST = 64
#: Rows that one task puts in order.
ROWS_PER_RANGE = 200_000


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """A node over up to FANOUT children, given as their digests end to end."""

    def __init__(self, children: bytes):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for start in range(0, len(children), DIGEST):
            self.states.append(state.copy())
            state.update(children[start : start + DIGEST])
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``, resumed from the state before it."""
        state = self.states[slot].copy()
        state.update(child)
        state.update(self.children[(slot + 1) * DIGEST :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * DIGEST] + self.children[(slot + 1) * DIGEST :]


def _parents(digests: list[bytes], size: int) -> list[list[Parent]]:
    """Levels of parents over a subtree's nodes; ``size`` counts the nodes of the whole tree."""
    levels: list[list[Parent]] = []
    while size > 1 and len(levels) < LEVELS:
        runs = (b"".join(digests[k : k + FANOUT]) for k in range(0, len(digests), FANOUT))
        levels.append([Parent(run) for run in runs])
        digests = [p.digest for p in levels[-1]]
        size = -(-size // FANOUT)
    return levels


def _way(levels: list[list[Parent]], place: int) -> Iterable[tuple[Parent, int]]:
    """The parents above a node, each with the slot that leads to it."""
    for level in levels:
        yield level[place // FANOUT], place % FANOUT
        place //= FANOUT


def _subtree(rows: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    rows = rows.sort_by("position")
    digests = [d.encode() for d in rows["digest"].to_pylist()]
    return rows, _parents(digests, rows["size"][0].as_py())


_ABOVE = f"position div {SUBTREE}"
_NODE = "tree long, position long, size long, digest string"


def _raised(nodes: DataFrame) -> DataFrame:
    """The top of each subtree, as the nodes of a tree that is LEVELS lower."""

    def top(rows: pa.Table) -> pa.Table:
        rows, levels = _subtree(rows)
        digest = levels[-1][0].digest.decode() if levels else rows["digest"][0].as_py()
        size = -(-rows["size"][0].as_py() // SUBTREE)
        found = {"tree": rows["tree"][0].as_py(), "position": rows["position"][0].as_py() // SUBTREE, "size": size}
        return pa.Table.from_pylist([{**found, "digest": digest}])

    return nodes.groupBy("tree", F.expr(_ABOVE).alias("above")).applyInArrow(top, _NODE)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their subtrees, up to one node for each tree."""
    found = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        found.append(stored(_raised(found[-1].select("tree", "position", "size", "digest")), "merkle-nodes"))
        size = -(-size // SUBTREE)
    return found


_WAYS = "tree long, position long, subroot string, slots array<int>, runs array<binary>"


def _ways_below(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """The way from each node to the root, given those of the subtrees' tops."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, levels = _subtree(rows)
        top = above.to_pylist()[0]
        found = []
        for row in rows.select(["tree", "position"]).to_pylist():
            own = list(_way(levels, row["position"] % SUBTREE))
            slots, runs = [slot for _, slot in own], [parent.children for parent, _ in own]
            found.append({**row, "subroot": top["subroot"], "slots": slots + top["slots"], "runs": runs + top["runs"]})
        kinds = [("tree", pa.int64()), ("position", pa.int64()), ("subroot", pa.string())]
        kinds += [("slots", pa.list_(pa.int32())), ("runs", pa.list_(pa.binary()))]
        return pa.Table.from_pylist(found, pa.schema(kinds))

    return _with_ways(nodes, ways).applyInArrow(extend, _WAYS)


def _with_ways(nodes: DataFrame, ways: DataFrame):
    return nodes.groupBy("tree", F.expr(_ABOVE).alias("above")).cogroup(ways.groupBy("tree", F.col("position").alias("above")))


@dataclass
class Manifest:
    """``leaves`` are the rows with their places; ``ways`` lead from their subtrees' tops to ``root``."""

    leaves: DataFrame
    ways: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, *, key: str, group: str, digest: Column, changed: Column | None = None) -> Manifest:
    """The trees over ``rows``, a tree for each value of ``group``.

    ``digest`` is a row's own digest and ``changed`` its digest after a change that is to be
    tried, NULL where there is none.  Groups and the rows in them are taken in ascending order of
    ``group`` and ``key``, NULL first; rows that tie on both follow their digests, so equal rows
    are leaves of their own side by side.  A row that is alone in its group is the group's root.
    Without rows there is no root.
    """
    changed = F.lit(None).cast("string") if changed is None else changed
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), digest.alias("digest"), changed.alias("changed"))
    rows = stored(rows, "merkle-rows")
    ordered = dense_number(rows, ["group", "key", "digest"], "place", start=0, rows_per_bucket=ROWS_PER_RANGE)
    ordered = stored(ordered, "merkle-order")
    trees = ordered.groupBy(F.col("group").alias("_group")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = stored(dense_number(trees, ["first"], "tree", start=0), "merkle-trees")
    placed = ordered.join(trees, F.col("group").eqNullSafe(F.col("_group")))
    leaves = placed.select("tree", (F.col("place") - F.col("first")).alias("position"), "size", "key", "digest", "changed")
    leaves = stored(leaves, "merkle-leaves")

    levels = _levels(leaves)
    roots = levels[-1].select("tree", "digest")
    grove = roots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(trees.count()).alias("size"), "digest"
    )
    grove_levels = _levels(grove)
    top = grove_levels[-1].first()
    ways = grove_levels[-1].selectExpr(
        "tree", "position", "'' AS subroot", "CAST(array() AS array<int>) AS slots", "CAST(array() AS array<binary>) AS runs"
    )
    for nodes in reversed(grove_levels[:-1]):
        ways = _ways_below(nodes, ways)
    ways = ways.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "slots", "runs")
    ways = stored(ways.join(roots.withColumnRenamed("digest", "subroot"), "tree"), "merkle-ways")
    for nodes in reversed(levels[1:-1]):
        ways = stored(_ways_below(nodes, ways), "merkle-ways")
    return Manifest(leaves, ways, top.digest if top else None)


def fold_rows(manifest: Manifest) -> DataFrame:
    """What the root would be if one row changed, for every row by itself.

    Returns key, digest, subroot (of the row's group), root, proof_sha256 (of all siblings on
    the way to the root, from the row upwards) and folded_root, which equals root where the
    row has no other digest in ``changed``.
    """
    leaves = manifest.leaves
    names = ["key", "digest", "subroot", "proof_sha256", "folded_root"]

    def fold(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, levels = _subtree(rows)
        top = above.to_pylist()[0]
        upper = [(Parent(run), slot) for run, slot in zip(top["runs"], top["slots"], strict=True)]
        proofs, roots = [], []
        for place, old, new in zip(*(rows[c].to_pylist() for c in ("position", "digest", "changed")), strict=True):
            digest, proof = (new or old).encode(), hashlib.sha256()
            for parent, slot in (*_way(levels, place % SUBTREE), *upper):
                digest = parent.folded(slot, digest)
                proof.update(parent.siblings(slot))
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        found = [pa.array([top["subroot"]] * len(rows)), pa.array(proofs), pa.array(roots)]
        return pa.Table.from_arrays([rows["key"], rows["digest"], *found], names)

    kinds = f"key {leaves.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in names[1:])
    found = _with_ways(leaves, manifest.ways).applyInArrow(fold, kinds)
    return found.withColumn("root", F.lit(manifest.root).cast("string"))
