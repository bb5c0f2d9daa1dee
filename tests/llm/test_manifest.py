"""The Merkle manifest against a plain recursive version of its rules."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from salesmart.llm.merkle import build_manifest, fold_rows, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def expected_rows(rows: list[tuple]) -> list[tuple]:
    """Rows are (key, group, text, changed text)."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    held = {g: [r for r in rows if r[1] == g] for g in groups}
    for g in groups:
        held[g].sort(key=lambda r: (r[0] is not None, r[0], leaf(*r[:3])))
    trees = {g: levels_over([leaf(*r[:3]) for r in held[g]]) for g in groups}
    top = levels_over([trees[g][-1][0] for g in groups])
    found = []
    for n, g in enumerate(groups):
        for k, row in enumerate(held[g]):
            folded, siblings = leaf(*row[:2], row[3] or row[2]), []
            for tree, place in ((trees[g], k), (top, n)):
                for level in tree[:-1]:
                    run, slot = level[place // 8 * 8 :][:8], place % 8
                    siblings += run[:slot] + run[slot + 1 :]
                    folded = digest(*run[:slot], folded, *run[slot + 1 :])
                    place //= 8
            found.append((row[0], trees[g][0][k], trees[g][-1][0], digest(*siblings), folded, top[-1][0]))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 1, None: 9, "é": 65, "": 2}, {"a": 4097, "b": 3}])
def test_digests_match_a_plain_tree(spark, sizes):
    rows = [(k, g, f"text {k % 50}" if k % 7 else None, "other" if k % 3 == 0 else None) for g, n in sizes.items() for k in range(n)]
    rows.append((None, "a", "no key", None))
    rows += [rows[0], (0, "a", "a second row of this key", "other")]
    table = spark.createDataFrame(rows, "place long, tree string, text string, changed string").repartition(5)
    same = [F.col("place"), F.col("tree")]
    manifest = build_manifest(
        table,
        key="place",
        group="tree",
        digest=row_digest([*same, F.col("text")]),
        changed=F.when(F.col("changed").isNotNull(), row_digest([*same, F.col("changed")])),
    )
    found = fold_rows(manifest).select("key", "digest", "subroot", "proof_sha256", "folded_root", "root").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_rows(rows), key=str)


def test_no_rows_have_no_root(no_documents):
    manifest = build_manifest(no_documents, key="doc_id", group="source", digest=row_digest([F.col("text")]))
    assert manifest.root is None and fold_rows(manifest).collect() == []
