"""Deduplication of documents, line runs and passages against plain versions of their rules."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import numpy as np
from salesmart.llm.line_runs import drop_repeated_lines
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.repeated_passages import drop_repeated_passages
from salesmart.llm.superminhash import signatures
from salesmart.operators import components


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_are_the_components_of_all_similar_pairs(documents, texts):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in split(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert {i: (len(sets[i]), label[i], label[i] == i) for i in texts} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()
    }
    assert len(set(label.values())) < len(label) - 5


def test_signatures_estimate_similarity_for_small_and_large_sets():
    rng = np.random.default_rng(5)
    for size in (6, 60, 2000):
        errors = []
        for _ in range(100):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[size // 6 :], rng.integers(0, 1 << 63, size // 6, dtype=np.uint64)])
            one, two = signatures(np.concatenate([a, b]), np.array([0, size, 2 * size]), 120)
            errors.append((one == two).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


def test_maximal_line_runs_leave_only_their_first_copy(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        if texts[i] is None:
            expected[i] = None
            continue
        lines = texts[i].split("\n")
        held = [(k, len(split(line))) for k, line in enumerate(lines) if split(line)]
        gone = set()
        for a in range(len(held)):
            for b in range(a + 1, len(held) + 1):
                run = tuple(lines[k] for k, _ in held[a:b])
                if run in seen and sum(n for _, n in held[a:b]) >= 50:
                    gone.update(range(held[a][0], held[b - 1][0] + 1))
                seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents).collect()}
    assert found == expected
    assert sum(found[i] != texts[i] for i in texts) > 5


def test_copied_line_runs_go_up_to_their_last_line(spark):
    # Invented lines, named by their number of words; only the copies' own lines stay.
    def text(*lines: str | int) -> str:
        return "\n".join(n if isinstance(n, str) else " ".join(f"n{n}w{k}" for k in range(n)) for n in lines)

    rows = [(1, text(60, 30, 7, 8, 45)), (2, text(60, 30)), (3, text("own", 30, 7, 8, 45, "end")), (4, text(30, 7, 8))]
    rows += [(5, text(60, 30, 7, "new", 8, 45)), (6, text(7, 8, 45, 60, 30, 7))]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "", 3: "own\nend", 4: rows[3][1], 5: "new", 6: ""}


def test_line_stage_keeps_rows_without_an_id_and_all_texts_of_one_id(spark):
    # Invented texts; the last row's second line repeats the first row's.
    run = " ".join(f"w{k}" for k in range(60))
    rows = [(1, run), (2, "one text"), (2, "another text"), (2, None), (2, " "), (None, run), (None, run), (3, f"own\n{run}")]
    table = [(i, t, len(t or "")) for i, t in [*rows, (4, run)]]
    docs = spark.createDataFrame(table, "doc_id long, text string, n_chars long")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([*rows[:-1], (3, "own")], key=str)


def test_passages_of_twenty_words_leave_only_their_first_copy(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words, gone = split(texts[i]), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in drop_repeated_passages(documents).collect()}
    assert found == expected


def test_empty_tables_give_empty_results(no_documents):
    for operator in (near_duplicates, drop_repeated_lines, drop_repeated_passages):
        assert operator(no_documents).collect() == []


def test_rounds_over_few_links_take_few_tasks(spark, monkeypatch):
    parts = []

    def materialize(df, real=components.materialize):
        parts.append((stored := real(df)).rdd.getNumPartitions())
        return stored

    monkeypatch.setattr(components, "materialize", materialize)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    links = spark.range(15, numPartitions=8).selectExpr("id AS a", "id + 1 AS b")
    assert {tuple(r) for r in components.linked_components(links).collect()} == {(k, 0) for k in range(16)}
    assert len(parts) > 2 and max(parts[1:]) <= 2
    assert components.linked_components(links.where("a < 0")).count() == 0
