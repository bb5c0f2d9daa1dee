"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest
from salesmart.llm.whitening import principal_components, whiten

VECTORS = "vec_id long, embedding array<double>, n int, ids string, entries double"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in rows], VECTORS).repartition(3)


def test_components_match_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    entries = rng.normal(size=(300, 20)) * np.linspace(3, 1, 20) + rng.normal(size=20)
    rows = [(i, v.tolist()) for i, v in enumerate(entries)] + [(7, entries[7].tolist()), (None, entries[8].tolist())]
    odd = [(900, None), (901, []), (902, [float("nan")] * 20), (903, [None] + [1.0] * 19), (904, [float("inf")] * 20)]
    found = whiten(table(spark, rows + odd), components=8, scale=1024, offset=1000).toPandas()
    fixed = np.floor(1024 * np.array([v for _, v in rows])) + 1000
    n, away = len(fixed), fixed - fixed.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    exact = {i: int(((n * x - fixed.sum(axis=0)) ** 2).sum()) for (i, _), x in zip(rows, fixed, strict=True)}
    assert {i: int(d) for i, d in zip(found["vec_id"].astype(object), found["deviation"], strict=True) if i == i} == {
        i: d for i, d in exact.items() if i is not None
    }
    for k, part in found.groupby("component"):
        expected = away @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        one = part[part["vec_id"] == 3]["whitened"].iloc[0]
        expected = expected * np.sign(one * expected[3])
        assert np.allclose(np.sort(part["whitened"]), np.sort(expected), atol=1e-9)
        assert np.allclose(part["explained"], values[k - 1] / values.sum(), rtol=1e-12)


def test_vectors_in_one_place_and_short_ones(spark):
    found = whiten(table(spark, [(i, [1.0, 2.0]) for i in range(5)])).collect()
    assert len(found) == 10 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in found)
    found = whiten(table(spark, [(i, [float(i), 2.0]) for i in range(5)])).collect()
    assert {r.component for r in found if r.whitened is None} == {2} and {r.component for r in found} == {1, 2}
    assert whiten(table(spark, [(1, None)])).collect() == []
    with pytest.raises(Exception, match="can't be whitened together"):
        whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_deviations_are_exact_beyond_64_bits(spark):
    rows = [(0, [0.0] * 4), (1, [4e9] * 4)]
    found = whiten(table(spark, rows), components=1, scale=1).collect()
    assert {int(r.deviation) for r in found} == {4 * (4 * 10**9) ** 2}


def test_search_space_is_cut_back_on_large_matrices():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    values = np.concatenate([[9, 8.9, 8, 7.5, 7], np.linspace(6, 1, 395)])
    matrix = (turn * values) @ turn.T
    found, vectors = principal_components(lambda x: matrix @ x, 400, 5, most_directions=40)
    assert np.allclose(found, values[:5], rtol=1e-13)
    assert np.abs(np.abs((vectors * turn[:, :5]).sum(axis=0)) - 1).max() < 1e-12
