"""Embedding links against all pairs' cosines, with clusters, hot groups and odd vectors."""

from __future__ import annotations

import numpy as np

from lakeprep.llm import embeddings


def brute(vectors, least=0.9):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    root = np.arange(len(ids))
    for _ in ids:
        root = np.array([root[row].min() for row in near])
    return {i: (int(near[k].sum()) - 1, ids[root[k]]) for k, i in enumerate(ids)}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 30)
    monkeypatch.setattr(embeddings, "BLOCK_TILES", 3)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [centres[i % 12] + rng.normal(size=8) * rng.choice([0.05, 0.3, 0.6]) for i in range(400)]
    rows += [centres[0] * 3.0] * 150
    vectors = {i * 3: r.tolist() for i, r in enumerate(rows)}
    odd = [(5001, None), (5002, []), (5003, [0.0] * 8), (5004, [1.0, None] * 4), (5005, [float("nan")] * 8)]
    odd += [(5006, [float("inf")] * 8), (5007, [1.0, 0.0]), (5008, [2.0, 0.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_embeddings(table).collect()}
    want = brute(vectors) | {i: (0, i) for i in range(5001, 5007)} | {5007: (1, 5007), 5008: (1, 5007)}
    assert got == want


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embeddings.near_embeddings(table).collect()] == [(1, 0, 1, True)]
    assert embeddings.near_embeddings(table.limit(0)).count() == 0
