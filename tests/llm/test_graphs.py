"""Near-duplicate vectors against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rentflow.llm import graphs, jobs

SCHEMA = "vec_id long, embedding array<float>, id long, shard string, copies int"


def some_vectors(seed: int) -> dict[int, np.ndarray]:
    """Copies, scaled copies, near copies in groups and chains, and vectors of their own."""
    rng = np.random.default_rng(seed)
    own = rng.normal(size=(1500, 24))
    own[100:300] = own[7]
    own[300:330] = own[8] * np.arange(1, 31)[:, None]
    own[400:700] = own[9] + 0.15 * rng.normal(size=(300, 24))
    for i in range(700, 720):  # a chain, each link near the next only
        own[i] = own[i - 1] + 0.25 * rng.normal(size=24)
    own[800:900] = own[900:1000] + 0.1 * rng.normal(size=(100, 24))
    return dict(enumerate(own.astype("f4")))


def compared(vectors: dict[int, np.ndarray], limit: float) -> dict[int, tuple[int, int]]:
    """Links and component of every vector from all cosines."""
    ids, unit = np.array(list(vectors)), graphs.units(np.stack(list(vectors.values())))
    near = unit @ unit.T >= limit
    label = np.arange(len(ids))
    while True:
        lower = np.where(near, label, len(ids)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    return {int(i): (int(n) - 1, int(ids[at])) for i, n, at in zip(ids, near.sum(axis=1), label, strict=True)}


def test_links_and_groups(spark, folder, monkeypatch):
    monkeypatch.setattr(graphs, "SHARD", 400)
    monkeypatch.setattr(graphs, "QUERIES", 500)
    vectors = some_vectors(3)
    rows = [(i, v.tolist(), 1, "s", 2) for i, v in vectors.items()]
    found = {r["vec_id"]: r for r in jobs.near_duplicate_vectors(spark, folder("embeddings", rows, SCHEMA)).collect()}
    wanted = compared(vectors, graphs.COSINE)
    assert found.keys() == wanted.keys()
    assert all(found[i]["n_links"] <= n for i, (n, _) in wanted.items())
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * sum(n for n, _ in wanted.values())
    assert np.mean([found[i]["component_id"] == group for i, (_, group) in wanted.items()]) >= 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_odd_vectors(spark, folder):
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [math.nan, 1.0]), (5, [None, 1.0]), (6, [math.inf, 1.0]), (7, []),
            (8, [3.0, 0.0]), (9, [3e38, 1e37]), (9, [3e38, 1e37]), (None, [1.0, 0.0]), (10, [-1.0, 0.0]), (11, [1.0]), (12, [1e-40, 0.0])]
    found = jobs.near_duplicate_vectors(spark, folder("embeddings", [(*r, 1, "s", 2) for r in rows], SCHEMA)).collect()
    alone = {i: (0, i, True) for i in (2, 3, 4, 5, 6, 7, 10, 11)}
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == alone | {1: (3, 1, True), 8: (3, 1, False), 9: (3, 1, False), 12: (3, 1, False)}
    assert len(found) == 12


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1, "s", 2)], [(0, None, 1, "s", 2)]])
def test_no_links(spark, folder, rows):
    found = jobs.near_duplicate_vectors(spark, folder("embeddings", rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, True)] * len(rows)
