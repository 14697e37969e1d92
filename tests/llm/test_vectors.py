"""Both vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rentflow.llm import jobs, neighbours, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, unit int, cell string"


def table(points: np.ndarray, odd: bool = True) -> list[tuple]:
    """Rows with clashing extra columns; odd ones sit at ids that are queries."""
    rows = [(i, p, 1, "c") for i, p in enumerate(points.astype("float32").tolist())]
    if odd:
        d = points.shape[1]
        rows[100] = (100, None, 1, "c")
        rows[200] = (200, [math.nan, *[1.0] * (d - 1)], 1, "c")
        rows[300] = (300, [None, *[1.0] * (d - 1)], None, None)
        rows[400] = (400, [math.inf, *[1.0] * (d - 1)], 1, "c")
        rows += [rows[150], (None, [1.0] * d, 1, "c"), (9000, [], 1, "c")]
    return rows


def clustered(n: int, d: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, d))[rng.integers(0, 40, n)] + 0.3 * rng.normal(size=(n, d))
    points[n // 2: n // 2 + n // 4] = points[7]  # a quarter of all vectors is the same
    return points


def usable(rows: list[tuple]) -> dict[int, list[float]]:
    return {i: e for i, e, *_ in rows if i is not None and e and all(x is not None and math.isfinite(x) for x in e)}


def test_inner_products_equal_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 300)
    monkeypatch.setattr(vectors, "QUERIES", 7)
    rows = table(clustered(2000, 12, 1))
    found = jobs.largest_inner_products(spark, folder("embeddings", rows, SCHEMA)).collect()
    whole = {i: [math.floor(1024 * x) for x in e] for i, e in usable(rows).items()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(map(int.__mul__, whole[q], e)), i) for i, e in whole.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_neighbours(spark, folder, monkeypatch):
    """Recall against brute force, exact scores, ranks and ties."""
    monkeypatch.setattr(neighbours, "UNIT", 400)
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    rows = table(clustered(4000, 16, 2))
    rows[250] = (250, [0.0] * 16, 1, "c")
    found = jobs.nearest_vectors(spark, folder("embeddings", rows, SCHEMA)).collect()
    held = {i: np.array(e, dtype=float) for i, e in usable(rows).items() if any(e)}
    queries = [i for i in held if i % 50 == 0]
    hits = 0
    for q in queries:
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        cosine = {i: float(e @ held[q] / np.linalg.norm(e) / np.linalg.norm(held[q])) for i, e in held.items() if i != q}
        assert all(r["score"] == pytest.approx(cosine[r["vec_id"]], abs=1e-12) for r in mine)
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        fifth = sorted(cosine.values())[-5]
        hits += sum(r["score"] >= fifth - 1e-12 for r in mine)
    assert {r["query_id"] for r in found} == set(queries)
    assert hits / len(queries) / 5 >= 0.9


@pytest.mark.parametrize("job", [jobs.nearest_vectors, jobs.largest_inner_products])
@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1, "c")], [(0, None, 1, "c"), (50, None, 1, "c")]])
def test_nothing_to_find(spark, folder, job, rows):
    assert job(spark, folder("embeddings", rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("job", [jobs.nearest_vectors, jobs.largest_inner_products])
def test_few_candidates(spark, folder, job):
    rows = [(0, [1.0, 0.0], 1, "c"), (3, [0.5, 0.5], 1, "c"), (2, [0.5, 0.5], 1, "c"), (7, [-1.0, 0.0], 1, "c")]
    found = job(spark, folder("embeddings", rows, SCHEMA)).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2), (2, 3), (3, 7)]


def test_large_components_have_exact_scores(spark, folder):
    rng = np.random.default_rng(5)
    rows = [(i, (1e5 + rng.normal(size=64)).tolist(), 1, "c") for i in range(0, 600, 3)]
    found = jobs.largest_inner_products(spark, folder("embeddings", rows, SCHEMA.replace("float", "double"))).collect()
    whole = {i: [math.floor(1024 * x) for x in e] for i, e, *_ in rows}
    for r in found:
        assert r["score"] == sum(map(int.__mul__, whole[r["query_id"]], whole[r["vec_id"]]))
        assert r["score"] > 2 ** 53
    best = {q: sorted(-sum(map(int.__mul__, whole[q], e)) for i, e in whole.items() if i != q)[:10] for q in (0, 300)}
    assert {q: [-r["score"] for r in found if r["query_id"] == q] for q in best} == best


def test_every_query_gets_its_neighbours(spark, folder, monkeypatch):
    """Parts of very uneven size: a few rows lie far from a crowd."""
    monkeypatch.setattr(neighbours, "SAMPLE", 800)
    rng = np.random.default_rng(6)
    points = np.abs(rng.normal(size=(8000, 8))) * 0.02 + np.eye(8)[0]
    points[::400] = rng.normal(size=(20, 8))
    rows = [(i * 25, p, 1, "c") for i, p in enumerate(points.astype("float32").tolist())]
    found = jobs.nearest_vectors(spark, folder("embeddings", rows, SCHEMA)).groupBy("query_id").count().collect()
    assert len(found) == 4000 and {r["count"] for r in found} == {5}


def test_shards_out_of_reach_are_skipped(spark, folder, monkeypatch):
    """Far-apart clusters: queries go to few shards, and every answer is still exact."""
    monkeypatch.setattr(topk, "SHARD", 250)
    rng = np.random.default_rng(7)
    points = 10 * rng.choice([-1, 1], size=(3000, 8)) + rng.normal(size=(3000, 8))
    splits = topk.top_splits(points, 250)
    shard = topk.shards(points, splits)
    assert len(splits) >= 8 and np.bincount(shard).max() <= 250
    low, high = (np.array([f(points[shard == i], axis=0) for i in range(len(splits) + 1)]) for f in (np.min, np.max))
    products = points[::100] @ points.T
    tenth = np.sort(products, axis=1)[:, -10]
    reach = topk.within_reach(points[::100], tenth, low, high)
    assert reach.mean() < 0.5
    assert all(reach[q, shard[products[q] >= tenth[q]]].all() for q in range(30))

    asked = []
    plain = topk.searched
    monkeypatch.setattr(topk, "searched", lambda rows, queries, *rest: asked.append(queries.count()) or plain(rows, queries, *rest))
    rows = [(i, p, 1, "c") for i, p in enumerate(points.tolist())]
    found = jobs.largest_inner_products(spark, folder("embeddings", rows, SCHEMA.replace("float", "double"))).collect()
    assert asked[0] < 30 * (len(splits) + 1) / 2
    whole = np.floor(1024 * points).astype("int64")
    for q in range(0, 3000, 100):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:10]
        assert sorted((-r["score"], r["vec_id"]) for r in found if r["query_id"] == q) == best
