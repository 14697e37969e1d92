"""Approximate nearest neighbours by cosine, over learned partitions.

On a bounded sample, each vector is linked to its nearest neighbours, and the graph
is cut into equally large parts that keep neighbours together.  A small linear
classifier learns which part a vector belongs to.  It then files every vector of
the table under its most probable part and sends each query to the several most
probable ones, where candidates are ranked by exact cosine.  How many parts a query
needs is measured on the sample, for the wanted recall.

Odd input: see ``vectors.usable``; zero vectors have no direction and are left out too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.common import drawn, saved
from rentflow.llm.vectors import matrix, ranked, searched, usable

SAMPLE = 8192
PARTS = 128  # most parts
LINKS = 10  # neighbours of each sampled vector in the graph
RECALL = 0.97  # wanted on the sample
UNIT = 50_000  # most rows searched at a time
CLOSE = 1e-9  # far above the rounding error of a fast dot product


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, links: int) -> np.ndarray:
    """Numbers of the ``links`` nearest other rows of each row."""
    found = []
    for at in range(0, len(unit), 512):
        near = unit[at:at + 512] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def balanced(votes: np.ndarray) -> np.ndarray:
    """Part of each row: its best-voted part with room left, the most decided rows first."""
    n, parts = votes.shape
    room = np.full(parts, -(-n // parts))
    wishes = np.argsort(-votes, axis=1, kind="stable")
    best = np.take_along_axis(votes, wishes[:, :2], axis=1)
    chosen = np.empty(n, dtype=int)
    for i in np.argsort(best[:, -1] - best[:, 0], kind="stable"):
        chosen[i] = next(p for p in wishes[i] if room[p])
        room[chosen[i]] -= 1
    return chosen


def cut(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Balanced parts of the neighbour graph.

    Parts start around spread-out rows; then rows repeatedly move to where most of
    their neighbours, and rows that count them as neighbours, are.
    """
    own = np.repeat(np.arange(len(unit)), graph.shape[1])
    near = unit @ unit[np.linspace(0, len(unit) - 1, parts).astype(int)].T
    part = balanced(near)
    for _ in range(rounds):
        votes = near / 2  # settles ties
        np.add.at(votes, (own, part[graph.reshape(-1)]), 1.0)
        np.add.at(votes, (graph.reshape(-1), part[own]), 1.0)
        part = balanced(votes)
    return part


@dataclass(frozen=True)
class Router:
    """Linear classifier from a direction to the parts, with the number of parts a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, unit: np.ndarray) -> np.ndarray:
        """Parts of each row, the most probable first."""
        return np.argsort(-(unit @ self.weights), axis=1, kind="stable")


def classifier(unit: np.ndarray, part: np.ndarray, parts: int, steps: int = 80, rate: float = 4.0) -> np.ndarray:
    """Weights of a softmax regression, from the parts' mean directions on."""
    wanted = np.eye(parts)[part]
    weights = 8 * unit.T @ wanted / np.maximum(wanted.sum(axis=0), 1)
    for _ in range(steps):
        chance = unit @ weights
        chance = np.exp(chance - chance.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights += rate * parts / len(unit) * (unit.T @ (wanted - chance))
    return weights


def train(sample: np.ndarray, parts: int, k: int, recall: float = RECALL) -> Router:
    """Router for ``parts`` parts whose queries find ``recall`` of their ``k`` neighbours in the sample."""
    unit = directions(sample)
    if parts < 2 or len(unit) <= max(k, LINKS):
        return Router(np.zeros((unit.shape[1] if unit.ndim > 1 else 0, 1)), 1)
    graph = neighbour_graph(unit, max(k, LINKS))
    weights = classifier(unit, cut(unit, graph, parts), parts)
    order = Router(weights, parts).order(unit)
    place = np.argsort(order, axis=1)  # at which visit a query reaches each part
    nearest = graph[np.arange(len(unit))[:, None], np.argsort(
        -np.einsum("ijk,ik->ij", unit[graph], unit), axis=1)[:, :k]]
    visit = place[np.arange(len(unit))[:, None], order[nearest, 0]]
    return Router(weights, int(np.quantile(visit, recall, method="higher")) + 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, itself left out.

    Both hold (vec_id, embedding) as ``usable`` returns them.  Returns query_id, rank,
    vec_id and score, the cosine in double precision.
    """
    sample, step = drawn(vectors, "vec_id", SAMPLE)
    known = sample.orderBy("vec_id").select("embedding").toPandas()["embedding"]
    if not len(known):
        return ranked(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    rows = len(known) * step
    parts = int(min(max(rows ** 0.5 / 8, 1), PARTS))
    router = train(matrix(known), parts, k, recall)

    def routed(embedding: pd.Series, sizes: np.ndarray | None = None) -> pd.Series:
        """The parts to visit: ``router.visits``, and more where these hold no ``k`` rows besides the query's own."""
        if not len(embedding):
            return pd.Series([], dtype=object)
        order = router.order(directions(matrix(embedding))).astype("int32")
        if sizes is None:
            return pd.Series(order[:, 0])
        visits = np.maximum((sizes[order].cumsum(axis=1) <= k).sum(axis=1) + 1, router.visits)
        return pd.Series([parts[:n] for parts, n in zip(order, visits.tolist(), strict=True)], dtype=object)

    def search(held: np.ndarray, ids: np.ndarray, asked: pd.DataFrame) -> pd.DataFrame:
        wanted, found = matrix(asked["embedding"]), []
        norms, near = np.sqrt(np.square(held).sum(axis=1)), directions(held)
        for at in range(0, len(wanted), 256):
            scores = directions(wanted[at:at + 256]) @ near.T
            for query, own, score in zip(wanted[at:], asked["query_id"].to_numpy()[at:], scores, strict=False):
                score[ids == own] = -np.inf
                least = np.partition(score, -k)[-k] if len(score) > k else -2.0
                close = np.nonzero(score >= max(least - CLOSE, -2.0))[0]
                exact = (held[close] * query).sum(axis=1) / (norms[close] * np.sqrt(np.square(query).sum()))
                best = np.lexsort((ids[close], -exact))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[close[best]], "score": exact[best]}))
        return pd.concat(found)

    filed = saved(vectors.select(F.pandas_udf(lambda e: routed(e), "int")("embedding").alias("cell"), "vec_id", "embedding"), "neighbours")
    sizes = np.zeros(router.weights.shape[1], dtype=np.int64)
    for cell, count in filed.groupBy("cell").count().collect():  # one row for each of at most PARTS parts
        sizes[cell] = count
    asked = queries.select(F.explode(F.pandas_udf(lambda e: routed(e, sizes), "array<int>")("embedding")).alias("cell"),
                           F.col("vec_id").alias("query_id"), "embedding")
    return ranked(searched(filed, saved(asked, "neighbours"), min(UNIT, -(-rows // parts)), search, "double"), k)


def with_direction(vectors: DataFrame) -> DataFrame:
    """``usable`` vectors other than zero, written once."""
    return saved(usable(vectors).where(F.exists("embedding", lambda x: x != 0)), "neighbours")
