"""Near-duplicate vectors, found with hierarchical navigable small-world graphs.

Equal vectors are merged first.  The others are dealt over shards of bounded size, and
each shard gets a graph: every vector is linked with near ones in different directions,
and a sixteenth of each layer forms the layer above.  A query walks down from the top and
keeps a beam of the nearest vectors seen.  Before a shard answers, its beam is audited: it
is widened until walks find nearly all that a full comparison finds, for probes made just
inside the limit.  Where a whole beam lies within the limit, that query's beam is widened
further.  Every vector queries every shard, cosines are checked in double precision, and
linked vectors are united.  A task returns one link per vector, never pairs.

Odd input: vectors that are NULL, empty, zero or hold a NULL or non-finite component link
with nothing, nor do those of another length than most; rows without vec_id are left out,
and of rows that repeat one the smallest vector counts.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.common import saved
from rentflow.llm.vectors import usable
from rentflow.plans.identity import connected_labels

COSINE = 0.95
SHARD = 16_384  # vectors per graph
QUERIES = 10_000  # vectors that query a graph in one task
SMALLER = 16  # times that a layer is smaller than the one below

LINKS = 24  # per vector and layer
BUILD_WIDTH = 48  # beam when a vector is put into a graph
BATCH = 512  # vectors put in, or walking, together
WIDTH = 24  # beam tried first
AHEAD = 4  # places of a beam visited at a time, or an eighth of a wide one

PROBES = 256
RECALL = 0.95
ROUNDING = 1e-4  # of cosines in single precision, generously


def units(vectors: np.ndarray, kind: str = "f8") -> np.ndarray:
    """``vectors`` brought to length 1."""
    whole = vectors.astype("f8")
    whole /= np.abs(whole).max(axis=1, keepdims=True)
    return (whole / np.linalg.norm(whole, axis=1, keepdims=True)).astype(kind)


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and cosines, falling, of the ``width`` points nearest to each query that a walk finds.

    ``start`` holds distinct points for each query.  Free places have number -1.
    """
    count, none = len(queries), len(links)  # the row after the last has no links
    links = np.concatenate([links, np.full((1, links.shape[1]), -1, dtype=links.dtype)])
    found, cosines = np.full((count, width), -1), np.full((count, width), -np.inf, dtype="f4")
    seen = np.zeros((count, none + 1), dtype=bool)
    seen[:, none] = True
    rows, beam, scores, fresh = np.arange(count), found, cosines, np.zeros((count, width), dtype=bool)
    steps = [start]
    while True:
        reached = [np.full(step.shape, -np.inf, dtype="f4") for step in steps]
        for step, cosine in zip(steps, reached, strict=True):
            row, place = np.nonzero(~seen[rows[:, None], step])
            point = step[row, place]
            seen[rows[row], point] = True
            cosine[row, place] = np.einsum("ij,ij->i", points[point], queries[rows[row]])
        reached, beam = np.concatenate([scores, *reached], axis=1), np.concatenate([beam, *steps], axis=1)
        fresh = np.concatenate([fresh, np.ones((len(rows), beam.shape[1] - width), dtype=bool)], axis=1)
        best = np.argpartition(-reached, width - 1, axis=1)[:, :width]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(reached, best, 1), axis=1), 1)
        scores = np.take_along_axis(reached, best, 1)
        beam = np.where(scores > -np.inf, np.take_along_axis(beam, best, 1), -1)
        fresh = np.take_along_axis(fresh, best, 1) & (beam >= 0)
        going = fresh.any(axis=1)
        found[rows[~going]], cosines[rows[~going]] = beam[~going], scores[~going]
        if not going.any():
            return found, cosines
        rows, beam, scores, fresh = rows[going], beam[going], scores[going], fresh[going]
        ahead = min(max(AHEAD, width // 8), width)
        places = np.partition(np.where(fresh, np.arange(width), width), ahead - 1, axis=1)[:, :ahead]
        nodes = np.take_along_axis(np.c_[beam, np.full(len(rows), none)], places, 1)
        fresh = np.c_[fresh, fresh[:, :1]]
        np.put_along_axis(fresh, places, False, 1)
        fresh = fresh[:, :width]
        steps = list(links[nodes].transpose(1, 0, 2))


def spread(points: np.ndarray, near: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """``LINKS`` of each row's points ``near``, given by falling cosine.

    First come points that are nearer to the row's own than to any taken before them,
    so that links lead in different directions; the nearest others fill the rest.
    """
    vectors = points[near]
    between = vectors @ vectors.transpose(0, 2, 1)
    taken = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        taken[:, i] = (near[:, i] >= 0) & ~((between[:, i] > cosines[:, i:i + 1]) & taken).any(axis=1)
    rank = np.where(near < 0, 2, np.where(taken, 0, 1)) * near.shape[1] + np.arange(near.shape[1])
    return np.take_along_axis(near, np.argsort(rank, axis=1)[:, :LINKS], 1)


def nearest_first(near: np.ndarray, cosines: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` of each row by falling cosine; a point named twice counts once."""
    order = np.argsort(near, axis=1, kind="stable")
    ordered = np.take_along_axis(near, order, 1)
    again = np.zeros(near.shape, dtype=bool)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    cosines = np.where(again | (near < 0), -np.inf, cosines)
    best = np.argsort(-cosines, axis=1)[:, :most]
    cosines = np.take_along_axis(cosines, best, 1)
    return np.where(cosines > -np.inf, np.take_along_axis(near, best, 1), -1), cosines


@dataclass
class Graph:
    """Vectors of one shard and the links of each layer, top layer first; a layer holds the first vectors."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]
    width: int = WIDTH

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, limit: float) -> Graph:
        """A graph whose beam has passed its audit for cosines of at least ``limit``."""
        graph, points = cls(ids, copies, vectors, []), units(vectors, "f4")
        sizes = [len(ids)]
        while sizes[-1] > 2 * SMALLER:
            sizes.append(sizes[-1] // SMALLER)
        for size in reversed(sizes):
            graph.layers.append(np.full((size, LINKS), -1, dtype="i4"))
            done = 0
            while done < size:
                done = graph.put_in(points, done, min(size, done + BATCH if done else max(BATCH, *map(len, graph.layers[:-1]), 1)))
        graph.audit(points, limit)
        return graph

    def put_in(self, points: np.ndarray, start: int, end: int) -> int:
        """Link the vectors from ``start`` to ``end`` in the lowest layer so far, with earlier ones and each other."""
        links, new = self.layers[-1], np.arange(start, end)
        cosines = points[new] @ points[new].T
        np.fill_diagonal(cosines, -np.inf)
        near = np.broadcast_to(new, cosines.shape)
        if start:
            found, more = self.nearest(points, points[new], BUILD_WIDTH, links[:start])
            near, cosines = np.c_[near, found], np.c_[cosines, more]
        near, cosines = nearest_first(near, cosines, BUILD_WIDTH)
        links[new, :min(LINKS, near.shape[1])] = spread(points, near, cosines)
        row, place = np.nonzero(links[new] >= 0)
        target, source = links[new[row], place], new[row]
        cosine = np.einsum("ij,ij->i", points[target], points[source])
        order = np.lexsort((-cosine, target))
        target, source = target[order], source[order]
        turn = np.arange(len(target)) - np.searchsorted(target, target)
        target, source, turn = target[turn < LINKS], source[turn < LINKS], turn[turn < LINKS]
        linked, at = np.unique(target, return_inverse=True)
        back = np.full((len(linked), LINKS), -1)
        back[at, turn] = source
        for first in range(0, len(linked), BATCH):
            some = slice(first, first + BATCH)
            near = np.c_[links[linked[some]], back[some]]
            cosines = np.einsum("ijk,ik->ij", points[near], points[linked[some]])
            links[linked[some]] = spread(points, *nearest_first(near, cosines, 2 * LINKS))
        return end

    def nearest(self, points: np.ndarray, queries: np.ndarray, width: int, lowest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``walk`` from the top layer down; the beam is ``width`` wide in the ``lowest`` layer."""
        lowest = self.layers[-1] if lowest is None else lowest
        start = np.broadcast_to(np.arange(min(len(self.layers[0]), len(lowest))), (len(queries), min(len(self.layers[0]), len(lowest))))
        for links in self.layers[:-1]:
            start = walk(points, links, queries, start, min(AHEAD, len(links)))[0]
        return walk(points, lowest, queries, start, width)

    def audit(self, points: np.ndarray, limit: float) -> None:
        """Widen the beam until walks from made-up probes find the points that these were made near, just within ``limit``."""
        chance = np.random.default_rng(len(points))
        near = chance.choice(len(points), min(PROBES, len(points)), replace=False)
        aside = chance.normal(size=(len(near), points.shape[1])).astype("f4")
        aside -= (aside * points[near]).sum(axis=1, keepdims=True) * points[near]
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        inside = min(limit + ROUNDING, 1.0)
        probes = inside * points[near] + np.float32((1 - inside ** 2) ** 0.5) * aside
        while self.width < len(points):
            found = self.nearest(points, probes, self.width)[0]
            if (found == near[:, None]).any(axis=1).mean() >= RECALL:
                return
            self.width *= 2


    def within(self, points: np.ndarray, queries: np.ndarray, limit: float):
        """(query numbers, points, cosines) found within ``limit``; a beam that lies within it whole is widened."""
        for first in range(0, len(queries), BATCH):
            asking, width = np.arange(first, min(first + BATCH, len(queries))), self.width
            while len(asking):
                found, cosines = self.nearest(points, queries[asking], min(width, len(points)))
                full = (cosines[:, -1] >= limit - ROUNDING) & (width < len(points))
                yield asking[~full], found[~full], cosines[~full]
                asking, width = asking[full], 4 * width


def linked(graph: Graph, ids: np.ndarray, vectors: np.ndarray, limit: float) -> pd.DataFrame:
    """Per vector of a shard or its queries that links with another: ``id``, ``key`` shared by what it links with, ``links``."""
    points, exact, asked = units(graph.vectors, "f4"), units(graph.vectors), units(vectors)
    label, touched = np.arange(len(points)), np.zeros(len(points), dtype=bool)
    hubs, askers, counts = [], [], []
    for rows, near, cosines in graph.within(points, asked.astype("f4"), limit):
        row, place = np.nonzero(cosines >= limit - ROUNDING)
        query, point = rows[row], near[row, place]
        good = np.einsum("ij,ij->i", asked[query], exact[point]) >= limit
        good &= ids[query] != graph.ids[point]
        query, point = query[good], point[good]
        starts = np.nonzero(np.diff(query, prepend=-1))[0]
        for q, points_near in zip(query[starts], np.split(point, starts[1:]), strict=False):
            labels = np.unique(label[points_near])
            for other in labels[1:]:
                label[label == other] = labels[0]
            touched[points_near] = True
            askers.append(ids[q])
            hubs.append(points_near[0])
            counts.append(int(graph.copies[points_near].sum()))
    held = np.nonzero(touched)[0]
    return pd.DataFrame({
        "id": np.r_[np.array(askers, dtype="i8"), graph.ids[held]],
        "key": graph.ids[np.r_[label[np.array(hubs, dtype="i8")], label[held]]],
        "links": np.r_[np.array(counts, dtype="i8"), np.zeros(len(held), dtype="i8")]})


def groups(vectors: DataFrame, limit: float = COSINE) -> DataFrame:
    """Per vec_id of ``vectors`` (vec_id, embedding): ``n_links`` and ``component_id``.

    Vectors link if their cosine is at least ``limit``.  The component is the smallest
    vec_id reachable over links.
    """
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    known = saved(usable(vectors, element).where(F.exists("embedding", lambda x: x != 0)), "graphs")
    classes = saved(known.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "graphs")
    size = classes.count()
    shards, blocks = size // SHARD + 1, size // QUERIES + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graph = Graph.build(rows["id"].to_numpy(), rows["copies"].to_numpy(), np.stack(rows["embedding"]), limit)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "graph": [pickle.dumps(graph)]})

    def search(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(graphs) or not len(queries):
            return pd.DataFrame({"id": [], "key": [], "links": []})
        return linked(pickle.loads(graphs["graph"].iloc[0]), queries["id"].to_numpy(), np.stack(queries["embedding"]), limit)

    def one_of(count: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    graphs = saved(classes.withColumn("shard", one_of(shards, 0)).groupBy("shard").applyInPandas(build, "shard int, graph binary"), "graphs")
    asked = classes.select("id", "embedding", one_of(blocks, 1).alias("block"), every(shards).alias("shard"))
    found = saved(graphs.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
                  .applyInPandas(search, "id long, key long, links long"), "graphs")
    labels = connected_labels(found.select("id", "key").distinct(), found.select("id").distinct())
    measured = classes.select("id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(labels, "id", "left").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                           F.coalesce("label", "id").alias("component_id"))
    repeated = classes.where("copies > 1").select("embedding", "id")
    members = known.join(repeated, "embedding", "left").select("vec_id", F.coalesce("id", "vec_id").alias("id"))
    placed = members.join(measured, "id").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").where(F.col("vec_id").isNotNull()).distinct().join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
