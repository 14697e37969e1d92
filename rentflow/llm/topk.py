"""Exact search for the largest inner products, with KD-trees per shard.

Space is halved at the median of the widest component: first over a small sample of
all vectors, which gives the shards, then within each shard until leaves are small.
Every shard and leaf has its tight bounding box.  A query cannot score higher in a box
than against its best corner.  The k-th score over the sample is a first bound, and
shards out of its reach never see the query.  In the others it opens leaves from the
most promising one on and stops once its k-th score is out of reach.  No answer depends
on the sample: shards and leaves that could tie are still opened.

Odd input: see ``vectors.usable``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.common import drawn, saved
from rentflow.llm.vectors import matrix, ranked, searched

SCALE = 1024
SAMPLE = 4096
SHARD = 20_000  # rows worked on at a time
FEWEST = 16  # sampled rows of a shard
LEAF = 256

EXACT = 2.0 ** 53  # whole numbers below it are exact in doubles
ROUNDING = 1e-12  # of sums of doubles, generously
NOBODY = np.iinfo(np.int64).max


def halving(vectors: np.ndarray, size: int) -> tuple[int, float] | None:
    """Component and least upper value that halve the rows, or None if they are at most ``size`` or all equal."""
    spread = np.ptp(vectors, axis=0) if len(vectors) > size else np.zeros(1)
    axis = int(spread.argmax())
    if not spread[axis]:
        return None
    values = vectors[:, axis]
    middle = np.median(values)
    return axis, middle if (values < middle).any() else values[values > middle].min()


def leaves(vectors: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each KD-tree leaf; rows that are all equal stay together."""
    done, todo = [], [np.arange(len(vectors))]
    while todo:
        held = todo.pop()
        cut = halving(vectors[held], size)
        if cut is None:
            done.append(held)
            continue
        low = vectors[held, cut[0]] < cut[1]
        todo += [held[low], held[~low]]
    return done


def top_splits(sample: np.ndarray, size: int) -> list[tuple[int, int, float]]:
    """The upper splits of the tree, in order: shard, component and value from which on rows leave it.

    They start in shard 0, and the n-th split (from 1) moves them to shard n.
    """
    splits, todo = [], [(0, np.arange(len(sample)))]
    while todo:
        shard, held = todo.pop()
        cut = halving(sample[held], size)
        if cut is not None:
            splits.append((shard, *cut))
            low = sample[held, cut[0]] < cut[1]
            todo += [(shard, held[low]), (len(splits), held[~low])]
    return splits


def shards(vectors: np.ndarray, splits: list[tuple[int, int, float]]) -> np.ndarray:
    """Shard of each row."""
    found = np.zeros(len(vectors), dtype="int32")
    for new, (shard, axis, value) in enumerate(splits, 1):
        found[(found == shard) & (vectors[:, axis] >= value)] = new
    return found


def best_corners(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Largest product that each query can have within each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def within_reach(queries: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each query and box, whether a row in it could score ``bound``."""
    slack = 2 * ROUNDING * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).max(axis=0))
    return best_corners(queries, low, high) >= (bound - slack)[:, None]


def best_products(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, bound: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (query by place) of the k largest inner products, ties to the smaller id.

    ``own`` is the id each query leaves out and ``bound`` a score that its k-th best
    is known to reach.  Places not filled have the id of ``NOBODY``.
    """
    lowest = -np.inf
    reach_most = float((np.abs(queries).max(initial=0) * np.abs(vectors)).sum(axis=1).max(initial=0))
    slack = reach_most * ROUNDING
    parts = leaves(vectors)
    low = np.array([vectors[p].min(axis=0) for p in parts])
    high = np.array([vectors[p].max(axis=0) for p in parts])
    reach = best_corners(queries, low, high)
    if reach_most >= EXACT:  # doubles would round
        vectors, queries, lowest = vectors.astype("i8"), queries.astype("i8"), np.iinfo(np.int64).min
        reach, bound = reach + slack, bound - slack
    order = np.argsort(-reach, axis=1, kind="stable")
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), NOBODY)
    open_ = np.arange(len(queries))
    for visit in range(len(parts)):
        leaf = order[open_, visit]
        still = reach[open_, leaf] >= np.maximum(scores[open_, -1], bound[open_])
        open_, leaf = open_[still], leaf[still]
        if not len(open_):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.nonzero(np.diff(leaf[by_leaf]))[0] + 1):
            asking, part = open_[group], parts[leaf[group[0]]]
            products = queries[asking] @ vectors[part].T
            products[own[asking][:, None] == ids[part]] = lowest
            last, last_id = scores[asking, -1:], found[asking, -1:]
            better = (products > last) | ((products == last) & (ids[part] < last_id) & (products > lowest))
            for i in np.nonzero(better.any(axis=1))[0]:
                q, new = asking[i], better[i]
                merged, names = np.r_[scores[q], products[i, new]], np.r_[found[q], ids[part][new]]
                best = np.lexsort((-names, merged))[::-1][:k]
                scores[q], found[q] = merged[best], names[best]
    return scores, found


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Each component x as floor(scale * x)."""
    return vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``, itself left out.

    Both hold (vec_id, embedding) with whole-number components.  Scores are exact as long as they
    and the sums on the way fit a long.
    Returns query_id, rank, vec_id and score (long).
    """
    known, step = drawn(vectors, "vec_id", SAMPLE)
    known = known.toPandas()
    if not len(known):
        return ranked(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")), k)
    sample, names = matrix(known["embedding"]), known["vec_id"].to_numpy()
    splits = top_splits(sample, max(SHARD // step, FEWEST))

    @F.pandas_udf("int")
    def shard(embedding: pd.Series) -> pd.Series:
        return pd.Series(shards(matrix(embedding), splits) if len(embedding) else [], dtype="int32")

    filed = vectors.select(shard("embedding").alias("cell"), "vec_id", "embedding")
    boxes = filed.select("cell", F.posexplode("embedding")).groupBy("cell", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high")) \
        .toPandas().pivot(index="cell", columns="pos")  # a row for each component of at most SAMPLE / FEWEST * 2 shards
    cells, low, high = boxes.index.to_numpy(), boxes["low"].to_numpy(), boxes["high"].to_numpy()

    @F.pandas_udf("bound double, cells array<int>")
    def plan(own: pd.Series, embedding: pd.Series) -> pd.DataFrame:
        """A score that the k-th best reaches, and the shards that may hold better ones."""
        if not len(own):
            return pd.DataFrame({"bound": [], "cells": []})
        wanted, bound = matrix(embedding), np.full(len(own), -np.inf)
        if len(names) > k:
            products = wanted @ sample.T
            products[own.to_numpy()[:, None] == names] = -np.inf
            bound = np.partition(products, -k, axis=1)[:, -k]
        return pd.DataFrame({"bound": bound, "cells": [cells[r] for r in within_reach(wanted, bound, low, high)]})

    def search(held: np.ndarray, ids: np.ndarray, asked: pd.DataFrame) -> pd.DataFrame:
        own = asked["query_id"].to_numpy()
        scores, found = best_products(held, ids, matrix(asked["embedding"]), own, asked["bound"].to_numpy(), k)
        filled = found < NOBODY
        return pd.DataFrame({"query_id": np.repeat(own, filled.sum(axis=1)), "vec_id": found[filled],
                             "score": scores[filled].astype("int64")})

    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding", plan("vec_id", "embedding").alias("plan")) \
        .select(F.explode("plan.cells").alias("cell"), "query_id", "embedding", "plan.bound")
    return ranked(searched(filed, saved(asked, "products"), SHARD, search, "long"), k)
