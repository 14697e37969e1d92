"""Near-duplicate groups from SimHash fingerprints, found with vantage-point trees.

A text's fingerprint holds the majority bits of its word shingles' hashes.  Equal
fingerprints are merged first, so copies cost nothing further.  A vantage-point
tree over a bounded sample of fingerprints cuts the rest into shards by Hamming
distance.  By the triangle inequality two fingerprints within ``bits`` of each
other lie at most ``bits`` apart in their distance to any vantage point; whatever
lies that close inside a boundary also goes to the shard beyond it.  Every pair
therefore meets in some shard, whatever the sample was.  Each shard is searched
with a tree of its own and returns one link per fingerprint to the smallest member
near it, never all pairs.

Odd input: a NULL text counts as empty and has fingerprint zero; rows that repeat
a doc_id are linked through it; a row without doc_id gets the group of its
fingerprint, or NULL if no row of that fingerprint has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType
from xxhash import xxh64_intdigest

from rentflow.llm.common import drawn, saved
from rentflow.plans.identity import connected_labels

SHINGLE = 3
BITS = 2
SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, which bounds memory for very long texts

SAMPLE = 1 << 18  # fingerprints that may shape the shards
SHARD = 4096  # fingerprints aimed at per shard
LEAF = 256  # fingerprints compared directly


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the hashes have it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, n, last = np.zeros(64, dtype=np.int64), 0, max(len(words) - shingle + 1, 1)
    for at in range(0, last, BLOCK):
        part = words[at:min(at + BLOCK, last) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), grams), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle: int = SHINGLE) -> Column:
    """Fingerprint column of a text column, as a signed 64-bit number."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits, broadcast."""
    return np.bitwise_count(a ^ b)


@dataclass
class VantageTree:
    """Recursive cut of Hamming space into balls and their outsides, with overlap.

    A node holds its vantage point, the radius of the inner side, and for which
    distances points belong to each side; a leaf is its number.
    """

    root: tuple | int
    leaves: int

    @classmethod
    def build(cls, points: np.ndarray, bits: int, leaf: int) -> VantageTree:
        """Cut until at most ``leaf`` of ``points`` share a leaf or no cut parts them."""
        made = 0

        def cut(held: np.ndarray) -> tuple | int:
            nonlocal made
            best = None
            if len(held) > leaf:
                for vantage in held[:: max(len(held) // 12, 1)]:
                    below = np.cumsum(np.bincount(distances(held, vantage), minlength=65))
                    before = np.r_[np.zeros(bits, dtype=below.dtype), below][:65]
                    inner, outer = below, below[-1] - before  # the last distances inside also go outside
                    work = inner.astype(float) ** 2 + outer.astype(float) ** 2
                    radius = int(work.argmin())
                    if max(inner[radius], outer[radius]) < 0.95 * len(held) and (best is None or work[radius] < best[0]):
                        best = work[radius], vantage, radius
            if best is None:
                made += 1
                return made - 1
            _, vantage, radius = best
            far = distances(held, vantage)
            return vantage, radius, cut(held[far <= radius]), cut(held[far > radius - bits])

        root = cut(points)
        return cls(root, made)

    def members(self, points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions in ``points``) for every leaf that a point belongs to or borders on."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, held = todo.pop()
            if isinstance(node, int):
                yield node, held
            elif len(held):
                vantage, radius, inner, outer = node
                far = distances(points[held], vantage)
                todo += [(inner, held[far <= radius]), (outer, held[far > radius - bits])]


def nearest_first(points: np.ndarray, bits: int) -> np.ndarray:
    """For each point the first point of its component, linking points within ``bits``."""
    n, first = len(points), np.arange(len(points))
    while True:
        seen = first.copy()
        for at in range(0, n, 512):
            near = distances(points[at:at + 512, None], points) <= bits
            if near.sum() > near.shape[0]:
                seen[at:at + 512] = np.where(near, first, n).min(axis=1)
        seen = seen[seen]
        if (seen == first).all():
            return first
        first = seen


def shard_links(points: np.ndarray, ids: np.ndarray, bits: int) -> pd.DataFrame:
    """Links (id, key) within one shard: each id to the smallest id near it, and that id to itself."""
    order = np.argsort(ids, kind="stable")
    points, ids, links = points[order], ids[order], []
    for _, held in VantageTree.build(points, bits, LEAF).members(points, bits):
        first = nearest_first(points[held], bits)
        linked = first != np.arange(len(first))
        links.append(np.c_[ids[held[linked]], ids[held[first[linked]]]])
    found = np.unique(np.concatenate(links), axis=0) if links else np.empty((0, 2), dtype=np.int64)
    hubs = np.unique(found[:, 1])
    return pd.DataFrame(np.r_[found, np.c_[hubs, hubs]], columns=["id", "key"])


def groups(documents: DataFrame, bits: int = BITS, shingle: int = SHINGLE) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest doc_id reachable over fingerprints that differ in
    at most ``bits`` bits.
    """
    prints = saved(documents.select("doc_id", fingerprints("text", shingle).alias("fingerprint")), "simhash")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    known = classes.where(F.col("id").isNotNull())
    sample, step = drawn(known, "fingerprint", SAMPLE)
    points = np.sort(sample.select("fingerprint").toPandas()["fingerprint"].to_numpy(dtype="int64").view("u8"))
    tree = VantageTree.build(points, bits, max(SHARD // step, 32))

    @F.pandas_udf(ArrayType(IntegerType()))
    def shards(prints: pd.Series) -> pd.Series:
        values = prints.to_numpy(dtype="int64").view("u8")
        found: list[list[int]] = [[] for _ in values]
        for leaf, held in tree.members(values, bits):
            for i in held:
                found[i].append(leaf)
        return pd.Series(found, dtype=object)

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        return shard_links(shard["fingerprint"].to_numpy(dtype="int64").view("u8"), shard["id"].to_numpy(), bits)

    edges = saved(known.select("id", "fingerprint", F.explode(shards("fingerprint")).alias("shard"))
                  .groupBy("shard").applyInPandas(links, "id long, key long"), "simhash").distinct()
    labels = connected_labels(edges, edges.select("id").distinct())
    components = classes.join(labels, "id", "left").select(
        "fingerprint", F.coalesce("label", "id").alias("component_id"))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, bits: int = BITS, shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with only the document of the smallest doc_id of each group.

    One row stays where a doc_id repeats; rows without a doc_id all stay.
    """
    found = saved(groups(documents, bits, shingle).where(F.col("doc_id").isNotNull()), "simhash")
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).union(once)
