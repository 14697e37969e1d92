"""Prefix trie of conversations, built by truncation from the longest ones up.

Conversations that begin with the same turns share the work of a language model on them.
Every distinct beginning is a node of a trie.  Nodes are made from the deepest up: at each
depth, conversations that end there join the nodes that survived from below, equal ones
merge, and each node then loses its last turn and goes on to the next depth.  Sizes of
subtrees are passed on by the way, so one pass makes and measures all nodes.

Conversations are range-sorted by their turns and cut into ranges of bounded size, each
peeled by a task of its own; one very common beginning is thus spread over many tasks.  A
node can reach beyond its range only if the first or last conversation of the range begins
with it.  Such open nodes are few (two paths a range): they are summed over ranges and
peeled once more.

Odd input: turns without a number come first, and equal numbers are ordered by content; a
NULL role or text is empty; rows without conv_id are left out; no conversations give no nodes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentflow.llm.common import saved
from rentflow.llm.mixing import WORD

TURNS = 500_000  # turns peeled by one task
DIGEST = 16  # bytes that stand for a turn or a beginning

# A node of one range; ``key`` and ``ends`` are given for open nodes, ``parent`` for those whose parent is open.
NODE = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("parent_conv_id", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("words", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends", pa.list_(pa.int64())), ("ends_sha256", pa.string())])
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
ROWS = 20_000  # nodes returned at a time


@dataclass(slots=True)
class Node:
    """A beginning and what is known of its subtree so far."""

    keys: list[bytes]  # of the beginning's own beginnings, by depth
    words: list[int]  # of its turns
    conv_id: int
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)

    def take(self, child: Node, whole: bool) -> None:
        """Add a child's conversations and, if the child is whole, its subtree."""
        self.conv_id = min(self.conv_id, child.conv_id)
        self.convs += child.convs
        if whole:
            self.children += 1
            self.leaves += child.leaves
            self.saved += child.saved


def beginnings(turns: bytes) -> list[bytes]:
    """A key for each beginning of a conversation, from the empty one on."""
    keys = [b""]
    for at in range(0, len(turns), DIGEST):
        keys.append(blake2b(keys[-1] + turns[at:at + DIGEST], digest_size=DIGEST).digest())
    return keys


def digest_of(ids: Iterable[int]) -> str:
    """SHA-256 of decimal numbers with commas between them."""
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def peeled(conversations: list[tuple[int, bytes, list[int]]]) -> Iterator[tuple]:
    """Rows of ``NODE`` for one range of conversations (conv_id, turns, words of each turn), deepest first."""
    edges = {key for _, turns, _ in (min(conversations, key=lambda c: c[1]), max(conversations, key=lambda c: c[1]))
             for key in beginnings(turns)}
    ending = defaultdict(list)
    for conversation in conversations:
        ending[len(conversation[2])].append(conversation)
    level: dict[bytes, Node] = {}
    below: list[tuple[bytes, Node]] = []
    for depth in range(max(ending), -1, -1):
        for conv_id, turns, words in ending.pop(depth, ()):
            keys = beginnings(turns)
            node = level.setdefault(keys[-1], Node(keys, words, conv_id))
            node.conv_id = min(node.conv_id, conv_id)
            node.convs += 1
            node.ends.append(conv_id)
        yield from (row(key, child, depth + 1, level, edges) for key, child in below)
        above: dict[bytes, Node] = {}
        for key, node in level.items():
            node.ends.sort()
            if key not in edges:
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * node.words[depth - 1]
            if depth:
                above.setdefault(node.keys[depth - 1], Node(node.keys, node.words, node.conv_id)).take(node, key not in edges)
        below, level = list(level.items()), above
    yield from (row(key, root, 0, {}, edges) for key, root in below)


def row(key: bytes, node: Node, depth: int, parents: dict[bytes, Node], edges: set[bytes]) -> tuple:
    """One row of ``NODE``; an open parent is named by key, since its smallest conversation may be elsewhere."""
    parent, whole = node.keys[depth - 1] if depth else None, key not in edges
    return (key if not whole else None, parent if parent in edges else None,
            parents[parent].conv_id if depth and parent not in edges else None, depth, node.conv_id, node.convs,
            node.words[depth - 1] if depth else 0, node.children, node.leaves, node.saved,
            None if whole else node.ends, digest_of(node.ends) if whole else None)


def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``peeled`` for the rows of a task."""
    rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
    held = []
    for node in peeled(rows) if rows else ():
        held.append(node)
        if len(held) == ROWS:
            yield as_batch(held)
            held = []
    if held:
        yield as_batch(held)


def as_batch(nodes: list[tuple]) -> pa.RecordBatch:
    """Rows of ``NODE``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(zip(*nodes, strict=True), NODE, strict=True)], schema=NODE)


def rolled_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Open nodes, summed over ranges, with the subtrees of open children added."""
    nodes = nodes.sort_values("depth", ascending=False)
    totals = {row.key: [row.n_children, row.n_leaves, row.saved_tokens] for row in nodes.itertuples()}
    convs = dict(zip(nodes["key"], nodes["conv_id"], strict=True))
    for row in nodes.itertuples():
        own = totals[row.key]
        own[1] = own[1] or 1
        own[2] += (row.n_convs - 1) * row.words
        if row.depth:
            parent = totals[row.parent]
            parent[0] += 1
            parent[1] += own[1]
            parent[2] += own[2]
    nodes[["n_children", "n_leaves", "saved_tokens"]] = [totals[key] for key in nodes["key"]]
    nodes["parent_conv_id"] = nodes["parent"].map(convs).astype("Int64")
    return nodes[["key", *FIGURES]]


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) of lists of ids sorted by key and first id; one list is held at a time."""
    key, state = None, sha256()
    for batch in batches:
        done = []
        for of, ends in zip(batch["key"].to_pylist(), batch["ends"], strict=True):
            text = ",".join(map(str, ends.as_py())).encode()
            if of == key:
                state.update(b"," + text)
                continue
            if key is not None:
                done.append((key, state.hexdigest()))
            key, state = of, sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())],
                                         names=["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def turn_digest() -> Column:
    """Hexadecimal digits of ``DIGEST`` bytes that stand for a turn's role and text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, words): per conversation the digests of its turns in a row, and the words of each."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    listed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct("turn", turn_digest().alias("digest"), words.alias("words")).alias("one")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return listed.select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("turns"), F.col("all.words").alias("words"))


def trie(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie of conversations given as rows (conv_id, turn, role, text).

    ``silent`` names further conversations (conv_id) that have no turns.  Per node: ``conv_id``,
    the smallest that begins with it, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens`` (words of the subtree that later conversations
    need not read again) and ``ends_sha256``, a digest of the conversations that end there.
    """
    spark, listed = turns.sparkSession, in_order(turns)
    if silent is not None:
        listed = listed.unionByName(silent.select(
            F.col("conv_id").cast("long"), F.lit(b"").alias("turns"), F.array().cast("array<long>").alias("words")))
    listed = saved(listed, "trie")
    size = listed.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = max(size // TURNS + 1, spark.sparkContext.defaultParallelism)
    nodes = saved(listed.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(peel, from_arrow_schema(NODE)), "trie")
    parts = nodes.where(F.col("key").isNotNull())
    summed = parts.groupBy("key").agg(
        *[F.first(name).alias(name) for name in ("parent", "depth", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    figures = ", ".join(f"{name} long" for name in FIGURES)
    ends = parts.where(F.size("ends") > 0).select("key", "ends").repartition("key") \
        .sortWithinPartitions("key", F.get("ends", F.lit(0))).mapInArrow(digests, "key binary, ends_sha256 string")
    shared = saved(summed.groupBy().applyInPandas(rolled_up, f"key binary, {figures}").join(ends, "key", "left"), "trie")
    parents = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("open_parent"))
    inner = nodes.where(F.col("key").isNull()).join(parents, "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent"))
    return inner.select(*FIGURES, "ends_sha256").unionByName(
        shared.select(*FIGURES, F.coalesce("ends_sha256", F.lit(digest_of([]))).alias("ends_sha256")))
