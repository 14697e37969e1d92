"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from rentflow.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, words long, key string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, each measured from its members."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def saved(node: tuple) -> int:
        return (len(members[node]) - 1) * len((node[-1][1] if node else "").split())

    nodes = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(m[:len(other)] == other and len(m) > len(other) for m in below) for other in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        nodes.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves,
                   sum(map(saved, below)), sha256(ends.encode()).hexdigest()))
    return nodes


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, i, role, text, 1, "k", 2) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats; half begin alike and a quarter are equal."""
    rng = random.Random(seed)
    common = [("user", "hello there"), ("assistant", "hi"), ("user", "one two three")]
    chats = {}
    for c in range(n):
        own = [(rng.choice(["user", "assistant"]), " ".join(rng.choices("abc", k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 5))]
        chats[c * 7 % 1000] = common if c % 4 == 0 else common[:rng.randint(0, 3)] + own if c % 2 else own
    return chats


@pytest.mark.parametrize("turns", [20, 500_000])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, turns):
    monkeypatch.setattr(prefixes, "TURNS", turns)
    chats = made_up(turns, 160)
    silent = spark.createDataFrame([(c, "x") for c, own in chats.items() if not own], "conv_id long, turn string")
    found = prefixes.trie(spark.createDataFrame(rows_of(chats), SCHEMA), silent)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_trie(chats)


def test_odd_rows(spark):
    """Numbers of turns missing or repeated, NULL roles and texts, and ids that are missing; the chats are made up."""
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 2, "user", "b"), (2, 1, "", "a"), (3, 1, None, None), (4, 1, "", ""),
            (None, 1, "user", "lost"), (5, 1, "user", "z"), (5, 1, "user", "y"), (6, 1, "user", "y"), (6, 1, "user", "z"), (7, 1, "ab", "c"),
            (8, 1, "a", "bc"), (9, 0, "user", "word " * 100_000)]
    found = prefixes.trie(spark.createDataFrame([(*r, 1, "k", 2) for r in rows], SCHEMA)).collect()
    nodes = {(r["conv_id"], r["depth"]): (r["n_convs"], r["n_children"]) for r in found}
    assert nodes == {(1, 0): (9, 6), (1, 1): (2, 1), (1, 2): (2, 0), (3, 1): (2, 0), (5, 1): (2, 1), (5, 2): (2, 0), (7, 1): (1, 0),
                     (8, 1): (1, 0), (9, 1): (1, 0)}


def test_no_conversations(spark):
    assert prefixes.trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_deep_conversation(spark):
    turns = [("user", str(i)) for i in range(1500)]
    chats = {1: turns, 2: turns[:700], 3: [*turns[:1400], ("user", "other")]}
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefixes.trie(spark.createDataFrame(rows_of(chats), SCHEMA)).collect()}
    assert len(found) == 1502 and found[1, 700] == 3 and found[1, 701] == 2 and found[3, 1401] == 1
