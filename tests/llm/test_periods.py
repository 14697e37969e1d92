"""Runs of repeated words against a direct search of every period."""

from __future__ import annotations

import random

import pytest

from rentflow.llm import periods

SCHEMA = "doc_id long, text string, runs string, found string, length long"


def by_period(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period), found by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(shortest, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def some_words(rng: random.Random) -> list[bytes]:
    kinds = rng.choice([1, 2, 3, 6])
    words = [b"%d" % rng.randint(0, kinds) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.5:
        words += words[:rng.randint(1, 9)] * rng.randint(2, 8) + words[:3]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_direct_search(shortest):
    rng = random.Random(shortest)
    for _ in range(300):
        texts = [some_words(rng) for _ in range(rng.randint(1, 5))] + [[b"end"]]
        found = periods.runs(texts, shortest)
        assert [found.get(i, []) for i in range(len(texts))] == [by_period(words, shortest) for words in texts]


def test_column_on_odd_rows(spark):
    long = "a b c " * 50_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "x " * 12), (5, "x " * 11), (6, long), (7, "tell  me\n" + "once more " * 9 + "please"),
            (7, "ä 漢 " * 8), (None, "no id"), (8, "one word only")]
    table = spark.createDataFrame([(i, t, "r", "f", 3) for i, t in rows], SCHEMA)
    got = [tuple(r) for r in table.select("doc_id", periods.periodic_runs("text").alias("n")).select("doc_id", "n.*").collect()]
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 1)], "x"), (5, [], " ".join("x" * 11)), (6, [(0, 150_000, 3)], "a b c"),
            (7, [(2, 18, 2)], "tell me once more please"), (7, [(0, 16, 2)], "ä 漢"), (None, [], "no id"),
            (8, [], "one word only")]
    assert [(i, [tuple(r) for r in runs], text) for i, runs, text in got] == want


def test_overlapping_runs_and_no_rows(spark):
    words = ("a b " * 6 + "b " * 12).split()
    table = spark.createDataFrame([(" ".join(words),)], "text string")
    found = table.select(periods.periodic_runs("text").alias("n")).first()["n"]
    assert [tuple(r) for r in found["runs"]] == by_period(words, 12) == [(0, 12, 2), (11, 13, 1)]
    assert found["collapsed"] == "a b"
    assert table.where("false").select(periods.periodic_runs("text")).collect() == []
