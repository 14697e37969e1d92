"""Targets, taken words and training positions of the mixture against plain calculations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentflow.llm import jobs, mixing

SOURCES = ["books", "code", "forum", "news", None]


def plain_targets(sizes: dict, share: float = 1.5, repeats: int = 2) -> dict:
    """Share out by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, folder, seed):
    rng = random.Random(seed)
    rows = [(i, " ".join("w" * rng.randint(0, 40)), "en", rng.choices(SOURCES, [30, rng.random() * 9, 5, 3, 1])[0], 0) for i in range(700)]
    path = folder("documents", rows)
    found = jobs.source_mixture(spark, path).collect()
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in {r[3] for r in rows}}
    want = plain_targets(sizes)
    assert {r["doc_id"]: r["size"] for r in found} == {i: len((text or "").split()) for i, text, *_ in rows}
    for source in sizes:
        mine = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[source]}
        assert all(r["target"] == pytest.approx(want[source]) for r in mine)
        assert abs(sum(r["taken"] for r in mine) - want[source]) <= 1
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    again = {r["doc_id"]: (r["taken"], r["positions"]) for r in jobs.source_mixture(spark, path).collect()}
    assert again == {r["doc_id"]: (r["taken"], r["positions"]) for r in found}


def test_moment_inverts_the_integral_of_the_weights(spark):
    shares = [i / 40 for i in range(41)]
    rows = spark.createDataFrame([(d, t) for d in shares for t in range(3)], "done double, turn int")
    for r in rows.withColumn("at", mixing.moment(F.col("done"), F.col("turn"))).collect():
        curve = mixing.CURVES[r["turn"]]

        def weight(x, curve=curve):
            i = min(int(x * (len(curve) - 1)), len(curve) - 2)
            return curve[i] + (curve[i + 1] - curve[i]) * (x * (len(curve) - 1) - i)

        steps = [(i + 0.5) / 2000 for i in range(2000)]
        due = sum(weight(x) for x in steps if x < r["at"]) / sum(map(weight, steps))
        assert due == pytest.approx(r["done"], abs=2e-3)


def test_training_order(spark):
    """Rows keep their columns, come as often as planned, and rising sources come late."""
    rows = [(i, "a b c d", "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [r["source"] for r in mixing.in_training_order(docs).collect()]
    assert 590 <= len(found) <= 610
    first, last = found[:len(found) // 2].count("b"), found[len(found) // 2:].count("b")
    assert last > 1.5 * first


def test_rows_without_id_are_planned_one_by_one(spark):
    """Each counts with its own size and source, equal ones too, so sources meet their targets."""
    rows = [(None, "a b c d" if i % 3 else "a b", "ab"[i % 2]) for i in range(400)] + [(i, "a b c", "a") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {s: sum(len(t.split()) for _, t, source in rows if source == s) for s in "ab"}
    found = mixing.in_training_order(docs).collect()
    for source, target in plain_targets(words).items():
        assert abs(sum(len(r["text"].split()) for r in found if r["source"] == source) - target) <= 8
