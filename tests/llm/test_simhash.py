"""Fingerprints and groups against the plain definition and all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rentflow.llm import jobs, simhash
from tests.llm.conftest import documents


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(points: list[int], ids: list[int]) -> dict[int, int]:
    """Smallest id reachable from each id over all pairs within 2 bits."""
    label = {i: i for i in ids}
    pairs = [(i, j) for (p, i), (q, j) in combinations(zip(points, ids, strict=True), 2) if (p ^ q).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            least = min(label[i], label[j])
            changed |= label[i] != label[j]
            label[i] = label[j] = least
    return label


@pytest.mark.parametrize("text", ["", "One", "One two", "a B c", "Äpfel Ö x\x0by\x85z w", "x y z " * 70_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark, folder):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " "]
    for _ in range(25):
        base = rng.choices(words, k=400)
        for _ in range(6):
            texts.append(" ".join(base))
            base[rng.randrange(400)] = rng.choice(words)
    texts += [texts[10]] * 40
    rng.shuffle(texts)
    rows = documents(texts)
    found = jobs.near_duplicates(spark, folder("documents", rows)).collect()
    prints = [plain_fingerprint(t or "") for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in enumerate(prints, 1)}
    want = components(prints, [r[0] for r in rows])
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert len(set(want.values())) < 150


@pytest.mark.parametrize("seed", range(5))
def test_near_points_share_a_leaf(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    near = points ^ (np.uint64(1) << rng.integers(0, 63, 600, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 63, 600, dtype=np.uint64))
    tree = simhash.VantageTree.build(points[:200], 2, 20)
    together = np.zeros(600, dtype=bool)
    assert tree.leaves > 4
    for _, held in tree.members(np.r_[points, near], 2):
        together[np.intersect1d(held[held < 600], held[held >= 600] - 600)] = True
    assert together.all()
