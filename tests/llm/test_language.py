"""Frozen context trees: proper chances, code lengths by the plain rule, and unseen documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rentflow.llm import jobs, language

SPEECH = {
    "en": "the this that with from have which their would about there people water other after where think",
    "de": "der die das und nicht eine werden haben schon über können müssen straße wieder zwischen während",
    "fr": "le la les des une est pour dans avec cette être très élève après même leur nous vous où déjà",
}


def text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choices(SPEECH[lang].split(), k=n))


def grown(known: str) -> list[language.Level]:
    counts = pd.concat(language.gram_counts([pd.DataFrame({"lang": "any", "text": [known]})]))
    return language.grow(counts["gram"].to_numpy(), counts["n"].to_numpy())


@pytest.fixture(scope="module")
def learnt() -> tuple[dict[str, str], language.ContextTrees]:
    rng = random.Random(6)
    texts = {lang: text(rng, lang, 400) for lang in SPEECH}
    return texts, language.ContextTrees({lang: grown(known) for lang, known in texts.items()})


@pytest.mark.parametrize("context", [b"   ", b"the", b" th", b"xqe", b"\x00\xff ", b"\xc3\xbcb"])
def test_chances_add_up(learnt, context):
    runs = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], dtype=np.uint32)
    for tree in learnt[1].trees.values():
        assert np.exp2(-language.gram_bits(tree, runs)).sum() == pytest.approx(1, abs=1e-6)


def test_every_byte_seen():
    """Contexts after which all bytes were seen need no escape."""
    runs = np.arange(256, dtype=np.int64) + int.from_bytes(b"abc\0")
    tree = language.grow(runs, np.ones(256))
    assert language.gram_bits(tree, runs.astype(np.uint32)) == pytest.approx(8)


def test_code_length_by_the_plain_rule(learnt):
    """Walk from the longest context to shorter ones, escaping past bytes already ruled out."""
    texts, trees = learnt
    lang = "de"
    followed = {}
    data = b"   " + texts[lang].encode().lower()
    for i in range(3, len(data)):
        for order in range(4):
            followed.setdefault(data[i - order:i], Counter())[data[i]] += 1

    def chance(context: bytes, byte: int) -> float:
        seen = followed.get(context, Counter())
        kinds, total = len(seen), sum(seen.values())
        if byte in seen:
            return seen[byte] / (total + kinds)
        if not context:
            return kinds / (total + kinds) / (256 - kinds)
        if not kinds:
            return chance(context[1:], byte)
        rest = 1 - sum(chance(context[1:], b) for b in seen)
        return kinds / (total + kinds) * chance(context[1:], byte) / rest

    sample = "über das wieder zxq"
    data = b"   " + sample.encode()
    want = -sum(np.log2(chance(data[i - 3:i], data[i])) for i in range(3, len(data)))
    assert trees.code_lengths([sample])[0, trees.langs.index(lang)] == pytest.approx(want, rel=1e-3)


def test_long_texts_are_scored_whole(learnt):
    trees = learnt[1]
    long = text(random.Random(7), "fr", 300_000)
    whole = trees.code_lengths([long, "la"])
    step = 1000
    data = long.encode()
    parts = trees.code_lengths([data[:step * 2].decode("utf-8", "ignore")])
    assert whole[0, 0] / len(data) == pytest.approx(parts[0, 0] / (2 * step), rel=0.1)
    assert trees.predict(pd.Series([long])).iloc[0]["lang_pred"] == "fr"


def test_unseen_documents(spark, folder):
    rng = random.Random(8)
    langs = [rng.choice(list(SPEECH)) for _ in range(400)]
    rows = [(i, text(rng, lang, rng.randint(3, 60)), lang if i % 7 else None, "web", 0) for i, lang in enumerate(langs)]
    rows += [(1000, None, "en", "web", 0), (1001, "½ 123 ²", "en", "web", 0), (1002, "", "de", "web", 0)]
    found = {r["doc_id"]: r for r in jobs.language_predictions(spark, folder("documents", rows)).collect()}
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    unseen = [r for i, r in found.items() if r["held_out"] and i < 400]
    assert len(unseen) > 50 and sum(r["lang_pred"] == langs[r["doc_id"]] for r in unseen) / len(unseen) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_rare_languages_are_learnt(spark):
    """A bounded sample takes all documents of a rare language and as many of each other one."""
    rng = random.Random(9)
    langs = ["fr"] * 7 + ["de"] * 500 + ["en"] * 10_000
    docs = spark.createDataFrame([(i, text(rng, lang, 20), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    found = {r["lang"]: r["count"] for r in language.drawn_by_language(docs, 100).groupBy("lang").count().collect()}
    assert found["fr"] == 7 and 60 < found["de"] < 140 and 60 < found["en"] < 140
    trees = language.learn(docs, 100)
    assert trees.langs == ["de", "en", "fr"]
    assert trees.predict(pd.Series([text(rng, "fr", 20)])).iloc[0]["lang_pred"] == "fr"


def test_other_languages_leave_a_tree_unchanged(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, "de", 50), "de") for i in range(40)]
    others = [(1000 + i, "".join(map(chr, rng.choices(range(0x400 + i * 20, 0x420 + i * 20), k=400))), f"x{i}") for i in range(50)]
    alone, among = (language.learn(spark.createDataFrame(r, "doc_id long, text string, lang string")) for r in (rows, rows + others))
    assert len(among.trees) == 51
    for one, other in zip(alone.trees["de"], among.trees["de"], strict=True):
        assert all(np.array_equal(getattr(one, part), getattr(other, part)) for part in ("grams", "bits", "contexts", "escape"))
