"""Phrases against a plain walk over the words, and the rules with their keywords and priorities."""

from __future__ import annotations

import random
import re

import pytest

from rentflow.llm import jobs, licenses
from tests.llm.conftest import documents

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def places(text: str | None) -> tuple[int, list[int], list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in hits), sorted({label for _, label in hits})


def test_phrases(spark, folder):
    rng = random.Random(5)
    parts = ["Under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "é", "x1", "license2"]
    texts = [None, "", "?!", "CC-BY-NC\x0bCC BY NC 4.0", "under the MİT license"] + [
        "".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n", " , "]) for _ in range(3000)) for _ in range(20)]
    for r in jobs.license_scan(spark, folder("documents", documents(texts))).collect():
        n, starts, labels = places(texts[r["doc_id"] - 1])
        assert (r["n_words"], r["n_base"]) == (n, len(starts))
        assert (r["first_word"], r["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r["base_labels"] == ",".join(labels)
        assert set(labels) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),  # the fixed phrase stays
    ("Shared under CC BY-SA 4.0.", ["cc-by-sa"]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3"]),
    ("the GNU General Public License, version 2, and the GNU General Public License", ["gpl", "gpl-2"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
    ("Neither the name of the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy nor the names of "
     "its contributors may be used to endorse or promote products derived from this software", ["bsd-3-clause"]),
    ("We commit to a license for every driver; by the way, unlimited apache helicopters.", []),
])
def test_labels(text, labels):
    assert licenses.scan(text)[3] == labels


def test_rules():
    """Every rule can match, its keyword is in what it matches, and no rule is there twice."""
    rules = licenses.rules()
    assert len(rules) > 200 and len({r.pattern.pattern for r in rules}) == len(rules)
    for rule in rules:
        assert len(rule.keyword) >= 3, rule
        sample = example(rule.pattern.pattern[len(rb"(?<!\S)(?:"):-len(rb")(?!\S)")].decode())
        assert rule.pattern.fullmatch(sample) and rule.keyword in sample, rule


def example(expression: str) -> bytes:
    """A shortest text that an expression of the rule file matches."""
    expression = re.sub(r"\(\?:[^()]*\)\?|\[[^]]*\]\?|[^(]\?", "", expression)
    expression = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", expression)
    return re.sub(r"\[(.)[^]]*\]", r"\1", expression).replace(".{1,80}", "x").encode()


GRANTS = {
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided": "isc",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either\nversion 2.1 of": "lgpl-2.1",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.": "gpl-2",
    "the terms of the Affero General Public License as published by Affero, Inc., either version 1 of the License": "agpl-1",
    "the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "agpl-3",
}


@pytest.mark.parametrize("text", GRANTS)
def test_versions_in_grants(text):
    assert licenses.scan(text)[3] == [GRANTS[text]]
