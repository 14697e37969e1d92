"""Licence scan with ordered signature rules.

A text becomes its lower-case words.  Every rule of ``license_rules.txt`` has a
keyword, its longest fixed part; only rules whose keyword occurs are tried.  Where
detections overlap, the rule of higher priority wins: a detection that lies within
one already kept is dropped, so "cc by nc sa" is not also "cc by".  A few fixed
phrases are always reported, with their places.

Odd input: a NULL or empty text has no words and no labels.  Texts are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

PHRASES = {b"under the mit license": "mit", b"apache license version 2": "apache-2", b"cc by nc": "cc-by-nc"}
CONFIDENCE = {1: 0.5, 2: 0.8, 3: 0.9, 4: 0.99}
PHRASE_CONFIDENCE = 0.8

# Letters A-Z become lower case; ASCII other than letters and digits parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = StructType([
    StructField("n_words", LongType()), StructField("places", ArrayType(LongType())),
    StructField("phrase_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
    StructField("score", DoubleType())])


@dataclass(frozen=True)
class Rule:
    """One signature: a pattern over normalised words, tried only where its keyword occurs."""

    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]


def keyword(expression: str) -> str:
    """Longest part of an expression that every match contains as it stands."""
    fixed = re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]\??|\.\{[^}]*\}|.\?", "\n", expression)
    return max(fixed.split("\n"), key=len).strip()


def whole_words(expression: bytes) -> re.Pattern[bytes]:
    """Pattern that starts and ends between words."""
    return re.compile(rb"(?<!\S)(?:" + expression + rb")(?!\S)")


@cache
def rules() -> tuple[Rule, ...]:
    """The rules of ``license_rules.txt``, highest priority first."""
    found, label = [], ""
    for line in files("rentflow.llm").joinpath("license_rules.txt").read_text("utf-8").splitlines():
        kind, _, rest = line.partition(" ")
        if kind == "=":
            label = rest
        elif kind.isdigit():
            found.append(Rule(label, int(kind), keyword(rest).encode(), whole_words(rest.encode())))
    return tuple(sorted(found, key=lambda r: -r.priority))


@cache
def keyword_search() -> Automaton:
    """One automaton that finds the keywords of all rules in a single pass."""
    automaton = Automaton()
    for rule in rules():
        word = rule.keyword.decode("latin-1")
        automaton.add_word(word, word.encode("latin-1"))
    automaton.make_automaton()
    return automaton


PHRASE_PATTERNS = [(phrase, whole_words(phrase), label) for phrase, label in PHRASES.items()]


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of each detection that no other of at least its priority contains."""
    present = {word for _, word in keyword_search().iter(words.decode("latin-1"))}
    if not present:
        return []
    hits = [(*m.span(), rule) for rule in rules() if rule.keyword in present for m in rule.pattern.finditer(words)]
    kept: list[tuple[int, int, Rule]] = []
    for priority in sorted({h[2].priority for h in hits}, reverse=True):
        level = sorted((h for h in hits if h[2].priority == priority), key=lambda h: (h[0], -h[1]))
        kept = outermost(sorted([*kept, *level], key=lambda h: (h[0], -h[1])), priority)
    return kept


def outermost(hits: Iterable[tuple[int, int, Rule]], priority: int) -> list[tuple[int, int, Rule]]:
    """``hits``, sorted by start, without those of ``priority`` that lie within an earlier one."""
    kept, reach = [], -1
    for hit in hits:
        if hit[2].priority > priority or hit[1] > reach:
            kept.append(hit)
        reach = max(reach, hit[1])
    return kept


def scan(text: str | None) -> tuple[int, list[int], list[str], list[str], float]:
    """Number of words, places of the fixed phrases, their labels, all labels, and a confidence."""
    parts = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    words = b" ".join(parts)
    starts, phrase_labels = [], set()
    for phrase, pattern, label in PHRASE_PATTERNS:
        if phrase in words and (hits := [m.start() for m in pattern.finditer(words)]):
            starts += hits
            phrase_labels.add(label)
    places, at, before = [], 0, 0
    for start in sorted(starts):
        before += words.count(b" ", at, start)
        at = start
        places.append(before)
    found = detections(words)
    score = max([PHRASE_CONFIDENCE * bool(places), *(CONFIDENCE[rule.priority] for _, _, rule in found)])
    return len(parts), places, sorted(phrase_labels), sorted(phrase_labels | {r.label for _, _, r in found}), score


def found_licenses(text: Column | str) -> Column:
    """``scan`` of a text column as a struct."""

    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=FOUND.names)

    return of(text)
