"""Runs of repeated words, found as maximal pairs in a tree of common beginnings.

A run is a stretch of words that repeats with some period at least twice and that no
neighbouring word carries on.  Take two places ``i < j`` from which the same ``reach``
words follow, with other words before them and after those: a maximal pair.  If ``j - i``
is at most ``reach``, the words from ``i`` to ``j + reach`` are exactly a run of period
``j - i``, so nothing is left to extend.

The suffixes of a text, sorted, form a tree of intervals by the length of their common
beginnings.  It is walked from the leaves up.  Each node holds its places in order,
classed by the word before them; where two children meet, a place of one pairs with its
nearest neighbours in the other, if these are of another class.  Nearest ones are enough:
were there a nearer place than one period on, the run would have a shorter period.  The
smaller child is always put into the larger one.

Odd input: a NULL or empty text has no runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 12  # words of a run at least
BLOCK = 1 << 19  # words worked on together

RUN = "struct<start:long,length:long,period:long>"
FOUND = f"struct<runs:array<{RUN}>,collapsed:string>"

Run = tuple[int, int, int]


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, and where each text ends."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ends = np.cumsum([len(words) for words in texts])
    return np.fromiter((numbers[word] for words in texts for word in words), dtype=np.int64, count=int(ends[-1])), ends


def with_repeats(words: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the texts in which any ``length`` words in a row seem to occur twice (by hash)."""
    if len(words) < length:
        return np.empty(0, dtype=np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)).astype(np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = text[: len(words) - length + 1] * np.uint64(0xD6E8FEB86659FD93)
    for i in range(length):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[i:len(words) - length + 1 + i]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(text[np.nonzero(np.isin(hashes, twice))[0]]).astype(np.int64) if len(twice) else np.empty(0, np.int64)


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in order, text by text, and the words each shares with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... words until no two are equal; the same
    ranks then tell how far two neighbours agree.
    """
    n = len(words)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    end = ends[text]
    levels, rank = [], np.unique(text * (int(words.max()) + 1) + words, return_inverse=True)[1]
    step = 1
    while True:
        levels.append(np.r_[rank, -1].astype(np.int32))
        if int(rank.max()) == n - 1:
            break
        later = np.minimum(np.arange(n) + step, n - 1)
        follows = np.where(np.arange(n) + step < end, rank[later] + 1, 0)
        rank = np.unique(rank * (n + 1) + follows, return_inverse=True)[1]
        step *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    shared = np.zeros(n, dtype=np.int64)
    one, other = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one] == levels[level][other]
        same &= one != other
        shared[1:][same] += 1 << level
        one[same] += 1 << level
        other[same] += 1 << level
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], before: list[int]) -> dict[tuple[int, int], int]:
    """Period of every (start, end) that a maximal pair no further apart than its reach spans.

    ``places`` are neighbouring suffixes in order, ``shared`` the words that each has in
    common with the one before it, and ``before`` the word before every place.
    """
    found: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, list[int]]] = []
    node = [places[0]]
    for place, reach in zip([*places[1:], -1], [*shared[1:], -1], strict=True):
        while waiting and waiting[-1][0] >= reach:
            common, large = waiting.pop()
            small = node
            if len(small) > len(large):
                small, large = large, small
            for i in small:
                at = bisect_left(large, i)
                if at < len(large) and (j := large[at]) - i <= common and before[i] != before[j]:
                    found.setdefault((i, j + common), j - i)
                if at and i - (j := large[at - 1]) <= common and before[i] != before[j]:
                    found.setdefault((j, i + common), i - j)
            if 8 * len(small) > len(large):
                large = sorted(large + small)
            else:
                for i in small:
                    insort(large, i)
            node = large
        waiting.append((reach, node))
        node = [place]
    return found


def runs(texts: list[list[bytes]], shortest: int = SHORTEST) -> dict[int, list[Run]]:
    """Runs (start, length, period) of each text that has any, in order; by number of the text."""
    least = -(-shortest // 2)  # a pair reaches at least its period, so half of the run
    words, ends = numbered(texts)
    chosen = with_repeats(words, ends, least)
    if not len(chosen):
        return {}
    starts = np.r_[0, ends[:-1]]
    lengths = ends[chosen] - starts[chosen]
    words = np.concatenate([words[starts[t]:ends[t]] for t in chosen])
    ends = np.cumsum(lengths)
    before = np.r_[-1, words[:-1]]
    before[ends[:-1]] = -1
    order, shared = sorted_suffixes(words, ends)
    apart = np.r_[np.nonzero(shared < least)[0], len(words)]  # below this depth nothing can be a run
    groups = np.nonzero(np.diff(apart) > 1)[0]
    found: dict[int, list[Run]] = defaultdict(list)
    before_list = before.tolist()
    for first, last in zip(apart[groups].tolist(), apart[groups + 1].tolist(), strict=True):
        pairs = maximal_pairs(order[first:last].tolist(), shared[first:last].tolist(), before_list)
        for (start, end), period in pairs.items():
            if end - start >= max(shortest, 2 * period):
                text = int(np.searchsorted(ends, start, side="right"))
                found[int(chosen[text])].append((start - int(ends[text] - lengths[text]), end - start, period))
    return {text: least_periods(spans) for text, spans in found.items()}


def least_periods(spans: list[Run]) -> list[Run]:
    """``spans`` in order; of those that cover the same words, the one of the smallest period."""
    best: dict[tuple[int, int], int] = {}
    for start, length, period in spans:
        best[start, length] = min(period, best.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in best.items())


def once(words: list[bytes], spans: list[Run]) -> list[bytes]:
    """``words`` without those that a run repeats: all that follow its first period."""
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in spans:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.nonzero(np.cumsum(depth[:-1]) == 0)[0].tolist()]


def blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``BLOCK`` of them at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace").split())
        size += len(held[-1])
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def periodic_runs(text: Column | str, shortest: int = SHORTEST) -> Column:
    """``runs`` of at least ``shortest`` words in a text, and the text ``collapsed``.

    Each run is (start, length, period) in words, numbered from 0; words are parted by ASCII
    white space.  The collapsed text keeps the first period of every run, with single spaces.
    """

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        counts, flat, collapsed = [0], [], []
        for block in blocks(texts):
            found = runs(block, shortest) if any(block) else {}
            for i, words in enumerate(block):
                spans = found.get(i, [])
                flat += spans
                counts.append(counts[-1] + len(spans))
                collapsed.append(b" ".join(once(words, spans) if spans else words))
        columns = np.array(flat, dtype=np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans),
             pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])

    return of(text)
