"""Language prediction by partial matching over bytes.

Every language has a tree of byte contexts of its own, up to three bytes deep, that
holds how often each byte followed.  A byte not seen after a context escapes to the
next shorter one, with the bytes already ruled out excluded.  The counts are frozen
after learning, so that exclusion comes down to one fixed number of bits per context.
The language in which a text takes the fewest bits is the one predicted.

A tree is learnt from about ``SAMPLE`` labelled documents of its language, or all if
fewer, drawn by a hash, and from the ``GRAMS`` commonest runs of four bytes in them.
It therefore does not change when other languages are added.

Odd input: a NULL text, or one without a letter, is ``und`` with score 0, as is every
text if no labelled document exists; rows with a NULL language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

SAMPLE = 5_000  # documents of each language
GRAMS = 100_000  # runs of four bytes kept of each language

ORDER = 3
START = b" " * ORDER
BYTES = 256
BLOCK = 1 << 20  # bytes scored at a time
UNDETERMINED = "und"

PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def segments(texts: Iterable[str]) -> Iterator[list[tuple[int, bytes, bytes]]]:
    """Texts in blocks of about ``BLOCK`` bytes: (number of the text, bytes before, bytes).

    A longer text is continued in the next block with the bytes that went before it.
    """
    block, size = [], 0
    for i, text in enumerate(texts):
        data, before = text.encode("utf-8", "replace").lower(), START
        for at in range(0, len(data), BLOCK):
            part = data[at:at + BLOCK]
            block.append((i, before, part))
            size, before = size + len(part), part[-ORDER:].rjust(ORDER)
            if size >= BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def grams(block: list[tuple[int, bytes, bytes]]) -> np.ndarray:
    """Each byte of the block with the three before it, as one number; the first three of each part are to be skipped."""
    b = np.frombuffer(b"".join(before + part for _, before, part in block), dtype=np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of four bytes occurs per language, batch by batch."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for block in segments(rows["text"]):
                gram, n = np.unique(np.concatenate([grams([part]) for part in block]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype("int64"), "n": n})


@dataclass(frozen=True)
class Level:
    """Contexts of one length: bits of each byte seen after them, and of the escape to the shorter context.

    ``grams`` are contexts with the byte that follows, as sorted numbers; so are ``contexts``.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


def placed(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number among the sorted known ones, and whether it is there."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def grow(gram: np.ndarray, n: np.ndarray) -> list[Level]:
    """One language's tree, the shortest contexts first, from its distinct runs of four bytes and their counts.

    Unseen bytes share the escape chance, as many counts as there are distinct seen bytes,
    in proportion to their chances after the shorter context.
    """
    levels = []
    for order in range(ORDER + 1):
        keys, which = np.unique(gram.astype(np.uint32) & np.uint32(BYTES ** (order + 1) - 1), return_inverse=True)
        seen = np.bincount(which, weights=n)
        contexts, which = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.bincount(which, weights=seen), np.bincount(which)
        shorter = np.full(len(keys), 1 / BYTES)
        if levels:
            shorter = np.exp2(-levels[-1].bits[placed(keys & np.uint32(BYTES ** order - 1), levels[-1].grams)[0]])
        rest = np.maximum(1 - np.bincount(which, weights=shorter), 1e-9)
        all_seen = kinds == BYTES
        counts = total + np.where(all_seen, 0, kinds)
        levels.append(Level(keys, -np.log2(seen / counts[which]), contexts, -np.log2(kinds / (counts * rest))))
    return levels


def gram_bits(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each run takes after the three before it."""
    bits, left = np.zeros(len(gram)), np.arange(len(gram))
    for order in range(ORDER, -1, -1):
        level, keys = levels[order], gram[left] & np.uint32(BYTES ** (order + 1) - 1)
        place, seen = placed(keys, level.grams)
        bits[left[seen]] += level.bits[place[seen]]
        left, keys = left[~seen], keys[~seen]
        place, known = placed(keys >> 8, level.contexts)
        bits[left[known]] += level.escape[place[known]]
    bits[left] += np.log2(BYTES)
    return bits


@dataclass(frozen=True)
class ContextTrees:
    """The frozen tree of every learnt language."""

    trees: dict[str, list[Level]]

    @property
    def langs(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.trees)))
        for block in segments(texts):
            which, distinct = pd.factorize(grams(block))
            lengths = np.array([len(part) for _, _, part in block])
            starts = np.cumsum(lengths + ORDER) - lengths - ORDER
            edges = np.c_[starts, starts + lengths].reshape(-1)
            texts_of = [i for i, _, _ in block]
            for column, tree in enumerate(self.trees.values()):
                bits = np.append(gram_bits(tree, distinct)[which], 0.0)
                np.add.at(total[:, column], texts_of, np.add.reduceat(bits, edges)[::2])
        return total

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and its posterior chance among the learnt ones, for each text."""
        known = [isinstance(t, str) and any(map(str.isalpha, t)) for t in texts]
        bits = self.code_lengths([t if k else "" for t, k in zip(texts, known, strict=True)])
        langs, best = self.langs, bits.argmin(axis=1)
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pd.DataFrame({
            "lang_pred": [langs[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
            "score": np.where(known, 1 / odds, 0.0)})


def drawn_by_language(documents: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` rows of each language of ``documents``, or all if fewer; reruns agree."""
    sizes = documents.groupBy("lang").agg(F.count(F.lit(1)).alias("n_documents"))
    return documents.join(F.broadcast(sizes), "lang") \
        .where(F.pmod(F.xxhash64("doc_id", "text"), "n_documents") < sample).drop("n_documents")


def learn(documents: DataFrame, sample: int = SAMPLE) -> ContextTrees | None:
    """Trees from the (text, lang, doc_id) of labelled documents, or None if there are none.

    The driver receives at most ``GRAMS`` counts of each language.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    commonest = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    counts = drawn_by_language(usable, sample).select("lang", "text") \
        .mapInPandas(gram_counts, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")) \
        .withColumn("place", F.row_number().over(commonest)).where(F.col("place") <= GRAMS) \
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts")).toArrow()
    trees = {lang.as_py(): grow(gram.values.to_numpy(), n.values.to_numpy())
             for lang, gram, n in zip(*counts.sort_by("lang").columns, strict=True)}
    return ContextTrees(trees) if trees else None


def predicted(text: Column | str, trees: Broadcast | None) -> Column:
    """Struct (lang_pred, score) for a text column."""
    if trees is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf(PREDICTION)
    def of(texts: pd.Series) -> pd.DataFrame:
        return trees.value.predict(texts)

    return of(text)
