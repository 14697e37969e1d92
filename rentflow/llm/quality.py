"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few transformed statistics.  Good and bad documents are
modelled as two Gaussians over them, whose covariances are shrunk towards the
pooled one; the score is the posterior chance of the good class, from the
difference of the two Mahalanobis log-densities.  Means and covariances are sums
that Spark aggregates over all labelled rows, so the driver sees two rows
whatever the size of the corpus.

Odd input: a NULL text counts as empty; labels that are NULL or not 0 or 1 are
ignored; a repeated row counts as often as it occurs.  With fewer than two
classes every document gets the smoothed share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = ("length", "word_length", "upper", "digits", "stops", "symbols", "variety", "repeats", "lines")
ACCEPT = 0.3
SMOOTHING = 40  # characters without any mark that each text counts as having besides its own

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.r_[np.arange(ord("a"), ord("z") + 1), np.arange(128, 256)]
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_STOPS = np.frombuffer(b".,;:'\"-()?", dtype=np.uint8)
_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", dtype=np.uint8)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``FEATURES``.

    Shares are variance-stabilised by the arc sine of their square root, and smoothed so
    that one full stop or capital does not mark a very short text.
    """
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    n, size = len(words), len(data) + SMOOTHING
    letters = counts[_LOWER].sum() + counts[_UPPER].sum()
    shares = np.array([
        counts[_UPPER].sum() / (letters + SMOOTHING), counts[_DIGITS].sum() / size, counts[_STOPS].sum() / size,
        counts[_SYMBOLS].sum() / size, sum(map(eq, words, words[1:])) / (n + SMOOTHING / 8), counts[10] / size])
    upper, digits, stops, symbols, repeats, lines = np.arcsin(np.sqrt(shares)).tolist()
    variety = np.log(len(set(words))) / np.log(n) if n > 1 else 1.0
    return [float(np.log1p(len(data))), float(np.log1p(sum(map(len, words)) / max(n, 1))),
            upper, digits, stops, symbols, float(variety), repeats, lines]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """``statistics`` of each text."""
    return pd.Series([statistics(t) for t in texts], dtype=object)


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians with the inverses of their Cholesky factors, worked out once."""

    means: np.ndarray
    whiten: np.ndarray
    offset: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Posterior chance of the good class for each row of ``x``."""
        far = [np.square((x - m) @ w.T).sum(axis=1) for m, w in zip(self.means, self.whiten, strict=True)]
        return 1.0 / (1.0 + np.exp(np.clip((far[1] - far[0]) / 2 - self.offset, -700, 700)))


def fit(features: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> Discriminant | float:
    """Fit on ``features`` (features, good 0/1); a plain share if a class is missing.

    ``shrinkage`` is the weight of the pooled covariance in each class's own, and
    ``ridge`` the variance added to every statistic.
    """
    d = len(FEATURES)
    f = [F.col("features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = features.groupBy("good").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in f]).alias("one"),
        F.array(*[F.sum(f[i] * f[j]) for i, j in pairs]).alias("two")).collect()
    rows = {r["good"]: r for r in sums}
    n = np.array([rows[c]["n"] if c in rows else 0 for c in (0, 1)], dtype=float)
    if n.min() < 2:
        return float((n[1] + 1) / (n.sum() + 2))
    means = np.array([rows[c]["one"] for c in (0, 1)]) / n[:, None]
    own = np.zeros((2, d, d))
    for c in (0, 1):
        for (i, j), total in zip(pairs, rows[c]["two"], strict=True):
            own[c, i, j] = own[c, j, i] = total / n[c] - means[c, i] * means[c, j]
    pooled = (own * n[:, None, None]).sum(axis=0) / n.sum()
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled + ridge * np.eye(d)) for s in own]
    log_det = [np.log(np.diag(c)).sum() for c in factors]
    return Discriminant(means, np.array([np.linalg.inv(c) for c in factors]),
                        float(np.log(n[1] / n[0]) - log_det[1] + log_det[0]))


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``features`` (doc_id, features) with the 0/1 quality labels."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("good"))
    return features.join(known, "doc_id").select("features", "good")


def score(model: Discriminant | float, features: Column) -> Column:
    """Score column for a column of ``text_statistics``."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def posterior(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.scores(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return posterior(features)


def accepted(documents: DataFrame, model: Discriminant | float, threshold: float = ACCEPT) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, columns unchanged."""
    return documents.where(score(model, text_statistics("text")) >= threshold)
