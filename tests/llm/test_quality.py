"""The discriminant against densities worked out directly, and on documents it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rentflow.llm import jobs, quality

WORDS = "we keep every drill saw and ladder in the yard until the customer comes back with the signed paper".split()


def prose(rng: random.Random) -> str:
    """Sentences of varied length."""
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(5, 14))).capitalize() + "." for _ in range(rng.randint(2, 9)))


def junk(rng: random.Random) -> str:
    """Made-up spam: few words over and over, symbols and digits."""
    return " ".join(rng.choice(["BUY", "BUY", "$$$", "!!!", "9999", "click"]) for _ in range(rng.randint(10, 90)))


def direct(x: np.ndarray, good: np.ndarray, shrinkage: float, ridge: float) -> np.ndarray:
    """Posterior chance of the good class from both normal densities."""
    d = x.shape[1]
    own = [np.cov(x[good == c], rowvar=False, bias=True) for c in (0, 1)]
    pooled = sum(s * (good == c).mean() for c, s in enumerate(own))
    logs = []
    for c in (0, 1):
        cov, away = (1 - shrinkage) * own[c] + shrinkage * pooled + ridge * np.eye(d), x - x[good == c].mean(axis=0)
        logs.append(np.log((good == c).mean()) - np.linalg.slogdet(cov)[1] / 2
                    - (away * np.linalg.solve(cov, away.T).T).sum(axis=1) / 2)
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def test_scores_equal_direct_densities(spark):
    rng = random.Random(1)
    texts = [(prose(rng), 1) for _ in range(60)] + [(junk(rng), 0) for _ in range(40)]
    rows = spark.createDataFrame(texts, "text string, good int").select(
        quality.text_statistics("text").alias("features"), "good")
    model = quality.fit(rows, 0.1, 1e-3)
    x = np.array([quality.statistics(t) for t, _ in texts])
    assert np.allclose(model.scores(x), direct(x, np.array([g for _, g in texts]), 0.1, 1e-3), atol=1e-6)


def test_unseen_documents(spark, folder):
    rng = random.Random(2)
    texts = [prose(rng) if i % 3 else junk(rng) for i in range(300)]
    folder("labels", [(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    path = folder("documents", [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)])
    unseen = jobs.quality_scores(spark, path).where("held_out").collect()
    assert len(unseen) > 30
    assert sum(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in unseen) / len(unseen) > 0.95
    assert all(0 <= r["score"] <= 1 for r in unseen)


def test_one_class_gives_its_share(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "text string, good int")
    model = quality.fit(rows.select(quality.text_statistics("text").alias("features"), "good"))
    assert model == 0.75
    assert rows.select(quality.score(model, F.lit(None)).alias("s")).first()["s"] == 0.75
