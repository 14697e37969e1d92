"""Every document job and pipeline stage on odd rows: NULLs, empty and long texts, repeats, clashing columns, no rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from rentflow.llm import jobs

# Extra columns named like those that the operators make for themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, found string, place string, "
          "fingerprint string, id long, position int, row string, features string, score string, count long")
EXTRA = (5, "x", "y", "z", 9, 1, "r", "f", "s", 4)
LONG = "the saw and the drill are back , " * 40_000
TEXTS = [None, "", " \n\t ", "a", "12345 !?", LONG, LONG, "ä ö ü 漢字 🙂", "\x00 zero byte"]
ROWS = [
    *[(i, text, "en", "web", 7, *EXTRA) for i, text in enumerate(TEXTS)],
    (3, "a", "en", "web", 7, *EXTRA),  # a repeated row
    (4, "another text under a known id", None, None, None, *EXTRA),
    (None, "no id", "de", "news", 1, *EXTRA),
    (None, None, None, None, None, *[None] * len(EXTRA)),
]
JOBS = [jobs.quality_scores, jobs.near_duplicates, jobs.secret_scan, jobs.source_mixture, jobs.license_scan,
        jobs.language_predictions, jobs.subword_pieces]


@pytest.fixture
def odd(folder):
    folder("labels", [(1, 1, 0), (3, 1, 0), (3, 1, 0), (5, None, None), (6, 1, 0), (None, 1, 0), (4, 7, 0)],
           "doc_id long, quality int, toxic int")
    return folder("documents", ROWS, SCHEMA)


@pytest.fixture
def empty(folder):
    folder("labels", [], "doc_id long, quality int, toxic int")
    return folder("documents", [], SCHEMA)


@pytest.mark.parametrize("job", JOBS)
def test_one_result_per_row(spark, odd, job):
    found = job(spark, odd).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in ROWS)


@pytest.mark.parametrize("job", JOBS)
def test_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_stages_keep_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name


def test_stage_results(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, odd)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert ids.count(None) == 2 and ids.count(5) == 1 and 6 not in ids and 1 not in ids and ids.count(3) == 1
    masked = corpus_pipeline.mask_secrets(spark, docs, odd)
    assert masked.where(F.col("text").isNull()).count() == docs.where(F.col("text").isNull()).count()
    mixed = corpus_pipeline.mix_sources(spark, docs, odd)
    assert mixed.where("doc_id = 5").count() in (1, 2) and mixed.where("doc_id = 1").count() in (1, 2)


def test_pipeline_on_odd_and_no_rows(spark, odd):
    done = corpus_pipeline.run(spark, odd).collect()
    assert done and all(r["lossless"] for r in done)


def test_pipeline_on_no_rows(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []
