"""Merge-dropout: the model's own pieces without it, varied and lossless ones with it."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rentflow.llm import jobs
from rentflow.llm.pieces import Vocabulary, decoded, shared
from tests.llm.conftest import documents

TEXTS = ["Renters return drills on Monday.", "übergrößen naïve café", "x", "  two  spaces ", "tabs\tand\nlines\r\n\n", "漢字 🙂 \x00\x7f",
         "internationalisation " * 3, "a" * 500, "▁ the mark itself"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary.load(path)


def test_without_dropout_pieces_are_those_of_the_model(vocabulary, path):
    model = SentencePieceProcessor(model_file=path)
    for text in ("Renters return drills on Monday.", "übergrößen naïve café 漢字", "internationalisation of 12345 things, isn't it?"):
        assert vocabulary.encode(text, dropout=0).tolist() == model.encode(text)


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
def test_every_cut_decodes(vocabulary, dropout):
    for text in TEXTS:
        for variant in range(4):
            assert vocabulary.decode(vocabulary.encode(text, variant, dropout)) == text or "▁" in text


def test_cuts_vary_and_repeat(vocabulary):
    text = " ".join(TEXTS[:2]) * 4
    cuts = {tuple(vocabulary.encode(text, v, 0.3, seed).tolist()) for v in range(4) for seed in (1, 2)}
    assert len(cuts) == 8
    assert np.array_equal(vocabulary.encode(text, 2), vocabulary.encode(text, 2))


def test_words_cut_together_equal_single_ones(vocabulary):
    rng = random.Random(9)
    words = list({" " + "".join(rng.choices("aeinrstlohé漢 ", k=rng.randint(1, 18))) for _ in range(500)})
    for dropout in (0, 0.2):
        together = vocabulary.cut_together(words, crc32(b"key"), dropout)
        for word, ids in zip(words, together, strict=True):
            assert np.frombuffer(ids, dtype="<i4").tolist() == vocabulary.cut(word, crc32(b"key"), dropout)


def test_column_round_trip(spark, folder, path):
    texts = [None, "", *TEXTS[:-1], "a long text with words " * 150_000]
    found = jobs.subword_pieces(spark, folder("documents", documents(texts)), path)
    rows = found.select("doc_id", "n_pieces", "lossless", decoded("ids", shared(spark, path)).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts, 1))
    assert all(r["lossless"] for r in rows) and {r["n_pieces"] for r in rows if not r["text"]} == {0}


def test_every_occurrence_is_cut_anew(vocabulary):
    word = " internationalisation"
    cuts = [tuple(np.frombuffer(ids, dtype="<i4")) for ids in vocabulary.cut_together([word] * 20_000, np.arange(20_000), 0.1)]
    _, turns = vocabulary.cut_skipping(word, [])
    assert len(set(cuts)) > 40
    whole = cuts.count(tuple(vocabulary.cut(word, 0, 0))) / len(cuts)
    assert whole >= 0.9 ** turns - 0.02  # no merge skipped, or skipped without effect
    text = (word * 500)[1:]
    assert len({tuple(vocabulary.encode(text, key, 0.1)) for key in range(20)}) == 20


def test_repeated_rows_are_cut_anew(spark, folder, path):
    row = documents(["Renters return drills and internationalisation manuals on Monday. " * 9])[0]
    found = jobs.subword_pieces(spark, folder("documents", [row] * 12), path).collect()
    assert all(r["lossless"] for r in found) and len({tuple(r["ids"]) for r in found}) == 12


def test_pieces_do_not_depend_on_files(spark, tmp_path, path):
    rows = spark.createDataFrame([(i, TEXTS[0] * 5) for i in range(60)], "doc_id long, text string")
    cuts = []
    for parts in (1, 8):
        rows.repartition(parts).write.parquet(f"{tmp_path}/{parts}/documents.parquet")
        cuts.append({r["doc_id"]: r["ids"] for r in jobs.subword_pieces(spark, f"{tmp_path}/{parts}", path).collect()})
    assert cuts[0] == cuts[1] and len({tuple(ids) for ids in cuts[0].values()}) > 50
