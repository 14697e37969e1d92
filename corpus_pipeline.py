"""Preparation of a training corpus: from raw documents to subword pieces, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the tables.  It
works on all rows that its predecessor kept and returns them with the same columns; the
last one returns the encoded documents.  ``run`` writes every stage's result to the
shared work folder and reads it back for the next, so a lost executor or a failed stage
costs no earlier work.

Run with ``corpus_pipeline.run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.llm import jobs, mixing, quality, secrets, simhash
from rentflow.llm.common import held_out, saved, table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    learnt_from = docs.where(~held_out()).select("doc_id", quality.text_statistics("text").alias("features"))
    model = quality.fit(quality.labelled(learnt_from, table(spark, sf_dir, "labels", "doc_id", "quality")))
    return quality.accepted(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by their kind."""
    return secrets.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their target weights."""
    return mixing.in_training_order(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that the mixture holds."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put the table ``documents`` under ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
