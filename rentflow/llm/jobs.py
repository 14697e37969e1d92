"""The operators as jobs over the tables of one folder: ``job(spark, path)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm import (
    graphs,
    language,
    licenses,
    mixing,
    neighbours,
    periods,
    pieces,
    prefixes,
    quality,
    secrets,
    simhash,
    topk,
    warc,
)
from rentflow.llm.common import held_out, saved, table
from rentflow.llm.vectors import usable
from rentflow.session import work_dir


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents not held out."""
    documents = table(spark, path, "documents", "doc_id", "text")
    features = saved(documents.select("doc_id", quality.text_statistics("text").alias("features")), "quality")
    model = quality.fit(quality.labelled(features.where(~held_out()), table(spark, path, "labels", "doc_id", "quality")))
    return features.select("doc_id", held_out().alias("held_out"), quality.score(model, F.col("features")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.groups(table(spark, path, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds, a digest of those, and all spans."""
    found = table(spark, path, "documents", "doc_id", "text").select("doc_id", secrets.secret_spans("text").alias("found"))
    plain = secrets.of_kinds("found", *secrets.PATTERN_KINDS)
    return found.select(
        "doc_id", *[F.size(secrets.of_kinds("found", k)).cast("long").alias(f"n_{k}") for k in secrets.PATTERN_KINDS],
        F.sha2(secrets.listed(plain), 256).alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Words that the training mixture takes from every document, in training order."""
    documents = table(spark, path, "documents", "doc_id", "source", "text")
    return mixing.mixture(saved(mixing.sizes(documents), "mixing")) \
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "place") \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licences named in every document, with the places of the fixed phrases."""
    found = table(spark, path, "documents", "doc_id", "text").select("doc_id", licenses.found_licenses("text").alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min("found.places").alias("first_word"), F.array_max("found.places").alias("last_word"),
        F.array_join("found.phrase_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"),
        "found.score")


def language_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document, learnt from documents not held out."""
    documents = table(spark, path, "documents", "doc_id", "text", "lang")
    trees = language.learn(documents.where(~held_out()))
    shared = spark.sparkContext.broadcast(trees) if trees else None
    return documents.select("doc_id", held_out().alias("held_out"), language.predicted("text", shared).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 5 nearest vectors found, by cosine, for every vector whose id is divisible by 50."""
    vectors = neighbours.with_direction(table(spark, path, "embeddings", "vec_id", "embedding"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def largest_inner_products(spark: SparkSession, path: str) -> DataFrame:
    """The 10 largest whole-number inner products for every vector whose id is divisible by 100."""
    vectors = saved(topk.whole_numbers(usable(table(spark, path, "embeddings", "vec_id", "embedding"))), "products")
    return topk.largest_products(vectors, vectors.where("vec_id % 100 = 0"))


def page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page written to web archives under the shared work folder and read back."""
    archives = f"{work_dir(spark, 'archives')}/pages"
    warc.write(table(spark, path, "pages", "page_id", "url", F.encode("html", "UTF-8").alias("payload")), archives)
    return warc.read(spark, archives)


def subword_pieces(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document under merge-dropout, and whether they decode to its text.

    ``model`` is a SentencePiece BPE model, by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    return encoded_documents(table(spark, path, "documents", "doc_id", "text"), model)


def encoded_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, n_pieces, lossless) for the rows of ``documents``, which come straight from Parquet files.

    Where ids repeat, a row's place in its file makes each repetition differ.  Otherwise
    the pieces do not depend on how the rows are spread over files.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    once = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    return pieces.encoded(documents, pieces.shared(documents.sparkSession, model),
                          None if once else F.xxhash64(part, "_metadata.row_index"))


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links of every vector with those of cosine 0.95 or more, and the smallest vec_id of its group."""
    found = graphs.groups(table(spark, path, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every text: their number, the longest, and digests of all and of the text without them."""
    found = documents.select("doc_id", periods.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
        (-F.col("longest.less")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.less")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_trie(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie of conversations; ``silent`` names those without turns."""
    return prefixes.trie(turns, silent)
