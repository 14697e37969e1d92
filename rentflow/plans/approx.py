"""Approximate summaries: distinct counts, quantiles, heavy hitters and audit samples.

Sketch-based aggregates (theta sketches for distinct counts, Greenwald-Khanna for
quantiles) merge partial states across tasks, so their memory stays bounded
per group however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"

# Size of distinct-count sketches: 2 ** 16 hashes, exact below that and within 1% or so above.
SKETCH_BITS = 16
# Accuracy of percentile sketches: rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def distinct(column: str) -> Column:
    """Distinct non-NULL values of ``column`` in each group, exact up to ``2 ** SKETCH_BITS`` of them."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS)), F.lit(0)).cast("double")


def approx_distinct_renters_per_category(db: Db) -> DataFrame:
    """Per document category: exact document count and approximate distinct renters."""
    return db["rent_doc"].groupBy("cat_number").agg(
        F.count(F.lit(1)).cast("long").alias("documents"), distinct("id").alias("approx_renters"))


def rental_hours() -> Column:
    """Actual rental length in hours, from issue to return."""
    return F.timestamp_diff("MICROSECOND", F.col("date_leave"), F.col("date_return")).cast("double") / 3.6e9


def approx_rental_hours_quantiles(db: Db) -> DataFrame:
    """Per document category: count and approximate 50th, 90th and 99th percentile of rental hours."""
    docs = db["rent_doc"].where(
        F.col("date_leave").isNotNull() & F.col("date_return").isNotNull()
        & (F.col("date_return") >= F.col("date_leave"))
    ).select("cat_number", rental_hours().alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return docs.groupBy("cat_number").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "cat_number", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_articles(db: Db, share: float = 0.01) -> DataFrame:
    """Articles on at least ``share`` of all rental lines, with their line counts.

    Counting per article is a partial aggregation: each task sends one count per
    article it saw, so the shuffle is bounded by the number of articles, and the
    counts are exact (well inside the allowed error).
    """
    lines = db["rent_line"].select("article")
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("article").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= total * F.lit(share)).select(
        "article", "approx_lines", (F.col("approx_lines") / total).alias("share"))


def approx_distinct_products_per_month(db: Db) -> DataFrame:
    """Per month of issue: lines on issued documents and approximate distinct articles among them."""
    docs = db["rent_doc"].where(F.col("date_leave").isNotNull()).select(
        DOC, F.trunc(F.to_date("date_leave"), "month").alias("month"))
    return db["rent_line"].select(DOC, "article").join(docs, on=DOC, how="inner").groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), distinct("article").alias("approx_products"))


def sample_documents_for_audit(db: Db, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each document chosen independently with probability ``fraction``.

    The choice is a hash of the document number and the seed, so it does not
    depend on how the table is split into files or partitions: the same seed and
    input give the same sample on any cluster.
    """
    draw = F.pmod(F.xxhash64(F.col(DOC), F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return db["rent_doc"].where(draw < F.lit(fraction)).select(DOC, "id", "cat_number")
