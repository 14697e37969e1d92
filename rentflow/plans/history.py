"""What posting leaves behind beyond the tables: versions of documents, and units still to buy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators import posting
from rentflow.operators.lines import line_total
from rentflow.plans.postings import LINE_WALK_CTES
from rentflow.sources.schemas import MONEY, MONEY_SUM

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"


def _posted(db: Db) -> posting.Posting:
    return posting.post(db, posting.distinct_payments(db["payment_request"]), posting.distinct_lines(db["line_request"]))


def _line_changes(db: Db, accepted: DataFrame) -> DataFrame:
    """What each accepted line request changes in its document: lines, units, sum of prices and number of priced lines."""
    stored = db["rent_line"].select(DOC, "article", F.lit(1).alias("_stored"), F.col("price").cast(MONEY).alias("_price"))
    before = Window.partitionBy(DOC, "article").orderBy("seq")
    new = accepted.join(stored, on=[DOC, "article"], how="left") \
        .withColumn("_new", line_total("rent_quantity", "unit_price").cast(MONEY)).withColumn("_first", F.row_number().over(before) == 1) \
        .withColumn("_old", F.when(F.col("_first"), F.col("_price")).otherwise(F.lag("_new").over(before)))
    return new.select(
        DOC, "seq", F.when(F.col("_first") & F.col("_stored").isNull(), 1).otherwise(0).cast("long").alias("lines"),
        (F.col("rent_quantity") - F.col("previous")).cast("long").alias("units"),
        (F.coalesce("_new", F.lit(0)) - F.coalesce("_old", F.lit(0))).cast(MONEY_SUM).alias("due"),
        (F.col("_new").isNotNull().cast("long") - F.col("_old").isNotNull().cast("long")).alias("priced"), F.lit(0).alias("paid"))


def document_versions(db: Db) -> DataFrame:
    """Every version of each document that posting both feeds produces, with the requests between which it was valid.

    Version 1 is the stored document; each accepted request starts the next one.
    """
    accepted = _posted(db).outcomes.where((F.col("status") == posting.ACCEPTED) & F.col(DOC).isNotNull())
    lines = db["rent_line"].groupBy(DOC).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("rent_quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("due"), F.count("price").alias("priced"))
    paid = db["payment"].select(DOC, F.lit(1).alias("paid")).distinct()
    stored = db["rent_doc"].select(DOC).join(lines, on=DOC, how="left").join(paid, on=DOC, how="left") \
        .select(DOC, F.lit(None).cast("long").alias("seq"), "lines", "units", "due", "priced", "paid")
    payments = accepted.where("kind = 'payment'").select(
        DOC, "seq", *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("lines", "long"), ("units", "long"), ("due", MONEY_SUM), ("priced", "long"))], F.lit(1).alias("paid"))
    received = db["request_receipt"].select("seq", F.col("received_at").alias("changed_at"))
    changes = _line_changes(db, accepted.where("kind = 'line'")).unionByName(payments) \
        .join(received, on="seq", how="left").join(db["rent_doc"].select(DOC), on=DOC, how="left_semi")
    order = Window.partitionBy(DOC).orderBy(F.col("seq").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    versions = stored.unionByName(changes, allowMissingColumns=True).select(
        DOC, F.row_number().over(order).alias("version"), F.col("seq").alias("from_seq"), F.lead("seq").over(order).alias("to_seq"), "changed_at",
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ("lines", "units", "due", "priced", "paid")])
    return versions.select(
        DOC, "version", "from_seq", "to_seq", "changed_at", F.col("lines").cast("long").alias("lines"),
        F.col("units").cast("long").alias("units"), F.when(F.col("priced") > 0, F.col("due").cast(MONEY_SUM)).alias("amount_due"),
        (F.col("paid") > 0).alias("paid"))


def plan_purchases(db: Db) -> DataFrame:
    """Per product, the units that documents asked for and still lack after posting both feeds, and how many to buy.

    A document lacks an article if its last request for it found too little stock and the
    document is still unpaid.  What it held before that request it still holds.  Requests
    without a document each count as one.
    """
    result = _posted(db)
    lines = result.outcomes.where("kind = 'line'").select("seq", DOC, "article", "rent_quantity", "previous", "status")
    last = lines.where(F.col(DOC).isNotNull()).groupBy(DOC, "article").agg(
        F.max_by(F.struct("rent_quantity", "previous", "status"), "seq").alias("last")).select(DOC, "article", "last.*")
    short = F.col("status") == posting.OUT_OF_STOCK
    known = last.where(short).join(result.tables["payment"].select(DOC), on=DOC, how="left_anti") \
        .select("article", (F.col("rent_quantity") - F.col("previous")).alias("units"))
    unknown = lines.where(short & F.col(DOC).isNull()).select("article", F.col("rent_quantity").cast("long").alias("units"))
    missing = known.unionByName(unknown).where("units > 0").groupBy("article").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("units").alias("missing_units"))
    stock = result.tables["product"].select("article", F.col("quantity").cast("int").alias("stock"))
    return missing.join(stock, on="article").select(
        "article", "documents", "missing_units", "stock",
        F.greatest(F.col("missing_units") - F.coalesce("stock", F.lit(0)), F.lit(0)).cast("long").alias("to_buy"))


# Reference SQL for DuckDB where only lines are posted: the units still lacking.
PLAN_PURCHASES_OF_LINES_SQL = LINE_WALK_CTES + """,
last AS (SELECT number_rent_doc, article, arg_max({'q': rent_quantity, 's': status}, seq) AS r FROM outcome
         WHERE number_rent_doc IS NOT NULL GROUP BY ALL),
lack AS (
  SELECT a.article, a.r.q - COALESCE(l.rent_quantity, 0) AS units FROM last a
  LEFT JOIN final_lines l ON l.number_rent_doc = a.number_rent_doc AND l.article = a.article
  WHERE a.r.s = 'OUT_OF_STOCK' AND a.number_rent_doc NOT IN (SELECT number_rent_doc FROM payment)
  UNION ALL SELECT article, rent_quantity FROM outcome WHERE status = 'OUT_OF_STOCK' AND number_rent_doc IS NULL)
SELECT k.article, COUNT(*) AS documents, CAST(SUM(k.units) AS BIGINT) AS missing_units, CAST(ANY_VALUE(s.quantity) AS INT) AS stock,
       CAST(GREATEST(SUM(k.units) - COALESCE(ANY_VALUE(s.quantity), 0), 0) AS BIGINT) AS to_buy
FROM lack k JOIN final_stock s ON s.article = k.article WHERE k.units > 0 GROUP BY k.article
"""
