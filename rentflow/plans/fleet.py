"""Planning the fleet: peak demand, products rented together and movements of stock."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators import posting
from rentflow.operators.relational import running_totals
from rentflow.plans.postings import LINE_WALK_CTES

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"


def peak_units_out(db: Db) -> DataFrame:
    """Per product, the most units ever out at one moment, and when that was first reached.

    Units leave at ``date_leave`` and are back at ``date_return``, so those returned at the
    moment others leave are not out with them.  At one moment returns come first in the running
    total, so it never passes the units out once all changes of the moment are made.
    """
    stays = db["rent_doc"].select(DOC, "date_leave", "date_return").where(F.col("date_leave").isNotNull()) \
        .where(F.col("date_return").isNull() | (F.col("date_return") > F.col("date_leave")))
    units = F.col("rent_quantity").cast("long")
    steps = [F.struct(moment.alias("moment"), change.alias("units"))
             for moment, change in ((F.col("date_leave"), units), (F.col("date_return"), -units))]
    moves = db["rent_line"].where("rent_quantity > 0").join(stays, on=DOC).select("article", F.inline(F.array(*steps)))
    changes = moves.where(F.col("moment").isNotNull())
    peaks = running_totals(changes, "article", ["moment", "units"], "units", "out").groupBy("article").agg(
        F.max("out").alias("peak_units"), F.min_by("moment", F.struct(-F.col("out"), "moment")).alias("peak_from"))
    return db["product"].select("article").join(peaks, on="article", how="left") \
        .select("article", F.coalesce("peak_units", F.lit(0)).cast("long").alias("peak_units"), "peak_from")


PEAK_UNITS_OUT_SQL = """
WITH stay AS (
  SELECT l.article, l.rent_quantity AS units, d.date_leave, d.date_return
  FROM rent_line l JOIN rent_doc d ON d.number_rent_doc = l.number_rent_doc
  WHERE l.rent_quantity > 0 AND d.date_leave IS NOT NULL AND (d.date_return IS NULL OR d.date_return > d.date_leave)),
change AS (
  SELECT article, date_leave AS moment, units FROM stay
  UNION ALL SELECT article, date_return, -units FROM stay WHERE date_return IS NOT NULL),
level AS (SELECT DISTINCT article, moment, SUM(units) OVER (PARTITION BY article ORDER BY moment) AS units FROM change),
best AS (SELECT article, MAX(units) AS units FROM level GROUP BY article)
SELECT p.article, CAST(COALESCE(b.units, 0) AS BIGINT) AS peak_units,
       (SELECT MIN(moment) FROM level l WHERE l.article = p.article AND l.units = b.units) AS peak_from
FROM product p LEFT JOIN best b ON b.article = p.article
"""


def products_rented_together(db: Db) -> DataFrame:
    """Every pair of products that a document holds, with how much more often than by chance.

    ``lift`` divides the documents that hold both by the number to expect if the two were
    rented independently.
    """
    held = db["rent_line"].select(DOC, "article").distinct()
    holding = held.groupBy("article").agg(F.count(F.lit(1)).cast("double").alias("documents"))
    pairs = held.select(DOC, F.col("article").alias("article_a")) \
        .join(held.select(DOC, F.col("article").alias("article_b")), on=DOC).where("article_a < article_b") \
        .groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("documents"))
    total = db["rent_line"].agg(F.count_distinct(DOC)).scalar()
    return pairs.join(holding.toDF("article_a", "_a"), on="article_a").join(holding.toDF("article_b", "_b"), on="article_b") \
        .select("article_a", "article_b", "documents",
                (F.col("documents").cast("double") * total / (F.col("_a") * F.col("_b"))).alias("lift"))


PRODUCTS_RENTED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT number_rent_doc, article FROM rent_line),
n AS (SELECT article, COUNT(*) AS n FROM held GROUP BY article)
SELECT a.article AS article_a, b.article AS article_b, COUNT(*) AS documents,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT number_rent_doc) FROM held)
         / (ANY_VALUE(na.n) * ANY_VALUE(nb.n)) AS lift
FROM held a JOIN held b ON a.number_rent_doc = b.number_rent_doc AND a.article < b.article
JOIN n na ON na.article = a.article JOIN n nb ON nb.article = b.article
GROUP BY a.article, b.article
"""


def stock_movements(db: Db) -> DataFrame:
    """Per article and day of receipt, units reserved and released by accepted line requests.

    Requests are judged in ``seq`` order, whatever the time they came in; those without a
    time of receipt share a day of their own.
    """
    outcomes = posting.post(db, None, posting.distinct_lines(db["line_request"])).outcomes
    change = F.col("rent_quantity").cast("long") - F.col("previous")
    accepted = outcomes.where(F.col("status") == posting.ACCEPTED).select("seq", "article", change.alias("change"))
    return accepted.join(db["request_receipt"], on="seq", how="left") \
        .groupBy("article", F.to_date("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.greatest("change", F.lit(0))).cast("long").alias("reserved"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).cast("long").alias("released"))


STOCK_MOVEMENTS_SQL = LINE_WALK_CTES + """
SELECT o.article, CAST(r.received_at AS DATE) AS day, COUNT(*) AS requests,
       CAST(SUM(GREATEST(o.rent_quantity - o.previous, 0)) AS BIGINT) AS reserved,
       CAST(SUM(GREATEST(o.previous - o.rent_quantity, 0)) AS BIGINT) AS released
FROM outcome o LEFT JOIN request_receipt r ON r.seq = o.seq
WHERE o.status = 'ACCEPTED' GROUP BY ALL
"""
