"""Operational views of rentals: documents out and overdue, penalties, balances and revenue.

Lines are always folded per document (or per article) before they meet the
document, renter or product tables, so the largest table is shuffled once and
hot keys are absorbed by partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.rental import (
    as_of_literal,
    due_time,
    end_time,
    is_out,
    is_overdue,
    late_days,
    late_penalty,
    long_label,
    short_label,
)
from rentflow.operators.payments import amount_due
from rentflow.operators.relational import dense_rank_desc, top_k_with_ties
from rentflow.sources.schemas import MONEY_SUM, PENALTY

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"
AS_OF_SQL = "TIMESTAMP '2026-01-01 12:00:00'"
DUE_SQL = "(d.date_leave + to_days(d.time_for_rent))"
END_SQL = f"COALESCE(d.date_return, {AS_OF_SQL})"


def renter_names(db: Db) -> DataFrame:
    """Display name per renter (company name first, else the person's name) and the subtype found."""
    legal = db["legal_person"].select("id", "firm_name", F.lit(True).alias("_company"))
    private = db["private_person"].select("id", "fio", F.lit(True).alias("_person"))
    joined = db["renter"].select("id").join(legal, on="id", how="left").join(private, on="id", how="left")
    return joined.select(
        "id",
        F.coalesce("firm_name", "fio").alias("name"),
        F.when(F.col("_company"), F.lit("company")).when(F.col("_person"), F.lit("person"))
        .otherwise(F.lit("unknown")).alias("kind"),
    )


RENTER_NAMES_SQL = """
SELECT r.id, COALESCE(l.firm_name, p.fio) AS name,
  CASE WHEN l.id IS NOT NULL THEN 'company' WHEN p.id IS NOT NULL THEN 'person' ELSE 'unknown' END AS kind
FROM renter r LEFT JOIN legal_person l ON l.id = r.id LEFT JOIN private_person p ON p.id = r.id
"""


def _units_per_doc(db: Db) -> DataFrame:
    return db["rent_line"].groupBy(DOC).agg(F.sum("rent_quantity").alias("units"))


def documents_out(db: Db) -> DataFrame:
    """Documents issued and not returned, with their due time and units on hand."""
    docs = db["rent_doc"].where(is_out()).select(DOC, "id", "date_leave", due_time().alias("due"))
    return docs.join(_units_per_doc(db), on=DOC, how="left").select(
        DOC, "id", "date_leave", "due", F.col("units").cast("long").alias("units"))


DOCUMENTS_OUT_SQL = """
SELECT d.number_rent_doc, d.id, d.date_leave, d.date_leave + to_days(d.time_for_rent) AS due,
       CAST((SELECT SUM(l.rent_quantity) FROM rent_line l WHERE l.number_rent_doc = d.number_rent_doc) AS BIGINT)
         AS units
FROM rent_doc d WHERE d.date_leave IS NOT NULL AND d.date_return IS NULL
"""


def overdue_documents(db: Db, as_of: dt.datetime | None = None) -> DataFrame:
    """Documents returned late, or still out past their due time at ``as_of``."""
    return db["rent_doc"].where(is_overdue(as_of)).select(
        DOC, "id",
        due_time().alias("due"),
        end_time(as_of).alias("end_time"),
        late_days(due_time(), end_time(as_of)).alias("late_days"),
        F.col("date_return").isNull().alias("still_out"),
    )


OVERDUE_DOCUMENTS_SQL = f"""
SELECT d.number_rent_doc, d.id, {DUE_SQL} AS due, {END_SQL} AS end_time,
       CAST(date_diff('day', {DUE_SQL}, {END_SQL}) AS INTEGER) AS late_days, d.date_return IS NULL AS still_out
FROM rent_doc d WHERE {END_SQL} > {DUE_SQL}
"""


def late_penalty_lines(db: Db, as_of: dt.datetime | None = None) -> DataFrame:
    """Late penalty of every line on an overdue document, rounded per line."""
    overdue = overdue_documents(db, as_of).select(DOC, "due", "end_time", "late_days")
    lines = db["rent_line"].select(DOC, "article", "price")
    return lines.join(overdue, on=DOC, how="inner").select(
        DOC, "article", "price", "late_days",
        late_penalty("price", F.col("due"), F.col("end_time")).alias("penalty"))


LATE_PENALTY_LINES_SQL = f"""
SELECT l.number_rent_doc, l.article, l.price,
       CAST(date_diff('day', {DUE_SQL}, {END_SQL}) AS INTEGER) AS late_days,
       CAST(l.price * 0.01 * date_diff('day', {DUE_SQL}, {END_SQL}) AS DECIMAL(20,2)) AS penalty
FROM rent_line l JOIN rent_doc d ON d.number_rent_doc = l.number_rent_doc
WHERE {END_SQL} > {DUE_SQL}
"""


def product_labels(db: Db) -> DataFrame:
    """The two printed labels of each product."""
    return db["product"].select(
        "article", short_label("product_name", "article").alias("short_label"),
        long_label("manufacturer", "article").alias("long_label"))


PRODUCT_LABELS_SQL = """
SELECT article,
  product_name || ' - art. ' || CASE WHEN length(CAST(article AS VARCHAR)) <= 3 THEN CAST(article AS VARCHAR)
                                     ELSE '*' END AS short_label,
  manufacturer || ' - art. ' || CAST(article AS VARCHAR) AS long_label
FROM product
"""


def payable_documents(db: Db) -> DataFrame:
    """Existing unpaid documents with at least one priced line, and the amount due."""
    due = amount_due(db["rent_line"]).where(F.col("priced_lines") > 0).select(DOC, "amount_due")
    return db["rent_doc"].select(DOC, "id") \
        .join(db["payment"].select(DOC), on=DOC, how="left_anti") \
        .join(due, on=DOC, how="inner")


PAYABLE_DOCUMENTS_SQL = """
SELECT d.number_rent_doc, d.id, CAST(SUM(l.price) AS DECIMAL(38,4)) AS amount_due
FROM rent_doc d JOIN rent_line l ON l.number_rent_doc = d.number_rent_doc
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.number_rent_doc = d.number_rent_doc)
GROUP BY d.number_rent_doc, d.id HAVING COUNT(l.price) > 0
"""


def renter_balances(db: Db) -> DataFrame:
    """Per renter: documents, billed total, paid total and open balance, each counted once."""
    billed = db["rent_line"].groupBy(DOC).agg(F.sum("price").alias("_billed"))
    paid = db["payment"].select(DOC, F.col("paid_sum").alias("_paid"))
    per_doc = db["rent_doc"].select(DOC, "id").join(billed, on=DOC, how="left").join(paid, on=DOC, how="left")
    per_renter = per_doc.groupBy("id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("_billed").alias("billed"),
        F.sum("_paid").alias("paid"))
    zero = F.lit(0).cast(MONEY_SUM)
    out = db["renter"].select("id").join(per_renter, on="id", how="left").select(
        "id",
        F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.col("billed").cast(MONEY_SUM), zero).alias("billed"),
        F.coalesce(F.col("paid").cast(MONEY_SUM), zero).alias("paid"))
    return out.withColumn("balance", (F.col("billed") - F.col("paid")).cast(MONEY_SUM))


RENTER_BALANCES_SQL = """
WITH b AS (SELECT number_rent_doc, SUM(price) AS billed FROM rent_line GROUP BY number_rent_doc),
pd AS (SELECT d.id, COUNT(*) AS documents, SUM(b.billed) AS billed, SUM(p.paid_sum) AS paid
       FROM rent_doc d LEFT JOIN b ON b.number_rent_doc = d.number_rent_doc
       LEFT JOIN payment p ON p.number_rent_doc = d.number_rent_doc GROUP BY d.id)
SELECT r.id, CAST(COALESCE(pd.documents, 0) AS BIGINT) AS documents,
       CAST(COALESCE(pd.billed, 0) AS DECIMAL(38,4)) AS billed, CAST(COALESCE(pd.paid, 0) AS DECIMAL(38,4)) AS paid,
       CAST(COALESCE(pd.billed, 0) - COALESCE(pd.paid, 0) AS DECIMAL(38,4)) AS balance
FROM renter r LEFT JOIN pd ON pd.id = r.id
"""


def unpaid_documents_aging(db: Db, as_of: dt.datetime | None = None) -> DataFrame:
    """Returned, priced, unpaid documents by age since return: documents and amount per bucket."""
    due = amount_due(db["rent_line"]).where(F.col("priced_lines") > 0).select(DOC, "amount_due")
    docs = db["rent_doc"].where(F.col("date_return").isNotNull()).select(DOC, "date_return") \
        .join(db["payment"].select(DOC), on=DOC, how="left_anti").join(due, on=DOC, how="inner")
    age = F.datediff(as_of_literal(as_of), F.col("date_return"))
    bucket = (F.when(age <= 30, F.lit("0-30")).when(age <= 90, F.lit("31-90"))
              .when(age <= 365, F.lit("91-365")).otherwise(F.lit("over_365")))
    return docs.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.sum("amount_due").cast(MONEY_SUM).alias("amount"))


UNPAID_DOCUMENTS_AGING_SQL = f"""
WITH due AS (SELECT number_rent_doc, SUM(price) AS amount_due FROM rent_line GROUP BY number_rent_doc
             HAVING COUNT(price) > 0),
x AS (SELECT d.number_rent_doc, date_diff('day', d.date_return, {AS_OF_SQL}) AS age, due.amount_due
      FROM rent_doc d JOIN due ON due.number_rent_doc = d.number_rent_doc
      WHERE d.date_return IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.number_rent_doc = d.number_rent_doc))
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365'
            ELSE 'over_365' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS documents, CAST(SUM(amount_due) AS DECIMAL(38,4)) AS amount
FROM x GROUP BY 1
"""


def revenue_by_category_month(db: Db) -> DataFrame:
    """Issued documents, units and billed totals per document category and month of issue."""
    per_doc = db["rent_line"].groupBy(DOC).agg(F.sum("rent_quantity").alias("_units"),
                                               F.sum("price").alias("_revenue"))
    docs = db["rent_doc"].where(F.col("date_leave").isNotNull()).select(
        DOC, "cat_number", F.trunc(F.to_date("date_leave"), "month").alias("month"))
    grouped = docs.join(per_doc, on=DOC, how="left").groupBy("cat_number", "month").agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))
    names = db["category"].select("cat_number", "cat_name")
    return grouped.join(names, on="cat_number", how="left").select(
        "cat_number", "cat_name", "month", "documents", "units", "revenue")


REVENUE_BY_CATEGORY_MONTH_SQL = """
WITH pd AS (SELECT number_rent_doc, SUM(rent_quantity) AS units, SUM(price) AS revenue
            FROM rent_line GROUP BY number_rent_doc),
g AS (SELECT d.cat_number, CAST(date_trunc('month', d.date_leave) AS DATE) AS month, COUNT(*) AS documents,
             SUM(pd.units) AS units, SUM(pd.revenue) AS revenue
      FROM rent_doc d LEFT JOIN pd ON pd.number_rent_doc = d.number_rent_doc
      WHERE d.date_leave IS NOT NULL GROUP BY 1, 2)
SELECT g.cat_number, c.cat_name, g.month, CAST(g.documents AS BIGINT) AS documents,
       CAST(g.units AS BIGINT) AS units, CAST(g.revenue AS DECIMAL(38,4)) AS revenue
FROM g LEFT JOIN category c ON c.cat_number = g.cat_number
"""


def manufacturer_key(column: str = "manufacturer"):
    """Manufacturer with surrounding white space removed and lower-cased; NULL when empty."""
    trimmed = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return F.when(F.length(trimmed) > 0, trimmed)


def rentals_by_manufacturer(db: Db) -> DataFrame:
    """Products, lines, units and revenue per manufacturer, spelling variants merged."""
    per_article = db["rent_line"].groupBy("article").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("rent_quantity").alias("_units"), F.sum("price").alias("_revenue"))
    products = db["product"].select("article", manufacturer_key().alias("manufacturer_key"))
    return products.join(per_article, on="article", how="left").groupBy("manufacturer_key").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))


RENTALS_BY_MANUFACTURER_SQL = r"""
WITH p AS (SELECT article, CASE WHEN length(lower(regexp_replace(manufacturer, '^\s+|\s+$', '', 'g'))) > 0
                                THEN lower(regexp_replace(manufacturer, '^\s+|\s+$', '', 'g')) END AS k
           FROM product)
SELECT p.k AS manufacturer_key, CAST(COUNT(DISTINCT p.article) AS BIGINT) AS products,
       CAST(COUNT(l.article) AS BIGINT) AS lines, CAST(SUM(l.rent_quantity) AS BIGINT) AS units,
       CAST(SUM(l.price) AS DECIMAL(38,4)) AS revenue
FROM p LEFT JOIN rent_line l ON l.article = p.article GROUP BY p.k
"""


def daily_issues_returns(db: Db) -> DataFrame:
    """Per calendar day: documents issued, returned, and returned late."""
    docs = db["rent_doc"].select("date_leave", "date_return", "time_for_rent")
    issued = docs.where(F.col("date_leave").isNotNull()).select(
        F.to_date("date_leave").alias("day"), F.lit(1).alias("i"), F.lit(0).alias("r"), F.lit(0).alias("l"))
    late = F.coalesce(F.col("date_return") > due_time(), F.lit(False))
    returned = docs.where(F.col("date_return").isNotNull()).select(
        F.to_date("date_return").alias("day"), F.lit(0).alias("i"), F.lit(1).alias("r"), late.cast("int").alias("l"))
    return issued.unionByName(returned).groupBy("day").agg(
        F.sum("i").cast("long").alias("issued"), F.sum("r").cast("long").alias("returned"),
        F.sum("l").cast("long").alias("returned_late"))


DAILY_ISSUES_RETURNS_SQL = """
WITH e AS (
  SELECT CAST(date_leave AS DATE) AS day, 1 AS i, 0 AS r, 0 AS l FROM rent_doc WHERE date_leave IS NOT NULL
  UNION ALL
  SELECT CAST(date_return AS DATE), 0, 1,
         CASE WHEN date_return > date_leave + to_days(time_for_rent) THEN 1 ELSE 0 END
  FROM rent_doc WHERE date_return IS NOT NULL)
SELECT day, CAST(SUM(i) AS BIGINT) AS issued, CAST(SUM(r) AS BIGINT) AS returned,
       CAST(SUM(l) AS BIGINT) AS returned_late
FROM e GROUP BY day
"""


def product_utilization(db: Db) -> DataFrame:
    """Per product: units out on documents not yet returned versus units in stock."""
    out_docs = db["rent_doc"].where(is_out()).select(DOC)
    per_article = db["rent_line"].select(DOC, "article", "rent_quantity") \
        .join(out_docs, on=DOC, how="left_semi").groupBy("article") \
        .agg(F.sum("rent_quantity").alias("_out"))
    joined = db["product"].select("article", F.col("quantity").alias("stock")) \
        .join(per_article, on="article", how="left")
    units_out = F.coalesce(F.col("_out"), F.lit(0)).cast("long")
    denom = units_out + F.col("stock")
    return joined.select(
        "article", "stock", units_out.alias("units_out"),
        F.when(F.col("stock").isNotNull() & (denom > 0), units_out.cast("double") / denom.cast("double"))
        .alias("utilization"))


PRODUCT_UTILIZATION_SQL = """
WITH o AS (SELECT l.article, SUM(l.rent_quantity) AS u FROM rent_line l JOIN rent_doc d
           ON d.number_rent_doc = l.number_rent_doc
           WHERE d.date_leave IS NOT NULL AND d.date_return IS NULL GROUP BY l.article)
SELECT p.article, p.quantity AS stock, CAST(COALESCE(o.u, 0) AS BIGINT) AS units_out,
       CASE WHEN p.quantity IS NOT NULL AND COALESCE(o.u, 0) + p.quantity > 0
            THEN CAST(COALESCE(o.u, 0) AS DOUBLE) / (COALESCE(o.u, 0) + p.quantity) END AS utilization
FROM product p LEFT JOIN o ON o.article = p.article
"""


def late_return_rate_by_category(db: Db) -> DataFrame:
    """Share of returned documents that came back late, per renter category."""
    docs = db["rent_doc"].where(
        F.col("date_leave").isNotNull() & F.col("date_return").isNotNull() & F.col("time_for_rent").isNotNull()
    ).select("id", (F.col("date_return") > due_time()).alias("_late"))
    renters = db["renter"].select("id", "cat_number")
    return docs.join(renters, on="id", how="left").groupBy("cat_number").agg(
        F.count(F.lit(1)).cast("long").alias("returned"),
        F.count(F.when(F.col("_late"), 1)).cast("long").alias("late"),
    ).withColumn("late_rate", F.col("late").cast("double") / F.col("returned").cast("double"))


LATE_RETURN_RATE_BY_CATEGORY_SQL = """
SELECT r.cat_number, CAST(COUNT(*) AS BIGINT) AS returned,
       CAST(COUNT(*) FILTER (WHERE d.date_return > d.date_leave + to_days(d.time_for_rent)) AS BIGINT) AS late,
       CAST(COUNT(*) FILTER (WHERE d.date_return > d.date_leave + to_days(d.time_for_rent)) AS DOUBLE) / COUNT(*)
         AS late_rate
FROM rent_doc d LEFT JOIN renter r ON r.id = d.id
WHERE d.date_leave IS NOT NULL AND d.date_return IS NOT NULL AND d.time_for_rent IS NOT NULL
GROUP BY r.cat_number
"""


def top_products_by_revenue(db: Db, k: int = 10) -> DataFrame:
    """The ``k`` articles with the greatest billed line total, ties at the last place kept."""
    revenue = db["rent_line"].groupBy("article").agg(F.sum("price").cast(MONEY_SUM).alias("revenue")) \
        .where(F.col("revenue").isNotNull())
    top = top_k_with_ties(revenue, "revenue", k)
    names = db["product"].select("article", "product_name")
    return top.join(names, on="article", how="left").select("article", "product_name", "revenue", "rank")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT article, CAST(SUM(price) AS DECIMAL(38,4)) AS revenue FROM rent_line GROUP BY article
           HAVING COUNT(price) > 0),
k AS (SELECT r.*, CAST(RANK() OVER (ORDER BY revenue DESC) AS BIGINT) AS rank FROM r)
SELECT k.article, p.product_name, k.revenue, k.rank FROM k LEFT JOIN product p ON p.article = k.article
WHERE k.revenue >= (SELECT MIN(revenue) FROM (SELECT revenue FROM r ORDER BY revenue DESC LIMIT 10))
"""


def top_renters_by_penalty(db: Db, as_of: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """The ``k`` renters owing the greatest late penalty at ``as_of``, ties at the last place kept."""
    lines = late_penalty_lines(db, as_of).select(DOC, "penalty")
    per_doc = lines.groupBy(DOC).agg(F.sum("penalty").alias("_p"))
    docs = db["rent_doc"].where(F.col("id").isNotNull()).select(DOC, "id")
    per_renter = docs.join(per_doc, on=DOC, how="inner").groupBy("id") \
        .agg(F.sum("_p").cast(PENALTY).alias("penalty")).where(F.col("penalty") > 0)
    return top_k_with_ties(per_renter, "penalty", k).select("id", "penalty", "rank")


TOP_RENTERS_BY_PENALTY_SQL = f"""
WITH pl AS (SELECT d.id, CAST(l.price * 0.01 * date_diff('day', {DUE_SQL}, {END_SQL}) AS DECIMAL(20,2)) AS p
            FROM rent_line l JOIN rent_doc d ON d.number_rent_doc = l.number_rent_doc
            WHERE {END_SQL} > {DUE_SQL} AND d.id IS NOT NULL),
r AS (SELECT id, CAST(SUM(p) AS DECIMAL(38,2)) AS penalty FROM pl GROUP BY id HAVING SUM(p) > 0),
k AS (SELECT r.*, CAST(RANK() OVER (ORDER BY penalty DESC) AS BIGINT) AS rank FROM r)
SELECT id, penalty, rank FROM k
WHERE penalty >= (SELECT MIN(penalty) FROM (SELECT penalty FROM r ORDER BY penalty DESC LIMIT 10))
"""


def rank_renters_by_documents(db: Db) -> DataFrame:
    """Every renter with its number of documents and a dense rank (most documents first)."""
    counts = db["rent_doc"].groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    per_renter = db["renter"].select("id").join(counts, on="id", how="left") \
        .select("id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("documents"))
    return dense_rank_desc(per_renter, "documents").select("id", "documents", "dense_rank")


RANK_RENTERS_BY_DOCUMENTS_SQL = """
WITH c AS (SELECT r.id, CAST(COUNT(d.number_rent_doc) AS BIGINT) AS documents
           FROM renter r LEFT JOIN rent_doc d ON d.id = r.id GROUP BY r.id)
SELECT id, documents, CAST(DENSE_RANK() OVER (ORDER BY documents DESC) AS BIGINT) AS dense_rank FROM c
"""


def renter_late_history(db: Db) -> DataFrame:
    """Per renter: returned documents, late returns, calendar days late in total and the late share.

    A returned document counts when it has an issue time, a return time and agreed
    days; it is late when returned after its due time.  Renters without returns
    get zeros and a NULL share.  Useful before issuing goods to a renter.
    """
    docs = db["rent_doc"].where(
        F.col("date_leave").isNotNull() & F.col("date_return").isNotNull() & F.col("time_for_rent").isNotNull()
    ).select("id", (F.col("date_return") > due_time()).alias("_late"),
             late_days(due_time(), F.col("date_return")).alias("_days"))
    per_renter = docs.groupBy("id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
        F.sum(F.when(F.col("_late"), F.col("_days")).otherwise(F.lit(0))).alias("late_days"))
    out = db["renter"].select("id").join(per_renter, on="id", how="left").select(
        "id",
        F.coalesce(F.col("returned"), F.lit(0)).cast("long").alias("returned"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
        F.coalesce(F.col("late_days"), F.lit(0)).cast("long").alias("late_days"))
    return out.withColumn(
        "late_rate", F.when(F.col("returned") > 0, F.col("late").cast("double") / F.col("returned").cast("double")))


RENTER_LATE_HISTORY_SQL = """
WITH x AS (SELECT id, date_return > date_leave + to_days(time_for_rent) AS late,
                  date_diff('day', date_leave + to_days(time_for_rent), date_return) AS days
           FROM rent_doc WHERE date_leave IS NOT NULL AND date_return IS NOT NULL AND time_for_rent IS NOT NULL),
g AS (SELECT id, COUNT(*) AS returned, COUNT(*) FILTER (WHERE late) AS late,
             SUM(CASE WHEN late THEN days ELSE 0 END) AS late_days FROM x GROUP BY id)
SELECT r.id, CAST(COALESCE(g.returned, 0) AS BIGINT) AS returned, CAST(COALESCE(g.late, 0) AS BIGINT) AS late,
       CAST(COALESCE(g.late_days, 0) AS BIGINT) AS late_days,
       CASE WHEN COALESCE(g.returned, 0) > 0 THEN CAST(g.late AS DOUBLE) / g.returned END AS late_rate
FROM renter r LEFT JOIN g ON g.id = r.id
"""
