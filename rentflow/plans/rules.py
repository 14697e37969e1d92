"""The posting rules applied one request at a time against the stored tables.

These views answer "what would each rule say about this request on its own",
ignoring the other requests of the feed; posting itself is in
``rentflow.operators.posting``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators import lines as line_rules
from rentflow.operators import payments as pay_rules
from rentflow.operators.posting import distinct_lines, distinct_payments

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"


def amount_due(db: Db) -> DataFrame:
    """Amount due per document on the lines: priced total (NULL if none), priced lines, lines."""
    return pay_rules.amount_due(db["rent_line"]).select(
        DOC, "amount_due", F.col("priced_lines").cast("long"), F.col("lines").cast("long"))


AMOUNT_DUE_SQL = """
SELECT number_rent_doc, CAST(SUM(price) AS DECIMAL(38,4)) AS amount_due, CAST(COUNT(price) AS BIGINT) AS priced_lines,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM rent_line GROUP BY number_rent_doc
"""


def check_already_paid(db: Db) -> DataFrame:
    """Every distinct payment and line request: is its document already paid on record."""
    pay = distinct_payments(db["payment_request"]).select(F.lit("payment_request").alias("source"), "seq", DOC)
    line = distinct_lines(db["line_request"]).select(F.lit("line_request").alias("source"), "seq", DOC)
    return pay_rules.check_already_paid(pay.unionByName(line), db["payment"]) \
        .select("source", "seq", DOC, "already_paid")


CHECK_ALREADY_PAID_SQL = """
WITH r AS (SELECT DISTINCT 'payment_request' AS source, seq, number_rent_doc FROM payment_request
           UNION ALL SELECT DISTINCT 'line_request', seq, number_rent_doc FROM line_request)
SELECT r.source, r.seq, r.number_rent_doc,
       EXISTS (SELECT 1 FROM payment p WHERE p.number_rent_doc = r.number_rent_doc) AS already_paid
FROM r
"""


def check_doc_exists(db: Db) -> DataFrame:
    """Every distinct payment request: does its document exist."""
    reqs = distinct_payments(db["payment_request"]).select("seq", DOC)
    return pay_rules.check_doc_exists(reqs, db["rent_doc"]).select("seq", DOC, "doc_exists")


CHECK_DOC_EXISTS_SQL = """
SELECT DISTINCT r.seq, r.number_rent_doc,
       EXISTS (SELECT 1 FROM rent_doc d WHERE d.number_rent_doc = r.number_rent_doc) AS doc_exists
FROM payment_request r
"""


def check_amount(db: Db) -> DataFrame:
    """Every distinct payment request against its document's current amount due."""
    reqs = distinct_payments(db["payment_request"]).select("seq", DOC, "paid_sum")
    return pay_rules.check_amount(reqs, db["rent_line"]).select("seq", DOC, "paid_sum", "amount_due", "amount_ok")


CHECK_AMOUNT_SQL = """
WITH due AS (SELECT number_rent_doc, CAST(SUM(price) AS DECIMAL(38,4)) AS amount_due FROM rent_line
             GROUP BY number_rent_doc),
r AS (SELECT DISTINCT seq, number_rent_doc, paid_sum FROM payment_request)
SELECT r.seq, r.number_rent_doc, r.paid_sum, due.amount_due, COALESCE(r.paid_sum = due.amount_due, FALSE) AS amount_ok
FROM r LEFT JOIN due ON due.number_rent_doc = r.number_rent_doc
"""


def previous_quantity(db: Db) -> DataFrame:
    """Every distinct line request: the quantity its document already holds of the article."""
    reqs = distinct_lines(db["line_request"]).select("seq", DOC, "article")
    return line_rules.previous_quantity(reqs, db["rent_line"]).select(
        "seq", DOC, "article", "previous_quantity", "is_update")


PREVIOUS_QUANTITY_SQL = """
SELECT r.seq, r.number_rent_doc, r.article, CAST(COALESCE(l.rent_quantity, 0) AS INTEGER) AS previous_quantity,
       l.article IS NOT NULL AS is_update
FROM (SELECT DISTINCT seq, number_rent_doc, article FROM line_request) r
LEFT JOIN rent_line l ON l.number_rent_doc = r.number_rent_doc AND l.article = r.article
"""


def check_stock(db: Db) -> DataFrame:
    """Every distinct line request judged alone against stock plus what its document holds."""
    reqs = distinct_lines(db["line_request"]).select("seq", DOC, "article", "rent_quantity")
    return line_rules.check_stock(reqs, db["rent_line"], db["product"]).select(
        "seq", "article", "rent_quantity", "stock", "previous_quantity", "in_stock")


CHECK_STOCK_SQL = """
SELECT r.seq, r.article, r.rent_quantity, p.quantity AS stock,
       CAST(COALESCE(l.rent_quantity, 0) AS INTEGER) AS previous_quantity,
       COALESCE(r.rent_quantity <= p.quantity + COALESCE(l.rent_quantity, 0), FALSE) AS in_stock
FROM (SELECT DISTINCT seq, number_rent_doc, article, rent_quantity FROM line_request) r
LEFT JOIN rent_line l ON l.number_rent_doc = r.number_rent_doc AND l.article = r.article
LEFT JOIN product p ON p.article = r.article
"""


def price_lines(db: Db) -> DataFrame:
    """Every stored line repriced at its document's current tariff."""
    return line_rules.price_lines(db)


PRICE_LINES_SQL = """
SELECT l.number_rent_doc, l.article, l.rent_quantity, l.price AS old_price,
       CAST(l.rent_quantity * i.price * d.time_for_rent AS DECIMAL(38,4)) AS new_price,
       l.price IS DISTINCT FROM CAST(l.rent_quantity * i.price * d.time_for_rent AS DECIMAL(38,4)) AS changed
FROM rent_line l LEFT JOIN rent_doc d ON d.number_rent_doc = l.number_rent_doc
LEFT JOIN price_item i ON i.price_number = d.price_number AND i.article = l.article
"""


def change_images(db: Db) -> DataFrame:
    """Old and new image of the line each distinct line request would write."""
    reqs = distinct_lines(db["line_request"]).select("seq", DOC, "article", "rent_quantity")
    return line_rules.change_images(reqs, db["rent_line"])


CHANGE_IMAGES_SQL = """
SELECT r.seq, r.number_rent_doc, r.article, r.rent_quantity AS new_quantity, l.rent_quantity AS old_quantity,
       l.price AS old_price, CASE WHEN l.article IS NOT NULL THEN 'update' ELSE 'insert' END AS change_kind
FROM (SELECT DISTINCT seq, number_rent_doc, article, rent_quantity FROM line_request) r
LEFT JOIN rent_line l ON l.number_rent_doc = r.number_rent_doc AND l.article = r.article
"""
