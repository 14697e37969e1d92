"""Posting jobs: run the posting rules on the stored feeds and write every change.

Each run writes one new folder under ``out`` (see ``rentflow.sources.sinks``):
``outcomes`` (one status per request), ``rejects`` (refusals with their reason)
and each changed table.  Readers see all of a run's tables or, until it is
complete, those of the run before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators import payments, posting
from rentflow.sources.sinks import finish_run, new_run, write_table

Db = Mapping[str, DataFrame]


def write_posting(result: posting.Posting, run: str, commit_tables: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write outcomes, refusals and changed tables to the folder ``run``; the outcomes and tables as written."""
    outcomes = write_table(result.outcomes, run, "outcomes")
    write_table(posting.rejects(outcomes), run, "rejects")
    changed = sorted(result.tables.items()) if commit_tables else []
    return outcomes, {name: write_table(table, run, name) for name, table in changed}


def _write(result: posting.Posting, out: str, commit_tables: bool = True) -> DataFrame:
    run = new_run(out)
    outcomes, _ = write_posting(result, run, commit_tables)
    finish_run(outcomes.sparkSession, run)
    return outcomes


def append_payments(db: Db, accepted: DataFrame, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the payment table with the accepted requests appended, and return it."""
    run = new_run(out)
    written = write_table(payments.append_payments(db["payment"], accepted, as_of), run, "payment")
    finish_run(written.sparkSession, run)
    return written


def post_payments(db: Db, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Post the payment feed; writes outcomes, rejects, payment and rent_doc."""
    return _write(posting.post_payments(db, as_of), out)


def post_lines(db: Db, out: str) -> DataFrame:
    """Post the line feed; writes outcomes, rejects, product and rent_line."""
    return _write(posting.post_lines(db), out)


def post_ledger(db: Db, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Post the mixed feed; writes outcomes, rejects, payment, rent_doc, product and rent_line."""
    return _write(posting.post_ledger(db, as_of), out)


def _all_or_nothing(result: posting.Posting, out: str, columns: list[str]) -> DataFrame:
    outcomes = result.outcomes.checkpoint()
    committed = outcomes.where(F.col("status") != posting.ACCEPTED).isEmpty()
    result.outcomes = outcomes
    written = _write(result, out, commit_tables=committed)
    return written.select(*columns, F.lit(committed).alias("committed"))


def post_payments_all_or_nothing(db: Db, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Post the payment batch only if every request would be accepted; else change nothing."""
    return _all_or_nothing(posting.post_payments(db, as_of), out,
                           ["seq", "number_rent_doc", "paid_sum", "status"])


def post_lines_all_or_nothing(db: Db, out: str) -> DataFrame:
    """Post the line batch only if every request would be accepted; else change nothing."""
    return _all_or_nothing(posting.post_lines(db), out,
                           ["seq", "number_rent_doc", "article", "rent_quantity", "status"])


def refusal_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per (kind, status) of a mixed-feed posting."""
    return outcomes.groupBy("kind", "status").agg(F.count(F.lit(1)).cast("long").alias("requests"))


def stock_reconciliation(db: Db, after: Mapping[str, DataFrame]) -> DataFrame:
    """Per article with known stock: stock plus held units before and after posting."""

    def totals(product: DataFrame, rent_line: DataFrame, name: str) -> DataFrame:
        held = rent_line.groupBy("article").agg(F.sum("rent_quantity").alias("_held"))
        return product.where(F.col("quantity").isNotNull()).join(held, on="article", how="left").select(
            "article", (F.col("quantity").cast("long") + F.coalesce(F.col("_held"), F.lit(0))).alias(name))

    before = totals(db["product"], db["rent_line"], "before_total")
    after_totals = totals(after["product"], after["rent_line"], "after_total")
    return before.join(after_totals, on="article", how="left").select(
        "article", "before_total", "after_total",
        F.coalesce(F.col("before_total") == F.col("after_total"), F.lit(False)).alias("balanced"))


# Reference SQL for DuckDB: the payment feed's statuses in closed form.  Without line
# changes in the feed, a document's first valid request (existing, unpaid, exact amount)
# is accepted, later ones are already paid and earlier ones keep their own refusal.
POST_PAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, number_rent_doc, pay_type, paid_sum FROM payment_request),
due AS (SELECT number_rent_doc, SUM(price) AS due FROM rent_line GROUP BY number_rent_doc),
x AS (SELECT r.*, due.due,
             EXISTS (SELECT 1 FROM payment p WHERE p.number_rent_doc = r.number_rent_doc) AS stored_paid,
             EXISTS (SELECT 1 FROM rent_doc d WHERE d.number_rent_doc = r.number_rent_doc) AS doc_exists
      FROM r LEFT JOIN due ON due.number_rent_doc = r.number_rent_doc),
f AS (SELECT number_rent_doc, MIN(seq) AS first_valid FROM x
      WHERE NOT stored_paid AND doc_exists AND paid_sum = due GROUP BY number_rent_doc)
SELECT x.seq, x.number_rent_doc, x.pay_type, x.paid_sum,
       CASE WHEN x.stored_paid THEN 'ALREADY_PAID'
            WHEN NOT x.doc_exists THEN 'NO_DOCUMENT'
            WHEN x.seq = f.first_valid THEN 'ACCEPTED'
            WHEN x.seq > f.first_valid THEN 'ALREADY_PAID'
            ELSE 'WRONG_AMOUNT' END AS status
FROM x LEFT JOIN f ON f.number_rent_doc = x.number_rent_doc
"""

POST_PAYMENTS_ALL_OR_NOTHING_SQL = f"""
WITH s AS ({POST_PAYMENTS_SQL})
SELECT seq, number_rent_doc, paid_sum, status, BOOL_AND(status = 'ACCEPTED') OVER () AS committed FROM s
"""


# Reference SQL for DuckDB: the line feed walked one request per article per recursion
# step, carrying the article's stock and a map of what each document holds.
LINE_WALK_CTES = """
WITH RECURSIVE
req AS (SELECT DISTINCT seq, number_rent_doc, article, rent_quantity FROM line_request),
x AS (
  SELECT r.seq, r.number_rent_doc, r.article, r.rent_quantity,
         EXISTS (SELECT 1 FROM payment p WHERE p.number_rent_doc = r.number_rent_doc) AS paid,
         CAST(pr.quantity AS BIGINT) AS stock0,
         CAST(COALESCE(l.rent_quantity, 0) AS BIGINT) AS prev0
  FROM req r
  LEFT JOIN product pr ON pr.article = r.article
  LEFT JOIN rent_line l ON l.number_rent_doc = r.number_rent_doc AND l.article = r.article),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY article ORDER BY seq) AS rn
      FROM x WHERE NOT paid AND rent_quantity IS NOT NULL AND stock0 IS NOT NULL),
walk(article, rn, seq, stock, held, ok, prev) AS (
  SELECT article, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), MIN(stock0), MAP {}::MAP(BIGINT, BIGINT),
         CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
  FROM w GROUP BY article
  UNION ALL
  SELECT article, rn, seq,
         CASE WHEN ok THEN stock + p - rent_quantity ELSE stock END,
         CASE WHEN ok AND number_rent_doc IS NOT NULL
              THEN map_concat(held, MAP {number_rent_doc: CAST(rent_quantity AS BIGINT)}) ELSE held END,
         ok, p
  FROM (SELECT *, rent_quantity <= stock + p AS ok
        FROM (SELECT w.article, w.rn, w.seq, w.number_rent_doc, w.rent_quantity, walk.stock, walk.held,
                     CASE WHEN w.number_rent_doc IS NULL THEN 0
                          ELSE COALESCE(walk.held[w.number_rent_doc], w.prev0) END AS p
              FROM walk JOIN w ON w.article = walk.article AND w.rn = walk.rn + 1))),
outcome AS (
  SELECT x.seq, x.number_rent_doc, x.article, x.rent_quantity, walk.prev AS previous,
         CASE WHEN x.paid THEN 'ALREADY_PAID' WHEN walk.ok THEN 'ACCEPTED' ELSE 'OUT_OF_STOCK' END AS status
  FROM x LEFT JOIN walk ON walk.seq = x.seq AND walk.rn > 0),
final_stock AS (
  SELECT p.article, CASE WHEN p.quantity IS NULL THEN NULL
                         ELSE p.quantity + COALESCE(d.delta, 0) END AS quantity
  FROM product p LEFT JOIN (SELECT article, SUM(previous - rent_quantity) AS delta FROM outcome
                            WHERE status = 'ACCEPTED' GROUP BY article) d ON d.article = p.article),
last_change AS (
  SELECT number_rent_doc, article, arg_max(rent_quantity, seq) AS rent_quantity FROM outcome
  WHERE status = 'ACCEPTED' AND number_rent_doc IS NOT NULL GROUP BY number_rent_doc, article),
final_lines AS (
  SELECT l.number_rent_doc, l.article, l.rent_quantity FROM rent_line l
  WHERE NOT EXISTS (SELECT 1 FROM last_change c WHERE c.number_rent_doc = l.number_rent_doc
                    AND c.article = l.article)
  UNION ALL SELECT number_rent_doc, article, rent_quantity FROM last_change
  UNION ALL SELECT number_rent_doc, article, rent_quantity FROM outcome
            WHERE status = 'ACCEPTED' AND number_rent_doc IS NULL)
"""

POST_LINES_SQL = LINE_WALK_CTES + """
SELECT seq, number_rent_doc, article, rent_quantity, status FROM outcome
"""

POST_LINES_ALL_OR_NOTHING_SQL = LINE_WALK_CTES + """
SELECT seq, number_rent_doc, article, rent_quantity, status, BOOL_AND(status = 'ACCEPTED') OVER () AS committed
FROM outcome
"""

STOCK_LEVELS_SQL = LINE_WALK_CTES + """
SELECT s.article, CAST(s.quantity AS INTEGER) AS quantity,
       CAST(COALESCE((SELECT SUM(f.rent_quantity) FROM final_lines f WHERE f.article = s.article), 0) AS BIGINT)
         AS reserved
FROM final_stock s
"""

STOCK_RECONCILIATION_SQL = LINE_WALK_CTES + """
SELECT p.article,
       CAST(p.quantity + COALESCE((SELECT SUM(l.rent_quantity) FROM rent_line l WHERE l.article = p.article), 0)
            AS BIGINT) AS before_total,
       CAST(s.quantity + COALESCE((SELECT SUM(f.rent_quantity) FROM final_lines f WHERE f.article = p.article), 0)
            AS BIGINT) AS after_total,
       p.quantity + COALESCE((SELECT SUM(l.rent_quantity) FROM rent_line l WHERE l.article = p.article), 0)
         = s.quantity + COALESCE((SELECT SUM(f.rent_quantity) FROM final_lines f WHERE f.article = p.article), 0)
         AS balanced
FROM product p JOIN final_stock s ON s.article = p.article WHERE p.quantity IS NOT NULL
"""
