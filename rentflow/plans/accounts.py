"""Papers for renters: invoices of payable documents and account statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.operators.payments import amount_due
from rentflow.operators.relational import running_totals
from rentflow.plans.activity import payable_documents, renter_names
from rentflow.sources.schemas import MONEY_SUM
from rentflow.sources.sinks import finish_run, new_run, write_table

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"


def invoices(db: Db) -> DataFrame:
    """One row per document that can be paid: its renter, its lines by article and the exact amount due.

    Lines without a price stay on the invoice.  Only lines of payable documents meet the
    product names.
    """
    payable = payable_documents(db)
    names = db["product"].select("article", "product_name")
    lines = db["rent_line"].join(payable.select(DOC), on=DOC, how="left_semi").join(names, on="article", how="left")
    listed = lines.groupBy(DOC).agg(F.array_sort(F.collect_list(
        F.struct("article", "product_name", "rent_quantity", "price"))).alias("lines"))
    renters = db["renter"].select("id", "adress").join(renter_names(db).select("id", "name"), on="id")
    return payable.join(db["rent_doc"].select(DOC, "time_for_rent"), on=DOC).join(listed, on=DOC) \
        .join(renters, on="id", how="left") \
        .select(DOC, "id", "name", "adress", "time_for_rent", "lines", "amount_due")


def issue_invoices(db: Db, out: str) -> DataFrame:
    """Write ``invoices`` to a new run under ``out`` and return them."""
    run = new_run(out)
    written = write_table(invoices(db), run, "invoices")
    finish_run(written.sparkSession, run)
    return written


def statement_entries(db: Db) -> DataFrame:
    """Every charge and payment of every renter; a document is charged when its goods leave."""
    docs = db["rent_doc"].join(db["renter"].select("id"), on="id", how="left_semi").select(DOC, "id", "date_leave")
    due = amount_due(db["rent_line"]).where(F.col("priced_lines") > 0)
    charges = docs.join(due, on=DOC).select(
        "id", DOC, F.lit("charge").alias("kind"), F.col("date_leave").alias("entry_time"), F.col("amount_due").alias("amount"))
    payments = docs.join(db["payment"], on=DOC).select(
        "id", DOC, F.lit("payment").alias("kind"), F.col("date_paid").alias("entry_time"),
        (-F.coalesce("paid_sum", F.lit(0))).cast(MONEY_SUM).alias("amount"))
    return charges.unionByName(payments)


def renter_statements(db: Db) -> DataFrame:
    """``statement_entries`` in order of time, with the balance after each.

    Entries without a time come first, and charges come before payments of the same moment.
    """
    entries = running_totals(statement_entries(db), "id", ["entry_time", "kind", DOC], "amount", "balance")
    return entries.select("id", DOC, "kind", "entry_time", "amount", F.col("balance").cast(MONEY_SUM).alias("balance"))


def renter_statement_summary(db: Db) -> DataFrame:
    """Per renter and year with entries: opening balance, charges, payments and closing balance.

    Entries without a time form a year of their own, before all others.
    """
    charge = F.col("kind") == "charge"
    years = statement_entries(db).groupBy("id", F.year("entry_time").alias("year")).agg(
        F.coalesce(F.sum(F.when(charge, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("charges"),
        F.coalesce(F.sum(F.when(~charge, -F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("payments"))
    so_far = Window.partitionBy("id").orderBy(F.col("year").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("charges") - F.col("payments")).over(so_far).cast(MONEY_SUM)
    return years.withColumn("closing_balance", closing).select(
        "id", "year", (F.col("closing_balance") - F.col("charges") + F.col("payments")).cast(MONEY_SUM).alias("opening_balance"),
        "charges", "payments", "closing_balance")


STATEMENT_ENTRY_CTE = """
WITH entry AS (
  SELECT d.id, d.number_rent_doc, 'charge' AS kind, d.date_leave AS entry_time, SUM(l.price) AS amount
  FROM rent_doc d JOIN rent_line l ON l.number_rent_doc = d.number_rent_doc
  WHERE l.price IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT d.id, d.number_rent_doc, 'payment', p.date_paid, -COALESCE(p.paid_sum, 0)
  FROM rent_doc d JOIN payment p ON p.number_rent_doc = d.number_rent_doc)
"""

RENTER_STATEMENTS_SQL = STATEMENT_ENTRY_CTE + """
SELECT id, number_rent_doc, kind, entry_time, amount,
       SUM(amount) OVER (PARTITION BY id ORDER BY entry_time NULLS FIRST, kind, number_rent_doc) AS balance
FROM entry WHERE id IN (SELECT id FROM renter)
"""

RENTER_STATEMENT_SUMMARY_SQL = STATEMENT_ENTRY_CTE + """,
y AS (SELECT id, YEAR(entry_time) AS year, COALESCE(SUM(amount) FILTER (kind = 'charge'), 0) AS charges,
             COALESCE(-SUM(amount) FILTER (kind = 'payment'), 0) AS payments
      FROM entry WHERE id IN (SELECT id FROM renter) GROUP BY ALL),
b AS (SELECT *, SUM(charges - payments) OVER (PARTITION BY id ORDER BY year NULLS FIRST) AS closing_balance FROM y)
SELECT id, year, closing_balance - charges + payments AS opening_balance, charges, payments, closing_balance FROM b
"""
