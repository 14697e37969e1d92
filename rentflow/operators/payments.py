"""Payment rules: amount due, the three payment checks and the effects of a payment.

A payment is accepted only for an existing, unpaid document and only for exactly
the document's amount due: the sum of its priced line totals, NULL when no line is
priced (so such a document cannot be paid, not even with 0).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.rental import as_of_literal
from rentflow.operators.relational import first_per_key, update_by_key
from rentflow.sources.schemas import MONEY_SUM

Db = Mapping[str, DataFrame]

DOC = "number_rent_doc"


def amount_due(rent_line: DataFrame) -> DataFrame:
    """Per document on the lines: amount due (NULL if nothing priced), priced lines, lines."""
    return rent_line.groupBy(DOC).agg(
        F.sum("price").cast(MONEY_SUM).alias("amount_due"),
        F.count("price").alias("priced_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def check_already_paid(requests: DataFrame, payment: DataFrame) -> DataFrame:
    """``already_paid``: the request's document has a recorded payment (NULL never matches)."""
    paid = payment.select(DOC, F.lit(True).alias("_paid"))
    return requests.join(paid, on=DOC, how="left").withColumn(
        "already_paid", F.coalesce(F.col("_paid"), F.lit(False))).drop("_paid")


def check_doc_exists(requests: DataFrame, rent_doc: DataFrame) -> DataFrame:
    """``doc_exists``: ``rent_doc`` has the request's document (NULL never matches)."""
    docs = rent_doc.select(DOC, F.lit(True).alias("_exists"))
    return requests.join(docs, on=DOC, how="left").withColumn(
        "doc_exists", F.coalesce(F.col("_exists"), F.lit(False))).drop("_exists")


def check_amount(requests: DataFrame, rent_line: DataFrame) -> DataFrame:
    """``amount_due`` of the request's document and ``amount_ok``: exact equality, NULL fails."""
    due = amount_due(rent_line).select(DOC, "amount_due")
    return requests.join(due, on=DOC, how="left").withColumn(
        "amount_ok", F.coalesce(F.col("paid_sum") == F.col("amount_due"), F.lit(False)))


def mark_docs_paid(rent_doc: DataFrame, paid_docs: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """``rent_doc`` with ``date_paid = as_of`` for the documents in ``paid_docs`` (column ``number_rent_doc``)."""
    stamps = paid_docs.select(DOC).where(F.col(DOC).isNotNull()).distinct() \
        .withColumn("date_paid", as_of_literal(as_of))
    return update_by_key(rent_doc, stamps, [DOC], ["date_paid"])


def append_payments(payment: DataFrame, accepted: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """``payment`` plus one row per accepted request, stamped ``as_of``; ``pay_type`` copied as given."""
    new_rows = accepted.select(
        DOC, "pay_type", as_of_literal(as_of).alias("date_paid"), "paid_sum")
    return payment.select(DOC, "pay_type", "date_paid", "paid_sum").unionByName(new_rows)


def first_unpaid_requests(payment_request: DataFrame, payment: DataFrame) -> DataFrame:
    """The lowest-seq distinct request per document that has no recorded payment."""
    requests = first_per_key(payment_request, ["seq"]).where(F.col(DOC).isNotNull())
    unpaid = requests.join(payment.select(DOC), on=DOC, how="left_anti")
    first = unpaid.groupBy(DOC).agg(F.min("seq").alias("seq"))
    return unpaid.join(first, on=[DOC, "seq"], how="left_semi")
