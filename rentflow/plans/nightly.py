"""Runs that write all five reports for one report time: every night, and at the close of a business day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.rental import call_time
from rentflow.operators import posting
from rentflow.plans import reports
from rentflow.plans.postings import write_posting
from rentflow.sources.schemas import MONEY_SUM
from rentflow.sources.sinks import finish_run, new_run, saved, write_table

Db = Mapping[str, DataFrame]

# Column of each report whose sum lets a reader compare two runs.
CONTROL_COLUMNS = {
    "report_product_rentals": "in_rent",
    "report_renter_accounts": "paid",
    "report_top_products": "sum_price",
    "report_top_renters": "sum_price",
    "report_top_categories": "count_ndr",
}


def build_reports(db: Db, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The five reports; the two renter reports share one pass over documents and lines."""
    facts = saved(reports.document_facts(db, as_of), "document_facts")
    return {
        "report_product_rentals": reports.report_product_rentals(db, as_of),
        "report_renter_accounts": reports.report_renter_accounts(db, as_of, facts),
        "report_top_products": reports.report_top_products(db),
        "report_top_renters": reports.report_top_renters(db, facts),
        "report_top_categories": reports.report_top_categories(db),
    }


def write_reports(db: Db, run: str, as_of: dt.datetime) -> DataFrame:
    """Write the reports to the folder ``run``: per report, its rows and the total of its control column."""
    totals = []
    for name, report in build_reports(db, as_of).items():
        totals.append(write_table(report, run, name).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).cast("long").alias("row_count"),
            F.sum(CONTROL_COLUMNS[name]).cast(MONEY_SUM).alias("control_total")))
    return reduce(DataFrame.unionByName, totals)


def nightly_reports(db: Db, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the reports to ``out/run=<id>/<report>`` and return the rows written for each.

    A rerun writes a newer run, which becomes the current version of all five at once.
    """
    spark = db["rent_doc"].sparkSession
    run = new_run(out)
    written = write_reports(db, run, as_of or call_time(spark))
    finish_run(spark, run)
    return written.select("report", "row_count")


def close_business_day(db: Db, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Post both request feeds, then write the five reports on the tables that posting leaves.

    Returns each report's rows and control total.  Refusals, changed tables and reports
    share one run folder and become current together.  Posting always starts from the
    stored tables, so a rerun replaces the day's results and posts nothing twice.
    """
    spark = db["rent_doc"].sparkSession
    as_of = as_of or call_time(spark)
    run = new_run(out)
    _, posted = write_posting(posting.post_ledger(db, as_of), run)
    written = write_reports({**db, **posted}, run, as_of)
    finish_run(spark, run)
    return written
