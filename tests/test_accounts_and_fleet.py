"""Invoices, statements, fleet planning and the close of a business day on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal as D
from itertools import accumulate

from pyspark.sql import functions as F

from rentflow import jobs
from rentflow.operators import posting
from rentflow.operators.relational import running_totals
from rentflow.plans import accounts, fleet, nightly
from rentflow.sources.sinks import list_children, read_latest
from rentflow.sources.tables import load_tables
from tests.test_posting import AS_OF, small_db


def test_running_totals_of_a_key_with_most_rows(spark):
    """One key reaches over many slices; its totals carry on from slice to slice."""
    rng = random.Random(3)
    rows = [(7 if i % 10 else i, i, rng.randint(-5, 5)) for i in range(5000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "key long, place long, value long").repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["key"], r["place"]): r["total"] for r in running_totals(frame, "key", ["place"], "value", "total").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for key in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == key)
        want |= {r[:2]: total for r, total in zip(own, accumulate(r[2] for r in own), strict=True)}
    assert got == want


def test_invoices_are_paid_exactly(spark):
    db = small_db(spark)
    out = tempfile.mkdtemp(prefix="rentflow-invoices-")
    got = {r["number_rent_doc"]: r for r in accounts.issue_invoices(db, out).collect()}
    assert set(got) == {3, 5}  # 1 and 2 are paid, 4 has no line
    assert (got[3]["name"], got[3]["adress"], got[3]["time_for_rent"]) == ("Delta Ltd", "2 Elm St", 7)
    assert [tuple(line) for line in got[5]["lines"]] == [(102, "saw", 4, D("10.0000"))]
    assert read_latest(spark, out, "invoices").count() == 2
    requests = spark.createDataFrame([(n, n, 1, r["amount_due"]) for n, r in got.items()],
                                     "seq long, number_rent_doc long, pay_type int, paid_sum decimal(19,4)")
    outcomes = posting.post_payments(db.replace(payment_request=requests), AS_OF).outcomes
    assert {r["status"] for r in outcomes.collect()} == {"ACCEPTED"}


def test_statements_end_at_the_open_balance(spark):
    rows = accounts.renter_statements(small_db(spark)).where("id = 1").orderBy("entry_time").collect()
    assert [(r["kind"], r["number_rent_doc"], r["amount"], r["balance"]) for r in rows] == [
        ("payment", 1, D("-25"), D("-25")), ("charge", 1, D("25"), D("0")),
        ("payment", 2, D("-25"), D("-25")), ("charge", 2, D("25"), D("0"))]


def test_peak_ignores_units_that_come_back_as_others_leave(spark):
    db = small_db(spark)
    at = dt.datetime(2024, 5, 1, 9)
    docs = [(1, at, at + dt.timedelta(days=2)), (2, at + dt.timedelta(days=2), None), (3, at + dt.timedelta(days=3), at),
            (4, None, None)]
    lines = [(1, 101, 3), (2, 101, 3), (3, 101, 50), (4, 101, 50), (1, 102, None), (9, 102, 5)]
    got = fleet.peak_units_out(db.replace(
        rent_doc=spark.createDataFrame(docs, "number_rent_doc long, date_leave timestamp_ntz, date_return timestamp_ntz"),
        rent_line=spark.createDataFrame(lines, "number_rent_doc long, article long, rent_quantity int")))
    assert {tuple(r) for r in got.collect()} == {(101, 3, at), (102, 0, None), (103, 0, None), (1234, 0, None)}


def test_pairs_and_their_lift(spark):
    lines = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (4, 7)], "number_rent_doc long, article long")
    assert [tuple(r) for r in fleet.products_rented_together({"rent_line": lines}).collect()] == [(5, 6, 2, 2 * 4 / (3 * 2))]


def test_movements_explain_the_change_of_stock(spark, sf0001):
    db = load_tables(spark, sf0001)
    moved = jobs.stock_movements(spark, sf0001).groupBy("article").agg(F.sum(F.col("reserved") - F.col("released")).alias("net"))
    after = posting.post_lines(db).tables["product"].select("article", F.col("quantity").alias("after"))
    both = db["product"].where("quantity IS NOT NULL").join(after, "article").join(moved, "article", "left")
    assert both.where("quantity - after != coalesce(net, 0)").isEmpty()


def test_closing_a_day_reports_on_posted_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rentflow-close-")
    first = sorted(map(tuple, jobs.close_business_day(spark, sf0001, out, AS_OF).collect()))
    assert sorted(map(tuple, jobs.close_business_day(spark, sf0001, out, AS_OF).collect())) == first
    assert len(list_children(spark, out)) == 2
    posted = {name: read_latest(spark, out, name) for name in ("payment", "rent_doc", "rent_line", "product")}
    again = nightly.nightly_reports(load_tables(spark, sf0001).replace(**posted), tempfile.mkdtemp(), AS_OF)
    assert sorted(map(tuple, again.collect())) == [row[:2] for row in first]
    units = posted["rent_line"].join(posted["product"], "article", "left_semi").agg(F.sum("rent_quantity")).first()[0]
    assert dict((row[0], row[2]) for row in first)["report_product_rentals"] == units


def test_peak_takes_moves_as_they_are(spark, monkeypatch):
    """No sum per article and moment is held in memory; at one moment returns still come before issues."""
    plans = []

    def totals(rows, *names, inner=fleet.running_totals):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return inner(rows, *names)

    monkeypatch.setattr(fleet, "running_totals", totals)
    ts = dt.datetime.fromisoformat
    docs = [(1, ts("2024-01-01"), ts("2024-01-05")), (2, ts("2024-01-05"), ts("2024-01-09")), (3, ts("2024-01-05"), None)]
    db = {"product": spark.createDataFrame([(7,), (8,)], "article long"),
          "rent_line": spark.createDataFrame([(1, 7, 5), (2, 7, 3), (3, 7, 4)], "number_rent_doc long, article long, rent_quantity int"),
          "rent_doc": spark.createDataFrame(docs, "number_rent_doc long, date_leave timestamp_ntz, date_return timestamp_ntz")}
    found = {tuple(r) for r in fleet.peak_units_out(db).collect()}
    assert found == {(7, 7, ts("2024-01-05")), (8, 0, None)}
    assert len(plans) == 1 and "Aggregate" not in plans[0]
