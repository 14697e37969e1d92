"""Posting rules against the serial model and on a small hand-made fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentflow.operators import posting
from rentflow.sources.tables import Tables, load_tables
from tests.serial_model import serial_post


@pytest.fixture(scope="module")
def ledger_model(sf001):
    return serial_post(sf001)


def _statuses(df, kind=None):
    rows = df.collect()
    return {((kind or r["kind"]), r["seq"]): r["status"] for r in rows}


def test_payments_match_serial_model(spark, sf001):
    want, *_ = serial_post(sf001, use_lines=False)
    got = posting.post_payments(load_tables(spark, sf001))
    assert _statuses(got.outcomes, "payment") == want


def test_lines_match_serial_model(spark, sf001):
    want, stock, lines, _paid, extra = serial_post(sf001, use_payments=False)
    got = posting.post_lines(load_tables(spark, sf001))
    assert _statuses(got.outcomes, "line") == want
    product = {r["article"]: r["quantity"] for r in got.tables["product"].collect()}
    assert product == stock
    stored = {}
    unknown = []
    for r in got.tables["rent_line"].collect():
        if r["number_rent_doc"] is None:
            unknown.append((r["article"], r["rent_quantity"], r["price"]))
        else:
            stored[(r["number_rent_doc"], r["article"])] = [r["rent_quantity"], r["price"]]
    assert stored == {k: [v[0], None if v[1] is None else Decimal(v[1]).quantize(Decimal("0.0001"))]
                      for k, v in lines.items()}
    assert sorted(unknown, key=repr) == sorted(extra, key=repr)


def test_lines_walk_across_small_batches(spark, sf001):
    """An article's requests spread over many Arrow batches give the same statuses."""
    db = load_tables(spark, sf001)
    one = _statuses(posting.post_lines(db).outcomes, "line")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = _statuses(posting.post_lines(db).outcomes, "line")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert small == one


@pytest.mark.parametrize("hot", [0, 20])
def test_hot_articles_match_serial_model(spark, sf001, ledger_model, monkeypatch, hot):
    """Requests before an article's first shortage are decided without a walk."""
    monkeypatch.setattr(posting, "HOT_ARTICLE", hot)
    db = load_tables(spark, sf001)
    want, *_ = serial_post(sf001, use_payments=False)
    assert _statuses(posting.post_lines(db).outcomes, "line") == want
    got = posting.post_ledger(db)
    assert _statuses(got.outcomes) == ledger_model[0]
    assert {r["article"]: r["quantity"] for r in got.tables["product"].collect()} == ledger_model[1]


def test_few_requests_are_walked(spark, monkeypatch):
    """A hot article with an absurd request early on and a shortage near its end."""
    walked = []
    monkeypatch.setattr(posting, "HOT_ARTICLE", 10)
    monkeypatch.setattr(posting, "_walked", lambda cands, walk=posting._walked: walked.append(cands.count()) or walk(cands))
    rows = [(seq, seq % 50, True, 7, 10 ** 6 if seq == 3 else 1 + seq % 2 if seq < 900 else 90, 100, 0) for seq in range(1000)]
    cands = spark.createDataFrame(rows, "seq long, doc_key long, doc_known boolean, article long, rent_quantity int, stock0 long, prev0 long")
    found = {r["seq"]: r["accepted"] for r in posting.walk_stock(cands, posting.hot_articles(cands)).collect()}
    assert len(found) == 1000 and all(found[seq] == (seq != 3) for seq in range(900)) and walked[0] <= 100


def test_a_walk_deals_requests_out_once(spark):
    """The marks of a document's last requests and the walk itself share one shuffle by article."""
    cands = spark.createDataFrame([(1, 5, True, 7, 2, 3, 0)], "seq long, doc_key long, doc_known boolean, article long, "
                                                              "rent_quantity int, stock0 long, prev0 long")
    plan = posting.walk_stock(cands)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_hot_articles_do_not_deal_out_all_requests_again(spark, monkeypatch):
    """What is known per hot article goes to the requests, however large Spark expects it to be."""
    plans = []

    def saved(df, purpose, write=posting.saved):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(posting, "HOT_ARTICLE", 10)
    monkeypatch.setattr(posting, "saved", saved)
    rows = [(seq, seq % 5, True, 7 if seq % 2 else seq, 1, 20, 0) for seq in range(100)]
    cands = spark.createDataFrame(rows, "seq long, doc_key long, doc_known boolean, article long, rent_quantity int, stock0 long, prev0 long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        walked = posting.walk_stock(cands, posting.hot_articles(cands))
        plans.append(walked._jdf.queryExecution().executedPlan().toString())
        assert walked.where("accepted").count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_ledger_matches_serial_model(spark, sf001, ledger_model):
    want, stock, _lines, paid, _extra = ledger_model
    got = posting.post_ledger(load_tables(spark, sf001))
    assert _statuses(got.outcomes) == want
    product = {r["article"]: r["quantity"] for r in got.tables["product"].collect()}
    assert product == stock
    assert {r[0] for r in got.tables["payment"].select("number_rent_doc").collect()} == paid


AS_OF = dt.datetime(2024, 3, 1, 12, 0)


def small_db(spark) -> Tables:
    """The small rental fixture: three categories, four products, four renters, five documents.

    Names, addresses and phone numbers are made up for the test.
    """
    ts = dt.datetime.fromisoformat
    frames = {
        "category": spark.createDataFrame([(1, "retail"), (2, "wholesale"), (3, "vip")],
                                          "cat_number long, cat_name string"),
        "price_list": spark.createDataFrame([(10, 1), (20, 2)], "price_number long, cat_number long"),
        "price_item": spark.createDataFrame(
            [(10, 101, 1, Decimal("2.50")), (10, 102, 1, Decimal("2.50")), (20, 101, 2, Decimal("2.00")),
             (20, 1234, 2, Decimal("10.00")), (20, 102, 1, Decimal("3.00"))],
            "price_number long, article long, cat_number long, price decimal(19,4)"),
        "product": spark.createDataFrame(
            [(101, "drill", "Acme", 5), (102, "saw", "Bolt", 3), (103, None, "Acme", 7), (1234, "mixer", "Core", 1)],
            "article long, product_name string, manufacturer string, quantity int"),
        "renter": spark.createDataFrame(
            [(1, 1, "1 Oak St", "555-01"), (2, 2, "2 Elm St", "555-02"), (3, 3, "3 Ash St", "555-03"),
             (4, 3, "4 Fir St", "555-04")], "id long, cat_number long, adress string, phone string"),
        "legal_person": spark.createDataFrame([(2, "Delta Ltd")], "id long, firm_name string"),
        "private_person": spark.createDataFrame([(1, "A. Reed"), (2, "B. Stone"), (3, "C. Vale")],
                                                "id long, fio string"),
        "rent_doc": spark.createDataFrame(
            [(1, 1, 1, 10, 5, ts("2024-01-01 23:00"), ts("2024-01-07 01:00"), ts("2024-01-01 10:00")),
             (2, 1, 1, 10, 2, ts("2024-02-01 09:00"), ts("2024-02-03 18:00"), ts("2024-02-01 08:00")),
             (3, 2, 2, 20, 7, ts("2024-02-20 12:00"), None, None),
             (4, 2, 2, 20, 3, None, None, None),
             (5, 3, 3, 10, 1, ts("2024-02-10 10:00"), ts("2024-02-11 10:00"), None)],
            "number_rent_doc long, id long, cat_number long, price_number long, time_for_rent int, "
            "date_leave timestamp_ntz, date_return timestamp_ntz, date_paid timestamp_ntz"),
        "rent_line": spark.createDataFrame(
            [(1, 101, 1, Decimal("12.50")), (1, 102, 1, Decimal("12.50")), (2, 101, 5, Decimal("25.00")),
             (3, 1234, 2, Decimal("140.00")), (5, 102, 4, Decimal("10.00"))],
            "number_rent_doc long, article long, rent_quantity int, price decimal(19,4)"),
        "payment": spark.createDataFrame(
            [(1, 1, ts("2024-01-01 10:00"), Decimal("25.00")), (2, 2, ts("2024-02-01 08:00"), Decimal("25.00"))],
            "number_rent_doc long, pay_type int, date_paid timestamp_ntz, paid_sum decimal(19,4)"),
    }
    return Tables(spark, None, frames)


def test_small_payments(spark):
    db = small_db(spark)
    reqs = spark.createDataFrame(
        [(1, 1, 1, None, Decimal("1.00")), (2, 99, 1, None, Decimal("10.00")), (3, 3, 1, None, Decimal("139.99")),
         (4, 3, 1, None, Decimal("140.00")), (5, 3, 1, None, Decimal("1.00")), (6, 4, 1, None, Decimal("0.00")),
         (7, 5, 1, None, None)],
        "seq long, number_rent_doc long, pay_type int, date_paid timestamp_ntz, paid_sum decimal(19,4)")
    got = posting.post_payments(db.replace(payment_request=reqs), AS_OF)
    statuses = [r["status"] for r in got.outcomes.orderBy("seq").collect()]
    assert statuses == ["ALREADY_PAID", "NO_DOCUMENT", "WRONG_AMOUNT", "ACCEPTED", "ALREADY_PAID",
                        "WRONG_AMOUNT", "WRONG_AMOUNT"]
    doc3 = got.tables["rent_doc"].where("number_rent_doc = 3").first()
    assert doc3["date_paid"] == AS_OF
    pay3 = got.tables["payment"].where("number_rent_doc = 3").collect()
    assert len(pay3) == 1 and pay3[0]["date_paid"] == AS_OF


def test_small_lines(spark):
    db = small_db(spark)
    reqs = spark.createDataFrame(
        [(1, 4, 101, 3), (2, 3, 101, 4), (3, 3, 101, 2), (4, 4, 101, 1), (5, 1, 101, 99), (6, 4, 103, 1),
         (7, 4, 999, 1), (8, 4, 102, None), (9, 5, 101, -1), (10, 99, 102, 1), (11, 5, 102, 6)],
        "seq long, number_rent_doc long, article long, rent_quantity int").withColumn(
        "price", F.lit(None).cast("decimal(19,4)"))
    got = posting.post_lines(db.replace(line_request=reqs))
    statuses = [r["status"] for r in got.outcomes.orderBy("seq").collect()]
    assert statuses == ["ACCEPTED", "OUT_OF_STOCK", "ACCEPTED", "ACCEPTED", "ALREADY_PAID", "ACCEPTED",
                        "OUT_OF_STOCK", "OUT_OF_STOCK", "ACCEPTED", "ACCEPTED", "ACCEPTED"]
    stock = {r["article"]: r["quantity"] for r in got.tables["product"].collect()}
    assert stock == {101: 3, 102: 0, 103: 6, 1234: 1}
    lines = {(r[0], r[1]): (r[2], r[3]) for r in got.tables["rent_line"].collect()}
    assert lines[(4, 101)] == (1, Decimal("6.0000"))
    assert lines[(3, 101)] == (2, Decimal("28.0000"))
    assert lines[(4, 103)] == (1, None)
    assert lines[(5, 101)] == (-1, Decimal("-2.5000"))
    assert lines[(99, 102)] == (1, None)
    assert lines[(5, 102)] == (6, Decimal("15.0000"))


def test_small_ledger(spark):
    db = small_db(spark)
    lines = spark.createDataFrame([(1, 4, 101, 3), (3, 4, 101, 5), (4, 3, 101, 2)],
                                  "seq long, number_rent_doc long, article long, rent_quantity int")
    pays = spark.createDataFrame([(2, 4, 1, Decimal("18.00")), (5, 3, 1, Decimal("140.00")),
                                  (6, 3, 1, Decimal("168.00"))],
                                 "seq long, number_rent_doc long, pay_type int, paid_sum decimal(19,4)")
    got = posting.post_ledger(db.replace(line_request=lines, payment_request=pays), AS_OF)
    statuses = [r["status"] for r in got.outcomes.orderBy("seq").collect()]
    assert statuses == ["ACCEPTED", "ACCEPTED", "ALREADY_PAID", "ACCEPTED", "WRONG_AMOUNT", "ACCEPTED"]


def test_ledger_on_odd_rows_matches_serial_model(spark, odd):
    want, stock, _lines, paid, _extra = serial_post(odd)
    got = posting.post_ledger(load_tables(spark, odd))
    assert _statuses(got.outcomes) == want
    assert {r["article"]: r["quantity"] for r in got.tables["product"].collect()} == stock
    assert {r[0] for r in got.tables["payment"].select("number_rent_doc").collect()} == paid


def test_requests_are_sorted_once_to_meet_their_documents(spark, sf0001):
    """Stored lines outnumber requests by far, so each further sort holds them all in memory again."""
    db = load_tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = posting._with_documents(db, posting.distinct_payments(db["payment_request"]), posting.distinct_lines(db["line_request"]))
        plan = known._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Sort [") == 3  # lines with requests, documents, payments
