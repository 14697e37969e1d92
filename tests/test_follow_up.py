"""Versions, purchases, yearly balances, merged customers, expected returns and overdue alerts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rentflow import jobs
from rentflow.operators import posting
from rentflow.plans import accounts, history, identity, returns
from rentflow.sources.sinks import read_latest
from rentflow.sources.tables import load_tables
from rentflow.streaming import alerts
from tests.helpers import assert_same, duck

REPORT_TIME = dt.datetime(2026, 1, 1, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def path(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def test_yearly_balances(spark, path):
    found = jobs.renter_statement_summary(spark, path)
    assert assert_same(found, duck(path), accounts.RENTER_STATEMENT_SUMMARY_SQL)


def test_expected_returns(spark, path):
    assert assert_same(jobs.expected_returns(spark, path, REPORT_TIME), duck(path), returns.EXPECTED_RETURNS_SQL)


def test_overdue_alerts(spark, path):
    assert assert_same(jobs.stream_overdue_alerts(spark, path, as_of=REPORT_TIME), duck(path), alerts.OVERDUE_ALERTS_SQL)


def test_alerts_come_when_due_passes_and_once(spark, sf0001, tmp_path):
    """Two runs of one stream at different times; documents arrive in several files."""
    spark.read.parquet(f"{sf0001}/rent_doc.parquet").repartition(4).write.parquet(f"{tmp_path}/db/rent_doc.parquet")
    for name in ("rent_line", "renter", "legal_person", "private_person"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{tmp_path}/db/{name}.parquet")
    early = dt.datetime(2024, 1, 1)

    def run(now: dt.datetime) -> list:
        return jobs.stream_overdue_alerts(spark, f"{tmp_path}/db", f"{tmp_path}/state", f"{tmp_path}/checkpoint", now,
                                          max_files_per_trigger=1).collect()

    first = run(early)
    assert first and all(r["due"] < early for r in first)
    spark.read.parquet(f"{sf0001}/rent_doc.parquet").limit(1).withColumn("number_rent_doc", F.lit(-5).cast("long")) \
        .write.mode("append").parquet(f"{tmp_path}/db/rent_doc.parquet")
    both = [r for r in run(REPORT_TIME) if r["number_rent_doc"] != -5]
    assert len(both) == assert_same(spark.createDataFrame(both, alerts.ALERT_SCHEMA), duck(sf0001), alerts.OVERDUE_ALERTS_SQL)


def test_purchases_for_lines_alone(spark, sf001):
    db = load_tables(spark, sf001)
    only_lines = db.replace(payment_request=db["payment_request"].where("false"))
    assert assert_same(history.plan_purchases(only_lines), duck(sf001), history.PLAN_PURCHASES_OF_LINES_SQL)


def test_versions_agree_with_posted_tables(spark, path):
    db = load_tables(spark, path)
    versions = history.document_versions(db).checkpoint()
    posted = posting.post_ledger(db)
    accepted = posted.outcomes.where("status = 'ACCEPTED'").join(db["rent_doc"], "number_rent_doc", "left_semi")
    assert versions.count() == db["rent_doc"].count() + accepted.count()
    last = {r["number_rent_doc"]: (r["lines"], r["units"], r["amount_due"], r["paid"])
            for r in versions.where("to_seq IS NULL").collect()}
    lines = posted.tables["rent_line"].groupBy("number_rent_doc").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rent_quantity").alias("units"), F.sum("price").alias("due"))
    paid = posted.tables["payment"].select("number_rent_doc", F.lit(True).alias("paid")).distinct()
    want = db["rent_doc"].select("number_rent_doc").join(lines, "number_rent_doc", "left").join(paid, "number_rent_doc", "left").collect()
    assert last == {r["number_rent_doc"]: (r["n"] or 0, r["units"] or 0, r["due"], bool(r["paid"])) for r in want}
    assert versions.where("paid AND to_seq IS NOT NULL").join(db["payment"], "number_rent_doc", "left_anti").isEmpty()


def test_merged_renters(spark, path, tmp_path):
    db, out = load_tables(spark, path), str(tmp_path / "out")
    found = identity.merge_duplicate_renters(db, out).collect()
    stored = {r["id"]: r for r in db["renter"].collect()}
    cluster = {r["id"]: r["cluster_id"] for r in identity.renter_identity_clusters(db).collect()}
    names = {name: {r["id"]: r[1] for r in db[name].select("id", column).collect()}
             for name, column in (("legal_person", "firm_name"), ("private_person", "fio"))}
    documents = [r["id"] for r in db["rent_doc"].select("id").collect()]
    assert {r["id"] for r in found} == set(cluster.values()) and sum(r["merged"] for r in found) == len(stored)
    assert sum(r["documents"] for r in found) == sum(i in stored for i in documents)
    for r in found[:300]:
        own = sorted(i for i, c in cluster.items() if c == r["id"])

        def first(values: list):
            return next((v for v in values if v is not None), None)

        assert (r["adress"], r["phone"]) == tuple(first([stored[i][c] for i in own]) for c in ("adress", "phone"))
        assert (r["firm_name"], r["fio"]) == tuple(first([names[n].get(i) for i in own]) for n in ("legal_person", "private_person"))
    again = db.replace(**{name: read_latest(spark, out, name) for name in ("renter", "legal_person", "private_person", "rent_doc")})
    assert again["rent_doc"].count() == len(documents)
    assert identity.renter_identity_clusters(again).where("cluster_size > 1").isEmpty()


def test_receipts_join_the_requests_not_the_versions(spark, data_root):
    """Documents that no request changed are not dealt out by a request number that they lack."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.document_versions(load_tables(spark, os.path.join(data_root, "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(seq#" in plan and "hashpartitioning(from_seq#" not in plan


def test_purchases_do_not_rebuild_the_lines(spark, data_root, monkeypatch):
    """What a document holds follows from the decision on its last request."""
    db = load_tables(spark, os.path.join(data_root, "sf0.001"))
    posted = history._posted(db)
    want = {r["article"]: r["missing_units"] for r in history.plan_purchases(db).collect()}
    del posted.tables["rent_line"]
    monkeypatch.setattr(history, "_posted", lambda _db: posted)
    assert {r["article"]: r["missing_units"] for r in history.plan_purchases(db).collect()} == want
