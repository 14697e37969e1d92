"""Jobs that write: loading, feed cleaning, nightly reports, all-or-nothing posting, summaries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentflow import jobs
from rentflow.operators import posting
from rentflow.plans import postings
from rentflow.session import output_dir
from rentflow.sources import sinks
from rentflow.sources.loading import flag_bad_keys
from rentflow.sources.sinks import latest_run, list_children
from rentflow.sources.tables import load_tables
from tests.helpers import duck


def test_load_rental_tables_counts_and_clean_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="rentflow-load-")
    counts = {r["table_name"]: r for r in jobs.load_rental_tables(spark, odd, out).collect()}
    assert len(counts) == 10
    con = duck(odd)
    for name, row in counts.items():
        assert row["rows_read"] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert row["rows_read"] == row["rows_kept"] + row["rows_quarantined"]
    (run,) = list_children(spark, out)
    report = jobs.report_product_rentals(spark, os.path.join(out, run))
    assert report.count() == counts["product"]["rows_kept"]


def test_flag_bad_keys_quarantines_every_copy_of_a_repeated_key(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id long, v string")
    got = {(r["v"]): r["quarantine_reason"] for r in flag_bad_keys(df, ("id",)).collect()}
    assert got == {"a": None, "b": "repeated_key", "c": "repeated_key", "d": "null_key"}


def test_clean_request_feed_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="rentflow-feed-")
    got = {r["source"]: r for r in jobs.clean_request_feed(spark, odd, out).collect()}
    con = duck(odd)
    for name in ("payment_request", "line_request"):
        row = got[name]
        assert row["rows_read"] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert row["distinct_requests"] == con.execute(f"SELECT COUNT(DISTINCT seq) FROM {name}").fetchall()[0][0]
        assert row["kept"] == row["distinct_requests"] - row["quarantined"]
    both = con.execute("SELECT COUNT(DISTINCT seq) FROM line_request WHERE seq IN (SELECT seq FROM payment_request)"
                       ).fetchall()[0][0]
    no_article = con.execute("SELECT COUNT(DISTINCT seq) FROM line_request WHERE article IS NULL AND seq NOT IN "
                             "(SELECT seq FROM payment_request)").fetchall()[0][0]
    assert got["line_request"]["quarantined"] == both + no_article


def test_nightly_reports_write_and_rerun(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rentflow-nightly-")
    first = {r["report"]: r["row_count"] for r in jobs.nightly_reports(spark, sf0001, out).collect()}
    assert first["report_product_rentals"] == jobs.report_product_rentals(spark, sf0001).count()
    assert first["report_renter_accounts"] == jobs.report_renter_accounts(spark, sf0001).count()
    earlier = latest_run(spark, out, "report_top_renters")
    second = {r["report"]: r["row_count"] for r in jobs.nightly_reports(spark, sf0001, out).collect()}
    assert first == second
    assert latest_run(spark, out, "report_top_renters") != earlier


def test_nightly_reports_replace_the_last_ones_by_default(spark, sf0001):
    jobs.nightly_reports(spark, sf0001)
    earlier = latest_run(spark, output_dir(spark, "nightly_reports"), "report_top_renters")
    jobs.nightly_reports(spark, sf0001)
    later = latest_run(spark, output_dir(spark, "nightly_reports"), "report_top_renters")
    assert earlier < later


def test_unfinished_run_changes_no_table(spark, sf0001, monkeypatch):
    """A run cut off between two tables leaves readers with every table of the run before."""
    out = tempfile.mkdtemp(prefix="rentflow-cut-")
    jobs.post_payments(spark, sf0001, out)
    before = {name: latest_run(spark, out, name) for name in ("payment", "rent_doc", "outcomes")}

    def cut_off(df, run, name):
        if name == "rent_doc":
            raise OSError("cut off")
        return sinks.write_table(df, run, name)

    monkeypatch.setattr(postings, "write_table", cut_off)
    with pytest.raises(OSError, match="cut off"):
        jobs.post_payments(spark, sf0001, out)
    assert {name: latest_run(spark, out, name) for name in before} == before
    assert len(list_children(spark, out)) == 2


def test_payments_all_or_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rentflow-aon-")
    got = jobs.post_payments_all_or_nothing(spark, sf0001, out)
    rows = got.collect()
    assert rows and all(r["committed"] is False for r in rows)
    assert latest_run(spark, out, "payment") is None
    assert latest_run(spark, out, "rejects") is not None


def test_lines_all_or_nothing_commits_a_clean_batch(spark, sf0001):
    db = load_tables(spark, sf0001)
    accepted = posting.post_lines(db).outcomes.where(F.col("status") == "ACCEPTED").select("seq")
    only_ok = db["line_request"].join(accepted, "seq", "left_semi")
    result = postings.post_lines_all_or_nothing(db.replace(line_request=only_ok), tempfile.mkdtemp())
    assert result.where(~F.col("committed")).isEmpty()


def test_refusal_summary_and_stock_reconciliation(spark, sf0001):
    summary = jobs.refusal_summary(spark, sf0001)
    total = summary.agg(F.sum("requests")).first()[0]
    con = duck(sf0001)
    assert total == con.execute("SELECT (SELECT COUNT(DISTINCT seq) FROM payment_request) + "
                                "(SELECT COUNT(DISTINCT seq) FROM line_request)").fetchall()[0][0]
    rec = jobs.stock_reconciliation(spark, sf0001)
    assert rec.count() == con.execute("SELECT COUNT(*) FROM product WHERE quantity IS NOT NULL").fetchall()[0][0]
    assert rec.where(~F.col("balanced")).isEmpty()


def test_writing_jobs_match_their_count_sql(spark, odd):
    from rentflow.sources.feeds import CLEAN_REQUEST_FEED_SQL
    from rentflow.sources.loading import LOAD_COUNTS_SQL
    from tests.helpers import assert_same
    con = duck(odd)
    assert_same(jobs.load_rental_tables(spark, odd, tempfile.mkdtemp()), con, LOAD_COUNTS_SQL)
    assert_same(jobs.clean_request_feed(spark, odd, tempfile.mkdtemp()), con, CLEAN_REQUEST_FEED_SQL)


def test_payment_posting_matches_closed_form_sql(spark, sf001):
    from rentflow.plans.postings import POST_PAYMENTS_ALL_OR_NOTHING_SQL, POST_PAYMENTS_SQL
    from tests.helpers import assert_same
    con = duck(sf001)
    assert_same(jobs.post_payments(spark, sf001, tempfile.mkdtemp()), con, POST_PAYMENTS_SQL)
    assert_same(jobs.post_payments_all_or_nothing(spark, sf001, tempfile.mkdtemp()), con,
                POST_PAYMENTS_ALL_OR_NOTHING_SQL)


def test_line_posting_matches_recursive_sql(spark, sf001):
    from rentflow.plans.postings import (POST_LINES_ALL_OR_NOTHING_SQL, POST_LINES_SQL, STOCK_LEVELS_SQL,
                                         STOCK_RECONCILIATION_SQL)
    from tests.helpers import assert_same
    con = duck(sf001)
    assert_same(jobs.post_lines(spark, sf001, tempfile.mkdtemp()), con, POST_LINES_SQL)
    assert_same(jobs.post_lines_all_or_nothing(spark, sf001, tempfile.mkdtemp()), con, POST_LINES_ALL_OR_NOTHING_SQL)
    assert_same(jobs.stock_reconciliation(spark, sf001), con, STOCK_RECONCILIATION_SQL)
    assert_same(jobs.stream_stock_levels(spark, sf001), con, STOCK_LEVELS_SQL)
