"""Streams equal batch posting, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rentflow import jobs
from rentflow.operators import posting
from rentflow.sources.schemas import RENTAL_TABLES, SCHEMAS
from rentflow.sources.tables import load_tables, read_table
from rentflow.streaming import keyed
from rentflow.streaming import posting as stream_posting
from rentflow.streaming.batches import BatchStore


def _edges(spark, source: str, pieces: int) -> list:
    """Common seq bounds for both feeds, so micro-batch i holds one seq range of the mixed feed."""
    seqs = read_table(spark, source, "payment_request").select("seq").unionByName(
        read_table(spark, source, "line_request").select("seq"))
    return [None, *seqs.approxQuantile("seq", [i / pieces for i in range(1, pieces)], 0.0), None]


def _feed_folder(spark, source: str, pieces: int, first: int | None = None) -> str:
    """A copy of the tables whose two feeds are folders of ``pieces`` files in seq order."""
    folder = tempfile.mkdtemp(prefix="rentflow-feed-")
    for name in RENTAL_TABLES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    edges = _edges(spark, source, pieces)
    for name in ("payment_request", "line_request"):
        df = read_table(spark, source, name)
        target = os.path.join(folder, f"{name}.parquet")
        os.makedirs(target)
        for i in range(pieces if first is None else first):
            part = df
            if edges[i] is not None:
                part = part.where(F.col("seq") > edges[i])
            if edges[i + 1] is not None:
                part = part.where(F.col("seq") <= edges[i + 1])
            tmp = tempfile.mkdtemp(prefix="rentflow-piece-")
            part.coalesce(1).write.mode("errorifexists").parquet(tmp + "/p")
            (pq,) = [f for f in os.listdir(tmp + "/p") if f.endswith(".parquet")]
            shutil.copy(os.path.join(tmp, "p", pq), os.path.join(target, f"part-{i:04d}.parquet"))
    return folder


def _add_pieces(spark, source: str, folder: str, pieces: int, start: int) -> None:
    edges = _edges(spark, source, pieces)
    for name in ("payment_request", "line_request"):
        df = read_table(spark, source, name)
        for i in range(start, pieces):
            part = df
            if edges[i] is not None:
                part = part.where(F.col("seq") > edges[i])
            if edges[i + 1] is not None:
                part = part.where(F.col("seq") <= edges[i + 1])
            tmp = tempfile.mkdtemp(prefix="rentflow-piece-")
            part.coalesce(1).write.mode("errorifexists").parquet(tmp + "/p")
            (pq,) = [f for f in os.listdir(tmp + "/p") if f.endswith(".parquet")]
            shutil.copy(os.path.join(tmp, "p", pq), os.path.join(folder, f"{name}.parquet", f"part-{i:04d}.parquet"))


def _status_map(df):
    return {(r["kind"] if "kind" in df.columns else "", r["seq"]): r["status"] for r in df.collect()}


@pytest.fixture(scope="module")
def batch_ledger(spark, sf0001):
    return _status_map(posting.post_ledger(load_tables(spark, sf0001)).outcomes)


def test_stream_ledger_with_restart_equals_batch(spark, sf0001, batch_ledger):
    folder = _feed_folder(spark, sf0001, pieces=4, first=2)
    state = tempfile.mkdtemp(prefix="rentflow-state-")
    ckpt = tempfile.mkdtemp(prefix="rentflow-ckpt-")
    first = jobs.stream_post_ledger(spark, folder, state, ckpt, max_files_per_trigger=1)
    assert 0 < first.count() < len(batch_ledger)
    _add_pieces(spark, sf0001, folder, 4, start=2)
    again = jobs.stream_post_ledger(spark, folder, state, ckpt, max_files_per_trigger=1)
    assert _status_map(again) == batch_ledger


def test_stream_payments_equals_batch(spark, sf0001):
    want = _status_map(posting.post_payments(load_tables(spark, sf0001)).outcomes)
    folder = _feed_folder(spark, sf0001, pieces=3)
    got = jobs.stream_post_payments(spark, folder, tempfile.mkdtemp(), tempfile.mkdtemp(), max_files_per_trigger=1)
    assert _status_map(got) == want


def test_stream_lines_and_stock_levels_equal_batch(spark, sf0001):
    db = load_tables(spark, sf0001)
    batch = posting.post_lines(db)
    want = _status_map(batch.outcomes)
    folder = _feed_folder(spark, sf0001, pieces=3)
    got = jobs.stream_post_lines(spark, folder, tempfile.mkdtemp(), tempfile.mkdtemp(), max_files_per_trigger=1)
    assert _status_map(got) == want
    levels = jobs.stream_stock_levels(spark, folder, tempfile.mkdtemp(), tempfile.mkdtemp(), max_files_per_trigger=1)
    stock = {r["article"]: r["quantity"] for r in batch.tables["product"].collect()}
    assert {r["article"]: r["quantity"] for r in levels.collect()} == stock
    before = {r["article"]: r["total"] for r in db["product"].join(
        db["rent_line"].groupBy("article").agg(F.sum("rent_quantity").alias("h")), "article", "left")
        .select("article", (F.col("quantity") + F.coalesce(F.col("h"), F.lit(0))).alias("total")).collect()}
    for r in levels.collect():
        if r["quantity"] is not None:
            assert r["quantity"] + r["reserved"] == before[r["article"]]


def test_stream_refusal_counts_equal_summary(spark, sf0001):
    from rentflow.plans.postings import refusal_summary
    db = load_tables(spark, sf0001)
    summary = {(r["kind"], r["status"]): r["requests"]
               for r in refusal_summary(posting.post_ledger(db).outcomes).collect() if r["status"] != "ACCEPTED"}
    folder = _feed_folder(spark, sf0001, pieces=2)
    got = jobs.stream_refusal_counts(spark, folder, tempfile.mkdtemp(), tempfile.mkdtemp(), max_files_per_trigger=1)
    assert {(r["kind"], r["status"]): r["requests"] for r in got.collect()} == summary


def test_stream_dedupe_emits_each_request_once(spark, sf0001):
    folder = _feed_folder(spark, sf0001, pieces=3)
    out = os.path.join(tempfile.mkdtemp(), "dedupe")
    got = jobs.stream_dedupe_requests(spark, folder, out, tempfile.mkdtemp(), max_files_per_trigger=1)
    rows = got.select("source", "seq").collect()
    assert len(rows) == len(set(rows))
    want = read_table(spark, sf0001, "payment_request").select("seq").distinct().count() + \
        read_table(spark, sf0001, "line_request").select("seq").distinct().count()
    assert len(rows) == want


def _rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_stream_with_rewritten_buckets_leaves_the_tables_of_the_batch(spark, sf0001, batch_ledger, monkeypatch):
    monkeypatch.setattr(keyed, "LINES_PER_BUCKET", 1000)
    as_of = dt.datetime(2026, 1, 1, 12)
    batch = posting.post_ledger(load_tables(spark, sf0001), as_of)
    folder = _feed_folder(spark, sf0001, pieces=5)
    store = stream_posting.post_stream(spark, folder, ("payment", "line"), tempfile.mkdtemp(), tempfile.mkdtemp(),
                                       as_of, max_files_per_trigger=1, rewrite_every=2)
    layout = keyed.KeyedTables.latest(store)
    assert layout.buckets > 1 and layout.through > 0
    assert _status_map(stream_posting.posted_outcomes(store)) == batch_ledger
    final = stream_posting.final_tables(store, load_tables(spark, folder))
    for name in ("product", "payment", "rent_doc", "rent_line"):
        columns = SCHEMAS[name].names
        assert _rows(final[name], *columns) == _rows(batch.tables[name], *columns), name


def test_requests_open_only_their_own_buckets(spark, sf0001):
    db = load_tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="rentflow-keyed-")
    names = list(keyed.BUCKET_KEYS)
    empty = keyed.KeyedTables(BatchStore(spark, folder), -1, 16, {})
    layout = empty.rewritten({name: db[name] for name in names}, f"{folder}/batches/000000000000-a", 0)
    for name, whole in layout.read().items():
        assert _rows(whole, *whole.columns) == _rows(db[name], *whole.columns)
    doc, article = db["rent_line"].select("number_rent_doc", "article").first()
    requests = spark.createDataFrame([(doc, article), (None, None)], "number_rent_doc long, article long")
    near = layout.read(layout.touched(requests, names))
    for name, part in near.items():
        assert len(part.inputFiles()) == 1 < len(layout.read()[name].inputFiles())
        key = F.col("article") == article if name in ("product", "price_item") else F.col("number_rent_doc") == doc
        assert _rows(part.where(key), *part.columns) == _rows(db[name].where(key), *part.columns)


def test_restart_after_a_crash_before_the_commit(spark, sf0001):
    """The last batch is posted but Spark's checkpoint does not know; the stream goes on and loses nothing."""
    want = _status_map(posting.post_payments(load_tables(spark, sf0001)).outcomes)
    folder = _feed_folder(spark, sf0001, pieces=4, first=2)
    state, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    jobs.stream_post_payments(spark, folder, state, ckpt, max_files_per_trigger=1)
    last = max(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    crashed = os.path.join(tempfile.mkdtemp(), "checkpoint")
    shutil.copytree(ckpt, crashed, ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n.strip(".").split(".")[0] == str(last)])
    _add_pieces(spark, sf0001, folder, 4, start=2)
    got = jobs.stream_post_payments(spark, folder, state, crashed, max_files_per_trigger=1)
    assert _status_map(got) == want


def test_state_of_another_checkpoint_is_refused(spark, sf0001):
    folder, state = _feed_folder(spark, sf0001, pieces=2, first=1), tempfile.mkdtemp()
    jobs.stream_post_payments(spark, folder, state, tempfile.mkdtemp())
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.stream_post_payments(spark, folder, state, tempfile.mkdtemp())


def test_first_batch_posts_against_the_stored_tables(spark, sf0001, batch_ledger, monkeypatch, tmp_path):
    """Without earlier micro-batches there is nothing to apply to the tables, so they are not rebuilt."""
    def rebuilt(*_):
        raise AssertionError("tables were rebuilt without any history")

    monkeypatch.setattr(stream_posting, "current_tables", rebuilt)
    got = stream_posting.stream_post_ledger(spark, sf0001, str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert _status_map(got) == batch_ledger
