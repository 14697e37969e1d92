"""Approximate summaries against exact answers, sampling, and identity clusters against union-find."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from rentflow import jobs
from tests.helpers import duck


def test_distinct_renters_per_category(spark, sf001):
    got = {r["cat_number"]: (r["documents"], r["approx_renters"])
           for r in jobs.approx_distinct_renters_per_category(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT cat_number, COUNT(*), COUNT(DISTINCT id) FROM rent_doc GROUP BY cat_number").fetchall()
    assert len(got) == len(exact)
    for cat, docs, distinct in exact:
        g_docs, approx = got[cat]
        assert g_docs == docs
        if distinct < 100:
            assert approx == distinct
        else:
            assert abs(approx - distinct) <= 0.05 * distinct


def test_rental_hours_quantiles(spark, sf001):
    got = {r["cat_number"]: r for r in jobs.approx_rental_hours_quantiles(spark, sf001).collect()}
    frame = duck(sf001).execute(
        "SELECT cat_number, epoch_us(date_return) - epoch_us(date_leave) AS us FROM rent_doc "
        "WHERE date_leave IS NOT NULL AND date_return IS NOT NULL AND date_return >= date_leave").df()
    frame["hours"] = frame["us"] / 3.6e9
    groups = frame.groupby(frame["cat_number"].astype("object").where(frame["cat_number"].notna(), None),
                           dropna=False)
    assert len(got) == groups.ngroups
    for cat, g in groups:
        key = None if cat is None or (isinstance(cat, float) and math.isnan(cat)) else int(cat)
        row = got[key]
        values = g["hours"].sort_values().to_numpy()
        assert row["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, math.floor((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, math.ceil((q + 0.01) * len(values)))]
            assert lo - 1e-9 <= row[name] <= hi + 1e-9, (key, name)


def test_heavy_hitters(spark, sf001):
    got = {r["article"]: r for r in jobs.approx_heavy_hitter_articles(spark, sf001).collect()}
    con = duck(sf001)
    n = con.execute("SELECT COUNT(*) FROM rent_line").fetchall()[0][0]
    for article, count in con.execute("SELECT article, COUNT(*) FROM rent_line GROUP BY article").fetchall():
        if count >= 0.01 * n:
            assert article in got
            assert abs(got[article]["approx_lines"] - count) <= 0.01 * count
            assert got[article]["share"] == pytest.approx(got[article]["approx_lines"] / n)
        if count < 0.005 * n:
            assert article not in got


def test_distinct_products_per_month(spark, sf001):
    got = {r["month"]: r for r in jobs.approx_distinct_products_per_month(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT CAST(date_trunc('month', d.date_leave) AS DATE), COUNT(*), COUNT(DISTINCT l.article) "
        "FROM rent_line l JOIN rent_doc d USING (number_rent_doc) WHERE d.date_leave IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for month, lines, distinct in exact:
        assert got[month]["lines"] == lines
        if distinct < 100:
            assert got[month]["approx_products"] == distinct
        else:
            assert abs(got[month]["approx_products"] - distinct) <= 0.05 * distinct


def test_audit_sample_is_reproducible_and_proportional(spark, sf001):
    first = jobs.sample_documents_for_audit(spark, sf001, 0.05, 11)
    again = jobs.sample_documents_for_audit(spark, sf001, 0.05, 11)
    other = jobs.sample_documents_for_audit(spark, sf001, 0.05, 12)
    a = sorted(r[0] for r in first.select("number_rent_doc").collect())
    assert a == sorted(r[0] for r in again.select("number_rent_doc").collect())
    assert a != sorted(r[0] for r in other.select("number_rent_doc").collect())
    assert len(a) == len(set(a))
    chosen = first.groupBy("cat_number").count().collect()
    sizes = dict(duck(sf001).execute("SELECT cat_number, COUNT(*) FROM rent_doc GROUP BY 1").fetchall())
    per_cat = {r["cat_number"]: r["count"] for r in chosen}
    for cat, n in sizes.items():
        k = per_cat.get(cat, 0)
        assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def _brute_force_clusters(renters: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent = {int(i): int(i) for i in renters["id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys: dict[str, int] = {}
    for row in renters.itertuples(index=False):
        phone = re.sub(r"[^0-9]", "", row.phone) if isinstance(row.phone, str) else ""
        addr = ""
        if isinstance(row.adress, str):
            addr = " ".join(row.adress.lower().split())
        for key in (("p:" + phone) if phone else None, ("a:" + addr) if addr else None):
            if key is None:
                continue
            if key in keys:
                union(int(row.id), keys[key])
            else:
                keys[key] = int(row.id)
    roots = {i: find(i) for i in parent}
    size: dict[int, int] = {}
    for r in roots.values():
        size[r] = size.get(r, 0) + 1
    return {i: (r, size[r]) for i, r in roots.items()}


def test_identity_clusters_match_union_find(spark, sf001):
    renters = duck(sf001).execute("SELECT id, phone, adress FROM renter").df()
    want = _brute_force_clusters(renters)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.renter_identity_clusters(spark, sf001).collect()}
    assert got == want


def test_identity_clusters_on_made_up_renters(spark):
    from rentflow.plans.identity import renter_identity_clusters
    from rentflow.sources.tables import Tables
    # Made-up renters for the test: 1-2 share a phone in two formats, 2-3 an address up to case and spaces,
    # 4 has only an empty phone and a blank address, 5 has nothing.
    rows = [(1, None, "10 Main St", "+1 (555) 010"), (2, None, "  elm   ROAD 2 ", "1555010"),
            (3, None, "Elm Road 2", None), (4, None, "   ", "--"), (5, None, None, None)]
    db = Tables(spark, None, {"renter": spark.createDataFrame(rows, "id long, cat_number long, adress string, phone string")})
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in renter_identity_clusters(db).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_identity_clusters_on_a_long_chain(spark):
    from rentflow.plans.identity import renter_identity_clusters
    from rentflow.sources.tables import Tables
    # Made-up renters for the test: a chain where neighbours alternately share a phone and an address,
    # numbered in reverse so the smallest id sits at the far end of the chain, plus a separate pair.
    rows = []
    length = 40
    for i in range(length):
        rid = length - i
        phone = f"555-{i // 2:04d}" if i % 2 == 0 else f"555-{(i - 1) // 2:04d}"
        adress = f"street {(i + 1) // 2}"
        rows.append((rid, None, adress, phone))
    rows += [(100, None, "lone lane", "999"), (101, None, "LONE  lane ", None)]
    db = Tables(spark, None, {"renter": spark.createDataFrame(rows, "id long, cat_number long, adress string, phone string")})
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in renter_identity_clusters(db).collect()}
    assert all(got[length - i] == (1, length) for i in range(length))
    assert got[100] == (100, 2) and got[101] == (100, 2)


def test_rounds_of_the_clusters_start_from_files(spark):
    from rentflow.plans.identity import connected_labels

    links = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "id long, key string")
    labels = connected_labels(links, spark.range(1, 5))
    assert sorted(tuple(row) for row in labels.collect()) == [(1, 1), (2, 1), (3, 1), (4, 4)]
    # Read from files, a round does not multiply the size estimates of all rounds before it.
    assert labels.inputFiles()
