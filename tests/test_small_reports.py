"""The five reports on the small hand-made fixture, and the category report on random tables."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from rentflow.plans import reports
from rentflow.sources.tables import Tables
from tests.helpers import rows_of
from tests.report_model import Model
from tests.test_posting import AS_OF, small_db

D = Decimal


def _rows(df):
    return sorted(rows_of(df.collect()), key=repr)


def _want(rows):
    return sorted(rows_of(rows), key=repr)


def test_small_product_rentals(spark):
    got = reports.report_product_rentals(small_db(spark), AS_OF).collect()
    assert [tuple(r) for r in got] == [
        ("drill - art. 101", "Acme", 5, 6, 6),
        ("saw - art. 102", "Bolt", 3, 5, 1),
        (None, "Acme", 7, None, 0),
        ("mixer - art. *", "Core", 1, 2, 2),
    ]


def test_small_renter_accounts(spark):
    got = reports.report_renter_accounts(small_db(spark), AS_OF)
    assert _rows(got) == _want([
        (1, "A. Reed", "1 Oak St", "555-01", 2, D("50.00"), D("75.00"), 3, D("0.26"), 0),
        (2, "Delta Ltd", "2 Elm St", "555-02", 2, D("140.00"), None, 1, D("4.20"), 1),
        (3, "C. Vale", "3 Ash St", "555-03", 1, D("10.00"), None, 0, D("0.00"), 0),
        (3, None, "4 Fir St", "555-04", 0, None, None, 0, D("0.00"), 0),
    ])


def test_small_top_products(spark):
    got = reports.report_top_products(small_db(spark))
    assert _rows(got) == _want([
        ("Acme - art. 101", 7, 3, 2, 1, D("37.50"), 5, 6),
        ("Core - art. 1234", 7, 7, 1, 1, D("140.00"), 1, 2),
    ])


def test_renters_are_counted_for_top_products_only(spark, monkeypatch):
    kept = {}

    def keep(df, purpose):
        kept[purpose] = df.checkpoint()
        return kept[purpose]

    monkeypatch.setattr(reports, "saved", keep)
    reports.report_top_products(small_db(spark)).collect()
    assert {r["article"] for r in kept["product_days"].collect()} > {r["article"] for r in kept["top_product_lines"].collect()} == {101, 1234}


def test_small_top_renters(spark):
    got = reports.report_top_renters(small_db(spark))
    assert _rows(got) == _want([
        (1, "A. Reed", "1 Oak St", "555-01", 2, D("50.00"), D("25.00"), 7, 0, 12),
        (2, "Delta Ltd", "2 Elm St", "555-02", 2, D("140.00"), None, 2, 2, 10),
    ])


def test_small_top_categories(spark):
    got = reports.report_top_categories(small_db(spark))
    assert _rows(got) == _want([("retail", 101, 3, 2, 1, 1), ("wholesale", 667, 3, 2, 1, 1)])


def _random_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def cat():
        return rng.choice([1, 2, 3, 4, None])

    names = ["standard", "standard", "Premium ", "premium"]
    return {
        "category": [(c, names[c - 1]) for c in (1, 2, 3, 4)],
        "price_list": [(p, cat()) for p in range(10, 10 + rng.randint(1, 5))],
        "price_item": list({(rng.randint(10, 14), rng.randint(-5, 2000)): cat() for _ in range(rng.randint(0, 12))}
                           .items()),
        "rent_doc": [(d, rng.choice([1, 2, 3, None]), cat()) for d in range(rng.randint(0, 15))],
        "renter": [(i, cat()) for i in range(1, rng.randint(1, 6))],
    }


@pytest.mark.parametrize("seed", range(12))
def test_top_categories_of_random_tables(spark, seed):
    t = _random_tables(seed)
    frames = {
        "category": spark.createDataFrame(t["category"], "cat_number long, cat_name string"),
        "price_list": spark.createDataFrame(t["price_list"], "price_number long, cat_number long"),
        "price_item": spark.createDataFrame([(k[0], k[1], v, D("1.00")) for k, v in t["price_item"]],
                                            "price_number long, article long, cat_number long, price decimal(19,4)"),
        "rent_doc": spark.createDataFrame(t["rent_doc"], "number_rent_doc long, id long, cat_number long"),
        "renter": spark.createDataFrame(t["renter"], "id long, cat_number long"),
    }
    got = reports.report_top_categories(Tables(spark, None, frames))
    rows = {name: [r.asDict() for r in frame.collect()] for name, frame in frames.items()}
    assert _rows(got) == _want(Model(rows, AS_OF).top_categories())
