"""The five reports against a plain Python model of them, on stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from rentflow import jobs
from tests.helpers import rows_of
from tests.report_model import Model, stored_rows

AS_OF = dt.datetime(2026, 1, 1, 12)


@pytest.fixture(scope="module")
def model(sf0001) -> Model:
    return Model(stored_rows(sf0001), AS_OF)


def same(got, want) -> None:
    assert want and sorted(rows_of(got.collect()), key=repr) == sorted(rows_of(want), key=repr)


def test_product_rentals(spark, sf0001, model):
    df = jobs.report_product_rentals(spark, sf0001, AS_OF)
    assert df.columns == ["name_art", "manufacturer", "quantity", "in_rent", "bad_rent"]
    assert rows_of(df.collect()) == rows_of(model.product_rentals())


def test_renter_accounts(spark, sf0001, model):
    df = jobs.report_renter_accounts(spark, sf0001, AS_OF)
    same(df, model.renter_accounts())
    categories = [(r[0] is not None, r[0]) for r in df.select("cat_number").collect()]
    assert categories == sorted(categories)


def test_top_products(spark, sf0001, model):
    same(jobs.report_top_products(spark, sf0001), model.top_products())


def test_top_renters(spark, sf0001, model):
    same(jobs.report_top_renters(spark, sf0001), model.top_renters())


def test_top_categories(spark, sf0001, model):
    same(jobs.report_top_categories(spark, sf0001), model.top_categories())
