"""Checks, activity views and single-request rules against their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from rentflow import jobs
from rentflow.plans import accounts, activity, checks, fleet, rules
from tests.helpers import assert_same, duck

CASES = [
    ("amount_due", rules.AMOUNT_DUE_SQL),
    ("check_already_paid", rules.CHECK_ALREADY_PAID_SQL),
    ("check_doc_exists", rules.CHECK_DOC_EXISTS_SQL),
    ("check_amount", rules.CHECK_AMOUNT_SQL),
    ("previous_quantity", rules.PREVIOUS_QUANTITY_SQL),
    ("check_stock", rules.CHECK_STOCK_SQL),
    ("price_lines", rules.PRICE_LINES_SQL),
    ("change_images", rules.CHANGE_IMAGES_SQL),
    ("orphan_references", checks.ORPHAN_REFERENCES_SQL),
    ("document_state_anomalies", checks.DOCUMENT_STATE_ANOMALIES_SQL),
    ("payment_mismatches", checks.PAYMENT_MISMATCHES_SQL),
    ("category_disagreements", checks.CATEGORY_DISAGREEMENTS_SQL),
    ("price_list_coverage", checks.PRICE_LIST_COVERAGE_SQL),
    ("shared_phone_renters", checks.SHARED_PHONE_RENTERS_SQL),
    ("category_matching_items", checks.CATEGORY_MATCHING_ITEMS_SQL),
    ("unpriced_lines", checks.UNPRICED_LINES_SQL),
    ("negative_stock_products", checks.NEGATIVE_STOCK_PRODUCTS_SQL),
    ("renters_without_documents", checks.RENTERS_WITHOUT_DOCUMENTS_SQL),
    ("products_never_rented", checks.PRODUCTS_NEVER_RENTED_SQL),
    ("documents_without_lines", checks.DOCUMENTS_WITHOUT_LINES_SQL),
    ("renter_names", activity.RENTER_NAMES_SQL),
    ("documents_out", activity.DOCUMENTS_OUT_SQL),
    ("overdue_documents", activity.OVERDUE_DOCUMENTS_SQL),
    ("late_penalty_lines", activity.LATE_PENALTY_LINES_SQL),
    ("product_labels", activity.PRODUCT_LABELS_SQL),
    ("payable_documents", activity.PAYABLE_DOCUMENTS_SQL),
    ("renter_balances", activity.RENTER_BALANCES_SQL),
    ("unpaid_documents_aging", activity.UNPAID_DOCUMENTS_AGING_SQL),
    ("revenue_by_category_month", activity.REVENUE_BY_CATEGORY_MONTH_SQL),
    ("rentals_by_manufacturer", activity.RENTALS_BY_MANUFACTURER_SQL),
    ("daily_issues_returns", activity.DAILY_ISSUES_RETURNS_SQL),
    ("product_utilization", activity.PRODUCT_UTILIZATION_SQL),
    ("late_return_rate_by_category", activity.LATE_RETURN_RATE_BY_CATEGORY_SQL),
    ("top_products_by_revenue", activity.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_renters_by_penalty", activity.TOP_RENTERS_BY_PENALTY_SQL),
    ("rank_renters_by_documents", activity.RANK_RENTERS_BY_DOCUMENTS_SQL),
    ("renter_late_history", activity.RENTER_LATE_HISTORY_SQL),
    ("renter_statements", accounts.RENTER_STATEMENTS_SQL),
    ("peak_units_out", fleet.PEAK_UNITS_OUT_SQL),
    ("products_rented_together", fleet.PRODUCTS_RENTED_TOGETHER_SQL),
    ("stock_movements", fleet.STOCK_MOVEMENTS_SQL),
]


DATED = {"overdue_documents", "late_penalty_lines", "unpaid_documents_aging", "top_renters_by_penalty"}


def view(spark, path, name):
    """The job's result, at the report time that the SQL states where it depends on one."""
    return getattr(jobs, name)(spark, path, *[dt.datetime(2026, 1, 1, 12)] * (name in DATED))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, sf001, name, sql):
    df = view(spark, sf001, name)
    assert_same(df, duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql_on_odd_rows(spark, odd, name, sql):
    df = view(spark, odd, name)
    assert_same(df, duck(odd), sql)
