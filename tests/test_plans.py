"""Physical plans of the reports and views: no cartesian products, no Python in the plan,
no window over a single partition, and scans that read only the needed columns."""

from __future__ import annotations

import pytest

from rentflow import jobs

NAMES = [
    "report_product_rentals", "report_renter_accounts", "report_top_products", "report_top_renters",
    "report_top_categories", "renter_balances", "revenue_by_category_month", "orphan_references",
    "late_penalty_lines", "product_utilization", "top_products_by_revenue",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "SinglePartition" not in line


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.report_product_rentals(spark, sf001))
    scans = [ln for ln in plan.splitlines() if "rent_doc.parquet" in ln or "ReadSchema" in ln]
    text = "\n".join(scans)
    assert "date_paid" not in text
    assert "cat_number" not in text
