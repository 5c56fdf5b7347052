"""Physical plans: no Python UDFs in batch jobs, no cartesian products, no unpartitioned
windows over data, and scans that read only the needed columns."""

import re

import pytest

from vaultspark.plans import analytics, gold, quality, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes printed with two bracket lists (expressions, order) instead of three
    (expressions, partition keys, order): windows that gather all rows in one task."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                groups += depth == 0
        if groups < 3:
            found.append(line.strip())
    return found


BATCH_JOBS = [
    analytics.sales_by_category, analytics.sales_by_category_measured, analytics.orders_per_customer,
    analytics.vault_customer_orders, analytics.vault_product_orders, analytics.monthly_sales_by_category,
    analytics.product_margin_report, silver.hub_customer, silver.link_order_product, silver.sat_order_details,
    silver.link_measures, gold.dim_date, gold.dim_customer, gold.fact_order_summary, gold.fact_sales_measured,
    gold.fact_order_summary_measured, quality.dq_foreign_keys, quality.dq_key_nulls, quality.dq_reconcile_counts,
    quality.late_arrival_report, quality.hash_collision_report, quality.dq_vault_integrity,
    quality.dq_hash_consistency,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_is_native_and_partitioned(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not _unpartitioned_windows(plan)


def test_unpartitioned_window_detector_sees_the_top_ten_ranking(spark, sf001):
    # The top-customers position is numbered over the ten rows left after the limit.
    plan = _plan(analytics.top_customers(spark, sf001))
    assert len(_unpartitioned_windows(plan)) == 1 and "TakeOrderedAndProject" in plan


def test_flagship_scans_only_needed_columns(spark, sf001):
    plan = _plan(analytics.sales_by_category(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<order_id:bigint,product_id:bigint>" in schemas
    assert "struct<product_id:bigint,category:string,extract_ts:timestamp>" in schemas


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    plan = _plan(gold.latest_per_key(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
