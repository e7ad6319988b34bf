"""Plan checks: no Python UDFs, no cartesian products, pushed-down scans,
and one shuffle of the order lines for the order details."""

from __future__ import annotations

import pytest

from support import data_dir
from settlekit.plans import jobs

JOBS = [n for n in dir(jobs) if not n.startswith("_") and n not in (
    "ingest_settlement_files", "merge_redelivered_files", "build_reports_us", "build_reports_ca",
    "build_reports_for", "default_range") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__code__", None) is not None
    and getattr(jobs, n).__code__.co_varnames[:2] == ("spark", "root")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    if not hasattr(df, "_jdf"):
        pytest.skip("not a job")
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_order_details_shuffle_order_lines_once_per_branch(spark):
    plan = plan_of(jobs.us_order_details(spark, data_dir("sf0.01")))
    ledger_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning(source_file" in l]
    assert len(ledger_exchanges) <= 2
    assert "SortMergeJoin" not in plan or plan.count("Exchange") <= 4


def test_scans_prune_columns(spark):
    df = jobs.monthly_summary(spark, data_dir("sf0.01"))
    scan = [l for l in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in l][0]
    for unused in ("promotion_id", "merchant_order_id", "posted_date_time", "fulfillment_id"):
        assert unused not in scan
