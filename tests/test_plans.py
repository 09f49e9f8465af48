"""Physical plans: built-in expressions only, filters and projections at the scan."""

from __future__ import annotations

import pytest

from tillroll.plans import customers, kpis, ledger, ltv, weblog

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ledger.net_ledger, ledger.ledger_audit, customers.rfm_segments,
                                 weblog.session_funnel, weblog.product_interest, ltv.repurchase_gaps,
                                 kpis.kpi_funnel_conversion])
def test_no_python_in_plans(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]
    assert "CartesianProduct" not in plan


def test_log_filter_and_projection_reach_the_scan(spark, data_root):
    plan = plan_of(kpis.kpi_funnel_conversion(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "web_logs" in line)
    assert "GreaterThanOrEqual(event_time" in scan and "LessThan(event_time" in scan
    assert "log_id" not in scan and "product_id" not in scan


def test_period_filter_runs_below_deduplication(spark, data_root):
    plan = ledger.net_ledger(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    period = next(i for i, line in enumerate(lines) if "2024-01-01 00:00:00" in line and "Filter" in line)
    # The filter's parent is the whole-row de-duplication of the order headers.
    assert "Aggregate" in lines[period - 1] and "order_datetime" in lines[period - 1]
