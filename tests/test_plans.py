"""Plan shape of the core jobs: no Python in the row path, no single-partition steps, small tables broadcast."""

import pytest

from routehouse.plans import facts, ledger, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [facts.fact_deliveries, facts.fact_orders, ledger.delivery_payout,
                                 reports.courier_sessions, reports.courier_daily_activity,
                                 reports.restaurant_monthly_revenue])
def test_no_python_and_no_single_partition(spark, small, job):
    plan = physical(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_payout_bands_are_broadcast(spark, small):
    plan = physical(ledger.delivery_payout(spark, small))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_raw_scans_read_only_needed_columns(spark, small):
    from routehouse.sources.raw import read_raw
    plan = physical(read_raw(spark, small, "delivery_feed").select("window_start"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "record" not in scan.split("ReadSchema")[1]
