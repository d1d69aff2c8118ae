"""Physical plans: filters and column pruning reach the scan, the board scans payments few times,
and only name folding runs Python."""

import re

from paysight.plans import reports
from tests.compare import data_dir, physical_plan


def _plan(df) -> str:
    return physical_plan(df)


def test_period_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(reports.daily_payment_rollup(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert scans
    assert all("GreaterThanOrEqual(created_at" in s and "LessThanOrEqual(created_at" in s for s in scans)
    assert all("EqualTo(status,PAID)" in s for s in scans)
    assert all("finalized_at" not in s.split("ReadSchema:")[1] for s in scans)


def test_withdrawal_reports_filter_on_finalized_at(spark):
    plan = _plan(reports.withdrawal_baseline(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert scans and all("GreaterThanOrEqual(finalized_at" in s for s in scans)
    assert all("created_at,20" not in s.split("PushedFilters:")[1] for s in scans)


def test_board_scans_payments_at_most_four_times(spark):
    plan = _plan(reports.merchant_indicators(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet [^\n]*payments\.parquet", plan)) <= 4


def test_no_python_in_report_plans(spark):
    root = data_dir("sf0.001")
    for name in ["merchant_indicators", "clean_numeric", "failure_streaks", "withdrawal_baseline_daily"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
    assert "ArrowEvalPython" in _plan(reports.merchant_namesakes(spark, root))
