"""The one-plan board replay equals separate board runs, one per day."""

from datetime import date, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import at_local_time
from paysight.operators import indicators, snapshots, withdrawals
from paysight.sources.tables import Tables
from tests.compare import assert_same_rows, data_dir, rows_of_spark

DAYS = [date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 14)]


def test_daily_board_replay_equals_separate_boards(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = snapshots.indicator_board_daily_snapshots(t.payments, t.merchants, days=DAYS)
    boards = [
        indicators.merchant_indicators(t.payments, t.merchants, at_local_time(d, time(17, 30))).select(
            F.lit(d).alias("day"), "*"
        )
        for d in DAYS
    ]
    assert_same_rows(rows_of_spark(got), rows_of_spark(reduce(DataFrame.unionByName, boards)), "board replay")


def test_daily_baseline_replay_equals_separate_baselines(spark):
    from paysight.functions.time import end_of_local_day

    t = Tables(spark, data_dir("sf0.01"))
    got = withdrawals.withdrawal_baseline_daily(t.payments, t.merchants, days=DAYS).drop("active_days")
    cols = ["mean_1d_volume", "std_1d_volume", "mean_1d_count", "std_1d_count"]
    want = reduce(
        DataFrame.unionByName,
        [
            withdrawals.withdrawal_baseline(t.payments, t.merchants, end_of_local_day(d)).select(
                "merchant_id", F.lit(d).alias("day"), "merchant", *cols
            )
            for d in DAYS
        ],
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "baseline replay")


def test_baseline_does_not_shuffle_what_fans_out(spark):
    t = Tables(spark, data_dir("sf0.01"))
    plan = snapshots.indicator_board_daily_snapshots(t.payments, t.merchants)._jdf.queryExecution().executedPlan().toString()
    deviations = [line for line in plan.splitlines() if "partial_stddev_samp" in line]
    below = plan.splitlines()[plan.splitlines().index(deviations[0]) - 1]
    assert deviations and "Aggregate" in below and "Exchange" not in below
