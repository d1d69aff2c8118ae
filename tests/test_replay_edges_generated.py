"""The one-plan board replay against separate boards, with withdrawals on the window edges.

All rows are generated for the test.
"""

from datetime import date, time, timedelta
from decimal import Decimal
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import at_local_time
from paysight.operators import indicators, snapshots
from paysight.schemas import MERCHANTS, PAYMENTS
from tests.compare import assert_same_rows, rows_of_spark

DAYS = [date(2024, 2, 13), date(2024, 2, 14)]
AS_OFS = [at_local_time(d, time(17, 30)) for d in DAYS]
US = timedelta(microseconds=1)
# Critical instants: each as_of and 30-day window start, their hour, half-day and day borders, +-1 microsecond.
EDGES = sorted(
    {
        t + delta
        for a in AS_OFS
        for t in (a, a - timedelta(days=30), a - timedelta(minutes=30), a + timedelta(minutes=30),
                  a - timedelta(days=30, minutes=30), a - timedelta(days=30) + timedelta(minutes=30),
                  a - timedelta(hours=5, minutes=30), a + timedelta(hours=6, minutes=30), a - timedelta(hours=24))
        for delta in (-US, timedelta(0), US)
    }
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(EDGES), st.integers(1, 50_000), st.sampled_from([1, 2])), min_size=1, max_size=25))
def test_replay_matches_separate_boards_on_edges(spark, rows):
    merchants = spark.createDataFrame([(1, "Alpha", None), (2, "Beta", None)], MERCHANTS)
    fees = [
        (10_000 + 10 * i + m, m, "PAID", "FEE", "p", Decimal("1.00"), a - timedelta(hours=1), a - timedelta(hours=1))
        for i, a in enumerate(AS_OFS)
        for m in (1, 2)
    ]
    outs = [
        (i, m, "PAID", "PIXOUT", "p", Decimal(c) / 100, t - timedelta(days=2), t) for i, (t, c, m) in enumerate(rows)
    ]
    payments = spark.createDataFrame(fees + outs, PAYMENTS)
    got = snapshots.indicator_board_daily_snapshots(payments, merchants, days=DAYS)
    want = reduce(
        DataFrame.unionByName,
        [indicators.merchant_indicators(payments, merchants, a).select(F.lit(d).alias("day"), "*") for d, a in zip(DAYS, AS_OFS)],
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "edge replay")


def test_daily_baseline_replay_on_day_edges(spark):
    from paysight.functions.time import end_of_local_day
    from paysight.operators import withdrawals

    days = [date(2024, 2, 12), date(2024, 2, 14)]
    ends = [end_of_local_day(d) for d in days]
    instants = sorted(
        {t + delta for e in ends for t in (e, e - timedelta(days=30), e - timedelta(days=29)) for delta in (-US, timedelta(0), US)}
    )
    merchants = spark.createDataFrame([(1, "Alpha", None)], MERCHANTS)
    rows = [
        (i, 1, "PAID", "PIXOUT", "p", Decimal(100 + i), t - timedelta(hours=3), t) for i, t in enumerate(instants)
    ]
    payments = spark.createDataFrame(rows, PAYMENTS)
    got = withdrawals.withdrawal_baseline_daily(payments, merchants, days=days).drop("active_days")
    cols = ["mean_1d_volume", "std_1d_volume", "mean_1d_count", "std_1d_count"]
    want = reduce(
        DataFrame.unionByName,
        [
            withdrawals.withdrawal_baseline(payments, merchants, e).select("merchant_id", F.lit(d).alias("day"), "merchant", *cols)
            for d, e in zip(days, ends)
        ],
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "daily baseline edges")
