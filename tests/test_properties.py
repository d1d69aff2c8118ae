"""Invariants of the reports over the generated tables, and independence from input partitioning."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysight.operators import activity, indicators, withdrawals
from paysight.schemas import MERCHANTS, PAYMENTS
from paysight.sources.tables import Tables
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def test_board_invariants(spark):
    t = Tables(spark, data_dir("sf0.01"))
    board = indicators.merchant_indicators(t.payments, t.merchants)
    bad = board.where(
        (F.col("conversion_rate") + F.col("failure_rate") > 1.0 + 1e-12)
        | (F.col("daily_revenue") > F.col("monthly_revenue"))
        | (F.col("pix_per_minute") < 1.0) & (F.col("pix_per_minute") != 0.0)
        | (F.col("std_1h_count") < 0)
    )
    assert bad.count() == 0
    assert board.count() == board.select("merchant_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("sf0.001"))
    one = indicators.merchant_indicators(t.payments.coalesce(1), t.merchants.coalesce(1))
    many = indicators.merchant_indicators(t.payments.repartition(13), t.merchants.repartition(5))
    assert_same_rows(rows_of_spark(one), rows_of_spark(many), "partitioning")
    a = activity.merchant_net_flow_daily(t.payments.repartition(7), t.adjustments.repartition(3), t.merchants)
    b = activity.merchant_net_flow_daily(t.payments.coalesce(1), t.adjustments.coalesce(1), t.merchants)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), "net flow partitioning")


AS_OF = datetime(2024, 2, 14, 20, 30, tzinfo=timezone.utc)

# Made-up withdrawals: minutes before as_of and non-negative amounts in cents.
withdrawal_lists = st.lists(
    st.tuples(st.integers(min_value=0, max_value=60 * 30), st.integers(min_value=0, max_value=10**7), st.integers(1, 3)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(withdrawal_lists)
def test_trailing_windows_nest(spark, rows):
    payments = spark.createDataFrame(
        [
            (i, m, "PAID", "PIXOUT", "p", Decimal(c) / 100, AS_OF - timedelta(days=1), AS_OF - timedelta(minutes=mins))
            for i, (mins, c, m) in enumerate(rows)
        ],
        PAYMENTS,
    )
    merchants = spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "C", None)], MERCHANTS)
    got = withdrawals.recent_withdrawals(payments, merchants, AS_OF).collect()
    for r in got:
        w1, w12, w24 = (x if x is not None else Decimal(0) for x in (r.withdrawn_1h, r.withdrawn_12h, r.withdrawn_24h))
        assert w1 <= w12 <= w24
    expected = {}
    for mins, c, m in rows:
        if mins <= 24 * 60:
            expected[m] = expected.get(m, 0) + c
    assert {r.merchant_id: int(r.withdrawn_24h * 100) for r in got} == expected
