"""Each streaming job, drained over a whole table, equals its batch answer in DuckDB SQL."""

import pytest

from paysight.operators import banking, changes, ledger, quality
from paysight.plans import streams
from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "stream_daily_payment_rollup": ledger.BACKFILL_DAILY_PAYMENT_ROLLUP_SQL,
    "stream_latest_bank_balance": streams.STREAM_LATEST_BANK_BALANCE_SQL,
    "stream_adjustment_rollup": streams.STREAM_ADJUSTMENT_ROLLUP_SQL,
    "stream_pix_minute_counts": streams.STREAM_PIX_MINUTE_COUNTS_SQL,
    "stream_hourly_withdrawals": streams.STREAM_HOURLY_WITHDRAWALS_SQL,
    "stream_bank_balance_daily_range": banking.BANK_BALANCE_DAILY_RANGE_SQL,
    "stream_payment_validation": quality.VALIDATE_PAYMENTS_SQL,
    "stream_apply_payment_changes": changes.APPLY_PAYMENT_CHANGES_SQL,
    "stream_merchant_indicators": streams.STREAM_MERCHANT_INDICATORS_SQL,
    "stream_withdrawal_alerts": streams.STREAM_WITHDRAWAL_ALERTS_SQL,
    "stream_pending_timeouts": streams.STREAM_PENDING_TIMEOUTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name, scale):
    root = data_dir(scale)
    got = rows_of_spark(getattr(streams, name)(spark, root))
    assert_same_rows(got, rows_of_duck(duck(root), CASES[name]), name)
