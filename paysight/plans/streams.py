"""Streaming jobs over a folder of input tables, run to completion.

Each function reads one input table of the folder as a file stream, runs the
streaming job with an ``availableNow`` trigger into a fresh folder under the
session's checkpoint root (table and checkpoint side by side), and returns
the sink table read back once the input is drained.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paysight.operators.changes import PAYMENT_HISTORY_SQL
from paysight.schemas import ADJUSTMENTS, BANK_BALANCES, PAYMENT_CHANGES, PAYMENT_DELETIONS, PAYMENTS
from paysight.session import run_folder
from paysight.sinks.tables import is_folder
from paysight.sources.tables import Tables, table_path
from paysight.streaming import frequent, jobs, timeouts


def _source(spark: SparkSession, root: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream over table ``name``, stored as one file or as a folder of part files; a missing table raises."""
    path = table_path(root, name)
    if is_folder(spark, path):
        return jobs.file_stream(spark, path, schema, files_per_batch=files_per_batch)
    return jobs.file_stream(spark, root, schema, pattern=os.path.basename(path), files_per_batch=files_per_batch)


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = run_folder(spark, label)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_daily_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily paid-payment rollup per (day, merchant name, provider, method) current."""
    out, chk = _folders(spark, "stream-daily-rollup")
    q = jobs.stream_daily_payment_rollup(_source(spark, root, "payments", PAYMENTS), Tables(spark, root).merchants, out, chk)
    jobs.run(q)
    return jobs.read_daily_payment_rollup(spark, out)


def stream_latest_bank_balance(spark: SparkSession, root: str) -> DataFrame:
    """Keep the newest observation of every account; one state row per account."""
    out, chk = _folders(spark, "stream-latest-bank")
    jobs.run(jobs.stream_latest_bank_balance(_source(spark, root, "bank_balances", BANK_BALANCES), out, chk))
    return jobs.read_latest_bank_balance(spark, out)


def stream_adjustment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-minute adjustment sums per merchant and description current."""
    out, chk = _folders(spark, "stream-adjustments")
    src = _source(spark, root, "adjustments", ADJUSTMENTS)
    jobs.run(jobs.stream_adjustment_rollup(src, Tables(spark, root).merchants, out, chk))
    return jobs.read_adjustment_rollup(spark, out)


def stream_pix_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep per-merchant counts of paid PIX/PIXOUT payments per minute (UTC minute) current."""
    out, chk = _folders(spark, "stream-pix-minutes")
    jobs.run(jobs.stream_pix_minute_counts(_source(spark, root, "payments", PAYMENTS), out, chk))
    return jobs.read_pix_minute_counts(spark, out)


def stream_hourly_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Keep hourly withdrawal counts and volumes per merchant (by local settlement hour) current."""
    out, chk = _folders(spark, "stream-hourly-withdrawals")
    src = _source(spark, root, "payments", PAYMENTS)
    jobs.run(jobs.stream_hourly_withdrawals(src, Tables(spark, root).merchants, out, chk))
    return jobs.read_hourly_withdrawals(spark, out)


def stream_bank_balance_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Keep daily low, high, opening and closing balance per account current."""
    out, chk = _folders(spark, "stream-bank-days")
    jobs.run(jobs.stream_bank_balance_daily_range(_source(spark, root, "bank_balances", BANK_BALANCES), out, chk))
    return jobs.read_bank_balance_daily_range(spark, out)


def stream_payment_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check payments as they arrive: rule breaks to a quarantine table, the rest to a clean table."""
    out, chk = _folders(spark, "stream-validation")
    src = _source(spark, root, "payments", PAYMENTS)
    jobs.run(jobs.stream_payment_validation(src, Tables(spark, root).merchants, out, chk))
    return jobs.read_quarantine(spark, out)


def stream_apply_payment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Append streamed payment changes to the state's change log; higher versions win on read."""
    out, chk = _folders(spark, "stream-payment-state")
    state = jobs.seed_payment_state(Tables(spark, root).payments, out)
    jobs.run(jobs.stream_apply_payment_changes(_source(spark, root, "payment_changes", PAYMENT_CHANGES), state, chk))
    return jobs.read_payment_state(state)


def stream_merchant_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Apply streamed changes, then recompute and publish the stamped board at the batch's as_of."""
    out, chk = _folders(spark, "stream-board")
    t = Tables(spark, root)
    state = jobs.seed_payment_state(t.payments, os.path.join(out, "state"))
    board = os.path.join(out, "board")
    src = _source(spark, root, "payment_changes", PAYMENT_CHANGES)
    jobs.run(jobs.stream_merchant_indicators(src, state, t.merchants, board, chk))
    return jobs.read_board(spark, board)


def stream_withdrawal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each merchant and hour with unusually large withdrawals."""
    out, chk = _folders(spark, "stream-withdrawal-alerts")
    src = _source(spark, root, "payments", PAYMENTS)
    jobs.run(jobs.stream_withdrawal_alerts(src, Tables(spark, root).merchants, out, chk))
    return jobs.read_alerts(spark, out)


def stream_pending_timeouts(spark: SparkSession, root: str, as_of=timeouts.CHANGES_END) -> DataFrame:
    """Alerts for payments that stayed pending for more than an hour, as they stand at ``as_of``."""
    out, chk = _folders(spark, "stream-pending-timeouts")
    tables = {"payments": PAYMENTS, "payment_changes": PAYMENT_CHANGES, "payment_deletions": PAYMENT_DELETIONS}
    events = timeouts.payment_events(*[_source(spark, root, name, schema) for name, schema in tables.items()])
    jobs.run(timeouts.stream_pending_timeouts(events, out, chk))
    return timeouts.read_pending_timeouts(spark, out, as_of)


def stream_top_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent descriptions of back-office adjustments, with bounds for their counts."""
    out, chk = _folders(spark, "stream-top-descriptions")
    jobs.run(frequent.stream_top_descriptions(_source(spark, root, "adjustments", ADJUSTMENTS), out, chk))
    return frequent.read_top_descriptions(spark, out)


STREAM_LATEST_BANK_BALANCE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, observation_id DESC) AS rn
  FROM bank_balances WHERE observed_at IS NOT NULL
)
SELECT date_trunc('minute', timezone('America/Sao_Paulo', observed_at)) AS observed_minute, account, balance,
       observation_id
FROM r WHERE rn = 1
"""

STREAM_ADJUSTMENT_ROLLUP_SQL = """
WITH g AS (
  SELECT date_trunc('minute', timezone('America/Sao_Paulo', created_at)) AS minute, merchant_id, description,
         CAST(count(*) AS BIGINT) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM adjustments GROUP BY 1, 2, 3
)
SELECT g.minute, g.merchant_id, g.description, m.merchant, g.entries, g.total
FROM g LEFT JOIN merchants m ON m.merchant_id = g.merchant_id
"""

STREAM_PIX_MINUTE_COUNTS_SQL = """
SELECT merchant_id, date_trunc('minute', created_at) AS minute, CAST(count(*) AS BIGINT) AS pix_count
FROM (SELECT DISTINCT payment_id, merchant_id, created_at FROM payments
      WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')) p
GROUP BY 1, 2
"""

STREAM_HOURLY_WITHDRAWALS_SQL = """
WITH w AS (
  SELECT DISTINCT payment_id, merchant_id, method, amount, finalized_at FROM payments
  WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at IS NOT NULL
)
SELECT w.merchant_id, date_trunc('hour', timezone('America/Sao_Paulo', w.finalized_at)) AS hour, m.merchant, w.method,
       CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(w.amount) AS DECIMAL(28,2)) AS volume
FROM w JOIN merchants m ON m.merchant_id = w.merchant_id
GROUP BY 1, 2, 3, 4
"""


def _streamed_board_sql() -> str:
    from paysight.operators.changes import _state_sql
    from paysight.operators.indicators import board_sql

    clock = "SELECT max(changed_at) FROM payment_changes"
    board = board_sql(payments=_state_sql(None), clock=clock)
    stamp = f"strftime(timezone('America/Sao_Paulo', ({clock})), '%d/%m/%Y %H:%M:%S')"
    return f"SELECT b.*, {stamp} AS refreshed_at FROM ({board}) b"


# The stamped board over the fully merged change log at the newest change.
STREAM_MERCHANT_INDICATORS_SQL = _streamed_board_sql()


STREAM_WITHDRAWAL_ALERTS_SQL = """
WITH w AS (
  SELECT DISTINCT payment_id, merchant_id, amount, finalized_at FROM payments
  WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at IS NOT NULL
), h AS (
  SELECT merchant_id, date_trunc('hour', finalized_at) AS hour, CAST(sum(amount) AS DECIMAL(28,2)) AS volume FROM w GROUP BY 1, 2
), l AS (
  SELECT *, avg(CAST(volume AS DOUBLE)) OVER month AS mean_1h_volume,
         stddev_samp(CAST(volume AS DOUBLE)) OVER month AS std_1h_volume
  FROM h WINDOW month AS (PARTITION BY merchant_id ORDER BY hour RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT l.merchant_id, m.merchant, hour, volume, mean_1h_volume, std_1h_volume,
       (CAST(volume AS DOUBLE) - mean_1h_volume) / std_1h_volume AS z_score
FROM l JOIN merchants m ON m.merchant_id = l.merchant_id
WHERE std_1h_volume > 0 AND (CAST(volume AS DOUBLE) - mean_1h_volume) / std_1h_volume > 3
"""

STREAM_PENDING_TIMEOUTS_SQL = f"""
SELECT payment_id, version, merchant_id, method, amount, valid_from AS pending_since,
       valid_from + INTERVAL 1 HOUR AS timed_out_at
FROM ({PAYMENT_HISTORY_SQL}) h
WHERE status = 'PENDING' AND valid_from + INTERVAL 1 HOUR <= TIMESTAMPTZ '2024-02-16 03:00:00+00'
  AND (valid_to IS NULL OR valid_to > valid_from + INTERVAL 1 HOUR)
"""
