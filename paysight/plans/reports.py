"""Report jobs over a folder of input tables, one function per report.

Each function takes a Spark session and the folder holding the input tables
(``<name>.parquet``), reads them with their declared schemas and returns the
report as a lazy DataFrame at the report defaults (as_of 2024-02-14 20:30 UTC,
zone America/Sao_Paulo). Where the job is to write tables, they go to a new run
folder beneath the shared checkpoint folder and are returned read back. Callers
wanting other parameters or folders call the operators and jobs directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import (
    activity, banking, changes, funds, indicators, ledger, names, quality, reliability, snapshots, statements, usage, withdrawals,
)
from paysight.functions.time import DEFAULT_AS_OF, instant
from paysight.plans import maintenance, refresh
from paysight.operators.common import declare_unique
from paysight.session import run_folder
from paysight.sinks.tables import written_aside
from paysight.sources import tables
from paysight.sources.tables import Tables


def daily_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Today's PAID payments per local day, merchant name, provider and method."""
    t = Tables(spark, root)
    return ledger.daily_payment_rollup(t.payments, t.merchants)


def backfill_daily_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily paid-payment rollup of every local day of the history at once."""
    return maintenance.backfill_daily_payment_rollup_job(spark, root, run_folder(spark, "payment-rollup"))


def backoffice_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Today's adjustments per local minute, merchant and description, earliest groups first."""
    t = Tables(spark, root)
    return ledger.backoffice_adjustments(t.adjustments, t.merchants)


def backfill_adjustment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Adjustments of every local day per minute, merchant and description, uncapped."""
    return maintenance.backfill_adjustment_rollup_job(spark, root, run_folder(spark, "adjustment-rollup"))


def merchant_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every merchant with its balance, null as 0, rounded half-even to cents in decimal."""
    return ledger.merchant_balances(Tables(spark, root).merchants)


def merchant_min_balance(spark: SparkSession, root: str) -> DataFrame:
    """Smallest balance per merchant_id for the ``limit`` lowest ids (None keeps all)."""
    return ledger.merchant_min_balance(Tables(spark, root).merchants)


def pix_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Average paid PIX and PIXOUT payments per active minute in the last hour."""
    t = Tables(spark, root)
    return indicators.pix_rate_per_minute(t.payments, t.merchants)


def pix_rate_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Average paid PIX and PIXOUT payments per active local hour over the last 30 days."""
    t = Tables(spark, root)
    return indicators.pix_rate_per_hour(t.payments, t.merchants)


def daily_pix_count(spark: SparkSession, root: str) -> DataFrame:
    """Paid PIX and PIXOUT payments created today, per merchant (by creation time)."""
    t = Tables(spark, root)
    return indicators.daily_pix_count(t.payments, t.merchants)


def daily_fee_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fee revenue (paid FEE payments) created today, per merchant."""
    t = Tables(spark, root)
    return indicators.daily_fee_revenue(t.payments, t.merchants)


def monthly_fee_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fee revenue (paid FEE payments) created this local month up to as_of, per merchant."""
    t = Tables(spark, root)
    return indicators.monthly_fee_revenue(t.payments, t.merchants)


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of today's payments (every method) that are PAID, per merchant."""
    t = Tables(spark, root)
    return indicators.conversion_rate(t.payments, t.merchants)


def failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of today's payments (every method) that FAILed, per merchant."""
    t = Tables(spark, root)
    return indicators.failure_rate(t.payments, t.merchants)


def merchant_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The indicator board: one row per merchant active today or with a paid fee this month."""
    t = Tables(spark, root)
    return indicators.merchant_indicators(t.payments, t.merchants)


def stamp_indicator_board(spark: SparkSession, root: str) -> DataFrame:
    """The board with its refresh time (local as_of, 'dd/MM/yyyy HH:mm:ss') on every row."""
    return refresh.indicator_board_refresh(spark, root, run_folder(spark, "stamped-board"))


def hourly_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Paid withdrawals finalized in [start, end] per merchant and local hour."""
    t = Tables(spark, root)
    return withdrawals.hourly_withdrawals(t.payments, t.merchants)


def withdrawal_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of withdrawn volume and count per local hour, half-day and day."""
    t = Tables(spark, root)
    return withdrawals.withdrawal_baseline(t.payments, t.merchants)


def recent_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Withdrawn volume per merchant over the last 1, 12 and 24 hours; an empty window is null."""
    t = Tables(spark, root)
    return withdrawals.recent_withdrawals(t.payments, t.merchants)


def withdrawal_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Merchants whose last-hour withdrawals exceed their hourly baseline by more than k deviations."""
    t = Tables(spark, root)
    return withdrawals.withdrawal_anomaly_alerts(t.payments, t.merchants)


def withdrawal_settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Creation-to-settlement time of the last 30 days' withdrawals: count, mean, ~p50, ~p95."""
    t = Tables(spark, root)
    return withdrawals.withdrawal_settlement_latency(t.payments, t.merchants)


def approx_withdrawal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the last 30 days' withdrawal amounts."""
    t = Tables(spark, root)
    return withdrawals.approx_withdrawal_quantiles(t.payments, t.merchants)


def withdrawal_baseline_daily(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day daily withdrawal baseline replayed at the end of every local day."""
    t = Tables(spark, root)
    return withdrawals.withdrawal_baseline_daily(t.payments, t.merchants)


def latest_bank_balance(spark: SparkSession, root: str) -> DataFrame:
    """Most recent balance of each listed account, with its local minute."""
    return banking.latest_bank_balance(Tables(spark, root).bank_balances)


def bank_balance_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Per account and local day: observations, low, high, opening and closing balance."""
    return banking.bank_balance_daily_range(Tables(spark, root).bank_balances)


def bank_balance_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods longer than ``threshold`` in which an account was not observed."""
    return banking.bank_balance_gaps(Tables(spark, root).bank_balances)


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What the processor owes its merchants against what its main accounts hold, in one row."""
    t = Tables(spark, root)
    return banking.balance_reconciliation(t.merchants, t.bank_balances)


def merchant_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and local day: counts, paid volumes by method, fee revenue and rates."""
    t = Tables(spark, root)
    return activity.merchant_daily_activity(t.payments, t.merchants)


def provider_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per local day, provider (as stored) and method: counts, rates and paid volume."""
    t = Tables(spark, root)
    return activity.provider_daily_health(t.payments)


def hourly_payment_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Platform-wide payments per local hour and method: counts and paid volume."""
    t = Tables(spark, root)
    return activity.hourly_payment_throughput(t.payments)


def top_merchants_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The k merchants with the largest paid PIX volume received today, ranked 1..k."""
    t = Tables(spark, root)
    return activity.top_merchants_by_volume(t.payments, t.merchants)


def pix_peak_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, today's busiest local minute of paid PIX/PIXOUT payments (earliest on ties)."""
    t = Tables(spark, root)
    return activity.pix_peak_minute(t.payments, t.merchants)


def fee_take_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, today's fee revenue relative to its paid incoming PIX volume."""
    t = Tables(spark, root)
    return activity.fee_take_rate(t.payments, t.merchants)


def merchant_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and local day: PIX in, withdrawals out (by settlement day), fees, adjustments, net."""
    t = Tables(spark, root)
    return activity.merchant_net_flow_daily(t.payments, t.adjustments, t.merchants)


def merchant_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored balance of every merchant against its opening balance and all movements since."""
    t = Tables(spark, root)
    return ledger.merchant_balance_drift(t.merchants, t.opening_balances, t.payments, t.adjustments)


def merchant_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every movement of every merchant's money with the balance after it."""
    t = Tables(spark, root)
    return statements.merchant_statement(t.payments, t.adjustments, t.opening_balances, t.merchants)


def payout_reserve_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every hour with withdrawals, whether the payout reserve held enough for the next 24 hours."""
    t = Tables(spark, root)
    return statements.payout_reserve_coverage(t.payments, t.bank_balances)


def exported_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's newest balance in the external balance sheet against the stored one."""
    t = Tables(spark, root)
    return statements.exported_balance_check(t.raw_amounts, t.merchants)


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every payment with the time it was valid."""
    return maintenance.payment_history_job(spark, root, run_folder(spark, "payment-history"))


def restate_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Publish the payment rollup of the extract, correct it by later changes and removals; the groups that change."""
    out = run_folder(spark, "restated-rollup")
    maintenance.backfill_daily_payment_rollup_job(spark, root, out)
    return maintenance.restate_payment_rollup_job(spark, root, out)


def monthly_fee_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """Fee revenue per merchant for every local month of the history."""
    t = Tables(spark, root)
    return activity.monthly_fee_revenue_history(t.payments, t.merchants)


def pending_payment_aging(spark: SparkSession, root: str) -> DataFrame:
    """Payments still PENDING at as_of, by age bucket and method: count and amount."""
    t = Tables(spark, root)
    return activity.pending_payment_aging(t.payments)


def approx_active_merchants_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per local hour with paid payments: exact payment count and estimated distinct merchants."""
    t = Tables(spark, root)
    return activity.approx_active_merchants_hourly(t.payments)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Merchant ids referenced by the fact tables but missing from merchants, with stored row counts."""
    t = Tables(spark, root)
    return quality.orphan_references(t.payments, t.payment_changes, t.adjustments, t.raw_amounts, t.merchants)


def duplicate_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids stored more than once, their number of copies and whether all copies agree."""
    t = Tables(spark, root)
    return quality.duplicate_payment_ids(t.payments)


def validate_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per (payment_id, rule) a distinct payment breaks."""
    return maintenance.payment_validation_job(spark, root, run_folder(spark, "validation"))


def adjustment_double_entries(spark: SparkSession, root: str) -> DataFrame:
    """Adjustments repeating an earlier one (same merchant, description, amount) within a minute."""
    t = Tables(spark, root)
    return quality.adjustment_double_entries(t.adjustments)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive FAILed PIX/PIXOUT payments per merchant, of at least min_length."""
    t = Tables(spark, root)
    return quality.failure_streaks(t.payments)


def merchant_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct merchant ids whose names match after NFKC, case and space folding."""
    t = Tables(spark, root)
    return quality.merchant_namesakes(t.merchants)


def clean_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every row with ``value`` parsed from amount text and a ``<column>_invalid`` flag."""
    t = Tables(spark, root)
    return quality.clean_numeric(t.raw_amounts)


def raw_amount_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Exported amounts whose text cannot be read as a number."""
    return maintenance.raw_amount_quarantine_job(spark, root, run_folder(spark, "raw-amounts"))


def apply_payment_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every payment after the changes committed up to as_of (None: all)."""
    return maintenance.payment_state_job(spark, root, run_folder(spark, "current-payments"))


def board_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """The indicator board replayed at a past instant from the payment state as it stood then."""
    t = Tables(spark, root)
    state = declare_unique(written_aside(changes.board_payments(t.payments, t.payment_changes), "board-payments"))
    return indicators.merchant_indicators(state, t.merchants, changes.POINT_IN_TIME)


def payments_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored payment rows whose ``column`` lies in [start, end], both ends inclusive."""
    end = instant(DEFAULT_AS_OF)
    return tables.payments_in_range(Tables(spark, root).payments, end - withdrawals.THIRTY_DAYS, end)


def load_payments_conformed(spark: SparkSession, root: str) -> DataFrame:
    """The payment extract with its declared schema, one row per payment_id."""
    return maintenance.conformed_payments_job(spark, root, run_folder(spark, "conformed-payments"))


def ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish today's payment and adjustment rollups and the balance snapshot."""
    return refresh.ledger_refresh(spark, root, run_folder(spark, "ledger"))


def bank_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest balance per account into latest_bank_balances and return the table."""
    return refresh.bank_snapshot_refresh(spark, root, run_folder(spark, "bank-snapshot"))


def indicator_board_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stamped board in full and log the refresh; return the published board."""
    return refresh.indicator_board_refresh(spark, root, run_folder(spark, "indicator-board"))


def refresh_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """One refresh cycle of every published report at a single as_of."""
    return refresh.refresh_all_reports(spark, root, run_folder(spark, "all-reports"))


def indicator_board_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The indicator board at ``wall_time`` local on every requested day, with a leading day column."""
    t = Tables(spark, root)
    return snapshots.indicator_board_daily_snapshots(t.payments, t.merchants)


def provider_settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per local day (of creation), provider and method: how long paid payments took to settle."""
    return activity.provider_settlement_latency(Tables(spark, root).payments)


def refund_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and local day of creation: payments ever paid, how many are now refunded, and the share."""
    t = Tables(spark, root)
    return changes.refund_rate_daily(t.payments, t.payment_changes, t.merchants)


def withdrawal_funding(spark: SparkSession, root: str) -> DataFrame:
    """Which incoming money paid for each withdrawal, first in, first out."""
    t = Tables(spark, root)
    moved = funds.money_moved(t.payments, t.adjustments, t.opening_balances, t.merchants)
    return funds.withdrawal_funding(written_aside(moved, "money-moved"))


def merchant_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """The deepest fall of each merchant's balance and when it happened."""
    t = Tables(spark, root)
    return funds.merchant_max_drawdown(t.payments, t.adjustments, t.opening_balances, t.merchants)


def provider_outages(spark: SparkSession, root: str) -> DataFrame:
    """Begin and end of phases with a raised failure rate at each provider."""
    return reliability.provider_outages(Tables(spark, root).payments)


def settlement_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of payments settled within some hours, per method, open ones taken into account."""
    return reliability.settlement_survival(Tables(spark, root).payments)


def payment_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's busy spells, separated by pauses that are long for that merchant."""
    return usage.payment_sessions(Tables(spark, root).payments)


def payment_volume_cube(spark: SparkSession, root: str) -> DataFrame:
    """Paid volume by local day, provider and method, with every subtotal and the grand total."""
    return usage.payment_volume_cube(Tables(spark, root).payments)


def active_merchants_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Different active merchants in any range of days, from daily summaries that are written first."""
    return maintenance.active_merchants_job(spark, root, run_folder(spark, "active-merchants"))


def merchant_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of merchant names that differ by at most two characters."""
    return names.merchant_name_matches(Tables(spark, root).merchants)
