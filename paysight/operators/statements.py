"""Account statements, payout cover and the external balance sheet.

Running balances are never ordered over a whole merchant in one task: movements
are cut into time chunks, ordered within each, and only one total per merchant
and chunk is ordered per merchant.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.text import parse_decimal
from paysight.operators.common import FEE, PIX, PIXOUT, paid, unique_payments
from paysight.operators.ledger import merchant_balances


def account_movements(payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """``merchant_id``, ``kind``, ``source_id``, ``moved_at``, ``amount`` of everything that changes a balance.

    Paid PIX counts for the merchant, withdrawals (when settled) and fees against it; adjustments
    count as entered. A null amount moves nothing.
    """
    moved_at = F.when(F.col("method") == PIXOUT, F.col("finalized_at")).otherwise(F.col("created_at"))
    rows = payments.where(paid((PIX, PIXOUT, FEE))).select("payment_id", "merchant_id", "method", "amount", moved_at.alias("moved_at"))
    sign = F.when(F.col("method") == PIX, F.col("amount")).otherwise(-F.col("amount"))
    flows = unique_payments(rows.where("moved_at IS NOT NULL")).select(
        "merchant_id", F.col("method").alias("kind"), F.col("payment_id").alias("source_id"), "moved_at", sign.alias("amount")
    )
    entries = adjustments.select(
        "merchant_id", F.lit("ADJUSTMENT").alias("kind"), F.col("adjustment_id").alias("source_id"), F.col("created_at").alias("moved_at"), "amount"
    )
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    return flows.unionByName(entries).withColumn("amount", amount)


def merchant_statement(
    payments: DataFrame, adjustments: DataFrame, opening_balances: DataFrame, merchants: DataFrame, chunk_seconds: int = 600
) -> DataFrame:
    """Every movement of every known merchant, with the balance after it.

    Movements go by time, then kind, then id. A merchant without an opening balance starts at 0.
    """
    rows = account_movements(payments, adjustments).withColumn("chunk", F.floor(F.unix_seconds("moved_at") / chunk_seconds))
    place = F.struct("moved_at", "kind", "source_id")
    within = Window.partitionBy("merchant_id", "chunk").orderBy("moved_at", "kind", "source_id")
    rows = rows.withColumn("so_far", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The last running sum of a chunk is its total; taken from there, both uses share one shuffle.
    totals = rows.groupBy("merchant_id", "chunk").agg(F.max_by("so_far", place).alias("total"))
    opening = opening_balances.select("merchant_id", F.col("balance").alias("opening"))
    earlier = Window.partitionBy("merchant_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("opening", F.lit(0)) + F.coalesce(F.sum("total").over(earlier), F.lit(0))
    chunks = totals.join(merchants.select("merchant_id"), "merchant_id").join(opening, "merchant_id", "left")
    chunks = chunks.select("merchant_id", "chunk", start.alias("start"))
    return rows.join(chunks, ["merchant_id", "chunk"]).select(
        "merchant_id", "kind", "source_id", "moved_at", "amount", (F.col("start") + F.col("so_far")).cast("decimal(32,4)").alias("balance_after")
    )


def payout_reserve_coverage(payments: DataFrame, bank_balances: DataFrame, account: str = "payout_reserve") -> DataFrame:
    """For every UTC hour with withdrawals, the account's balance at its start against the next 24 hours' withdrawals.

    ``reserve`` and ``shortfall`` are null before the account's first observation. Both tables are
    summed up by hour first; only one row for each hour is put in order.
    """
    hour_of = F.floor(F.unix_micros("finalized_at") / 3_600_000_000)
    out = unique_payments(payments.where(paid(PIXOUT) & F.col("finalized_at").isNotNull()).select("payment_id", "amount", "finalized_at"))
    due = out.groupBy(hour_of.alias("h")).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("due"))
    # An observation counts from the first full hour that doesn't come before it.
    counts_from = F.ceil(F.unix_micros("observed_at") / 3_600_000_000)
    seen = bank_balances.where((F.col("account") == account) & F.col("observed_at").isNotNull())
    seen = seen.groupBy(counts_from.alias("h")).agg(F.max(F.struct("observed_at", "observation_id", "balance")).alias("seen"))
    hours = Window.orderBy("h")
    day = F.sum("due").over(hours.rangeBetween(0, 23)).cast("decimal(28,2)")
    newest = F.last("seen", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = due.join(seen, "h", "full").select("h", "due", newest["balance"].alias("reserve"), day.alias("due_24h"))
    missing = F.when(F.col("reserve").isNotNull(), F.greatest(F.col("due_24h") - F.col("reserve"), F.lit(Decimal(0))))
    return rows.where("due IS NOT NULL").select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "reserve", "due_24h", missing.cast("decimal(30,2)").alias("shortfall")
    )


def exported_balance_check(raw_amounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each merchant's newest balance in the external balance sheet against the stored one.

    Blank text counts as 0. Text that isn't a number, or one too large for the column, counts as 0
    and is marked ``unreadable``.
    """
    newest = raw_amounts.where(F.col("field") == "balance").groupBy("merchant_id").agg(
        F.max(F.struct("exported_at", "row_id", "raw")).alias("newest")
    )
    value, unreadable = parse_decimal(F.col("newest.raw"))
    read = newest.select("merchant_id", F.col("newest.exported_at").alias("exported_at"), value.alias("exported_balance"), unreadable.alias("unreadable"))
    stored = merchant_balances(merchants).withColumnRenamed("balance", "stored_balance")
    return read.join(stored, "merchant_id").select(
        "merchant_id",
        "merchant",
        "exported_at",
        "exported_balance",
        "stored_balance",
        (F.col("exported_balance") - F.col("stored_balance")).cast("decimal(30,2)").alias("difference"),
        "unreadable",
    )


MERCHANT_STATEMENT_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, method, amount,
         CASE WHEN method = 'PIXOUT' THEN finalized_at ELSE created_at END AS moved_at
  FROM payments WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
), m AS (
  SELECT merchant_id, method AS kind, payment_id AS source_id, moved_at,
         coalesce(CASE WHEN method = 'PIX' THEN amount ELSE -amount END, 0) AS amount
  FROM p WHERE moved_at IS NOT NULL
  UNION ALL
  SELECT merchant_id, 'ADJUSTMENT', adjustment_id, created_at, coalesce(amount, 0) FROM adjustments
)
SELECT m.merchant_id, m.kind, m.source_id, m.moved_at, CAST(m.amount AS DECIMAL(18,2)) AS amount,
       CAST(coalesce(o.balance, 0) + sum(m.amount) OVER (
         PARTITION BY m.merchant_id ORDER BY m.moved_at, m.kind, m.source_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,4)) AS balance_after
FROM m JOIN merchants USING (merchant_id) LEFT JOIN opening_balances o USING (merchant_id)
"""

PAYOUT_RESERVE_COVERAGE_SQL = """
WITH w AS (
  SELECT DISTINCT payment_id, coalesce(amount, 0) AS amount, finalized_at FROM payments
  WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at IS NOT NULL
), h AS (SELECT DISTINCT date_trunc('hour', finalized_at) AS hour FROM w),
d AS (
  SELECT h.hour, sum(w.amount) AS due FROM h JOIN w ON w.finalized_at >= h.hour AND w.finalized_at < h.hour + INTERVAL 24 HOUR
  GROUP BY 1
), b AS (
  SELECT h.hour, b.balance, row_number() OVER (PARTITION BY h.hour ORDER BY b.observed_at DESC, b.observation_id DESC) AS rn
  FROM h JOIN bank_balances b ON b.account = 'payout_reserve' AND b.observed_at <= h.hour
)
SELECT d.hour, b.balance AS reserve, CAST(d.due AS DECIMAL(28,2)) AS due_24h,
       CASE WHEN b.balance IS NOT NULL THEN CAST(greatest(d.due - b.balance, 0) AS DECIMAL(30,2)) END AS shortfall
FROM d LEFT JOIN b ON b.hour = d.hour AND b.rn = 1
"""
