"""Bank account reports over polled balance observations.

The few main accounts receive most observations, so nothing here partitions
raw observations by account alone: latest values and daily ranges are
mergeable aggregates (``max`` of a struct, ``min_by``/``max_by``) that Spark
pre-aggregates map-side, and gap detection works on per-day chunks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_AS_OF, DEFAULT_TZ, local_date, local_trunc, ts

MAIN_ACCOUNTS = ("settlement_main", "payout_reserve", "fee_collection", "legacy_escrow")
PUBLISHED_ACCOUNTS = ("settlement_main", "payout_reserve")


def latest_bank_observations(
    bank_balances: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, accounts=PUBLISHED_ACCOUNTS
) -> DataFrame:
    """Newest observation (greatest observed_at, then observation_id) per account at as_of.

    Columns: observed_minute (local), account, balance, observation_id, observed_at.
    ``accounts=None`` takes every account.
    """
    cond = F.col("observed_at").isNotNull() & (F.col("observed_at") <= ts(as_of))
    if accounts is not None:
        cond = cond & F.col("account").isin(list(accounts))
    latest = (
        bank_balances.where(cond)
        .groupBy("account")
        .agg(F.max(F.struct("observed_at", "observation_id", "balance")).alias("o"))
    )
    return latest.select(
        local_trunc("minute", F.col("o.observed_at"), tz).alias("observed_minute"),
        "account",
        F.col("o.balance").alias("balance"),
        F.col("o.observation_id").alias("observation_id"),
        F.col("o.observed_at").alias("observed_at"),
    )


def latest_bank_balance(
    bank_balances: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, accounts=PUBLISHED_ACCOUNTS
) -> DataFrame:
    """Most recent balance of each listed account, with its local minute."""
    return latest_bank_observations(bank_balances, as_of, tz, accounts).select(
        "observed_minute", "account", "balance"
    )


def bank_balance_daily_range(bank_balances: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per account and local day: observations, low, high, opening and closing balance."""
    order = F.struct("observed_at", "observation_id")
    return (
        bank_balances.where(F.col("observed_at").isNotNull())
        .groupBy("account", local_date("observed_at", tz).alias("day"))
        .agg(
            F.count_distinct("observation_id").alias("observations"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.min_by("balance", order).alias("open_balance"),
            F.max_by("balance", order).alias("close_balance"),
        )
    )


def bank_balance_gaps(
    bank_balances: DataFrame, threshold: timedelta = timedelta(minutes=30), accounts=None
) -> DataFrame:
    """Periods longer than ``threshold`` in which an account was not observed.

    Consecutive distinct observation times are paired inside per-day chunks;
    the pairs spanning chunk borders come from each chunk's first and last
    time, ordered per account over chunk summaries (one row per day).
    """
    rows = bank_balances.where(F.col("observed_at").isNotNull())
    if accounts is not None:
        rows = rows.where(F.col("account").isin(list(accounts)))
    times = rows.select(
        "account", "observed_at", F.floor(F.unix_micros("observed_at") / F.lit(86_400_000_000)).alias("chunk")
    ).distinct()
    inner = (
        times.select(
            "account",
            F.lag("observed_at").over(Window.partitionBy("account", "chunk").orderBy("observed_at")).alias("gap_start"),
            F.col("observed_at").alias("gap_end"),
        )
    )
    chunks = times.groupBy("account", "chunk").agg(
        F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )
    across = chunks.select(
        "account",
        F.lag("last_at").over(Window.partitionBy("account").orderBy("chunk")).alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    )
    micros = int(threshold.total_seconds() * 1_000_000)
    gaps = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(span > F.lit(micros)).select(
        "account", "gap_start", "gap_end", (span.cast("double") / F.lit(60_000_000.0)).alias("gap_minutes")
    )


def balance_reconciliation(
    merchants: DataFrame,
    bank_balances: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    accounts=MAIN_ACCOUNTS,
) -> DataFrame:
    """What the processor owes its merchants against what its main accounts hold, in one row.

    Both sides are stacked into one frame and summed by a single global
    aggregate, so the result has exactly one row even when a side is empty.
    """
    owed = merchants.select(
        F.coalesce(F.col("balance"), F.lit(0).cast("decimal(18,4)")).alias("owed"),
        F.lit(None).cast("decimal(18,2)").alias("held"),
    )
    held = latest_bank_observations(bank_balances, as_of, tz, accounts).select(
        F.lit(None).cast("decimal(18,4)").alias("owed"), F.col("balance").alias("held")
    )
    totals = owed.unionByName(held).agg(
        F.coalesce(F.sum("owed"), F.lit(0)).cast("decimal(28,4)").alias("merchant_total"),
        F.coalesce(F.sum("held"), F.lit(0)).cast("decimal(28,2)").alias("bank_total"),
        F.count("held").alias("accounts_found"),
    )
    return totals.select(
        "merchant_total",
        "bank_total",
        (F.col("bank_total") - F.col("merchant_total")).cast("decimal(30,4)").alias("difference"),
        "accounts_found",
    )


LATEST_BANK_BALANCE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, observation_id DESC) AS rn
  FROM bank_balances
  WHERE observed_at IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-02-14 20:30:00+00'
    AND account IN ('settlement_main', 'payout_reserve')
)
SELECT date_trunc('minute', timezone('America/Sao_Paulo', observed_at)) AS observed_minute, account, balance
FROM r WHERE rn = 1
"""

BANK_BALANCE_DAILY_RANGE_SQL = """
WITH r AS (
  SELECT *, CAST(timezone('America/Sao_Paulo', observed_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY account, CAST(timezone('America/Sao_Paulo', observed_at) AS DATE)
                            ORDER BY observed_at, observation_id) AS first_rn,
         row_number() OVER (PARTITION BY account, CAST(timezone('America/Sao_Paulo', observed_at) AS DATE)
                            ORDER BY observed_at DESC, observation_id DESC) AS last_rn
  FROM bank_balances WHERE observed_at IS NOT NULL
)
SELECT account, day, CAST(count(DISTINCT observation_id) AS BIGINT) AS observations,
       min(balance) AS min_balance, max(balance) AS max_balance,
       max(balance) FILTER (WHERE first_rn = 1) AS open_balance,
       max(balance) FILTER (WHERE last_rn = 1) AS close_balance
FROM r GROUP BY account, day
"""

BANK_BALANCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT account, observed_at FROM bank_balances WHERE observed_at IS NOT NULL),
p AS (
  SELECT account, lag(observed_at) OVER (PARTITION BY account ORDER BY observed_at) AS gap_start,
         observed_at AS gap_end
  FROM t
)
SELECT account, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 30 * 60000000
"""

BALANCE_RECONCILIATION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, observation_id DESC) AS rn
  FROM bank_balances
  WHERE observed_at IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-02-14 20:30:00+00'
    AND account IN ('settlement_main', 'payout_reserve', 'fee_collection', 'legacy_escrow')
), bank AS (
  SELECT CAST(coalesce(sum(balance), 0) AS DECIMAL(28,2)) AS bank_total, CAST(count(*) AS BIGINT) AS accounts_found
  FROM r WHERE rn = 1
), owed AS (
  SELECT CAST(coalesce(sum(coalesce(balance, 0)), 0) AS DECIMAL(28,4)) AS merchant_total FROM merchants
)
SELECT owed.merchant_total, bank.bank_total,
       CAST(bank.bank_total - owed.merchant_total AS DECIMAL(30,4)) AS difference, bank.accounts_found
FROM owed, bank
"""
