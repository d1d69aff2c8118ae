"""Refresh jobs: compute reports at one as_of and publish them to their tables.

One refresh of each published family, as a scheduler (or a streaming
trigger) runs it:

* the daily ledger: today's payment rollup and adjustment rollup into day
  partitions, and the merchant balance snapshot replaced in full;
* the bank snapshot: the latest balance per account upserted by account;
* the indicator board: computed, stamped and published in full in
  merchant_id order, with the refresh time recorded in a refresh log even for
  an empty board.

Every job reads its inputs with declared schemas. Reruns at the same as_of
leave identical tables; a failure raises before anything is published.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_AS_OF, DEFAULT_TZ, format_local, local_datetime
from paysight.operators import banking, indicators, ledger
from paysight.schemas import (
    ADJUSTMENT_ROLLUP,
    LATEST_BANK_BALANCES,
    MERCHANT_BALANCES,
    PAYMENT_ROLLUP,
    REFRESH_LOG,
    STAMPED_BOARD,
)
from paysight.sinks.tables import VersionedTable, read_day_partitions, write_day_partitions, written_aside
from paysight.sources.tables import Tables

class Published:
    """The published tables under one output folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def payment_rollup(self) -> DataFrame:
        return read_day_partitions(self.spark, self.path("payment_rollup"), PAYMENT_ROLLUP)

    def adjustment_rollup(self) -> DataFrame:
        return read_day_partitions(self.spark, self.path("adjustment_rollup"), ADJUSTMENT_ROLLUP)

    def merchant_balances(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("merchant_balances"), MERCHANT_BALANCES)

    def latest_bank_balances(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("latest_bank_balances"), LATEST_BANK_BALANCES)

    def merchant_indicators(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("merchant_indicators"), STAMPED_BOARD)

    def refresh_log(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("merchant_indicators_refresh"), REFRESH_LOG)

def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

def _ledger_counts(pub: Published, day) -> list[DataFrame]:
    return [
        _count(pub.payment_rollup().where(F.col("day") == F.lit(day)), "payment_rollup"),
        _count(pub.adjustment_rollup().where(F.col("day") == F.lit(day)), "adjustment_rollup"),
        _count(pub.merchant_balances().read(), "merchant_balances"),
    ]


def ledger_refresh(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Publish today's payment and adjustment rollups and the balance snapshot.

    Returns (table_name, rows): the rows each table holds for as_of's local
    day afterwards (all rows for merchant_balances).
    """
    t = Tables(spark, root)
    pub = Published(spark, out)
    rollup = ledger.daily_payment_rollup(t.payments, t.merchants, as_of, tz)
    adjustments = ledger.backoffice_adjustments(t.adjustments, t.merchants, as_of, tz)
    adjustments = adjustments.select(F.to_date(F.substring("minute", 1, 10)).alias("day"), *adjustments.columns)
    balances = ledger.merchant_balances(t.merchants)
    rollup = written_aside(rollup.select(*PAYMENT_ROLLUP.fieldNames()), "payment-rollup")
    adjustments = written_aside(adjustments.select(*ADJUSTMENT_ROLLUP.fieldNames()), "adjustment-rollup")
    version = pub.merchant_balances().replace(balances, skip_empty=True, publish=False)
    write_day_partitions(rollup, pub.path("payment_rollup"))
    write_day_partitions(adjustments, pub.path("adjustment_rollup"))
    if version is not None:
        pub.merchant_balances().publish(version)
    day = local_datetime(as_of, tz).date()
    return reduce(DataFrame.unionByName, _ledger_counts(pub, day))

def bank_snapshot_refresh(
    spark: SparkSession,
    root: str,
    out: str,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    accounts=banking.MAIN_ACCOUNTS,
) -> DataFrame:
    """Upsert the latest balance per account into latest_bank_balances and return the table."""
    t = Tables(spark, root)
    table = Published(spark, out).latest_bank_balances()
    latest = banking.latest_bank_observations(t.bank_balances, as_of, tz, accounts)
    table.upsert_latest(latest, keys=["account"], order=["observed_at", "observation_id"])
    return table.read().drop("observed_at")


def indicator_board_refresh(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Publish the stamped board in full and log the refresh; return the published board."""
    t = Tables(spark, root)
    pub = Published(spark, out)
    board = indicators.stamp_indicator_board(t.payments, t.merchants, as_of, tz).orderBy("merchant_id")
    table = pub.merchant_indicators()
    table.replace(board, skip_empty=False)
    published = table.read()
    log = published.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("merchant_indicators").alias("table_name"), F.lit(format_local(as_of, tz)).alias("refreshed_at"), "rows"
    )
    pub.refresh_log().replace(log, skip_empty=False)
    return published


def refresh_all_reports(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """One refresh cycle of every published report at a single as_of.

    Two phases: every report is computed and written aside first, and only
    then are the day partitions replaced and the versioned tables published. A failure anywhere raises before any
    table changes; a rerun rewrites the same results.
    Returns (table_name, rows) for the five published tables.
    """
    t = Tables(spark, root)
    pub = Published(spark, out)
    board_table, bank_table, balances_table = pub.merchant_indicators(), pub.latest_bank_balances(), pub.merchant_balances()
    board = indicators.stamp_indicator_board(t.payments, t.merchants, as_of, tz).orderBy("merchant_id")
    board_version = board_table.replace(board, skip_empty=False, publish=False)
    latest = banking.latest_bank_observations(t.bank_balances, as_of, tz, banking.MAIN_ACCOUNTS)
    bank_version = bank_table.upsert_latest(latest, ["account"], ["observed_at", "observation_id"], publish=False)
    balances_version = balances_table.replace(ledger.merchant_balances(t.merchants), skip_empty=True, publish=False)
    rollup = ledger.daily_payment_rollup(t.payments, t.merchants, as_of, tz)
    adjustments = ledger.backoffice_adjustments(t.adjustments, t.merchants, as_of, tz)
    adjustments = adjustments.select(F.to_date(F.substring("minute", 1, 10)).alias("day"), *adjustments.columns)
    rollup = written_aside(rollup.select(*PAYMENT_ROLLUP.fieldNames()), "payment-rollup")
    adjustments = written_aside(adjustments.select(*ADJUSTMENT_ROLLUP.fieldNames()), "adjustment-rollup")
    write_day_partitions(rollup, pub.path("payment_rollup"))
    write_day_partitions(adjustments, pub.path("adjustment_rollup"))
    if balances_version is not None:
        balances_table.publish(balances_version)
    bank_table.publish(bank_version)
    board_table.publish(board_version)
    log = board_table.read().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("merchant_indicators").alias("table_name"), F.lit(format_local(as_of, tz)).alias("refreshed_at"), "rows"
    )
    pub.refresh_log().replace(log, skip_empty=False)
    day = local_datetime(as_of, tz).date()
    counts = _ledger_counts(pub, day) + [
        _count(bank_table.read(), "latest_bank_balances"),
        _count(board_table.read(), "merchant_indicators"),
    ]
    return reduce(DataFrame.unionByName, counts)


def _ledger_counts_sql() -> str:
    return f"""
SELECT 'payment_rollup' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({ledger.DAILY_PAYMENT_ROLLUP_SQL}) a
UNION ALL SELECT 'adjustment_rollup', CAST(count(*) AS BIGINT) FROM ({ledger.BACKOFFICE_ADJUSTMENTS_SQL}) b
UNION ALL SELECT 'merchant_balances', CAST(count(*) AS BIGINT) FROM merchants
"""

LEDGER_REFRESH_SQL = _ledger_counts_sql()

BANK_SNAPSHOT_REFRESH_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY observed_at DESC, observation_id DESC) AS rn
  FROM bank_balances
  WHERE observed_at IS NOT NULL AND observed_at <= TIMESTAMPTZ '2024-02-14 20:30:00+00'
    AND account IN ('settlement_main', 'payout_reserve', 'fee_collection', 'legacy_escrow')
)
SELECT date_trunc('minute', timezone('America/Sao_Paulo', observed_at)) AS observed_minute, account, balance,
       observation_id
FROM r WHERE rn = 1
"""

INDICATOR_BOARD_REFRESH_SQL = indicators.STAMP_INDICATOR_BOARD_SQL

REFRESH_ALL_REPORTS_SQL = f"""
{LEDGER_REFRESH_SQL}
UNION ALL SELECT 'latest_bank_balances', CAST(count(*) AS BIGINT) FROM ({BANK_SNAPSHOT_REFRESH_SQL}) c
UNION ALL SELECT 'merchant_indicators', CAST(count(*) AS BIGINT) FROM ({indicators.MERCHANT_INDICATORS_SQL}) d
"""
