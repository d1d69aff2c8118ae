"""Maintenance jobs that write derived tables: backfills, conformed and quarantine tables.

Each job takes the input folder and an output folder, writes its tables and
returns what it wrote, read back. Day-partitioned outputs replace exactly the
days they cover; whole-table outputs are replaced in full (never appended),
so reruns leave identical tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from paysight.functions.time import DEFAULT_TZ
from paysight.operators import changes, ledger, quality, usage
from paysight.operators.common import declare_unique
from paysight.schemas import ADJUSTMENT_ROLLUP, PAYMENT_HISTORY, PAYMENT_ROLLUP, PAYMENTS, RAW_AMOUNTS
from paysight.sinks.tables import VersionedTable, read_day_partitions, write_day_partitions, written_aside
from paysight.sources.tables import Tables, load_payments_conformed

REJECTS = StructType([f for f in RAW_AMOUNTS.fields if f.name != "exported_at"])
RULE_BREAKS = StructType([StructField("payment_id", LongType()), StructField("rule", StringType())])

DAY_SKETCHES = StructType([StructField("day", DateType()), StructField("merchants", BinaryType())])


def active_merchants_job(spark: SparkSession, root: str, out: str, tz: str = DEFAULT_TZ, days=usage.HISTORY_DAYS) -> DataFrame:
    """Write each day's merchant summary to its own partition, then count any period from the summaries alone.

    A rerun over some days' payments replaces only the summaries of these days.
    """
    path = os.path.join(out, "merchant_sketches")
    write_day_partitions(usage.daily_merchant_sketches(Tables(spark, root).payments, tz), path)
    return usage.active_merchants_any_period(read_day_partitions(spark, path, DAY_SKETCHES), days)


def backfill_daily_payment_rollup_job(spark: SparkSession, root: str, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuild the paid-payment rollup of every local day into day partitions."""
    t = Tables(spark, root)
    path = os.path.join(out, "payment_rollup")
    write_day_partitions(ledger.backfill_daily_payment_rollup(t.payments, t.merchants, tz), path)
    return read_day_partitions(spark, path, PAYMENT_ROLLUP)


def restate_payment_rollup_job(spark: SparkSession, root: str, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Correct the published payment rollup after payments changed or were removed; every group that changes.

    Only days with a difference are written. A day whose payments are all gone becomes an empty
    partition. The differences are computed aside first, so the table isn't read while it is written;
    over a table that is right already there are none, and nothing is written.
    """
    t = Tables(spark, root)
    path = os.path.join(out, "payment_rollup")
    published = read_day_partitions(spark, path, PAYMENT_ROLLUP)
    existing = declare_unique(changes.existing_payments(t.payments, t.payment_changes, t.payment_deletions))
    corrected = written_aside(ledger.backfill_daily_payment_rollup(existing, t.merchants, tz), "corrected-rollup")
    changed = written_aside(ledger.rollup_differences(published, corrected), "rollup-differences")

    days = changed.select("day").distinct()
    filled = corrected.join(days, "day", "left_semi")
    write_day_partitions(filled, path)
    for row in days.join(filled, "day", "left_anti").collect():
        nothing = spark.createDataFrame([], StructType([f for f in PAYMENT_ROLLUP.fields if f.name != "day"]))
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"day={row['day']}"))
    return changed


def payment_history_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every version of every payment with the time it was valid, stored by the day it began."""
    t = Tables(spark, root)
    table = VersionedTable(spark, os.path.join(out, "payment_history"), PAYMENT_HISTORY, day_of="valid_from")
    table.replace(changes.payment_history(t.payments, t.payment_changes, t.payment_deletions), skip_empty=False)
    return table.read()


def backfill_adjustment_rollup_job(spark: SparkSession, root: str, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuild the uncapped adjustment rollup of every local day into day partitions."""
    t = Tables(spark, root)
    path = os.path.join(out, "adjustment_rollup")
    write_day_partitions(ledger.backfill_adjustment_rollup(t.adjustments, t.merchants, tz), path)
    return read_day_partitions(spark, path, ADJUSTMENT_ROLLUP)


def conformed_payments(spark: SparkSession, out: str) -> VersionedTable:
    """The conformed payment table under ``out``, stored by day of creation."""
    return VersionedTable(spark, os.path.join(out, "payments_conformed"), PAYMENTS, day_of="created_at")


def conformed_payments_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the payment extract with its declared schema, one row per payment."""
    table = conformed_payments(spark, out)
    table.replace(load_payments_conformed(spark, root), skip_empty=False)
    return declare_unique(table.read())


def payment_state_job(spark: SparkSession, root: str, out: str, as_of=None) -> DataFrame:
    """Write the current row of every payment after the change log (up to as_of)."""
    t = Tables(spark, root)
    table = VersionedTable(spark, os.path.join(out, "payments_current"), PAYMENTS, day_of="created_at")
    table.replace(changes.apply_payment_changes(t.payments, t.payment_changes, as_of), skip_empty=False)
    return table.read()


def payment_validation_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write passing payments to a clean table and rule breaks to a quarantine table.

    The checked payments are written once, and both tables are derived from them.
    """
    t = Tables(spark, root)
    checked = written_aside(quality.payment_rule_breaks(t.payments, t.merchants), "checked-payments")
    clean = VersionedTable(spark, os.path.join(out, "payments_clean"), PAYMENTS)
    quarantine = VersionedTable(spark, os.path.join(out, "payments_quarantine"), RULE_BREAKS)
    clean.replace(checked.where(F.size("rules") == 0).select(*PAYMENTS.fieldNames()), skip_empty=False)
    quarantine.replace(checked.select("payment_id", F.explode("rules").alias("rule")), skip_empty=False)
    return quarantine.read()


def raw_amount_quarantine_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Replace the quarantine of unreadable exported amounts."""
    table = VersionedTable(spark, os.path.join(out, "raw_amount_rejects"), REJECTS)
    table.replace(quality.raw_amount_rejects(Tables(spark, root).raw_amounts), skip_empty=False)
    return table.read()
