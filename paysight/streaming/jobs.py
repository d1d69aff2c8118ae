"""Structured Streaming jobs that keep the published reports current.

Shared design:

* Event time is the local wall clock expressed as a timestamp
  (``from_utc_timestamp``), so ``window(t, '1 day')`` and ``'1 hour'`` windows
  start at local midnight and local hours in any zone, daylight saving
  included. Watermarks sit on that column; lateness allowances are
  parameters.
* A payment stored twice is de-duplicated on (payment_id, event time). For this,
  payments are logged by day of that time. A micro-batch reads the days it has payments
  of, so its cost and memory don't depend on the length of the history, and
  late payments and copies are recognised at any time.
* Each micro-batch emits the groups it changed (other aggregates by update
  mode), and ``foreachBatch`` appends them to that batch's partition of a
  keyed log (``KeyedLog``); reads keep the latest row per key. A batch
  replayed after a stop overwrites only its own partition, so replays are
  harmless and no batch rewrites the whole table.
* Progress and state live in the checkpoint folder; restarting a query with
  the same checkpoint resumes without loss or double counting.
* ``compact_every=n`` folds a keyed sink's log into a new base every n
  batches, so reads stay proportional to the table, not its history.

``run`` drives a query to completion with ``availableNow`` (a scheduled
catch-up run); production deployments use ``processingTime`` triggers.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from paysight.functions.time import DEFAULT_TZ, local_trunc, max_instant, wall_of_shifted
from paysight.operators.changes import latest_versions
from paysight.operators.common import PIX_METHODS, PIXOUT, lookup_join, merchant_names, paid
from paysight.operators.indicators import board_rows, stamp_indicator_board
from paysight.operators.ledger import ROLLUP_KEYS
from paysight.operators.quality import payment_rule_breaks
from paysight.operators.withdrawals import hourly_withdrawal_levels
from paysight.schemas import PAYMENT_COLUMNS, PAYMENT_ROLLUP, PAYMENTS, STAMPED_BOARD
from paysight.sinks.tables import FoldedParts, KeyedLog, VersionedTable, folders, read_day_partitions, utc_day, write_day_partitions

TOTAL = DecimalType(28, 2)


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet", files_per_batch=None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` matching ``pattern``, in file order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _delay(d: timedelta) -> str:
    # One extra second: rows exactly at the allowed lateness must still count.
    return f"{int(d.total_seconds()) + 1} seconds"


def _local_event(col: str, tz: str) -> Column:
    return F.from_utc_timestamp(F.col(col), tz)


def _wall_of(shifted: Column) -> Column:
    """timestamp_ntz of a local-shifted timestamp (its UTC wall clock)."""
    return wall_of_shifted(shifted)


def _day_of(shifted: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(86_400_000_000)).cast("int"))


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "update", trigger_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def _append_handler(table: KeyedLog, prepare=None, compact_every: int | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(prepare(batch) if prepare is not None else batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return handle


# --- payments by day ------------------------------------------------------------

PAYMENT_LOG = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("provider", StringType()),
        StructField("method", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("at", TimestampType()),
        StructField("day", DateType()),
        StructField("batch_id", LongType()),
    ]
)


def _payments_handler(table: KeyedLog, out: str, wanted: Column, at: str, tz: str, groups, compact_every: int | None = None):
    """Append to ``table`` the groups of ``wanted`` payments that a batch changed.

    The batch's payments are logged by day of ``at`` in zone ``tz`` (a replay rewrites only its own partitions).
    ``groups`` gets all payments of these days so far, each once and with the batch that brought it
    first, and returns their groups with the last of these batches as ``changed``.
    """
    spark, log_path = table.spark, os.path.join(out, "payments")
    append = _append_handler(table, compact_every=compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(wanted & F.col(at).isNotNull()).withColumn("at", F.col(at))
        new = new.withColumn("day", _day_of(_local_event("at", tz))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_day_partitions(new.select(PAYMENT_LOG.fieldNames()), log_path, "day", "batch_id")
        written = folders(spark, os.path.join(log_path, "day=*", f"batch_id={batch_id}"))
        if not written:
            return
        reader = spark.read.schema(PAYMENT_LOG).option("basePath", log_path)
        logged = reader.parquet(*map(os.path.dirname, written)).where(F.col("batch_id") <= batch_id)
        first = F.min(F.struct("batch_id", "merchant_id", "provider", "method", "amount", "day")).alias("first")
        once = logged.groupBy("payment_id", "at").agg(first).select("payment_id", "at", "first.*")
        append(groups(once).where(F.col("changed") == batch_id), batch_id)

    return handle


# --- daily paid-payment rollup -------------------------------------------------


def stream_daily_payment_rollup(
    payments: DataFrame,
    merchants: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the daily paid-payment rollup per (day, merchant name, provider, method) current."""
    table = KeyedLog(payments.sparkSession, out, PAYMENT_ROLLUP, ROLLUP_KEYS)

    def groups(once: DataFrame) -> DataFrame:
        named = lookup_join(once, merchant_names(merchants), "merchant_id", spread_by="payment_id", how="inner")
        return named.groupBy("day", "merchant", "provider", "method").agg(
            F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(TOTAL).alias("volume"), F.max("batch_id").alias("changed")
        )

    handler = _payments_handler(table, out, paid(), "created_at", tz, groups, compact_every)
    return _start(payments, checkpoint, handler, mode="append", trigger_now=trigger_now)


def read_daily_payment_rollup(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, PAYMENT_ROLLUP, ROLLUP_KEYS).read()


# --- latest bank balance --------------------------------------------------------

LATEST_BANK = StructType(
    [
        StructField("observed_minute", TimestampNTZType()),
        StructField("account", StringType()),
        StructField("balance", DecimalType(18, 2)),
        StructField("observation_id", LongType()),
        StructField("observed_at", TimestampType()),
    ]
)


def stream_latest_bank_balance(
    bank_balances: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the newest observation of every account; one state row per account."""
    spark = bank_balances.sparkSession
    table = KeyedLog(spark, out, LATEST_BANK, ["account"])
    latest = (
        bank_balances.where(F.col("observed_at").isNotNull())
        .groupBy("account")
        .agg(F.max(F.struct("observed_at", "observation_id", "balance")).alias("o"))
        .select(
            local_trunc("minute", F.col("o.observed_at"), tz).alias("observed_minute"),
            "account",
            F.col("o.balance").alias("balance"),
            F.col("o.observation_id").alias("observation_id"),
            F.col("o.observed_at").alias("observed_at"),
        )
    )

    # The state keeps each account's newest observation, so a later batch's row
    # for an account is never older than an earlier one.
    return _start(latest, checkpoint, _append_handler(table, compact_every=compact_every), trigger_now=trigger_now)


def read_latest_bank_balance(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, LATEST_BANK, ["account"]).read().drop("observed_at")


# --- adjustment minute rollup ---------------------------------------------------

ADJUSTMENT_MINUTES = StructType(
    [
        StructField("minute", TimestampNTZType()),
        StructField("merchant_id", LongType()),
        StructField("description", StringType()),
        StructField("merchant", StringType()),
        StructField("entries", LongType()),
        StructField("total", TOTAL),
    ]
)
ADJUSTMENT_KEYS = ["minute", "merchant_id", "description"]


def stream_adjustment_rollup(
    adjustments: DataFrame,
    merchants: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    lateness: timedelta = timedelta(hours=3),
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep per-minute adjustment sums per merchant and description current."""
    spark = adjustments.sparkSession
    table = KeyedLog(spark, out, ADJUSTMENT_MINUTES, ADJUSTMENT_KEYS)
    t = _local_event("created_at", tz)
    groups = (
        adjustments.select("merchant_id", "description", "amount", t.alias("t"))
        .withWatermark("t", _delay(lateness))
        .groupBy(F.window("t", "1 minute").alias("w"), "merchant_id", "description")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(TOTAL).alias("total"))
        .select(_wall_of(F.col("w.start")).alias("minute"), "merchant_id", "description", "entries", "total")
    )

    def named(batch: DataFrame) -> DataFrame:
        return batch.join(merchant_names(merchants), "merchant_id", "left")

    return _start(groups, checkpoint, _append_handler(table, named, compact_every=compact_every), trigger_now=trigger_now)


def read_adjustment_rollup(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, ADJUSTMENT_MINUTES, ADJUSTMENT_KEYS).read()


# --- PIX minute counts ----------------------------------------------------------

PIX_MINUTES = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("minute", TimestampType()),
        StructField("pix_count", LongType()),
    ]
)


def stream_pix_minute_counts(
    payments: DataFrame,
    out: str,
    checkpoint: str,
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep per-merchant counts of paid PIX/PIXOUT payments per minute (UTC minute) current."""
    table = KeyedLog(payments.sparkSession, out, PIX_MINUTES, ["merchant_id", "minute"])

    def groups(once: DataFrame) -> DataFrame:
        counts = once.groupBy("merchant_id", F.window("at", "1 minute").alias("w"))
        counts = counts.agg(F.count(F.lit(1)).alias("pix_count"), F.max("batch_id").alias("changed"))
        return counts.select("merchant_id", F.col("w.start").alias("minute"), "pix_count", "changed")

    handler = _payments_handler(table, out, paid(PIX_METHODS), "created_at", "UTC", groups, compact_every)
    return _start(payments, checkpoint, handler, mode="append", trigger_now=trigger_now)


def read_pix_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, PIX_MINUTES, ["merchant_id", "minute"]).read()


# --- hourly withdrawals ---------------------------------------------------------

HOURLY_WITHDRAWALS = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("hour", TimestampNTZType()),
        StructField("merchant", StringType()),
        StructField("method", StringType()),
        StructField("payment_count", LongType()),
        StructField("volume", TOTAL),
    ]
)


def stream_hourly_withdrawals(
    payments: DataFrame,
    merchants: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep hourly withdrawal counts and volumes per merchant (by local settlement hour) current."""
    table = KeyedLog(payments.sparkSession, out, HOURLY_WITHDRAWALS, ["merchant_id", "hour"])

    def groups(once: DataFrame) -> DataFrame:
        hours = once.groupBy("merchant_id", F.window(_local_event("at", tz), "1 hour").alias("w"), "method").agg(
            F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(TOTAL).alias("volume"), F.max("batch_id").alias("changed")
        )
        hours = hours.select("merchant_id", _wall_of(F.col("w.start")).alias("hour"), "method", "payment_count", "volume", "changed")
        return hours.join(merchant_names(merchants), "merchant_id")

    handler = _payments_handler(table, out, paid(PIXOUT), "finalized_at", tz, groups, compact_every)
    return _start(payments, checkpoint, handler, mode="append", trigger_now=trigger_now)


def read_hourly_withdrawals(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, HOURLY_WITHDRAWALS, ["merchant_id", "hour"]).read()


# --- bank balance daily range ---------------------------------------------------

BANK_DAYS = StructType(
    [
        StructField("account", StringType()),
        StructField("day", DateType()),
        StructField("observations", LongType()),
        StructField("min_balance", DecimalType(18, 2)),
        StructField("max_balance", DecimalType(18, 2)),
        StructField("open_balance", DecimalType(18, 2)),
        StructField("close_balance", DecimalType(18, 2)),
    ]
)


def stream_bank_balance_daily_range(
    bank_balances: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    lateness: timedelta = timedelta(hours=1),
    trigger_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep daily low, high, opening and closing balance per account current."""
    spark = bank_balances.sparkSession
    table = KeyedLog(spark, out, BANK_DAYS, ["account", "day"])
    t = _local_event("observed_at", tz)
    order = F.struct("observed_at", "observation_id")
    days = (
        bank_balances.where(F.col("observed_at").isNotNull())
        .select("account", "balance", "observation_id", "observed_at", t.alias("t"))
        .withWatermark("t", _delay(lateness))
        .groupBy("account", F.window("t", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            F.min_by("balance", order).alias("open_balance"),
            F.max_by("balance", order).alias("close_balance"),
        )
        .select("account", _day_of(F.col("w.start")).alias("day"), "observations", "min_balance", "max_balance", "open_balance", "close_balance")
    )
    return _start(days, checkpoint, _append_handler(table, compact_every=compact_every), trigger_now=trigger_now)


def read_bank_balance_daily_range(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, out, BANK_DAYS, ["account", "day"]).read()


# --- payment validation -----------------------------------------------------------

QUARANTINE = StructType([StructField("payment_id", LongType()), StructField("rule", StringType())])
CLEAN = PAYMENTS


def stream_payment_validation(
    payments: DataFrame, merchants: DataFrame, out: str, checkpoint: str, trigger_now: bool = True
) -> StreamingQuery:
    """Check payments as they arrive: rule breaks to a quarantine table, the rest to a clean table.

    Both tables are keyed ((payment_id, rule) and payment_id), so copies of a
    payment arriving in different micro-batches land once, without keeping
    de-duplication state.
    """
    spark = payments.sparkSession
    quarantine = KeyedLog(spark, os.path.join(out, "quarantine"), QUARANTINE, ["payment_id", "rule"])
    clean = KeyedLog(spark, os.path.join(out, "clean"), CLEAN, ["payment_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = payment_rule_breaks(batch, merchants)
        breaks = checked.select("payment_id", F.explode("rules").alias("rule"))
        passed = checked.where(F.size("rules") == 0).select(*PAYMENT_COLUMNS)
        quarantine.append(breaks, batch_id)
        clean.append(passed, batch_id)

    return _start(payments, checkpoint, handle, mode="append", trigger_now=trigger_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return KeyedLog(spark, os.path.join(out, "quarantine"), QUARANTINE, ["payment_id", "rule"]).read()


# --- payment change log -------------------------------------------------------------

CURRENT_STATE = StructType(
    [
        *PAYMENTS.fields,
        StructField("version", LongType()),
        StructField("source_rank", LongType()),
        StructField("changed_at", TimestampType()),
    ]
)

LOG_ROWS = StructType([*CURRENT_STATE.fields, StructField("batch_id", LongType())])
CLOCK = StructType([StructField("newest", TimestampType())])


class PaymentState:
    """Current payment state as a base snapshot plus an append-only change log.

    Each micro-batch appends its change rows to the log partition of its batch
    id (a replayed batch overwrites only that partition); nothing else is
    rewritten. The current row of a payment is resolved when read: the
    highest version wins, a change beats a base row of the same version.
    ``current(base_filter)`` may drop base rows a reader would ignore anyway.
    Changes that were folded into the base stay if the log has newer rows of
    their payments, as they may outrank a lower version that arrives late.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.base = VersionedTable(spark, os.path.join(root, "base"), CURRENT_STATE, day_of="created_at")
        self.clock = VersionedTable(spark, os.path.join(root, "clock"), CLOCK)
        self.log_path = os.path.join(root, "log")
        self.parts = FoldedParts(spark, self.log_path)

    def clean_up(self, keep: timedelta = timedelta(days=7)) -> None:
        """Delete what this object wrote and no reader needs: log parts that the base covers, and versions older than ``keep``."""
        self.parts.clean_up((self.base.current_version() or 1) - 2)
        self.base.clean_up(keep)
        self.clock.clean_up(keep)

    def seed(self, payments: DataFrame) -> "PaymentState":
        if self.base.current_version() is None:
            rows = payments.distinct().select(
                *PAYMENT_COLUMNS,
                F.lit(1).cast("bigint").alias("version"),
                F.lit(0).cast("bigint").alias("source_rank"),
                F.lit(None).cast("timestamp").alias("changed_at"),
            )
            self.base.replace(rows, skip_empty=False, version=1)
        return self

    def append(self, changes: DataFrame, batch_id: int) -> None:
        rows = changes.select(
            *PAYMENT_COLUMNS, "version", F.lit(1).cast("bigint").alias("source_rank"), "changed_at"
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_day_partitions(rows, self.log_path, "batch_id")
        self.parts.batches.add(batch_id)
        written = read_day_partitions(self.spark, self.log_path, LOG_ROWS).where(F.col("batch_id") == batch_id)
        times = self.clock.read().unionByName(written.select(F.col("changed_at").alias("newest")))
        self.clock.replace(times.agg(F.max("newest").alias("newest")), skip_empty=False)

    def log(self) -> DataFrame:
        """Change rows not yet folded into the base (base version v covers batches up to v - 2)."""
        covered = (self.base.current_version() or 1) - 2
        rows = read_day_partitions(self.spark, self.log_path, LOG_ROWS)
        return rows.where(F.col("batch_id") > covered).select(*CURRENT_STATE.fieldNames())

    def current(self, base_filter: Column | None = None) -> DataFrame:
        base, log = self.base.read(), self.log()
        if base_filter is not None:
            wanted = F.coalesce(base_filter, F.lit(False))
            others = base.where(~wanted & (F.col("source_rank") == 1)).join(log.select("payment_id"), "payment_id", "left_semi")
            base = base.where(wanted).unionByName(others)
        return latest_versions(base.unionByName(log)).select(*PAYMENT_COLUMNS)

    def compact(self) -> None:
        """Fold the logged changes into a new base version; later reads skip those log partitions."""
        last = read_day_partitions(self.spark, self.log_path, LOG_ROWS).agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        target = int(last) + 2
        current = self.base.current_version()
        if current is not None and current >= target:
            return
        merged = latest_versions(self.base.read().unionByName(self.log()), keep_rank=True)
        self.base.replace(merged.select(*CURRENT_STATE.fieldNames()), skip_empty=False, version=target)

    def newest_change(self):
        """Greatest changed_at appended so far (aware UTC), or None before any change.

        Each batch carries it forward in a table of one row, so no batch looks through the state for it.
        """
        return max_instant(self.clock.read(), "newest")


def seed_payment_state(payments: DataFrame, out: str) -> PaymentState:
    """Start the payment state from the payment extract (version 1, before any change)."""
    return PaymentState(payments.sparkSession, out).seed(payments)


def stream_apply_payment_changes(
    payment_changes: DataFrame,
    state: PaymentState,
    checkpoint: str,
    trigger_now: bool = True,
    on_batch=None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Append streamed payment changes to the state's change log; higher versions win on read.

    ``on_batch(state, batch_id)`` runs after each batch is committed to the log;
    ``compact_every=n`` folds the log into a new base every n batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.append(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            state.compact()
        if on_batch is not None:
            on_batch(state, batch_id)

    return _start(payment_changes, checkpoint, handle, mode="append", trigger_now=trigger_now)


def read_payment_state(state: PaymentState) -> DataFrame:
    return state.current()


def stream_merchant_indicators(
    payment_changes: DataFrame,
    state: PaymentState,
    merchants: DataFrame,
    board_out: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger_now: bool = True,
    compact_every: int | None = None,
    keep: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Apply streamed changes, then recompute and publish the stamped board at the batch's as_of.

    as_of is the greatest changed_at read so far. The board reads only the
    base rows inside its own periods plus the change log. Boards that this query published
    more than ``keep`` ago are deleted.
    """
    board = VersionedTable(state.spark, board_out, STAMPED_BOARD)

    def publish(current: PaymentState, batch_id: int) -> None:
        end = current.newest_change()
        if end is None:
            return
        rows = current.current(board_rows(end, tz))
        board.replace(stamp_indicator_board(rows, merchants, end, tz), skip_empty=False, version=batch_id + 1)
        board.clean_up(keep)

    return stream_apply_payment_changes(
        payment_changes, state, checkpoint, trigger_now, on_batch=publish, compact_every=compact_every
    )


def read_board(spark: SparkSession, board_out: str) -> DataFrame:
    return VersionedTable(spark, board_out, STAMPED_BOARD).read()


# --- withdrawal alerts --------------------------------------------------------------

WITHDRAWAL_LOG = StructType([*PAYMENTS.fields, StructField("batch_id", LongType()), StructField("settled", DateType())])
LEVELS = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("hour", TimestampType()),
        StructField("volume", TOTAL),
        StructField("mean_1h_volume", DoubleType()),
        StructField("std_1h_volume", DoubleType()),
        StructField("merchant", StringType()),
    ]
)


def stream_withdrawal_alerts(
    payments: DataFrame, merchants: DataFrame, out: str, checkpoint: str, trigger_now: bool = True
) -> StreamingQuery:
    """Keep the level of every merchant's hourly withdrawals current, from which ``read_alerts`` tells the unusual hours.

    Paid withdrawals are logged by batch and day of settlement (a replay rewrites only its own
    partitions). A batch changes the levels of its own days and of the 30 days after them, so only
    these are computed anew, from the withdrawals of the 30 days before on. An hour keeps its alert
    for good, unless late withdrawals change what was usual; how the input is split into batches
    makes no difference.
    """
    spark = payments.sparkSession
    log_path, levels_path = os.path.join(out, "withdrawals"), os.path.join(out, "levels")
    month = timedelta(days=30)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(paid(PIXOUT) & F.col("finalized_at").isNotNull()).select(*PAYMENT_COLUMNS)
        new = new.withColumn("settled", utc_day(F.col("finalized_at"))).withColumn("batch_id", F.lit(batch_id))
        write_day_partitions(new, log_path, "batch_id", "settled")
        logged = read_day_partitions(spark, log_path, WITHDRAWAL_LOG)
        first, last = logged.where(F.col("batch_id") == batch_id).agg(F.min("settled"), F.max("settled")).first()
        if first is None:
            return
        near = logged.where(F.col("settled").between(first - month, last + month))
        levels = hourly_withdrawal_levels(near, merchants).withColumn("day", utc_day(F.col("hour")))
        write_day_partitions(levels.where(F.col("day") >= F.lit(first)), levels_path)

    return _start(payments, checkpoint, handle, mode="append", trigger_now=trigger_now)


def read_alerts(spark: SparkSession, out: str, k: float = 3.0) -> DataFrame:
    """One alert for each merchant and hour whose withdrawals exceed the mean by more than ``k`` deviations."""
    levels = read_day_partitions(spark, os.path.join(out, "levels"), LEVELS)
    score = (F.col("volume").cast("double") - F.col("mean_1h_volume")) / F.col("std_1h_volume")
    unusual = levels.where(F.col("std_1h_volume") > 0).withColumn("z_score", score).where(F.col("z_score") > k)
    return unusual.select("merchant_id", "merchant", "hour", "volume", "mean_1h_volume", "std_1h_volume", "z_score")
