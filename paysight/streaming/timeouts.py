"""Alerts for payments that stay pending too long.

The stream keeps in its state what happened to each payment that was ever pending
or changed: its versions and removals. From these it tells which pending versions nothing
followed in time so far. Each is stored with its deadline, and its alert stands
from that instant on, whether or not anything more is heard of the payment. A row that arrives late
may show that the payment had moved on in time; then its alert is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from paysight.functions.time import ts
from paysight.operators.common import PENDING
from paysight.sinks.tables import KeyedLog

TIMEOUTS = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("version", LongType()),
        StructField("merchant_id", LongType()),
        StructField("method", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("pending_since", TimestampType()),
        StructField("timed_out_at", TimestampType()),
        StructField("standing", BooleanType()),
    ]
)
CHANGES_END = "2024-02-16 03:00:00"


def payment_events(payments: DataFrame, payment_changes: DataFrame, payment_deletions: DataFrame) -> DataFrame:
    """One stream of what happens to payments: versions, with the time each began, and removals.

    Of the starting table only pending payments matter, as later events come with all they need.
    """
    columns = ["payment_id", "merchant_id", "method", F.col("amount").cast("string").alias("amount")]
    pending = (F.col("status") == PENDING).alias("pending")
    start = payments.where(pending).select(
        *columns, pending, F.lit(1).cast("long").alias("version"), F.unix_micros("created_at").alias("at"), F.lit("start").alias("kind")
    )
    changes = payment_changes.select(*columns, pending, "version", F.unix_micros("changed_at").alias("at"), F.lit("change").alias("kind"))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("merchant_id", "long"), ("method", "string"), ("amount", "string"))]
    removals = payment_deletions.select(
        "payment_id", *nothing, F.lit(False).alias("pending"), "version", F.unix_micros("deleted_at").alias("at"), F.lit("removal").alias("kind")
    )
    return start.unionByName(changes).unionByName(removals)


def _pending_versions(payments: DataFrame, timeout: int) -> DataFrame:
    """Every pending version, and whether no next version or removal followed it within ``timeout`` microseconds."""
    # A change replaces the starting table's row of its version.
    replaced = F.exists("changes", lambda change: change["version"] == F.col("start.version"))
    versions = F.when(F.col("start").isNull() | replaced, F.col("changes")).otherwise(F.array_append("changes", F.col("start")))
    rows = payments.select("payment_id", "removals", versions.alias("versions"))
    rows = rows.select("*", F.explode(F.filter("versions", lambda version: version["pending"])).alias("v"))
    later = F.filter("versions", lambda version: version["version"] > F.col("v.version"))
    rows = rows.withColumn("next", F.array_min(F.transform(later, lambda version: F.struct(version["version"], version["at"]))))

    def ends_it(removal: Column) -> Column:
        return (removal["version"] >= F.col("v.version")) & (F.col("next").isNull() | (removal["version"] < F.col("next.version")))

    removed = F.array_min(F.transform(F.filter("removals", ends_it), lambda removal: removal["at"]))
    end, deadline = F.coalesce(removed, F.col("next.at")), F.col("v.at") + timeout
    return rows.select(
        "payment_id",
        *[F.col(f"v.{name}") for name in ("version", "merchant_id", "method")],
        F.col("v.amount").cast("decimal(18,2)").alias("amount"),
        F.timestamp_micros("v.at").alias("pending_since"),
        F.timestamp_micros(deadline).alias("timed_out_at"),
        (end.isNull() | (end > deadline)).alias("standing"),
    )


def stream_pending_timeouts(events: DataFrame, out: str, checkpoint: str, timeout_seconds: int = 3600, every: str | None = None) -> StreamingQuery:
    """Keep alerts for payments that stay pending for more than ``timeout_seconds``, from a stream of ``payment_events``.

    ``every`` is the pause between two batches, such as "10 seconds"; without it the query stops when its input
    is drained. Alerts whose deadline passes later stand from then on all the same. Repeated rows and the order of arrival
    make no difference. State is kept for good, as nothing limits how late a row may come.
    """
    table = KeyedLog(events.sparkSession, out, TIMEOUTS, ["payment_id", "version"])
    version = F.struct("version", "at", "pending", "merchant_id", "method", "amount")
    of = lambda kind, columns: F.when(F.col("kind") == kind, columns)
    payments = events.groupBy("payment_id").agg(
        F.max(of("start", version)).alias("start"),
        F.collect_set(of("change", version)).alias("changes"),
        F.collect_set(of("removal", F.struct("version", "at"))).alias("removals"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(_pending_versions(batch, timeout_seconds * 1_000_000), batch_id)

    writer = payments.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_pending_timeouts(spark: SparkSession, out: str, as_of=None) -> DataFrame:
    """The alerts that stand at ``as_of``, by default now: one for each version of a payment whose deadline has passed."""
    rows = KeyedLog(spark, out, TIMEOUTS, ["payment_id", "version"]).read().where("standing").drop("standing")
    return rows.where(F.col("timed_out_at") <= (F.current_timestamp() if as_of is None else ts(as_of)))
