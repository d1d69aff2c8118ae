"""How much and in which rhythm merchants use the platform."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_TZ, local_date, local_days
from paysight.operators.common import FAIL, PIX, paid, unique_payments
from paysight.operators.scans import running, time_chunk

HISTORY_DAYS = local_days(date(2024, 1, 1), date(2024, 2, 14))
SKETCH_SIZE = 14  # as a power of two; the estimate is then off by 0.8% on average


def payment_sessions(payments: DataFrame, factor: int = 3) -> DataFrame:
    """Each merchant's busy spells of incoming PIX payments, of any status.

    A spell ends with a pause of more than ``factor`` times the merchant's own average interval between payments.
    """
    rows = unique_payments(payments.where(F.col("method") == PIX).select("payment_id", "merchant_id", "status", "created_at"))
    failed = F.sum((F.col("status") == FAIL).cast("long"))
    moments = rows.where("merchant_id IS NOT NULL").groupBy("merchant_id", "created_at").agg(F.count("*").alias("payments"), failed.alias("fails"))
    moments = moments.withColumn("chunk", time_chunk("created_at"))
    chunks = moments.groupBy("merchant_id", "chunk").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.sum("payments").alias("payments")
    )
    merchant = Window.partitionBy("merchant_id")
    chunks = chunks.select(
        "merchant_id",
        "chunk",
        F.lag("last").over(merchant.orderBy("chunk")).alias("last_before"),
        (F.sum("payments").over(merchant) - 1).cast("decimal(18,0)").alias("intervals"),
        (F.unix_micros(F.max("last").over(merchant)) - F.unix_micros(F.min("first").over(merchant))).cast("decimal(18,0)").alias("span"),
    )
    moments = moments.join(chunks, ["merchant_id", "chunk"])
    previous = F.coalesce(F.lag("created_at").over(Window.partitionBy("merchant_id", "chunk").orderBy("created_at")), "last_before")
    # In whole microseconds and without a division, so that a pause of just that length is told apart.
    pause = (F.unix_micros("created_at") - F.unix_micros(previous)).cast("decimal(18,0)")
    starts = previous.isNull() | (pause * F.col("intervals") > F.col("span") * factor)
    moments = moments.withColumn("starts", starts.cast("long"))
    moments = running(moments, "merchant_id", ["created_at"], session=("sum", "starts"))
    return moments.groupBy("merchant_id", "session").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.sum("payments").alias("payment_count"),
        F.sum("fails").alias("fail_count"),
    ).drop("session")


def payment_volume_cube(payments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Paid volume by local day, provider and method, with every subtotal and the grand total.

    ``all_days``, ``all_providers`` and ``all_methods`` tell a total from the payments without a provider. The
    subtotals are made from the finest sums, not from the payments.
    """
    rows = unique_payments(payments.where(paid()).select("payment_id", "provider", "method", "amount", "created_at"))
    finest = rows.groupBy(local_date("created_at", tz).alias("day"), "provider", "method").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    return finest.cube("day", "provider", "method").agg(
        *[(F.grouping(name) == 1).alias(f"all_{name}s") for name in ("day", "provider", "method")],
        F.sum("payments").alias("payment_count"),
        F.sum("amount").cast("decimal(28,2)").alias("volume"),
    ).select("all_days", "all_providers", "all_methods", "day", "provider", "method", "payment_count", "volume")


def daily_merchant_sketches(payments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``day``, ``merchants``: for each local day, a small sketch of the merchants with a paid payment."""
    rows = payments.where(paid()).select(local_date("created_at", tz).alias("day"), "merchant_id")
    return rows.groupBy("day").agg(F.hll_sketch_agg("merchant_id", SKETCH_SIZE).alias("merchants"))


def active_merchants_any_period(sketches: DataFrame, days=HISTORY_DAYS) -> DataFrame:
    """About how many different merchants were active in each period that begins and ends on one of ``days``.

    Read from ``daily_merchant_sketches`` alone, whose sketches are merged.
    """
    days = F.array(*map(F.lit, days))
    ranges = sketches.sparkSession.range(1).select(F.explode(days).alias("first_day"))
    ranges = ranges.select("first_day", F.explode(F.filter(days, lambda day: day >= F.col("first_day"))).alias("last_day"))
    ranges = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = ranges.join(sketches, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("merchants").alias("merchants"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("merchants"), F.lit(0)).cast("long").alias("active_merchants"))


PAYMENT_SESSIONS_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, status, created_at, epoch_us(created_at) AS t FROM payments WHERE method = 'PIX'
), u AS (SELECT merchant_id, count(*) - 1 AS n, max(t) - min(t) AS span FROM p GROUP BY 1),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY merchant_id ORDER BY t, payment_id) AS pause FROM p),
s AS (
  SELECT g.*, sum(CASE WHEN pause IS NULL OR CAST(pause AS HUGEINT) * n > 3 * span THEN 1 ELSE 0 END)
    OVER (PARTITION BY merchant_id ORDER BY t, payment_id) AS session
  FROM g JOIN u USING (merchant_id)
)
SELECT merchant_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS payment_count,
       count(*) FILTER (status = 'FAIL') AS fail_count
FROM s GROUP BY merchant_id, session
"""

PAYMENT_VOLUME_CUBE_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, provider, method, amount, CAST(timezone('America/Sao_Paulo', created_at) AS DATE) AS day
  FROM payments WHERE status = 'PAID'
)
SELECT grouping(day) = 1 AS all_days, grouping(provider) = 1 AS all_providers, grouping(method) = 1 AS all_methods,
       day, provider, method, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
FROM p GROUP BY CUBE (day, provider, method)
"""
