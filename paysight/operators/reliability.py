"""How reliably providers and methods bring payments to an end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import ts
from paysight.operators.common import FAIL, PAID, PENDING, unique_payments
from paysight.operators.scans import running, time_chunk

HISTORY_END = "2024-02-15 03:00:00"
HOURS = (1, 2, 4, 8, 12, 24, 48, 72)


def provider_outages(payments: DataFrame, alarm: int = 16, rise: int = 4) -> DataFrame:
    """Phases in which more than one payment in ``rise + 1`` failed at a provider.

    A score rises by ``rise`` with each failure and falls by 1 with each success, never below 0. That is
    the sum of all steps less the smallest such sum so far, and a phase begins after the last place where both
    were equal. It counts if the score reaches ``alarm``, and ends where the score is highest first.
    """
    rows = payments.where(F.col("status").isin(PAID, FAIL)).select("payment_id", "provider", "status", "created_at")
    failed = (F.col("status") == FAIL).cast("long")
    rows = unique_payments(rows).select(
        "payment_id", "provider", "created_at", failed.alias("failed"),
        F.coalesce(F.concat(F.lit("="), "provider"), F.lit("")).alias("group"), time_chunk("created_at").alias("chunk"),
    )
    order = ["created_at", "payment_id"]
    rows = running(rows, "group", order, fails=("sum", "failed"), place=("sum", F.lit(1)))
    rows = rows.withColumn("level", F.col("fails") * rise - (F.col("place") - F.col("fails")))
    rows = running(rows, "group", order, low=("min", F.struct("level", (-F.col("place")).alias("place"))))
    # Before the first payment the sum is 0.
    start = F.struct(F.lit(0).cast("long").alias("level"), F.lit(0).cast("long").alias("place"))
    rows = rows.withColumn("low", F.least("low", start)).withColumn("score", F.col("level") - F.col("low.level"))
    phases = rows.where("score > 0").groupBy("group", "low.place").agg(
        F.any_value("provider").alias("provider"),
        F.min(F.struct("place", "payment_id", "created_at", "fails")).alias("first"),
        F.min(F.when(F.col("score") >= alarm, F.struct("place", "created_at"))).alias("alarmed"),
        F.max(F.struct("score", (-F.col("place")).alias("before"), "created_at", "fails")).alias("peak"),
    )
    return phases.where("alarmed IS NOT NULL").select(
        "provider",
        F.col("first.payment_id").alias("first_payment_id"),
        F.col("first.created_at").alias("began_at"),
        F.col("alarmed.created_at").alias("alarmed_at"),
        F.col("peak.created_at").alias("ended_at"),
        (-F.col("peak.before") - F.col("first.place") + 1).alias("payment_count"),
        (F.col("peak.fails") - F.col("first.fails") + 1).alias("fail_count"),
        F.col("peak.score").alias("peak_score"),
    )


def duration_chunk(micros: str) -> Column:
    """The stretch that a duration falls into, a thousandth of a doubling: most payments settle within minutes, so it is narrow there."""
    return F.floor(F.log2(F.col(micros) + 1) * 1000)


def settlement_survival(payments: DataFrame, as_of=HISTORY_END, hours=HOURS) -> DataFrame:
    """Share of payments settled within some hours, per method, by the product-limit estimate.

    Open payments count for as long as they were watched. Payments are summed up by their exact time first.
    """
    paid = (F.col("status") == PAID) & (F.col("finalized_at") >= F.col("created_at"))
    rows = payments.where(F.col("created_at") <= ts(as_of)).where((F.col("status") == PENDING) | paid)
    rows = unique_payments(rows.select("payment_id", "method", "status", "created_at", "finalized_at"))
    settled = (F.col("status") == PAID) & (F.col("finalized_at") <= ts(as_of))
    until = F.when(settled, F.col("finalized_at")).otherwise(ts(as_of))
    times = rows.select("method", settled.cast("long").alias("settled"), (F.unix_micros(until) - F.unix_micros("created_at")).alias("time"))
    times = times.groupBy("method", "time").agg(F.sum("settled").alias("settled"), F.count("*").alias("count"))
    times = times.withColumn("chunk", duration_chunk("time"))
    times = running(times, "method", ["time"], ended=("sum", "count"))
    total = times.groupBy("method").agg(F.max("ended").alias("total"))
    watched = F.col("total") - F.col("ended") + F.col("count")
    times = times.join(total, "method").withColumn("left", 1 - F.col("settled") / watched)
    grid = times.select("method", "time", "count", "left", F.explode(F.array(*map(F.lit, hours))).alias("hours"))
    over = F.col("time") > F.col("hours").cast("long") * 3_600_000_000
    found = grid.groupBy("method", "hours").agg(
        F.sum(F.when(over, F.col("count")).otherwise(0)).alias("open_count"),
        F.sum(F.when(~over & (F.col("left") > 0), F.log("left"))).alias("log"),
        F.coalesce(F.bool_or(F.when(~over, F.col("left") <= 0)), F.lit(False)).alias("none_left"),
    )
    share = F.when(F.col("none_left"), 1.0).otherwise(1 - F.exp(F.coalesce("log", F.lit(0.0))))
    return found.select("method", "hours", "open_count", share.alias("settled_share"))


PROVIDER_OUTAGES_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, provider, created_at, status = 'FAIL' AS failed FROM payments WHERE status IN ('PAID', 'FAIL')
), s AS (
  SELECT *, row_number() OVER w AS n, sum(CASE WHEN failed THEN 4 ELSE -1 END) OVER w AS level FROM p
  WINDOW w AS (PARTITION BY provider ORDER BY created_at, payment_id)
), c AS (
  SELECT *, level - least(0, min(level) OVER (PARTITION BY provider ORDER BY n)) AS score FROM s
), g AS (
  SELECT *, count(*) FILTER (score = 0) OVER (PARTITION BY provider ORDER BY n) AS phase FROM c
), k AS (
  SELECT *, max(score) OVER (PARTITION BY provider, phase) AS peak FROM g WHERE score > 0
), e AS (
  SELECT *, min(n) FILTER (score = peak) OVER (PARTITION BY provider, phase) AS last FROM k WHERE peak >= 16
)
SELECT provider, arg_min(payment_id, n) AS first_payment_id, min(created_at) AS began_at,
       min(created_at) FILTER (score >= 16) AS alarmed_at, max(created_at) AS ended_at, count(*) AS payment_count,
       count(*) FILTER (failed) AS fail_count, CAST(max(peak) AS BIGINT) AS peak_score
FROM e WHERE n <= last GROUP BY provider, phase
"""

SETTLEMENT_SURVIVAL_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, method, status = 'PAID' AND finalized_at <= TIMESTAMPTZ '2024-02-15 03:00:00+00' AS settled,
         epoch_us(CASE WHEN status = 'PAID' AND finalized_at <= TIMESTAMPTZ '2024-02-15 03:00:00+00' THEN finalized_at
                       ELSE TIMESTAMPTZ '2024-02-15 03:00:00+00' END) - epoch_us(created_at) AS t
  FROM payments
  WHERE created_at <= TIMESTAMPTZ '2024-02-15 03:00:00+00'
    AND (status = 'PENDING' OR status = 'PAID' AND finalized_at >= created_at)
), g AS (SELECT method, t, count(*) FILTER (settled) AS d, count(*) AS c FROM p GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY method ORDER BY t DESC) AS n FROM g),
h AS (SELECT unnest([1, 2, 4, 8, 12, 24, 48, 72]) AS hours)
SELECT method, hours, CAST(coalesce(sum(c) FILTER (t > hours * 3600000000), 0) AS BIGINT) AS open_count,
       1 - coalesce(product(1 - d / n) FILTER (t <= hours * 3600000000), 1) AS settled_share
FROM r, h GROUP BY method, hours
"""
