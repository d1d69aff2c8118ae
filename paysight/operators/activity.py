"""Activity reports over the payment history: per day, hour, provider and merchant.

All of them read distinct payments (copies of a payment count once) and group
by low-cardinality keys with partial aggregation, so a hot merchant is
combined map-side before any shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_AS_OF, DEFAULT_TZ, day_start, instant, local_date, local_trunc, ts
from paysight.operators.common import (
    FAIL,
    FEE,
    PAID,
    PENDING,
    PIX,
    PIX_METHODS,
    PIXOUT,
    between,
    merchant_names,
    paid,
    ratio,
    unique_payments,
)

def _paid_sum(method: str | None = None):
    cond = F.col("status") == PAID
    if method is not None:
        cond = cond & (F.col("method") == method)
    return F.sum(F.when(cond, F.col("amount"))).cast("decimal(28,2)")


def merchant_daily_activity(payments: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per merchant and local day: counts, paid volumes by method, fee revenue and rates."""
    p = unique_payments(payments.select("payment_id", "merchant_id", "status", "method", "amount", "created_at"))
    per = p.groupBy("merchant_id", local_date("created_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("status") == PAID).alias("paid_count"),
        F.count_if(F.col("status") == FAIL).alias("fail_count"),
        _paid_sum(PIX).alias("pix_volume"),
        _paid_sum(PIXOUT).alias("pixout_volume"),
        _paid_sum(FEE).alias("fee_revenue"),
    )
    return per.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id",
        "day",
        "merchant",
        "payment_count",
        "paid_count",
        "fail_count",
        "pix_volume",
        "pixout_volume",
        "fee_revenue",
        ratio(F.col("paid_count"), F.col("payment_count")).alias("conversion_rate"),
        ratio(F.col("fail_count"), F.col("payment_count")).alias("failure_rate"),
    )


def provider_daily_health(payments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day, provider (as stored) and method: counts, rates and paid volume."""
    p = unique_payments(payments.select("payment_id", "status", "method", "provider", "amount", "created_at"))
    per = p.groupBy(local_date("created_at", tz).alias("day"), "provider", "method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("status") == PAID).alias("paid_count"),
        F.count_if(F.col("status") == FAIL).alias("fail_count"),
        _paid_sum().alias("paid_volume"),
    )
    return per.select(
        "day",
        "provider",
        "method",
        "payment_count",
        "paid_count",
        "fail_count",
        ratio(F.col("paid_count"), F.col("payment_count")).alias("conversion_rate"),
        ratio(F.col("fail_count"), F.col("payment_count")).alias("failure_rate"),
        "paid_volume",
    )


def hourly_payment_throughput(payments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Platform-wide payments per local hour and method: counts and paid volume."""
    p = unique_payments(payments.select("payment_id", "status", "method", "amount", "created_at"))
    return p.groupBy(local_trunc("hour", "created_at", tz).alias("hour"), "method").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("status") == PAID).alias("paid_count"),
        _paid_sum().alias("paid_volume"),
    )


def top_merchants_by_volume(
    payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, k: int = 10
) -> DataFrame:
    """The k merchants with the largest paid PIX volume received today, ranked 1..k.

    The top-k is taken with ``orderBy().limit(k)`` (a per-partition top-k and
    a final merge of k rows per partition); only those k rows are ranked.
    """
    p = unique_payments(
        payments.where(paid(PIX) & between("created_at", day_start(as_of, tz), as_of)).select(
            "payment_id", "merchant_id", "amount"
        )
    )
    volumes = (
        p.groupBy("merchant_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("volume"))
        .where(F.col("volume").isNotNull())
        .join(merchant_names(merchants), "merchant_id")
    )
    top = volumes.orderBy(F.desc("volume"), F.asc("merchant_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("volume"), F.asc("merchant_id"))).cast("int")
    return top.select(rank.alias("rank"), "merchant_id", "merchant", "volume")


def pix_peak_minute(payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per merchant, today's busiest local minute of paid PIX/PIXOUT payments (earliest on ties)."""
    p = unique_payments(
        payments.where(paid(PIX_METHODS) & between("created_at", day_start(as_of, tz), as_of)).select(
            "payment_id", "merchant_id", "created_at"
        )
    )
    per_minute = p.groupBy("merchant_id", local_trunc("minute", "created_at", tz).alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )
    peaks = per_minute.groupBy("merchant_id").agg(
        F.max("n").alias("peak_count"),
        F.min_by("minute", F.struct((-F.col("n")).alias("neg_n"), F.col("minute"))).alias("peak_minute"),
    )
    return peaks.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", "peak_count", "peak_minute"
    )


def fee_take_rate(payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per merchant, today's fee revenue relative to its paid incoming PIX volume."""
    p = unique_payments(
        payments.where(paid([FEE, PIX]) & between("created_at", day_start(as_of, tz), as_of)).select(
            "payment_id", "merchant_id", "method", "amount"
        )
    )
    per = p.groupBy("merchant_id").agg(
        F.sum(F.when(F.col("method") == FEE, F.col("amount"))).cast("decimal(28,2)").alias("fee_revenue"),
        F.sum(F.when(F.col("method") == PIX, F.col("amount"))).cast("decimal(28,2)").alias("pix_volume"),
    )
    take = F.when(
        F.col("fee_revenue").isNotNull() & F.col("pix_volume").isNotNull() & (F.col("pix_volume") != 0),
        F.col("fee_revenue").cast("double") / F.col("pix_volume").cast("double"),
    )
    return per.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", "fee_revenue", "pix_volume", take.alias("take_rate")
    )


def merchant_net_flow_daily(
    payments: DataFrame, adjustments: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per merchant and local day: PIX in, withdrawals out (by settlement day), fees, adjustments, net.

    Payments and adjustments are stacked as (merchant, day, kind, amount)
    movements and summed in one aggregation; known merchants are kept with a
    semi join, which needs no merchant columns.
    """
    p = unique_payments(
        payments.where(paid([PIX, PIXOUT, FEE])).select(
            "payment_id", "merchant_id", "method", "amount", "created_at", "finalized_at"
        )
    )
    moves = p.select(
        "merchant_id",
        F.when(F.col("method") == PIXOUT, local_date("finalized_at", tz))
        .otherwise(local_date("created_at", tz))
        .alias("day"),
        F.col("method").alias("kind"),
        "amount",
    ).where(F.col("day").isNotNull())
    adj = adjustments.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", local_date("created_at", tz).alias("day"), F.lit("ADJ").alias("kind"), "amount"
    )

    def part(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    flows = (
        moves.unionByName(adj)
        .groupBy("merchant_id", "day")
        .agg(
            part(PIX).alias("pix_in"),
            part(PIXOUT).alias("pix_out"),
            part(FEE).alias("fees"),
            part("ADJ").alias("adjustments"),
        )
        .join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    )
    net = (F.col("pix_in") - F.col("pix_out") - F.col("fees") + F.col("adjustments")).cast("decimal(30,2)")
    return flows.select("merchant_id", "day", "pix_in", "pix_out", "fees", "adjustments", net.alias("net"))


def monthly_fee_revenue_history(payments: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Fee revenue per merchant for every local month of the history."""
    p = unique_payments(payments.where(paid(FEE)).select("payment_id", "merchant_id", "amount", "created_at"))
    per = p.groupBy("merchant_id", F.trunc(local_date("created_at", tz), "month").alias("month")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("monthly_revenue")
    )
    return per.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "month", "merchant", "monthly_revenue"
    )


AGE_BUCKETS = (("<1h", timedelta(hours=1)), ("1h-24h", timedelta(hours=24)), ("1d-7d", timedelta(days=7)))


def pending_payment_aging(payments: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Payments still PENDING at as_of, by age bucket and method: count and amount."""
    end = instant(as_of)
    p = unique_payments(
        payments.where((F.col("status") == PENDING) & (F.col("created_at") <= ts(end))).select(
            "payment_id", "method", "amount", "created_at"
        )
    )
    age = F.lit(int(end.timestamp() * 1_000_000)) - F.unix_micros("created_at")
    bucket = F.lit(">=7d")
    for label, limit in reversed(AGE_BUCKETS):
        bucket = F.when(age < F.lit(int(limit.total_seconds() * 1_000_000)), F.lit(label)).otherwise(bucket)
    return p.groupBy(bucket.alias("age_bucket"), "method").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(28,2)").alias("amount")
    )


def approx_active_merchants_hourly(payments: DataFrame, tz: str = DEFAULT_TZ, rsd: float = 0.01) -> DataFrame:
    """Per local hour with paid payments: exact payment count and estimated distinct merchants.

    Distinct merchants come from a HyperLogLog++ sketch (relative standard
    deviation ``rsd``), merged across partitions instead of shuffling ids.
    """
    p = unique_payments(payments.where(paid()).select("payment_id", "merchant_id", "created_at"))
    return p.groupBy(local_trunc("hour", "created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("merchant_id", rsd).alias("active_merchants"),
    )


_DP = "(SELECT DISTINCT * FROM payments)"
_LOCAL = "timezone('America/Sao_Paulo', {})"

MERCHANT_DAILY_ACTIVITY_SQL = f"""
SELECT p.merchant_id, CAST({_LOCAL.format('created_at')} AS DATE) AS day, m.merchant,
  CAST(count(*) AS BIGINT) AS payment_count,
  CAST(count(*) FILTER (WHERE status = 'PAID') AS BIGINT) AS paid_count,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS fail_count,
  CAST(sum(amount) FILTER (WHERE status = 'PAID' AND method = 'PIX') AS DECIMAL(28,2)) AS pix_volume,
  CAST(sum(amount) FILTER (WHERE status = 'PAID' AND method = 'PIXOUT') AS DECIMAL(28,2)) AS pixout_volume,
  CAST(sum(amount) FILTER (WHERE status = 'PAID' AND method = 'FEE') AS DECIMAL(28,2)) AS fee_revenue,
  CAST(count(*) FILTER (WHERE status = 'PAID') AS DOUBLE) / count(*) AS conversion_rate,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS DOUBLE) / count(*) AS failure_rate
FROM {_DP} p JOIN merchants m ON m.merchant_id = p.merchant_id
GROUP BY 1, 2, 3
"""

PROVIDER_DAILY_HEALTH_SQL = f"""
SELECT CAST({_LOCAL.format('created_at')} AS DATE) AS day, provider, method,
  CAST(count(*) AS BIGINT) AS payment_count,
  CAST(count(*) FILTER (WHERE status = 'PAID') AS BIGINT) AS paid_count,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS fail_count,
  CAST(count(*) FILTER (WHERE status = 'PAID') AS DOUBLE) / count(*) AS conversion_rate,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS DOUBLE) / count(*) AS failure_rate,
  CAST(sum(amount) FILTER (WHERE status = 'PAID') AS DECIMAL(28,2)) AS paid_volume
FROM {_DP} p
GROUP BY 1, 2, 3
"""

HOURLY_PAYMENT_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', {_LOCAL.format('created_at')}) AS hour, method,
  CAST(count(*) AS BIGINT) AS payment_count,
  CAST(count(*) FILTER (WHERE status = 'PAID') AS BIGINT) AS paid_count,
  CAST(sum(amount) FILTER (WHERE status = 'PAID') AS DECIMAL(28,2)) AS paid_volume
FROM {_DP} p
GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_VOLUME_SQL = f"""
WITH v AS (
  SELECT p.merchant_id, m.merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
  FROM {_DP} p JOIN merchants m ON m.merchant_id = p.merchant_id
  WHERE status = 'PAID' AND method = 'PIX'
    AND created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1, 2
  HAVING sum(amount) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, merchant_id) AS INTEGER) AS rank, merchant_id, merchant, volume
FROM v
QUALIFY rank <= 10
"""

PIX_PEAK_MINUTE_SQL = f"""
WITH c AS (
  SELECT merchant_id, date_trunc('minute', {_LOCAL.format('created_at')}) AS minute, count(*) AS n
  FROM {_DP} p
  WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
    AND created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, minute) AS rn FROM c
)
SELECT r.merchant_id, m.merchant, CAST(n AS BIGINT) AS peak_count, minute AS peak_minute
FROM r JOIN merchants m ON m.merchant_id = r.merchant_id
WHERE rn = 1
"""

FEE_TAKE_RATE_SQL = f"""
WITH s AS (
  SELECT merchant_id,
    CAST(sum(amount) FILTER (WHERE method = 'FEE') AS DECIMAL(28,2)) AS fee_revenue,
    CAST(sum(amount) FILTER (WHERE method = 'PIX') AS DECIMAL(28,2)) AS pix_volume
  FROM {_DP} p
  WHERE status = 'PAID' AND method IN ('FEE', 'PIX')
    AND created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1
)
SELECT s.merchant_id, m.merchant, fee_revenue, pix_volume,
  CASE WHEN pix_volume <> 0 THEN CAST(fee_revenue AS DOUBLE) / CAST(pix_volume AS DOUBLE) END AS take_rate
FROM s JOIN merchants m ON m.merchant_id = s.merchant_id
"""

MERCHANT_NET_FLOW_DAILY_SQL = f"""
WITH mv AS (
  SELECT merchant_id,
    CAST(CASE WHEN method = 'PIXOUT' THEN {_LOCAL.format('finalized_at')} ELSE {_LOCAL.format('created_at')} END AS DATE) AS day,
    method AS kind, amount
  FROM {_DP} p WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
  UNION ALL
  SELECT merchant_id, CAST({_LOCAL.format('created_at')} AS DATE), 'ADJ', amount
  FROM adjustments WHERE merchant_id IS NOT NULL
), s AS (
  SELECT merchant_id, day,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'PIX'), 0) AS DECIMAL(28,2)) AS pix_in,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'PIXOUT'), 0) AS DECIMAL(28,2)) AS pix_out,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'FEE'), 0) AS DECIMAL(28,2)) AS fees,
    CAST(coalesce(sum(amount) FILTER (WHERE kind = 'ADJ'), 0) AS DECIMAL(28,2)) AS adjustments
  FROM mv WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT merchant_id, day, pix_in, pix_out, fees, adjustments,
       CAST(pix_in - pix_out - fees + adjustments AS DECIMAL(30,2)) AS net
FROM s WHERE merchant_id IN (SELECT merchant_id FROM merchants)
"""

MONTHLY_FEE_REVENUE_HISTORY_SQL = f"""
SELECT p.merchant_id, CAST(date_trunc('month', {_LOCAL.format('created_at')}) AS DATE) AS month, m.merchant,
       CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_revenue
FROM {_DP} p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE status = 'PAID' AND method = 'FEE'
GROUP BY 1, 2, 3
"""

PENDING_PAYMENT_AGING_SQL = f"""
WITH a AS (
  SELECT method, amount,
    epoch_us(TIMESTAMPTZ '2024-02-14 20:30:00+00') - epoch_us(created_at) AS age
  FROM {_DP} p
  WHERE status = 'PENDING' AND created_at <= TIMESTAMPTZ '2024-02-14 20:30:00+00'
)
SELECT CASE WHEN age < 3600000000 THEN '<1h' WHEN age < 86400000000 THEN '1h-24h'
            WHEN age < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS age_bucket,
       method, CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM a GROUP BY 1, 2
"""


def provider_settlement_latency(payments: DataFrame, tz: str = DEFAULT_TZ, accuracy: int = 10000) -> DataFrame:
    """Per local day (of creation), provider and method: how long paid payments took to settle.

    Counts PAID payments with a settlement time at or after creation; the
    mean is exact, the median and 95th percentile come from mergeable
    quantile sketches, so a busy provider is summarised map-side.
    """
    p = unique_payments(
        payments.where(paid() & F.col("finalized_at").isNotNull() & (F.col("finalized_at") >= F.col("created_at")))
        .select("payment_id", "provider", "method", "created_at", "finalized_at")
    )
    latency = (F.unix_micros("finalized_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    per = p.groupBy(local_date("created_at", tz).alias("day"), "provider", "method").agg(
        F.count(F.lit(1)).alias("settled"),
        F.avg(latency).alias("mean_latency_s"),
        F.percentile_approx(latency, [0.5, 0.95], accuracy).alias("q"),
    )
    return per.select(
        "day", "provider", "method", "settled", "mean_latency_s",
        F.col("q")[0].alias("p50_latency_s"), F.col("q")[1].alias("p95_latency_s"),
    )
