"""Withdrawal reports: PAID PIXOUT payments dated by ``finalized_at``.

Withdrawals settle hours or days after creation, so every report here filters
and buckets on ``finalized_at`` and never shares a ``created_at`` filter with
the other payment reports. Ranges are closed at both ends.

The 30-day baseline re-sums withdrawals into local hour, half-day and day
buckets; only buckets with a withdrawal exist, and partial first and last
buckets count as whole ones. All three grains come out of one pass: each
withdrawal is expanded into its three (grain, bucket) keys before the partial
aggregation, so the expansion never crosses a shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.time import (
    DEFAULT_AS_OF,
    DEFAULT_TZ,
    end_of_local_day,
    instant,
    local_date,
    half_day_wall,
    local_days,
    local_trunc,
    local_wall,
    trunc_wall,
    ts,
)
from paysight.operators.common import PIXOUT, merchant_names, paid, ratio, unique_payments, withdrawals

THIRTY_DAYS = timedelta(days=30)
GRAINS = ("1h", "12h", "1d")
BASELINE_MEASURES = [
    f"{stat}_{grain}_{measure}"
    for grain in GRAINS
    for stat, measure in (("mean", "volume"), ("std", "volume"), ("mean", "count"), ("std", "count"))
]
RECENT_MEASURES = ["withdrawn_1h", "withdrawn_12h", "withdrawn_24h"]


def hourly_withdrawals(
    payments: DataFrame,
    merchants: DataFrame,
    start=None,
    end=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Paid withdrawals finalized in [start, end] per merchant and local hour.

    ``start`` defaults to 30 days before ``end``.
    """
    start = instant(end) - THIRTY_DAYS if start is None else start
    per_hour = (
        withdrawals(payments, start, end, columns=("payment_id", "merchant_id", "method", "amount", "finalized_at"))
        .groupBy("merchant_id", local_trunc("hour", "finalized_at", tz).alias("hour"), "method")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("volume"))
    )
    return per_hour.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "hour", "merchant", "method", "payment_count",
        F.col("volume").cast("decimal(28,2)").alias("volume"),
    )


def withdrawal_stats(
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    lookback=THIRTY_DAYS,
    distinct: bool = True,
) -> DataFrame:
    """Per merchant_id: the twelve baseline measures and the three trailing sums.

    One aggregation tree serves both reports: trailing 1/12/24 h sums are
    carried on the hour-grain buckets, where each withdrawal appears once.
    ``distinct=False`` accepts payments that are already one row per payment.
    """
    end = instant(as_of)
    w = withdrawals(
        payments, end - lookback, end, distinct=distinct, columns=("payment_id", "merchant_id", "amount", "finalized_at")
    )
    # The zone conversion runs once per row; the three bucket keys derive from it.
    keys = F.array(
        F.struct(F.lit("1h").alias("grain"), trunc_wall("hour", "wall").alias("bucket")),
        F.struct(F.lit("12h").alias("grain"), half_day_wall("wall").alias("bucket")),
        F.struct(F.lit("1d").alias("grain"), trunc_wall("day", "wall").alias("bucket")),
    )
    recent = {
        "r1": end - timedelta(hours=1),
        "r12": end - timedelta(hours=12),
        "r24": end - timedelta(hours=24),
    }
    buckets = (
        w.select("merchant_id", "amount", "finalized_at", local_wall("finalized_at", tz).alias("wall"))
        .select("merchant_id", "amount", "finalized_at", F.explode(keys).alias("k"))
        .groupBy("merchant_id", F.col("k.grain").alias("grain"), F.col("k.bucket").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("v"),
            *[
                F.sum(F.when(F.col("finalized_at") >= ts(bound), F.col("amount"))).alias(name)
                for name, bound in recent.items()
            ],
        )
    )
    measures = []
    for g in GRAINS:
        on = F.col("grain") == g
        v = F.when(on, F.col("v"))
        n = F.when(on, F.col("n"))
        measures += [
            ratio(F.sum(v), F.count(v)).alias(f"mean_{g}_volume"),
            F.stddev_samp(v.cast("double")).alias(f"std_{g}_volume"),
            ratio(F.sum(n), F.count(n)).alias(f"mean_{g}_count"),
            F.stddev_samp(n.cast("double")).alias(f"std_{g}_count"),
        ]
    hour_grain = F.col("grain") == "1h"
    measures += [
        F.sum(F.when(hour_grain, F.col(src))).cast("decimal(28,2)").alias(name)
        for src, name in zip(recent, RECENT_MEASURES)
    ]
    return buckets.groupBy("merchant_id").agg(*measures)


def withdrawal_baseline(payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean and sample deviation of withdrawn volume and count per local hour, half-day and day."""
    stats = withdrawal_stats(payments, as_of, tz).select("merchant_id", *BASELINE_MEASURES)
    return stats.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", *BASELINE_MEASURES
    )


def recent_withdrawals(payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Withdrawn volume per merchant over the last 1, 12 and 24 hours; an empty window is null."""
    end = instant(as_of)
    sums = (
        withdrawals(payments, end - timedelta(hours=24), end, columns=("payment_id", "merchant_id", "amount", "finalized_at"))
        .groupBy("merchant_id")
        .agg(
            *[
                F.sum(F.when(F.col("finalized_at") >= ts(end - timedelta(hours=h)), F.col("amount")))
                .cast("decimal(28,2)")
                .alias(name)
                for h, name in ((1, "withdrawn_1h"), (12, "withdrawn_12h"), (24, "withdrawn_24h"))
            ]
        )
    )
    return sums.join(merchant_names(merchants), "merchant_id").select("merchant_id", "merchant", *RECENT_MEASURES)


def withdrawal_anomaly_alerts(
    payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, k: float = 3.0
) -> DataFrame:
    """Merchants whose last-hour withdrawals exceed their hourly baseline by more than k deviations."""
    stats = withdrawal_stats(payments, as_of, tz)
    w1 = F.col("withdrawn_1h").cast("double")
    alerts = stats.where(
        F.col("withdrawn_1h").isNotNull()
        & F.col("mean_1h_volume").isNotNull()
        & (F.col("std_1h_volume") > 0)
        & (w1 > F.col("mean_1h_volume") + F.lit(float(k)) * F.col("std_1h_volume"))
    ).select(
        "merchant_id",
        "withdrawn_1h",
        "mean_1h_volume",
        "std_1h_volume",
        ((w1 - F.col("mean_1h_volume")) / F.col("std_1h_volume")).alias("z_score"),
    )
    return alerts.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", "withdrawn_1h", "mean_1h_volume", "std_1h_volume", "z_score"
    )


def hourly_withdrawal_levels(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Withdrawn volume of every merchant and UTC hour, against its hours of the 30 days before.

    The hour itself isn't part of what is usual, or a merchant with few of them could never stand out. Hours without a withdrawal don't count. The running mean and deviation see one row for each
    merchant and hour, however many withdrawals it had.
    """
    rows = payments.where(paid(PIXOUT) & F.col("finalized_at").isNotNull())
    rows = unique_payments(rows.select("payment_id", "merchant_id", "amount", "finalized_at"))
    hours = rows.groupBy("merchant_id", F.floor(F.unix_seconds("finalized_at") / 3600).alias("h"))
    hours = hours.agg(F.sum("amount").cast("decimal(28,2)").alias("volume"))
    month = Window.partitionBy("merchant_id").orderBy("h").rangeBetween(-30 * 24, -1)
    volume = F.col("volume").cast("double")
    levels = hours.select(
        "merchant_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
        "volume",
        F.avg(volume).over(month).alias("mean_1h_volume"),
        F.stddev_samp(volume).over(month).alias("std_1h_volume"),
    )
    return levels.join(merchant_names(merchants), "merchant_id")


def withdrawal_settlement_latency(
    payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, accuracy: int = 10000
) -> DataFrame:
    """Creation-to-settlement time of the last 30 days' withdrawals: count, mean, ~p50, ~p95.

    Quantiles come from mergeable sketches (``percentile_approx``), so a hot
    merchant is summarised map-side instead of being sorted in one task.
    """
    end = instant(as_of)
    latency = (
        (F.unix_micros("finalized_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    )
    per = (
        withdrawals(payments, end - THIRTY_DAYS, end, columns=("payment_id", "merchant_id", "created_at", "finalized_at"))
        .where(F.col("finalized_at") >= F.col("created_at"))
        .select("merchant_id", latency.alias("s"))
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("withdrawals"),
            F.avg("s").alias("mean_latency_s"),
            F.percentile_approx("s", [0.5, 0.95], accuracy).alias("q"),
        )
    )
    return per.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", "withdrawals", "mean_latency_s",
        F.col("q")[0].alias("p50_latency_s"), F.col("q")[1].alias("p95_latency_s"),
    )


def approx_withdrawal_quantiles(
    payments: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the last 30 days' withdrawal amounts."""
    end = instant(as_of)
    per = (
        withdrawals(payments, end - THIRTY_DAYS, end, columns=("payment_id", "merchant_id", "amount"))
        .where(F.col("amount").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("withdrawals"),
            F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return per.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", "withdrawals",
        F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p90_amount"), F.col("q")[2].alias("p99_amount"),
    )


def withdrawal_baseline_daily(
    payments: DataFrame,
    merchants: DataFrame,
    tz: str = DEFAULT_TZ,
    days: list[date] | None = None,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 2, 14),
) -> DataFrame:
    """The 30-day daily withdrawal baseline replayed at the end of every local day.

    For snapshot day d the window is [end(d) - 30 days, end(d)]. Whole local
    days inside the window are aggregated once per (merchant, day) and fanned
    out to the snapshots that contain them (at most 32 each); the partial first
    day of every window is computed from the withdrawals that fall inside it,
    found by an equi-join on that day. The snapshot grid has one row per
    requested day, so its size is bounded by the request.
    """
    spark = payments.sparkSession
    days = sorted(days or local_days(first, last))
    grid_rows = []
    for d in days:
        end = end_of_local_day(d, tz)
        start = end - THIRTY_DAYS
        grid_rows.append((d, start, end))
    grid = spark.createDataFrame(grid_rows, "snap_day date, snap_start timestamp, snap_end timestamp")
    lo = min(r[1] for r in grid_rows)
    hi = max(r[2] for r in grid_rows)
    w = withdrawals(payments, lo, hi, columns=("payment_id", "merchant_id", "amount", "finalized_at")).select(
        "merchant_id", "amount", "finalized_at", local_date("finalized_at", tz).alias("day")
    )
    grid_b = F.broadcast(
        grid.select("snap_day", "snap_start", "snap_end", local_date("snap_start", tz).alias("first_day"))
    )
    # Whole days strictly after the window's first day, up to the snapshot day.
    full = w.groupBy("merchant_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    fanned = full.select(
        "merchant_id", "day", "n", "v", F.explode(F.sequence(F.col("day"), F.date_add("day", 32))).alias("snap_day")
    ).join(grid_b, "snap_day").where((F.col("day") > F.col("first_day")) & (F.col("day") <= F.col("snap_day")))
    # The partial first day of each window.
    partial = (
        w.join(grid_b, w["day"] == grid_b["first_day"])
        .where((F.col("finalized_at") >= F.col("snap_start")) & (F.col("finalized_at") <= F.col("snap_end")))
        .groupBy("merchant_id", "snap_day", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    buckets = fanned.select("merchant_id", "snap_day", "day", "n", "v").unionByName(partial)
    stats = buckets.groupBy("merchant_id", "snap_day").agg(
        ratio(F.sum("v"), F.count("v")).alias("mean_1d_volume"),
        F.stddev_samp(F.col("v").cast("double")).alias("std_1d_volume"),
        ratio(F.sum("n"), F.count("n")).alias("mean_1d_count"),
        F.stddev_samp(F.col("n").cast("double")).alias("std_1d_count"),
        F.count(F.lit(1)).alias("active_days"),
    )
    return stats.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id",
        F.col("snap_day").alias("day"),
        "merchant",
        "mean_1d_volume",
        "std_1d_volume",
        "mean_1d_count",
        "std_1d_count",
        "active_days",
    )


_WITHDRAWALS_30D = """
  SELECT DISTINCT payment_id, merchant_id, method, amount, created_at, finalized_at
  FROM payments
  WHERE status = 'PAID' AND method = 'PIXOUT'
    AND finalized_at BETWEEN TIMESTAMPTZ '2024-01-15 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
"""

HOURLY_WITHDRAWALS_SQL = f"""
WITH w AS ({_WITHDRAWALS_30D})
SELECT w.merchant_id, date_trunc('hour', timezone('America/Sao_Paulo', w.finalized_at)) AS hour,
       m.merchant, w.method, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(w.amount) AS DECIMAL(28,2)) AS volume
FROM w JOIN merchants m ON m.merchant_id = w.merchant_id
GROUP BY 1, 2, 3, 4
"""

WITHDRAWAL_BASELINE_SQL = f"""
WITH w AS ({_WITHDRAWALS_30D}),
h AS (
  SELECT merchant_id, date_trunc('hour', timezone('America/Sao_Paulo', finalized_at)) AS hour,
         count(*) AS n, sum(amount) AS v
  FROM w GROUP BY 1, 2
),
b AS (
  SELECT merchant_id, '1h' AS grain, hour AS bucket, sum(n) AS n, sum(v) AS v FROM h GROUP BY 1, 2, 3
  UNION ALL
  SELECT merchant_id, '12h', date_trunc('day', hour) + CASE WHEN hour(hour) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END,
         sum(n), sum(v) FROM h GROUP BY 1, 2, 3
  UNION ALL
  SELECT merchant_id, '1d', date_trunc('day', hour), sum(n), sum(v) FROM h GROUP BY 1, 2, 3
),
s AS (
  SELECT merchant_id,
    CAST(sum(v) FILTER (WHERE grain = '1h') AS DOUBLE) / count(v) FILTER (WHERE grain = '1h') AS mean_1h_volume,
    stddev_samp(CAST(v AS DOUBLE)) FILTER (WHERE grain = '1h') AS std_1h_volume,
    CAST(sum(n) FILTER (WHERE grain = '1h') AS DOUBLE) / count(n) FILTER (WHERE grain = '1h') AS mean_1h_count,
    stddev_samp(CAST(n AS DOUBLE)) FILTER (WHERE grain = '1h') AS std_1h_count,
    CAST(sum(v) FILTER (WHERE grain = '12h') AS DOUBLE) / count(v) FILTER (WHERE grain = '12h') AS mean_12h_volume,
    stddev_samp(CAST(v AS DOUBLE)) FILTER (WHERE grain = '12h') AS std_12h_volume,
    CAST(sum(n) FILTER (WHERE grain = '12h') AS DOUBLE) / count(n) FILTER (WHERE grain = '12h') AS mean_12h_count,
    stddev_samp(CAST(n AS DOUBLE)) FILTER (WHERE grain = '12h') AS std_12h_count,
    CAST(sum(v) FILTER (WHERE grain = '1d') AS DOUBLE) / count(v) FILTER (WHERE grain = '1d') AS mean_1d_volume,
    stddev_samp(CAST(v AS DOUBLE)) FILTER (WHERE grain = '1d') AS std_1d_volume,
    CAST(sum(n) FILTER (WHERE grain = '1d') AS DOUBLE) / count(n) FILTER (WHERE grain = '1d') AS mean_1d_count,
    stddev_samp(CAST(n AS DOUBLE)) FILTER (WHERE grain = '1d') AS std_1d_count
  FROM b GROUP BY merchant_id
)
SELECT s.merchant_id, m.merchant, mean_1h_volume, std_1h_volume, mean_1h_count, std_1h_count,
       mean_12h_volume, std_12h_volume, mean_12h_count, std_12h_count,
       mean_1d_volume, std_1d_volume, mean_1d_count, std_1d_count
FROM s JOIN merchants m ON m.merchant_id = s.merchant_id
"""

RECENT_WITHDRAWALS_SQL = """
WITH w AS (
  SELECT DISTINCT payment_id, merchant_id, amount, finalized_at
  FROM payments
  WHERE status = 'PAID' AND method = 'PIXOUT'
    AND finalized_at BETWEEN TIMESTAMPTZ '2024-02-13 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
)
SELECT w.merchant_id, m.merchant,
  CAST(sum(amount) FILTER (WHERE finalized_at >= TIMESTAMPTZ '2024-02-14 19:30:00+00') AS DECIMAL(28,2)) AS withdrawn_1h,
  CAST(sum(amount) FILTER (WHERE finalized_at >= TIMESTAMPTZ '2024-02-14 08:30:00+00') AS DECIMAL(28,2)) AS withdrawn_12h,
  CAST(sum(amount) AS DECIMAL(28,2)) AS withdrawn_24h
FROM w JOIN merchants m ON m.merchant_id = w.merchant_id
GROUP BY 1, 2
"""

WITHDRAWAL_ANOMALY_ALERTS_SQL = f"""
WITH base AS ({WITHDRAWAL_BASELINE_SQL}), rec AS ({RECENT_WITHDRAWALS_SQL})
SELECT rec.merchant_id, rec.merchant, rec.withdrawn_1h, base.mean_1h_volume, base.std_1h_volume,
       (CAST(rec.withdrawn_1h AS DOUBLE) - base.mean_1h_volume) / base.std_1h_volume AS z_score
FROM rec JOIN base ON base.merchant_id = rec.merchant_id
WHERE rec.withdrawn_1h IS NOT NULL AND base.mean_1h_volume IS NOT NULL AND base.std_1h_volume > 0
  AND CAST(rec.withdrawn_1h AS DOUBLE) > base.mean_1h_volume + 3 * base.std_1h_volume
"""

WITHDRAWAL_BASELINE_DAILY_SQL = """
WITH snaps AS (
  SELECT CAST(d AS DATE) AS snap_day,
         timezone('America/Sao_Paulo', CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) - INTERVAL 1 MICROSECOND AS snap_end
  FROM generate_series(DATE '2024-01-01', DATE '2024-02-14', INTERVAL 1 DAY) t(d)
), w AS (
  SELECT DISTINCT payment_id, merchant_id, amount, finalized_at
  FROM payments WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at IS NOT NULL
), b AS (
  SELECT s.snap_day, w.merchant_id, CAST(timezone('America/Sao_Paulo', w.finalized_at) AS DATE) AS bucket,
         count(*) AS n, sum(w.amount) AS v
  FROM snaps s JOIN w ON w.finalized_at BETWEEN s.snap_end - INTERVAL 30 DAY AND s.snap_end
  GROUP BY 1, 2, 3
)
SELECT b.merchant_id, b.snap_day AS day, m.merchant,
  CAST(sum(v) AS DOUBLE) / count(v) AS mean_1d_volume,
  stddev_samp(CAST(v AS DOUBLE)) AS std_1d_volume,
  CAST(sum(n) AS DOUBLE) / count(n) AS mean_1d_count,
  stddev_samp(CAST(n AS DOUBLE)) AS std_1d_count,
  CAST(count(*) AS BIGINT) AS active_days
FROM b JOIN merchants m ON m.merchant_id = b.merchant_id
GROUP BY 1, 2, 3
"""
