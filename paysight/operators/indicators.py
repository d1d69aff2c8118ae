"""Merchant indicators: PIX throughput, fee revenue, conversion, failures, and the board.

Each indicator is available on its own; ``merchant_indicators`` computes the
whole board in one plan of three aggregation branches over the payment
table, instead of one query per indicator:

* one conditional aggregate per merchant for daily/monthly fee revenue, PIX
  count, and today's paid, failed and total payments (month-to-date rows);
* the per-minute PIX counts of the last hour, averaged per merchant;
* the withdrawal buckets of the 30-day baseline, which also carry the
  trailing 1/12/24 h sums (withdrawals finalized in the last 30 days).

Each branch removes repeated payment rows over its own minimal projection,
after its own period filter, which Catalyst pushes into the Parquet scan:
each branch reads and shuffles only its period's rows and columns. The three
per-merchant results are joined on ``merchant_id`` and named last.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import (
    DEFAULT_AS_OF,
    DEFAULT_TZ,
    day_start,
    format_local,
    instant,
    local_trunc,
    month_start,
    ts,
)
from paysight.operators.common import (
    FAIL,
    FEE,
    PAID,
    PIX_METHODS,
    PIXOUT,
    between,
    merchant_names,
    paid,
    ratio,
    unique_payments,
)
from paysight.operators.withdrawals import BASELINE_MEASURES, RECENT_MEASURES, THIRTY_DAYS, withdrawal_stats

ONE_HOUR = timedelta(hours=1)

BOARD_COLUMNS = [
    "merchant_id",
    "merchant",
    "daily_revenue",
    "pix_per_minute",
    "pix_count",
    "monthly_revenue",
    "conversion_rate",
    "failure_rate",
    *BASELINE_MEASURES,
    *RECENT_MEASURES,
]


def _named(per_merchant: DataFrame, merchants: DataFrame, *measures: str) -> DataFrame:
    return per_merchant.join(merchant_names(merchants), "merchant_id").select(
        "merchant_id", "merchant", *measures
    )


def _pix_bucket_rate(p: DataFrame, bucket: Column, name: str) -> DataFrame:
    """Mean number of distinct payments per active bucket, per merchant_id."""
    return (
        p.groupBy("merchant_id", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("merchant_id")
        .agg(ratio(F.sum("n"), F.count("n")).alias(name))
    )


def pix_rate(
    payments: DataFrame,
    merchants: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    lookback: timedelta = ONE_HOUR,
    bucket: str = "minute",
    name: str = "pix_per_minute",
) -> DataFrame:
    """Average paid PIX/PIXOUT payments per active bucket over [as_of - lookback, as_of].

    Buckets without payments do not count, so the rate is never below 1.
    """
    end = instant(as_of)
    p = unique_payments(
        payments.where(paid(PIX_METHODS) & between("created_at", end - lookback, end)).select(
            "payment_id", "merchant_id", "created_at"
        )
    )
    return _named(_pix_bucket_rate(p, local_trunc(bucket, "created_at", tz), name), merchants, name)


def pix_rate_per_minute(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ, lookback=ONE_HOUR) -> DataFrame:
    """Average paid PIX and PIXOUT payments per active minute in the last hour."""
    return pix_rate(payments, merchants, as_of, tz, lookback, "minute", "pix_per_minute")


def pix_rate_per_hour(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ, lookback=THIRTY_DAYS) -> DataFrame:
    """Average paid PIX and PIXOUT payments per active local hour over the last 30 days."""
    return pix_rate(payments, merchants, as_of, tz, lookback, "hour", "pix_per_hour")


def _created_in(payments: DataFrame, start, end, cond: Column | None = None) -> DataFrame:
    rows = payments.where(between("created_at", start, end) if cond is None else cond & between("created_at", start, end))
    return unique_payments(rows.select("payment_id", "merchant_id", "status", "method", "amount"))


def daily_pix_count(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """Paid PIX and PIXOUT payments created today, per merchant (by creation time)."""
    p = _created_in(payments, day_start(as_of, tz), as_of, paid(PIX_METHODS))
    per = p.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("pix_count"))
    return _named(per, merchants, "pix_count")


def _fee_revenue(payments, merchants, start, as_of, name) -> DataFrame:
    p = _created_in(payments, start, as_of, paid(FEE))
    per = p.groupBy("merchant_id").agg(F.sum("amount").cast("decimal(28,2)").alias(name))
    return _named(per, merchants, name)


def daily_fee_revenue(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """Fee revenue (paid FEE payments) created today, per merchant."""
    return _fee_revenue(payments, merchants, day_start(as_of, tz), as_of, "daily_revenue")


def monthly_fee_revenue(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """Fee revenue (paid FEE payments) created this local month up to as_of, per merchant."""
    return _fee_revenue(payments, merchants, month_start(as_of, tz), as_of, "monthly_revenue")


def _status_share(payments, merchants, as_of, tz, status, name) -> DataFrame:
    p = _created_in(payments, day_start(as_of, tz), as_of)
    per = p.groupBy("merchant_id").agg(ratio(F.count_if(F.col("status") == status), F.count(F.lit(1))).alias(name))
    return _named(per, merchants, name)


def conversion_rate(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """Share of today's payments (every method) that are PAID, per merchant."""
    return _status_share(payments, merchants, as_of, tz, PAID, "conversion_rate")


def failure_rate(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """Share of today's payments (every method) that FAILed, per merchant."""
    return _status_share(payments, merchants, as_of, tz, FAIL, "failure_rate")


def board_rows(as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, pix_lookback: timedelta = ONE_HOUR) -> Column:
    """Predicate for the payment rows the board at as_of reads; every other row is ignored."""
    end = instant(as_of)
    created_from = min(month_start(end, tz), end - pix_lookback)
    return ((F.col("created_at") >= ts(created_from)) & (F.col("created_at") <= ts(end))) | (
        paid(PIXOUT) & between("finalized_at", end - THIRTY_DAYS, end)
    )


def merchant_indicators(
    payments: DataFrame,
    merchants: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    pix_lookback: timedelta = ONE_HOUR,
) -> DataFrame:
    """The indicator board: one row per merchant active today or with a paid fee this month.

    daily_revenue, pix_per_minute and pix_count are null unless the merchant
    has a paid fee today, and 0 when it has one but no such value; monthly
    revenue and the rates are null without rows; withdrawal measures never
    add rows.
    """
    end = instant(as_of)
    today = day_start(end, tz)
    month = month_start(end, tz)
    pix_from = end - pix_lookback
    # Each branch removes repeated payment rows over its own, minimal
    # projection (copies agree in every column), so every de-duplication
    # shuffle carries only the columns its branch reads.
    rows = payments.where(board_rows(end, tz, pix_lookback))

    is_today = F.col("created_at") >= ts(today)
    fee = (F.col("status") == PAID) & (F.col("method") == FEE)
    pix = (F.col("status") == PAID) & F.col("method").isin(*PIX_METHODS)
    activity = (
        unique_payments(
            rows.where(between("created_at", month, end)).select(
                "payment_id", "merchant_id", "status", "method", "amount", "created_at"
            )
        )
        .groupBy("merchant_id")
        .agg(
            F.count_if(fee & is_today).alias("fee_rows_today"),
            F.sum(F.when(fee & is_today, F.col("amount"))).alias("fee_today"),
            F.count_if(pix & is_today).alias("pix_today"),
            F.count_if(fee).alias("fee_rows_month"),
            F.sum(F.when(fee, F.col("amount"))).alias("fee_month"),
            F.count_if(is_today).alias("rows_today"),
            F.count_if(is_today & (F.col("status") == PAID)).alias("paid_today"),
            F.count_if(is_today & (F.col("status") == FAIL)).alias("fail_today"),
        )
        .where((F.col("fee_rows_month") > 0) | (F.col("rows_today") > 0))
    )
    throughput = _pix_bucket_rate(
        unique_payments(
            rows.where(pix & between("created_at", pix_from, end)).select("payment_id", "merchant_id", "created_at")
        ),
        local_trunc("minute", "created_at", tz),
        "pix_rate",
    )
    stats = withdrawal_stats(rows, end, tz)

    has_fee = F.col("fee_rows_today") > 0
    board = (
        activity.join(throughput, "merchant_id", "left")
        .join(stats, "merchant_id", "left")
        .join(merchant_names(merchants), "merchant_id")
    )
    return board.select(
        "merchant_id",
        "merchant",
        F.when(has_fee, F.coalesce(F.col("fee_today"), F.lit(0))).cast("decimal(28,2)").alias("daily_revenue"),
        F.when(has_fee, F.coalesce(F.col("pix_rate"), F.lit(0.0))).alias("pix_per_minute"),
        F.when(has_fee, F.col("pix_today")).cast("bigint").alias("pix_count"),
        F.when(F.col("fee_rows_month") > 0, F.col("fee_month")).cast("decimal(28,2)").alias("monthly_revenue"),
        F.when(F.col("rows_today") > 0, ratio(F.col("paid_today"), F.col("rows_today"))).alias("conversion_rate"),
        F.when(F.col("rows_today") > 0, ratio(F.col("fail_today"), F.col("rows_today"))).alias("failure_rate"),
        *BASELINE_MEASURES,
        *RECENT_MEASURES,
    )


def stamp_indicator_board(payments, merchants, as_of=DEFAULT_AS_OF, tz=DEFAULT_TZ) -> DataFrame:
    """The board with its refresh time (local as_of, 'dd/MM/yyyy HH:mm:ss') on every row."""
    board = merchant_indicators(payments, merchants, as_of, tz)
    return board.withColumn("refreshed_at", F.lit(format_local(as_of, tz)))


_PAY = "SELECT DISTINCT payment_id, merchant_id, status, method, amount, created_at FROM payments"
_TODAY = "created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'"
_MONTH = "created_at BETWEEN TIMESTAMPTZ '2024-02-01 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'"

PIX_RATE_PER_MINUTE_SQL = f"""
WITH c AS (
  SELECT merchant_id, date_trunc('minute', created_at) AS minute, count(*) AS n
  FROM ({_PAY}) p
  WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
    AND created_at BETWEEN TIMESTAMPTZ '2024-02-14 19:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1, 2
)
SELECT c.merchant_id, m.merchant, CAST(sum(n) AS DOUBLE) / count(*) AS pix_per_minute
FROM c JOIN merchants m ON m.merchant_id = c.merchant_id
GROUP BY 1, 2
"""

PIX_RATE_PER_HOUR_SQL = f"""
WITH c AS (
  SELECT merchant_id, date_trunc('hour', timezone('America/Sao_Paulo', created_at)) AS hour, count(*) AS n
  FROM ({_PAY}) p
  WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
    AND created_at BETWEEN TIMESTAMPTZ '2024-01-15 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1, 2
)
SELECT c.merchant_id, m.merchant, CAST(sum(n) AS DOUBLE) / count(*) AS pix_per_hour
FROM c JOIN merchants m ON m.merchant_id = c.merchant_id
GROUP BY 1, 2
"""

DAILY_PIX_COUNT_SQL = f"""
SELECT p.merchant_id, m.merchant, CAST(count(*) AS BIGINT) AS pix_count
FROM ({_PAY}) p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT') AND {_TODAY}
GROUP BY 1, 2
"""

DAILY_FEE_REVENUE_SQL = f"""
SELECT p.merchant_id, m.merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS daily_revenue
FROM ({_PAY}) p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE status = 'PAID' AND method = 'FEE' AND {_TODAY}
GROUP BY 1, 2
"""

MONTHLY_FEE_REVENUE_SQL = f"""
SELECT p.merchant_id, m.merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_revenue
FROM ({_PAY}) p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE status = 'PAID' AND method = 'FEE' AND {_MONTH}
GROUP BY 1, 2
"""

CONVERSION_RATE_SQL = f"""
SELECT p.merchant_id, m.merchant,
       CAST(count(*) FILTER (WHERE status = 'PAID') AS DOUBLE) / count(*) AS conversion_rate
FROM ({_PAY}) p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE {_TODAY}
GROUP BY 1, 2
"""

FAILURE_RATE_SQL = f"""
SELECT p.merchant_id, m.merchant,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS DOUBLE) / count(*) AS failure_rate
FROM ({_PAY}) p JOIN merchants m ON m.merchant_id = p.merchant_id
WHERE {_TODAY}
GROUP BY 1, 2
"""


def board_sql(
    as_of: str = "2024-02-14 20:30:00", payments: str = "payments", tz: str = DEFAULT_TZ, clock: str | None = None
) -> str:
    """The board in DuckDB SQL as the literal chain of its separate reports at one as_of.

    ``payments`` names the relation (or a parenthesised query) to read payments
    from. ``clock``, when given, is a scalar SQL query for as_of; the period
    bounds are then derived in SQL instead of being literals.
    """
    if clock is None:
        end = instant(as_of)

        def lit(t) -> str:
            return "TIMESTAMPTZ '" + instant(t).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"

        at, day0, month0 = lit(end), lit(day_start(end, tz)), lit(month_start(end, tz))
        minus = {h: lit(end - timedelta(hours=h)) for h in (1, 12, 24, 24 * 30)}
    else:
        at = f"({clock})"
        day0 = f"timezone('{tz}', date_trunc('day', timezone('{tz}', {at})))"
        month0 = f"timezone('{tz}', date_trunc('month', timezone('{tz}', {at})))"
        minus = {h: f"({at} - INTERVAL {h} HOUR)" for h in (1, 12, 24, 24 * 30)}
    today = f"created_at BETWEEN {day0} AND {at}"
    month = f"created_at BETWEEN {month0} AND {at}"
    pay = f"SELECT DISTINCT payment_id, merchant_id, status, method, amount, created_at, finalized_at FROM {payments} src"
    wd = f"""SELECT payment_id, merchant_id, amount, finalized_at FROM ({pay}) q
      WHERE status = 'PAID' AND method = 'PIXOUT' AND finalized_at BETWEEN {minus[720]} AND {at}"""
    zone = f"'{tz}'"
    stats = ",\n    ".join(
        f"CAST(sum(v) FILTER (WHERE grain = '{g}') AS DOUBLE) / count(v) FILTER (WHERE grain = '{g}') AS mean_{g}_volume, "
        f"stddev_samp(CAST(v AS DOUBLE)) FILTER (WHERE grain = '{g}') AS std_{g}_volume, "
        f"CAST(sum(n) FILTER (WHERE grain = '{g}') AS DOUBLE) / count(n) FILTER (WHERE grain = '{g}') AS mean_{g}_count, "
        f"stddev_samp(CAST(n AS DOUBLE)) FILTER (WHERE grain = '{g}') AS std_{g}_count"
        for g in ("1h", "12h", "1d")
    )
    return f"""
WITH p AS ({pay}),
rev AS (SELECT merchant_id, CAST(sum(amount) AS DECIMAL(28,2)) AS daily_revenue FROM p
        WHERE status = 'PAID' AND method = 'FEE' AND {today} GROUP BY 1),
pixc AS (SELECT merchant_id, date_trunc('minute', created_at) AS minute, count(*) AS n FROM p
         WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT')
           AND created_at BETWEEN {minus[1]} AND {at} GROUP BY 1, 2),
pix AS (SELECT merchant_id, CAST(sum(n) AS DOUBLE) / count(*) AS pix_per_minute FROM pixc GROUP BY 1),
cnt AS (SELECT merchant_id, count(*) AS pix_count FROM p
        WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT') AND {today} GROUP BY 1),
mon AS (SELECT merchant_id, CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_revenue FROM p
        WHERE status = 'PAID' AND method = 'FEE' AND {month} GROUP BY 1),
rates AS (SELECT merchant_id,
            CAST(count(*) FILTER (WHERE status = 'PAID') AS DOUBLE) / count(*) AS conversion_rate,
            CAST(count(*) FILTER (WHERE status = 'FAIL') AS DOUBLE) / count(*) AS failure_rate
          FROM p WHERE {today} GROUP BY 1),
w AS ({wd}),
h AS (SELECT merchant_id, date_trunc('hour', timezone({zone}, finalized_at)) AS hour, count(*) AS n, sum(amount) AS v
      FROM w GROUP BY 1, 2),
b AS (
  SELECT merchant_id, '1h' AS grain, hour AS bucket, sum(n) AS n, sum(v) AS v FROM h GROUP BY 1, 2, 3
  UNION ALL
  SELECT merchant_id, '12h', date_trunc('day', hour) + CASE WHEN hour(hour) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END,
         sum(n), sum(v) FROM h GROUP BY 1, 2, 3
  UNION ALL
  SELECT merchant_id, '1d', date_trunc('day', hour), sum(n), sum(v) FROM h GROUP BY 1, 2, 3
),
base AS (SELECT merchant_id,
    {stats}
  FROM b GROUP BY merchant_id),
rec AS (SELECT merchant_id,
    CAST(sum(amount) FILTER (WHERE finalized_at >= {minus[1]}) AS DECIMAL(28,2)) AS withdrawn_1h,
    CAST(sum(amount) FILTER (WHERE finalized_at >= {minus[12]}) AS DECIMAL(28,2)) AS withdrawn_12h,
    CAST(sum(amount) AS DECIMAL(28,2)) AS withdrawn_24h
  FROM w WHERE finalized_at >= {minus[24]} GROUP BY 1),
ids AS (SELECT merchant_id FROM rev UNION SELECT merchant_id FROM mon UNION SELECT merchant_id FROM rates)
SELECT ids.merchant_id, m.merchant,
  CASE WHEN rev.merchant_id IS NOT NULL THEN CAST(coalesce(rev.daily_revenue, 0) AS DECIMAL(28,2)) END AS daily_revenue,
  CASE WHEN rev.merchant_id IS NOT NULL THEN coalesce(pix.pix_per_minute, 0.0) END AS pix_per_minute,
  CASE WHEN rev.merchant_id IS NOT NULL THEN CAST(coalesce(cnt.pix_count, 0) AS BIGINT) END AS pix_count,
  mon.monthly_revenue, rates.conversion_rate, rates.failure_rate,
  base.mean_1h_volume, base.std_1h_volume, base.mean_1h_count, base.std_1h_count,
  base.mean_12h_volume, base.std_12h_volume, base.mean_12h_count, base.std_12h_count,
  base.mean_1d_volume, base.std_1d_volume, base.mean_1d_count, base.std_1d_count,
  rec.withdrawn_1h, rec.withdrawn_12h, rec.withdrawn_24h
FROM ids
JOIN merchants m ON m.merchant_id = ids.merchant_id
LEFT JOIN rev ON rev.merchant_id = ids.merchant_id
LEFT JOIN pix ON pix.merchant_id = ids.merchant_id
LEFT JOIN cnt ON cnt.merchant_id = ids.merchant_id
LEFT JOIN mon ON mon.merchant_id = ids.merchant_id
LEFT JOIN rates ON rates.merchant_id = ids.merchant_id
LEFT JOIN base ON base.merchant_id = ids.merchant_id
LEFT JOIN rec ON rec.merchant_id = ids.merchant_id
"""


# The board as the literal chain of its separate reports, joined on merchant_id.
MERCHANT_INDICATORS_SQL = board_sql()

STAMP_INDICATOR_BOARD_SQL = f"""
SELECT b.*, '14/02/2024 17:30:00' AS refreshed_at FROM ({MERCHANT_INDICATORS_SQL}) b
"""
