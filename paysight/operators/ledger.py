"""Daily ledger reports: paid-payment rollup, back-office adjustments, balances.

These feed the day-partitioned ledger tables and the merchant balance
snapshot. Bounds follow the report clock: *today* is
[local midnight of as_of's local date, as_of], both ends inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_AS_OF, DEFAULT_TZ, day_start, local_date, local_trunc
from paysight.operators.common import between, merchant_names, paid, unique_payments

ROLLUP_KEYS = ["day", "merchant", "provider", "method"]


def _rollup_by_name(p: DataFrame, merchants: DataFrame, tz: str) -> DataFrame:
    """Count and sum distinct payments per local day, merchant name, provider, method.

    Pre-aggregates per merchant_id so the name lookup joins one row per
    (day, merchant, provider, method) group, then merges namesakes.
    """
    per_id = (
        unique_payments(p)
        .groupBy(
            local_date("created_at", tz).alias("day"), "merchant_id", "provider", "method"
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    return (
        per_id.join(merchant_names(merchants), "merchant_id")
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum("n").cast("bigint").alias("payment_count"),
            F.sum("v").cast("decimal(28,2)").alias("volume"),
        )
    )


def daily_payment_rollup(
    payments: DataFrame,
    merchants: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    since=None,
) -> DataFrame:
    """Today's PAID payments per local day, merchant name, provider and method.

    ``since`` overrides the start of the day (an instant). Payments of unknown
    merchants drop; namesakes merge; null names and providers form groups.
    """
    start = day_start(as_of, tz) if since is None else since
    p = payments.where(paid() & between("created_at", start, as_of)).select(
        "payment_id", "merchant_id", "provider", "method", "amount", "created_at"
    )
    return _rollup_by_name(p, merchants, tz)


def backfill_daily_payment_rollup(payments: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily paid-payment rollup of every local day of the history at once."""
    p = payments.where(paid()).select(
        "payment_id", "merchant_id", "provider", "method", "amount", "created_at"
    )
    return _rollup_by_name(p, merchants, tz)


def rollup_differences(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Groups whose count or volume differs between two rollups, with both values.

    A group that one of them lacks has count 0 and volume null there. Null names and providers are
    groups like any other.
    """
    old = published.select(*ROLLUP_KEYS, F.col("payment_count").alias("old_count"), F.col("volume").alias("old_volume"))
    new = corrected.select(*ROLLUP_KEYS, F.col("payment_count").alias("new_count"), F.col("volume").alias("new_volume"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*ROLLUP_KEYS).agg(
        F.coalesce(F.max("old_count"), F.lit(0)).alias("old_count"),
        F.max("old_volume").alias("old_volume"),
        F.coalesce(F.max("new_count"), F.lit(0)).alias("new_count"),
        F.max("new_volume").alias("new_volume"),
    )
    same = (F.col("old_count") == F.col("new_count")) & F.col("old_volume").eqNullSafe(F.col("new_volume"))
    return both.where(~same)


RESTATE_PAYMENT_ROLLUP_SQL = """
WITH c AS (
  SELECT payment_id, merchant_id, status, method, provider, amount, created_at, 1 AS version, 0 AS source_rank FROM payments
  UNION ALL
  SELECT payment_id, merchant_id, status, method, provider, amount, created_at, version, 1 FROM payment_changes
), s AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY version DESC, source_rank DESC) AS rn FROM c
), g AS (SELECT payment_id, max(version) AS removed FROM payment_deletions GROUP BY 1),
p AS (
  SELECT 0 AS new, payment_id, merchant_id, method, provider, amount, created_at FROM payments WHERE status = 'PAID'
  UNION
  SELECT 1, s.payment_id, merchant_id, method, provider, amount, created_at FROM s LEFT JOIN g ON g.payment_id = s.payment_id
  WHERE rn = 1 AND status = 'PAID' AND coalesce(removed < version, true)
), r AS (
  SELECT CAST(timezone('America/Sao_Paulo', created_at) AS DATE) AS day, merchant, provider, method,
         CAST(count(*) FILTER (WHERE new = 0) AS BIGINT) AS old_count,
         CAST(sum(amount) FILTER (WHERE new = 0) AS DECIMAL(28,2)) AS old_volume,
         CAST(count(*) FILTER (WHERE new = 1) AS BIGINT) AS new_count,
         CAST(sum(amount) FILTER (WHERE new = 1) AS DECIMAL(28,2)) AS new_volume
  FROM p JOIN merchants m ON m.merchant_id = p.merchant_id GROUP BY 1, 2, 3, 4
)
SELECT * FROM r WHERE old_count != new_count OR old_volume IS DISTINCT FROM new_volume
"""


def _adjustment_groups(adjustments: DataFrame, merchants: DataFrame, tz: str) -> DataFrame:
    """Adjustments summed per local minute, merchant_id and description, named."""
    groups = adjustments.groupBy(
        local_trunc("minute", "created_at", tz).alias("minute_ts"), "merchant_id", "description"
    ).agg(F.sum("amount").alias("total"), F.max("created_at").alias("last"))
    return groups.join(merchant_names(merchants), "merchant_id", "left")


def backoffice_adjustments(
    adjustments: DataFrame,
    merchants: DataFrame,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    limit: int | None = 100,
    since=None,
) -> DataFrame:
    """Today's adjustments per local minute, merchant and description, earliest groups first.

    Keeps the ``limit`` groups (None keeps all) with the earliest last entry,
    ties by merchant, description and total. Unknown or null merchant ids
    give a null name; rows made equal by dropping the id are merged.
    """
    start = day_start(as_of, tz) if since is None else since
    named = _adjustment_groups(
        adjustments.where(between("created_at", start, as_of)).select(
            "merchant_id", "description", "amount", "created_at"
        ),
        merchants,
        tz,
    )
    rows = named.select(
        "merchant",
        "description",
        F.col("total").cast("decimal(28,2)").alias("total"),
        F.date_format("minute_ts", "yyyy-MM-dd HH:mm").alias("minute"),
        "last",
    ).distinct()
    if limit is not None:
        rows = rows.orderBy(
            F.asc_nulls_last("last"),
            F.asc_nulls_last("merchant"),
            F.asc_nulls_last("description"),
            F.asc_nulls_last("total"),
        ).limit(limit)
    return rows.drop("last").distinct()


def backfill_adjustment_rollup(adjustments: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Adjustments of every local day per minute, merchant and description, uncapped."""
    named = _adjustment_groups(
        adjustments.select("merchant_id", "description", "amount", "created_at"), merchants, tz
    )
    return named.select(
        F.to_date("minute_ts").alias("day"),
        "merchant",
        "description",
        F.col("total").cast("decimal(28,2)").alias("total"),
        F.date_format("minute_ts", "yyyy-MM-dd HH:mm").alias("minute"),
    ).distinct()


def merchant_balances(merchants: DataFrame) -> DataFrame:
    """Every merchant with its balance, null as 0, rounded half-even to cents in decimal."""
    return merchants.select(
        "merchant",
        F.bround(F.coalesce(F.col("balance"), F.lit(0).cast("decimal(18,4)")), 2)
        .cast("decimal(18,2)")
        .alias("balance"),
        "merchant_id",
    ).orderBy(F.asc_nulls_last("merchant"), "merchant_id")


def merchant_min_balance(merchants: DataFrame, limit: int | None = 1000) -> DataFrame:
    """Smallest balance per merchant_id for the ``limit`` lowest ids (None keeps all)."""
    rows = merchants.groupBy("merchant_id").agg(F.min("balance").alias("min_balance"))
    if limit is not None:
        rows = rows.orderBy("merchant_id").limit(limit)
    return rows


DAILY_PAYMENT_ROLLUP_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, provider, method, amount, created_at
  FROM payments
  WHERE status = 'PAID'
    AND created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
)
SELECT CAST(timezone('America/Sao_Paulo', p.created_at) AS DATE) AS day,
       m.merchant, p.provider, p.method,
       CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS volume
FROM p JOIN merchants m ON m.merchant_id = p.merchant_id
GROUP BY 1, 2, 3, 4
"""

BACKFILL_DAILY_PAYMENT_ROLLUP_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, provider, method, amount, created_at
  FROM payments WHERE status = 'PAID'
)
SELECT CAST(timezone('America/Sao_Paulo', p.created_at) AS DATE) AS day,
       m.merchant, p.provider, p.method,
       CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS volume
FROM p JOIN merchants m ON m.merchant_id = p.merchant_id
GROUP BY 1, 2, 3, 4
"""

BACKOFFICE_ADJUSTMENTS_SQL = """
WITH g AS (
  SELECT date_trunc('minute', timezone('America/Sao_Paulo', created_at)) AS minute_ts,
         merchant_id, description, sum(amount) AS total, max(created_at) AS last
  FROM adjustments
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-02-14 03:00:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
  GROUP BY 1, 2, 3
), named AS (
  SELECT DISTINCT m.merchant, g.description, CAST(g.total AS DECIMAL(28,2)) AS total,
         strftime(g.minute_ts, '%Y-%m-%d %H:%M') AS minute, g.last
  FROM g LEFT JOIN merchants m ON m.merchant_id = g.merchant_id
), top AS (
  SELECT * FROM named
  ORDER BY last ASC NULLS LAST, merchant ASC NULLS LAST, description ASC NULLS LAST, total ASC NULLS LAST
  LIMIT 100
)
SELECT DISTINCT merchant, description, total, minute FROM top
"""

BACKFILL_ADJUSTMENT_ROLLUP_SQL = """
WITH g AS (
  SELECT date_trunc('minute', timezone('America/Sao_Paulo', created_at)) AS minute_ts,
         merchant_id, description, sum(amount) AS total
  FROM adjustments
  GROUP BY 1, 2, 3
)
SELECT DISTINCT CAST(g.minute_ts AS DATE) AS day, m.merchant, g.description,
       CAST(g.total AS DECIMAL(28,2)) AS total, strftime(g.minute_ts, '%Y-%m-%d %H:%M') AS minute
FROM g LEFT JOIN merchants m ON m.merchant_id = g.merchant_id
"""

MERCHANT_BALANCES_SQL = """
SELECT merchant,
       CAST(round_even(coalesce(balance, 0), 2) AS DECIMAL(18,2)) AS balance,
       merchant_id
FROM merchants
"""

MERCHANT_MIN_BALANCE_SQL = """
SELECT merchant_id, min(balance) AS min_balance
FROM merchants
GROUP BY merchant_id
ORDER BY merchant_id
LIMIT 1000
"""


def merchant_balance_drift(
    merchants: DataFrame, opening_balances: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Per merchant, the stored balance against the opening balance and all movements since; drift 0 means they add up.

    Payments and adjustments are summed per merchant before they meet the
    merchant table. Missing balances, amounts and rows count as 0.
    """
    from paysight.operators.common import FEE, PIX, PIXOUT, paid, unique_payments

    rows = payments.where(paid((PIX, PIXOUT, FEE)) & ((F.col("method") != PIXOUT) | F.col("finalized_at").isNotNull()))
    rows = unique_payments(rows.select("payment_id", "merchant_id", "method", "amount"))
    moved = rows.select("merchant_id", F.when(F.col("method") == PIX, F.col("amount")).otherwise(-F.col("amount")).alias("amount"))
    flows = moved.unionByName(adjustments.select("merchant_id", "amount")).groupBy("merchant_id").agg(F.sum("amount").alias("net"))
    opening = opening_balances.select("merchant_id", F.col("balance").alias("opening"))
    books = merchants.join(opening, "merchant_id", "left").join(flows, "merchant_id", "left")
    zero = lambda column, kind: F.coalesce(F.col(column), F.lit(0)).cast(kind)
    books = books.select(
        "merchant_id",
        "merchant",
        zero("balance", "decimal(18,4)").alias("balance"),
        zero("opening", "decimal(18,4)").alias("opening_balance"),
        zero("net", "decimal(30,2)").alias("net_flow"),
    )
    return books.withColumn("drift", (F.col("balance") - F.col("opening_balance") - F.col("net_flow")).cast("decimal(32,4)"))


MERCHANT_BALANCE_DRIFT_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, method, amount FROM payments
  WHERE status = 'PAID' AND (method IN ('PIX', 'FEE') OR (method = 'PIXOUT' AND finalized_at IS NOT NULL))
), f AS (
  SELECT merchant_id, sum(amount) AS net FROM (
    SELECT merchant_id, CASE WHEN method = 'PIX' THEN amount ELSE -amount END AS amount FROM p
    UNION ALL SELECT merchant_id, amount FROM adjustments
  ) m GROUP BY 1
)
SELECT m.merchant_id, m.merchant, coalesce(m.balance, 0) AS balance, coalesce(o.balance, 0) AS opening_balance,
       CAST(coalesce(f.net, 0) AS DECIMAL(30,2)) AS net_flow,
       CAST(coalesce(m.balance, 0) - coalesce(o.balance, 0) - coalesce(f.net, 0) AS DECIMAL(32,4)) AS drift
FROM merchants m LEFT JOIN opening_balances o USING (merchant_id) LEFT JOIN f USING (merchant_id)
"""
