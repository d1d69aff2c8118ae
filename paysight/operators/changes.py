"""Payment change log: current state of every payment, and replays at past instants.

A row of the payment extract counts as version 1 of its payment; the change
log holds later (and new) versions with their commit time. The current row
of a payment is the candidate with the highest version, a change winning a
tie against an extract row and the latest commit winning among changes.
Redelivered change rows are identical, so arrival order never matters.

The choice is a per-payment top-1 (``row_number() == 1``), which Spark plans
with a group limit on both sides of the shuffle on ``payment_id``; that key
is never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.time import DEFAULT_TZ, instant, ts
from paysight.operators.common import declare_unique
from paysight.operators.indicators import board_rows, board_sql, merchant_indicators
from paysight.schemas import PAYMENT_COLUMNS

POINT_IN_TIME = "2024-02-15 20:30:00"


def change_candidates(payments: DataFrame, payment_changes: DataFrame, as_of=None) -> DataFrame:
    """Extract rows (version 1, rank 0) and change rows up to as_of (rank 1), stacked."""
    base = payments.select(
        *PAYMENT_COLUMNS,
        F.lit(1).cast("bigint").alias("version"),
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )
    changes = payment_changes
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= ts(as_of))
    changes = changes.select(*PAYMENT_COLUMNS, "version", F.lit(1).alias("source_rank"), "changed_at")
    return base.unionByName(changes)


def latest_versions(candidates: DataFrame, keep_rank: bool = False) -> DataFrame:
    """The winning candidate per payment_id, with version and changed_at kept."""
    order = Window.partitionBy("payment_id").orderBy(
        F.desc("version"), F.desc("source_rank"), F.desc_nulls_last("changed_at")
    )
    return (
        candidates.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop(*(["_rn"] if keep_rank else ["_rn", "source_rank"]))
    )


def apply_payment_changes(payments: DataFrame, payment_changes: DataFrame, as_of=None) -> DataFrame:
    """The current row of every payment after the changes committed up to as_of (None: all)."""
    return latest_versions(change_candidates(payments, payment_changes, as_of)).select(*PAYMENT_COLUMNS)


def existing_payments(payments: DataFrame, payment_changes: DataFrame, payment_deletions: DataFrame) -> DataFrame:
    """The current row of every payment that wasn't removed, or was restored by a higher version since."""
    state = latest_versions(change_candidates(payments, payment_changes))
    removed = payment_deletions.groupBy("payment_id").agg(F.max("version").alias("removed_version"))
    gone = (state["payment_id"] == removed["payment_id"]) & (F.col("removed_version") >= F.col("version"))
    return state.join(removed, gone, "left_anti").select(*PAYMENT_COLUMNS)


def payment_history(payments: DataFrame, payment_changes: DataFrame, payment_deletions: DataFrame) -> DataFrame:
    """Every version of every payment with the time it was valid.

    A version ends when the next one comes, or when the payment is removed: a removal ends the
    highest version that isn't above its own, and the earliest removal of a version counts. Rows
    without ``valid_to`` are the payments that exist now. Removals of unknown payments are ignored.
    Everything about a payment is brought together once, by payment_id.
    """
    versions = change_candidates(payments, payment_changes).withColumn("removal", F.lit(False))
    removals = payment_deletions.select("payment_id", "version", "deleted_at", F.lit(True).alias("removal"))
    events = versions.unionByName(removals, allowMissingColumns=True).repartition("payment_id")
    copies = Window.partitionBy("payment_id", "version", "removal").orderBy(F.desc("source_rank"), "changed_at", "deleted_at")
    events = events.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    valid_from = F.coalesce("changed_at", "created_at")

    order = Window.partitionBy("payment_id").orderBy("version", "removal")
    so_far, later = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    is_version = ~F.col("removal")
    events = events.select(
        "*",
        valid_from.alias("valid_from"),
        F.last(F.when(is_version, F.col("version")), ignorenulls=True).over(so_far).alias("ends"),
        F.first(F.when(is_version, valid_from), ignorenulls=True).over(later).alias("replaced_at"),
    )
    removed_at = F.min("deleted_at").over(Window.partitionBy("payment_id", "ends"))
    return (
        events.withColumn("removed_at", removed_at)
        .where(is_version)
        .select(
            "payment_id",
            "version",
            *PAYMENT_COLUMNS[1:],
            "valid_from",
            F.coalesce("removed_at", "replaced_at").alias("valid_to"),
            F.col("removed_at").isNotNull().alias("deleted"),
        )
    )


PAYMENT_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT payment_id, version, merchant_id, status, method, provider, amount, created_at, finalized_at,
         changed_at AS valid_from
  FROM payment_changes
  UNION ALL
  SELECT DISTINCT payment_id, 1, merchant_id, status, method, provider, amount, created_at, finalized_at, created_at
  FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM payment_changes WHERE version = 1)
), e AS (
  SELECT d.payment_id, d.deleted_at, max(v.version) AS version
  FROM (SELECT DISTINCT * FROM payment_deletions) d
  JOIN v ON v.payment_id = d.payment_id AND v.version <= d.version
  GROUP BY d.payment_id, d.version, d.deleted_at
), g AS (SELECT payment_id, version, min(deleted_at) AS deleted_at FROM e GROUP BY 1, 2)
SELECT v.payment_id, v.version, v.merchant_id, v.status, v.method, v.provider, v.amount, v.created_at, v.finalized_at,
       v.valid_from,
       coalesce(g.deleted_at, lead(v.valid_from) OVER (PARTITION BY v.payment_id ORDER BY v.version)) AS valid_to,
       g.deleted_at IS NOT NULL AS deleted
FROM v LEFT JOIN g ON g.payment_id = v.payment_id AND g.version = v.version
"""


def board_payments(payments: DataFrame, payment_changes: DataFrame, as_of=POINT_IN_TIME, tz: str = DEFAULT_TZ) -> DataFrame:
    """The payments that the indicator board at a past instant reads, as they stood then; one row each.

    Extract rows outside the board's periods are dropped before versions are
    resolved: a change row always outranks the extract row of its payment,
    so dropping extract rows the board would ignore never changes the winner
    of a row it keeps. Change rows are all considered.
    """
    relevant = payments.where(board_rows(as_of, tz))
    state = latest_versions(change_candidates(relevant, payment_changes, as_of)).select(*PAYMENT_COLUMNS)
    return declare_unique(state.where(board_rows(as_of, tz)))


def board_point_in_time(
    payments: DataFrame,
    payment_changes: DataFrame,
    merchants: DataFrame,
    as_of=POINT_IN_TIME,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """The indicator board replayed at a past instant from the payment state as it stood then.

    The board reads its payments three times. A job saves resolving them each time by writing
    ``board_payments`` first.
    """
    return merchant_indicators(board_payments(payments, payment_changes, as_of, tz), merchants, as_of, tz)


APPLY_PAYMENT_CHANGES_SQL = """
WITH c AS (
  SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at,
         1 AS version, 0 AS source_rank, NULL::TIMESTAMPTZ AS changed_at
  FROM payments
  UNION ALL
  SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at,
         version, 1, changed_at
  FROM payment_changes
), r AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id
                               ORDER BY version DESC, source_rank DESC, changed_at DESC NULLS LAST) AS rn
  FROM c
)
SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at FROM r WHERE rn = 1
"""


def _state_sql(as_of=None) -> str:
    cut = "" if as_of is None else (
        " WHERE changed_at <= TIMESTAMPTZ '" + instant(as_of).strftime("%Y-%m-%d %H:%M:%S") + "+00'"
    )
    return f"""(
SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id
                               ORDER BY version DESC, source_rank DESC, changed_at DESC NULLS LAST) AS rn
  FROM (
    SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at,
           1 AS version, 0 AS source_rank, NULL::TIMESTAMPTZ AS changed_at FROM payments
    UNION ALL
    SELECT payment_id, merchant_id, status, method, provider, amount, created_at, finalized_at,
           version, 1, changed_at FROM payment_changes{cut}
  ) c
) r WHERE rn = 1)"""


BOARD_POINT_IN_TIME_SQL = board_sql(POINT_IN_TIME, _state_sql(POINT_IN_TIME))


def refund_rate_daily(
    payments: DataFrame, payment_changes: DataFrame, merchants: DataFrame, tz: str = DEFAULT_TZ, as_of=None
) -> DataFrame:
    """Per merchant and local day of creation: payments ever paid, how many are now refunded, and the share.

    Every version of a payment (extract row and changes up to as_of) is read
    once: one aggregate per payment_id finds whether any version was PAID or
    REFUNDED (a refunded payment was paid before) and which version is current, then a second aggregate counts per merchant and
    day. Unknown merchants are left out.
    """
    from paysight.functions.time import local_date

    candidates = change_candidates(payments, payment_changes, as_of)
    per_payment = candidates.groupBy("payment_id").agg(
        F.max(F.col("status").isin("PAID", "REFUNDED").cast("int")).alias("ever_paid"),
        F.max_by(
            F.struct("merchant_id", "status", "created_at"),
            F.struct("version", "source_rank", F.coalesce(F.unix_micros("changed_at"), F.lit(-1)).alias("t")),
        ).alias("now"),
    )
    per_day = (
        per_payment.where(F.col("ever_paid") == 1)
        .groupBy(F.col("now.merchant_id").alias("merchant_id"), local_date(F.col("now.created_at"), tz).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("paid_payments"),
            F.count_if(F.col("now.status") == "REFUNDED").alias("refunded"),
        )
    )
    return per_day.join(merchants.select("merchant_id", "merchant"), "merchant_id").select(
        "merchant_id",
        "day",
        "merchant",
        "paid_payments",
        "refunded",
        (F.col("refunded").cast("double") / F.col("paid_payments").cast("double")).alias("refund_rate"),
    )


REFUND_RATE_DAILY_SQL = """
WITH c AS (
  SELECT payment_id, merchant_id, status, created_at, 1 AS version, 0 AS source_rank, NULL::TIMESTAMPTZ AS changed_at
  FROM payments
  UNION ALL
  SELECT payment_id, merchant_id, status, created_at, version, 1, changed_at FROM payment_changes
), r AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id
                               ORDER BY version DESC, source_rank DESC, changed_at DESC NULLS LAST) AS rn,
         max(CASE WHEN status IN ('PAID', 'REFUNDED') THEN 1 ELSE 0 END) OVER (PARTITION BY payment_id) AS ever_paid
  FROM c
), d AS (
  SELECT merchant_id, CAST(timezone('America/Sao_Paulo', created_at) AS DATE) AS day,
         CAST(count(*) AS BIGINT) AS paid_payments,
         CAST(count(*) FILTER (WHERE status = 'REFUNDED') AS BIGINT) AS refunded
  FROM r WHERE rn = 1 AND ever_paid = 1 GROUP BY 1, 2
)
SELECT d.merchant_id, d.day, m.merchant, d.paid_payments, d.refunded,
       CAST(d.refunded AS DOUBLE) / d.paid_payments AS refund_rate
FROM d JOIN merchants m ON m.merchant_id = d.merchant_id
"""
