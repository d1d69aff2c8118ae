"""Shared building blocks of the payment reports.

Payment extracts may store a payment more than once; copies agree in every
column. Reports filter first and then keep one row per ``payment_id``: the
filter is identical for all copies, so filtering before de-duplication is
exact and shrinks the shuffle. The de-duplication shuffle's key includes
``payment_id``, so it is never skewed, however hot a merchant is.

Reports aggregate per ``merchant_id`` before attaching names, so the join to
``merchants`` sees one row per merchant instead of one per payment. Spark's
size estimate (and AQE at run time) decides whether that join broadcasts.
Where raw payments must meet the merchant table before aggregating,
``lookup_join`` checks the lookup's size and salts hot keys beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions.time import ts

PAID = "PAID"
FAIL = "FAIL"
PENDING = "PENDING"
PIX = "PIX"
PIXOUT = "PIXOUT"
FEE = "FEE"
PIX_METHODS = (PIX, PIXOUT)

# Status and method codes the payment system defines.
STATUS_CODES = ("PAID", "FAIL", "PENDING", "EXPIRED", "REFUNDED", "CANCELED")
METHOD_CODES = ("PIX", "PIXOUT", "FEE", "BOLETO", "CARD", "TED")


def between(col: str, start, end) -> Column:
    """Closed range test of an instant column against two instants."""
    return (F.col(col) >= ts(start)) & (F.col(col) <= ts(end))


ONE_ROW_EACH = "one_row_per_payment"


def declare_unique(payments: DataFrame) -> DataFrame:
    """Mark this frame as holding one row per payment, so reports over it skip their de-duplication shuffle.

    The mark is metadata of the frame's payment_id column; other inputs of the session are not affected.
    """
    return payments.withMetadata("payment_id", {ONE_ROW_EACH: True})


def unique_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id of an already projected payment frame.

    Stored copies of a payment agree in every column, so removing repeated
    rows over any projection that keeps ``payment_id`` leaves one row per
    payment. ``distinct`` plans as a hash aggregate with map-side
    de-duplication; ``dropDuplicates`` on one key would need sort-based
    ``first()`` over the string columns. Frames from ``declare_unique`` stay as they are.
    """
    if "payment_id" not in payments.columns:
        raise ValueError("unique_payments needs the payment_id column")
    if payments.schema["payment_id"].metadata.get(ONE_ROW_EACH):
        return payments
    return payments.distinct()


def paid(methods=None) -> Column:
    """Predicate for PAID payments, optionally of the given methods."""
    cond = F.col("status") == PAID
    if methods is not None:
        methods = [methods] if isinstance(methods, str) else list(methods)
        cond = cond & (F.col("method").isin(methods) if len(methods) > 1 else F.col("method") == methods[0])
    return cond


WITHDRAWAL_COLUMNS = ("payment_id", "merchant_id", "method", "amount", "created_at", "finalized_at")


def withdrawals(payments: DataFrame, start, end, distinct: bool = True, columns=WITHDRAWAL_COLUMNS) -> DataFrame:
    """PAID PIXOUT payments finalized in [start, end], one row per payment.

    ``columns`` (always including payment_id) narrows the projection that is
    de-duplicated, so the shuffle carries only what the caller reads.
    """
    rows = payments.where(paid(PIXOUT) & between("finalized_at", start, end)).select(*columns)
    return unique_payments(rows) if distinct else rows


def merchant_names(merchants: DataFrame) -> DataFrame:
    """merchant_id and name only: the dimension side of every name lookup."""
    return merchants.select("merchant_id", "merchant")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    max_broadcast_rows: int = 2_000_000,
    salt: int = 32,
) -> DataFrame:
    """Join a large fact frame to a lookup with one row per ``key``, safe for hot keys.

    The lookup's row count is checked first (one scalar): under
    ``max_broadcast_rows`` it is broadcast, so no fact row is shuffled.
    Beyond that, each key of the fact side is spread over ``salt`` tasks by a
    deterministic hash of ``spread_by`` and the lookup is replicated once per
    salt value, so even a key holding a third of the rows is split.
    """
    if lookup.count() <= max_broadcast_rows:
        return big.join(F.broadcast(lookup), key, how)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salt)).cast("int"))
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
