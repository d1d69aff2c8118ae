"""Where merchants' money comes from and how far their balances fall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.common import PIXOUT
from paysight.operators.scans import running, time_chunk
from paysight.operators.statements import account_movements

OPENING = "OPENING"
MONEY = "decimal(32,4)"
ORDER = ["moved_at", "kind", "source_id"]
CELLS = 1000


def movements_from_opening(payments: DataFrame, adjustments: DataFrame, opening_balances: DataFrame, merchants: DataFrame) -> DataFrame:
    """Everything that changes a balance, each merchant's opening balance first; ``chunk`` rises with time.

    The opening balance is a movement without a time, of amount 0 if it is missing. Movements of
    unknown merchants are still there; ``running`` drops them when it is given the known ones.
    """
    opening = merchants.select("merchant_id").join(opening_balances.select("merchant_id", "balance"), "merchant_id", "left")
    opening = opening.select(
        "merchant_id", F.lit(OPENING).alias("kind"), F.lit(None).cast("long").alias("source_id"),
        F.lit(None).cast("timestamp").alias("moved_at"), F.coalesce("balance", F.lit(0)).cast("decimal(20,4)").alias("amount"),
    )
    moved = account_movements(payments, adjustments).where("merchant_id IS NOT NULL")
    return opening.unionByName(moved.withColumn("amount", F.col("amount").cast("decimal(20,4)"))).withColumn("chunk", time_chunk("moved_at"))


def merchant_max_drawdown(payments: DataFrame, adjustments: DataFrame, opening_balances: DataFrame, merchants: DataFrame) -> DataFrame:
    """The deepest fall of each merchant's balance below an earlier one, and when it happened.

    The earliest movement that completes it counts, and the latest highest balance before. A balance that
    never fell has a fall of 0 and nothing else.
    """
    rows = movements_from_opening(payments, adjustments, opening_balances, merchants)
    rows = running(rows, "merchant_id", ORDER, merchants, balance=("sum", "amount"))
    rows = rows.withColumn("balance", F.col("balance").cast(MONEY))
    rows = running(rows, "merchant_id", ORDER, peak=("max", F.struct("balance", *ORDER)))
    fall = (F.col("peak.balance") - F.col("balance")).cast(MONEY)
    deepest = F.min(F.struct((-fall).alias("rise"), *ORDER, "balance", "peak")).alias("d")
    found = rows.where(F.col("kind") != OPENING).groupBy("merchant_id").agg(deepest)
    fell = F.col("d.rise") < 0
    return found.select(
        "merchant_id",
        (-F.col("d.rise")).cast(MONEY).alias("max_fall"),
        F.when(fell, F.col("d.peak.balance")).alias("peak_balance"),
        F.when(fell, F.col("d.peak.moved_at")).alias("peak_at"),
        F.when(fell, F.col("d.balance")).alias("low_balance"),
        F.when(fell, F.col("d.moved_at")).alias("low_at"),
    )


def money_moved(payments: DataFrame, adjustments: DataFrame, opening_balances: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every movement other than 0 with the sums of the merchant's ``credits`` and ``debits`` up to and including it."""
    rows = movements_from_opening(payments, adjustments, opening_balances, merchants).where("amount != 0")
    credit, debit = F.greatest("amount", F.lit(0)), F.greatest(-F.col("amount"), F.lit(0))
    rows = running(rows, "merchant_id", ORDER, merchants, credits=("sum", credit), debits=("sum", debit))
    return rows.select("merchant_id", "kind", "source_id", *[F.col(name).cast(MONEY).alias(name) for name in ("amount", "credits", "debits")])


def withdrawal_funding(moved: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Which incoming money paid for each withdrawal, first in, first out; what nothing paid for has no source.

    ``moved`` is the result of ``money_moved``, best written first as it is read three times. Laid end to
    end, a merchant's credits cover a line of money and its debits another one. At each point of it the
    latest credit and the latest withdrawal that begin there or before belong together, as far as both reach.
    Merchants with more than ``most_rows`` movements are cut into cells along that line.
    """
    money_in = moved.where("amount > 0").select(
        "merchant_id", (F.col("credits") - F.col("amount")).cast(MONEY).alias("at"), F.col("credits").alias("end"), "kind", "source_id"
    )
    nothing_left = moved.groupBy("merchant_id").agg(F.max("credits").alias("at"))
    money_in = money_in.unionByName(nothing_left, allowMissingColumns=True)
    money_out = moved.where((F.col("amount") < 0) & (F.col("kind") == PIXOUT)).select(
        "merchant_id", (F.col("debits") + F.col("amount")).cast(MONEY).alias("at"), F.col("debits").alias("end"), "source_id"
    )
    events = money_in.select("merchant_id", "at", F.lit(0).alias("side"), F.struct("at", "end", "kind", "source_id").alias("credit")).unionByName(
        money_out.select("merchant_id", "at", F.lit(1).alias("side"), F.struct("at", "end", "source_id").alias("withdrawal")), allowMissingColumns=True
    )
    large = moved.groupBy("merchant_id").count().where(F.col("count") > most_rows).select("merchant_id")
    shares = F.array(*[F.lit(n / CELLS) for n in range(1, CELLS)])
    cuts = events.select("merchant_id", F.col("at").cast("double").alias("at")).join(large, "merchant_id")
    cuts = cuts.groupBy("merchant_id").agg(F.array_distinct(F.percentile_approx("at", shares)).alias("cuts"))
    # The number of cuts below a place, by halving steps; large merchants are few, so their cuts go to every task.
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(CELLS.bit_length()))])
    below = lambda passed, step: F.get("cuts", passed + step - 1) < F.col("at").cast("double")
    cell = F.aggregate(steps, F.lit(0), lambda passed, step: F.when(below(passed, step), passed + step).otherwise(passed))
    events = events.join(F.broadcast(cuts), "merchant_id", "left").withColumn("chunk", cell).drop("cuts")
    rows = running(events, "merchant_id", ["at", "side"], credit=("max", "credit"), withdrawal=("max", "withdrawal"))
    part = F.least("credit.end", "withdrawal.end") - F.col("at")
    return rows.where(part > 0).where("withdrawal IS NOT NULL").select(
        F.col("withdrawal.source_id").alias("withdrawal_id"),
        F.col("credit.kind").alias("source_kind"),
        F.col("credit.source_id").alias("source_id"),
        "merchant_id",
        part.cast(MONEY).alias("amount"),
    )


MOVED_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, method, amount,
         CASE WHEN method = 'PIXOUT' THEN finalized_at ELSE created_at END AS moved_at
  FROM payments WHERE status = 'PAID' AND method IN ('PIX', 'PIXOUT', 'FEE')
), m AS (
  SELECT merchant_id, method AS kind, payment_id AS source_id, moved_at,
         CAST(coalesce(CASE WHEN method = 'PIX' THEN amount ELSE -amount END, 0) AS DECIMAL(32,4)) AS amount
  FROM p WHERE moved_at IS NOT NULL AND merchant_id IN (SELECT merchant_id FROM merchants)
  UNION ALL
  SELECT merchant_id, 'ADJUSTMENT', adjustment_id, created_at, coalesce(amount, 0) FROM adjustments
  WHERE merchant_id IN (SELECT merchant_id FROM merchants)
  UNION ALL
  SELECT merchant_id, 'OPENING', NULL, NULL, coalesce(o.balance, 0) FROM merchants LEFT JOIN opening_balances o USING (merchant_id)
)"""

MERCHANT_MAX_DRAWDOWN_SQL = f"""
{MOVED_SQL}, b AS (
  SELECT *, row_number() OVER w AS n, CAST(sum(amount) OVER w AS DECIMAL(32,4)) AS balance FROM m
  WINDOW w AS (PARTITION BY merchant_id ORDER BY moved_at NULLS FIRST, kind, source_id)
), t AS (
  SELECT *, max(balance) OVER (PARTITION BY merchant_id ORDER BY n) AS top FROM b
), d AS (
  SELECT *, top - balance AS fall, row_number() OVER (PARTITION BY merchant_id ORDER BY top - balance DESC, n) AS rn
  FROM t WHERE kind <> 'OPENING'
)
SELECT d.merchant_id, CAST(d.fall AS DECIMAL(32,4)) AS max_fall, CASE WHEN d.fall > 0 THEN d.top END AS peak_balance,
       CASE WHEN d.fall > 0 THEN (SELECT max(b.moved_at) FROM b
         WHERE b.merchant_id = d.merchant_id AND b.n < d.n AND b.balance = d.top) END AS peak_at,
       CASE WHEN d.fall > 0 THEN d.balance END AS low_balance, CASE WHEN d.fall > 0 THEN d.moved_at END AS low_at
FROM d WHERE rn = 1
"""

WITHDRAWAL_FUNDING_SQL = f"""
{MOVED_SQL}, s AS (
  SELECT *, sum(greatest(amount, 0)) OVER w AS credits, sum(greatest(-amount, 0)) OVER w AS debits FROM m WHERE amount <> 0
  WINDOW w AS (PARTITION BY merchant_id ORDER BY moved_at NULLS FIRST, kind, source_id)
), c AS (
  SELECT merchant_id, kind, source_id, credits - amount AS a, credits AS b FROM s WHERE amount > 0
  UNION ALL
  SELECT merchant_id, NULL, NULL, max(credits), 1e20 FROM s GROUP BY merchant_id
), w AS (SELECT merchant_id, source_id, debits + amount AS a, debits AS b FROM s WHERE amount < 0 AND kind = 'PIXOUT')
SELECT w.source_id AS withdrawal_id, c.kind AS source_kind, c.source_id, w.merchant_id,
       CAST(least(w.b, c.b) - greatest(w.a, c.a) AS DECIMAL(32,4)) AS amount
FROM w JOIN c ON c.merchant_id = w.merchant_id AND c.a < w.b AND c.b > w.a
"""
