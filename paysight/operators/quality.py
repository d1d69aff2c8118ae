"""Data-quality reports: orphans, repeated rows, rule breaks, double entries, streaks, names.

Checks that need an order inside a group (double entries, failure streaks)
never sort a whole merchant in one task: rows are cut into time chunks, the
ordered work happens per (key, chunk), and only small per-chunk summaries are
ordered per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.text import name_key, parse_amount
from paysight.operators.common import FAIL, METHOD_CODES, PAID, PIX_METHODS, STATUS_CODES, lookup_join, unique_payments

def orphan_references(
    payments: DataFrame,
    payment_changes: DataFrame,
    adjustments: DataFrame,
    raw_amounts: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Merchant ids referenced by the fact tables but missing from merchants, with stored row counts.

    References are counted per (table, merchant_id) first, so the anti join
    sees one row per referenced merchant instead of one per fact row.
    """
    sources = {
        "payments": payments,
        "payment_changes": payment_changes,
        "adjustments": adjustments,
        "raw_amounts": raw_amounts,
    }
    refs = reduce(
        DataFrame.unionByName,
        [
            df.where(F.col("merchant_id").isNotNull()).select(F.lit(name).alias("table_name"), "merchant_id")
            for name, df in sources.items()
        ],
    )
    counted = refs.groupBy("table_name", "merchant_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    return counted.join(merchants.select("merchant_id"), "merchant_id", "left_anti").select(
        "table_name", "merchant_id", "stored_rows"
    )


def duplicate_payment_ids(payments: DataFrame) -> DataFrame:
    """Payment ids stored more than once, their number of copies and whether all copies agree.

    Identical rows are counted first (grouping by every column treats nulls
    as equal), then the distinct row versions are counted per payment_id.
    """
    versions = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("c"))
    per_id = versions.groupBy("payment_id").agg(
        F.sum("c").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        "payment_id", F.col("copies").cast("bigint").alias("copies"), (F.col("versions") == 1).alias("identical")
    )


def payment_rule_breaks(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct payments with an array ``rules`` of the basic rules each breaks (maybe empty)."""
    p = unique_payments(payments)
    known = merchants.select("merchant_id", F.lit(True).alias("_known")).distinct()
    checked = lookup_join(p, known, "merchant_id", spread_by="payment_id")
    rules = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_merchant")),
        F.when(F.col("amount").isNull(), F.lit("null_amount")),
        F.when(
            ~F.coalesce(F.col("status").isin(*STATUS_CODES), F.lit(False))
            | ~F.coalesce(F.col("method").isin(*METHOD_CODES), F.lit(False)),
            F.lit("unknown_code"),
        ),
        F.when((F.col("status") == PAID) & F.col("finalized_at").isNull(), F.lit("paid_unfinalized")),
        F.when(F.col("finalized_at") < F.col("created_at"), F.lit("finalized_before_created")),
    )
    return checked.select(*p.columns, F.filter(rules, lambda r: r.isNotNull()).alias("rules"))


def validate_payments(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per (payment_id, rule) a distinct payment breaks."""
    return payment_rule_breaks(payments, merchants).select("payment_id", F.explode("rules").alias("rule"))


def adjustment_double_entries(adjustments: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Adjustments repeating an earlier one (same merchant, description, amount) within a minute.

    Time is cut into buckets of ``window_seconds``, so an earlier entry within
    the window lies in the same bucket or in the one before. In the same bucket
    every entry is near enough, and the bucket's first one is the earliest. In
    the one before, a marker stands where the window begins, and the earliest
    entry from there on is a running minimum from the bucket's end. Both take
    one pass over a bucket, however many entries it holds.
    """
    span = window_seconds * 1_000_000
    base = adjustments.dropna(subset=["merchant_id", "description", "amount", "created_at"]).select(
        "adjustment_id",
        "merchant_id",
        "description",
        "amount",
        F.unix_micros("created_at").alias("t"),
    )
    places = F.array(
        F.struct(F.col("t").alias("at"), F.lit(False).alias("marker")),
        F.struct((F.col("t") - span).alias("at"), F.lit(True).alias("marker")),
    )
    placed = base.select("*", F.inline(places)).withColumn("bucket", F.floor(F.col("at") / span))
    bucket = Window.partitionBy("merchant_id", "description", "amount", "bucket")
    from_end = bucket.orderBy(F.desc("at"), "marker").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    me = F.struct("t", "adjustment_id")
    entry = F.when(~F.col("marker"), me)
    found = (
        placed.select("*", F.min(entry).over(from_end).alias("next"), F.min(entry).over(bucket).alias("first"))
        .withColumn("e", F.when(F.col("marker"), F.col("next")).otherwise(F.col("first")))
        .where(F.col("e") < me)
        .groupBy("adjustment_id", "merchant_id", "amount", "t")
        .agg(F.min("e").alias("e"))
    )
    return found.select(
        "adjustment_id",
        F.col("e.adjustment_id").alias("duplicate_of"),
        "merchant_id",
        "amount",
        ((F.col("t") - F.col("e.t")).cast("double") / F.lit(1e6)).alias("seconds_after"),
    )


def failure_streaks(payments: DataFrame, min_length: int = 3, chunk_seconds: int = 60) -> DataFrame:
    """Maximal runs of consecutive FAILed PIX/PIXOUT payments per merchant, of at least min_length.

    A FAIL belongs to the run identified by the number of PAID payments before
    it in the merchant's order (created_at, payment_id). That prefix count is
    the PAID total of earlier time chunks (a running sum over one summary row
    per merchant and chunk) plus the running count inside the chunk, so no
    task ever orders more than one chunk (default one minute) of one merchant.
    """
    rows = unique_payments(
        payments.where(F.col("method").isin(*PIX_METHODS) & F.col("status").isin(PAID, FAIL)).select(
            "payment_id", "merchant_id", "status", "created_at"
        )
    ).select(
        "payment_id",
        "merchant_id",
        "created_at",
        (F.col("status") == PAID).cast("int").alias("is_paid"),
        F.floor(F.unix_micros("created_at") / F.lit(chunk_seconds * 1_000_000)).alias("chunk"),
    )
    in_chunk = Window.partitionBy("merchant_id", "chunk").orderBy("created_at", "payment_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = rows.select("*", F.sum("is_paid").over(in_chunk).alias("paid_in_chunk"))
    offsets = (
        rows.groupBy("merchant_id", "chunk")
        .agg(F.sum("is_paid").alias("paid"))
        .select(
            "merchant_id",
            "chunk",
            F.coalesce(
                F.sum("paid").over(
                    Window.partitionBy("merchant_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("paid_before_chunk"),
        )
    )
    fails = ranked.where(F.col("is_paid") == 0).join(offsets, ["merchant_id", "chunk"])
    runs = fails.groupBy("merchant_id", (F.col("paid_before_chunk") + F.col("paid_in_chunk")).alias("run")).agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.min(F.struct("created_at", "payment_id")).alias("first"),
        F.max("created_at").alias("streak_end"),
    )
    return runs.where(F.col("fail_count") >= min_length).select(
        "merchant_id",
        F.col("first.payment_id").alias("first_payment_id"),
        F.col("first.created_at").alias("streak_start"),
        "streak_end",
        "fail_count",
    )


def merchant_namesakes(merchants: DataFrame) -> DataFrame:
    """Groups of distinct merchant ids whose names match after NFKC, case and space folding."""
    keyed = merchants.where(F.col("merchant").isNotNull()).select(
        "merchant_id", "merchant", name_key(F.col("merchant")).alias("name_key")
    )
    groups = keyed.groupBy("name_key").agg(
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.count_distinct("merchant").alias("spellings"),
        F.array_sort(F.collect_set("merchant_id")).alias("merchant_ids"),
    )
    return groups.where(F.col("merchant_count") >= 2)


def clean_numeric(raw_amounts: DataFrame, column: str = "raw") -> DataFrame:
    """Every row with ``value`` parsed from amount text and a ``<column>_invalid`` flag.

    Blank and sentinel texts become 0 and are valid; unparsable texts become
    0 and are flagged instead of failing the job.
    """
    value, invalid = parse_amount(F.col(column))
    return raw_amounts.select("*", value.alias("value"), invalid.alias(f"{column}_invalid"))


def raw_amount_rejects(raw_amounts: DataFrame) -> DataFrame:
    """Exported amounts whose text cannot be read as a number."""
    _, invalid = parse_amount(F.col("raw"))
    return raw_amounts.where(invalid).select("row_id", "merchant_id", "field", "raw")


ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'payments' AS table_name, merchant_id FROM payments
  UNION ALL SELECT 'payment_changes', merchant_id FROM payment_changes
  UNION ALL SELECT 'adjustments', merchant_id FROM adjustments
  UNION ALL SELECT 'raw_amounts', merchant_id FROM raw_amounts
)
SELECT table_name, merchant_id, CAST(count(*) AS BIGINT) AS stored_rows
FROM refs
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY 1, 2
"""

DUPLICATE_PAYMENT_IDS_SQL = """
SELECT payment_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (merchant_id, status, method, provider, amount, created_at, finalized_at)) = 1 AS identical
FROM payments GROUP BY payment_id HAVING count(*) > 1
"""

VALIDATE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
r AS (
  SELECT payment_id, 'unknown_merchant' AS rule FROM p
  WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
  UNION ALL SELECT payment_id, 'null_amount' FROM p WHERE amount IS NULL
  UNION ALL SELECT payment_id, 'unknown_code' FROM p
  WHERE coalesce(status IN ('PAID', 'FAIL', 'PENDING', 'EXPIRED', 'REFUNDED', 'CANCELED'), false) = false
     OR coalesce(method IN ('PIX', 'PIXOUT', 'FEE', 'BOLETO', 'CARD', 'TED'), false) = false
  UNION ALL SELECT payment_id, 'paid_unfinalized' FROM p WHERE status = 'PAID' AND finalized_at IS NULL
  UNION ALL SELECT payment_id, 'finalized_before_created' FROM p WHERE finalized_at < created_at
)
SELECT payment_id, rule FROM r
"""

ADJUSTMENT_DOUBLE_ENTRIES_SQL = """
WITH c AS (
  SELECT a.adjustment_id, b.adjustment_id AS duplicate_of, a.merchant_id, a.amount,
         (epoch_us(a.created_at) - epoch_us(b.created_at)) / 1e6 AS seconds_after,
         row_number() OVER (PARTITION BY a.adjustment_id ORDER BY b.created_at, b.adjustment_id) AS rn
  FROM adjustments a JOIN adjustments b
    ON a.merchant_id = b.merchant_id AND a.description = b.description AND a.amount = b.amount
   AND (b.created_at >= a.created_at - INTERVAL 60 SECOND AND b.created_at < a.created_at
        OR b.created_at = a.created_at AND b.adjustment_id < a.adjustment_id)
)
SELECT adjustment_id, duplicate_of, merchant_id, amount, CAST(seconds_after AS DOUBLE) AS seconds_after
FROM c WHERE rn = 1
"""

FAILURE_STREAKS_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, merchant_id, status, created_at FROM payments
  WHERE method IN ('PIX', 'PIXOUT') AND status IN ('PAID', 'FAIL')
), r AS (
  SELECT *, sum(CASE WHEN status = 'PAID' THEN 1 ELSE 0 END)
              OVER (PARTITION BY merchant_id ORDER BY created_at, payment_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
), s AS (
  SELECT merchant_id, run, arg_min(payment_id, (created_at, payment_id)) AS first_payment_id,
         min(created_at) AS streak_start, max(created_at) AS streak_end, count(*) AS fail_count
  FROM r WHERE status = 'FAIL' GROUP BY 1, 2
)
SELECT merchant_id, first_payment_id, streak_start, streak_end, CAST(fail_count AS BIGINT) AS fail_count
FROM s WHERE fail_count >= 3
"""

RAW_AMOUNT_REJECTS_SQL = r"""
WITH s AS (
  SELECT *, regexp_replace(raw, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS t
  FROM raw_amounts
), c AS (
  SELECT *, raw IS NULL OR t = '' OR lower(t) IN ('none', 'nan') AS blank,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t AS DOUBLE) END AS v
  FROM s
)
SELECT row_id, merchant_id, field, raw FROM c
WHERE NOT blank AND (v IS NULL OR isinf(v) OR isnan(v))
"""

CLEAN_NUMERIC_SQL = r"""
WITH s AS (
  SELECT *, regexp_replace(raw, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS t
  FROM raw_amounts
), c AS (
  SELECT *, raw IS NULL OR t = '' OR lower(t) IN ('none', 'nan') AS blank,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t AS DOUBLE) END AS v
  FROM s
)
SELECT row_id, merchant_id, field, raw, exported_at,
       CASE WHEN blank THEN 0.0 WHEN v IS NOT NULL AND NOT isinf(v) AND NOT isnan(v) THEN v ELSE 0.0 END AS value,
       NOT blank AND (v IS NULL OR isinf(v) OR isnan(v)) AS raw_invalid
FROM c
"""
