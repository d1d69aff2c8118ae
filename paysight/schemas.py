"""Declared schemas of the input tables.

All times are instants (``TimestampType``); money is exact decimal.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
BALANCE = DecimalType(18, 4)

PAYMENTS = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("status", StringType()),
        StructField("method", StringType()),
        StructField("provider", StringType()),
        StructField("amount", MONEY),
        StructField("created_at", TimestampType()),
        StructField("finalized_at", TimestampType()),
    ]
)

PAYMENT_CHANGES = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("version", LongType()),
        *PAYMENTS.fields[1:],
        StructField("changed_at", TimestampType()),
    ]
)

MERCHANTS = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("merchant", StringType()),
        StructField("balance", BALANCE),
    ]
)

ADJUSTMENTS = StructType(
    [
        StructField("adjustment_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("description", StringType()),
        StructField("amount", MONEY),
        StructField("created_at", TimestampType()),
    ]
)

BANK_BALANCES = StructType(
    [
        StructField("observation_id", LongType()),
        StructField("account", StringType()),
        StructField("balance", MONEY),
        StructField("observed_at", TimestampType()),
    ]
)

RAW_AMOUNTS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("field", StringType()),
        StructField("raw", StringType()),
        StructField("exported_at", TimestampType()),
    ]
)

OPENING_BALANCES = StructType([StructField("merchant_id", LongType()), StructField("balance", DecimalType(18, 4))])

PAYMENT_DELETIONS = StructType(
    [StructField("payment_id", LongType()), StructField("version", LongType()), StructField("deleted_at", TimestampType())]
)

TABLES = {
    "payment_deletions": PAYMENT_DELETIONS,
    "opening_balances": OPENING_BALANCES,
    "payments": PAYMENTS,
    "payment_changes": PAYMENT_CHANGES,
    "merchants": MERCHANTS,
    "adjustments": ADJUSTMENTS,
    "bank_balances": BANK_BALANCES,
    "raw_amounts": RAW_AMOUNTS,
}

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]


# Published report tables.

TOTAL = DecimalType(28, 2)

PAYMENT_ROLLUP = StructType(
    [
        StructField("day", DateType()),
        StructField("merchant", StringType()),
        StructField("provider", StringType()),
        StructField("method", StringType()),
        StructField("payment_count", LongType()),
        StructField("volume", TOTAL),
    ]
)

PAYMENT_HISTORY = StructType(
    [
        PAYMENTS["payment_id"],
        StructField("version", LongType()),
        *PAYMENTS.fields[1:],
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("deleted", BooleanType()),
    ]
)

ADJUSTMENT_ROLLUP = StructType(
    [
        StructField("day", DateType()),
        StructField("merchant", StringType()),
        StructField("description", StringType()),
        StructField("total", TOTAL),
        StructField("minute", StringType()),
    ]
)

MERCHANT_BALANCES = StructType(
    [
        StructField("merchant", StringType()),
        StructField("balance", MONEY),
        StructField("merchant_id", LongType()),
    ]
)

LATEST_BANK_BALANCES = StructType(
    [
        StructField("observed_minute", TimestampNTZType()),
        StructField("account", StringType()),
        StructField("balance", MONEY),
        StructField("observation_id", LongType()),
        StructField("observed_at", TimestampType()),
    ]
)

_BOARD_MEASURES = [
    ("daily_revenue", TOTAL),
    ("pix_per_minute", DoubleType()),
    ("pix_count", LongType()),
    ("monthly_revenue", TOTAL),
    ("conversion_rate", DoubleType()),
    ("failure_rate", DoubleType()),
    *[
        (f"{stat}_{grain}_{measure}", DoubleType())
        for grain in ("1h", "12h", "1d")
        for stat, measure in (("mean", "volume"), ("std", "volume"), ("mean", "count"), ("std", "count"))
    ],
    ("withdrawn_1h", TOTAL),
    ("withdrawn_12h", TOTAL),
    ("withdrawn_24h", TOTAL),
]

STAMPED_BOARD = StructType(
    [
        StructField("merchant_id", LongType()),
        StructField("merchant", StringType()),
        *[StructField(name, dtype) for name, dtype in _BOARD_MEASURES],
        StructField("refreshed_at", StringType()),
    ]
)

REFRESH_LOG = StructType(
    [
        StructField("table_name", StringType()),
        StructField("refreshed_at", StringType()),
        StructField("rows", LongType()),
    ]
)

