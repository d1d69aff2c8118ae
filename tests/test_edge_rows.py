"""Hand-written rows covering exact bounds, namesakes, orphans, repeated minutes and null rules.

All names, amounts and times below are made up for the tests. as_of is
2024-02-14 20:30 UTC (17:30 in America/Sao_Paulo).
"""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from paysight.operators import banking, indicators, ledger, quality, withdrawals
from paysight.schemas import ADJUSTMENTS, BANK_BALANCES, MERCHANTS, PAYMENTS

AS_OF = "2024-02-14 20:30:00"


def t(s):
    return None if s is None else datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def d(s):
    return None if s is None else Decimal(s)


MERCHANT_ROWS = [
    (1, "Alpha", d("100.125")),
    (2, "Beta", None),
    (3, "Beta", d("1.015")),
    (4, "Delta", d("-5.50")),
    (5, "Echo", d("0")),
]

# (id, merchant, status, method, provider, amount, created, finalized)
PAYMENT_ROWS = [
    (1, 1, "PAID", "PIX", "p1", "10.00", "2024-02-14 19:30:00", None),
    (2, 1, "PAID", "PIX", "p1", "20.00", "2024-02-14 19:30:40", None),
    (3, 1, "PAID", "PIX", "p1", "30.00", "2024-02-14 20:00:00", None),
    (4, 1, "PAID", "FEE", "p1", "1.50", "2024-02-14 03:00:00", None),
    (5, 1, "PAID", "FEE", "p1", "2.00", "2024-02-14 02:59:59", None),
    (6, 1, "FAIL", "PIX", "p1", "99.00", "2024-02-14 12:00:00", None),
    (7, 1, "PAID", "FEE", "p1", "4.00", "2024-02-01 02:59:59", None),
    (8, 2, "PAID", "PIX", "p1", "5.00", "2024-02-14 20:10:00", None),
    (9, 3, "PAID", "PIX", "p1", "7.00", "2024-02-14 10:00:00", None),
    (10, 3, "PENDING", "PIX", "p1", "8.00", "2024-02-14 11:00:00", None),
    (11, 1, "PAID", "PIXOUT", "p2", "100.00", "2024-02-13 12:00:00", "2024-02-14 14:59:59"),
    (12, 1, "PAID", "PIXOUT", "p2", "300.00", "2024-02-13 12:00:00", "2024-02-14 15:00:00"),
    (13, 1, "PAID", "PIXOUT", "p2", "200.00", "2024-02-13 12:00:00", "2024-02-14 20:30:00"),
    (14, 1, "PAID", "PIXOUT", "p2", "900.00", "2024-01-15 12:00:00", "2024-01-15 20:29:59"),
    (15, 4, "PAID", "PIXOUT", "p2", "50.00", "2024-02-13 12:00:00", "2024-02-13 20:30:00"),
    (16, 99, "PAID", "PIX", "p1", "1.00", "2024-02-14 12:00:00", None),
    (17, 1, "PAID", "FEE", "p1", "6.00", "2024-02-14 20:30:01", None),
    (18, 5, "PAID", "FEE", "p1", "3.00", "2024-02-14 13:00:00", None),
]

ADJUSTMENT_ROWS = [
    (1, 1, "refund", "10.00", "2024-02-14 12:00:10"),
    (2, 1, "refund", "-4.00", "2024-02-14 12:00:50"),
    (3, 2, "bonus", "5.00", "2024-02-14 13:00:05"),
    (4, 3, "bonus", "5.00", "2024-02-14 13:00:30"),
    (5, 99, "fix", "1.00", "2024-02-14 14:00:00"),
    (6, 1, "refund", "7.00", "2024-02-14 02:59:59"),
]

BANK_ROWS = [
    (1, "bank_a", "500.00", "2024-02-14 20:00:10"),
    (2, "bank_a", "450.00", "2024-02-14 20:00:50"),
    (3, "bank_b", "70.00", "2024-02-14 02:10:00"),
    (4, "bank_c", "9.00", "2024-02-14 19:00:00"),
    (5, "bank_a", "1.00", None),
    (6, "bank_b", "80.00", "2024-02-14 20:30:01"),
]


@pytest.fixture(scope="module")
def frames(spark):
    payments = spark.createDataFrame(
        [(i, m, s, me, p, d(a), t(c), t(f)) for i, m, s, me, p, a, c, f in PAYMENT_ROWS], PAYMENTS
    )
    # Every payment stored twice: copies must never change a result.
    payments = payments.unionByName(payments)
    merchants = spark.createDataFrame(MERCHANT_ROWS, MERCHANTS)
    adjustments = spark.createDataFrame([(i, m, s, d(a), t(c)) for i, m, s, a, c in ADJUSTMENT_ROWS], ADJUSTMENTS)
    bank = spark.createDataFrame([(i, a, d(b), t(o)) for i, a, b, o in BANK_ROWS], BANK_BALANCES)
    return payments, merchants, adjustments, bank


def by_id(df, col):
    return {r["merchant_id"]: r[col] for r in df.collect()}


def test_daily_payment_rollup(frames):
    payments, merchants, _, _ = frames
    rows = {
        (r.merchant, r.provider, r.method): (str(r.day), r.payment_count, r.volume)
        for r in ledger.daily_payment_rollup(payments, merchants, AS_OF).collect()
    }
    assert rows == {
        ("Alpha", "p1", "PIX"): ("2024-02-14", 3, Decimal("60.00")),
        ("Alpha", "p1", "FEE"): ("2024-02-14", 1, Decimal("1.50")),
        ("Beta", "p1", "PIX"): ("2024-02-14", 2, Decimal("12.00")),
        ("Echo", "p1", "FEE"): ("2024-02-14", 1, Decimal("3.00")),
    }


def test_backoffice_adjustments_and_limit(frames):
    _, merchants, adjustments, _ = frames
    rows = sorted(
        (r.merchant or "", r.description, r.total, r.minute)
        for r in ledger.backoffice_adjustments(adjustments, merchants, AS_OF).collect()
    )
    assert rows == [
        ("", "fix", Decimal("1.00"), "2024-02-14 11:00"),
        ("Alpha", "refund", Decimal("6.00"), "2024-02-14 09:00"),
        ("Beta", "bonus", Decimal("5.00"), "2024-02-14 10:00"),
    ]
    limited = ledger.backoffice_adjustments(adjustments, merchants, AS_OF, limit=3).collect()
    assert sorted(r.merchant for r in limited) == ["Alpha", "Beta"]


def test_merchant_balances_round_half_even_in_decimal(frames):
    _, merchants, _, _ = frames
    got = by_id(ledger.merchant_balances(merchants), "balance")
    assert got == {1: Decimal("100.12"), 2: Decimal("0.00"), 3: Decimal("1.02"), 4: Decimal("-5.50"), 5: Decimal("0.00")}


def test_latest_bank_balance(frames):
    *_, bank = frames
    rows = {
        r.account: (str(r.observed_minute), r.balance)
        for r in banking.latest_bank_balance(bank, AS_OF, accounts=["bank_a", "bank_b"]).collect()
    }
    assert rows == {"bank_a": ("2024-02-14 17:00:00", Decimal("450.00")), "bank_b": ("2024-02-13 23:10:00", Decimal("70.00"))}


def test_merchant_min_balance(frames):
    _, merchants, _, _ = frames
    got = by_id(ledger.merchant_min_balance(merchants), "min_balance")
    assert got == {1: Decimal("100.1250"), 2: None, 3: Decimal("1.0150"), 4: Decimal("-5.5000"), 5: Decimal("0.0000")}


def test_indicators(frames):
    payments, merchants, _, _ = frames
    assert by_id(indicators.pix_rate_per_minute(payments, merchants, AS_OF), "pix_per_minute") == {1: 1.5, 2: 1.0}
    assert by_id(indicators.daily_pix_count(payments, merchants, AS_OF), "pix_count") == {1: 3, 2: 1, 3: 1}
    assert by_id(indicators.daily_fee_revenue(payments, merchants, AS_OF), "daily_revenue") == {
        1: Decimal("1.50"),
        5: Decimal("3.00"),
    }
    assert by_id(indicators.monthly_fee_revenue(payments, merchants, AS_OF), "monthly_revenue") == {
        1: Decimal("3.50"),
        5: Decimal("3.00"),
    }
    assert by_id(indicators.conversion_rate(payments, merchants, AS_OF), "conversion_rate") == {
        1: 0.8,
        2: 1.0,
        3: 0.5,
        5: 1.0,
    }
    assert by_id(indicators.failure_rate(payments, merchants, AS_OF), "failure_rate") == {1: 0.2, 2: 0.0, 3: 0.0, 5: 0.0}


def test_withdrawals(frames):
    payments, merchants, _, _ = frames
    hourly = sorted(
        (r.merchant_id, str(r.hour), r.payment_count, r.volume)
        for r in withdrawals.hourly_withdrawals(payments, merchants, end=AS_OF).collect()
    )
    assert hourly == [
        (1, "2024-02-14 11:00:00", 1, Decimal("100.00")),
        (1, "2024-02-14 12:00:00", 1, Decimal("300.00")),
        (1, "2024-02-14 17:00:00", 1, Decimal("200.00")),
        (4, "2024-02-13 17:00:00", 1, Decimal("50.00")),
    ]
    base = {r.merchant_id: r for r in withdrawals.withdrawal_baseline(payments, merchants, AS_OF).collect()}
    m1 = base[1]
    assert (m1.mean_1h_volume, m1.std_1h_volume, m1.mean_1h_count, m1.std_1h_count) == (200.0, 100.0, 1.0, 0.0)
    assert m1.mean_12h_volume == 300.0 and abs(m1.std_12h_volume - 282.842712) < 1e-6
    assert m1.mean_12h_count == 1.5 and abs(m1.std_12h_count - 0.707107) < 1e-6
    assert (m1.mean_1d_volume, m1.std_1d_volume, m1.mean_1d_count, m1.std_1d_count) == (600.0, None, 3.0, None)
    m4 = base[4]
    for g in ("1h", "12h", "1d"):
        assert (m4[f"mean_{g}_volume"], m4[f"std_{g}_volume"], m4[f"mean_{g}_count"], m4[f"std_{g}_count"]) == (
            50.0,
            None,
            1.0,
            None,
        )
    recent = {
        r.merchant_id: (r.withdrawn_1h, r.withdrawn_12h, r.withdrawn_24h)
        for r in withdrawals.recent_withdrawals(payments, merchants, AS_OF).collect()
    }
    assert recent == {
        1: (Decimal("200.00"), Decimal("600.00"), Decimal("600.00")),
        4: (None, None, Decimal("50.00")),
    }


def test_board_null_rules(frames):
    payments, merchants, _, _ = frames
    board = {r.merchant_id: r for r in indicators.merchant_indicators(payments, merchants, AS_OF).collect()}
    assert sorted(board) == [1, 2, 3, 5]
    assert (board[1].daily_revenue, board[1].pix_per_minute, board[1].pix_count) == (Decimal("1.50"), 1.5, 3)
    for m in (2, 3):
        assert (board[m].daily_revenue, board[m].pix_per_minute, board[m].pix_count) == (None, None, None)
    assert (board[5].daily_revenue, board[5].pix_per_minute, board[5].pix_count) == (Decimal("3.00"), 0.0, 0)
    assert board[1].withdrawn_12h == Decimal("600.00") and board[1].mean_1d_volume == 600.0


def test_board_empty_input_keeps_schema(frames, spark):
    payments, merchants, _, _ = frames
    empty = payments.limit(0)
    board = indicators.merchant_indicators(empty, merchants, AS_OF)
    assert board.columns == indicators.BOARD_COLUMNS
    assert board.count() == 0


def test_stamp(frames):
    payments, merchants, _, _ = frames
    stamps = {r.refreshed_at for r in indicators.stamp_indicator_board(payments, merchants, AS_OF).collect()}
    assert stamps == {"14/02/2024 17:30:00"}


def test_clean_numeric(spark):
    # Made-up exported texts, including deliberately malformed ones.
    texts = {
        " 12.5 ": (12.5, False),
        "1e3": (1000.0, False),
        None: (0.0, False),
        "": (0.0, False),
        "None": (0.0, False),
        "NaN": (0.0, False),
        "　\t7 ": (7.0, False),
        "-.5": (-0.5, False),
        "1e-999": (0.0, False),
        "1,5": (0.0, True),
        "inf": (0.0, True),
        "-nan": (0.0, True),
        "1_000": (0.0, True),
        "R$ 10,00": (0.0, True),
        "1e999": (0.0, True),
        "１２": (0.0, True),
        "−5": (0.0, True),
        "0x1A": (0.0, True),
        "1 000": (0.0, True),
        ".": (0.0, True),
        "1d": (0.0, True),
    }
    rows = [(i, 1, "balance", raw, t("2024-02-14 00:00:00")) for i, raw in enumerate(texts)]
    df = spark.createDataFrame(rows, "row_id bigint, merchant_id bigint, field string, raw string, exported_at timestamp")
    got = {r.raw: (r.value, r.raw_invalid) for r in quality.clean_numeric(df).collect()}
    assert got == texts
    rejects = {r.raw for r in quality.raw_amount_rejects(df).collect()}
    assert rejects == {k for k, (_, bad) in texts.items() if bad}
