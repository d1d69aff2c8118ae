"""Reports without SQL checked against plain-Python brute force on small built rows.

All payments, adjustments and names below are made up for the tests.
"""

import unicodedata
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from paysight.operators import quality, withdrawals
from paysight.schemas import ADJUSTMENTS, MERCHANTS, PAYMENTS
from tests.compare import physical_plan

T0 = datetime(2024, 2, 14, 12, 0, tzinfo=timezone.utc)


def test_merchant_namesakes_matches_python(spark):
    # Made-up names: case, spacing, composed/decomposed accents, emoji, nulls.
    names = [
        (1, "Café Azul"),
        (2, "café azul"),
        (3, "  CAFÉ   AZUL "),
        (4, "Café Azul 😀"),
        (5, None),
        (6, "Loja\tBeta"),
        (7, "loja beta"),
        (8, "Unique"),
        (9, "Ｌｏｊａ Beta"),
    ]
    df = spark.createDataFrame([(i, n, None) for i, n in names], MERCHANTS)
    got = {
        r.name_key: (r.merchant_count, r.spellings, list(r.merchant_ids))
        for r in quality.merchant_namesakes(df).collect()
    }
    groups = {}
    for i, n in names:
        if n is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", n).lower().split())
        groups.setdefault(key, []).append((i, n))
    want = {
        k: (len({i for i, _ in v}), len({n for _, n in v}), sorted(i for i, _ in v))
        for k, v in groups.items()
        if len({i for i, _ in v}) >= 2
    }
    assert got == want


def _payment(pid, mid, status, method, created, finalized=None, amount="1.00"):
    return (pid, mid, status, method, "p", Decimal(amount), created, finalized)


def test_failure_streaks_across_chunks(spark):
    rows = []
    pid = 0
    # Merchant 1: PAID, 4 FAIL spanning several hours, PENDING inside the run, PAID, 2 FAIL.
    seq = ["PAID", "FAIL", "FAIL", "PENDING", "FAIL", "FAIL", "PAID", "FAIL", "FAIL"]
    for k, status in enumerate(seq):
        pid += 1
        rows.append(_payment(pid, 1, status, "PIX", T0 + timedelta(minutes=50 * k)))
    # Merchant 2: five FAILs at the same instant, ordered by payment id; one CARD payment ignored.
    for k in range(5):
        pid += 1
        rows.append(_payment(pid, 2, "FAIL", "PIXOUT", T0))
    pid += 1
    rows.append(_payment(pid, 2, "PAID", "CARD", T0))
    df = spark.createDataFrame(rows, PAYMENTS)
    df = df.unionByName(df)
    got = sorted(
        (r.merchant_id, r.first_payment_id, r.fail_count) for r in quality.failure_streaks(df, 3).collect()
    )
    assert got == [(1, 2, 4), (2, 10, 5)]


def test_adjustment_double_entries_bucket_edges(spark):
    base = datetime(2024, 2, 14, 12, 0, 59, tzinfo=timezone.utc)
    rows = [
        (1, 7, "refund", Decimal("5.00"), base),
        (2, 7, "refund", Decimal("5.00"), base + timedelta(seconds=2)),
        (3, 7, "refund", Decimal("5.00"), base + timedelta(seconds=61)),
        (4, 7, "refund", Decimal("5.00"), base + timedelta(seconds=200)),
        (5, 7, "Refund", Decimal("5.00"), base + timedelta(seconds=201)),
        (6, 8, "fee", Decimal("1.00"), base),
        (7, 8, "fee", Decimal("1.00"), base),
        (8, None, "fee", Decimal("1.00"), base),
    ]
    df = spark.createDataFrame(rows, "adjustment_id bigint, merchant_id bigint, description string, amount decimal(18,2), created_at timestamp")
    got = sorted((r.adjustment_id, r.duplicate_of, r.seconds_after) for r in quality.adjustment_double_entries(df).collect())
    assert got == [(2, 1, 2.0), (3, 2, 59.0), (7, 6, 0.0)]


def test_adjustment_double_entries_in_bulk(spark):
    """Entries of one merchant close together equal a comparison of all pairs; repeated times and bucket edges included."""
    micros = [(i * 7_919_000) % 300_000_000 for i in range(120)] + [0, 0, 60_000_000, 120_000_000, 120_000_000]
    base = datetime(2024, 2, 14, 12, tzinfo=timezone.utc)
    rows = [(i, 7, "refund", Decimal(i % 3), base + timedelta(microseconds=t)) for i, t in enumerate(micros)]
    df = spark.createDataFrame(rows, ADJUSTMENTS)
    expected = {}
    for i, _, _, amount, at in rows:
        earlier = [
            (when, j) for j, _, _, a, when in rows
            if a == amount and (when, j) < (at, i) and at - when <= timedelta(seconds=60)
        ]
        if earlier:
            expected[i] = min(earlier)[1]
    got = quality.adjustment_double_entries(df).collect()
    assert len(got) == len(expected)
    assert {r.adjustment_id: r.duplicate_of for r in got} == expected


def test_adjustment_double_entries_take_one_pass(spark):
    """40,000 entries of one merchant within a minute, without a frame that moves with each of them."""
    one = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "id as adjustment_id", "7L as merchant_id", "'refund' as description", "cast(5 as decimal(18,2)) as amount",
        "timestamp_micros(1707912000000000 + id * 1000) as created_at",
    )
    found = quality.adjustment_double_entries(one)
    assert "RangeFrame" not in physical_plan(found)
    assert tuple(found.agg(F.count("*"), F.max("duplicate_of")).first()) == (39_999, 0)


def test_approximate_quantiles_within_rank_band(spark):
    import math

    amounts = [Decimal(str(x)) for x in range(1, 1001)]
    rows = [
        _payment(i, 1, "PAID", "PIXOUT", T0, T0 + timedelta(hours=1), str(a)) for i, a in enumerate(amounts, start=1)
    ]
    df = spark.createDataFrame(rows, PAYMENTS)
    merchants = spark.createDataFrame([(1, "Alpha", None)], MERCHANTS)
    r = withdrawals.approx_withdrawal_quantiles(df, merchants, as_of=T0 + timedelta(hours=2)).collect()[0]
    values = sorted(float(a) for a in amounts)

    def exact(p):
        return values[max(1, math.ceil(p * len(values))) - 1]

    for q, got in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
        assert exact(max(0.0, q - 0.01)) <= got <= exact(min(1.0, q + 0.01))
    assert r.withdrawals == 1000


def test_lookup_join_salted_equals_broadcast(spark):
    from paysight.operators.common import lookup_join

    # One hot key holding most rows, a few others, and keys missing from the lookup.
    big = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(600)], "payment_id bigint, merchant_id bigint")
    lookup = spark.createDataFrame([(m, f"m{m}") for m in (1, 2, 3, 4)], "merchant_id bigint, merchant string")
    broadcast = lookup_join(big, lookup, "merchant_id", spread_by="payment_id")
    salted = lookup_join(big, lookup, "merchant_id", spread_by="payment_id", max_broadcast_rows=0, salt=8)
    assert sorted(broadcast.collect()) == sorted(salted.select(*broadcast.columns).collect())
    assert salted.count() == 600
