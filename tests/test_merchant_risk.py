"""Funding, falls, phases, names and active merchants against plain loops over small made-up tables."""

import random
from collections import Counter, deque
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.operators import funds, reliability, usage, withdrawals
from paysight.plans import maintenance, reports
from paysight.schemas import PAYMENTS
from paysight.sources.tables import Tables
from tests.compare import data_dir

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up_payments(spark, seed, count, merchants=2):
    """Payments with many equal times and amounts, so that borders and ties meet."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        at = START + timedelta(minutes=draw.randrange(0, 3000, 7))
        method = draw.choice(["PIX", "PIX", "PIXOUT", "FEE"])
        amount = Decimal(draw.choice([-5, 0, 1, 10, 10, 25]))
        rows.append((i, draw.randrange(merchants), draw.choice(["PAID", "PAID", "FAIL"]), method, draw.choice(["x", None]), amount, at, at))
    return spark.createDataFrame(rows, PAYMENTS), rows


def movements(rows, merchant, opening):
    moved = [(r[6], r[3], r[0], r[5] if r[3] == "PIX" else -r[5]) for r in rows if r[1] == merchant and r[2] == "PAID"]
    return [(None, "OPENING", None, opening), *sorted(moved)]


@pytest.mark.parametrize("most_rows", [50, 10**6])
def test_funding_and_falls_of_hot_merchants(spark, most_rows):
    payments, rows = made_up_payments(spark, 1, 600)
    adjustments = spark.createDataFrame([], "adjustment_id long, merchant_id long, description string, amount decimal(18,2), created_at timestamp")
    opening = spark.createDataFrame([(0, Decimal(40)), (1, Decimal(-30))], "merchant_id long, balance decimal(18,4)")
    merchants = spark.createDataFrame([(0, "a", None), (1, "b", None), (2, "idle", None)], "merchant_id long, merchant string, balance decimal(18,4)")
    inputs = payments, adjustments, opening, merchants
    found = {(r[0], r[1], r[2]): r.amount for r in funds.withdrawal_funding(funds.money_moved(*inputs), most_rows).collect()}
    falls = {r.merchant_id: r for r in funds.merchant_max_drawdown(*inputs).collect()}
    want = {}
    for merchant, start in ((0, 40), (1, -30)):
        moved = movements(rows, merchant, start)
        credits = deque([kind, source, amount] for _, kind, source, amount in moved if amount > 0)
        balance, balances = 0, []
        for at, kind, source, amount in moved:
            balance += amount
            balances.append((balance, at))
            left = -amount
            while left > 0:
                part = min(left, credits[0][2]) if credits else left
                if kind == "PIXOUT":
                    want[(source, *(credits[0][:2] if credits else (None, None)))] = part
                left -= part
                if credits:
                    credits[0][2] -= part
                    if not credits[0][2]:
                        credits.popleft()
        deepest = max((max(b for b, _ in balances[:i]) - balances[i][0], -i) for i in range(1, len(balances)))
        low = -deepest[1]
        peak = max(b for b, _ in balances[:low])
        row = falls[merchant]
        assert (row.max_fall, row.peak_balance, row.low_balance) == (deepest[0], peak, balances[low][0])
        assert row.low_at.astimezone(timezone.utc) == balances[low][1]
        assert (row.peak_at and row.peak_at.astimezone(timezone.utc)) == [at for b, at in balances[:low] if b == peak][-1]
    assert found == want and set(falls) == {0, 1}


def test_outages_across_chunks(spark):
    payments, rows = made_up_payments(spark, 5, 800)
    found = {tuple(r)[1:2] + tuple(r)[5:] for r in reliability.provider_outages(payments, alarm=9, rise=2).collect()}
    want = set()
    for provider in ("x", None):
        score, phase = 0, []
        for row in [*sorted((r for r in rows if r[4] == provider), key=lambda r: (r[6], r[0])), None]:
            score = 0 if row is None else max(0, score + (2 if row[2] == "FAIL" else -1))
            if score:
                phase.append((score, row))
                continue
            if phase and max(s for s, _ in phase) >= 9:
                peak = max(s for s, _ in phase)
                part = phase[: [s for s, _ in phase].index(peak) + 1]
                want.add((phase[0][1][0], len(part), sum(r[2] == "FAIL" for _, r in part), peak))
            phase = []
    assert found == want and len(want) > 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_times_within_minutes_fall_into_many_chunks(spark):
    times = spark.range(1, 600_000_000, 50_000).select(F.col("id"), reliability.duration_chunk("id").alias("chunk"))
    chunks = [r.chunk for r in times.orderBy("id").collect()]
    assert chunks == sorted(chunks) and max(Counter(chunks).values()) < 20


def test_cells_of_large_merchants_are_looked_up_without_a_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = spark.createDataFrame([], "merchant_id long, kind string, source_id long, amount decimal(32,4), credits decimal(32,4), debits decimal(32,4)")
        plan = funds.withdrawal_funding(moved)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [merchant_id" in plan and "LeftOuter, BuildRight" in plan


def test_active_merchants_within_five_percent(spark, scratch_dir):
    root = data_dir("sf0.01")
    by_day = {}
    for r in Tables(spark, root).payments.where("status = 'PAID'").selectExpr("date(from_utc_timestamp(created_at, 'America/Sao_Paulo')) d", "merchant_id m").distinct().collect():
        by_day.setdefault(r.d, set()).add(r.m)
    found = reports.active_merchants_any_period(spark, root).collect()
    assert len(found) == 45 * 46 // 2
    for first, last, count in found:
        exact = len(set().union(*(by_day.get(first + timedelta(n), ()) for n in range((last - first).days + 1))))
        assert abs(count - exact) <= 0.05 * exact
    quiet = [date(2023, 5, 1), date(2024, 1, 2)]
    again = maintenance.active_merchants_job(spark, root, scratch_dir, days=quiet).collect()
    assert {(r[0], r[1]): r[2] for r in again}[quiet[0], quiet[0]] == 0


def test_pause_of_just_the_limit_keeps_a_session(spark):
    minutes = [0, 10, 20, 50, 80, 111, 120]  # 20 minutes apart on average
    rows = [(i, 1, "PAID", "PIX", None, None, START + timedelta(minutes=m), None) for i, m in enumerate(minutes)]
    found = usage.payment_sessions(spark.createDataFrame([*rows, rows[0]], PAYMENTS), factor=1.5)
    assert sorted(r.payment_count for r in found.collect()) == [2, 5]


def test_a_merchant_with_few_withdrawal_hours_can_stand_out(spark):
    volumes = [10, 12, 11, 9, 1000]
    rows = [(i, 1, "PAID", "PIXOUT", None, Decimal(v), START, START + timedelta(hours=i)) for i, v in enumerate(volumes)]
    merchants = spark.createDataFrame([(1, "a")], "merchant_id long, merchant string")
    levels = withdrawals.hourly_withdrawal_levels(spark.createDataFrame(rows, PAYMENTS), merchants).orderBy("hour").collect()
    assert levels[0].mean_1h_volume is None and levels[-1].mean_1h_volume == 10.5
    assert (1000 - 10.5) / levels[-1].std_1h_volume > 3
