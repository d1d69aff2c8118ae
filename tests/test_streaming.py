"""Streams fed in several files, out of order, with copies and a restart, equal their batch reports.

All rows are made up for the tests.
"""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysight.operators import banking, changes, indicators, ledger, quality
from paysight.plans import streams
from paysight.schemas import BANK_BALANCES, MERCHANTS, PAYMENT_CHANGES, PAYMENTS
from paysight.functions.time import max_instant
from paysight.streaming import jobs
from tests.compare import assert_same_rows, data_dir, rows_of_spark

T0 = datetime(2024, 2, 14, 12, 0, tzinfo=timezone.utc)


def _pay(pid, mid, status, method, created, finalized=None, amount="10.00", provider="p1"):
    return (pid, mid, status, method, provider, None if amount is None else Decimal(amount), created, finalized)


PAYMENT_BATCHES = [
    [
        _pay(1, 1, "PAID", "PIX", T0),
        _pay(2, 1, "PAID", "FEE", T0 + timedelta(minutes=1), amount="1.00"),
        _pay(3, 2, "PAID", "PIXOUT", T0, T0 + timedelta(hours=2), amount="50.00"),
        _pay(4, 3, "FAIL", "PIX", T0),
    ],
    [
        _pay(1, 1, "PAID", "PIX", T0),
        _pay(5, 1, "PAID", "PIX", T0 - timedelta(hours=20)),
        _pay(6, 2, "PAID", "PIX", T0 + timedelta(days=1), provider=None),
        _pay(7, 99, "PAID", "PIX", T0),
    ],
    [
        _pay(3, 2, "PAID", "PIXOUT", T0, T0 + timedelta(hours=2), amount="50.00"),
        _pay(8, 1, "PAID", "PIX", T0 - timedelta(hours=12)),
        _pay(9, 2, "PAID", "PIXOUT", T0 + timedelta(days=1), T0 + timedelta(days=1, hours=1), amount=None),
    ],
]

MERCHANT_ROWS = [(1, "Alpha", None), (2, "Beta", None), (3, "Beta", None)]


def _write_batches(spark, folder, batches, schema, name):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _drain_twice(spark, folder, schema, name, start_query, first_batches, later_batches):
    """Feed ``first_batches``, drain, stop; add ``later_batches``; restart on the same checkpoint."""
    _write_batches(spark, folder, first_batches, schema, name)
    src = jobs.file_stream(spark, folder, schema, pattern=f"{name}-*.parquet", files_per_batch=1)
    jobs.run(start_query(src))
    _write_batches(spark, folder + "-later", later_batches, schema, name)
    for f in sorted(os.listdir(folder + "-later")):
        if f.endswith(".parquet") and f.startswith(name):
            os.rename(os.path.join(folder + "-later", f), os.path.join(folder, f"{name}-{len(first_batches):03d}-{f}"))
    src = jobs.file_stream(spark, folder, schema, pattern=f"{name}-*.parquet", files_per_batch=1)
    jobs.run(start_query(src))


@pytest.fixture()
def merchants(spark):
    return spark.createDataFrame(MERCHANT_ROWS, MERCHANTS)


def test_stream_daily_payment_rollup_restart(spark, merchants, scratch_dir):
    out, chk = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    _drain_twice(
        spark,
        os.path.join(scratch_dir, "in"),
        PAYMENTS,
        "payments",
        lambda src: jobs.stream_daily_payment_rollup(src, merchants, out, chk),
        PAYMENT_BATCHES[:2],
        PAYMENT_BATCHES[2:],
    )
    allrows = spark.createDataFrame([r for b in PAYMENT_BATCHES for r in b], PAYMENTS)
    want = rows_of_spark(ledger.backfill_daily_payment_rollup(allrows, merchants))
    assert_same_rows(rows_of_spark(jobs.read_daily_payment_rollup(spark, out)), want, "daily rollup")


def test_payments_are_not_kept_in_executor_memory_and_count_once_at_any_time(spark, merchants, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    late = T0 - timedelta(days=9)
    batches = [[_pay(1, 1, "PAID", "PIX", late), _pay(2, 1, "PAID", "PIX", T0)], [_pay(1, 1, "PAID", "PIX", late), _pay(3, 1, "PAID", "PIX", late)]]
    _write_batches(spark, source, batches, PAYMENTS, "payments")
    out = os.path.join(scratch_dir, "t")
    query = jobs.stream_daily_payment_rollup(
        jobs.file_stream(spark, source, PAYMENTS, files_per_batch=1), merchants, out, os.path.join(scratch_dir, "c")
    )
    jobs.run(query)
    assert all(not progress.stateOperators for progress in query.recentProgress)
    counts = {r.day: r.payment_count for r in jobs.read_daily_payment_rollup(spark, out).collect()}
    assert counts == {late.date(): 2, T0.date(): 1}


def test_stream_hourly_withdrawals_and_validation(spark, merchants, scratch_dir):
    out, chk = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    _drain_twice(
        spark,
        os.path.join(scratch_dir, "in"),
        PAYMENTS,
        "payments",
        lambda src: jobs.stream_payment_validation(src, merchants, out, chk),
        PAYMENT_BATCHES[:2],
        PAYMENT_BATCHES[2:],
    )
    allrows = spark.createDataFrame([r for b in PAYMENT_BATCHES for r in b], PAYMENTS)
    want = rows_of_spark(quality.validate_payments(allrows, merchants))
    assert_same_rows(rows_of_spark(jobs.read_quarantine(spark, out)), want, "validation")


def test_stream_latest_bank_balance_out_of_order(spark, scratch_dir):
    batches = [
        [(1, "acc_a", Decimal("10.00"), T0), (2, "acc_b", Decimal("5.00"), T0)],
        [(3, "acc_a", Decimal("99.00"), T0 - timedelta(hours=1)), (4, "acc_b", Decimal("6.00"), None)],
        [(5, "acc_a", Decimal("11.00"), T0), (6, "acc_b", Decimal("7.00"), T0 + timedelta(minutes=5))],
    ]
    out, chk = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    _drain_twice(
        spark,
        os.path.join(scratch_dir, "in"),
        BANK_BALANCES,
        "bank",
        lambda src: jobs.stream_latest_bank_balance(src, out, chk),
        batches[:2],
        batches[2:],
    )
    got = {r.account: (r.observation_id, r.balance) for r in jobs.read_latest_bank_balance(spark, out).collect()}
    assert got == {"acc_a": (5, Decimal("11.00")), "acc_b": (6, Decimal("7.00"))}
    allrows = spark.createDataFrame([r for b in batches for r in b], BANK_BALANCES)
    want = banking.bank_balance_daily_range(allrows)
    out2, chk2 = os.path.join(scratch_dir, "t2"), os.path.join(scratch_dir, "c2")
    src = jobs.file_stream(spark, os.path.join(scratch_dir, "in"), BANK_BALANCES, pattern="bank-*.parquet", files_per_batch=1)
    jobs.run(jobs.stream_bank_balance_daily_range(src, out2, chk2))
    assert_same_rows(rows_of_spark(jobs.read_bank_balance_daily_range(spark, out2)), rows_of_spark(want), "daily range")


def test_stream_apply_payment_changes_versions_out_of_order(spark, scratch_dir):
    base = spark.createDataFrame([PAYMENT_BATCHES[0][0], PAYMENT_BATCHES[0][1]], PAYMENTS)

    def change(pid, version, status, at):
        return (pid, version, 1, status, "PIX", "p1", Decimal("10.00"), T0, None, at)

    batches = [
        [change(1, 3, "REFUNDED", T0 + timedelta(hours=3))],
        [change(1, 2, "PAID", T0 + timedelta(hours=2)), change(10, 1, "PENDING", T0 + timedelta(hours=1))],
        [change(1, 3, "REFUNDED", T0 + timedelta(hours=3)), change(10, 2, "EXPIRED", T0 + timedelta(hours=4))],
    ]
    out, chk = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    state = jobs.seed_payment_state(base, out)
    _drain_twice(
        spark,
        os.path.join(scratch_dir, "in"),
        PAYMENT_CHANGES,
        "changes",
        lambda src: jobs.stream_apply_payment_changes(src, state, chk, compact_every=2),
        batches[:2],
        batches[2:],
    )
    allchanges = spark.createDataFrame([r for b in batches for r in b], PAYMENT_CHANGES)
    want = rows_of_spark(changes.apply_payment_changes(base, allchanges))
    assert_same_rows(rows_of_spark(jobs.read_payment_state(state)), want, "current state")
    got = {r.payment_id: r.status for r in jobs.read_payment_state(state).collect()}
    assert got == {1: "REFUNDED", 2: "PAID", 10: "EXPIRED"}


def test_stream_merchant_indicators_equals_batch(spark):
    root = data_dir("sf0.001")
    got = streams.stream_merchant_indicators(spark, root)
    from paysight.sources.tables import Tables

    t = Tables(spark, root)
    as_of = max_instant(t.payment_changes, "changed_at")
    state = changes.apply_payment_changes(t.payments, t.payment_changes)
    want = indicators.stamp_indicator_board(state, t.merchants, as_of)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "streamed board")


def test_withdrawal_alerts_last_and_do_not_depend_on_batches(spark, merchants, scratch_dir):
    usual = [
        _pay(100 + i, 1, "PAID", "PIXOUT", T0 - timedelta(days=3), T0 - timedelta(hours=5 + i), amount=str(10 + 5 * (i % 3)))
        for i in range(20)
    ]
    spike = [_pay(200, 1, "PAID", "PIXOUT", T0 - timedelta(days=1), T0 - timedelta(minutes=10), amount="5000.00")]
    later = [_pay(300 + i, 1, "PAID", "PIXOUT", T0, T0 + timedelta(days=20 * i, hours=1), amount="12.00") for i in range(4)]
    found = []
    for number, (first, second) in enumerate([([usual, spike], [spike, later]), ([later + spike], [usual[:7], usual[7:]])]):
        out, chk = os.path.join(scratch_dir, f"t{number}"), os.path.join(scratch_dir, f"c{number}")
        _drain_twice(
            spark,
            os.path.join(scratch_dir, f"in{number}"),
            PAYMENTS,
            "payments",
            lambda src: jobs.stream_withdrawal_alerts(src, merchants, out, chk),
            first,
            second,
        )
        found.append(rows_of_spark(jobs.read_alerts(spark, out)))
    assert_same_rows(*found, "alerts")
    assert [(r[0], r[2], r[3]) for r in found[0][1]] == [(1, "2024-02-14 11:00:00", 5000.0)]


def test_payment_state_compaction_keeps_results(spark, scratch_dir):
    base = spark.createDataFrame([PAYMENT_BATCHES[0][0], PAYMENT_BATCHES[0][1]], PAYMENTS)

    def change(pid, version, status, at):
        return (pid, version, 1, status, "PIX", "p1", Decimal("10.00"), T0, None, at)

    state = jobs.seed_payment_state(base, os.path.join(scratch_dir, "state"))
    batches = [
        [change(1, 2, "REFUNDED", T0 + timedelta(hours=1))],
        [change(10, 1, "PENDING", T0 + timedelta(hours=2))],
        [change(10, 2, "PAID", T0 + timedelta(hours=3)), change(1, 2, "REFUNDED", T0 + timedelta(hours=1))],
    ]
    state.append(spark.createDataFrame(batches[0], PAYMENT_CHANGES), 0)
    state.append(spark.createDataFrame(batches[1], PAYMENT_CHANGES), 1)
    state.compact()
    assert state.log().count() == 0
    state.append(spark.createDataFrame(batches[2], PAYMENT_CHANGES), 2)
    allchanges = spark.createDataFrame([r for b in batches for r in b], PAYMENT_CHANGES)
    want = rows_of_spark(changes.apply_payment_changes(base, allchanges))
    assert_same_rows(rows_of_spark(state.current()), want, "compacted state")
    assert state.newest_change() == T0 + timedelta(hours=3)


def test_stream_minute_and_hour_rollups_restart(spark, merchants, scratch_dir):
    from paysight.operators import withdrawals
    from paysight.schemas import ADJUSTMENTS

    allrows = spark.createDataFrame([r for b in PAYMENT_BATCHES for r in b], PAYMENTS)

    out, chk = os.path.join(scratch_dir, "pix"), os.path.join(scratch_dir, "pix-c")
    _drain_twice(spark, os.path.join(scratch_dir, "in1"), PAYMENTS, "payments",
                 lambda src: jobs.stream_pix_minute_counts(src, out, chk), PAYMENT_BATCHES[:2], PAYMENT_BATCHES[2:])
    got = {(r.merchant_id, r.minute): r.pix_count for r in jobs.read_pix_minute_counts(spark, out).collect()}
    want = {}
    seen = set()
    for pid, mid, status, method, _, _, created, _ in (r for b in PAYMENT_BATCHES for r in b):
        if status == "PAID" and method in ("PIX", "PIXOUT") and pid not in seen:
            seen.add(pid)
            key = (mid, created.replace(second=0, microsecond=0, tzinfo=None))
            want[key] = want.get(key, 0) + 1
    assert got == want

    out, chk = os.path.join(scratch_dir, "hw"), os.path.join(scratch_dir, "hw-c")
    _drain_twice(spark, os.path.join(scratch_dir, "in2"), PAYMENTS, "payments",
                 lambda src: jobs.stream_hourly_withdrawals(src, merchants, out, chk), PAYMENT_BATCHES[:1], PAYMENT_BATCHES[1:])
    batch = withdrawals.hourly_withdrawals(allrows, merchants, start="2000-01-01 00:00:00", end="2100-01-01 00:00:00")
    assert_same_rows(rows_of_spark(jobs.read_hourly_withdrawals(spark, out)), rows_of_spark(batch), "hourly withdrawals")

    adj = [
        [(1, 1, "refund", Decimal("10.00"), T0), (2, None, "fix", Decimal("1.00"), T0)],
        [(3, 1, "refund", Decimal("5.00"), T0 + timedelta(seconds=30)), (4, 99, None, Decimal("2.00"), T0)],
        [(5, 1, "refund", Decimal("-3.00"), T0 - timedelta(hours=2, minutes=59))],
    ]
    out, chk = os.path.join(scratch_dir, "adj"), os.path.join(scratch_dir, "adj-c")
    _drain_twice(spark, os.path.join(scratch_dir, "in3"), ADJUSTMENTS, "adjustments",
                 lambda src: jobs.stream_adjustment_rollup(src, merchants, out, chk), adj[:2], adj[2:])
    got = {(str(r.minute), r.merchant_id, r.description): (r.merchant, r.entries, r.total)
           for r in jobs.read_adjustment_rollup(spark, out).collect()}
    assert got == {
        ("2024-02-14 09:00:00", 1, "refund"): ("Alpha", 2, Decimal("15.00")),
        ("2024-02-14 09:00:00", None, "fix"): (None, 1, Decimal("1.00")),
        ("2024-02-14 09:00:00", 99, None): (None, 1, Decimal("2.00")),
        ("2024-02-14 06:01:00", 1, "refund"): ("Alpha", 1, Decimal("-3.00")),
    }


def test_stream_rollup_with_compaction_every_batch(spark, merchants, scratch_dir):
    out, chk = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    _drain_twice(
        spark,
        os.path.join(scratch_dir, "in"),
        PAYMENTS,
        "payments",
        lambda src: jobs.stream_daily_payment_rollup(src, merchants, out, chk, compact_every=1),
        PAYMENT_BATCHES[:2],
        PAYMENT_BATCHES[2:],
    )
    allrows = spark.createDataFrame([r for b in PAYMENT_BATCHES for r in b], PAYMENTS)
    want = rows_of_spark(ledger.backfill_daily_payment_rollup(allrows, merchants))
    assert_same_rows(rows_of_spark(jobs.read_daily_payment_rollup(spark, out)), want, "compacted rollup")


def test_filtered_state_holds_only_wanted_and_changed_payments(spark, scratch_dir):
    old, new = T0 - timedelta(days=40), T0
    state = jobs.seed_payment_state(spark.createDataFrame([_pay(i, 1, "PENDING", "PIX", old) for i in range(4)], PAYMENTS), scratch_dir)

    def change(pid, version, status, created):
        row = dict(zip(PAYMENTS.fieldNames(), _pay(pid, 1, status, "PIX", created)), version=version, changed_at=T0)
        return tuple(row[name] for name in PAYMENT_CHANGES.fieldNames())

    state.append(spark.createDataFrame([change(1, 3, "PAID", old), change(2, 2, "PAID", old), change(9, 1, "PAID", new)], PAYMENT_CHANGES), 0)
    state.compact()
    state.append(spark.createDataFrame([change(1, 2, "EXPIRED", old)], PAYMENT_CHANGES), 1)  # late, and outranked
    recent = state.current(F.col("created_at") >= F.lit(T0)).collect()
    assert sorted((r.payment_id, r.status) for r in recent) == [(1, "PAID"), (9, "PAID")]
