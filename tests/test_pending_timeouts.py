"""Timers, late rows and restarts of the pending-payment alerts, with made-up payments."""

import os
import time
from datetime import datetime, timedelta, timezone

from paysight.schemas import PAYMENT_CHANGES, PAYMENT_DELETIONS, PAYMENTS
from paysight.streaming import jobs, timeouts


def wait_for(condition, seconds=90):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end, "nothing happened in time"
        time.sleep(1)


def test_alert_without_another_row_then_withdrawn_by_a_late_one(spark, scratch_dir):
    folders = {name: os.path.join(scratch_dir, name) for name in ("payments", "changes", "removals", "out", "checkpoint")}
    now = datetime.now(timezone.utc)
    schemas = {"payments": PAYMENTS, "changes": PAYMENT_CHANGES, "removals": PAYMENT_DELETIONS}

    def write(name, *rows):
        spark.createDataFrame(list(rows), schemas[name]).coalesce(1).write.mode("append").parquet(folders[name])

    def payment(i, at, status="PENDING"):
        return i, 7, status, "PIX", "x", None, at, None

    def change(i, version, status, at):
        return spark.createDataFrame([(i, version, 7, status, "PIX", "x", None, now, None, at)], "payment_id long, version long, merchant_id long, status string, method string, provider string, amount decimal(18,2), created_at timestamp, finalized_at timestamp, changed_at timestamp").select(PAYMENT_CHANGES.fieldNames()).first()

    write("payments", payment(1, now), payment(2, now - timedelta(hours=1)), payment(3, now - timedelta(hours=1)), payment(4, now, "PAID"))
    write("changes")
    write("removals")

    def start(every=None):
        events = timeouts.payment_events(*[jobs.file_stream(spark, folders[name], schema) for name, schema in schemas.items()])
        return timeouts.stream_pending_timeouts(events, folders["out"], folders["checkpoint"], timeout_seconds=20, every=every)

    def alerts():
        return sorted(r.payment_id for r in timeouts.read_pending_timeouts(spark, folders["out"]).collect())

    live = start(every="1 second")
    try:
        wait_for(lambda: alerts() == [1, 2, 3])  # payment 1 by its timer alone
    finally:
        live.stop()
    assert datetime.now(timezone.utc) >= now + timedelta(seconds=20)
    # These come late but happened in time, except for the removal of payment 3.
    write("changes", change(1, 2, "PAID", now + timedelta(seconds=20)))
    write("removals", (2, 1, now - timedelta(minutes=59, seconds=50)), (3, 1, now - timedelta(minutes=59)))
    jobs.run(start())
    assert alerts() == [3]
    write("removals", (3, 1, now - timedelta(minutes=59)))
    jobs.run(start())
    assert alerts() == [3]
