"""Sink behaviour on small built tables: partition replacement, snapshots, keyed upserts, jobs.

Merchant names, accounts and amounts in the built rows are made up for the tests.
"""

import os
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from paysight.plans import maintenance
from paysight.schemas import MERCHANT_BALANCES, PAYMENT_ROLLUP
from paysight.sinks.tables import VersionedTable, read_day_partitions, write_day_partitions
from tests.compare import data_dir, physical_plan


def _rollup(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_ROLLUP)


def test_day_partitions_replace_only_present_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rollup")
    d1, d2 = date(2024, 2, 13), date(2024, 2, 14)
    write_day_partitions(_rollup(spark, [(d1, "A", "p", "PIX", 1, Decimal("1.00"))]), path)
    write_day_partitions(_rollup(spark, [(d2, "A", "p", "PIX", 2, Decimal("2.00")), (d2, "B", None, "FEE", 1, None)]), path)
    write_day_partitions(_rollup(spark, [(d2, "A", "p", "PIX", 3, Decimal("3.00"))]), path)
    write_day_partitions(_rollup(spark, [(d2, "A", "p", "PIX", 3, Decimal("3.00"))]), path)
    write_day_partitions(_rollup(spark, []), path)
    got = sorted((r.day, r.merchant, r.payment_count) for r in read_day_partitions(spark, path, PAYMENT_ROLLUP).collect())
    assert got == [(d1, "A", 1), (d2, "A", 3)]


def test_snapshot_replace_skips_empty_and_leaves_no_stale_rows(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "balances"), MERCHANT_BALANCES)
    assert table.read().count() == 0
    rows = [("A", Decimal("1.00"), 1), ("B", Decimal("2.00"), 2), ("C", None, 3)]
    assert table.replace(spark.createDataFrame(rows, MERCHANT_BALANCES))
    assert table.replace(spark.createDataFrame(rows[:1], MERCHANT_BALANCES))
    assert not table.replace(spark.createDataFrame([], MERCHANT_BALANCES))
    assert [r.merchant_id for r in table.read().collect()] == [1]


def test_upsert_keeps_newest_and_replays_are_harmless(spark, scratch_dir):
    schema = "account string, observed_at bigint, balance int"
    table = VersionedTable(spark, os.path.join(scratch_dir, "slots"), spark.createDataFrame([], schema).schema)
    table.upsert_latest(spark.createDataFrame([("a", 5, 50), ("b", 1, 10)], schema), ["account"], ["observed_at"], version=1)
    table.upsert_latest(spark.createDataFrame([("a", 3, 30), ("c", 2, 20)], schema), ["account"], ["observed_at"], version=2)
    before = sorted(table.read().collect())
    table.upsert_latest(spark.createDataFrame([("a", 3, 30), ("c", 2, 20)], schema), ["account"], ["observed_at"], version=2)
    assert sorted(table.read().collect()) == before
    assert {r.account: r.balance for r in before} == {"a": 50, "b": 10, "c": 20}


def test_maintenance_jobs_are_idempotent(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = maintenance.payment_validation_job(spark, root, scratch_dir).count()
    again = maintenance.payment_validation_job(spark, root, scratch_dir).count()
    assert first == again > 0
    rollup = maintenance.backfill_daily_payment_rollup_job(spark, root, scratch_dir)
    n = rollup.count()
    days = rollup.select(F.countDistinct("day")).first()[0]
    assert days > 30
    assert maintenance.backfill_daily_payment_rollup_job(spark, root, scratch_dir).count() == n
    conformed = maintenance.conformed_payments_job(spark, root, scratch_dir)
    assert conformed.count() == conformed.select("payment_id").distinct().count()
    rejects = maintenance.raw_amount_quarantine_job(spark, root, scratch_dir).count()
    assert maintenance.raw_amount_quarantine_job(spark, root, scratch_dir).count() == rejects
    state = maintenance.payment_state_job(spark, root, scratch_dir)
    assert state.count() == state.select("payment_id").distinct().count()


def test_failed_refresh_cycle_publishes_nothing(spark, scratch_dir):
    import pytest

    from paysight.plans import refresh

    root = data_dir("sf0.001")
    refresh.refresh_all_reports(spark, root, scratch_dir).collect()
    pub = refresh.Published(spark, scratch_dir)
    before = [t.current_version() for t in (pub.merchant_indicators(), pub.latest_bank_balances(), pub.merchant_balances())]
    with pytest.raises(Exception):
        refresh.refresh_all_reports(spark, root, scratch_dir, as_of="2024-02-13 20:30:00", tz="Not/A_Zone")
    after = [t.current_version() for t in (pub.merchant_indicators(), pub.latest_bank_balances(), pub.merchant_balances())]
    assert before == after


def test_reports_over_conformed_payments_can_skip_deduplication(spark, scratch_dir):
    from paysight.operators import indicators
    from paysight.sources.tables import Tables
    from tests.compare import assert_same_rows, rows_of_spark

    root = data_dir("sf0.001")
    t = Tables(spark, root)
    want = rows_of_spark(indicators.merchant_indicators(t.payments, t.merchants))
    conformed = maintenance.conformed_payments_job(spark, root, scratch_dir)
    board = indicators.merchant_indicators(conformed, t.merchants)
    assert_same_rows(rows_of_spark(board), want, "conformed board")
    per_payment = r"HashAggregate\(keys=\[[^\]]*payment_id"
    assert not re.search(per_payment, physical_plan(board))
    # The raw extract in the same session still has its repeated rows removed.
    assert re.search(per_payment, physical_plan(indicators.merchant_indicators(t.payments, t.merchants)))


def test_one_day_of_conformed_payments_reads_only_its_files(spark, scratch_dir):
    from tests.compare import assert_same_rows, rows_of_spark

    root, day = data_dir("sf0.001"), ("2024-02-10 00:00:00", "2024-02-10 23:59:59.999999")
    everything = maintenance.conformed_payments_job(spark, root, scratch_dir)
    found = maintenance.conformed_payments(spark, scratch_dir).between(*day)
    want = everything.where(f"created_at between timestamp '{day[0]}' and timestamp '{day[1]}'")
    assert found.count() > 0
    assert_same_rows(rows_of_spark(found), rows_of_spark(want), "one day")
    assert "PartitionFilters: [isnotnull(utc_day" in physical_plan(found)
    assert {f.split("utc_day=")[1][:10] for f in found.inputFiles()} >= {"2024-02-10"}
    files = spark.read.parquet(os.path.join(scratch_dir, "payments_conformed", "version=000000000001"))
    assert files.where("utc_day <> to_date(created_at)").isEmpty()


def test_an_empty_board_keeps_its_refresh_time(spark, scratch_dir):
    from paysight.plans import refresh
    from paysight.schemas import MERCHANTS, PAYMENTS

    root = os.path.join(scratch_dir, "in")
    spark.createDataFrame([], PAYMENTS).write.parquet(os.path.join(root, "payments.parquet"))
    spark.createDataFrame([], MERCHANTS).write.parquet(os.path.join(root, "merchants.parquet"))
    out = os.path.join(scratch_dir, "out")
    assert refresh.indicator_board_refresh(spark, root, out).isEmpty()
    log = refresh.Published(spark, out).refresh_log().read().collect()
    assert [(r.table_name, r.refreshed_at, r.rows) for r in log] == [("merchant_indicators", "14/02/2024 17:30:00", 0)]


def test_jobs_write_the_same_tables_again(spark, scratch_dir):
    """A rerun replaces what it wrote: quarantine, clean payments, rollups and current state."""
    from tests.compare import assert_same_rows, rows_of_spark

    root = data_dir("sf0.001")
    jobs = [
        maintenance.payment_validation_job, maintenance.raw_amount_quarantine_job, maintenance.payment_state_job,
        maintenance.backfill_daily_payment_rollup_job, maintenance.backfill_adjustment_rollup_job,
    ]
    for job in jobs:
        first = rows_of_spark(job(spark, root, scratch_dir))
        assert first[1]
        assert_same_rows(rows_of_spark(job(spark, root, scratch_dir)), first, job.__name__)


def test_keyed_log_replay_and_compaction(spark, scratch_dir):
    from paysight.sinks.tables import KeyedLog

    schema = spark.createDataFrame([], "day string, merchant string, n bigint").schema
    log = KeyedLog(spark, os.path.join(scratch_dir, "log"), schema, ["day", "merchant"])
    log.append(spark.createDataFrame([("d1", "A", 1), ("d1", "B", 1)], schema), 0)
    log.append(spark.createDataFrame([("d1", "A", 3)], schema), 1)
    log.append(spark.createDataFrame([("d1", "A", 3)], schema), 1)
    assert sorted(log.read().collect()) == [("d1", "A", 3), ("d1", "B", 1)]
    log.compact()
    log.append(spark.createDataFrame([("d1", "B", 2), ("d2", "A", 1)], schema), 2)
    assert sorted(log.read().collect()) == [("d1", "A", 3), ("d1", "B", 2), ("d2", "A", 1)]


def test_csv_snapshot_round_trip(spark, scratch_dir):
    # Made-up balances for the test.
    rows = [('Açaí, "Ltda"', Decimal("1.50"), 1), (None, Decimal("-2.00"), 2), ("B", None, 3)]
    table = VersionedTable(spark, os.path.join(scratch_dir, "csv"), MERCHANT_BALANCES, fmt="csv")
    table.replace(spark.createDataFrame(rows, MERCHANT_BALANCES))
    assert sorted(table.read().collect(), key=lambda r: r.merchant_id) == [tuple(r) for r in rows]
    first = [f for f in os.listdir(table._version_path(table.current_version())) if f.endswith(".csv")]
    with open(os.path.join(table._version_path(table.current_version()), first[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "merchant,balance,merchant_id"


def test_keyed_log_compaction_is_safe_to_repeat(spark, scratch_dir):
    from paysight.sinks.tables import KeyedLog

    schema = spark.createDataFrame([], "k string, n bigint").schema
    log = KeyedLog(spark, os.path.join(scratch_dir, "log"), schema, ["k"])
    log.append(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    log.compact()
    version = log.base.current_version()
    log.append(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    log.compact()
    assert log.base.current_version() == version
    assert sorted(log.read().collect()) == [("a", 1), ("b", 2)]
