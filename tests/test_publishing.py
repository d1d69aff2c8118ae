"""Streams over tables of several files, atomic publishing, and versions after compaction."""

import os

import pytest
from pyspark.sql import functions as F

from paysight.operators import ledger
from paysight.plans import refresh, streams
from paysight.schemas import MERCHANT_BALANCES
from paysight.sinks.tables import VersionedTable
from paysight.sources.tables import Tables
from paysight.streaming import jobs


def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("payments", "payment_changes", "merchants", "bank_balances"):
        spark.read.parquet(os.path.join(data_dir(), f"{name}.parquet")).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", [streams.stream_pix_minute_counts, streams.stream_latest_bank_balance, streams.stream_apply_payment_changes])
def test_streams_read_folders_of_part_files(spark, folders, job):
    one, many = job(spark, data_dir()), job(spark, folders)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()


def test_stream_over_a_missing_table_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        streams.stream_pix_minute_counts(spark, scratch_dir)


def test_interrupted_publish_leaves_the_old_version(spark, scratch_dir, monkeypatch):
    table = VersionedTable(spark, scratch_dir, MERCHANT_BALANCES)
    balances = ledger.merchant_balances(Tables(spark, data_dir()).merchants)
    table.replace(balances.limit(5))

    class Stopped(Exception):
        pass

    def stop(self, version):
        raise Stopped

    monkeypatch.setattr(spark.sparkContext._gateway, "new_array", lambda *a: stop(None, None))
    with pytest.raises(Stopped):
        table.replace(balances)
    monkeypatch.undo()
    assert table.read().count() == 5
    table.replace(balances)
    assert table.read().count() == balances.count()


def test_report_that_fails_while_running_changes_no_table(spark, scratch_dir, monkeypatch):
    early = "2024-02-14 12:00:00"
    refresh.refresh_all_reports(spark, data_dir(), scratch_dir, as_of=early)
    rollup = refresh.Published(spark, scratch_dir).payment_rollup
    before = sorted(map(str, rollup().collect()))
    failing = lambda *a, f=ledger.backoffice_adjustments, **k: f(*a, **k).withColumn("minute", F.raise_error(F.lit("stop")).cast("string"))
    monkeypatch.setattr(ledger, "backoffice_adjustments", failing)
    with pytest.raises(Exception):
        refresh.refresh_all_reports(spark, data_dir(), scratch_dir)
    assert sorted(map(str, rollup().collect())) == before


def test_late_lower_version_loses_after_compaction(spark, scratch_dir):
    payments = Tables(spark, data_dir()).payments.limit(1)
    state = jobs.seed_payment_state(payments, scratch_dir)
    change = lambda status, version: payments.withColumns(
        {"status": F.lit(status), "version": F.lit(version).cast("long"), "changed_at": F.lit("2024-02-15").cast("timestamp")}
    )
    state.append(change("REFUNDED", 3), 0)
    state.compact()
    state.append(change("PAID", 2), 1)
    assert state.current(F.col("status") == "PAID").first()["status"] == "REFUNDED"
