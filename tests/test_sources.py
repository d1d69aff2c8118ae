"""Loaders enforce the declared schemas; range scans push their bounds into the scan."""

import os
from datetime import datetime, timezone

import pytest

from paysight.sources.tables import SchemaMismatch, Tables, payments_in_range, read_table
from tests.compare import assert_same_rows, data_dir, physical_plan, rows_of_spark


def test_missing_or_retyped_columns_fail_the_load(spark, scratch_dir):
    good = Tables(spark, data_dir("sf0.001")).payments
    good.drop("provider").write.parquet(os.path.join(scratch_dir, "payments.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column provider"):
        read_table(spark, scratch_dir, "payments")
    other = os.path.join(scratch_dir, "retyped")
    good.withColumn("amount", good["amount"].cast("double")).write.parquet(os.path.join(other, "payments.parquet"))
    with pytest.raises(SchemaMismatch, match="amount is double"):
        read_table(spark, other, "payments")


def test_range_scan_is_closed_and_pushed_down(spark):
    payments = Tables(spark, data_dir("sf0.001")).payments
    start = datetime(2024, 2, 1, 3, tzinfo=timezone.utc)
    end = datetime(2024, 2, 14, 20, 30, tzinfo=timezone.utc)
    scan = payments_in_range(payments, start, end, column="created_at")
    plan = physical_plan(scan)
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan
    rows = scan.select("created_at").collect()
    assert rows and all(start <= r.created_at.replace(tzinfo=timezone.utc) <= end for r in rows)
    total = payments.where(payments.created_at.isNotNull()).count()
    outside = payments.where((payments.created_at < start) | (payments.created_at > end)).count()
    assert len(rows) == total - outside
    with pytest.raises(ValueError):
        payments_in_range(payments, start, end, column="amount")


def test_partition_predicates_prune_while_listing(spark, scratch_dir):
    from pyspark.sql import functions as F

    from paysight.operators import ledger

    raw = Tables(spark, data_dir("sf0.01"))
    partitioned = raw.payments.withColumn("created_day", F.to_date("created_at"))
    partitioned.write.partitionBy("created_day").parquet(os.path.join(scratch_dir, "payments.parquet"))
    raw.merchants.write.parquet(os.path.join(scratch_dir, "merchants.parquet"))
    pruned = Tables(spark, scratch_dir, filters={"payments": F.col("created_day") >= "2024-02-13"})
    report = ledger.daily_payment_rollup(pruned.payments, pruned.merchants)
    plan = physical_plan(report)
    assert "PartitionFilters: [isnotnull(created_day" in plan and "(created_day" in plan
    want = ledger.daily_payment_rollup(raw.payments, raw.merchants)
    assert_same_rows(rows_of_spark(report), rows_of_spark(want), "pruned rollup")


def test_declared_columns_round_trip_through_ddl(spark):
    from pyspark.sql.types import StructType

    from paysight.schemas import TABLES
    from paysight.sources.tables import declared_columns

    assert declared_columns("payments").startswith("payment_id BIGINT, merchant_id BIGINT, status STRING")
    for name, schema in TABLES.items():
        parsed = spark.createDataFrame([], declared_columns(name)).schema
        assert isinstance(parsed, StructType)
        assert [(f.name, f.dataType) for f in parsed.fields] == [(f.name, f.dataType) for f in schema.fields], name
