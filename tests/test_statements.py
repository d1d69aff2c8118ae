"""Exact amounts from text, and restating a published rollup. All rows are made up for the tests."""

import os
from datetime import datetime, timezone
from decimal import  Decimal

from pyspark.sql import functions as F
from paysight.plans import maintenance
from paysight.schemas import MERCHANTS, PAYMENT_CHANGES, PAYMENT_DELETIONS, PAYMENTS
from tests.compare import rows_of_spark

NUMBERS = [
    "0", "-0.00", "1", "+12.5", "-1.005", "1.015", "1.025", "-1.0250000000000000000000000000000000000000001", "0.005", "0.015",
    ".995", "7.", "1e3", "1.2345e2", "-125e-3", "5e-3", "15e-3", "51e-4", "1e-400", "0e99999999999", "1e-99999999999",
    "99999999999999999999999999.99", "0.000000000000000000000000000000000000000001e42", "99999999999999999999999999.994",
]
TOO_LARGE = ["99999999999999999999999999.995", "1e26", "-1e300", "123456789012345678901234567"]
NOT_NUMBERS = ["1,5", "R$ 10", "1e400", "inf", "--1", "."]
BLANK = [None, "", " \t", "None", "NAN", "　"]


def test_restating_writes_only_days_that_differ(spark, scratch_dir):
    def at(day):
        return datetime(2024, 1, day, 12, tzinfo=timezone.utc)

    def pay(key, day):
        return (key, 1, "PAID", "PIX", None, Decimal("10.00"), at(day), at(day))

    root, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    payments = [pay(1, 1), pay(2, 2), pay(3, 3), pay(4, 3), pay(5, 3)]
    changes = [(5, 2, *pay(5, 3)[1:], at(9))]
    removals = [(2, 1, at(8)), (2, 1, at(8)), (4, 7, at(8)), (5, 1, at(8)), (99, 1, at(8))]
    for name, rows, schema in [
        ("payments", payments, PAYMENTS), ("payment_changes", changes, PAYMENT_CHANGES),
        ("payment_deletions", removals, PAYMENT_DELETIONS), ("merchants", [(1, None, None)], MERCHANTS),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    maintenance.backfill_daily_payment_rollup_job(spark, root, out)
    first_day = os.path.join(out, "payment_rollup", "day=2024-01-01")
    files = sorted(os.listdir(first_day))

    changed = maintenance.restate_payment_rollup_job(spark, root, out)
    assert sorted((str(r.day), r.old_count, r.new_count, r.new_volume) for r in changed.collect()) == [
        ("2024-01-02", 1, 0, None),
        ("2024-01-03", 3, 2, Decimal("20.00")),
    ]
    table = maintenance.read_day_partitions(spark, os.path.join(out, "payment_rollup"), maintenance.PAYMENT_ROLLUP)
    after = rows_of_spark(table.orderBy("day"))[1]
    assert [(r[0], r[4]) for r in after] == [("2024-01-01", 1), ("2024-01-03", 2)]
    assert sorted(os.listdir(first_day)) == files
    assert maintenance.restate_payment_rollup_job(spark, root, out).isEmpty()
