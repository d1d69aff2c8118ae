"""Reports do not depend on the session time zone: local times come from the report zone only."""

from paysight.plans import reports
from tests.compare import assert_same_rows, data_dir, rows_of_spark

NAMES = ["daily_payment_rollup", "backoffice_adjustments", "merchant_indicators", "bank_balance_daily_range", "hourly_withdrawals"]


def test_same_results_under_another_session_zone(spark):
    root = data_dir("sf0.001")
    base = {n: rows_of_spark(getattr(reports, n)(spark, root)) for n in NAMES}
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for n in NAMES:
            assert_same_rows(rows_of_spark(getattr(reports, n)(spark, root)), base[n], n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
