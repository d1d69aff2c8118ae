"""Every report runs on empty tables and returns its columns with no rows (one row for totals)."""

import inspect
import os

import pytest

from paysight.plans import reports, streams
from paysight.schemas import TABLES

ONE_ROW = {"balance_reconciliation", "ledger_refresh", "refresh_all_reports"}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


JOBS = sorted(
    (name, fn)
    for module in (reports, streams)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_report_on_empty_tables(spark, empty_root, name, job):
    df = job(spark, empty_root)
    rows = df.collect()
    assert df.columns
    if name == "balance_reconciliation":
        assert len(rows) == 1 and rows[0].accounts_found == 0 and rows[0].merchant_total == 0
    elif name == "active_merchants_any_period":  # one row for each range of its 45 days, with or without payments
        assert len({(r.first_day, r.last_day) for r in rows}) == len(rows) == 45 * 46 // 2
        assert all(r.active_merchants == 0 for r in rows)
    elif name in ONE_ROW:
        assert all(r.rows == 0 for r in rows)
    else:
        assert rows == [], name
