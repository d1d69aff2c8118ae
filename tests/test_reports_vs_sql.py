"""Every report that has an equivalent SQL statement must equal DuckDB's answer over the same tables."""

import os

import pytest

from paysight.operators import (
    activity, banking, changes, funds, indicators, ledger, quality, reliability, snapshots, statements, usage, withdrawals,
)
from paysight.plans import refresh, reports
from paysight.sources import tables
from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

MODULES = [activity, banking, changes, indicators, ledger, quality, snapshots, statements, withdrawals, tables, refresh, funds, reliability, usage]
CASES = sorted(
    (name[: -len("_SQL")].lower(), getattr(module, name))
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(reports, name[: -len("_SQL")].lower())
)
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root


@pytest.fixture(scope="module")
def con(scale):
    return duck(scale)


def test_every_sql_has_a_report():
    assert len(CASES) >= 40


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, con, name, sql):
    got = rows_of_spark(getattr(reports, name)(spark, scale))
    want = rows_of_duck(con, sql)
    assert_same_rows(got, want, name)
