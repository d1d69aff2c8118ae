"""Today's reports against plain Python on generated payments around local midnight and as_of.

All rows are generated for the test.
"""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from paysight.operators import indicators, ledger
from paysight.schemas import MERCHANTS, PAYMENTS

AS_OF = datetime(2024, 2, 14, 20, 30, tzinfo=timezone.utc)
MIDNIGHT = datetime(2024, 2, 14, 3, 0, tzinfo=timezone.utc)
ZONE = ZoneInfo("America/Sao_Paulo")
MERCHANT_ROWS = [(1, "Alpha", None), (2, "Beta", None), (3, "Beta", None)]

row = st.tuples(
    st.integers(1, 40),  # payment id (repeats become copies)
    st.sampled_from([1, 2, 3, 9]),  # merchant, 9 unknown
    st.sampled_from(["PAID", "FAIL", "PENDING"]),
    st.sampled_from(["PIX", "PIXOUT", "FEE"]),
    st.sampled_from(["p1", "p2", None]),
    st.integers(-100, 10_000),
    st.sampled_from([-1, 0, 1, 60, 3600 * 17, 3600 * 17 + 1800, 3600 * 17 + 1801]),  # seconds after local midnight
)


def _payments(rows):
    first = {}
    for pid, mid, status, method, provider, cents, secs in rows:
        first.setdefault(pid, (pid, mid, status, method, provider, Decimal(cents) / 100, MIDNIGHT + timedelta(seconds=secs), None))
    # Copies of a payment agree in every column.
    return [first[pid] for pid, *_ in rows]


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_today_reports_match_python(spark, rows):
    stored = _payments(rows)
    payments = spark.createDataFrame(stored, PAYMENTS)
    merchants = spark.createDataFrame(MERCHANT_ROWS, MERCHANTS)
    names = {m: n for m, n, _ in MERCHANT_ROWS}
    unique = {r[0]: r for r in stored}.values()
    today = [r for r in unique if MIDNIGHT <= r[6] <= AS_OF and r[1] in names]

    rollup = {}
    for pid, mid, status, method, provider, amount, created, _ in today:
        if status == "PAID":
            key = (created.astimezone(ZONE).date(), names[mid], provider, method)
            n, v = rollup.get(key, (0, Decimal(0)))
            rollup[key] = (n + 1, v + amount)
    got = {
        (r.day, r.merchant, r.provider, r.method): (r.payment_count, r.volume)
        for r in ledger.daily_payment_rollup(payments, merchants, AS_OF).collect()
    }
    assert got == rollup

    pix = {}
    for pid, mid, status, method, *_ in today:
        if status == "PAID" and method in ("PIX", "PIXOUT"):
            pix[mid] = pix.get(mid, 0) + 1
    assert {r.merchant_id: r.pix_count for r in indicators.daily_pix_count(payments, merchants, AS_OF).collect()} == pix

    totals, paid_n = {}, {}
    for pid, mid, status, *_ in today:
        totals[mid] = totals.get(mid, 0) + 1
        paid_n[mid] = paid_n.get(mid, 0) + (status == "PAID")
    want = {m: paid_n[m] / totals[m] for m in totals}
    got = {r.merchant_id: r.conversion_rate for r in indicators.conversion_rate(payments, merchants, AS_OF).collect()}
    assert got == want
