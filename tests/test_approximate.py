"""Approximate reports stay within their allowed error against exact answers from DuckDB."""

import math

from paysight.plans import reports
from tests.compare import data_dir, duck

ROOT = "sf0.01"


def _exact_band(values, q):
    """Exact quantiles at levels q - 0.01 and q + 0.01 (x_i for the smallest i >= max(1, p*n))."""
    xs = sorted(values)
    n = len(xs)

    def at(p):
        i = max(1, math.ceil(p * n - 1e-9))
        return xs[i - 1]

    return at(max(0.0, q - 0.01)), at(min(1.0, q + 0.01))


def test_settlement_latency_quantiles(spark):
    root = data_dir(ROOT)
    got = {r.merchant_id: r for r in reports.withdrawal_settlement_latency(spark, root).collect()}
    rows = duck(root).sql(
        """
        SELECT p.merchant_id, (epoch_us(finalized_at) - epoch_us(created_at)) / 1e6 AS s
        FROM (SELECT DISTINCT payment_id, merchant_id, created_at, finalized_at FROM payments
              WHERE status = 'PAID' AND method = 'PIXOUT'
                AND finalized_at BETWEEN TIMESTAMPTZ '2024-01-15 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
                AND finalized_at >= created_at) p
        JOIN merchants m ON m.merchant_id = p.merchant_id
        """
    ).fetchall()
    per = {}
    for mid, s in rows:
        per.setdefault(mid, []).append(float(s))
    assert set(got) == set(per)
    for mid, values in per.items():
        r = got[mid]
        assert r.withdrawals == len(values)
        assert math.isclose(r.mean_latency_s, sum(values) / len(values), rel_tol=1e-9)
        for q, v in ((0.5, r.p50_latency_s), (0.95, r.p95_latency_s)):
            lo, hi = _exact_band(values, q)
            assert lo <= v <= hi, (mid, q, lo, v, hi)


def test_withdrawal_amount_quantiles(spark):
    root = data_dir(ROOT)
    got = {r.merchant_id: r for r in reports.approx_withdrawal_quantiles(spark, root).collect()}
    rows = duck(root).sql(
        """
        SELECT p.merchant_id, CAST(amount AS DOUBLE)
        FROM (SELECT DISTINCT payment_id, merchant_id, amount FROM payments
              WHERE status = 'PAID' AND method = 'PIXOUT' AND amount IS NOT NULL
                AND finalized_at BETWEEN TIMESTAMPTZ '2024-01-15 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00') p
        JOIN merchants m ON m.merchant_id = p.merchant_id
        """
    ).fetchall()
    per = {}
    for mid, a in rows:
        per.setdefault(mid, []).append(a)
    assert set(got) == set(per)
    for mid, values in per.items():
        r = got[mid]
        assert r.withdrawals == len(values)
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            lo, hi = _exact_band(values, q)
            assert lo <= v <= hi, (mid, q, lo, v, hi)


def test_active_merchants_within_five_percent(spark):
    root = data_dir(ROOT)
    got = {r.hour: (r.payments, r.active_merchants) for r in reports.approx_active_merchants_hourly(spark, root).collect()}
    rows = duck(root).sql(
        """
        SELECT date_trunc('hour', timezone('America/Sao_Paulo', created_at)) AS hour,
               count(DISTINCT payment_id), count(DISTINCT merchant_id)
        FROM payments WHERE status = 'PAID' GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(rows)
    for hour, payments, merchants in rows:
        n, est = got[hour]
        assert n == payments
        assert est >= 1 and abs(est - merchants) <= 0.05 * merchants


def test_provider_settlement_latency(spark):
    root = data_dir(ROOT)
    got = {(r.day, r.provider, r.method): r for r in reports.provider_settlement_latency(spark, root).collect()}
    rows = duck(root).sql(
        """
        SELECT CAST(timezone('America/Sao_Paulo', created_at) AS DATE), provider, method,
               (epoch_us(finalized_at) - epoch_us(created_at)) / 1e6
        FROM (SELECT DISTINCT payment_id, provider, method, created_at, finalized_at FROM payments
              WHERE status = 'PAID' AND finalized_at IS NOT NULL AND finalized_at >= created_at) p
        """
    ).fetchall()
    per = {}
    for day, provider, method, s in rows:
        per.setdefault((day, provider, method), []).append(float(s))
    assert set(got) == set(per)
    for key, values in per.items():
        r = got[key]
        assert r.settled == len(values)
        assert math.isclose(r.mean_latency_s, sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-9)
        for q, v in ((0.5, r.p50_latency_s), (0.95, r.p95_latency_s)):
            lo, hi = _exact_band(values, q)
            assert lo <= v <= hi, (key, q, lo, v, hi)
