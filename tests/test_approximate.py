"""Approximate analyses checked against exact answers within their stated error."""

from __future__ import annotations

import os

import pytest

from cartlens import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


LINES_CTE = """WITH lines AS (
SELECT o.order_id, o.user_id, l.product_id, p.product_name, d.department
FROM (SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train) l
JOIN products p ON p.product_id = l.product_id
JOIN aisles a ON a.aisle_id = p.aisle_id
JOIN departments d ON d.department_id = p.department_id
JOIN shop_orders o ON o.order_id = l.order_id)
"""


def test_distinct_buyers_within_five_percent(spark, data_dir):
    exact = dict(
        duck(data_dir)
        .execute(LINES_CTE + "SELECT product_id, COUNT(DISTINCT user_id) FROM lines GROUP BY 1")
        .fetchall()
    )
    got = {r.product_id: r.buyers_estimate for r in jobs.approx_distinct_buyers_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_popular_products_band(spark, data_dir):
    ranks = duck(data_dir).execute(
        LINES_CTE
        + """, m AS (SELECT product_name, department, COUNT(*) AS n FROM lines GROUP BY 1, 2)
        SELECT product_name, department, n, PERCENT_RANK() OVER (ORDER BY n) FROM m"""
    ).fetchall()
    got = {(r.product_name, r.department): r.total_purchases for r in jobs.approx_popular_products_job(spark, data_dir).collect()}
    for name, dept, n, rank in ranks:
        if rank >= 0.81:
            assert got.get((name, dept)) == n
        if rank < 0.79:
            assert (name, dept) not in got


def test_heavy_hitters(spark, data_dir):
    counts = dict(
        duck(data_dir)
        .execute(
            "SELECT product_id, COUNT(*) FROM (SELECT product_id FROM order_products_prior "
            "UNION ALL SELECT product_id FROM order_products_train) GROUP BY 1"
        )
        .fetchall()
    )
    total = sum(counts.values())
    got = {r.product_id: r.line_count_estimate for r in jobs.heavy_hitter_products_job(spark, data_dir).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_basket_size_quantiles(spark, data_dir):
    sizes = sorted(
        n
        for (n,) in duck(data_dir)
        .execute(LINES_CTE + "SELECT COUNT(*) FROM lines GROUP BY order_id")
        .fetchall()
    )
    rows = jobs.approx_basket_size_quantiles_job(spark, data_dir).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.basket_size in sizes
        smaller = sum(1 for s in sizes if s < r.basket_size) / len(sizes)
        not_larger = sum(1 for s in sizes if s <= r.basket_size) / len(sizes)
        assert smaller <= r.quantile + 0.01 and not_larger >= r.quantile - 0.01
