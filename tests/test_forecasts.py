"""Forecasts against what happened in the days they were made for, and on built rows.

All built rows are made up for these tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from cartlens import jobs
from cartlens.plans import forecasts
from tests.compare import duck

TIMES = """
times AS (SELECT order_id, max(ordered_at) AS placed FROM order_times WHERE ordered_at IS NOT NULL GROUP BY order_id),
today AS (SELECT CAST(max(ordered_at) AS DATE) AS day FROM order_times)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_forecast_beats_the_last_period(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {r["product_id"]: r for r in jobs.product_demand_forecast_job(spark, data_dir).collect()}
    lines = jobs.order_lines_job(spark, data_dir).select("order_id", "product_id").toPandas()
    con = duck(data_dir)
    con.register("lines", lines)
    periods = con.execute(
        f"WITH {TIMES} SELECT product_id, date_diff('day', CAST(placed AS DATE), day) // 28 AS p, count(*) FROM lines JOIN times USING (order_id), today GROUP BY ALL"
    ).fetchall()
    sold = {(product, period): n for product, period, n in periods}
    assert set(found) == {product for product, _ in sold}
    earlier = {product for product, period in sold if period > 0}
    assert {p for p, row in found.items() if row["backtest_lines"] is not None} == earlier
    assert all(row["forecast_lines"] >= 0 and (row["backtest_lines"] or 0) >= 0 for row in found.values())
    error = sum(abs(found[p]["backtest_lines"] - sold.get((p, 0), 0)) for p in earlier)
    assert error <= 0.7 * sum(abs(sold.get((p, 1), 0) - sold.get((p, 0), 0)) for p in earlier)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_risk_tells_who_stays_away(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {r["user_id"]: r for r in jobs.churn_risk_job(spark, data_dir).collect()}
    rows = duck(data_dir).execute(
        f"WITH {TIMES} SELECT user_id, min(ago), max(ago) FROM (SELECT user_id, date_diff('day', CAST(placed AS DATE), day) AS ago FROM shop_orders JOIN times USING (order_id), today) GROUP BY user_id"
    ).fetchall()
    assert set(found) == {user for user, _, _ in rows}
    outcomes = [(found[user]["backtest_probability"], float(last >= 30)) for user, last, first in rows if first >= 30]
    assert all((found[user]["backtest_probability"] is None) == (first < 30) for user, _, first in rows)
    assert all(0 <= row["churn_probability"] <= 1 for row in found.values())
    mean = sum(outcome for _, outcome in outcomes) / len(outcomes)
    error = sum((guess - outcome) ** 2 for guess, outcome in outcomes)
    assert error <= 0.4 * sum((outcome - mean) ** 2 for _, outcome in outcomes)


def test_forecasts_without_orders(spark):
    lines = spark.createDataFrame([], "order_id long, product_id long")
    times = spark.createDataFrame([], "order_id long, ordered_at timestamp_ntz")
    orders = spark.createDataFrame([], "order_id long, user_id long")
    assert forecasts.product_demand_forecast(lines, times).count() == 0
    assert forecasts.churn_risk(orders, times).count() == 0
    today = datetime(2024, 5, 1)
    one = spark.createDataFrame([(1, today), (2, today - timedelta(days=40))], times.schema)
    known = spark.createDataFrame([(1, 7), (2, 8), (2, 8)], orders.schema)
    found = {r["user_id"]: r for r in forecasts.churn_risk(known, one).collect()}
    assert found[7]["backtest_probability"] is None and 0 < found[8]["backtest_probability"] < 1


def test_pantry_fillers_know_the_customer(spark):
    products = spark.createDataFrame([(p, 1 if p < 30 else 2) for p in range(60)], "product_id long, department_id long")
    departments = spark.createDataFrame([(1, "pantry"), (2, "Pantry")], "department_id long, department string")
    orders = spark.createDataFrame([(o, o % 2) for o in range(20)] + [(100, 0), (101, 1), (102, 1)], "order_id long, user_id long")
    # Customer 0 always buys product 29; products 0 to 9 are popular with customer 1.
    bought = [(o, 29) for o in range(0, 20, 2)] + [(o, p) for o in range(1, 20, 2) for p in range(10)]
    schema = "order_id long, product_id long, add_to_cart_order int"
    prior = spark.createDataFrame([(o, p, 1) for o, p in bought], schema)
    cart = [(100, 40 + i, i) for i in range(1, 11)] + [(100, 5, 11)]
    cart += [(101, i, i + 1) for i in range(10)] + [(102, 1, 9), (103, 50, 12)]
    found = forecasts.pantry_fillers(orders, prior, spark.createDataFrame(cart, schema), products, departments).collect()
    found = {r["order_id"]: r["suggested_products"] for r in found}
    assert found.keys() == {100, 101, 103}
    assert found[100] == [29, 0, 1, 2, 3]
    assert found[101] == [29, 10, 11, 12, 13]
    assert found[103] == [0, 1, 2, 3, 4]
