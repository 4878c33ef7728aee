"""How many rows one task gets: the share must not grow with the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import itemsets
from cartlens.plans import affinity, forecasts, lines, pair_updates, retention, suggestions
from cartlens.plans.lines import order_lines
from cartlens.sources.tables import read_table, read_tables
from cartlens.streaming import hourly_orders


@pytest.fixture
def short_tasks(monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 500)


def test_order_lines_of_a_task_are_bounded(spark, data_root, short_tasks):
    found = order_lines(read_tables(spark, os.path.join(data_root, "sf0.001")))
    shares = [row["count"] for row in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(shares) > 5000 and max(shares) < 1500


def test_hourly_totals_alone_meet_in_one_task(spark, tmp_path, monkeypatch, capsys):
    write = hourly_orders.write_batch_part
    monkeypatch.setattr(hourly_orders, "write_batch_part", lambda df, *more: (df.explain(), write(df, *more)))
    log = spark.createDataFrame([(1, "2024-05-01 10:20:00"), (2, "2024-05-01 10:40:00")], "order_id long, t string")
    log.select("order_id", F.col("t").cast("timestamp_ntz").alias("ordered_at")).write.parquet(str(tmp_path / "log"))
    hourly_orders.start_hourly_orders(spark, str(tmp_path / "log"), str(tmp_path / "out")).awaitTermination()
    assert [row["order_count"] for row in hourly_orders.current_hourly_orders(spark, str(tmp_path / "out")).collect()] == [2]
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Coalesce" not in plan


def test_earlier_carts_are_dealt_by_order(spark, data_root, short_tasks, monkeypatch):
    dealt = []
    deal = forecasts.dealt_by
    monkeypatch.setattr(forecasts, "dealt_by", lambda rows, key: dealt.append(key) or deal(rows, key))
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    assert forecasts.pantry_fillers(t.orders, t.prior, t.train, t.products, t.departments).count() > 0
    assert dealt == ["order_id"]


def dealt_keys(df, capsys) -> list[str]:
    """The keys by which the plan of ``df`` deals rows to a stated number of tasks."""
    df.explain()
    return [x.split("hashpartitioning(")[1].split("#")[0] for x in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in x]


def test_first_purchases_are_dealt_by_customer(spark, data_root, short_tasks, capsys):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    times = read_table(spark, os.path.join(data_root, "sf0.001"), "order_times")
    assert dealt_keys(retention.product_trial_loss(order_lines(t), t.orders, times), capsys) == ["user_id"]


def test_returns_to_a_product_are_dealt_by_customer(spark, data_root, short_tasks, capsys):
    folder = os.path.join(data_root, "sf0.001")
    found = retention.reorder_survival(order_lines(read_tables(spark, folder)), read_table(spark, folder, "order_times"))
    assert set(dealt_keys(found, capsys)) == {"user_id"}


def test_favourites_are_dealt_by_customer(spark, data_root, short_tasks, capsys):
    view = order_lines(read_tables(spark, os.path.join(data_root, "sf0.001")))
    assert dealt_keys(retention.favourite_products(view, 3), capsys) == ["user_id"]


def test_itemsets_are_extended_in_bounded_tasks(spark, monkeypatch):
    dealt = []
    deal = itemsets.dealt_by
    monkeypatch.setattr(lines, "LINES_PER_TASK", 10)
    monkeypatch.setattr(itemsets, "dealt_by", lambda rows, key, *length: dealt.append((key, *length)) or deal(rows, key, *length))
    baskets = spark.createDataFrame([(basket, item) for basket in range(20) for item in range(3)], "basket long, item long")
    found = itemsets.frequent_itemsets(baskets, "basket", "item", 0.5)
    assert sorted((row["size"], row["order_count"]) for row in found.collect()) == [(1, 20)] * 3 + [(2, 20)] * 3 + [(3, 20)]
    assert set(dealt) == {("basket",), ("basket", 60)}


def test_paired_products_are_dealt_by_order(spark, data_root, short_tasks, capsys):
    rows = read_tables(spark, os.path.join(data_root, "sf0.001")).prior
    assert "order_id" in dealt_keys(affinity.product_affinity(rows), capsys)


def test_products_of_rules_are_dealt_by_order(spark, data_root, short_tasks, capsys):
    rows = read_tables(spark, os.path.join(data_root, "sf0.001")).prior
    assert "order_id" in dealt_keys(affinity.product_association_rules(rows), capsys)


def test_aisles_of_rules_are_dealt_by_order(spark, short_tasks, capsys):
    rows = spark.range(3000).select((F.col("id") % 500).alias("order_id"), (F.col("id") % 7).cast("string").alias("aisle"))
    assert "order_id" in dealt_keys(affinity.aisle_association_rules(rows), capsys)


def test_suggestions_are_dealt_by_customer(spark, data_root, short_tasks, capsys):
    view = order_lines(read_tables(spark, os.path.join(data_root, "sf0.001")))
    assert dealt_keys(suggestions.product_suggestions(view), capsys) == ["user_id"]


def test_changed_orders_are_dealt_by_their_lines(spark, tmp_path, monkeypatch):
    dealt = []
    deal = pair_updates.dealt_by
    monkeypatch.setattr(lines, "LINES_PER_TASK", 10)
    monkeypatch.setattr(pair_updates, "dealt_by", lambda rows, *more: dealt.append(more) or deal(rows, *more))
    delivery = spark.createDataFrame([(order, product) for order in range(10) for product in range(4)], "order_id long, product_id long")
    assert pair_updates.apply_delivery(delivery, str(tmp_path / "counts")) == 10
    assert dealt == [("order_id", 40)]
    assert {row["order_count"] for row in pair_updates.current_pair_counts(spark, str(tmp_path / "counts")).collect()} == {10}
