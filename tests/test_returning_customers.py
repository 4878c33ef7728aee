"""Sequences, incremental pair counts, hourly orders and clusters on built rows, against plain Python.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from cartlens.operators.sequences import frequent_sequences
from cartlens.plans.clusters import customer_clusters
from cartlens.plans.pair_updates import apply_delivery, current_pair_counts
from cartlens.session import shared_root
from cartlens.streaming.hourly_orders import current_hourly_orders, start_hourly_orders


def _follows(history: list[set[str]], sequence: tuple[str, ...]) -> bool:
    left = list(sequence)
    for visit in history:
        if left and left[0] in visit:
            left.pop(0)
    return not left


def test_frequent_sequences_equal_a_full_search(spark):
    pick = random.Random(2)
    histories = {u: [set(pick.choices("abcd", [6, 3, 2, 1], k=pick.randint(1, 3))) for _ in range(pick.randint(1, 6))] for u in range(40)}
    histories[99] = [{"a"}] * 30
    rows = [(u, 3 * i - 2, item) for u, visits in histories.items() for i, visit in enumerate(visits) for item in visit]
    visits = spark.createDataFrame([*rows, *rows[:50], (500, None, "a")], "u long, n int, item string")
    expected, level = {}, [()]
    while level:
        grown = [(*s, item) for s in level for item in "abcd"]
        counts = {s: sum(_follows(h, s) for h in histories.values()) for s in grown}
        level = [s for s, n in counts.items() if n / len(histories) >= 0.3]
        expected |= {s: counts[s] for s in level}
    found = frequent_sequences(visits, "u", "n", "item", 0.3).collect()
    assert {tuple(r["items"]): r["followers"] for r in found} == expected and max(map(len, expected)) > 2
    assert all(abs(r["share"] - r["followers"] / len(histories)) < 1e-12 for r in found)
    assert frequent_sequences(visits.limit(0), "u", "n", "item", 0.3).count() == 0


def test_longer_sequences_store_no_further_histories(spark):
    def stored_steps(longest: int) -> int:
        folder = os.path.join(shared_root(spark).removeprefix("file:"), "cartlens", "steps")
        before = len(os.listdir(folder)) if os.path.isdir(folder) else 0
        visits = spark.createDataFrame([(u, n, "a") for u in range(3) for n in range(longest)], "u long, n int, item string")
        assert frequent_sequences(visits, "u", "n", "item", 1.0).count() == longest
        return len(os.listdir(folder)) - before

    assert stored_steps(6) == stored_steps(1)


def test_pair_counts_follow_deliveries(spark, tmp_path):
    folder = str(tmp_path)
    orders: dict[int, set[int]] = {}

    def deliver(lines: list[tuple], corrected: bool = False) -> int:
        new: dict[int, set[int]] = {}
        for order, product in lines:
            new.setdefault(order, set()).add(product)
        before = dict(orders)
        for order, products in new.items():
            orders[order] = products if corrected else orders.get(order, set()) | products
        changed = apply_delivery(spark.createDataFrame(lines, "order_id long, product_id long"), folder, corrected)
        assert changed == sum(orders[o] != before.get(o, set()) for o in new)
        counts = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
        found = {(r["product_id_1"], r["product_id_2"]): r["order_count"] for r in current_pair_counts(spark, folder).collect()}
        assert found == dict(counts)
        return changed

    first = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 5), (1, 10)]
    assert deliver(first) == 3
    assert deliver(first) == 0
    assert deliver([(3, 10), (4, 11), (4, 12), (1, 12)]) == 2
    assert deliver([(1, 10), (1, 13)], corrected=True) == 1
    # A version whose orders were never written does not count.
    lost = spark.createDataFrame([(1, 2, 7)], "product_id_1 long, product_id_2 long, change long")
    lost.write.parquet(os.path.join(folder, "changes", "version=3"))
    assert deliver([(2, 10)]) == 0
    assert deliver([(7, 1), (7, 2)]) == 1


def test_hourly_orders_after_moves_and_a_restart(spark, tmp_path):
    pick = random.Random(6)
    start = datetime(2024, 3, 1, 22, 10)
    latest: dict[int, datetime] = {}
    for part in range(4):
        rows = [(pick.randint(0, 60), pick.choice([None, start + timedelta(minutes=pick.randint(0, 900))])) for _ in range(40)]
        rows += rows[:5]
        for order, at in rows:
            if at:
                latest[order] = max(at, latest.get(order, at))
        table = spark.createDataFrame(rows, "order_id long, ordered_at timestamp_ntz").coalesce(1)
        table.write.mode("append").parquet(f"{tmp_path}/log")
        if part != 1:  # the second part is processed together with the third, in a batch for each file
            start_hourly_orders(spark, f"{tmp_path}/log", f"{tmp_path}/out", max_files_per_trigger=1).awaitTermination()
            hours = Counter(at.replace(minute=0) for at in latest.values())
            found = {r["hour_start"]: r["order_count"] for r in current_hourly_orders(spark, f"{tmp_path}/out").collect()}
            assert found == dict(hours)


def test_clusters_part_clear_groups(spark):
    pick = random.Random(1)
    kinds = [["a"] * 9 + ["b"], ["b"] * 9 + ["c"], ["c"] * 5 + ["a"] * 5]
    rows = [(u, pick.choice(kinds[u % 3])) for u in range(90) for _ in range(60)]
    found, described = customer_clusters(spark.createDataFrame(rows, "user_id long, department string"), k=3, restarts=2)
    groups = {frozenset(r["user_id"] % 3 for r in found.collect() if r["cluster"] == c) for c in range(3)}
    assert groups == {frozenset([0]), frozenset([1]), frozenset([2])}
    means = described.toPandas()
    assert len(means) == 9 and (means["customers"] == 30).all()
    assert np.allclose(means.groupby("cluster")["mean_share"].sum(), 1)
    empty = spark.createDataFrame([], "user_id long, department string")
    assert [table.count() for table in customer_clusters(empty)] == [0, 0]
