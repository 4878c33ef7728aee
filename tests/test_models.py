"""Frequent itemsets against brute force, and the reorder model on held-out customers."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from pyspark.sql import functions as F

from cartlens.operators.itemsets import frequent_itemsets
from cartlens.sources.tables import read_tables


def brute_force_itemsets(baskets: list[set[int]], min_support: float) -> dict[tuple, int]:
    counts: Counter = Counter()
    for basket in baskets:
        items = sorted(basket)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    n = len(baskets)
    return {s: c for s, c in counts.items() if c / n >= min_support}


def test_itemsets_match_brute_force(spark):
    # Made-up baskets: a staple in most of them, pairs and a triple, a repeated item.
    baskets = [
        [1, 2, 3], [1, 2, 3], [1, 2], [1, 3, 4], [1, 4], [2, 3], [1, 2, 3, 4],
        [5], [1], [1, 2, 2], [6, 7], [1, 6, 7], [1, 2, 3, 6],
    ]
    rows = [(i, item) for i, b in enumerate(baskets) for item in b]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    for min_support in (0.15, 0.3, 0.5):
        got = {
            tuple(r.items): (r.order_count, r.size, r.support)
            for r in frequent_itemsets(df, "order_id", "product_id", min_support).collect()
        }
        want = brute_force_itemsets([set(b) for b in baskets], min_support)
        assert {k: v[0] for k, v in got.items()} == want
        assert all(v[1] == len(k) and abs(v[2] - v[0] / len(baskets)) < 1e-12 for k, v in got.items())


def test_itemsets_closed_under_subsets(spark, data_root):
    from cartlens.plans.affinity import frequent_itemsets as product_itemsets
    from cartlens.plans.lines import order_lines

    lines = order_lines(read_tables(spark, os.path.join(data_root, "sf0.001")))
    got = {tuple(r.items): r.order_count for r in product_itemsets(lines, 0.05).collect()}
    baskets = [set(r.items) for r in lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).collect()]
    assert got == brute_force_itemsets(
        [{i for i in b if sum(i in x for x in baskets) / len(baskets) >= 0.05} for b in baskets], 0.05
    )
