"""Pair counting and the exact top pairs, against brute force over small baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from cartlens.operators.pairs import pair_counts, top_pair_counts


def _brute_counts(rows):
    baskets: dict[int, set] = {}
    for basket, item in rows:
        if item is not None:
            baskets.setdefault(basket, set()).add(item)
    counts: Counter = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts


def _brute_top(rows, n):
    counts = _brute_counts(rows)
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:n]
    return [(a, b, c, 1 + sum(1 for v in counts.values() if v > c)) for (a, b), c in ordered]


def _rows(seed: int, baskets: int, items: int):
    rng = random.Random(seed)
    rows = []
    for basket in range(baskets):
        size = rng.choice([0, 1, 2, 3, 5, 8, 13])
        # Skewed popularity: low item ids are far more common.
        chosen = [min(int(rng.paretovariate(1.2)) - 1, items - 1) for _ in range(size)]
        rows += [(basket, item) for item in chosen]
        if size and rng.random() < 0.2:
            rows.append((basket, chosen[0]))  # repeated line
        if rng.random() < 0.1:
            rows.append((basket, None))  # line without an item
    rows.append((baskets, 0))  # a basket with one item
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "basket long, item long")


def test_pair_counts_match_brute_force(spark):
    rows = _rows(1, 300, 40)
    got = {(r.a, r.b): r.c for r in pair_counts(_frame(spark, rows), "basket", "item", "a", "b", "c").collect()}
    assert got == dict(_brute_counts(rows))


def test_top_pairs_exact_with_ties(spark):
    for seed, n in [(2, 5), (3, 20), (4, 50)]:
        rows = _rows(seed, 400, 60)
        got = [
            (r.a, r.b, r.c, r.k)
            for r in top_pair_counts(_frame(spark, rows), "basket", "item", n, "a", "b", "c", "k").collect()
        ]
        assert got == _brute_top(rows, n)


def test_top_pairs_when_fewer_pairs_than_asked(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 12), (3, 13), (3, None)]
    got = [(r.a, r.b, r.c, r.k) for r in top_pair_counts(_frame(spark, rows), "basket", "item", 10, "a", "b", "c", "k").collect()]
    assert got == _brute_top(rows, 10)


def test_top_pairs_where_seed_items_are_not_the_top_pair(spark):
    # Items 1..6 are each in many baskets but never together; the only
    # repeated pair joins two less common items, 50 and 51.
    rows = []
    basket = 0
    for item in range(1, 7):
        for _ in range(10):
            rows.append((basket, item))
            basket += 1
    for _ in range(3):
        rows += [(basket, 50), (basket, 51)]
        basket += 1
    rows += [(basket, 1), (basket, 50)]
    got = [(r.a, r.b, r.c, r.k) for r in top_pair_counts(_frame(spark, rows), "basket", "item", 2, "a", "b", "c", "k").collect()]
    assert got == _brute_top(rows, 2)
