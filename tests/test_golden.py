"""The eight headline analyses on the hand-built fixture, rows and order checked exactly."""

from __future__ import annotations

import pytest

from cartlens.plans import affinity, products
from cartlens.plans.lines import order_lines
from tests.fixture import fixture_tables, line_rows


@pytest.fixture(scope="module")
def lines(spark):
    return order_lines(fixture_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_view_size(lines):
    prior, train = line_rows()
    assert (len(prior), len(train)) == (48, 23)
    assert lines.count() == 71
    assert lines.filter("reordered = 1").count() == 23


def test_low_reorder_products(lines):
    assert rows(products.low_reorder_products(lines)) == [
        ("Water", "beverages", 8, 4, 50.0),
        ("Banana", "produce", 15, 8, 53.33),
        ("Milk", "dairy eggs", 13, 7, 53.85),
    ]


def test_anchor_products(lines):
    assert rows(products.anchor_products(lines)) == [
        ("Milk", "dairy eggs", 13, 6, 46.15, 53.85),
        ("Banana", "produce", 15, 5, 33.33, 53.33),
    ]


def test_aisle_affinity(lines):
    assert rows(affinity.aisle_affinity(lines)) == [
        ("fresh fruits", "milk", 9, 1),
        ("fresh vegetables", "milk", 7, 2),
        ("milk", "water", 6, 3),
        ("chips", "water", 5, 4),
        ("fresh fruits", "fresh vegetables", 5, 4),
        ("chips", "fresh fruits", 4, 6),
        ("chips", "fresh vegetables", 4, 6),
        ("chips", "milk", 4, 6),
        ("fresh fruits", "frozen meals", 4, 6),
        ("fresh fruits", "water", 4, 6),
        ("fresh vegetables", "water", 4, 6),
        ("chips", "frozen meals", 3, 12),
        ("fresh vegetables", "frozen meals", 3, 12),
        ("frozen meals", "milk", 3, 12),
        ("frozen meals", "water", 3, 12),
    ]


def test_aisle_affinity_cut_through_tie(lines):
    got = rows(affinity.aisle_affinity(lines, n=13))
    assert len(got) == 13 and got[-1][3] == 12


def test_pair_counts_sum(lines):
    counts = affinity.aisle_pair_counts(lines)
    total = sum(r.co_occurrence_count for r in counts.collect())
    sets = lines.select("order_id", "aisle").distinct().groupBy("order_id").count().collect()
    assert total == sum(r["count"] * (r["count"] - 1) // 2 for r in sets)
    assert counts.count() == 21
