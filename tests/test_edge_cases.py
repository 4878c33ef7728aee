"""Variants of the fixture: empty input, missing departments, nulls, duplicates, bad rows."""

from __future__ import annotations

from cartlens.plans import products
from cartlens.plans.lines import order_lines
from tests.fixture import fixture_tables, line_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_reordered_sorts_first(spark):
    prior, train = line_rows()
    def nulled(rs):
        return [(o, p, c, None if p == 3 else r) for o, p, c, r in rs]

    lines = order_lines(fixture_tables(spark, prior=nulled(prior), train=nulled(train)))
    first = products.low_reorder_products(lines).first()
    assert (first.product_name, first.total_reorders, first.reorder_rate_pct) == ("Milk", None, None)
