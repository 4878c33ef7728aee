"""Counts beyond 32 bits, very long catalogue lines, and values that break declared types."""

from __future__ import annotations

from cartlens.plans import affinity
from cartlens.sources.catalog import parse_catalog
from cartlens.sources.tables import read_csv_tables


def test_rule_lift_of_huge_counts(spark, monkeypatch):
    pairs = spark.createDataFrame([("a", "b", 5_000_000_000)], "_a string, _b string, pair_count long")
    monkeypatch.setattr(affinity, "pair_counts", lambda *_: pairs)
    items = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "basket long, item string")
    rows = affinity.association_rules(items, "basket", "item").collect()
    assert {r["lift"] for r in rows} == {5e9 * 2 / 2}


def test_catalogue_lines_of_any_length(spark):
    quoted = '7,"' + "x" * 200_000 + '",3,4'
    commas = "," * 50_000
    raw = spark.createDataFrame([(1, "product_id,product_name,aisle_id,department_id"), (2, quoted), (3, commas)], "line_number long, line string")
    valid, rejected = parse_catalog(raw)
    assert [(r["product_id"], len(r["product_name"])) for r in valid.collect()] == [(7, 200_000)]
    assert [r["line_number"] for r in rejected.collect()] == [3]


def test_csv_name_with_line_break(spark, tmp_path):
    (tmp_path / "products.csv").write_text('product_id,product_name,aisle_id,department_id\n1,"two\nlines",3,4\n')
    for name in ("departments", "aisles", "shop_orders", "order_products_prior", "order_products_train"):
        (tmp_path / f"{name}.csv").write_text("x\n")
    assert read_csv_tables(spark, str(tmp_path)).products.first()["product_name"] == "two\nlines"
