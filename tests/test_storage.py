"""Jobs that store tables: reruns replace, round trips keep every row."""

from __future__ import annotations

import os
import tempfile
import unicodedata

from cartlens import jobs
from cartlens.plans.report import REPORT_ANALYSES
from cartlens.plans.lines import order_lines
from cartlens.session import database_name
from cartlens.sources.schemas import CATALOG_CSV, TABLE_SCHEMAS
from cartlens.sources.tables import read_tables
from tests.compare import duck


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, v or 0) for v in row))


def test_load_tables_rerun_keeps_one_copy(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duck(data_dir)
    want = {t: con.execute(f"SELECT COUNT(*) FROM {t}").fetchall()[0][0] for t in (
        "departments", "aisles", "products", "shop_orders", "order_products_prior", "order_products_train")}
    for _ in range(2):
        got = {r.table_name: r.row_count for r in jobs.load_tables_job(spark, data_dir).collect()}
        assert got == want


def test_keyed_layout_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    tables = read_tables(spark, data_dir)
    got = jobs.keyed_line_layout_job(spark, data_dir)
    for name, df in (("order_products_prior", tables.prior), ("order_products_train", tables.train)):
        assert multiset(got.filter(got.source_table == name).drop("source_table")) == multiset(df)


def test_basket_report_matches_each_analysis(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = order_lines(read_tables(spark, data_dir))
    want = {name: f(lines).count() for name, f in REPORT_ANALYSES.items()}
    for _ in range(2):
        got = {r.analysis: r.row_count for r in jobs.basket_report_job(spark, data_dir).collect()}
        assert got == want


def small_shop(spark, lines):
    """A folder with the given catalogue refresh and two products, made up for the test."""
    folder = tempfile.mkdtemp(prefix="small-shop-")
    write_refresh(spark, folder, lines)
    products = [(1, "tea", 1, 1), (2, "milk", 2, 1)]
    spark.createDataFrame(products, TABLE_SCHEMAS["products"]).write.parquet(os.path.join(folder, "products.parquet"))
    return folder


def write_refresh(spark, folder, lines):
    rows = list(enumerate(["product_id,product_name,aisle_id,department_id", *lines], 1))
    spark.createDataFrame(rows, CATALOG_CSV).write.mode("overwrite").parquet(os.path.join(folder, "catalog_csv.parquet"))


def test_catalog_refreshes_add_up(spark):
    folder = small_shop(spark, ["2,oat milk,2,1", "3,jam,1,1"])
    for _ in range(2):
        got = jobs.catalog_upsert_job(spark, folder)
        assert multiset(got) == [(1, "tea", 1, 1), (2, "oat milk", 2, 1), (3, "jam", 1, 1)]
    write_refresh(spark, folder, ["1,green tea,1,1"])
    jobs.catalog_upsert_job(spark, folder)
    loaded = spark.table(f"`{database_name('orders', folder)}`.`products`")
    assert multiset(loaded) == [(1, "green tea", 1, 1), (2, "oat milk", 2, 1), (3, "jam", 1, 1)]


def test_load_replaces_a_refreshed_catalogue(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    jobs.catalog_upsert_job(spark, data_dir)
    jobs.load_tables_job(spark, data_dir)
    loaded = spark.table(f"`{database_name('orders', data_dir)}`.`products`")
    assert multiset(loaded) == multiset(read_tables(spark, data_dir).products)


def test_integrity_reports_are_kept(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    reports = f"`{database_name('orders', data_dir)}`.`integrity_reports`"
    first = multiset(jobs.integrity_report_job(spark, data_dir))
    runs = spark.table(reports).select("run_at").distinct().count()
    assert multiset(jobs.integrity_report_job(spark, data_dir)) == first
    assert len(first) == 31
    assert spark.table(reports).select("run_at").distinct().count() == runs + 1


def test_name_collisions_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    con = duck(data_dir)
    want = {}
    for table, col in (("departments", "department"), ("aisles", "aisle"), ("products", "product_name")):
        names = [r[0] for r in con.execute(f"SELECT DISTINCT {col} FROM {table} WHERE {col} IS NOT NULL").fetchall()]
        groups: dict[str, list[str]] = {}
        for name in names:
            groups.setdefault(unicodedata.normalize("NFC", name).strip().casefold(), []).append(name)
        for folded, variants in groups.items():
            if len(variants) > 1:
                want[(table, folded)] = (len(variants), sorted(variants, key=lambda s: s.encode("utf-8")))
    got = {
        (r.table_name, r.folded_name): (r.variant_count, list(r.variants))
        for r in jobs.name_collation_collisions_job(spark, data_dir).collect()
    }
    assert got == want
