"""Parsing the catalogue refresh lines and merging them into the products."""

from __future__ import annotations

import csv
import io
import os

from cartlens.sources import schemas
from cartlens.sources.catalog import parse_catalog, upsert_catalog
from cartlens.sources.tables import read_table

# Made-up refresh lines covering every kind of defect.
LINES = [
    "product_id,product_name,aisle_id,department_id",
    '301,"Paper Towels 1 lb, assorted",51,9',
    "302,Kombucha 500 g,25,4",
    '200,"Tart 10"" wide, ""deluxe""",56,4',
    '120,"unterminated, name,15,6\r',
    '44,"  Olive Oil  ",41,6',
    "",
    "80,Honey 500 g,38,6\r",
    "185,Chew Sticks,,12",
    "197,Almonds,1,3,extra",
    "204,Cottage Cheese,10",
    "P245,Trash Bags,53,9",
    "321,,19,3",
    "302,Kombucha 500 g,25,4",
    "302,Kombucha 1 L,25,4",
    '9,"ab"c,1,2',
    "10,Bread,x1,2",
    "11,Bread,1,y",
    "\r",
]


def raw_frame(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), schemas.CATALOG_CSV)


def test_parse_cases(spark):
    valid, quarantine = parse_catalog(raw_frame(spark, LINES))
    got = {r.line_number: tuple(r)[1:] for r in valid.collect()}
    assert got == {
        2: (301, "Paper Towels 1 lb, assorted", 51, 9),
        3: (302, "Kombucha 500 g", 25, 4),
        4: (200, 'Tart 10" wide, "deluxe"', 56, 4),
        6: (44, "  Olive Oil  ", 41, 6),
        8: (80, "Honey 500 g", 38, 6),
        9: (185, "Chew Sticks", None, 12),
        13: (321, None, 19, 3),
        14: (302, "Kombucha 500 g", 25, 4),
        15: (302, "Kombucha 1 L", 25, 4),
    }
    reasons = {r.line_number: r.reason for r in quarantine.collect()}
    assert reasons == {
        5: "unterminated_quote",
        10: "too_many_fields",
        11: "too_few_fields",
        12: "bad_product_id",
        16: "bad_quoting",
        17: "bad_aisle_id",
        18: "bad_department_id",
    }


def test_every_line_accounted_for(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        raw = read_table(spark, os.path.join(data_root, dataset), "catalog_csv")
        valid, quarantine = parse_catalog(raw)
        blank = raw.filter("line_number > 1 and (line = '' or line = '\r')").count()
        assert valid.count() + quarantine.count() + blank == raw.count() - 1


def test_agrees_with_csv_module_on_well_formed_lines(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "catalog_csv")
    valid, _ = parse_catalog(raw)
    parsed = {r.line_number: r for r in valid.collect()}
    for row in raw.collect():
        text = row.line[:-1] if row.line.endswith("\r") else row.line
        if row.line_number == 1 or row.line_number not in parsed:
            continue
        fields = next(csv.reader(io.StringIO(text)))
        got = parsed[row.line_number]
        assert got.product_id == int(fields[0])
        assert got.product_name == (fields[1] or None)
        assert got.aisle_id == (int(fields[2]) if fields[2] else None)
        assert got.department_id == int(fields[3])


def test_upsert(spark):
    products = spark.createDataFrame(
        [(1, "A", 1, 1), (2, "B", 2, 2), (3, "C", 3, 3)], schemas.PRODUCTS
    )
    refresh = spark.createDataFrame(
        [(5, 2, "B2", None, 2), (9, 2, "B3", 7, 2), (7, 4, "D", 4, 4)],
        "line_number bigint, product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    )
    merged = sorted(tuple(r) for r in upsert_catalog(products, refresh).collect())
    assert merged == [(1, "A", 1, 1), (2, "B3", 7, 2), (3, "C", 3, 3), (4, "D", 4, 4)]
    again = upsert_catalog(upsert_catalog(products, refresh), refresh)
    assert sorted(tuple(r) for r in again.collect()) == merged


def test_read_csv_tables(spark, scratch):
    import tempfile
    from decimal import Decimal

    from cartlens.sources.tables import read_csv_tables

    folder = tempfile.mkdtemp(dir=scratch)
    # Made-up CSV exports of the six tables.
    files = {
        "departments": "department_id,department\n1,produce\n",
        "aisles": "aisle_id,aisle\n1,fresh fruits\n",
        "products": 'product_id,product_name,aisle_id,department_id\n9,"Pie 9"" round, big",1,1\n',
        "shop_orders": (
            "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
            "1,1,prior,1,0,8,\n2,1,prior,2,1,9,15.0\n"
        ),
        "order_products_prior": "order_id,product_id,add_to_cart_order,reordered\n1,9,1,0\n",
        "order_products_train": "order_id,product_id,add_to_cart_order,reordered\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    tables = read_csv_tables(spark, folder)
    assert tables.products.first().product_name == 'Pie 9" round, big'
    gaps = [r.days_since_prior_order for r in tables.orders.orderBy("order_id").collect()]
    assert gaps == [None, Decimal("15.00")]
    assert tables.train.count() == 0
