"""A small hand-built grocery data set with known answers.

Twenty-one orders from eight customers, placed on the boundaries of the
analyses: cut points of the volume bands, trip size limits, the first and
last hours of morning and evening, gap cohort edges (7, 14, 14.5, 15, 30, 31),
two product ids sharing one name, a null hour, and one order without lines.
All rows are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from cartlens.sources import schemas
from cartlens.sources.tables import Tables, tables_from_frames

DEPARTMENTS = [
    (1, "produce"),
    (2, "dairy eggs"),
    (3, "snacks"),
    (4, "beverages"),
    (5, "frozen"),
    (6, "pantry"),
]
AISLES = [
    (1, "fresh fruits"),
    (2, "fresh vegetables"),
    (3, "milk"),
    (4, "chips"),
    (5, "water"),
    (6, "frozen meals"),
    (7, "dry goods"),
]
PRODUCTS = [
    (1, "Banana", 1, 1),
    (2, "Carrot", 2, 1),
    (3, "Milk", 3, 2),
    (4, "Chips", 4, 3),
    (5, "Water", 5, 4),
    (6, "Pizza", 6, 5),
    (7, "Banana", 1, 1),
] + [(i, f"Staple {i:02d}", 7, 6) for i in range(8, 17)]

# order_id: (user_id, hour, gap, basket in cart order)
ORDERS = {
    1: (1, 6, None, [3, 1]),
    2: (1, 11, "6", [3, 1, 2]),
    3: (1, 12, "7", [3, 1, 2, 4, 5]),
    4: (1, 18, "14", [3, 1, 2, 4, 5, 6]),
    5: (2, 5, None, [1, 7]),
    6: (2, 23, "15", [1, 3]),
    7: (2, 17, "30", list(range(1, 16))),
    8: (3, 9, None, [5]),
    9: (3, 20, "31", [5, 3]),
    10: (3, 19, "14.5", list(range(16, 0, -1))),
    11: (4, 8, None, [2, 3]),
    12: (4, 0, "0", [3, 2]),
    13: (4, None, "3", [4]),
    14: (5, 10, None, [1, 3]),
    15: (5, 21, "10", [6, 1]),
    16: (5, 7, "20", [3, 1]),
    17: (6, 22, None, [4, 5]),
    18: (6, 14, "7", [5, 3]),
    19: (7, 13, None, [7]),
    20: (8, 18, None, [6]),
    21: (8, 9, "5", []),
}
TRAIN_ORDERS = {4, 7, 16}
TEST_ORDERS = {21}


def order_rows():
    rows = []
    number = {}
    for oid in sorted(ORDERS):
        user, hour, gap, _basket = ORDERS[oid]
        number[user] = number.get(user, 0) + 1
        eval_set = "train" if oid in TRAIN_ORDERS else "test" if oid in TEST_ORDERS else "prior"
        rows.append(
            (oid, user, eval_set, number[user], oid % 7, hour, None if gap is None else Decimal(gap))
        )
    return rows


def line_rows():
    prior, train = [], []
    seen: dict[int, set[int]] = {}
    for oid in sorted(ORDERS):
        user, _hour, _gap, basket = ORDERS[oid]
        bought = seen.setdefault(user, set())
        for pos, pid in enumerate(basket, start=1):
            row = (oid, pid, pos, 1 if pid in bought else 0)
            (train if oid in TRAIN_ORDERS else prior).append(row)
        bought.update(basket)
    return prior, train


def fixture_frames(spark: SparkSession, prior=None, train=None, orders=None, products=None):
    p, t = line_rows()
    return {
        "departments": spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS),
        "aisles": spark.createDataFrame(AISLES, schemas.AISLES),
        "products": spark.createDataFrame(products if products is not None else PRODUCTS, schemas.PRODUCTS),
        "shop_orders": spark.createDataFrame(orders if orders is not None else order_rows(), schemas.SHOP_ORDERS),
        "order_products_prior": spark.createDataFrame(prior if prior is not None else p, schemas.ORDER_LINES),
        "order_products_train": spark.createDataFrame(train if train is not None else t, schemas.ORDER_LINES),
    }


def fixture_tables(spark: SparkSession, **overrides) -> Tables:
    return tables_from_frames(fixture_frames(spark, **overrides))
