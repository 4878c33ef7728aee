"""Department loyalty, first-order product share and gap-by-department reorders on built rows."""

from __future__ import annotations
from cartlens.plans.products import first_order_product_share


def test_first_order_product_share(spark):
    rows = [
        (10, 1, 1, "Milk"), (10, 1, 2, "Milk"),  # bought in the first order
        (10, 2, 3, "Milk"),
        (10, 3, None, "Milk"),  # order number unknown: not a first order
        (20, 1, 2, "Bread"), (20, 1, 2, "Bread"),
    ]
    lines = spark.createDataFrame(rows, "product_id long, user_id long, order_number int, product_name string")
    got = {r.product_id: tuple(r)[1:] for r in first_order_product_share(lines).collect()}
    assert got[10] == ("Milk", 3, 1, 33.33)
    assert got[20] == ("Bread", 1, 0, 0.0)
