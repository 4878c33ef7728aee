"""Declared schemas of the order tables.

Every table is read with a fixed ``StructType``; nothing is inferred. Identifiers
are 64-bit, small attributes and flags are 32-bit integers, the gap between
orders is ``DECIMAL(10,2)``. Constraints that a database would enforce (keys,
references, required columns, text lengths) are checked by the jobs in
``cartlens.plans.quality`` instead, because Spark does not enforce them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEPARTMENTS = StructType(
    [
        StructField("department_id", LongType()),
        StructField("department", StringType()),
    ]
)

AISLES = StructType(
    [
        StructField("aisle_id", LongType()),
        StructField("aisle", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("aisle_id", LongType()),
        StructField("department_id", LongType()),
    ]
)

SHOP_ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("eval_set", StringType()),
        StructField("order_number", IntegerType()),
        StructField("order_dow", IntegerType()),
        StructField("order_hour_of_day", IntegerType()),
        StructField("days_since_prior_order", DecimalType(10, 2)),
    ]
)

ORDER_LINES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("add_to_cart_order", IntegerType()),
        StructField("reordered", IntegerType()),
    ]
)

ORDER_TIMES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("ordered_at", TimestampNTZType()),
    ]
)

CATALOG_CSV = StructType(
    [
        StructField("line_number", LongType()),
        StructField("line", StringType()),
    ]
)

# Table name -> schema, in load order (parents before children).
TABLE_SCHEMAS = {
    "departments": DEPARTMENTS,
    "aisles": AISLES,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
}

# Tables beside the declared ones: a raw catalogue refresh and the log of order times.
OTHER_SCHEMAS = {"catalog_csv": CATALOG_CSV, "order_times": ORDER_TIMES}

# Declared primary keys.
PRIMARY_KEYS = {
    "departments": ("department_id",),
    "aisles": ("aisle_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_products_prior": ("order_id", "product_id"),
    "order_products_train": ("order_id", "product_id"),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("products", "aisle_id", "aisles", "aisle_id"),
    ("products", "department_id", "departments", "department_id"),
    ("order_products_prior", "order_id", "shop_orders", "order_id"),
    ("order_products_prior", "product_id", "products", "product_id"),
    ("order_products_train", "order_id", "shop_orders", "order_id"),
    ("order_products_train", "product_id", "products", "product_id"),
)

# Columns declared NOT NULL, keys included.
REQUIRED_COLUMNS = (
    ("departments", "department_id"),
    ("departments", "department"),
    ("aisles", "aisle_id"),
    ("aisles", "aisle"),
    ("products", "product_id"),
    ("products", "product_name"),
    ("products", "aisle_id"),
    ("products", "department_id"),
    ("shop_orders", "order_id"),
    ("shop_orders", "user_id"),
    ("order_products_prior", "order_id"),
    ("order_products_prior", "product_id"),
    ("order_products_train", "order_id"),
    ("order_products_train", "product_id"),
)

# Declared text lengths: (table, column, maximum characters).
MAX_LENGTHS = (
    ("departments", "department", 100),
    ("aisles", "aisle", 150),
    ("products", "product_name", 255),
    ("shop_orders", "eval_set", 20),
)

# Declared decimal precision: (table, column, precision, scale).
DECIMAL_BOUNDS = (("shop_orders", "days_since_prior_order", 10, 2),)
