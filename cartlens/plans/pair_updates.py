"""Counts of orders for every product pair, kept current as orders are delivered.

A delivery is compared with the orders known so far. Only orders whose set of products
changes are counted: each takes its old pairs out and puts its new ones in. What is stored is one
*version* for each delivery, with the changed orders and the changes of the counts:

- ``changes/version=n``: ``product_id_1, product_id_2, change``
- ``orders/version=n``: ``order_id, products``, written last, which makes the version count

So a delivery writes as much as it changes. One that is repeated changes nothing, and one that
was interrupted is done again from the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.stored import stored
from cartlens.plans.lines import dealt_by
from cartlens.streaming.sources import read_or_empty

_ORDERS = "order_id long, products array<long>, version int"
_CHANGES = "product_id_1 long, product_id_2 long, change long, version int"


def known_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current products of every order: ``order_id, products, version``."""
    versions = read_or_empty(spark, os.path.join(folder, "orders"), _ORDERS)
    latest = versions.groupBy("order_id").agg(F.max_by(F.struct("products", "version"), "version").alias("latest"))
    return latest.select("order_id", "latest.products", "latest.version")


def _last_version(spark: SparkSession, folder: str) -> int:
    versions = read_or_empty(spark, os.path.join(folder, "orders"), _ORDERS)
    return versions.agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]


def _signed_pairs(orders: DataFrame, products: str, change: int) -> DataFrame:
    """Every pair of an order's products, which are sorted, with ``change``."""
    first = orders.select(products, F.posexplode(products).alias("place", "product_id_1"))
    others = F.slice(products, F.col("place") + 2, F.size(products))
    return first.select("product_id_1", F.explode(others).alias("product_id_2"), F.lit(change).alias("change"))


def apply_delivery(lines: DataFrame, folder: str, corrected: bool = False) -> int:
    """Bring the counts below ``folder`` up to date with delivered ``lines`` (``order_id, product_id``).

    Products are added to those an order has; with ``corrected``, they replace them. Returns the
    number of orders that changed.
    """
    spark = lines.sparkSession
    delivered = lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.collect_set("product_id").alias("delivered"))
    before = known_orders(spark, folder).select("order_id", F.col("products").alias("old"))
    joined = delivered.join(before, "order_id", "left").withColumn("old", F.coalesce("old", F.array().cast("array<long>")))
    merged = F.col("delivered") if corrected else F.array_union("old", "delivered")
    changed = joined.select("order_id", "old", F.array_sort(merged).alias("products")).where("old != products")
    changed = stored(changed, "changed-orders")
    count, length = changed.agg(F.count(F.lit(1)), F.sum(F.size("old") + F.size("products"))).first()
    if count:
        version = _last_version(spark, folder) + 1
        # A stored order takes a few bytes and makes many pairs, so orders are dealt by their lines.
        changed = dealt_by(changed, "order_id", length)
        pairs = _signed_pairs(changed, "products", 1).unionByName(_signed_pairs(changed, "old", -1))
        sums = pairs.groupBy("product_id_1", "product_id_2").agg(F.sum("change").alias("change")).where("change != 0")
        sums.write.mode("overwrite").parquet(os.path.join(folder, "changes", f"version={version}"))
        changed.select("order_id", "products").write.mode("overwrite").parquet(os.path.join(folder, "orders", f"version={version}"))
    return count


def current_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of orders that contain each pair: ``product_id_1, product_id_2, order_count``."""
    changes = read_or_empty(spark, os.path.join(folder, "changes"), _CHANGES)
    counted = changes.where(F.col("version") <= _last_version(spark, folder))
    sums = counted.groupBy("product_id_1", "product_id_2").agg(F.sum("change").alias("order_count"))
    return sums.where("order_count > 0")
