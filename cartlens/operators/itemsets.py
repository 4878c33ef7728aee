"""Frequent itemsets, level by level (Apriori), as Spark joins and aggregations.

Level 1 counts baskets per item. Level k extends every frequent (k-1)-set
found in a basket with each frequent item of the same basket that sorts after
the set's last item, counts baskets per k-set and keeps those reaching the
minimum support. Every extension is keyed by basket, so the extension join is
a join on the basket key and the count is a partial aggregation; no single
task sees all baskets of a popular item. Support is anti-monotone, so
restricting extensions to frequent sets and frequent items loses nothing.

Each level's occurrences are stored in the shared working folder
so the plan of level k does not replay levels 1..k-1, and are dealt by basket to
tasks of bounded length before they are extended. The loop runs once per
itemset size and stops at the first size with no frequent set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.pairs import distinct_items
from cartlens.operators.stored import stored
from cartlens.plans.lines import dealt_by


def frequent_itemsets(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float,
    max_size: int | None = None,
) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the baskets.

    Returns ``items`` (ascending, no repeats), ``size``, ``order_count`` and
    ``support`` (order_count divided by the number of baskets).
    """
    # The input (usually the order-line view with its joins) is evaluated once.
    pairs = distinct_items(basket_items, basket_col, item_col)
    baskets = dealt_by(pairs, basket_col).select(basket_col).distinct().count()
    pairs = pairs.filter(F.col(item_col).isNotNull())
    if baskets == 0:
        return _empty(basket_items, item_col)

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("order_count") / F.lit(baskets) >= F.lit(min_support))

    level = frequent(
        pairs.groupBy(item_col).agg(F.count(F.lit(1)).alias("order_count"))
    ).select(F.array(item_col).alias("items"), "order_count")
    level = stored(level, "frequent-items")
    results = [level]
    frequent_items = level.select(F.col("items")[0].alias(item_col))
    kept = stored(pairs.join(frequent_items, item_col, "left_semi"), "kept-items")
    length = kept.count()
    occurrences = kept.select(
        basket_col, F.array(item_col).alias("items"), F.col(item_col).alias("_last")
    )
    size = 1
    while max_size is None or size < max_size:
        size += 1
        extended = (
            dealt_by(occurrences, basket_col, length)
            .join(dealt_by(kept, basket_col, length), basket_col)
            .filter(F.col(item_col) > F.col("_last"))
            .select(
                basket_col,
                F.concat("items", F.array(item_col)).alias("items"),
                F.col(item_col).alias("_last"),
            )
        )
        extended = stored(extended, "extended-sets")
        length = max(length, extended.count())
        counts = frequent(extended.groupBy("items").agg(F.count(F.lit(1)).alias("order_count")))
        counts = stored(counts, "frequent-sets")
        if counts.isEmpty():
            break
        results.append(counts)
        occurrences = extended.join(counts.select("items"), "items", "left_semi")
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select(
        "items",
        F.size("items").alias("size"),
        F.col("order_count").cast("long"),
        (F.col("order_count") / F.lit(baskets)).alias("support"),
    )


def _empty(basket_items: DataFrame, item_col: str) -> DataFrame:
    spark = basket_items.sparkSession
    item_type = basket_items.schema[item_col].dataType.simpleString()
    return spark.createDataFrame(
        [], f"items array<{item_type}>, size int, order_count bigint, support double"
    )
