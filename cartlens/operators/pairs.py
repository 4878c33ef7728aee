"""Counting the baskets shared by every pair of items.

Each basket is reduced to its sorted set of distinct items; the pairs of one
basket are generated inside the task that holds it (position ``i`` with every
later position), so pairs never cross the network before the partial count.
A basket with ``k`` distinct items yields exactly ``k(k-1)/2`` pairs, each once,
named so that the first item sorts before the second.

Items of baskets are stored once and dealt by basket to tasks of bounded length
before they are paired, as a task makes several pairs of each item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.stored import stored
from cartlens.plans.lines import dealt_by


def distinct_items(basket_items: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """The distinct items of each basket, nulls included, stored for the several reads that counting needs."""
    return stored(basket_items.select(basket_col, item_col).distinct(), "basket-items")


def basket_sets(basket_items: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """One row per basket with its distinct non-null items in ascending order."""
    return basket_items.groupBy(basket_col).agg(
        F.array_sort(F.collect_set(item_col)).alias("_items")
    )


def basket_pairs(
    basket_items: DataFrame, basket_col: str, item_col: str, first: str, second: str
) -> DataFrame:
    """Every unordered pair of distinct items per basket, once: ``basket_col, first, second``."""
    sets = basket_sets(basket_items, basket_col, item_col)
    singles = sets.select(basket_col, "_items", F.posexplode("_items").alias("_pos", first))
    return singles.select(
        basket_col,
        first,
        F.explode(F.slice("_items", F.col("_pos") + 2, F.size("_items"))).alias(second),
    )


def pair_counts(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    first: str = "item_1",
    second: str = "item_2",
    count_name: str = "co_occurrence_count",
) -> DataFrame:
    """Number of baskets containing each pair of items that occurs at least once."""
    pairs = basket_pairs(basket_items, basket_col, item_col, first, second)
    return pairs.groupBy(first, second).agg(F.count(F.lit(1)).alias(count_name))


def top_pairs(
    counts: DataFrame, first: str, second: str, count_name: str, n: int, rank_name: str
) -> DataFrame:
    """The ``n`` pairs with the largest counts, with their rank (gaps after ties).

    Rows are sorted by count descending, then both names; the cut keeps ``n``
    rows even inside a tie. The rank of a kept row counts the pairs with a
    strictly larger count, all of which precede it in the kept prefix, so the
    rank is computed after the top-k (a distributed ``TakeOrderedAndProject``)
    over at most ``n`` rows.
    """
    ordered = counts.orderBy(F.desc(count_name), F.asc(first), F.asc(second)).limit(n)
    rank = F.rank().over(Window.orderBy(F.desc(count_name))).cast("long")
    return ordered.select(first, second, count_name, rank.alias(rank_name)).orderBy(
        F.desc(count_name), F.asc(first), F.asc(second)
    )


def _seed_size(n: int) -> int:
    """Smallest number of items whose pairs number at least ``4 * n``."""
    m = 2
    while m * (m - 1) // 2 < 4 * n:
        m += 1
    return m


def top_pair_counts(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    n: int,
    first: str = "item_1",
    second: str = "item_2",
    count_name: str = "co_occurrence_count",
    rank_name: str = "rank",
) -> DataFrame:
    """The ``n`` pairs sharing the most baskets, exactly, without pairing every item.

    A pair is never in more baskets than either of its items. The pairs among
    the few most popular items are counted first; the ``n``-th largest of
    those counts, ``L``, is a lower bound of the ``n``-th largest count
    overall, so every pair of the answer (ties at the cut included) joins two
    items that are each in at least ``L`` baskets. Only those items are paired.
    When fewer than ``n`` seed pairs exist the bound is 0 and every item is
    paired. Both bounds are scalar subqueries, so no value passes through the
    Spark driver, and the seed list holds a fixed number of items.
    """
    items = distinct_items(basket_items, basket_col, item_col).filter(F.col(item_col).isNotNull())
    length = items.count()
    item_counts = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("_n"))
    seed = item_counts.orderBy(F.desc("_n"), F.asc(item_col)).limit(_seed_size(n)).select(item_col)
    seeds = dealt_by(items.join(F.broadcast(seed), item_col, "left_semi"), basket_col, length)
    seed_pairs = pair_counts(seeds, basket_col, item_col, "_a", "_b", "_c")
    kth = seed_pairs.orderBy(F.desc("_c")).limit(n).agg(
        F.when(F.count(F.lit(1)) < n, F.lit(0)).otherwise(F.min("_c")).alias("_bound")
    )
    candidates = item_counts.filter(F.col("_n") >= kth.scalar()).select(item_col)
    paired = dealt_by(items.join(candidates, item_col, "left_semi"), basket_col, length)
    counts = pair_counts(paired, basket_col, item_col, first, second, count_name)
    return top_pairs(counts, first, second, count_name, n, rank_name)
