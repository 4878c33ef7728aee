"""Affinity analyses: which aisles, departments and products share baskets.

Pairs are counted once per basket over the basket's distinct items (see
:mod:`cartlens.operators.pairs`). Association rules add the support of each
side; frequent itemsets extend pairs to sets of any size (see
:mod:`cartlens.operators.itemsets`). Names compare as exact strings, ordered
by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.itemsets import frequent_itemsets as _frequent_itemsets
from cartlens.operators.pairs import distinct_items, pair_counts, top_pair_counts, top_pairs
from cartlens.plans.lines import dealt_by, over_lines


def order_aisles(lines: DataFrame) -> DataFrame:
    """Distinct (order, aisle) pairs."""
    return lines.select("order_id", "aisle").distinct()


def aisle_pair_counts(lines: DataFrame) -> DataFrame:
    """Baskets shared by every pair of aisles that occurs, ``aisle_1 < aisle_2``."""
    return pair_counts(order_aisles(lines), "order_id", "aisle", "aisle_1", "aisle_2")


def aisle_affinity(lines: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` aisle pairs sharing the most baskets, with their rank (gaps after ties)."""
    counts = aisle_pair_counts(lines)
    return top_pairs(counts, "aisle_1", "aisle_2", "co_occurrence_count", n, "affinity_rank")


def department_pair_counts(lines: DataFrame) -> DataFrame:
    """Baskets shared by every pair of departments that occurs."""
    items = lines.select("order_id", "department").distinct()
    return pair_counts(items, "order_id", "department", "department_1", "department_2")


def product_affinity(lines: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` product pairs bought together most often, with their rank.

    Only products popular enough to reach the top ``n`` are paired (see
    :func:`cartlens.operators.pairs.top_pair_counts`); the result is exact.
    """
    return top_pair_counts(
        lines.select("order_id", "product_id"),
        "order_id",
        "product_id",
        n,
        "product_id_1",
        "product_id_2",
        "co_occurrence_count",
        "affinity_rank",
    )


def association_rules(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float | None = None,
) -> DataFrame:
    """One-item-to-one-item rules with support, confidence and lift.

    For baskets N, baskets with A n(A) and with both n(A,B): support is
    n(A,B)/N, confidence n(A,B)/n(A) and lift n(A,B)*N/(n(A)*n(B)), the last in
    floating point, as products of counts exceed 64 bits on large data. Each co-occurring pair gives two rules: both
    item counts are attached to the pair once, then the pair is turned into
    its two rules. With ``min_support``, items below it are dropped before
    pairing (a pair is never more frequent than either item), then pairs
    below it. At most the mean basket size divided by ``min_support`` items remain.
    """
    found = distinct_items(basket_items, basket_col, item_col)
    length = found.count()
    baskets = dealt_by(found, basket_col, length).select(basket_col).distinct().agg(F.count(F.lit(1))).scalar()
    items = found.filter(F.col(item_col).isNotNull())
    item_counts = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("_n"))
    if min_support is not None:
        item_counts = item_counts.filter(F.col("_n") / baskets >= F.lit(min_support))
        items = items.join(item_counts.select(item_col), item_col, "left_semi")
    pairs = pair_counts(dealt_by(items, basket_col, length), basket_col, item_col, "_a", "_b", "pair_count")
    if min_support is not None:
        pairs = pairs.filter(F.col("pair_count") / baskets >= F.lit(min_support))
    with_a = item_counts.select(F.col(item_col).alias("_a"), F.col("_n").alias("_na"))
    with_b = item_counts.select(F.col(item_col).alias("_b"), F.col("_n").alias("_nb"))
    counted = pairs.join(with_a, "_a").join(with_b, "_b")
    def rule(x: str, y: str) -> F.Column:
        return F.struct(
            F.col(f"_{x}").alias("antecedent"),
            F.col(f"_{y}").alias("consequent"),
            F.col(f"_n{x}").alias("_nx"),
            F.col(f"_n{y}").alias("_ny"),
        )

    both = F.array(rule("a", "b"), rule("b", "a"))
    rules = counted.select("pair_count", F.inline(both))
    n_ab = F.col("pair_count")
    return rules.select(
        "antecedent",
        "consequent",
        n_ab.cast("long").alias("pair_count"),
        (n_ab / baskets).alias("support"),
        (n_ab / F.col("_nx")).alias("confidence"),
        (n_ab.cast("double") * baskets / (F.col("_nx").cast("double") * F.col("_ny"))).alias("lift"),
    )


def aisle_association_rules(lines: DataFrame) -> DataFrame:
    """Rules between aisles for every co-occurring pair."""
    return association_rules(order_aisles(lines), "order_id", "aisle")


def product_association_rules(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Rules between products whose pair reaches ``min_support`` of baskets."""
    return association_rules(
        lines.select("order_id", "product_id"), "order_id", "product_id", min_support
    )


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set bought together in at least ``min_support`` of baskets."""
    return _frequent_itemsets(lines.select("order_id", "product_id"), "order_id", "product_id", min_support)


# Reference SQL (DuckDB), in the self-join form, used by tests.

ORDER_AISLES_SQL = over_lines("SELECT DISTINCT order_id, aisle FROM lines")

DEPARTMENT_PAIR_COUNTS_SQL = over_lines(
    """
, od AS (SELECT DISTINCT order_id, department FROM lines)
SELECT a.department AS department_1, b.department AS department_2, COUNT(*) AS co_occurrence_count
FROM od a JOIN od b ON a.order_id = b.order_id AND a.department < b.department
GROUP BY a.department, b.department
"""
)

PRODUCT_AFFINITY_SQL = over_lines(
    """
, op AS (SELECT DISTINCT order_id, product_id FROM lines),
p AS (
  SELECT a.product_id AS product_id_1, b.product_id AS product_id_2, COUNT(*) AS co_occurrence_count
  FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT product_id_1, product_id_2, co_occurrence_count,
       RANK() OVER (ORDER BY co_occurrence_count DESC) AS affinity_rank
FROM p ORDER BY co_occurrence_count DESC, product_id_1, product_id_2 LIMIT 50
"""
)


def _rules_sql(item: str, min_support: float | None) -> str:
    support_filter = "" if min_support is None else f"WHERE CAST(n AS DOUBLE) / (SELECT n FROM total) >= {min_support}"
    pair_filter = "" if min_support is None else f"HAVING CAST(COUNT(*) AS DOUBLE) / (SELECT n FROM total) >= {min_support}"
    return over_lines(
        f"""
, oi AS (SELECT DISTINCT order_id, {item} AS item FROM lines),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM lines),
ic AS (SELECT item, COUNT(*) AS n FROM oi GROUP BY item),
fi AS (SELECT item, n FROM ic {support_filter}),
p AS (
  SELECT a.item AS i1, b.item AS i2, COUNT(*) AS pair_count
  FROM oi a JOIN oi b ON a.order_id = b.order_id AND a.item < b.item
  WHERE a.item IN (SELECT item FROM fi) AND b.item IN (SELECT item FROM fi)
  GROUP BY a.item, b.item {pair_filter}
),
r AS (SELECT i1 AS antecedent, i2 AS consequent, pair_count FROM p
      UNION ALL SELECT i2, i1, pair_count FROM p)
SELECT r.antecedent, r.consequent, r.pair_count,
       CAST(r.pair_count AS DOUBLE) / t.n AS support,
       CAST(r.pair_count AS DOUBLE) / a.n AS confidence,
       CAST(r.pair_count * t.n AS DOUBLE) / CAST(a.n * c.n AS DOUBLE) AS lift
FROM r JOIN ic a ON a.item = r.antecedent JOIN ic c ON c.item = r.consequent, total t
"""
    )


AISLE_ASSOCIATION_RULES_SQL = _rules_sql("aisle", None)
PRODUCT_ASSOCIATION_RULES_SQL = _rules_sql("product_id", 0.001)
