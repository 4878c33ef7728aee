"""Product analyses: volume, reorders, first-in-cart, buyer loyalty and popularity.

Products are grouped by (``product_name``, ``department``) exactly as stored:
case, spaces and accents matter, a null name is a group of its own, and
different ids with the same name and department merge. Popularity filters use
percent rank of volume over all groups, computed from the histogram of volumes
(see :mod:`cartlens.operators.ranking`), never with a single-task window over
every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.ratios import pct, pct_sql
from cartlens.operators.ranking import filter_percent_rank, with_percent_rank
from cartlens.plans.lines import over_lines

PRODUCT_KEYS = ("product_name", "department")


def _product_measures(lines: DataFrame) -> DataFrame:
    """Line count, reorders and first-in-cart count per product group, in one pass."""
    return lines.groupBy(*PRODUCT_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").cast("long").alias("reorders"),
        F.count_if(F.col("add_to_cart_order") == 1).alias("first_in_cart"),
    )


def product_reorder_metrics(lines: DataFrame) -> DataFrame:
    """Purchases, reorders and reorder rate for every product group; no filter."""
    m = _product_measures(lines)
    return m.select(
        *PRODUCT_KEYS,
        F.col("lines").alias("total_purchases"),
        F.col("reorders").alias("total_reorders"),
        pct(F.col("reorders"), F.col("lines")).alias("reorder_rate_pct"),
    )


def popular_product_filter(lines: DataFrame, min_percentile: float = 0.80) -> DataFrame:
    """Product groups whose percent rank of purchases is at least ``min_percentile``."""
    metrics = product_reorder_metrics(lines).select(*PRODUCT_KEYS, "total_purchases")
    ranked = with_percent_rank(metrics, "total_purchases", "percent_rank")
    return ranked.filter(F.col("percent_rank") >= F.lit(min_percentile)).select(
        *PRODUCT_KEYS, "total_purchases", "percent_rank"
    )


def low_reorder_products(lines: DataFrame, min_percentile: float = 0.80, n: int = 20) -> DataFrame:
    """Among the most purchased product groups, the ``n`` with the lowest reorder rate.

    Sorted by rate ascending (null first), purchases descending, then name
    (null first) and department.
    """
    metrics = product_reorder_metrics(lines)
    popular = filter_percent_rank(metrics, "total_purchases", min_percentile)
    return popular.orderBy(
        F.asc_nulls_first("reorder_rate_pct"),
        F.desc("total_purchases"),
        F.asc_nulls_first("product_name"),
        F.asc_nulls_first("department"),
    ).limit(n)


def product_anchor_metrics(lines: DataFrame) -> DataFrame:
    """First-in-cart count and rate and reorder rate for every product group.

    "First" means cart position exactly 1; a null position is not first, and
    a basket whose positions start at 2 has no first item.
    """
    m = _product_measures(lines)
    return m.select(
        *PRODUCT_KEYS,
        F.col("lines").alias("total_add_to_cart"),
        F.col("first_in_cart").alias("first_in_cart_count"),
        pct(F.col("first_in_cart"), F.col("lines")).alias("pct_first_in_cart"),
        pct(F.col("reorders"), F.col("lines")).alias("overall_reorder_rate"),
    )


def anchor_products(lines: DataFrame, min_percentile: float = 0.90, n: int = 20) -> DataFrame:
    """Among the most purchased product groups, the ``n`` most often put in the cart first."""
    metrics = product_anchor_metrics(lines)
    popular = filter_percent_rank(metrics, "total_add_to_cart", min_percentile)
    return popular.orderBy(
        F.desc("pct_first_in_cart"),
        F.asc_nulls_first("product_name"),
        F.asc_nulls_first("department"),
    ).limit(n)


def product_repeat_interval(lines: DataFrame) -> DataFrame:
    """How many orders lie between a customer's purchases of a product, to time reminders.

    An interval is the difference of a customer's consecutive order numbers with the product.
    Returns each product's number of intervals, their mean and population deviation. Lines
    without an order number do not count; products bought once by each customer are left out.
    """
    bought = lines.filter(F.col("order_number").isNotNull()).select("user_id", "product_id", "order_number").distinct()
    before = F.lag("order_number").over(Window.partitionBy("user_id", "product_id").orderBy("order_number"))
    intervals = bought.select("product_id", (F.col("order_number") - before).alias("interval")).dropna(subset=["interval"])
    return intervals.groupBy("product_id").agg(
        F.count("interval").alias("interval_count"),
        F.avg("interval").alias("mean_interval"),
        F.stddev_pop("interval").alias("stddev_interval"),
    )


def product_scorecard(lines: DataFrame) -> DataFrame:
    """All product measures side by side, with the percent rank of purchases."""
    m = _product_measures(lines)
    card = m.select(
        *PRODUCT_KEYS,
        F.col("lines").alias("total_purchases"),
        F.col("reorders").alias("total_reorders"),
        pct(F.col("reorders"), F.col("lines")).alias("reorder_rate_pct"),
        F.col("first_in_cart").alias("first_in_cart_count"),
        pct(F.col("first_in_cart"), F.col("lines")).alias("pct_first_in_cart"),
    )
    return with_percent_rank(card, "total_purchases", "purchase_percent_rank").select(
        *PRODUCT_KEYS,
        "total_purchases",
        "total_reorders",
        "reorder_rate_pct",
        "first_in_cart_count",
        "pct_first_in_cart",
        "purchase_percent_rank",
    )


def one_time_buyer_share(lines: DataFrame) -> DataFrame:
    """Per product id: buyers, buyers who bought it in only one order, and their share."""
    per_buyer = lines.groupBy("product_id", "user_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.first("product_name").alias("_name"),
    )
    per_product = per_buyer.groupBy("product_id").agg(
        F.first("_name").alias("product_name"),
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") == 1).alias("one_time_buyers"),
    )
    return per_product.select(
        "product_id",
        "product_name",
        "buyers",
        "one_time_buyers",
        pct(F.col("one_time_buyers"), F.col("buyers")).alias("one_time_buyer_pct"),
    )


def reorder_by_cart_position(lines: DataFrame) -> DataFrame:
    """Reorder rate by cart position; a null position is its own row."""
    g = lines.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("reordered").cast("long").alias("reorders")
    )
    return g.select(
        "add_to_cart_order",
        "line_count",
        "reorders",
        pct(F.col("reorders"), F.col("line_count")).alias("reorder_rate_pct"),
    )


def approx_popular_products(
    lines: DataFrame, min_percentile: float = 0.80, accuracy: int = 10000
) -> DataFrame:
    """Product groups in roughly the top fifth by purchases, via an approximate percentile.

    ``percentile_approx`` finds a volume ``v`` near the ``min_percentile``
    quantile with rank error about ``1/accuracy``. Groups above ``v`` are kept;
    groups at exactly ``v`` are kept when the exact share of groups below ``v``
    reaches the threshold (one extra count, no ranking of all groups). Every
    group with percent rank a little above the threshold is therefore kept and
    none a little below it.
    """
    metrics = product_reorder_metrics(lines).select(*PRODUCT_KEYS, "total_purchases")
    # One scalar subquery for both figures; Spark computes it once and reuses it.
    stats = metrics.agg(
        F.struct(
            F.percentile_approx("total_purchases", min_percentile, accuracy).alias("v"),
            F.count(F.lit(1)).alias("g"),
        )
    ).scalar()
    v = stats.getField("v")
    groups = stats.getField("g")
    below = metrics.filter(F.col("total_purchases") < v).agg(F.count(F.lit(1))).scalar()
    rank_of_v = F.when(groups <= 1, F.lit(0.0)).otherwise(below / (groups - 1))
    at_v_kept = rank_of_v >= F.lit(min_percentile)
    volume = F.col("total_purchases")
    return metrics.filter((volume > v) | ((volume == v) & at_v_kept))


def approx_distinct_buyers(lines: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct customers per product id, from a HyperLogLog sketch per product.

    No (product, customer) pairs are shuffled, only a sketch per product and task, which
    stays small where buyers are few. A full one has ``2 ** log_size`` cells, for a
    relative error of about one percent.
    """
    return lines.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("double").alias("buyers_estimate")
    )


def heavy_hitter_products(line_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all line rows, with their counts.

    Counting per product is a partial aggregation (one row per product per
    task before the shuffle), so the exact count costs no more than a sketch
    and the estimate carries no error. The total is summed from the per-product
    counts, not from a second pass over the lines.
    """
    counts = line_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(min_share)).select(
        "product_id", F.col("_n").cast("double").alias("line_count_estimate")
    )


def first_order_product_share(lines: DataFrame) -> DataFrame:
    """Per product id: buyers, buyers who bought it in their first order, and their share.

    A buyer counts as a first-order buyer when any of their lines of the
    product is in an order numbered 1. High shares mark products that new
    customers start with; low shares, products found later. The name is the
    smallest name stored under the id.
    """
    per_buyer = lines.groupBy("product_id", "user_id").agg(
        F.bool_or(F.col("order_number") == 1).alias("_in_first"),
        F.min("product_name").alias("_name"),
    )
    per_product = per_buyer.groupBy("product_id").agg(
        F.min("_name").alias("product_name"),
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("_in_first").alias("first_order_buyers"),
    )
    return per_product.select(
        "product_id",
        "product_name",
        "buyers",
        "first_order_buyers",
        pct(F.col("first_order_buyers"), F.col("buyers")).alias("first_order_buyer_pct"),
    )


# Reference SQL (DuckDB), in the plain window form, used by tests.

_METRICS_CTE = f"""
, m AS (
  SELECT product_name, department, COUNT(*) AS total_purchases,
         CAST(SUM(reordered) AS BIGINT) AS total_reorders,
         COUNT(*) FILTER (WHERE add_to_cart_order = 1) AS first_in_cart
  FROM lines GROUP BY product_name, department
),
r AS (
  SELECT *, {pct_sql('total_reorders', 'total_purchases')} AS reorder_rate_pct,
         {pct_sql('first_in_cart', 'total_purchases')} AS pct_first_in_cart,
         PERCENT_RANK() OVER (ORDER BY total_purchases) AS pr
  FROM m
)
"""

PRODUCT_REORDER_METRICS_SQL = over_lines(
    _METRICS_CTE + "SELECT product_name, department, total_purchases, total_reorders, reorder_rate_pct FROM r"
)

POPULAR_PRODUCT_FILTER_SQL = over_lines(
    _METRICS_CTE
    + "SELECT product_name, department, total_purchases, pr AS percent_rank FROM r WHERE pr >= 0.8"
)

PRODUCT_ANCHOR_METRICS_SQL = over_lines(
    _METRICS_CTE
    + """SELECT product_name, department, total_purchases AS total_add_to_cart,
       first_in_cart AS first_in_cart_count, pct_first_in_cart,
       reorder_rate_pct AS overall_reorder_rate FROM r"""
)

PRODUCT_SCORECARD_SQL = over_lines(
    _METRICS_CTE
    + """SELECT product_name, department, total_purchases, total_reorders, reorder_rate_pct,
       first_in_cart AS first_in_cart_count, pct_first_in_cart, pr AS purchase_percent_rank
FROM r"""
)

ONE_TIME_BUYER_SHARE_SQL = over_lines(
    f"""
, b AS (
  SELECT product_id, user_id, any_value(product_name) AS product_name,
         COUNT(DISTINCT order_id) AS n_orders
  FROM lines GROUP BY product_id, user_id
),
p AS (
  SELECT product_id, any_value(product_name) AS product_name, COUNT(*) AS buyers,
         COUNT(*) FILTER (WHERE n_orders = 1) AS one_time_buyers
  FROM b GROUP BY product_id
)
SELECT product_id, product_name, buyers, one_time_buyers,
       {pct_sql('one_time_buyers', 'buyers')} AS one_time_buyer_pct
FROM p
"""
)

REORDER_BY_CART_POSITION_SQL = over_lines(
    f"""
, g AS (
  SELECT add_to_cart_order, COUNT(*) AS line_count, CAST(SUM(reordered) AS BIGINT) AS reorders
  FROM lines GROUP BY add_to_cart_order
)
SELECT add_to_cart_order, line_count, reorders,
       {pct_sql('reorders', 'line_count')} AS reorder_rate_pct
FROM g
"""
)

FIRST_ORDER_PRODUCT_SHARE_SQL = over_lines(
    f"""
, b AS (
  SELECT product_id, user_id, bool_or(order_number = 1) AS in_first, MIN(product_name) AS name
  FROM lines GROUP BY product_id, user_id
),
p AS (
  SELECT product_id, MIN(name) AS product_name, COUNT(*) AS buyers,
         COUNT(*) FILTER (WHERE in_first) AS first_order_buyers
  FROM b GROUP BY product_id
)
SELECT product_id, product_name, buyers, first_order_buyers,
       {pct_sql("first_order_buyers", "buyers")} AS first_order_buyer_pct
FROM p
"""
)

PRODUCT_REPEAT_INTERVAL_SQL = over_lines(
    """
, b AS (SELECT DISTINCT user_id, product_id, order_number FROM lines WHERE order_number IS NOT NULL)
, i AS (SELECT product_id, order_number - lag(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS d FROM b)
SELECT product_id, COUNT(*) AS interval_count, AVG(d) AS mean_interval, STDDEV_POP(d) AS stddev_interval
FROM i WHERE d IS NOT NULL GROUP BY product_id
"""
)
