"""Who comes back, and when: analyses that place orders in calendar time.

The order log (``order_times``) says when an order was placed. It repeats some orders with a
later time and misses others, so an order's time is the latest one logged, and orders without
one are left out. Times are shop-local; days and months are those of the shop. *Today* is the date of
the newest entry of the log: what happened after it is not known, and every analysis here says
how it treats customers whose later days are still to come.

Orders count with or without lines, unless an analysis is about products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.ratios import pct, pct_sql
from cartlens.operators.stored import stored
from cartlens.plans.lines import dealt_by, over_lines


def order_dates(order_times: DataFrame) -> DataFrame:
    """The time of every order that has one: ``order_id, ordered_at``."""
    known = order_times.where(F.col("ordered_at").isNotNull())
    return known.groupBy("order_id").agg(F.max("ordered_at").alias("ordered_at"))


def last_day(order_times: DataFrame) -> Column:
    """The date of the newest entry of the log, as a scalar subquery."""
    return order_times.agg(F.max("ordered_at").cast("date")).scalar()


def customer_orders(orders: DataFrame, order_times: DataFrame) -> DataFrame:
    """Each customer's dated orders, once each: ``user_id, order_id, ordered_at``."""
    return orders.select("user_id", "order_id").distinct().join(order_dates(order_times), "order_id")


def _months(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_retention(orders: DataFrame, order_times: DataFrame) -> DataFrame:
    """Share of the customers of each starting month who order in each month from then on.

    Every month up to the newest one of the log has a row, also where nobody ordered.
    A customer's months are reduced to distinct ones first, so the table that is counted has one
    row for each customer and active month; what follows is as small as the calendar.
    """
    month = F.trunc("ordered_at", "month")
    active = customer_orders(orders, order_times).select("user_id", month.alias("month")).distinct()
    first = Window.partitionBy("user_id")
    counts = (
        active.withColumn("cohort_month", F.min("month").over(first))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    placed = counts.select("cohort_month", _months(F.col("month"), F.col("cohort_month")).alias("months_since"), "active_customers")
    cohorts = placed.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    months = F.sequence(F.lit(0), _months(last_day(order_times), F.col("cohort_month")))
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(months).alias("months_since"))
    active_customers = F.coalesce("active_customers", F.lit(0))
    return grid.join(placed, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        pct(active_customers, F.col("cohort_size")).alias("retention_pct"),
    )


CUSTOMER_ORDERS_SQL = """
times AS (SELECT order_id, max(ordered_at) AS ordered_at FROM order_times WHERE ordered_at IS NOT NULL GROUP BY order_id),
today AS (SELECT CAST(max(ordered_at) AS DATE) AS day FROM order_times),
dated AS (SELECT DISTINCT o.user_id, o.order_id, t.ordered_at FROM shop_orders o JOIN times t ON t.order_id = o.order_id)
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {CUSTOMER_ORDERS_SQL},
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM dated),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT day FROM today)) + 1)) AS months_since
  FROM sizes
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_size,
       count(m.user_id) AS active_customers, {pct_sql("count(m.user_id)", "g.cohort_size")} AS retention_pct
FROM grid g
LEFT JOIN (SELECT c.cohort_month, m.user_id, m.month FROM months m JOIN cohorts c ON c.user_id = m.user_id) m
  ON m.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, m.month) = g.months_since
GROUP BY g.cohort_month, g.months_since, g.cohort_size
"""


def purchase_times(lines: DataFrame, order_times: DataFrame) -> DataFrame:
    """When each customer bought each product, in one row for each order: ``user_id, product_id, ordered_at``.

    The rows are dealt by customer, so what is grouped by customer and product next stays in its task.
    They are stored first, so that counting them does not join the lines twice.
    """
    bought = lines.select("order_id", "user_id", "product_id").distinct()
    dated = bought.join(order_dates(order_times), "order_id").select("user_id", "product_id", "ordered_at")
    return dealt_by(stored(dated, "purchase-times"), "user_id")


def product_trial_loss(lines: DataFrame, orders: DataFrame, order_times: DataFrame, window_days: int = 30) -> DataFrame:
    """For each product, the share of customers who never ordered anything after first buying it.

    A customer has to have had time to return: first purchases in the last ``window_days`` before today
    are left out. Purchases are reduced to one row for each customer and product before they
    meet the customer's latest order, so a staple that most customers buy is one row each.
    """
    trials = purchase_times(lines, order_times).groupBy("user_id", "product_id").agg(F.min("ordered_at").alias("trial"))
    latest = customer_orders(orders, order_times).groupBy("user_id").agg(F.max("ordered_at").alias("latest"))
    old_enough = F.date_diff(last_day(order_times), F.col("trial")) > window_days
    lost = F.count_if(F.col("latest") <= F.col("trial"))
    return (
        trials.where(old_enough)
        .join(latest, "user_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("triers"), lost.alias("lost_triers"))
        .withColumn("lost_pct", pct(F.col("lost_triers"), F.col("triers")))
    )


PRODUCT_TRIAL_LOSS_SQL = over_lines(
    f"""
, {CUSTOMER_ORDERS_SQL},
trials AS (
  SELECT l.user_id, l.product_id, min(t.ordered_at) AS trial
  FROM lines l JOIN times t ON t.order_id = l.order_id GROUP BY l.user_id, l.product_id
),
judged AS (
  SELECT t.product_id,
         CAST(NOT EXISTS (SELECT 1 FROM dated d WHERE d.user_id = t.user_id AND d.ordered_at > t.trial) AS INTEGER) AS lost
  FROM trials t WHERE date_diff('day', CAST(t.trial AS DATE), (SELECT day FROM today)) > 30
)
SELECT product_id, count(*) AS triers, CAST(sum(lost) AS BIGINT) AS lost_triers,
       {pct_sql("sum(lost)", "count(*)")} AS lost_pct
FROM judged GROUP BY product_id
"""
)


def favourite_products(lines: DataFrame, n: int) -> DataFrame:
    """Each customer's ``n`` products found in the most orders: ``user_id, favourite_products``.

    Equal counts are ordered by product. Undated orders count.
    """
    # By customer at once: their counts and their first products then stay in one task.
    bought = dealt_by(stored(lines.select("user_id", "product_id", "order_id").distinct(), "purchases"), "user_id")
    counts = bought.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("orders"))
    by_count = Window.partitionBy("user_id").orderBy(F.desc("orders"), "product_id")
    first = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= n)
    listed = F.sort_array(F.collect_list(F.struct("place", "product_id")))["product_id"]
    return first.groupBy("user_id").agg(listed.alias("favourite_products"))


def idle_customer_followup(
    lines: DataFrame, orders: DataFrame, order_times: DataFrame, min_idle_days: int = 14, n: int = 3
) -> DataFrame:
    """Customers without an order for ``min_idle_days`` days, with the products to remind them of.

    Customers without a dated order are not known to be idle and do not appear. A customer who never
    bought a known product has an empty list.
    """
    last = customer_orders(orders, order_times).groupBy("user_id").agg(F.max("ordered_at").cast("date").alias("last_order_date"))
    idle = last.withColumn("idle_days", F.date_diff(last_day(order_times), "last_order_date"))
    idle = idle.where(F.col("idle_days") >= min_idle_days)
    nothing = F.array().cast("array<bigint>")
    return idle.join(favourite_products(lines, n), "user_id", "left").select(
        "user_id", "last_order_date", "idle_days", F.coalesce("favourite_products", nothing).alias("favourite_products")
    )


IDLE_CUSTOMER_FOLLOWUP_SQL = over_lines(
    f"""
, {CUSTOMER_ORDERS_SQL},
counts AS (SELECT user_id, product_id, count(DISTINCT order_id) AS n FROM lines GROUP BY user_id, product_id),
favourites AS (SELECT user_id, list(product_id ORDER BY n DESC, product_id)[1:3] AS products FROM counts GROUP BY user_id),
last AS (SELECT user_id, CAST(max(ordered_at) AS DATE) AS last_order_date FROM dated GROUP BY user_id)
SELECT l.user_id, l.last_order_date, CAST(date_diff('day', l.last_order_date, t.day) AS INTEGER) AS idle_days,
       coalesce(f.products, CAST([] AS BIGINT[])) AS favourite_products
FROM last l CROSS JOIN today t LEFT JOIN favourites f ON f.user_id = l.user_id
WHERE date_diff('day', l.last_order_date, t.day) >= 14
"""
)


def reorder_survival(lines: DataFrame, order_times: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of every product: the share of its buyers who have not bought it again after each number of days.

    A buyer is followed from the first day on which they bought the product to the second.
    Those without a second day are followed until today and leave the curve there, as they may still return.
    A row stands for day 0 and for each day on which somebody returns.

    Buyers are counted by product and day before the curves are built, so a curve is made of
    at most as many rows as there are days, however many buyers a product has.
    """
    day = purchase_times(lines, order_times).select("user_id", "product_id", F.col("ordered_at").cast("date").alias("day"))
    # The two earliest days of each buyer: aggregated in two steps, each with partial results before its shuffle.
    first = F.min("day").over(Window.partitionBy("user_id", "product_id"))
    buyers = (
        day.distinct()
        .withColumn("first", first)
        .groupBy("user_id", "product_id")
        .agg(F.min("first").alias("first"), F.min(F.when(F.col("day") > F.col("first"), F.col("day"))).alias("second"))
    )
    followed = F.date_diff(F.coalesce("second", last_day(order_times)), "first")
    left = buyers.groupBy("product_id", followed.alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("second").alias("returned")
    )
    # Day 0 has a row even if nobody leaves on it: returns are a day later at least.
    start = left.select("product_id").distinct().select("product_id", F.lit(0).alias("day"), F.lit(0).alias("leaving"), F.lit(0).alias("returned"))
    days = left.unionByName(start).groupBy("product_id", "day").agg(F.sum("leaving").alias("leaving"), F.sum("returned").alias("returned"))
    onwards = Window.partitionBy("product_id").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(onwards)).where((F.col("returned") > 0) | (F.col("day") == 0))
    so_far = Window.partitionBy("product_id").orderBy("day")
    stay = 1 - F.col("returned") / F.col("at_risk")
    # A product of shares, as a sum of logarithms would turn 0 into nothing.
    shares = F.collect_list(stay).over(so_far)
    survival = F.aggregate(shares, F.lit(1.0), lambda product, share: product * share)
    return at_risk.select("product_id", "day", "at_risk", "returned", survival.alias("survival"))


REORDER_SURVIVAL_SQL = over_lines(
    f"""
, {CUSTOMER_ORDERS_SQL},
days AS (
  SELECT DISTINCT l.user_id, l.product_id, CAST(t.ordered_at AS DATE) AS day FROM lines l JOIN times t ON t.order_id = l.order_id
),
listed AS (SELECT user_id, product_id, list(day ORDER BY day) AS d FROM days GROUP BY user_id, product_id),
buyers AS (
  SELECT product_id, len(d) > 1 AS returns, date_diff('day', d[1], coalesce(d[2], (SELECT day FROM today))) AS t FROM listed
),
moments AS (SELECT DISTINCT product_id, t AS day FROM buyers WHERE returns UNION SELECT DISTINCT product_id, 0 FROM buyers),
risks AS (
  SELECT m.product_id, m.day, count(*) FILTER (b.t >= m.day) AS at_risk, count(*) FILTER (b.returns AND b.t = m.day) AS returned
  FROM moments m JOIN buyers b ON b.product_id = m.product_id GROUP BY m.product_id, m.day
)
SELECT product_id, CAST(day AS INTEGER) AS day, at_risk, returned,
       product(1 - CAST(returned AS DOUBLE) / at_risk) OVER (PARTITION BY product_id ORDER BY day) AS survival
FROM risks
"""
)
