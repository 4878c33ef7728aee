"""What to offer next: products for a customer, products for a cart, and aisles that replace each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.stored import stored
from cartlens.plans.affinity import PRODUCT_ASSOCIATION_RULES_SQL, product_association_rules
from cartlens.plans.lines import dealt_by, over_lines


def product_suggestions(lines: DataFrame, min_support: float = 0.001, n: int = 5) -> DataFrame:
    """Up to ``n`` products for each customer that they never bought, by the confidence of association rules.

    A product's score is the highest confidence of a rule that leads to it from a product
    the customer bought. Equal scores are ordered by product.

    Rules are few whatever the number of orders, as each needs ``min_support`` of them. They are
    kept as one list for each product, best first. A customer is one row with the set of their
    products. From the list of each of them, the first ``n`` that the customer does not have are
    enough: these short lists are merged, and no list of all candidates is ever built or sorted.
    A staple that most customers bought is looked up where the customer is.
    """
    bought = stored(lines.select("user_id", "order_id", "product_id").distinct(), "purchases")
    rules = product_association_rules(bought, min_support)
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("confidence")).alias("rank"), F.col("consequent").alias("product_id"))))
    offers = stored(rules.groupBy(F.col("antecedent").alias("owned")).agg(best_first.alias("offers")), "offers")
    customers = dealt_by(bought, "user_id").groupBy("user_id").agg(F.collect_set("product_id").alias("basket"))

    def not_owned(offers: Column) -> Column:
        # As many more as the customer has products, since no more than these can drop out.
        enough = F.slice(offers, F.lit(1), F.size("basket") + n)
        return F.slice(F.filter(enough, lambda offer: ~F.array_contains("basket", offer["product_id"])), 1, n)

    found = (
        customers.select("user_id", "basket", F.explode("basket").alias("owned"))
        .join(offers, "owned")
        .select("user_id", F.inline(not_owned(F.col("offers"))))
        .groupBy("user_id", "product_id")
        .agg((-F.min("rank")).alias("score"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = found.withColumn("suggestion_rank", F.row_number().over(order))
    return ranked.where(F.col("suggestion_rank") <= n).select("user_id", "product_id", "score", "suggestion_rank")


PRODUCT_SUGGESTIONS_SQL = f"""
WITH rules AS ({PRODUCT_ASSOCIATION_RULES_SQL}),
bought AS ({over_lines("SELECT DISTINCT user_id, product_id FROM lines")}),
candidates AS (
  SELECT b.user_id, r.consequent AS product_id, max(r.confidence) AS score
  FROM bought b JOIN rules r ON r.antecedent = b.product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = b.user_id AND o.product_id = r.consequent)
  GROUP BY b.user_id, r.consequent
)
SELECT user_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS suggestion_rank
FROM candidates QUALIFY suggestion_rank <= 5
"""


def aisle_switching(lines: DataFrame) -> DataFrame:
    """For each ordered pair of aisles, the customers who bought from the first in one order and from the second instead in their next.

    An order is all lines with the same customer and order number. Each order is one row with
    its set of aisles and meets the next one in a window over the customer's orders, so no order
    is joined with another. Switches are made distinct for each customer before they are counted.
    """
    numbered = lines.where(F.col("order_number").isNotNull()).select("user_id", "order_number", "aisle")
    # By customer at once: their orders, the next ones and the distinct switches then stay in one task.
    # Stored first, so that counting the rows does not join them twice.
    numbered = dealt_by(stored(numbered, "numbered-aisles"), "user_id")
    visits = numbered.groupBy("user_id", "order_number").agg(F.collect_set("aisle").alias("aisles"))
    following = F.lead("aisles").over(Window.partitionBy("user_id").orderBy("order_number"))
    steps = visits.withColumn("next_aisles", following).where(F.col("next_aisles").isNotNull())
    switches = steps.select(
        "user_id",
        F.explode(F.array_except("aisles", "next_aisles")).alias("from_aisle"),
        F.array_except("next_aisles", "aisles").alias("came"),
    ).select("user_id", "from_aisle", F.explode("came").alias("to_aisle"))
    return switches.distinct().groupBy("from_aisle", "to_aisle").agg(F.count(F.lit(1)).alias("customer_count"))


AISLE_SWITCHING_SQL = over_lines(
    """
, visits AS (SELECT DISTINCT user_id, order_number, aisle FROM lines WHERE order_number IS NOT NULL),
steps AS (
  SELECT user_id, order_number, lead(order_number) OVER (PARTITION BY user_id ORDER BY order_number) AS next_number
  FROM (SELECT DISTINCT user_id, order_number FROM visits)
)
SELECT a.aisle AS from_aisle, b.aisle AS to_aisle, count(DISTINCT s.user_id) AS customer_count
FROM steps s
JOIN visits a ON a.user_id = s.user_id AND a.order_number = s.order_number
JOIN visits b ON b.user_id = s.user_id AND b.order_number = s.next_number
WHERE NOT EXISTS (SELECT 1 FROM visits x WHERE x.user_id = s.user_id AND x.order_number = s.next_number AND x.aisle = a.aisle)
  AND NOT EXISTS (SELECT 1 FROM visits x WHERE x.user_id = s.user_id AND x.order_number = s.order_number AND x.aisle = b.aisle)
GROUP BY a.aisle, b.aisle
"""
)
