"""Looking ahead: demand for products, customers about to leave, and what a cart still lacks.

Each forecast is made a second time for the latest days already known, from earlier orders
alone, so that its quality can be measured on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.stored import stored
from cartlens.plans.lines import dealt_by
from cartlens.plans.retention import customer_orders, last_day, order_dates


def product_demand_forecast(lines: DataFrame, order_times: DataFrame, days: int = 28, memory: int = 12) -> DataFrame:
    """Expected order lines of every product in the next ``days`` days, and the same for the last ``days``.

    Returns ``product_id, backtest_lines, forecast_lines``. Time is cut into periods of ``days``
    days back from today. All lines of the coming period are those of the last one, grown as they grew
    from the one before (at most to double or half). A product gets the share it had in the last
    ``memory`` periods, as few products sell enough in one to tell. ``backtest_lines`` is null for a product that
    was first bought in the last period.

    Lines are counted by product in one aggregation; only totals of periods are compared after it.
    """
    dated = lines.select("order_id", "product_id").join(order_dates(order_times), "order_id")
    period = F.floor(F.date_diff(last_day(order_times), "ordered_at") / days)
    counted = dated.select("product_id", period.alias("period"))

    def within(first: int, periods: int) -> Column:
        return F.count_if(F.col("period").between(first, first + periods - 1))

    products = stored(
        counted.groupBy("product_id").agg(
            *[within(i, 1).alias(f"period_{i}") for i in range(3)],
            *[within(i, memory).alias(f"memory_{i}") for i in range(2)],
            F.count_if(F.col("period") >= 1).alias("before"),
        ),
        "product-periods",
    )
    totals = products.groupBy().sum().first().asDict()

    def expected(first: int) -> Column:
        """The forecast from the periods from ``first`` on, counted back from today."""
        last, previous, memory_total = (totals[f"sum({name})"] or 0 for name in (f"period_{first}", f"period_{first + 1}", f"memory_{first}"))
        growth = min(max(last / previous, 0.5), 2.0) if previous else 1.0
        return F.col(f"memory_{first}") * F.lit(last * growth / memory_total if memory_total else 0.0)

    backtest = F.when(F.col("before") > 0, expected(1))
    return products.select("product_id", backtest.alias("backtest_lines"), expected(0).alias("forecast_lines"))


#: Days since the last order from which a new band begins, and orders so far likewise.
_SILENCE_BANDS = (0, 2, 4, 8, 15, 22, 31, 46, 91)
_ORDER_BANDS = (1, 3, 10)


def _band(value: Column, bounds: tuple[int, ...]) -> Column:
    return sum((value >= bound).cast("int") for bound in bounds)


def churn_risk(orders: DataFrame, order_times: DataFrame, days: int = 30, periods: int = 3) -> DataFrame:
    """For every customer, the probability of no order in the next ``days`` days, and in the last.

    Returns ``user_id, backtest_probability, churn_probability``. Customers are alike if
    they have been silent for about as long and have about as many orders. The probability is the share of such
    customers who stayed away for ``days`` days at ``periods`` earlier moments, one every ``days`` days. Where few were alike, it
    leans on the share of all with the same silence. ``backtest_probability`` is null for a
    customer without an order before the last ``days`` days.

    A customer is one row with their state at each moment; what is learned has one row for each kind.
    """
    ago = F.date_diff(last_day(order_times), "ordered_at")
    moments = range(periods + 2)
    seen = [F.col("ago") >= i * days for i in moments]
    customers = stored(
        customer_orders(orders, order_times)
        .select("user_id", ago.alias("ago"))
        .groupBy("user_id")
        .agg(
            F.array(*[F.min(F.when(before, F.col("ago") - i * days)) for i, before in enumerate(seen)]).alias("silence"),
            F.array(*[F.count_if(before) for before in seen]).alias("orders"),
        ),
        "customer-states",
    )

    def kind(moment: int) -> tuple[Column, Column]:
        silence, count = F.get("silence", F.lit(moment)), F.get("orders", F.lit(moment))
        return _band(silence, _SILENCE_BANDS).alias("silence_band"), _band(count, _ORDER_BANDS).alias("order_band")

    def probabilities(moment: int, name: str) -> DataFrame:
        """Each customer's probability at ``moment``, learned from what followed earlier ones until then."""
        parts = []
        for earlier in range(moment + 1, moment + 1 + periods):
            if earlier in moments:
                # Silent for the whole period after the earlier moment, seen from the end of it.
                stayed_away = (F.get("silence", F.lit(earlier - 1)) >= days).cast("long").alias("lost")
                parts.append(customers.where(F.get("silence", F.lit(earlier)).isNotNull()).select(*kind(earlier), stayed_away))
        past = parts[0]
        for part in parts[1:]:
            past = past.unionByName(part)
        counts = past.groupBy("silence_band", "order_band").agg(F.count(F.lit(1)).alias("n"), F.sum("lost").alias("lost"))
        alike = Window.partitionBy("silence_band")
        usual = (F.sum("lost").over(alike) + 1) / (F.sum("n").over(alike) + 2)
        rates = counts.select("silence_band", "order_band", ((F.col("lost") + 5 * usual) / (F.col("n") + 5)).alias("rate"), usual.alias("usual"))
        by_silence = rates.groupBy("silence_band").agg(F.first("usual").alias("usual"))
        now = customers.where(F.get("silence", F.lit(moment)).isNotNull()).select("user_id", *kind(moment))
        known = now.join(rates.drop("usual"), ["silence_band", "order_band"], "left").join(by_silence, "silence_band", "left")
        return known.select("user_id", F.coalesce("rate", "usual", F.lit(0.5)).alias(name))

    return (
        probabilities(0, "churn_probability")
        .join(probabilities(1, "backtest_probability"), "user_id", "left")
        .select("user_id", "backtest_probability", "churn_probability")
    )


def pantry_fillers(
    orders: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame, departments: DataFrame,
    department: str = "pantry", full_at: int = 10, n: int = 5,
) -> DataFrame:
    """``n`` products of a department for each open cart, the likeliest to be added next.

    Open carts are the orders of ``train`` with a line at position ``full_at`` or later; only
    lines up to there are known. A product is as likely as the share of the customer's earlier
    orders that had it, drawn towards its share of all orders. Products the
    customer never had can only be the most popular ones, so for each cart these few and the customer's own are compared.
    """
    shelf = products.join(departments.where(F.col("department") == department), "department_id").select("product_id").distinct()
    position = F.col("add_to_cart_order")
    carts = train.groupBy("order_id").agg(
        F.max(position).alias("reached"), F.collect_set(F.when(position <= full_at, F.col("product_id"))).alias("held")
    ).where(F.col("reached") >= full_at)
    owners = orders.groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    carts = stored(carts.select("order_id", "held").join(owners, "order_id", "left"), "open-carts")

    closed = dealt_by(prior.select("order_id", "product_id"), "order_id").distinct().join(train.select("order_id").distinct(), "order_id", "left_anti")
    sold = stored(closed.join(shelf, "product_id").join(owners, "order_id", "left"), "shelf-purchases")
    closed_orders = closed.agg(F.count_distinct("order_id")).first()[0]
    popular = stored(
        shelf.join(sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales")), "product_id", "left").select(
            "product_id", (F.coalesce("sales", F.lit(0)) / max(closed_orders, 1)).alias("share")
        ),
        "shelf-shares",
    )
    # Of these, n at least are not in a cart of full_at products, unless the shelf has fewer.
    most = [row["product_id"] for row in popular.sort(F.desc("share"), "product_id").limit(full_at + n).collect()]

    visits = owners.join(closed.select("order_id").distinct(), "order_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    own = sold.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("bought"))
    keyed = carts.select("order_id", "user_id", "held")
    known = keyed.join(own, "user_id").select("order_id", "product_id", "user_id", "held", "bought")
    offered = keyed.select("order_id", F.explode(F.array(*map(F.lit, most)).cast("array<long>")).alias("product_id"), "user_id", "held", F.lit(0).alias("bought"))
    candidates = known.unionByName(offered).where(~F.array_contains("held", F.col("product_id")))
    weight = 10
    chance = (F.col("bought") + weight * F.col("share")) / (F.coalesce("visits", F.lit(0)) + weight)
    scored = (
        candidates.groupBy("order_id", "product_id", "user_id").agg(F.max("bought").alias("bought"))
        .join(popular, "product_id")
        .join(visits, "user_id", "left")
        .select("order_id", "product_id", chance.alias("chance"))
    )
    likeliest = Window.partitionBy("order_id").orderBy(F.desc("chance"), "product_id")
    first = scored.withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= n)
    listed = first.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("place", "product_id")))["product_id"].alias("suggested_products"))
    nothing = F.array().cast("array<long>")
    return carts.select("order_id").join(listed, "order_id", "left").select(
        "order_id", F.coalesce("suggested_products", nothing).alias("suggested_products")
    )
