"""The order-line view every analysis reads, and the lines it leaves out.

``order_lines`` concatenates both line tables (duplicates kept) and attaches
the order header, product, aisle and department with inner joins on exact
keys. A line whose order, product, aisle or department is missing is dropped;
a repeated order header repeats the line. ``orphan_lines`` sets the dropped
lines aside with the reason.

Join plan: the line tables are the fact and every join keeps them on the
streaming side. Order headers come first, on ``order_id``, while a line is only a few
numbers; names are attached after the one shuffle that this join needs. Long inputs are
dealt by order to as many tasks as their length asks for (see :func:`dealt_by`),
so what one task sorts and groups stays the same as tables grow. Where
products, aisles and departments are broadcast, the result stays
hash-partitioned by ``order_id``, and per-order aggregations downstream (basket
sizes, department flags, aisle sets) need no further exchange. Spark picks broadcast or
sort-merge joins from the size of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import Tables

LINE_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "product_id",
    "add_to_cart_order",
    "reordered",
    "product_name",
    "aisle",
    "department",
)

# Sorting and grouping so many lines takes a task a few hundred MB of memory.
LINES_PER_TASK = 1_000_000

PRIOR = "order_products_prior"
TRAIN = "order_products_train"


def product_dimension(tables: Tables) -> DataFrame:
    """Products with their aisle and department names; unmatched products drop out."""
    return (
        tables.products.join(tables.aisles, "aisle_id")
        .join(tables.departments, "department_id")
        .select("product_id", "product_name", "aisle", "department")
    )


def all_line_rows(tables: Tables) -> DataFrame:
    """Rows of both line tables, duplicates kept."""
    return tables.prior.unionByName(tables.train)


def tagged_line_rows(tables: Tables) -> DataFrame:
    """Rows of both line tables with ``source_table`` naming where each came from."""
    return tables.prior.select(F.lit(PRIOR).alias("source_table"), "*").unionByName(
        tables.train.select(F.lit(TRAIN).alias("source_table"), "*")
    )


def dealt_by(rows: DataFrame, key: str, length: int | None = None) -> DataFrame:
    """``rows``, dealt by ``key`` to tasks of about ``LINES_PER_TASK`` rows; fewer than two tasks' rows stay where they are.

    Line tables compress so well that a share of them of the usual size in bytes can hold tens of millions of
    rows, and sorting and grouping these takes gigabytes. ``length`` stands for the number of rows where the
    caller knows it, or knows how many lines the rows hold.
    """
    tasks = (rows.count() if length is None else length) // LINES_PER_TASK
    return rows.repartition(tasks + 1, key) if tasks > 1 else rows


def order_lines(tables: Tables, view_name: str | None = None) -> DataFrame:
    """Every line of both line tables with its order, product, aisle and department.

    If ``view_name`` is given, the result is also registered as a temporary
    view of that name for SQL users and later jobs.
    """
    lines = (
        dealt_by(all_line_rows(tables), "order_id")
        .join(tables.orders, "order_id")
        .join(tables.products, "product_id")
        .join(tables.aisles, "aisle_id")
        .join(tables.departments, "department_id")
        .select(*LINE_COLUMNS)
    )
    if view_name:
        lines.createOrReplaceTempView(view_name)
    return lines


def orphan_lines(tables: Tables) -> DataFrame:
    """Line rows that ``order_lines`` drops, each with the first reason that applies.

    Reasons, in order: ``unknown_order`` (no header row has the order id),
    ``unknown_product`` (no product row has the product id), ``unknown_aisle``
    (the product's aisle is null or absent), ``unknown_department``.
    Repeated rows are kept. Parent keys are reduced to distinct values before
    the joins, so a repeated parent row never multiplies a child row.
    """
    orders = tables.orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    aisles = tables.aisles.select("aisle_id").distinct().withColumn("_aisle_ok", F.lit(True))
    departments = (
        tables.departments.select("department_id").distinct().withColumn("_dept_ok", F.lit(True))
    )
    products = (
        tables.products.select("product_id", "aisle_id", "department_id")
        .join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
        .groupBy("product_id")
        .agg(
            F.lit(True).alias("_product_ok"),
            F.bool_or(F.coalesce("_aisle_ok", F.lit(False))).alias("_aisle_ok"),
            F.bool_or(F.coalesce("_dept_ok", F.lit(False))).alias("_dept_ok"),
        )
    )
    checked = tagged_line_rows(tables).join(orders, "order_id", "left").join(
        products, "product_id", "left"
    )
    reason = (
        F.when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
        .when(F.col("_product_ok").isNull(), F.lit("unknown_product"))
        .when(~F.col("_aisle_ok"), F.lit("unknown_aisle"))
        .when(~F.col("_dept_ok"), F.lit("unknown_department"))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("source_table", "order_id", "product_id", "add_to_cart_order", "reordered", "reason")
    )


# Reference SQL (DuckDB) for the order-line view, used as the first CTE of
# every reference query over lines. The six tables are views of the same names.
ORDER_LINES_SQL = """
SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow,
       o.order_hour_of_day, o.days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered,
       p.product_name, a.aisle, d.department
FROM (SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train) l
JOIN products p ON p.product_id = l.product_id
JOIN aisles a ON a.aisle_id = p.aisle_id
JOIN departments d ON d.department_id = p.department_id
JOIN shop_orders o ON o.order_id = l.order_id
"""


def over_lines(sql: str) -> str:
    """Prefix a reference query with the ``lines`` CTE."""
    return f"WITH lines AS ({ORDER_LINES_SQL})\n{sql}"


ORPHAN_LINES_SQL = """
WITH l AS (
  SELECT 'order_products_prior' AS source_table, * FROM order_products_prior
  UNION ALL
  SELECT 'order_products_train' AS source_table, * FROM order_products_train
),
p AS (
  SELECT product_id,
         bool_or(aisle_id IN (SELECT aisle_id FROM aisles)) AS aisle_ok,
         bool_or(department_id IN (SELECT department_id FROM departments)) AS dept_ok
  FROM products GROUP BY product_id
),
r AS (
  SELECT l.*,
    CASE WHEN l.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
         WHEN p.product_id IS NULL THEN 'unknown_product'
         WHEN NOT coalesce(p.aisle_ok, false) THEN 'unknown_aisle'
         WHEN NOT coalesce(p.dept_ok, false) THEN 'unknown_department'
    END AS reason
  FROM l LEFT JOIN p ON p.product_id = l.product_id
)
SELECT source_table, order_id, product_id, add_to_cart_order, reordered, reason
FROM r WHERE reason IS NOT NULL
"""
