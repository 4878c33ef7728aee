"""The basket report: the eight headline analyses over one shared order-line view.

The order-line view is written once as Parquet and read back, so the eight
analyses share one computation of the joins and their plans start from a
stored table (lineage is cut; a lost executor recomputes from the stored
lines, not from the raw tables). The eight results are small, so their jobs
are submitted together from a thread pool and share the executors instead of
waiting on each other's last stages. Each result is written as its own
folder, replacing any earlier one, so a rerun after a stop gives the same
outputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.plans import affinity, baskets, customers, products
from cartlens.plans.lines import order_lines
from cartlens.sources.tables import Tables

# The eight analyses of the report, in report order, at their default parameters.
REPORT_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customer_pareto": customers.customer_pareto,
    "low_reorder_products": products.low_reorder_products,
    "trip_penetration": baskets.trip_penetration,
    "daypart_mix": baskets.daypart_mix,
    "anchor_products": products.anchor_products,
    "velocity_cohorts": customers.velocity_cohorts,
    "department_penetration": baskets.department_penetration,
    "aisle_affinity": affinity.aisle_affinity,
}


def write_lines(tables: Tables, path: str) -> DataFrame:
    """Write the order-line view to ``path`` (replacing it) and return the stored copy."""
    order_lines(tables).write.mode("overwrite").parquet(path)
    return tables.orders.sparkSession.read.parquet(path)


def basket_report(tables: Tables, output: str) -> DataFrame:
    """Run the eight analyses over stored lines and write each under ``output/<name>``.

    Returns one row per analysis: ``analysis`` and ``row_count``, counted from
    the written results.
    """
    spark: SparkSession = tables.orders.sparkSession
    lines = write_lines(tables, os.path.join(output, "_lines"))

    def run(name: str) -> None:
        result = REPORT_ANALYSES[name](lines)
        result.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, name))

    with ThreadPoolExecutor(max_workers=len(REPORT_ANALYSES)) as pool:
        for done in [pool.submit(run, name) for name in REPORT_ANALYSES]:
            done.result()
    parts = [
        spark.read.parquet(os.path.join(output, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("analysis"), "row_count")
        for name in REPORT_ANALYSES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
