"""Five-department basket penetration kept current while order lines stream in.

Each line is joined to its order header and product (as in the order-line
view) and turned into keys: one marker for "this order exists" and one per
named department it belongs to. Spark's streaming deduplication on
(order, key) emits each key the first time it is seen, across batches, with
its state kept in the checkpoint. Each batch adds its new keys to the totals that
the batch before it left, and writes the result as a version of its own (a replayed
batch replaces its version). So a batch reads five earlier rows however long the stream
has run, readers always find a whole result, and the newest version equals the batch
computation over all lines seen so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.labels import DEFAULT_FIVE_DEPARTMENTS
from cartlens.functions.ratios import pct
from cartlens.plans.lines import product_dimension
from cartlens.sources.tables import Tables, read_tables
from cartlens.streaming.sources import line_streams, read_or_empty, table_glob, write_batch_part

ORDER_KEY = "*order*"
#: ``orders`` is the number of all orders so far.
_RESULT = "department string, orders_with_dept long, basket_penetration_pct double, orders long"


def penetration_keys(
    lines: DataFrame, tables: Tables, departments=DEFAULT_FIVE_DEPARTMENTS
) -> DataFrame:
    """``order_id, key`` rows: the order marker plus each named department's label."""
    orders = tables.orders.select("order_id").distinct()
    joined = lines.join(product_dimension(tables), "product_id").join(orders, "order_id")
    labels = [F.when(F.col("department") == name, F.lit(label)) for name, label, _c in departments]
    keys = F.array_compact(F.array(F.lit(ORDER_KEY), *labels))
    return joined.select("order_id", F.explode(keys).alias("key"))


def add_keys(before: DataFrame, keys: DataFrame, departments=DEFAULT_FIVE_DEPARTMENTS) -> DataFrame:
    """The result ``before`` brought up to date with keys seen for the first time."""
    counts = (
        keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(before.select(F.col("department").alias("key"), F.col("orders_with_dept").alias("n")))
        .unionByName(before.agg(F.max("orders").alias("n")).select(F.lit(ORDER_KEY).alias("key"), "n"))
    )
    orders = F.sum(F.when(F.col("key") == ORDER_KEY, F.col("n")))
    totals = counts.groupBy().agg(
        orders.alias("orders"),
        *(F.sum(F.when(F.col("key") == label, F.col("n"))).alias(column) for _name, label, column in departments),
    )
    listed = [F.struct(F.lit(label).alias("department"), F.col(column).alias("with_dept")) for _name, label, column in departments]
    with_dept = F.when(F.col("orders") > 0, F.coalesce("with_dept", F.lit(0)))
    return totals.select("orders", F.inline(F.array(*listed))).select(
        "department",
        with_dept.cast("long").alias("orders_with_dept"),
        pct(with_dept, F.col("orders")).alias("basket_penetration_pct"),
        "orders",
    )


def current_penetration(spark: SparkSession, output: str, departments=DEFAULT_FIVE_DEPARTMENTS) -> DataFrame:
    """The newest result: one row for each department, nulls before the first order."""
    versions = read_or_empty(spark, os.path.join(output, "result"), f"{_RESULT}, batch_id long")
    newest = versions.filter(F.col("batch_id") == versions.agg(F.max("batch_id")).scalar())
    labels = spark.createDataFrame([(label,) for _name, label, _column in departments], "department string")
    return (
        labels.join(newest, "department", "left")
        .select("department", "orders_with_dept", "basket_penetration_pct")
        .orderBy(F.desc("basket_penetration_pct"), "department")
    )


def start_department_penetration(
    spark: SparkSession,
    prior_path: str,
    train_path: str,
    tables: Tables,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming query that keeps the versions of ``output/result``."""
    lines = line_streams(spark, prior_path, train_path, max_files_per_trigger)
    keys = penetration_keys(lines, tables).dropDuplicates(["order_id", "key"])
    result_dir = os.path.join(output, "result")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            before = spark.read.schema(_RESULT).parquet(os.path.join(result_dir, f"batch_id={batch_id - 1}"))
        else:
            before = spark.createDataFrame([], _RESULT)
        write_batch_part(add_keys(before, batch).coalesce(1), result_dir, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        keys.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "result"))
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def run_department_penetration(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Process every line available under ``data_dir``; return the current result."""
    query = start_department_penetration(
        spark,
        table_glob(data_dir, "order_products_prior"),
        table_glob(data_dir, "order_products_train"),
        read_tables(spark, data_dir),
        output,
    )
    query.awaitTermination()
    return current_penetration(spark, output)
