"""Streaming ingestion of order lines with validation and quarantine.

Rows of both line tables are checked against the current order headers and
products (read as tables, as they are). Valid rows go to the target table; rows
naming an unknown order or product go to the quarantine table with the reason.

One query checks each batch once and writes both tables in one job, as two
partitions of the folder of that batch. A batch that is repeated after a stop
replaces its folder. So every input row is in exactly one of the two tables, exactly
as often as it occurs in the input, even if orders arrived between stop and restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.plans.lines import dealt_by
from cartlens.sources.tables import read_table
from cartlens.streaming.sources import line_streams, read_or_empty, table_glob, write_batch_part

TARGET_COLUMNS = ("source_table", "order_id", "product_id", "add_to_cart_order", "reordered")
TARGET, QUARANTINE = "target", "quarantine"
_STORED = (
    "source_table string, order_id long, product_id long, add_to_cart_order int, reordered int, "
    "reason string, batch_id long, outcome string"
)


def validate_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``reason``: null when valid, else ``unknown_order`` or ``unknown_product``.

    The reference keys are reduced to distinct values, so repeated header or
    product rows never repeat a line.
    """
    order_keys = orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    product_keys = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True))
    checked = dealt_by(lines, "order_id").join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
    reason = F.when(F.col("_order_ok").isNull(), F.lit("unknown_order")).when(
        F.col("_product_ok").isNull(), F.lit("unknown_product")
    )
    return checked.select(*TARGET_COLUMNS, reason.alias("reason"))


def start_line_ingest(
    spark: SparkSession,
    prior_path: str,
    train_path: str,
    orders: DataFrame,
    products: DataFrame,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the query that checks arriving lines and writes them below ``output/lines``."""
    lines = line_streams(spark, prior_path, train_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("reason").isNull(), TARGET).otherwise(QUARANTINE)
        checked = validate_lines(batch, orders, products).withColumn("outcome", outcome)
        write_batch_part(checked, os.path.join(output, "lines"), batch_id, "outcome")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "lines"))
        .trigger(**trigger)
        .start()
    )


def _ingested(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(output, "lines"), _STORED).filter(F.col("outcome") == outcome)


def target_lines(spark: SparkSession, output: str) -> DataFrame:
    """The valid lines ingested so far."""
    return _ingested(spark, output, TARGET).select(*TARGET_COLUMNS)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines with an unknown order or product, and the ``reason``."""
    return _ingested(spark, output, QUARANTINE).select(*TARGET_COLUMNS, "reason")


def run_line_ingest(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Ingest everything available under ``data_dir`` and return the target table's rows."""
    query = start_line_ingest(
        spark,
        table_glob(data_dir, "order_products_prior"),
        table_glob(data_dir, "order_products_train"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "products"),
        output,
    )
    query.awaitTermination()
    return target_lines(spark, output)
