"""Running purchase and reorder counts per product over streamed order lines.

A streaming aggregation on ``product_id`` keeps each product's running line
count and reorder sum in the state store (one entry per product, however many
batches have run). After every micro-batch the complete current counts are
written over the counts table. A replayed batch starts again from the state of
the previous batch, so the table holds every line exactly once. Nothing is
dropped: repeated rows count each time, null flags are skipped in the reorder
sum (null when every flag was null).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartlens.streaming.sources import line_streams, read_or_empty, table_glob

COUNTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("line_count", LongType()),
        StructField("reorders", LongType()),
    ]
)


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product: lines and the sum of reordered flags (batch or stream)."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("reordered").cast("long").alias("reorders"),
    )


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts table under ``output`` (empty before the first batch)."""
    return read_or_empty(spark, os.path.join(output, "counts"), COUNTS_SCHEMA)


def start_product_counts(
    spark: SparkSession,
    prior_path: str,
    train_path: str,
    output: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming query that maintains ``output/counts``."""
    lines = line_streams(spark, prior_path, train_path, max_files_per_trigger)
    counts_dir = os.path.join(output, "counts")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_dir)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        product_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "counts"))
        .trigger(**trigger)
        .start()
    )


def run_product_counts(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Process every line available under ``data_dir``; return the counts."""
    query = start_product_counts(
        spark,
        table_glob(data_dir, "order_products_prior"),
        table_glob(data_dir, "order_products_train"),
        output,
    )
    query.awaitTermination()
    return read_counts(spark, output)
