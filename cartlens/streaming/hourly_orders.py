"""Orders placed in each hour, kept current while the order log streams in.

An order may be logged again with a later time and then counts in that hour instead. Log rows may
come in any order and however late, so there is no watermark: a streaming aggregation keeps the few times logged
for each order, with the batch that brought each of them. A batch thus knows for its orders the hour they
counted in before and the one they count in now. It adds these changes to the totals that the
batch before it left and writes them as a version of its own; a replayed batch replaces
its version.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.schemas import ORDER_TIMES
from cartlens.streaming.sources import read_or_empty, table_glob, write_batch_part

_TOTALS = "hour_start timestamp_ntz, order_count long"


def logged_times(log: DataFrame) -> DataFrame:
    """The times of every order and when each was first brought: ``order_id, entries``."""
    # The time of the batch is the same for all its rows, and for those of its replay.
    known = log.where(F.col("ordered_at").isNotNull()).withColumn("brought_at", F.current_timestamp())
    return known.groupBy("order_id").agg(F.collect_set(F.struct("ordered_at", "brought_at")).alias("entries"))


def hour_changes(updated: DataFrame) -> DataFrame:
    """What the orders of a batch change: ``hour_start, order_count`` (negative where orders left)."""

    def latest(entries: Column) -> Column:
        return F.date_trunc("hour", F.array_max(F.transform(entries, lambda e: e["ordered_at"]))).cast("timestamp_ntz")

    newest = F.array_max(F.transform("entries", lambda e: e["brought_at"]))
    earlier = F.filter("entries", lambda e: e["brought_at"] < F.col("newest"))
    hours = updated.withColumn("newest", newest).select(latest(F.col("entries")).alias("now"), latest(earlier).alias("before"))
    moved = hours.where(~F.col("now").eqNullSafe(F.col("before")))

    def change(hour: str, count: int) -> Column:
        return F.struct(F.col(hour).alias("hour_start"), F.lit(count).cast("long").alias("order_count"))

    changes = moved.select(F.inline(F.array(change("now", 1), change("before", -1))))
    return changes.where(F.col("hour_start").isNotNull()).groupBy("hour_start").agg(F.sum("order_count").alias("order_count"))


def current_hourly_orders(spark: SparkSession, output: str) -> DataFrame:
    """The newest totals: one row for each hour with an order."""
    versions = read_or_empty(spark, os.path.join(output, "hours"), f"{_TOTALS}, batch_id long")
    newest = versions.filter(F.col("batch_id") == versions.agg(F.max("batch_id")).scalar())
    return newest.where("order_count > 0").select("hour_start", "order_count")


def start_hourly_orders(
    spark: SparkSession, log_path: str, output: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Start the streaming query that keeps the versions of ``output/hours``."""
    reader = spark.readStream.schema(ORDER_TIMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = os.path.join(output, "hours")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changes = hour_changes(batch)
        if batch_id:
            # An hour that all orders left stays as 0, so that every version has a row once one had.
            changes = changes.unionByName(spark.read.schema(_TOTALS).parquet(os.path.join(folder, f"batch_id={batch_id - 1}")))
        totals = changes.groupBy("hour_start").agg(F.sum("order_count").alias("order_count"))
        # Only the totals meet in one task; a coalesce would also have it group the changes of all others.
        write_batch_part(totals.repartition(1), folder, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        logged_times(reader.parquet(log_path))
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "hours"))
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def run_hourly_orders(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Process every log row available under ``data_dir``; return the current totals."""
    start_hourly_orders(spark, table_glob(data_dir, "order_times"), output).awaitTermination()
    return current_hourly_orders(spark, output)
