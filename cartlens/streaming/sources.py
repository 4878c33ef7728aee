"""Streaming reads of the order-line tables and small helpers for idempotent sinks.

Line tables are read with Spark's file stream source: every Parquet file that
appears under the table's path is processed once, in order of arrival, and
the offsets of each micro-batch are logged in the query's checkpoint before
the batch runs. A restarted query replays an unfinished batch with the same
batch id and the same files, so a sink that replaces the output of its batch
id (rather than appending blindly) gets each row exactly once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.plans.lines import PRIOR, TRAIN
from cartlens.sources.schemas import ORDER_LINES


def table_glob(data_dir: str, name: str) -> str:
    """Stream path of a table: its Parquet file, or every file of its folder."""
    return os.path.join(data_dir, f"{name}.parquet*")


def line_stream(
    spark: SparkSession, path: str, source_table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of one line table's rows with a ``source_table`` column."""
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(F.lit(source_table).alias("source_table"), "*")


def line_streams(
    spark: SparkSession,
    prior_path: str,
    train_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both line tables as one stream, tagged with ``source_table``."""
    return line_stream(spark, prior_path, PRIOR, max_files_per_trigger).unionByName(
        line_stream(spark, train_path, TRAIN, max_files_per_trigger)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet data under ``path``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch_part(df: DataFrame, folder: str, batch_id: int, *partition_columns: str) -> None:
    """Write one micro-batch's output to its own partition folder, replacing a replay."""
    df.write.mode("overwrite").partitionBy(*partition_columns).parquet(os.path.join(folder, f"batch_id={batch_id}"))
