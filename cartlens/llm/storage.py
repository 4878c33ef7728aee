"""Intermediate tables in the shared working folder.

Operators that need a result more than once, or that iterate, write it here and
read it back: the plan that follows starts at stored files, so a lost executor
costs one reread and never a recomputation from the first input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartlens.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/cartlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which its owner sizes for the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
