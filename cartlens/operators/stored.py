"""Results that a job needs more than once, written to the shared working folder.

Unlike a checkpoint, a written table has a known size, so Spark broadcasts it in a join when
it is small and only then, and reads no more of its columns than needed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from cartlens.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet to a new folder of the shared working folder and read back."""
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "cartlens", "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
