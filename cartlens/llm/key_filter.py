"""A filter of fixed size for the rows whose key is wanted, applied before texts are shuffled.

The wanted keys are hashed to the bits of a bitmap of 8 MB, which goes to every task. A row
whose bit is not set has no wanted key. A row whose bit is set may have one, so an exact join
follows: the filter decides what is sent over the network, never what is found. Keys compare
with nulls as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the whole bitmap. Spark keeps them in blocks of 32,768.
BITS = 1 << 26


def _place(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITS))


def with_likely(rows: DataFrame, key: list[Column | str], wanted: DataFrame, name: str = "likely") -> DataFrame:
    """``rows`` with the boolean ``name``: false if ``key`` is in no row of ``wanted``, whose columns are the keys."""
    place = _place(*wanted.columns)
    bitmap = wanted.groupBy(F.bitmap_bucket_number(place).alias("likely_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("likely_bits")
    )
    bit = F.bitmap_bit_position(_place(*key))
    byte = F.conv(F.hex(F.substring("likely_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(_place(*key)) == F.col("likely_block"), "left")
    return joined.withColumn(name, is_set).drop("likely_block", "likely_bits")
