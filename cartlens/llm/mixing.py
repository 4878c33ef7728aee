"""Mixing sources to target weights by thresholds on a hash.

Every row has a size (its words or tokens), a source, and a draw: a 64-bit hash of the row. A source's target says how much the mix takes of it. Whole copies of the
source come first; of what is left to the target, the rows with the smallest draws are
taken. Where to stop is found without sorting rows: sizes are summed by source and range
of draws, the range in which the sum passes the target is cut into finer ranges, and so on
until it holds single rows. The rows a smaller target takes are among those of a larger one,
and every run takes the same rows.

The work is one aggregation over all rows, three over the rows in the ranges being cut,
and a filter. What is compared between sources has one row for each source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import stored

#: Bits of the draw by which each step cuts a range, and the number of steps.
STEP_BITS, STEPS = 12, 4

_SPACE = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Number of stretches without white space (space, tab to carriage return); 0 for null."""
    # Each word becomes one character together with the space behind it, so no list of words is built.
    led = F.regexp_replace(text, f"^[{_SPACE}]+", "")
    return F.coalesce(F.length(F.regexp_replace(led, f"[^{_SPACE}]+[{_SPACE}]*", "w")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """What the mix takes of each source, from a table with one row for each ``source``.

    Sources in code-point order, null last, have the weights in turn and divide ``share``
    times the sum of all ``source_size`` by them. No target is above ``most`` times the
    source's size: the excess goes to the others by weight, until none is above. All
    targets below their limit are then the same multiple of their weight. With limits
    taken in order of limit by weight, this multiple is the largest that results from
    holding the first k sources at their limits.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    held = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    multiples = weighed.withColumn("multiple", (total * share - held) / open_weight)
    level = F.max("multiple").over(Window.partitionBy())
    return multiples.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _range(step: int) -> Column:
    """The range of a row's draw after ``step`` cuts; ranges are in the order of the draws."""
    return F.shiftrightunsigned("draw", 64 - STEP_BITS * step)


def _passing_range(sums: DataFrame) -> DataFrame:
    """The range in which a source's sum passes what is ``left`` to its target."""
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("range_size").over(earlier), F.lit(0))
    return (
        sums.withColumn("before", before)
        .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("range_size")))
        .withColumn("left", F.col("left") - F.col("before"))
        .drop("before")
    )


def mix_sources(
    rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each row.

    ``rows`` has ``source`` (may be null), ``size`` (long, not null, 0 or more), ``draw``
    (a 64-bit hash, not null) and any other columns but those named here. It is read
    several times, so store it first if it is costly. Returns its columns with
    ``source_size``, ``target`` and ``copies``. A row is taken ``ceil(most)`` times at most.
    Each source ends within half a row of its target; rows with the same first 48 bits of
    the draw, such as equal copies, are taken together or not at all. A source without
    any size has target 0 and copies 0.
    """
    by_source = ["source", "source_size", "target", "whole", "left"]
    sums = stored(rows.groupBy("source", _range(1).alias("range")).agg(F.sum("size").alias("range_size")), "mix-sums")
    sizes = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", whole)
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix-targets",
    )

    def with_targets(table: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnRenamed("source", "its_source")
        return table.join(other, table["source"].eqNullSafe(other["its_source"]), "left").drop("its_source")

    passing = stored(_passing_range(with_targets(sums, targets)).select(*by_source, "range", "range_size"), "mix-ranges")
    for step in range(2, STEPS + 1):
        inside = with_targets(
            rows.select("source", "size", "draw"), passing.select("source", "left", F.col("range").alias("cut"))
        ).where(_range(step - 1) == F.col("cut"))
        finer = inside.groupBy("source", "left", _range(step).alias("range")).agg(F.sum("size").alias("range_size"))
        passing = stored(_passing_range(finer), "mix-ranges")
    # The last range holds one row, as a rule: it is taken if that comes nearer to the target.
    bound = F.col("range") + F.when(2 * F.col("left") >= F.col("range_size"), 1).otherwise(0)
    bounds = stored(
        with_targets(targets.drop("left"), passing.select("source", bound.alias("bound"))), "mix-bounds"
    )
    part = F.coalesce((_range(STEPS) < F.col("bound")).cast("long"), F.lit(0))
    return with_targets(rows, bounds).withColumn("copies", F.col("whole") + part).drop("whole", "bound")
