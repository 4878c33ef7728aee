"""Shards of near-equal bytes by a k-d tree over metadata.

The tree splits the rows at a weighted median along the dimension in which they spread
widest, until a leaf is small enough to be a shard. Rows of a shard are therefore alike
(in language, source or length) and all shards weigh about the same.

Every dimension is scaled to 0..1 over all rows. Medians are found by distributed
counting: the weights of 4096 ranges of the split dimension are summed for all nodes of
a level at once, then the range that holds the median is divided again. Rows with equal
values are told apart by a hash of their text and then of their id, so equal texts stay
together unless a split falls among them, and a value that a third of all rows share is
split as well as any other. Only built-in functions of Spark are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import stored

#: Each dimension's place: 28 bits of value, 12 of the text's hash, 20 of the id's hash.
_VALUE_BITS, _TIE_BITS, _ROW_BITS = 28, 12, 20
_STEP_BITS = 12
_BITS = _VALUE_BITS + _TIE_BITS + _ROW_BITS


def _places(rows: DataFrame, dimensions: dict[str, Column], tie: Column, row: Column) -> DataFrame:
    """Each dimension as a whole number of 60 bits, in an array ``places``."""
    named = rows.select("*", *(value.cast("double").alias(f"dimension_{i}") for i, value in enumerate(dimensions.values())))
    low_high = named.agg(
        *(f(f"dimension_{i}").alias(f"{n}_{i}") for i in range(len(dimensions)) for f, n in ((F.min, "low"), (F.max, "high")))
    ).first()
    ties = F.shiftleft(F.pmod(tie, F.lit(1 << _TIE_BITS)), _ROW_BITS) + F.pmod(row, F.lit(1 << _ROW_BITS))
    scaled = []
    for i in range(len(dimensions)):
        low, high = low_high[f"low_{i}"] or 0.0, low_high[f"high_{i}"] or 0.0
        part = (F.coalesce(F.col(f"dimension_{i}"), F.lit(low)) - low) / ((high - low) or 1.0)
        scaled.append(F.shiftleft((part * ((1 << _VALUE_BITS) - 1)).cast("long"), _TIE_BITS + _ROW_BITS) + ties)
    return named.withColumn("places", F.array(*scaled)).drop(*(f"dimension_{i}" for i in range(len(dimensions))))


def _choose(node: Column, values: dict[int, int]) -> Column:
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[node]


def _split_points(rows: DataFrame, wanted: dict[int, float], axis: dict[int, int]) -> dict[int, int]:
    """For each node, the place along its axis below which lies about the wanted weight."""
    start = dict.fromkeys(wanted, 0)
    below = dict.fromkeys(wanted, 0)
    place = F.element_at("places", _choose(F.col("node"), {n: a + 1 for n, a in axis.items()}))
    for bits in range(_BITS - _STEP_BITS, -1, -_STEP_BITS):
        inside = F.shiftright(place, bits + _STEP_BITS) == F.shiftright(_choose(F.col("node"), start), bits + _STEP_BITS)
        weights = (
            rows.where(F.col("node").isin(*wanted) & inside)
            .groupBy("node", F.shiftright(place, bits).alias("range"))
            .agg(F.sum("weight").alias("weight"))
        )
        ordered = Window.partitionBy("node").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
        target = _choose(F.col("node"), {n: float(w - below[n]) for n, w in wanted.items()})
        found = (
            weights.withColumn("reached", F.sum("weight").over(ordered))
            .where(F.col("reached") > target)
            .groupBy("node")
            .agg(F.min_by(F.struct("range", "reached", "weight"), "range").alias("first"))
            .collect()
        )
        for node, first in found:
            start[node] = first["range"] << bits
            before = below[node] + first["reached"] - first["weight"]
            # At the last step the range is one place: its rows go to the nearer side.
            if not bits and 2 * (wanted[node] - before) > first["weight"]:
                start[node] += 1
            below[node] = before
    return start


def tree_shards(
    rows: DataFrame, dimensions: dict[str, Column], weight: Column, tie: Column, row: Column, shards: int
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to every row.

    ``dimensions`` are numbers that describe a row (null counts as the least); ``weight``
    is its size, ``tie`` a hash that equal contents share and ``row`` a hash of its own.
    Columns named ``shard``, ``node``, ``weight`` or ``places`` are replaced. The driver
    holds one number for each node of the tree. An empty table gives an empty table.
    """
    rows = rows.drop("shard", "node", "weight", "places").withColumn("weight", weight.cast("long"))
    rows = stored(_places(rows, dimensions, tie, row).withColumn("node", F.lit(0)), "shard-rows")
    leaves = {0: (0, shards)}  # node: its first shard and number of shards
    following = 1
    while any(count > 1 for _, count in leaves.values()):
        sides = [f(F.element_at("places", i + 1)).alias(f"{n}_{i}") for i in range(len(dimensions)) for f, n in ((F.min, "low"), (F.max, "high"))]
        spread = rows.groupBy("node").agg(F.sum("weight").alias("weight"), *sides).collect()
        axis, wanted = {}, {}
        for node in spread:
            if (count := leaves[node["node"]][1]) > 1:
                widths = [(node[f"high_{i}"] - node[f"low_{i}"]) >> (_TIE_BITS + _ROW_BITS) for i in range(len(dimensions))]
                axis[node["node"]] = widths.index(max(widths))
                wanted[node["node"]] = node["weight"] * (count // 2) / count
        if not wanted:
            break
        points = _split_points(rows, wanted, axis)
        place = F.element_at("places", _choose(F.col("node"), {n: a + 1 for n, a in axis.items()}))
        children, grown = {}, {}
        for node, (first, count) in leaves.items():
            if node in points:
                children[node] = following
                grown[following] = (first, count // 2)
                grown[following + 1] = (first + count // 2, count - count // 2)
                following += 2
            else:
                grown[node] = (first, 1)
        child = _choose(F.col("node"), children) + (place >= _choose(F.col("node"), points)).cast("int")
        rows = rows.withColumn("node", F.coalesce(child, F.col("node")))
        leaves = grown
    return rows.withColumn("shard", _choose(F.col("node"), {n: s for n, (s, _) in leaves.items()})).drop("node", "places")


def number_rows(rows: DataFrame, group: str, order: str, name: str, block_rows: int = 100_000) -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps, as column ``name``.

    Rows are numbered in blocks of about ``block_rows``, dealt by a hash of ``order``, and
    each block starts where the blocks before it end, so no task holds a whole group.
    """
    blocks = max(1, rows.count() // block_rows)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "block").count().select(
        group, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("block_start")
    )
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(order))
    return (
        rows.withColumn(name, inside)
        .join(starts, [group, "block"])
        .withColumn(name, F.col(name) + F.col("block_start") - 1)
        .drop("block", "block_start")
    )
