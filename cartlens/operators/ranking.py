"""Percent rank and in-group positions without a single-task window over all rows.

A window with ``ORDER BY`` and no ``PARTITION BY`` runs in one task. Over a few
departments that is harmless; over every product group or every customer it
puts the whole table through one core. The helpers here window only over a
histogram of the measure (its distinct values, at most ``sqrt(2T)`` of them for
counts summing to ``T``) or over bounded buckets, and join the result back.

The rows are usually an aggregate, much smaller than what it was made from. It is
checkpointed before it is ranked, so that its source is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import shared_root


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, checkpointed, for an aggregate that a plan needs more than once."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def percent_ranks(df: DataFrame, measure: str, name: str = "percent_rank") -> DataFrame:
    """Percent rank of every distinct value of ``measure`` in ``df``.

    Percent rank of a row is ``(rows with a strictly smaller value) / (rows - 1)``
    and 0 when there is a single row, so equal values share a rank. The result
    has one row per distinct value: ``measure`` and ``name``.
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows"))
    # Both windows run over the histogram only, not over the rows of df.
    before = Window.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("_rows").over(everything)
    smaller = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    rank = F.when(total <= 1, F.lit(0.0)).otherwise(smaller / (total - 1))
    return hist.select(measure, rank.cast("double").alias(name))


def with_percent_rank(df: DataFrame, measure: str, name: str = "percent_rank") -> DataFrame:
    """``df`` with the percent rank of its ``measure`` attached to every row."""
    df = computed_once(df)
    return df.join(percent_ranks(df, measure, name), measure)


def percent_rank_floor(df: DataFrame, measure: str, min_rank: float) -> Column:
    """Smallest value of ``measure`` whose percent rank is at least ``min_rank``.

    A scalar subquery: Spark computes the one value once and uses it as a
    constant. Null when no value qualifies.
    """
    ranks = percent_ranks(df, measure, "_pr")
    return ranks.filter(F.col("_pr") >= F.lit(min_rank)).agg(F.min(measure)).scalar()


def filter_percent_rank(df: DataFrame, measure: str, min_rank: float) -> DataFrame:
    """Rows of ``df`` whose percent rank of ``measure`` is at least ``min_rank``.

    Percent rank never decreases as the measure grows, so this is a filter on
    the smallest qualifying value; no join back to the rows is needed. Ties
    share a rank, so the kept share can differ from ``1 - min_rank`` and can be
    empty (volumes 1, 2, 3, 3, 3 never reach a rank above 0.5).
    """
    df = computed_once(df)
    return df.filter(F.col(measure) >= percent_rank_floor(df, measure, min_rank))


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    name: str = "rank_in_group",
    buckets: int = 128,
) -> DataFrame:
    """1-based position of each row within its group, ordered by ``order_col``.

    ``row_number`` over ``PARTITION BY group`` would put a hot group (one that
    holds a large share of the rows) into one task. Instead each group is cut
    into value ranges of ``order_col`` at approximate quantiles, rows are
    numbered within a range, and each range adds the exact count of rows in the
    ranges before it. The positions are exact; the quantiles only balance work.
    ``order_col`` must not repeat within a group for the positions to be unique.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, probs, 10 * buckets).alias("_bounds")
    )
    tagged = df.join(bounds, group_cols).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order_col)))
    ).drop("_bounds")
    sizes = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    return (
        tagged.join(offsets, [*group_cols, "_bucket"])
        .withColumn(name, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )
