"""Frequent ordered sequences, counted level by level.

A history is a list of sets of items, one for each step in time. It follows a sequence if the sequence's
items lie in steps that come one after the other; other steps may lie between. A frequent sequence without its first or its
last item is frequent too, so only sequences for which both hold are counted at the next length.

Every history is stored once, as one row, and never leaves its task. A task keeps, for all histories of a batch at once,
the earliest place at which the sequence at hand can end, and moves it on by one look-up for each further item.
What is shuffled for each length are counts, with one row for each task and candidate. The frequent sequences themselves, a part
of the result, are known to the driver: how many they are depends on the minimum share and on how long histories are, not on
their number.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.stored import stored

# Look-up cells (places times items) that a task holds at a time, unless one history alone has more.
_CELLS = 1 << 21


def _places(codes: np.ndarray, lengths: np.ndarray, items: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each history starts, and for each item and place the place behind the next step with the item (0 if none).

    ``codes`` are the sorted ``step * items + item`` of one history after the other. A history has a place
    before each of its steps and one behind the last.
    """
    history = np.repeat(np.arange(len(lengths)), lengths)
    step, item = np.divmod(codes, items)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    new = np.concatenate(([True], step[1:] != step[:-1]))
    new[first] = True
    place = np.cumsum(new) - 1 + history
    starts = place[first]
    sizes = np.diff(starts, append=place[-1] + 2)
    behind = np.full((items, sizes.sum()), sizes.sum(), dtype=np.int32)
    behind[item, place] = place + 1
    behind = np.minimum.accumulate(behind[:, ::-1], axis=1)[:, ::-1]
    last = np.repeat(starts + sizes - 1, sizes)
    return starts, np.where(behind > last, 0, behind).astype(np.int32)


def _follower_counts(candidates: list[tuple[int, ...]], items: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the histories of a task that follow each of the sorted ``candidates``: ``candidate, followers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers = np.zeros(len(candidates), dtype=np.int64)
        for batch in batches:
            column = batch.column(0)
            codes, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            # Two places at most for each code: one before its step, and one behind the last.
            part = ends * 2 * items // _CELLS
            for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                own = codes[ends[rows[0]] - lengths[rows[0]] : ends[rows[-1]]]
                starts, behind = _places(own, lengths[rows], items)
                prefix, reached = [], [starts]
                for i, (*before, item) in enumerate(candidates):
                    shared = len(os.path.commonprefix([prefix, before]))
                    del reached[shared + 1 :]
                    for further in before[shared:]:
                        places = behind[further][reached[-1]]
                        reached.append(places[places > 0])
                    prefix = before
                    followers[i] += np.count_nonzero(behind[item][reached[-1]])
        found = np.flatnonzero(followers)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(followers[found])], ["candidate", "followers"])

    return count


def frequent_sequences(visits: DataFrame, key: str, step: str, item: str, min_share: float) -> DataFrame:
    """Sequences that at least ``min_share`` of all keys follow: ``items, followers, share``.

    ``visits`` has one row for each item found at a ``step`` of the history of a ``key``; repeated rows
    change nothing, and rows with a null step or item are ignored.
    """
    spark = visits.sparkSession
    known = visits.where(F.col(step).isNotNull() & F.col(item).isNotNull()).select(key, step, item).distinct()
    known = stored(known, "steps-by-item")
    total = known.select(key).distinct().count()
    owners = known.select(key, item).distinct().groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    singles = owners.where(F.col("n") / total >= min_share).sort(item).collect()
    items = [row[item] for row in singles]
    found: list[tuple[list[str], int, float]] = [([row[item]], row["n"], row["n"] / total) for row in singles]
    if items:
        # Items that are rare by themselves are in no frequent sequence.
        number = F.array_position(F.array(*map(F.lit, items)), F.col(item)) - 1
        codes = known.where(F.col(item).isin(items)).select(key, (F.col(step).cast("long") * len(items) + number).alias("code"))
        histories = stored(codes.groupBy(key).agg(F.array_sort(F.collect_list("code")).alias("codes")).select("codes"), "histories")
    frequent = {(i,) for i in range(len(items))}
    while frequent:
        candidates = sorted((*start, i) for start in frequent for i in range(len(items)) if (*start[1:], i) in frequent)
        counted = histories.mapInArrow(_follower_counts(candidates, len(items)), "candidate int, followers long")
        sums = counted.groupBy("candidate").agg(F.sum("followers").alias("n")).where(F.col("n") / total >= min_share).collect()
        found += [([items[i] for i in candidates[row["candidate"]]], row["n"], row["n"] / total) for row in sums]
        frequent = {candidates[row["candidate"]] for row in sums}
    return spark.createDataFrame(found, "items array<string>, followers long, share double")
