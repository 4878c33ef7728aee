"""Repair of chat conversations: faults found, turns deleted, inserted or given another role.

A sound conversation is one optional system turn and then user and assistant turns in
alternation, the last from the assistant. :mod:`~cartlens.llm.edit_paths` finds the cheapest edits for a list of turns.

A conversation may hold a large share of all turns, so none is treated as one piece. Turns are
sorted by range, without their texts, and cut into blocks of neighbours. The cheapest edits
of a block depend on the rest of the conversation only through one cost for each of the four
states at its end and the state at its start. Conversations of several blocks get
both from short summaries of the blocks. At the end the texts join the edits in one
shuffle.

Input is a table with ``conv_id``, ``turn`` (a number), ``role`` and ``text``; others are
ignored. Null roles and texts count as empty; a null ``conv_id`` is a conversation of its own. Turns
are in the order of ``turn``, nulls first; turns of the same number in that of a hash of
role and text. Turns are the same if role and text have the same MD5 digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm import edit_paths
from cartlens.llm.storage import stored

#: Most turns in a block.
BLOCK_TURNS = 8192

_SOME = r"[^\x20\x09-\x0D]"
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
#: The order in which a turn, its edit and the turns inserted around it are sorted.
_BEFORE, _EDIT, _TEXT, _BEHIND = range(4)


def _same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    condition = left["conv_id"].eqNullSafe(right["its_conv_id"])
    for name in names:
        condition &= left[name] == right[f"its_{name}"]
    return condition


def _other_names(table: DataFrame, *names: str) -> DataFrame:
    return table.withColumnsRenamed({name: f"its_{name}" for name in ("conv_id", *names)})


def _with_digests(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    return filled.withColumn("digest", F.unhex(F.md5(F.concat_ws("\0", "role", "text"))))


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns without their texts, numbered in order (``place``, with gaps), and each marked by one character.

    A turn seen earlier in its conversation is marked for deletion, like a blank one.
    """
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    light = _with_digests(turns).select(
        "conv_id", "turn", "digest", initial.alias("initial"), (~F.col("text").rlike(_SOME)).alias("blank"),
        (~F.col("text").rlike(_FINISHED)).alias("truncated"),
    )
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("digest")]
    ordered = light.repartitionByRange(*order).sortWithinPartitions(*order)
    places = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")
    first = places.where(~F.col("blank")).groupBy("conv_id", "digest").agg(F.min("place").alias("first_place"))
    seen = places.join(first.select("first_place"), F.col("place") == F.col("first_place"), "left")
    repeated = F.col("first_place").isNull()
    fault = F.when(F.col("blank"), "blank").when(repeated, "duplicate").when(F.col("truncated"), "truncated")

    def marked(characters: str) -> Column:
        return F.translate("initial", edit_paths.KEPT, characters)

    mark = (
        F.when(fault == "truncated", marked(edit_paths.TRUNCATED))
        .when(fault.isNotNull(), marked(edit_paths.DELETED))
        .otherwise(F.col("initial"))
    )
    return seen.select("conv_id", "turn", "digest", "place", "initial", fault.alias("fault"), mark.alias("mark"))


def _blocks(places: DataFrame, block_turns: int) -> DataFrame:
    """Neighbouring turns of a conversation in one row, with what its report needs."""
    turn = F.struct("place", "turn", "digest", "mark", "initial")

    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    listed = places.groupBy("conv_id", F.floor(F.col("place") / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), count("blank"), count("duplicate"), count("truncated")
    )
    return listed.withColumns(
        {"marks": F.array_join("turns.mark", ""), "initials": F.array_join("turns.initial", "")}
    )


def _with_last(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``last_block``, the number of the conversation's last block; null if it has only one."""
    several = blocks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.max("block").alias("last_block"))
    several = _other_names(stored(several.where(F.col("n") > 1).select("conv_id", "last_block"), "long-conversations"))
    return blocks.join(several, _same(blocks, several), "left").drop("its_conv_id")


def _edits(marks: str, ending: Column | str, entry: Column | str) -> Column:
    """:func:`~cartlens.llm.edit_paths.cheapest_edits` as a column."""

    @F.pandas_udf("edits string, cost long, leaves int")
    def find(marks: pd.Series, ending: pd.Series, entry: pd.Series) -> pd.DataFrame:
        return edit_paths.cheapest_edits(marks, np.stack(ending.to_list()), entry.to_numpy(np.int64))

    return find(marks, ending, entry)


def _block_endings(blocks: DataFrame) -> DataFrame:
    """For blocks of long conversations, the cost of each state at the end of the block.

    Each block is summed up by the cost from every state at its start to every one at its end.
    """
    far = 1 << 40
    corners = F.array(*[F.array(*[F.lit(0 if i == j else far).cast("long") for j in range(4)]) for i in range(4)])
    ways = blocks.select("conv_id", "block", "marks", F.posexplode(corners).alias("leaves", "ending"))
    ways = ways.select("conv_id", "block", "leaves", "marks", "ending", F.explode(F.array(*map(F.lit, range(4)))).alias("entry"))
    costs = ways.select("conv_id", "block", "leaves", "entry", _edits("marks", "ending", "entry")["cost"].alias("cost"))

    def backwards(rows: pd.DataFrame) -> pd.DataFrame:
        wide = rows.sort_values(["block", "entry", "leaves"])
        crossing = wide["cost"].to_numpy().reshape(-1, 4, 4)
        endings = np.empty((len(crossing), 4), np.int64)
        ending = np.array(edit_paths.ENDING)
        for i in range(len(crossing) - 1, -1, -1):
            endings[i] = ending
            ending = np.minimum((crossing[i] + ending).min(axis=1), far)
        found = wide[["conv_id", "block"]].iloc[::16].reset_index(drop=True)
        return found.assign(ending=list(endings))

    schema = f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block long, ending array<long>"
    return costs.groupBy("conv_id").applyInPandas(backwards, schema)


def _long_edits(blocks: DataFrame) -> DataFrame:
    """``edits`` and ``cost`` for blocks of conversations that have several."""
    endings = _other_names(_block_endings(blocks), "block")
    ways = blocks.join(endings, _same(blocks, endings, "block")).select(
        "conv_id", "block", "marks", "ending", F.explode(F.array(*map(F.lit, range(4)))).alias("entry")
    )
    found = stored(ways.select("conv_id", "block", "entry", _edits("marks", "ending", "entry").alias("found")), "block-edits")

    def forwards(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "entry"])
        leaves = rows["leaves"].to_numpy().reshape(-1, 4)
        entries = np.zeros(len(leaves), np.int32)
        for i in range(1, len(leaves)):
            entries[i] = leaves[i - 1, entries[i - 1]]
        return rows[["conv_id", "block"]].iloc[::4].reset_index(drop=True).assign(entry=entries)

    schema = f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block long, entry int"
    entries = found.select("conv_id", "block", "entry", "found.leaves").groupBy("conv_id").applyInPandas(forwards, schema)
    entries = _other_names(entries, "block", "entry")
    return found.join(entries, _same(found, entries, "block", "entry"), "left_semi").select("conv_id", "block", "found")


def plan_repairs(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The cheapest edits of every conversation, one row for each block of its turns.

    Of several cheapest lists of edits, the one whose letters (D, I, K, R) come first in the
    alphabet is taken. Stored. ``edits`` is as in :func:`~cartlens.llm.edit_paths.cheapest_edits`,
    with the turns inserted at the end of the conversation.
    """
    blocks = _with_last(stored(_blocks(_sorted_turns(turns), block_turns), "turn-blocks"))
    ending = F.array(*[F.lit(cost).cast("long") for cost in edit_paths.ENDING])
    short = blocks.where(F.col("last_block").isNull()).withColumn("found", _edits("marks", ending, F.lit(0)))
    long = blocks.where(F.col("last_block").isNotNull())
    edits = _other_names(_long_edits(long), "block")
    long = long.join(edits, _same(long, edits, "block")).drop("its_conv_id", "its_block")
    is_last = F.coalesce(F.col("block") == F.col("last_block"), F.lit(True))
    completed = F.when(is_last, F.get(F.array(*map(F.lit, edit_paths.ENDING_EDITS)), "found.leaves")).otherwise("")
    planned = short.unionByName(long).select("*", "found.cost", F.concat("found.edits", completed).alias("edits"))
    return stored(planned.drop("found", "last_block"), "repairs")


def describe_repairs(plan: DataFrame) -> DataFrame:
    """One row for each conversation of a plan.

    ``gaps`` is the count of numbers missing between the least and the largest ``turn``;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal``
    counts neighbours whose roles do not follow each other in a sound conversation; ``cost``
    is that of all edits and ``audit`` their letters.
    """
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    counted = plan.select(
        "conv_id", "block", "blank", "duplicate", "truncated", "cost",
        F.translate("edits", "uaUA", "IIRR").alias("audit"),
        F.size(numbers).alias("numbers"), F.array_min(numbers).alias("first_turn"), F.array_max(numbers).alias("last_turn"),
        F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last"),
        (F.length("initials") - 1 - legal).alias("illegal"),
    )
    # A number or a pair of neighbours may lie across the bound of two blocks.
    order = Window.partitionBy("conv_id").orderBy("block")
    shared = F.lag("last_turn").over(order) == F.col("first_turn")
    across = ~F.concat(F.lag("last").over(order), F.col("first")).isin("su", "ua", "au")
    linked = counted.withColumns({"shared": shared, "across": across})
    return linked.groupBy("conv_id").agg(
        F.coalesce(
            F.max("last_turn") - F.min("first_turn") + 1 - F.sum("numbers") + F.count_if("shared"), F.lit(0)
        ).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")],
        (F.sum("illegal") + F.count_if("across")).alias("illegal"),
        F.min_by("cost", "block").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"),
    )


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, part, role, text``.

    The turns of a conversation lie together in one partition, sorted by ``place`` and ``part``.
    """
    # Every piece of the edits is that of one turn, with the turns inserted before it and, at the end, behind it.
    pieces = F.regexp_extract_all("edits", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
    of_turns = plan.select("conv_id", F.explode(F.arrays_zip("turns", pieces.alias("piece"))).alias("of"))
    letters = of_turns.where(F.col("of.piece") != "D").select(
        "conv_id", "of.turns.turn", "of.turns.digest", "of.turns.place", "of.piece",
        F.posexplode(F.split("of.piece", "(?<=.)(?=.)")).alias("part", "letter"),
    )
    inserted = F.col("letter").isin("u", "a")
    behind = F.col("part") > F.length(F.regexp_extract("piece", "^[ua]*", 0))
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant")
    edits = letters.where(F.col("letter") != "D").select(
        "conv_id", "turn", "digest", "place", "part", role.alias("role"), F.when(inserted, "").alias("text"),
        F.when(~inserted, _EDIT).when(behind, _BEHIND).otherwise(_BEFORE).alias("step"),
    )
    nothing = {"place": F.lit(None).cast("long"), "part": F.lit(None).cast("int"), "step": F.lit(_TEXT)}
    # The edit of a turn comes directly before the turn; copies of the turn that follow have none.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest", "step", "part")
    edit = F.lag(F.struct("step", "place", "part", "role")).over(order)
    merged = _with_digests(turns).withColumns(nothing).unionByName(edits).withColumn("edit", edit)
    taken = F.when((F.col("step") == _TEXT) & (F.col("edit.step") == _EDIT), F.col("edit"))
    return merged.where(F.col("step").isin(_BEFORE, _BEHIND) | taken.isNotNull()).select(
        "conv_id", *[F.coalesce(taken[name], name).alias(name) for name in ("place", "part", "role")], "text"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks.

    Takes turns as :func:`repaired_turns` returns them. The hash of a conversation can only be
    taken in order, so a task reads its turns one by one and keeps none.
    """

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = object()
        current, digest = nothing, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                conversation = None if pd.isna(conversation) else conversation
                if current is nothing or conversation != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    return repaired.select("conv_id", "role", "text").mapInPandas(hash_all, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the result for every ``conv_id`` of ``conversations``.

    A conversation without turns has no faults and an empty result.
    """
    plan = plan_repairs(turns)
    digests = _other_names(conversation_digests(repaired_turns(turns, plan)))
    described = describe_repairs(plan)
    described = _other_names(described.join(digests, _same(described, digests), "left").drop("its_conv_id"))
    every = conversations.select("conv_id").distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return every.join(described, _same(every, described), "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
