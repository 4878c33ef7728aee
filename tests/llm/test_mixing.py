"""Mixing of sources against targets worked out by repeated sharing."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from cartlens.llm import mixing, queries


def _targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2.0) -> dict[str | None, float]:
    """Share by weight, hold what is above its limit, share the excess, and so on."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, excess, free = dict.fromkeys(sizes, 0.0), sum(sizes.values()) * share, set(sizes)
    while excess > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for source in free:
            targets[source] += excess * weight[source] / total
        above = {s for s in free if targets[s] >= most * sizes[s]}
        excess = sum(targets[s] - most * sizes[s] for s in above)
        targets |= {s: most * sizes[s] for s in above}
        free -= above
    return targets


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(4)
    sources = ["b", "B", "é", "a", None, "", "zz", "tiny"]
    rows = [(pick.choice(sources[:-1]) if i % 3 else "b", pick.randint(0, 60), i) for i in range(6000)]
    rows += [("tiny", 1, 6000), ("void", 0, 6001), ("a", 4000, 6002)]
    table = spark.createDataFrame(rows, "source string, size long, id long").withColumn("draw", F.xxhash64("id"))
    mixed = mixing.mix_sources(table).collect()
    assert len(mixed) == len(rows)
    sizes, taken, given, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for row in mixed:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        given[row["source"]] = row["target"]
        assert 0 <= row["copies"] <= 2
    targets = _targets(sizes)
    for source, target in targets.items():
        assert abs(given[source] - target) < 1e-6
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    assert abs(sum(given.values()) - 1.5 * sum(sizes.values())) < 1e-3
    again = {(row["id"], row["copies"]) for row in mixing.mix_sources(table.repartition(5)).collect()}
    assert again == {(row["id"], row["copies"]) for row in mixed}


def test_smaller_mix_is_part_of_a_larger_one(spark):
    table = spark.range(3000).select("id", F.lit("a").alias("source"), (F.col("id") % 9 + 1).alias("size"), F.xxhash64("id").alias("draw"))

    def taken(share: float) -> set[int]:
        return {row["id"] for row in mixing.mix_sources(table, share=share).where("copies > 0").collect()}

    assert taken(0.2) < taken(0.5) < taken(0.9)


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\tb\x0bc\r\n", "a b   c", "x " * 50_000, "\x1ca b"]
    for row in spark.createDataFrame([(t,) for t in texts], "text string").withColumn("n", mixing.word_count("text")).collect():
        assert row["n"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))


def test_registered_columns(spark, data_root):
    for folder in ("sf0.001", "odd"):
        found = queries.mixed_documents(spark, f"{data_root}/{folder}")
        documents = {r["doc_id"]: r for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        rows, sums = found.collect(), defaultdict(int)
        assert len(rows) == len(documents)
        for row in rows:
            assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", documents[row["doc_id"]]["text"] or ""))
            sums[documents[row["doc_id"]]["source"]] += row["size"]
        targets = _targets(sums)
        for row in rows:
            source = documents[row["doc_id"]]["source"]
            assert row["source_size"] == sums[source] and abs(row["target"] - targets[source]) < 1e-3


def test_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "source string, size long, draw long")).count() == 0
