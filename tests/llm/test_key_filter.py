"""Filters of wanted keys, and the operators that use them, on rows that once went wrong.

All texts are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.llm import exact_dedup
from cartlens.llm.key_filter import with_likely
from cartlens.llm.line_chunks import remove_repeated_chunks


def test_filter_loses_no_key(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("own").alias("id"))
    wanted = rows.where("key % 50 = 7 or key is null").select("key")
    passed = {row["key"] for row in with_likely(rows, ["key"], wanted).where("likely").collect()}
    assert {None, *range(7, 50_000, 50)} <= passed and len(passed) < 1100
    assert with_likely(rows, ["key"], wanted.limit(0)).where("likely").count() == 0


def test_equal_texts_with_null_ids(spark):
    rows = [(None, "one text"), (None, "One Text"), (1, "another"), (7, "one text"), (9, "third"), (None, None), (8, "")]
    found = exact_dedup.group_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in found) == [
        (0, 7, 3), (0, 7, 3), (0, 8, 2), (1, 1, 1), (7, 7, 3), (8, 8, 2), (9, 9, 1)]


def test_first_batch_meets_an_empty_snapshot(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 10)
    docs = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 60).cast("string").alias("text"))
    rows = exact_dedup.digest_rows(docs)
    texts = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    empty = exact_dedup.take_snapshot(texts.limit(0))
    assert exact_dedup.match_batch(texts, empty, docs).count() == 0
    known = exact_dedup.take_snapshot(texts)
    assert exact_dedup.match_batch(texts, known, docs).count() == 60


def test_repeated_lines_beside_clashing_columns(spark):
    passage = "\n".join(f"shared line {i} of a passage" for i in range(12))
    code = "int f() {\n  if (x) {\n    y();\n  }\n\n}\n\n}"
    rows = [(i, f"own {i}\n{passage}\nend {i}", i, "g", 5) for i in range(3)] + [(i, f"name {i}\n{code}", i, "g", 5) for i in (5, 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, id long, gone string, row_hash long")
    found = {row["doc_id"]: row for row in remove_repeated_chunks(table).collect()}
    assert table.columns == list(found[0].asDict())[:-1]
    assert found[0]["text"] == rows[0][1] and found[2]["text"] == "own 2\nend 2" and found[2]["id"] == 2
    assert found[6]["text"].endswith("  }\n\n}\n\n}")
