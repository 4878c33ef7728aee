"""A text corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on. A stage's
result is written as Parquet below ``spark.checkpoint.dir`` and read back by the next one, so
a lost executor never repeats an earlier stage. The last stage returns the packed layout.
Documents need the columns ``doc_id``, ``text`` and ``lang``; others are kept, and ``n_chars`` follows
the text where it is there. No column may be named like :data:`ROW`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import exact_dedup, language_id, near_duplicates, queries, secret_scan
from cartlens.llm.storage import stored

#: The number of a row while its stage runs.
ROW = "corpus_pipeline_row_number"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language; those without a single letter go.

    Where no labelled document is there to learn from, any letter will do.
    """
    found = language_id.identify_language("text", queries.language_profiles(docs))
    return docs.withColumn("found_language", found["language"]).where(
        (F.col("found_language") != language_id.UNKNOWN) | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    ).drop("found_language")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, as ids can be null or stand for several rows."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _one_of_each(numbered: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Keep one row of each group; ``groups`` has every row's number and ``group``."""
    members = stored(groups.join(numbered.select(ROW, "doc_id"), ROW), "members")
    kept = members.groupBy("group").agg(best.alias("best")).select(F.col(f"best.{ROW}").alias(ROW))
    gone = members.select(ROW).join(kept, ROW, "left_anti")
    return numbered.join(gone, ROW, "left_anti").drop(ROW)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, one with the largest id."""
    numbered = _numbered(docs)
    groups = exact_dedup.group_duplicates(numbered, ROW).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return _one_of_each(numbered, groups, F.max(F.struct("doc_id", ROW))).select(*docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, one with the least id."""
    numbered = _numbered(docs)
    classes = near_duplicates.near_duplicates(numbered, ROW).select(F.col("doc_id").alias(ROW), F.col("class_id").alias("group"))
    return _one_of_each(numbered, classes, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))).select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark; every document stays."""
    masked = docs.withColumn("text", secret_scan.mask_secrets("text", secret_scan.learn_model(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 4096."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
