"""Exact deduplication of arriving batches against stored snapshots.

A snapshot is an immutable table of the distinct texts seen so far: their digest, the
row that stands for them and how many rows hold them. With it goes a binary-fuse filter
for each bucket of digests, nine bits or so a text, which tells at once that a text is
new. An arriving batch is handled in two steps. Its own duplicates are grouped first,
so a text that fills a third of the batch is one row from there on. Then the filters
screen the distinct texts: those that cannot be in the snapshot are done, and only the
rest are joined with the snapshot's exact buckets, where the texts themselves are
compared byte by byte.

Texts are equal when identical after lower-casing the letters A to Z. Null counts as
empty text. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.fuse_filter import build_filter, may_contain
from cartlens.llm.key_filter import with_likely
from cartlens.llm.storage import stored
from cartlens.llm.worker_memory import returns_memory


#: Texts for each filter, and for each task that screens arriving ones.
BUCKET_TEXTS = 250_000


@dataclass(frozen=True)
class Snapshot:
    """Stored distinct texts, their filters, and the rows that hold the texts."""

    texts: DataFrame  # digest, bucket, keep_id, size
    filters: DataFrame  # bucket, filter
    buckets: int


def _digest(text: Column | str) -> Column:
    @F.pandas_udf("binary")
    @returns_memory
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            # Bytes are lower-cased in the range A to Z alone.
            yield texts.map(lambda t: hashlib.sha256((t or "").encode("utf-8", "surrogatepass").lower()).digest())

    # Spark copies a deterministic function into filters on its result, and each copy takes a Python worker of its own.
    return digest.asNondeterministic()(text)


def normalised(text: Column | str) -> Column:
    """The text as it is compared."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower())


def digest_rows(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and SHA-256 ``digest`` of every row's normalised text, stored."""
    return stored(docs.select(F.col(id_column).alias("doc_id"), _digest(text).alias("digest")), "digests")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))


def take_snapshot(texts: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> Snapshot:
    """Store distinct texts (``digest, keep_id, size``) with a filter for each bucket.

    Buckets hold about ``bucket_texts`` texts at any size of the table, as digests spread
    evenly.
    """
    texts = stored(texts, "snapshot-texts")
    buckets = ceil(texts.count() / bucket_texts) or 1
    texts = texts.withColumn("bucket", _bucket(buckets))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [build_filter(_keys(rows["digest"]))]})

    filters = texts.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return Snapshot(texts, stored(filters, "snapshot-filters"), buckets)


def _keys(digests: pd.Series) -> np.ndarray:
    """The 64 bits of each digest that the filters know."""
    return np.frombuffer(b"".join(digest[6:14] for digest in digests), dtype="<u8")


def screen(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The distinct texts of a batch that the snapshot may hold: all it does hold, few others."""

    def keep(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return left.iloc[:0]
        return left[may_contain(right["filter"].iloc[0], _keys(left["digest"]))]

    # A bucket's arriving texts are dealt to several tasks when they are many for its filter.
    parts = ceil(texts.count() / (snapshot.buckets * BUCKET_TEXTS)) or 1
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")
    arriving = texts.withColumns({"bucket": _bucket(snapshot.buckets), "part": part})
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    screened = arriving.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part"))
    return screened.applyInPandas(keep, arriving.schema).drop("part")


def match_batch(batch: DataFrame, snapshot: Snapshot, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of ``batch`` (``digest, keep_id, size``) that the snapshot holds as well.

    ``docs`` gives the texts of both, for the byte check. Returns ``digest`` and the
    snapshot's ``known_id`` and ``known_size``.
    """
    known = snapshot.texts.select("digest", F.col("keep_id").alias("known_id"), F.col("size").alias("known_size"))
    pairs = stored(screen(batch, snapshot).join(known, "digest"), "positives")
    sides = pairs.select(F.explode(F.array("keep_id", "known_id")).alias("side_id"))
    # Only rows that stand for a text of a pair are sent on; a few others pass the filter and match no pair.
    texts = docs.select(F.col(id_column).alias("side_id"), F.col(text).alias("text"))
    compared = with_likely(texts, ["side_id"], sides).where("likely").select(
        _digest("text").alias("digest"), normalised("text").alias("bytes")
    )
    same = compared.groupBy("digest").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most")).where("least = most")
    return pairs.join(same, "digest", "left_semi").select("digest", "known_id", "known_size")


def group_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts of every row, found as a snapshot and one arriving batch.

    The rows with the smaller half of the ids are the snapshot, the others arrive.
    Returns for every row ``doc_id, digest, keep_id, group_size``: the row that stays
    and how many rows hold the text. A null id is smaller than any other.
    """
    rows = digest_rows(docs, id_column, text)
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    arrives = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    snapshot = take_snapshot(_distinct(rows.where(~arrives)))
    batch = stored(_distinct(rows.where(arrives)), "batch-texts")
    matched = match_batch(batch, snapshot, docs, id_column, text)
    merged = batch.join(matched, "digest", "left").select(
        "digest",
        F.greatest("keep_id", "known_id").alias("keep_id"),
        (F.col("size") + F.coalesce("known_size", F.lit(0))).alias("group_size"),
    )
    alone = snapshot.texts.join(matched, "digest", "left_anti").select("digest", "keep_id", F.col("size").alias("group_size"))
    return rows.join(merged.unionByName(alone), "digest").select("doc_id", "digest", "keep_id", "group_size")
