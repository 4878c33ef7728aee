"""Ready jobs ``(spark, data_dir) -> DataFrame`` over the text tables.

``data_dir`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and
``pages.parquet`` (``page_id, url, html``). Each job applies one operator to its whole
table. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    html_text,
    language_id,
    mixing,
    near_duplicates,
    packing,
    secret_scan,
    shards,
    whitening,
)
from cartlens.llm.line_chunks import remove_repeated_chunks
from cartlens.llm.storage import stored


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: about one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def language_profiles(docs: DataFrame) -> language_id.LanguageProfiles:
    """Profiles learned from the labelled documents that are not held out."""
    return language_id.learn_profiles(docs.where(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out of learning."""
    docs = _documents(spark, data_dir)
    found = language_id.identify_language("text", language_profiles(docs))
    return docs.select("doc_id", is_held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = pages.select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints, compared with an edited copy and with the next document."""
    return fingerprints.compare_with_neighbours(_documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where every token piece of the documents lies in sequences of 4096 tokens."""
    pieces = packing.cut_into_pieces(docs, _tokenizer_file("word_bpe_49k.json"))
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(stored(light, "pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """All documents in shards of near-equal bytes, split by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("lang").alias("lang"),
        F.xxhash64("source").alias("source"),
        F.xxhash64(text).alias("text_hash"),
    )
    # Copies of a text can differ in language and source. With those of one of them, they stay together.
    docs = stored(docs, "sized-documents")
    unlike = (F.min(F.struct("lang", "source")) != F.max(F.struct("lang", "source"))) & (F.count(F.lit(1)) > 1)
    shared = docs.groupBy("text_hash").agg(F.min(F.struct("lang", "source")).alias("shared"), unlike.alias("unlike"))
    shared = stored(shared.where("unlike").select("text_hash", "shared"), "unlike-copies")
    docs = docs.join(shared, "text_hash", "left")
    kind = {name: F.when(F.col("shared").isNull(), F.col(name)).otherwise(F.col("shared")[name]) for name in ("lang", "source")}
    dimensions = {**kind, "length": F.log2("size")}
    placed = shards.tree_shards(docs, dimensions, F.col("size"), F.col("text_hash"), F.xxhash64("doc_id"), count)
    numbered = shards.number_rows(stored(placed.select("doc_id", "size", "text_crc32", "shard"), "shards"), "shard", "doc_id", "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the row that stays of its equal texts."""
    return exact_dedup.group_duplicates(_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level tokens, and what they decode to, as digests."""
    digests = byte_bpe.round_trip_digests("text", _tokenizer_file("byte_bpe_50k.tiktoken"))
    return _documents(spark, data_dir).select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, counted by pattern."""
    docs = _documents(spark, data_dir)
    found = docs.select("doc_id", secret_scan.find_secrets("text", secret_scan.learn_model(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(counted, secret_scan.PATTERN_KINDS)
    base = F.filter("found", lambda s: s["kind"] != secret_scan.MODEL_KIND)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of several lines or 50 words that occur elsewhere before."""
    return remove_repeated_chunks(_documents(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, weighed 5, 2 and 1 in turn.

    The mix holds one and a half times the words there are; no document is taken more than twice.
    """
    sized = _documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("draw")
    )
    return mixing.mix_sources(stored(sized, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """The whitened values of every embedding on the first four directions, learned from its distinct vectors."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = table.select("vec_id", whitening.whole_vectors("embedding").alias("vector")).where(F.col("vector").isNotNull())
    rows = whitening.same_length(stored(whole, "vectors"), "vector")
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    model = whitening.learn_whitening(distinct)
    shares = F.array(*[F.lit(float(share)) for share in model.explained[:components]]).cast("array<double>")
    found = rows.select("vec_id", whitening.whiten("vector", model, components).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(whitening.identity_error(distinct, model, components)).alias("identity_error"),
    )
