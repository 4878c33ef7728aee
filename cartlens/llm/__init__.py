"""Text corpus preparation for language-model training on Spark.

Each module holds one operator over a table of documents (or web pages):
language identification, main-text extraction, fingerprints, deduplication,
secret detection, tokenizing, packing and sharding. :mod:`cartlens.llm.queries`
has a ready ``(spark, data_dir)`` job for each of them.
"""
