"""Streaming jobs: exact final results, also across a stop and restart.

Line rows are written as several Parquet files; the first run sees some of
them, the restarted run (same checkpoint) sees the rest. Rows are made up for
the test and include unknown orders and products and repeated rows.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from cartlens.sources import schemas
from cartlens.streaming.ingest import quarantined_lines, start_line_ingest, target_lines
from cartlens.streaming.product_counts import read_counts, start_product_counts
from tests.fixture import fixture_tables, line_rows

EXTRA_PRIOR = [
    (1, 99, 3, 0),  # unknown product
    (999, 1, 1, 0),  # unknown order
    (2, 3, 1, 1),  # repeated row
    (2, 3, 1, 1),
    (3, 6, 9, None),
]


def write_parts(spark, folder, rows, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(folder)


def staged_input(spark):
    prior, train = line_rows()
    prior = prior + EXTRA_PRIOR
    root = tempfile.mkdtemp(prefix="stream-in-")
    first = (os.path.join(root, "prior"), os.path.join(root, "train"))
    half_p, half_t = len(prior) // 2, len(train) // 2
    write_parts(spark, first[0], prior[:half_p], 2)
    write_parts(spark, first[1], train[:half_t], 1)
    rest = (prior[half_p:], train[half_t:])
    return root, first, rest, prior, train


def run(query):
    query.awaitTermination()


def test_line_ingest_resumes_without_loss_or_repeats(spark):
    root, (p_dir, t_dir), (p_rest, t_rest), prior, train = staged_input(spark)
    tables = fixture_tables(spark)
    out = tempfile.mkdtemp(prefix="stream-out-")
    run(start_line_ingest(spark, p_dir, t_dir, tables.orders, tables.products, out, max_files_per_trigger=1))
    write_parts(spark, p_dir, p_rest, 2)
    write_parts(spark, t_dir, t_rest, 1)
    run(start_line_ingest(spark, p_dir, t_dir, tables.orders, tables.products, out, max_files_per_trigger=1))
    target = sorted(tuple(r) for r in target_lines(spark, out).collect())
    valid_orders = {r[0] for r in tables.orders.collect()}
    valid_products = {r[0] for r in tables.products.collect()}
    expected = sorted(
        [("order_products_prior", *r) for r in prior if r[0] in valid_orders and r[1] in valid_products]
        + [("order_products_train", *r) for r in train if r[0] in valid_orders and r[1] in valid_products]
    )
    assert target == expected
    reasons = sorted(r.reason for r in quarantined_lines(spark, out).collect())
    assert reasons == ["unknown_order", "unknown_product"]


def test_line_ingest_with_orders_added_between_runs(spark):
    """Each line is in one table, judged by the orders known when its batch ran."""
    tables = fixture_tables(spark)
    out, root = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-in-")
    p_dir, t_dir = os.path.join(root, "prior"), os.path.join(root, "train")
    rows = [(999, 1, 1, 0), (1, 1, 2, 0)]
    write_parts(spark, p_dir, rows, 1)
    write_parts(spark, t_dir, rows[1:], 1)
    run(start_line_ingest(spark, p_dir, t_dir, tables.orders, tables.products, out))
    late = tables.orders.limit(1).withColumn("order_id", F.lit(999).cast("long"))
    write_parts(spark, p_dir, [(999, 1, 3, 1)], 1)
    run(start_line_ingest(spark, p_dir, t_dir, tables.orders.unionByName(late), tables.products, out))
    assert sorted(tuple(r)[1:] for r in target_lines(spark, out).collect()) == [(1, 1, 2, 0), (1, 1, 2, 0), (999, 1, 3, 1)]
    assert [tuple(r)[1:] for r in quarantined_lines(spark, out).collect()] == [(999, 1, 1, 0, "unknown_order")]


def test_product_counts_stream_equals_batch(spark):
    root, (p_dir, t_dir), (p_rest, t_rest), prior, train = staged_input(spark)
    out = tempfile.mkdtemp(prefix="stream-out-")
    run(start_product_counts(spark, p_dir, t_dir, out, max_files_per_trigger=1))
    write_parts(spark, p_dir, p_rest, 2)
    write_parts(spark, t_dir, t_rest, 1)
    run(start_product_counts(spark, p_dir, t_dir, out, max_files_per_trigger=1))
    got = read_counts(spark, out)
    all_rows = spark.createDataFrame(prior + train, schemas.ORDER_LINES)
    want = all_rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("reordered").cast("long").alias("reorders")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
