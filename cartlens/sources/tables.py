"""Reading the order tables and storing them as catalogue tables.

``read_tables`` gives a lazy, typed view of one folder of Parquet files.
``save_tables`` stores the six tables in a database, replacing earlier copies,
and ``save_keyed_lines`` stores the two line tables bucketed by ``order_id`` so
that later joins and groupings on the order key need no shuffle.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.schemas import OTHER_SCHEMAS, TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The six order tables, each a typed DataFrame."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    orders: DataFrame
    prior: DataFrame
    train: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Map each declared table name to its DataFrame."""
        return {
            "departments": self.departments,
            "aisles": self.aisles,
            "products": self.products,
            "shop_orders": self.orders,
            "order_products_prior": self.prior,
            "order_products_train": self.train,
        }

    def replace(self, **changes: DataFrame) -> "Tables":
        """A copy with some tables swapped, keyed by field name."""
        fields = {
            "departments": self.departments,
            "aisles": self.aisles,
            "products": self.products,
            "orders": self.orders,
            "prior": self.prior,
            "train": self.train,
        }
        fields.update(changes)
        return Tables(**fields)


def table_path(path: str, name: str) -> str:
    """Location of one table's Parquet data inside a folder of tables."""
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one declared table from ``path`` with its fixed schema."""
    schema = (TABLE_SCHEMAS | OTHER_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(table_path(path, name))


def with_stored_orders(tables: Tables, spark: SparkSession, path: str) -> Tables:
    """``tables`` with the order headers in their stored types.

    Reading them with the declared types would fail on, or round, the very values that a
    check of declared bounds has to count.
    """
    return replace(tables, orders=spark.read.parquet(table_path(path, "shop_orders")))


def read_tables(spark: SparkSession, path: str) -> Tables:
    """Read the six order tables from a folder holding one Parquet file per table."""
    t = {name: read_table(spark, path, name) for name in TABLE_SCHEMAS}
    return Tables(
        departments=t["departments"],
        aisles=t["aisles"],
        products=t["products"],
        orders=t["shop_orders"],
        prior=t["order_products_prior"],
        train=t["order_products_train"],
    )


def read_csv_tables(spark: SparkSession, path: str, mode: str = "FAILFAST") -> Tables:
    """Read the six order tables from CSV exports (``<table>.csv`` with a header line).

    Fields are parsed with the declared types; a doubled quote inside a
    quoted field stands for one quote (Spark's default backslash escape would
    cut such a name short); an empty field is null. Names may hold line breaks, so
    the three small catalogue tables are read whole, file by file; the order tables
    stay splittable. ``FAILFAST`` stops on the
    first malformed record instead of nulling it silently.
    """
    frames = {
        name: spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", name in ("departments", "aisles", "products"))
        .csv(os.path.join(path, f"{name}.csv"))
        for name, schema in TABLE_SCHEMAS.items()
    }
    return Tables(
        departments=frames["departments"],
        aisles=frames["aisles"],
        products=frames["products"],
        orders=frames["shop_orders"],
        prior=frames["order_products_prior"],
        train=frames["order_products_train"],
    )


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a ``Tables`` holder from DataFrames keyed by declared table name.

    Each frame is cast to the declared column types, so callers may pass rows
    built with looser types (for example Python ints in a test).
    """
    cast = {}
    for name, schema in TABLE_SCHEMAS.items():
        df = frames[name]
        cast[name] = df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    return Tables(
        departments=cast["departments"],
        aisles=cast["aisles"],
        products=cast["products"],
        orders=cast["shop_orders"],
        prior=cast["order_products_prior"],
        train=cast["order_products_train"],
    )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` unless it exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
    )


def save_table(df: DataFrame, database: str, name: str, location: str, **bucketing) -> None:
    """Store ``df`` as table ``database.name`` at ``location/name``, replacing any earlier copy.

    The table is external (its data lives at an explicit path), so a rerun in a
    new session overwrites the same folder instead of failing on it. A run that
    stops part-way is repaired by running again: overwrite replaces whatever a
    partial write left behind.
    """
    if bucketing:
        # One shuffle on the bucket key first, so each task writes whole buckets
        # (one file per bucket) instead of a file per bucket per task.
        df = df.repartition(bucketing["buckets"], bucketing["key"])
    writer = df.write.mode("overwrite").format("parquet").option(
        "path", os.path.join(location, name)
    )
    if bucketing:
        writer = writer.bucketBy(bucketing["buckets"], bucketing["key"]).sortBy(bucketing["key"])
    writer.saveAsTable(f"`{database}`.`{name}`")


def replace_rows(df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Give the existing table ``database.name`` the rows of ``df``, which may come from that table.

    They are written to a new folder, and the table then points there: it holds the old rows
    until all new ones are stored. The old folder stays for jobs that still read it.
    """
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    path = os.path.join(location, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_rows(df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Add ``df`` to the table ``database.name`` at ``location/name``, made where it is missing."""
    spark, table, path = df.sparkSession, f"`{database}`.`{name}`", os.path.join(location, name)
    df.write.mode("append").parquet(path)
    create_database(spark, database, location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def save_tables(tables: Tables, database: str, location: str) -> DataFrame:
    """Store the six tables unchanged in ``database`` (created if absent) and report row counts.

    Returns one row per table, ``table_name`` and ``row_count``, counted from
    the stored copies.
    """
    spark = tables.orders.sparkSession
    create_database(spark, database, location)
    frames = tables.by_name()
    for name, df in frames.items():
        save_table(df, database, name, location)
    return stored_row_counts(spark, database, list(frames))


def stored_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Row count of each stored table, as ``table_name``, ``row_count``."""
    parts = [
        spark.table(f"`{database}`.`{name}`")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def save_keyed_lines(
    tables: Tables, database: str, location: str, buckets: int = 64
) -> DataFrame:
    """Store both line tables bucketed and sorted by ``order_id`` and read them back.

    Joins and aggregations on ``order_id`` between bucketed tables with equal
    bucket counts need no shuffle. The bucket count should make a bucket a few
    hundred megabytes at the size of the data at hand, and must stay the same for all
    tables that are joined; it does not follow session settings. Returns the
    rows read back from both stored tables with a ``source_table`` column.
    """
    spark = tables.orders.sparkSession
    create_database(spark, database, location)
    names = {"order_products_prior": tables.prior, "order_products_train": tables.train}
    for name, df in names.items():
        save_table(df, database, name, location, buckets=buckets, key="order_id")
    out = None
    for name in names:
        part = spark.table(f"`{database}`.`{name}`").select(
            F.lit(name).alias("source_table"),
            "order_id",
            "product_id",
            "add_to_cart_order",
            "reordered",
        )
        out = part if out is None else out.unionByName(part)
    return out


def keyed_lines(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One line table as :func:`save_keyed_lines` stored it in ``database``.

    Its rows lie by ``order_id``, so grouping them by order, or joining them with another table stored in as many
    buckets, moves no row between tasks.
    """
    return spark.table(f"`{database}`.`{name}`")
