"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one Parquet file per table
(``departments.parquet``, ``aisles.parquet``, ``products.parquet``,
``shop_orders.parquet``, ``order_products_prior.parquet``,
``order_products_train.parquet``, ``order_times.parquet``, ``catalog_csv.parquet``). Each job reads the
tables it needs, builds the analysis lazily and returns the result; jobs that
store tables (loads, reports, quarantine, cleaned tables, stream sinks) write
under the session's shared folder (see :func:`cartlens.session.workspace`) and
return what they stored, read back.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.sequences import frequent_sequences
from cartlens.plans import (
    affinity,
    baskets,
    clusters,
    customers,
    forecasts,
    pair_updates,
    prediction,
    products,
    quality,
    retention,
    suggestions,
)
from cartlens.plans.lines import order_lines, orphan_lines
from cartlens.plans.report import basket_report
from cartlens.session import database_name, shared_root, workspace
from cartlens.sources import catalog
from cartlens.sources.tables import (
    append_rows,
    create_database,
    read_table,
    read_tables,
    replace_rows,
    save_keyed_lines,
    save_table,
    save_tables,
    with_stored_orders,
)
from cartlens.streaming import hourly_orders, ingest, penetration, product_counts

LINES_VIEW = "lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(read_tables(spark, data_dir))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# The order-line view and its quarantine.


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line view, registered as the temporary view ``lines``."""
    return order_lines(read_tables(spark, data_dir), view_name=LINES_VIEW)


def orphan_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the view drops, with reasons, written as a quarantine table."""
    out = workspace(spark, "orphan_line_quarantine", data_dir)
    return _write(orphan_lines(read_tables(spark, data_dir)), os.path.join(out, "quarantine"))


# Customer analyses.


def customer_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer volume bands, summarised."""
    return customers.customer_pareto(_lines(spark, data_dir))


def customer_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer."""
    return customers.customer_order_counts(_lines(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume band of every customer."""
    return customers.customer_segments(_lines(spark, data_dir))


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer."""
    return customers.customer_summary(_lines(spark, data_dir))


def segment_department_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department mix of each volume band."""
    return customers.segment_department_mix(_lines(spark, data_dir))


def order_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap cohort, size and reorders of each order with a known gap."""
    return customers.order_velocity(_lines(spark, data_dir))


def velocity_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket size and reorder rate by gap cohort."""
    return customers.velocity_cohorts(_lines(spark, data_dir))


def reorder_rate_by_gap_and_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate per gap cohort and department."""
    return customers.gap_department_reorders(_lines(spark, data_dir))


def department_loyalty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's lines in their most-bought department."""
    return customers.department_loyalty(_lines(spark, data_dir))


def customer_order_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's ordering rhythm."""
    return customers.customer_order_gaps(read_table(spark, data_dir, "shop_orders"))


def order_sequence_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose order numbering or first gap is broken."""
    return customers.order_sequence_check(read_table(spark, data_dir, "shop_orders"))


def user_product_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when each customer bought each product."""
    return customers.user_product_history(_lines(spark, data_dir))


# Product analyses.


def product_reorder_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, reorders and reorder rate per product group."""
    return products.product_reorder_metrics(_lines(spark, data_dir))


def popular_product_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups in the top fifth by percent rank of purchases."""
    return products.popular_product_filter(_lines(spark, data_dir))


def low_reorder_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular products with the lowest reorder rates."""
    return products.low_reorder_products(_lines(spark, data_dir))


def product_anchor_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-in-cart and reorder rates per product group."""
    return products.product_anchor_metrics(_lines(spark, data_dir))


def anchor_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular products most often put in the cart first."""
    return products.anchor_products(_lines(spark, data_dir))


def product_repeat_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders between a customer's purchases of each product."""
    return products.product_repeat_interval(_lines(spark, data_dir))


def product_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product measures side by side."""
    return products.product_scorecard(_lines(spark, data_dir))


def one_time_buyer_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's buyers who bought it only once."""
    return products.one_time_buyer_share(_lines(spark, data_dir))


def first_order_product_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's buyers who bought it in their first order."""
    return products.first_order_product_share(_lines(spark, data_dir))


def reorder_by_cart_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by cart position."""
    return products.reorder_by_cart_position(_lines(spark, data_dir))


def approx_popular_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roughly the top fifth of product groups by an approximate percentile."""
    return products.approx_popular_products(_lines(spark, data_dir))


def approx_distinct_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return products.approx_distinct_buyers(_lines(spark, data_dir))


def heavy_hitter_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of all line rows."""
    t = read_tables(spark, data_dir)
    return products.heavy_hitter_products(t.prior.unionByName(t.train))


# Basket analyses.


def basket_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per order."""
    return baskets.basket_sizes(_lines(spark, data_dir))


def trip_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip type of each order."""
    return baskets.trip_types(_lines(spark, data_dir))


def trip_department_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per trip type and department."""
    return baskets.trip_department_counts(_lines(spark, data_dir))


def trip_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per trip type."""
    return baskets.trip_totals(_lines(spark, data_dir))


def trip_penetration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department reach per trip type, default bounds (5, 15)."""
    return baskets.trip_penetration(_lines(spark, data_dir))


def trip_penetration_custom_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department reach per trip type with bounds (3, 6) and more than 10 orders."""
    return baskets.trip_penetration(_lines(spark, data_dir), bounds=(3, 6), more_than=10)


def daypart_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of the day of every line."""
    return baskets.daypart_lines(_lines(spark, data_dir))


def department_daypart_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning, evening and all lines per department."""
    return baskets.department_daypart_counts(_lines(spark, data_dir))


def daypart_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and evening shares of the busier departments."""
    return baskets.daypart_mix(_lines(spark, data_dir))


def daypart_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and evening index per department."""
    return baskets.daypart_index(_lines(spark, data_dir))


def department_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per department and hour."""
    return baskets.department_hour_profile(_lines(spark, data_dir))


def department_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five department flags per order."""
    return baskets.department_flags(_lines(spark, data_dir))


def department_penetration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all baskets containing each of five departments."""
    return baskets.department_penetration(_lines(spark, data_dir))


def basket_size_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size, cumulative."""
    return baskets.basket_size_distribution(_lines(spark, data_dir))


def approx_basket_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket size."""
    return baskets.approx_basket_size_quantiles(_lines(spark, data_dir))


def order_time_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday and hour."""
    return baskets.order_time_heatmap(read_table(spark, data_dir, "shop_orders"))


def eval_set_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and lines per evaluation set."""
    t = read_tables(spark, data_dir)
    return baskets.eval_set_summary(t.orders, t.prior, t.train)


def aisle_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, reach and reorder rate per department and aisle."""
    return baskets.aisle_metrics(_lines(spark, data_dir))


# Affinity analyses.


def order_aisles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aisles of each order."""
    return affinity.order_aisles(_lines(spark, data_dir))


def aisle_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets shared by every aisle pair."""
    return affinity.aisle_pair_counts(_lines(spark, data_dir))


def aisle_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 aisle pairs with rank."""
    return affinity.aisle_affinity(_lines(spark, data_dir))


def department_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets shared by every department pair."""
    return affinity.department_pair_counts(_lines(spark, data_dir))


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 product pairs with rank."""
    return affinity.product_affinity(_lines(spark, data_dir))


def aisle_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of aisle-to-aisle rules."""
    return affinity.aisle_association_rules(_lines(spark, data_dir))


def product_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-to-product rules whose pair reaches 0.1% of baskets."""
    return affinity.product_association_rules(_lines(spark, data_dir))


def frequent_itemsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least 1% of baskets."""
    shared_root(spark)
    return affinity.frequent_itemsets(_lines(spark, data_dir))


def incremental_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with each product pair, counted for the prior lines and then updated from the train lines."""
    out = workspace(spark, "incremental_pair_counts", data_dir)
    t = read_tables(spark, data_dir)
    for delivery in (t.replace(train=t.train.limit(0)), t.replace(prior=t.prior.limit(0))):
        pair_updates.apply_delivery(order_lines(delivery), out)
    return pair_updates.current_pair_counts(spark, out)


# Suggestions, groups and customers who return.


def product_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products for each customer that they never bought."""
    return suggestions.product_suggestions(_lines(spark, data_dir))


def aisle_switching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought from one aisle and then from another instead."""
    return suggestions.aisle_switching(_lines(spark, data_dir))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of departments that at least half of the customers follow."""
    found = frequent_sequences(_lines(spark, data_dir), "user_id", "order_number", "department", 0.5)
    return found.toDF("departments", "customer_count", "support")


def customer_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in six groups by department shares; sizes and means are written beside the result."""
    out = workspace(spark, "customer_clusters", data_dir)
    found, described = clusters.customer_clusters(_lines(spark, data_dir))
    _write(described, os.path.join(out, "clusters"))
    return found


def _order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_times")


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each starting month's customers who order in later months."""
    return retention.customer_retention(read_table(spark, data_dir, "shop_orders"), _order_times(spark, data_dir))


def product_trial_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's first buyers who never ordered again."""
    orders = read_table(spark, data_dir, "shop_orders")
    return retention.product_trial_loss(_lines(spark, data_dir), orders, _order_times(spark, data_dir))


def idle_customer_followup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers idle for two weeks or more, with their favourite products."""
    orders = read_table(spark, data_dir, "shop_orders")
    return retention.idle_customer_followup(_lines(spark, data_dir), orders, _order_times(spark, data_dir))


def reorder_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's buyers who have not bought it again, by days."""
    return retention.reorder_survival(_lines(spark, data_dir), _order_times(spark, data_dir))


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lines of each product in the next 28 days, and the same forecast for the last 28."""
    return forecasts.product_demand_forecast(_lines(spark, data_dir), _order_times(spark, data_dir))


def churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of no order in the next 30 days for each customer, and the same for the last 30."""
    return forecasts.churn_risk(read_table(spark, data_dir, "shop_orders"), _order_times(spark, data_dir))


def pantry_fillers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five pantry products for each cart that has reached ten items."""
    t = read_tables(spark, data_dir)
    return forecasts.pantry_fillers(t.orders, t.prior, t.train, t.products, t.departments)


# Data quality and cleaning.


def primary_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per declared key."""
    return quality.primary_key_violations(read_tables(spark, data_dir))


def foreign_key_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows per declared reference."""
    return quality.foreign_key_orphans(read_tables(spark, data_dir))


def not_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per required column."""
    return quality.not_null_violations(read_tables(spark, data_dir))


def type_bound_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond declared lengths or precision."""
    return quality.type_bound_violations(with_stored_orders(read_tables(spark, data_dir), spark, data_dir))


def integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All constraint checks of this run, added to the table ``integrity_reports`` beside the loaded tables.

    The table keeps earlier runs, told apart by ``run_at``.
    """
    tables = with_stored_orders(read_tables(spark, data_dir), spark, data_dir)
    run_at = F.lit(datetime.now(UTC))
    reports = append_rows(
        quality.integrity_report(tables).withColumn("run_at", run_at),
        database_name("orders", data_dir),
        "integrity_reports",
        workspace(spark, "load_tables", data_dir),
    )
    return reports.filter(F.col("run_at") == run_at).drop("run_at")


def duplicate_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once."""
    return quality.duplicate_line_report(read_tables(spark, data_dir))


def reordered_flag_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose reordered flag disagrees with purchase history."""
    return quality.reordered_flag_audit(_lines(spark, data_dir))


def name_collation_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that collide under case, space and composition folding."""
    return quality.name_collation_collisions(read_tables(spark, data_dir))


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header row per order; disagreeing copies quarantined. Writes both tables."""
    out = workspace(spark, "clean_orders", data_dir)
    clean, quarantine = quality.split_orders(read_table(spark, data_dir, "shop_orders"))
    _write(quarantine, os.path.join(out, "quarantine"))
    return _write(clean, os.path.join(out, "shop_orders"))


def deduplicate_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order and product; disagreeing copies quarantined. Writes both tables."""
    out = workspace(spark, "deduplicate_order_lines", data_dir)
    clean, quarantine = quality.split_lines(read_tables(spark, data_dir))
    _write(quarantine, os.path.join(out, "quarantine"))
    return _write(clean, os.path.join(out, "order_lines"))


# Loading, layout and the catalogue refresh.


def load_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six tables in a database, replacing earlier copies; report row counts."""
    location = workspace(spark, "load_tables", data_dir)
    return save_tables(read_tables(spark, data_dir), database_name("orders", data_dir), location)


def keyed_line_layout_job(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Store both line tables in ``buckets`` buckets by order; return the rows read back.

    :func:`cartlens.sources.tables.keyed_lines` reads a stored table for analyses by order.
    """
    location = workspace(spark, "keyed_line_layout", data_dir)
    return save_keyed_lines(
        read_tables(spark, data_dir), database_name("keyed", data_dir), location, buckets
    )


def catalog_csv_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue refresh; malformed lines are written to a quarantine table."""
    out = workspace(spark, "catalog_csv_import", data_dir)
    valid, quarantine = catalog.parse_catalog(read_table(spark, data_dir, "catalog_csv"))
    _write(quarantine, os.path.join(out, "quarantine"))
    return valid


def catalog_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed refresh into the loaded product table, which is loaded first where it is missing.

    A later refresh finds what earlier ones changed.
    """
    out = workspace(spark, "catalog_upsert", data_dir)
    valid, quarantine = catalog.parse_catalog(read_table(spark, data_dir, "catalog_csv"))
    _write(quarantine, os.path.join(out, "quarantine"))
    database, location = database_name("orders", data_dir), workspace(spark, "load_tables", data_dir)
    if not spark.catalog.tableExists(f"`{database}`.`products`"):
        create_database(spark, database, location)
        save_table(read_table(spark, data_dir, "products"), database, "products", location)
    merged = catalog.upsert_catalog(spark.table(f"`{database}`.`products`"), valid)
    return replace_rows(merged, database, "products", location)


def basket_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight headline analyses, each written as its own result folder."""
    out = workspace(spark, "basket_report", data_dir)
    return basket_report(read_tables(spark, data_dir), out)


# Streaming.


def stream_line_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed order lines into a target table and a quarantine table."""
    out = workspace(spark, "stream_line_ingest", data_dir)
    return ingest.run_line_ingest(spark, data_dir, out)


def stream_department_penetration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-department basket penetration kept current over streamed lines."""
    out = workspace(spark, "stream_department_penetration", data_dir)
    return penetration.run_department_penetration(spark, data_dir, out)


def stream_product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase and reorder counts per product over streamed lines."""
    out = workspace(spark, "stream_product_counts", data_dir)
    return product_counts.run_product_counts(spark, data_dir, out)


def stream_hourly_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per clock hour kept current over the streamed order log."""
    return hourly_orders.run_hourly_orders(spark, data_dir, workspace(spark, "stream_hourly_orders", data_dir))


# Prediction.


def reorder_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder probability of every previously bought product for customers with a train order."""
    shared_root(spark)
    return prediction.reorder_prediction(read_tables(spark, data_dir))
