"""Warehouse maintenance jobs: refresh from incremental feeds and uploads, and reconcile the stored data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month
from ordermill.functions.values import all_not_null
from ordermill.operators.joins import lookup
from ordermill.operators.versions import first_per_new_key, last_per_key
from ordermill.plans.star import build_star
from ordermill.plans.views import VIEWS
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources import csv, uploads
from ordermill.sources.parquet import ParquetTables, Tables
from ordermill.sources.schemas import DELIVERY_TABLES, LINE_KEY, STAR_SOURCES
from ordermill.storage import Scratch, save_table
from ordermill.warehouse.catalog import Warehouse
from ordermill.warehouse.feeds import ORDER_VERSION
from ordermill.warehouse.refreshing import refresh_star
from ordermill.warehouse.violations import monthly_controls


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    feed_dir: str,
    warehouse_dir: str,
    namespace: str = "analytics",
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh the warehouse from the CSV exports and all subsequent feeds and uploads, and return the changes.

    ``feed_dir`` contains the order feed, the customer feed and the uploads as Parquet. The resulting fact table
    matches an initial load of the current data. Rejected uploads and uploaded order lines with a null key are
    quarantined as 'csv_files' and 'keyless_lines'. The refresh is idempotent.
    """
    feeds = ParquetTables(spark, feed_dir, DELIVERY_TABLES)
    files = feeds["csv_files"]
    rejected = {
        "csv_files": uploads.check_files(files).filter(F.col("status") != "ok"),
        "keyless_lines": uploads.typed_records(files, "order_items").filter(
            ~all_not_null(*LINE_KEY)
        ),
    }
    with Scratch(spark, compact=True) as scratch:
        exports = csv.land_sources(scratch, source_dir, STAR_SOURCES, file_names)
        updated, quarantined = run_concurrently(
            spark,
            lambda: merge_source_updates(exports, feeds, scratch),
            lambda: map_concurrently(
                spark, rejected, lambda name: scratch.store(rejected[name])
            ),
        )
        tables = {**exports, **updated}
        warehouse = Warehouse(spark, warehouse_dir, namespace)
        return refresh_star(
            warehouse, build_star(tables), tables["order_items"], quarantined
        )


def merge_source_updates(exports: Tables, feeds: Tables, scratch: Scratch) -> Tables:
    """Merge feeds and uploads into the five affected source tables, staging intermediate results in ``scratch``.

    Orders are upserted with their latest version. Customers, order lines and products are insert-only, using the
    first row per new key. All uploaded reviews are appended. Null tokens in the feeds become null, as in the exports.
    """
    files = feeds["csv_files"]
    latest_orders = last_per_key(
        csv.without_null_tokens(feeds["order_feed"]), "order_id", ORDER_VERSION
    )
    customers = csv.without_null_tokens(feeds["customer_feed"]).withColumn(
        "month", truncate_to_month("received_at")
    )

    def get_new_records(table_name: str, *key_columns: str) -> DataFrame:
        records = uploads.typed_records(files, table_name).filter(
            all_not_null(*key_columns)
        )
        return first_per_new_key(
            records, exports[table_name], key_columns, ["file_id", "record_no"]
        )

    updates = {
        "shop_orders": latest_orders,
        "customers": first_per_new_key(
            customers, exports["customers"], "customer_id", ["month", "feed_seq"]
        ),
        "order_items": get_new_records("order_items", *LINE_KEY),
        "products": get_new_records("products", "product_id"),
        "order_reviews": uploads.review_records(files),
    }
    conformed = {
        name: df.select(*exports[name].columns) for name, df in updates.items()
    }
    staged = map_concurrently(
        scratch.spark, conformed, lambda name: scratch.store(conformed[name])
    )
    unchanged_orders = lookup(
        exports["shop_orders"],
        staged["shop_orders"],
        "order_id",
        "left_anti",
        match_nulls=True,
    )
    base_tables = {**exports, "shop_orders": scratch.store(unchanged_orders)}
    return {name: base_tables[name].unionByName(df) for name, df in staged.items()}


def save_warehouse_reports(
    spark: SparkSession,
    warehouse_dir: str,
    report_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Export both warehouse views in full, then save and return their monthly reconciliation with the fact table.

    The warehouse is not modified. Raises an error listing any tables or views that are missing or of the wrong type.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    views = map_concurrently(
        spark,
        VIEWS,
        lambda name: save_table(warehouse.read(name), f"{report_dir}/{name}", mode),
    )
    tables = {name: warehouse.read(name) for name in ("fact_sales", "dim_product")}
    return save_table(
        monthly_controls(tables | views), f"{report_dir}/monthly_controls", mode
    )
