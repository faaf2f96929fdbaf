"""Audit and load jobs over a directory of Parquet exports. Writes go to ``location`` or to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.reshape import union_all
from ordermill.plans.facts import sales_fact
from ordermill.plans.orders import with_delivery_metrics
from ordermill.plans.star import ENTITIES, build_star, with_surrogate_keys
from ordermill.sources.parquet import ParquetTables
from ordermill.storage import Scratch, location_or_scratch
from ordermill.warehouse import feeds, layout, violations
from ordermill.warehouse.history import CustomerHistory


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the warehouse's 42 NOT NULL columns."""
    return violations.null_counts(
        with_surrogate_keys(build_star(ParquetTables(spark, data_dir)))
    )


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each of the warehouse's 15 CHECK constraints."""
    return violations.check_counts(build_star(ParquetTables(spark, data_dir)))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that are too long, out of range or unparseable for their target column."""
    star = build_star(ParquetTables(spark, data_dir))
    return violations.type_counts(
        {name: df for name, df in star.items() if name != "dim_date"}
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose date, customer, product or seller key is missing from its dimension."""
    return violations.foreign_key_counts(build_star(ParquetTables(spark, data_dir)))


def fact_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and return its control totals: grain, duplicate line keys and orphan product references."""
    tables = ParquetTables(spark, data_dir)
    return violations.control_totals(
        sales_fact(tables), tables["order_items"], tables["products"]
    )


def fact_layout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write order lines clustered for fast lookups, then query the peak month, cancellations and most frequent IDs."""
    tables = ParquetTables(spark, data_dir)
    orders = with_delivery_metrics(tables["shop_orders"]).select(
        "order_id", "customer_id", "order_status", "purchase_date_key"
    )
    order_lines = lookup(tables["order_items"].distinct(), orders, "order_id")
    clustered_lines = layout.store_clustered(
        order_lines, location_or_scratch(spark, location)
    )
    predicates = {
        ("date", "2024-11"): layout.purchased_between(
            date(2024, 11, 1), date(2024, 11, 30)
        ),
        ("status", "canceled"): F.col("order_status") == "canceled",
    }
    for entity, most_frequent_id in layout.most_frequent_ids(
        clustered_lines, ENTITIES
    ).items():
        predicates[entity, most_frequent_id] = F.col(f"{entity}_id") == most_frequent_id
    return layout.run_lookups(clustered_lines, predicates)


def dim_customer_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the customer snapshot, append each month of the change feed and return the resulting dimension."""
    tables = ParquetTables(spark, data_dir)
    dimension = feeds.CustomerDimension(spark, location_or_scratch(spark, location))
    dimension.start(tables["customers"])
    dimension.append_feed(tables["customer_feed"])
    return dimension.read()


def dim_customer_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the change feed to the snapshot and return each customer version with its validity period (SCD Type 2)."""
    tables = ParquetTables(spark, data_dir)
    history = CustomerHistory(spark, location_or_scratch(spark, location))
    history.start(tables["customers"])
    history.apply(tables["customer_feed"])
    return history.read()


def orders_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored snapshot and return every order with its merge action."""
    tables = ParquetTables(spark, data_dir)
    orders = feeds.CurrentOrders(spark, location_or_scratch(spark, location))
    orders.start(tables["shop_orders"])
    return orders.merge(tables["order_feed"])


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer changes that an insert-only load silently ignores."""
    tables = ParquetTables(spark, data_dir)
    return feeds.ignored_customer_changes(tables["customers"], tables["customer_feed"])
