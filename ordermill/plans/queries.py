"""Queries that build the star schema's tables and views from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import dimensions, facts, lines, orders
from ordermill.plans.star import require_unique_keys
from ordermill.session import run_concurrently
from ordermill.sources.parquet import ParquetTables
from ordermill.storage import location_or_scratch, save_table


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with surrogate keys and macro-regions."""
    return dimensions.with_surrogate_key(
        dimensions.build_dim_customer(ParquetTables(spark, data_dir)["customers"]),
        "customer",
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with surrogate keys and English categories. Fails on duplicate translation keys."""
    tables = ParquetTables(spark, data_dir)
    require_unique_keys(tables, ["category_translation"])
    products = dimensions.build_dim_product(
        tables["products"], tables["category_translation"]
    )
    return dimensions.with_surrogate_key(products, "product")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension with surrogate keys and macro-regions."""
    return dimensions.with_surrogate_key(
        dimensions.build_dim_seller(ParquetTables(spark, data_dir)["sellers"]), "seller"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contiguous date dimension covering all order timestamps."""
    return dimensions.build_dim_date(ParquetTables(spark, data_dir)["shop_orders"])


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair per zip prefix, so customer and seller joins do not fan out."""
    return dimensions.build_dim_geography(ParquetTables(spark, data_dir)["geolocation"])


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item row count and maximum line number per order."""
    return orders.items_by_order(ParquetTables(spark, data_dir)["order_items"])


def payments_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return orders.payments_by_order(ParquetTables(spark, data_dir)["order_payments"])


def reviews_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews to one row per order."""
    return orders.reviews_by_order(ParquetTables(spark, data_dir)["order_reviews"])


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table. Fails on duplicate order IDs or a row count mismatch with ``order_items``."""
    tables = ParquetTables(spark, data_dir)
    *_, fact = run_concurrently(
        spark,
        lambda: require_unique_keys(tables, ["shop_orders"]),
        lambda: facts.validate_planned_grain(tables),
        lambda: facts.sales_fact(tables),
    )
    return fact


def fact_fulfilment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and save the fulfilment fact: milestone dates, stage durations, item count and review score per order."""
    return save_table(
        facts.build_fulfilment_fact(ParquetTables(spark, data_dir)),
        location_or_scratch(spark, location),
    )


def fact_payment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and save the payment fact: distinct payments with customer, purchase date and share of the order total."""
    tables = ParquetTables(spark, data_dir)
    fact = facts.build_payment_fact(tables["order_payments"], tables["shop_orders"])
    return save_table(fact, location_or_scratch(spark, location))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with parsed timestamps, customer region, delivery durations and the late flag."""
    tables = ParquetTables(spark, data_dir)
    return lines.enrich_orders(tables["shop_orders"], tables["customers"])


def items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with order, seller and product attributes."""
    return lines.enriched_items(ParquetTables(spark, data_dir))
