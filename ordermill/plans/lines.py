"""Enrich orders and order lines with the attributes that reports and models group by."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.places import region_of
from ordermill.functions.times import date_of
from ordermill.operators.joins import join_many_to_one, lookup
from ordermill.operators.skew import salted_lookups
from ordermill.plans.dimensions import build_dim_product, translate_product_categories
from ordermill.plans.orders import (
    parse_order_times,
    filter_valid_purchase_time,
    with_delivery_metrics,
)
from ordermill.plans.star import require_unique_keys
from ordermill.session import run_concurrently
from ordermill.sources.parquet import Tables, get_session
from ordermill.sources.schemas import COLUMNS, LINE_KEY, PRODUCT_MEASURES, PURCHASE


def deduplicate_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and ``columns`` and drop duplicates. Assumes rows with the same line key are identical."""
    return items.select(*LINE_KEY, *columns).distinct()


def product_categories(tables: Tables) -> DataFrame:
    """Map each ``product_id`` to its English ``product_category``, defaulting to 'unknown'."""
    dim_product = build_dim_product(tables["products"], tables["category_translation"])
    return dim_product.select(
        "product_id", F.col("product_category_name_english").alias("product_category")
    )


def with_category(
    lines: DataFrame, tables: Tables, known_products_only: bool
) -> DataFrame:
    """Add ``product_category``. Unmatched lines are dropped if ``known_products_only``, else labelled 'unknown'."""
    categorised = lookup(
        lines,
        product_categories(tables),
        "product_id",
        "inner" if known_products_only else "left",
    )
    return categorised.fillna({"product_category": "unknown"})


def with_purchase_date(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's purchase ``date``, dropping lines without a valid one."""
    purchase_dates = filter_valid_purchase_time(orders).select(
        "order_id", date_of(PURCHASE).alias("date")
    )
    return lookup(lines, purchase_dates, "order_id", "inner")


def buyer_orders(tables: Tables) -> DataFrame:
    """Return ``order_id``, purchase ``date`` and ``customer_unique_id`` for orders that have all three.

    Each order gets a new ``customer_id``, so repeat buyers can only be identified by ``customer_unique_id``.
    """
    orders = filter_valid_purchase_time(tables["shop_orders"]).select(
        "order_id", "customer_id", date_of(PURCHASE).alias("date")
    )
    buyers = tables["customers"].select("customer_id", "customer_unique_id").dropna()
    return lookup(orders, buyers, "customer_id", "inner").drop("customer_id")


def customer_regions(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to its ``customer_region``, or null for unmapped states."""
    return customers.select(
        "customer_id", region_of("customer_state").alias("customer_region")
    )


def with_coordinates(
    df: DataFrame, entity: str, zip_coordinates: DataFrame
) -> DataFrame:
    """Add ``<entity>_lat`` and ``<entity>_lng`` to customers or sellers by joining on zip prefix."""
    join_key = f"{entity}_zip_code_prefix"
    entity_coordinates = zip_coordinates.select("zip_code_prefix", "lat", "lng").toDF(
        join_key, f"{entity}_lat", f"{entity}_lng"
    )
    return lookup(df, entity_coordinates, join_key)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parse order timestamps and add the customer region, delivery durations and late flag."""
    enriched = join_many_to_one(
        with_delivery_metrics(orders),
        customer_regions(customers),
        "customer_id",
        "customers",
    )
    return enriched.select(
        *COLUMNS["shop_orders"],
        "customer_region",
        "delivery_days",
        "estimated_days",
        "is_late",
    )


def enriched_items(tables: Tables) -> DataFrame:
    """Left-join ``order_items`` to its order, seller and product attributes and the customer and seller regions."""
    parent_names = [
        "shop_orders",
        "customers",
        "sellers",
        "products",
        "category_translation",
    ]
    return run_concurrently(
        get_session(tables),
        lambda: require_unique_keys(tables, parent_names),
        lambda: _join_line_parents(tables),
    )[1]


def _join_line_parents(tables: Tables) -> DataFrame:
    orders = lookup(
        parse_order_times(tables["shop_orders"]),
        customer_regions(tables["customers"]),
        "customer_id",
    )
    sellers = tables["sellers"].withColumn("seller_region", region_of("seller_state"))
    products = translate_product_categories(
        tables["products"], tables["category_translation"]
    )

    lookups = [(orders, "order_id"), (sellers, "seller_id"), (products, "product_id")]
    return salted_lookups(tables["order_items"], lookups).select(
        *COLUMNS["order_items"],
        "customer_id",
        "customer_region",
        PURCHASE,
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "product_category_name",
        *PRODUCT_MEASURES,
        "product_category_name_english",
        "seller_region",
    )
