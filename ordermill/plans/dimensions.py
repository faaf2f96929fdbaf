"""Dimension tables of the star schema.

The customer, product and seller dimensions are built in two steps: select the attributes, then assign surrogate
keys. The warehouse uses only the first step and assigns its own keys so that they stay stable across loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.places import region_of
from ordermill.functions.times import calendar_attributes, date_key, explode_date_range
from ordermill.functions.values import coalesce_unknown, coalesce_zero
from ordermill.operators.joins import lookup
from ordermill.operators.numbering import with_dense_key
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.reshape import unpivot_measures
from ordermill.plans.orders import parse_order_times
from ordermill.sources.schemas import COLUMNS, ORDER_TIMES, PRODUCT_MEASURES

# Quantile bucket width of about 11 metres, small enough to separate points on the same street.
COORDINATE_CELL_DEGREES = 1e-4


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, defaulting the macro-region to 'unknown' for unmapped states."""
    return customers.select(
        *COLUMNS["customers"],
        coalesce_unknown(region_of("customer_state")).alias("customer_region"),
    )


def build_dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, defaulting the macro-region to 'unknown' for unmapped states."""
    return sellers.select(
        *COLUMNS["sellers"],
        coalesce_unknown(region_of("seller_state")).alias("seller_region"),
    )


def translate_product_categories(
    products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Add the English category name to each product, or null if there is no translation."""
    return lookup(products, translations, "product_category_name", match_nulls=True)


def build_dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension, defaulting missing original and English category names to 'unknown'."""
    return translate_product_categories(products, translations).select(
        "product_id",
        coalesce_unknown("product_category_name").alias("product_category_name"),
        coalesce_unknown("product_category_name_english").alias(
            "product_category_name_english"
        ),
        *PRODUCT_MEASURES,
    )


def with_surrogate_key(dimension: DataFrame, entity: str) -> DataFrame:
    """Add consecutive surrogate keys from 1, ordered by ID. ``entity`` is 'customer', 'product' or 'seller'."""
    return with_dense_key(dimension, f"{entity}_id", f"{entity}_key")


def build_dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row for every day from the earliest to the latest valid order timestamp."""
    timestamp_columns = {
        name: F.col(name) for name in orders.columns if name in ORDER_TIMES
    }
    timestamps = unpivot_measures(parse_order_times(orders), timestamp_columns)
    bounds = timestamps.agg(F.min("value").alias("first"), F.max("value").alias("last"))
    dates = bounds.select(explode_date_range("first", "last").alias("date"))
    return dates.select(date_key("date").alias("date_key"), "date").withColumns(
        calendar_attributes("date")
    )


def median_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return the median latitude and longitude of the distinct valid points, grouped by zip prefix.

    Unlike the mean, the median is robust to outliers such as flipped signs and (0, 0) placeholders.
    """
    lat, lng = F.col("lat"), F.col("lng")
    valid_points = (
        geolocation.select(*COLUMNS["geolocation"])
        .toDF("zip_code_prefix", "lat", "lng")
        .filter(
            F.col("zip_code_prefix").isNotNull()
            & lat.between(-90, 90)
            & lng.between(-180, 180)
        )
        .distinct()
    )
    coordinates = unpivot_measures(
        valid_points, {"lat": lat, "lng": lng}, keep=["zip_code_prefix"]
    )
    medians = exact_quantiles(
        coordinates,
        ["zip_code_prefix", "measure"],
        "value",
        {"median": 0.5},
        COORDINATE_CELL_DEGREES,
    )
    return medians.groupBy("zip_code_prefix").agg(
        F.max("value_count").alias("points"),
        *(
            F.max(F.when(F.col("measure") == axis, F.col("median"))).alias(axis)
            for axis in ("lat", "lng")
        ),
    )


def build_dim_geography(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix with its median coordinates, if any, and source row and valid point counts."""
    prefix_counts = (
        geolocation.select(
            F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
        )
        .dropna()
        .groupBy("zip_code_prefix")
        .agg(F.count("*").alias("source_rows"))
    )
    return prefix_counts.join(
        median_zip_coordinates(geolocation), "zip_code_prefix", "left"
    ).withColumn("points", coalesce_zero("points"))
