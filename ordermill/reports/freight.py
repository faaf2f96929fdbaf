"""Freight cost and delivery performance by route and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.places import REPORT_REGIONS, haversine_km
from ordermill.functions.times import seconds_to_days, seconds_between
from ordermill.functions.values import exact_mean, money_sum_or_zero, percent
from ordermill.operators.joins import lookup
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.skew import salted_lookups
from ordermill.plans.dimensions import median_zip_coordinates
from ordermill.plans.lines import customer_regions, deduplicate_lines, with_coordinates
from ordermill.plans.orders import filter_comparable_deliveries
from ordermill.reports.delivery import DURATION_CELL_SECONDS
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import DELIVERY, PURCHASE
from ordermill.storage import materialize

ROUTE_COLUMNS = ["seller_state", "customer_state"]


def by_state_and_region(tables: Tables) -> DataFrame:
    """Pivot mean line freight into one row per seller state and one column per customer region."""
    destinations = lookup(
        tables["shop_orders"],
        customer_regions(tables["customers"]).dropna(),
        "customer_id",
        "inner",
    )
    origins = tables["sellers"].select("seller_id", "seller_state").dropna()
    lines = (
        tables["order_items"].select("order_id", "seller_id", "freight_value").dropna()
    )
    lines_with_route = salted_lookups(
        lines, [(origins, "seller_id"), (destinations, "order_id")], "inner"
    )
    means = (
        exact_mean(
            F.when(F.col("customer_region") == region, F.col("freight_value"))
        ).alias(region.lower().replace("-", "_"))
        for region in REPORT_REGIONS
    )
    return lines_with_route.groupBy("seller_state").agg(*means)


def summarize_by_route(tables: Tables) -> DataFrame:
    """Compute total freight, exact median and p90 delivery days, and late percentage per seller and customer state.

    Metrics are computed over shipments: one row per order and seller, regardless of the number of lines.
    """
    destinations = tables["customers"].select("customer_id", "customer_state").dropna()
    orders = lookup(
        filter_comparable_deliveries(tables["shop_orders"]),
        destinations,
        "customer_id",
        "inner",
    ).select(
        "order_id",
        "customer_state",
        "is_late",
        seconds_between(PURCHASE, DELIVERY).alias("seconds"),
    )
    shipment_freight = (
        deduplicate_lines(tables["order_items"], "seller_id", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(F.sum("freight_value").alias("freight"))
    )
    shipment_freight = lookup(
        shipment_freight,
        tables["sellers"].select("seller_id", "seller_state").dropna(),
        "seller_id",
        "inner",
    )
    shipments = materialize(
        lookup(shipment_freight, orders, "order_id", "inner").drop(
            "order_id", "seller_id"
        )
    )

    quantiles = {"median_days": 0.5, "p90_days": 0.9}
    totals = shipments.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("shipments"),
        money_sum_or_zero("freight").alias("freight_value"),
        percent(F.count_if("is_late"), F.count("*")).alias("late_pct"),
    )
    return totals.join(
        exact_quantiles(
            shipments, ROUTE_COLUMNS, "seconds", quantiles, DURATION_CELL_SECONDS
        ),
        ROUTE_COLUMNS,
    ).select(
        *ROUTE_COLUMNS,
        "shipments",
        "freight_value",
        *(seconds_to_days(name).alias(name) for name in quantiles),
        "late_pct"
    )


def summarize_by_distance(tables: Tables, band_km: int = 250) -> DataFrame:
    """Compute line count, mean distance and mean freight per seller-to-customer distance band (null if unknown)."""
    zip_coordinates = materialize(median_zip_coordinates(tables["geolocation"]))
    customers = with_coordinates(tables["customers"], "customer", zip_coordinates)
    lines = deduplicate_lines(tables["order_items"], "seller_id", "freight_value")
    lines = lookup(
        lines,
        with_coordinates(tables["sellers"], "seller", zip_coordinates),
        "seller_id",
    )
    return (
        lookup(
            lines, lookup(tables["shop_orders"], customers, "customer_id"), "order_id"
        )
        .withColumn(
            "km",
            haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.count("*").alias("item_lines"),
            F.avg("km").alias("mean_km"),
            exact_mean("freight_value").alias("mean_freight"),
        )
    )
