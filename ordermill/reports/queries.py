"""Entry points for the business reports, computed from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import (
    buyers,
    concentration,
    delivery,
    distributions,
    freight,
    sales,
    satisfaction,
)
from ordermill.sources.parquet import ParquetTables
from ordermill.storage import location_or_scratch, save_table


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and freight histograms with 60 equal-width bins each."""
    return distributions.amount_histograms(
        ParquetTables(spark, data_dir)["order_items"]
    )


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and freight histograms with 60 equal-width bins on a log scale."""
    return distributions.amount_histograms(
        ParquetTables(spark, data_dir)["order_items"], logarithmic=True
    )


def payment_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment records per type, ranked by descending count."""
    return distributions.payment_types(ParquetTables(spark, data_dir)["order_payments"])


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and sellers per state."""
    tables = ParquetTables(spark, data_dir)
    return distributions.counts_by_state(tables["customers"], tables["sellers"])


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and sellers per macro-region."""
    tables = ParquetTables(spark, data_dir)
    return distributions.counts_by_region(tables["customers"], tables["sellers"])


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, mean line price and sales per category."""
    return sales.category_totals(ParquetTables(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by line count and by mean line price."""
    return sales.leading_categories(category_metrics(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return sales.top_products(ParquetTables(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per category, with previous-month, previous-year and year-to-date values."""
    return sales.monthly_trend(ParquetTables(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales with subtotals over year, region and category, and exact order and buyer counts."""
    return sales.sales_cube(ParquetTables(spark, data_dir))


def approx_orders_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save daily HLL sketches and use them to estimate distinct orders per month and category."""
    sketches = sales.daily_order_sketches(ParquetTables(spark, data_dir))
    return sales.estimate_orders(
        save_table(sketches, location_or_scratch(spark, location))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billed and paid amounts for each order."""
    tables = ParquetTables(spark, data_dir)
    return sales.reconcile_payments(tables["order_items"], tables["order_payments"])


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual and estimated delivery times and the percentage of late orders."""
    return delivery.delivery_performance(ParquetTables(spark, data_dir)["shop_orders"])


def delivery_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of actual and estimated delivery days."""
    return delivery.duration_density(ParquetTables(spark, data_dir)["shop_orders"])


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per customer region and month."""
    tables = ParquetTables(spark, data_dir)
    return delivery.regional_quantiles(tables["shop_orders"], tables["customers"])


def daily_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders reaching each step per day, and the end-of-day backlogs."""
    return delivery.order_flow(ParquetTables(spark, data_dir)["shop_orders"])


def freight_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean line freight by seller state and customer region."""
    return freight.by_state_and_region(ParquetTables(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time, late percentage and freight for each state-to-state route."""
    return freight.summarize_by_route(ParquetTables(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight by seller-to-customer distance band."""
    return freight.summarize_by_distance(ParquetTables(spark, data_dir))


def review_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score by number of items in the order."""
    tables = ParquetTables(spark, data_dir)
    return satisfaction.score_by_basket_size(
        tables["order_items"], tables["order_reviews"]
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score by days late."""
    tables = ParquetTables(spark, data_dir)
    return satisfaction.score_by_lateness(
        tables["shop_orders"], tables["order_reviews"]
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, missed handover deadlines, late deliveries and review scores per seller."""
    return satisfaction.seller_scores(ParquetTables(spark, data_dir))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention by first-purchase cohort."""
    return buyers.build_cohorts(ParquetTables(spark, data_dir))


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids that belong to the same person after account merges."""
    tables = ParquetTables(spark, data_dir)
    return buyers.resolve_identities(tables["customers"], tables["customer_feed"])


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative sales: A for the first 80%, B up to 95%, C for the long tail."""
    return concentration.abc_classes(ParquetTables(spark, data_dir)["order_items"])


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sales concentration among the sellers in each category."""
    return concentration.sellers_by_category(ParquetTables(spark, data_dir))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's late orders to the seller, the carrier or both."""
    tables = ParquetTables(spark, data_dir)
    return delivery.lateness_causes(tables["shop_orders"], tables["order_items"])


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of status transitions in the order feed."""
    return delivery.summarize_status_transitions(
        ParquetTables(spark, data_dir)["order_feed"]
    )
