"""Entry points that train and score the models on a directory of Parquet exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning import (
    baskets,
    categories,
    delivery,
    demand,
    recommendations,
    segments,
    tariff,
)
from ordermill.sources.parquet import ParquetTables

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict late-delivery probability from purchase-time features for orders placed on or after ``cutoff``."""
    return delivery.score_late_risk(ParquetTables(spark, data_dir), cutoff)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict delivery time from purchase-time features for orders placed on or after ``cutoff``."""
    return delivery.predict_delivery_days(ParquetTables(spark, data_dir), cutoff)


def freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight cost per kilogram, per unit of price and for interstate shipping."""
    return tariff.fit_tariff(ParquetTables(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its measurements, with its own label held out from training."""
    return categories.predict_categories(ParquetTables(spark, data_dir)["products"])


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily order line counts per category."""
    return demand.forecast_lines(ParquetTables(spark, data_dir), start)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(ParquetTables(spark, data_dir))


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of categories bought in the same order, with their lift."""
    tables = ParquetTables(spark, data_dir)
    return baskets.find_frequent_itemsets(
        baskets.build_category_baskets(tables["order_items"], tables["products"])
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each buyer has not yet bought, based on similar buyers' purchases."""
    return recommendations.recommend(
        recommendations.purchases(ParquetTables(spark, data_dir))
    )
