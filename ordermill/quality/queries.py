"""Data-quality queries over the nine snapshot tables in a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.quality import anomalies, keys, profiles
from ordermill.sources.parquet import ParquetTables, Tables
from ordermill.sources.schemas import (
    DECLARED_KEYS,
    LINE_AMOUNTS,
    LOOKUPS,
    RELATIONSHIPS,
    SNAPSHOT_TABLES,
)


def _load_snapshot(spark: SparkSession, data_dir: str) -> Tables:
    return ParquetTables(spark, data_dir, SNAPSHOT_TABLES, keep_extra=True)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of every column."""
    return profiles.column_profile(_load_snapshot(spark, data_dir))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count, for tables too large to profile exactly."""
    return profiles.approx_column_profile(_load_snapshot(spark, data_dir))


def profile_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logical size of every column, every table and the whole snapshot."""
    return profiles.size_profile(_load_snapshot(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that contain nulls and a recommended action, ranked by table, then null count descending."""
    return profiles.columns_with_nulls(
        profiles.null_profile(_load_snapshot(spark, data_dir))
    )


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's declared key for duplicates and nulls."""
    return keys.check_keys(_load_snapshot(spark, data_dir), DECLARED_KEYS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    return keys.count_duplicate_rows(_load_snapshot(spark, data_dir))


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed cardinality of each declared relationship."""
    return keys.classify_cardinalities(_load_snapshot(spark, data_dir), RELATIONSHIPS)


def join_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lookup join preserves the grain and how many rows it would return."""
    return keys.preview_joins(_load_snapshot(spark, data_dir), LOOKUPS)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-order fan-out of a direct join of order lines to payments."""
    tables = _load_snapshot(spark, data_dir)
    return keys.payment_fanout(tables["order_items"], tables["order_payments"])


def join_fanout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the join fan-out over orders with both multiple lines and multiple payments."""
    return keys.fanout_summary(join_fanout(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, product and seller IDs that account for at least 1% of order lines and would skew a join."""
    return keys.find_hot_keys(
        _load_snapshot(spark, data_dir)["order_items"],
        ["order_id", "product_id", "seller_id"],
    )


def date_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose purchase, approval, carrier handover or delivery timestamps are out of sequence."""
    return anomalies.time_order_violations(
        _load_snapshot(spark, data_dir)["shop_orders"]
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for price and freight."""
    return anomalies.profile_outliers(
        _load_snapshot(spark, data_dir)["order_items"], LINE_AMOUNTS
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences and outlier counts for price and freight using approximate quartiles."""
    report = anomalies.approx_profile_outliers(
        _load_snapshot(spark, data_dir)["order_items"], LINE_AMOUNTS
    )
    return report.withColumns(
        {
            fence: F.col(fence).cast("decimal(18,3)")
            for fence in ("lower_fence", "upper_fence")
        }
    )
