"""Queries over the uploaded CSV files in a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import uploads
from ordermill.sources.parquet import ParquetTables
from ordermill.storage import location_or_scratch, save_table


def csv_conform_columns(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate each upload's format and columns, and quarantine rejected files with the rejection reason."""
    results_df = uploads.validate_and_quarantine_files(
        ParquetTables(spark, data_dir)["csv_files"],
        location_or_scratch(spark, location),
    )
    return results_df.drop("received_at", "content")


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the valid review uploads, preserving their free text."""
    return uploads.review_records(ParquetTables(spark, data_dir)["csv_files"])


def csv_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records from the valid product uploads to warehouse types, listing the columns that fail to parse."""
    return uploads.typed_records(
        ParquetTables(spark, data_dir)["csv_files"], "products"
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's column types from the uploads."""
    return uploads.infer_types(ParquetTables(spark, data_dir)["csv_files"])


def export_profile(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Profile nulls, distinct values and duplicates for every uploaded column, and save a list of malformed files."""
    files_df = ParquetTables(spark, data_dir)["csv_files"]
    save_table(uploads.malformed_files(files_df), location_or_scratch(spark, location))
    return uploads.profile_exports(files_df)
