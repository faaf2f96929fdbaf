"""Run the data quality and business reports on Parquet exports, writing to ``location`` or to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.studies import run_business_reports, run_quality_reports
from ordermill.sources.parquet import ParquetTables
from ordermill.sources.schemas import SNAPSHOT_TABLES, STAR_SOURCES
from ordermill.storage import location_or_scratch


def data_quality_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save every profiling and quality report, and return a scorecard per table."""
    return run_quality_reports(
        ParquetTables(spark, data_dir, SNAPSHOT_TABLES, keep_extra=True),
        location_or_scratch(spark, location),
    )


def business_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save every sales, freight, delivery and satisfaction report, and return the summary KPIs."""
    return run_business_reports(
        ParquetTables(spark, data_dir, STAR_SOURCES),
        location_or_scratch(spark, location),
    )
