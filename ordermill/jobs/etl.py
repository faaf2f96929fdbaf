"""Load the marketplace's CSV exports into a star schema, in one job or as separate transform and load steps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.values import MONEY_TOTAL_TYPE, money_sum_or_zero
from ordermill.operators.reshape import union_all
from ordermill.plans.facts import validate_planned_grain
from ordermill.plans.star import build_star, with_surrogate_keys
from ordermill.quality.profiles import null_cells
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources import csv
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import STAR_SOURCES
from ordermill.storage import Scratch
from ordermill.warehouse.catalog import Warehouse
from ordermill.warehouse.loading import LoadReport, load_star
from ordermill.warehouse.model import FACT_SALES, TABLES


def run_etl(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    namespace: str = "analytics",
    file_names: Mapping[str, str] | None = None,
) -> LoadReport:
    """Build the star schema from the CSV exports and load it, quarantining rows that fail validation.

    Safe to rerun after a failure or with a larger extract: only new keys are inserted.
    """
    with Scratch(spark, compact=True) as scratch:
        tables = csv.land_sources(scratch, source_dir, STAR_SOURCES, file_names)
        warehouse = Warehouse(spark, warehouse_dir, namespace)
        return load_star(
            warehouse,
            build_star(tables),
            all_or_nothing=False,
            lines=tables["order_items"],
        )


def transform(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    mode: str = "errorifexists",
    file_names: Mapping[str, str] | None = None,
) -> None:
    """Build the star schema from the CSV exports and write its five tables as CSV, without rejecting any rows.

    Nothing is written unless the join keys are unique and the fact grain is valid. ``mode`` is Spark's save mode;
    pass 'overwrite' to replace the outputs of an earlier run.
    """
    with Scratch(spark, compact=True) as scratch:
        tables = csv.land_sources(scratch, source_dir, STAR_SOURCES, file_names)
        star, _ = run_concurrently(
            spark,
            lambda: with_surrogate_keys(build_star(tables)),
            lambda: validate_planned_grain(tables),
        )
        csv.write_tables(star, output_dir, mode)


def read_processed(spark: SparkSession, processed_dir: str) -> Tables:
    """Read the five outputs of ``transform`` with string columns, failing on a missing file or column."""
    paths = csv.locate_files(spark, processed_dir, TABLES)
    return map_concurrently(
        spark,
        TABLES,
        lambda name: csv.read_text(
            spark, paths[name], list(TABLES[name].columns), with_file_order=True
        ),
    )


def load_processed(
    spark: SparkSession,
    processed_dir: str,
    warehouse_dir: str,
    namespace: str = "analytics",
) -> LoadReport:
    """Load the outputs of ``transform`` all or nothing: any invalid row raises ``LoadRefusedError``."""
    return load_star(
        Warehouse(spark, warehouse_dir, namespace), read_processed(spark, processed_dir)
    )


def describe_processed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the processed files and return control totals: rows, columns, distinct keys, nulls and sales."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        table = TABLES[name]
        key_columns = [table.surrogate_key] if table.surrogate_key else table.key
        sales = (
            money_sum_or_zero(F.col("price").try_cast(MONEY_TOTAL_TYPE))
            if table is FACT_SALES
            else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_distinct(F.struct(*key_columns)).alias("distinct_keys"),
            null_cells(df).alias("null_cells"),
            sales.cast(MONEY_TOTAL_TYPE).alias("sales_value"),
        )

    processed = read_processed(spark, processed_dir)
    return union_all(
        summarize_table(name, df.drop(csv.FILE_ORDER)) for name, df in processed.items()
    )
