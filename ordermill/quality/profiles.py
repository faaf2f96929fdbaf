"""Column profiling: data types, null counts, distinct counts and size. NaN is treated as null throughout."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import (
    any_of,
    named,
    nan_to_null,
    coalesce_zero,
    percent,
)
from ordermill.operators.reshape import (
    constant_rows,
    explode_records,
    summary_rows,
    union_all,
)
from ordermill.sources.parquet import Tables, get_session

BYTES_PER_MIB = 1024 * 1024

# Logical bytes per value. Strings (UTF-8) and binary use their byte length; other types default to 8.
FIXED_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}

# Columns whose names contain one of these substrings are treated as keys or timestamps and must not be imputed.
KEY_OR_TIME_WORDS = ("id", "timestamp", "date")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def normalize_floats(df: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0 so that equal values have the same representation."""
    float_types = {
        name: data_type
        for name, data_type in df.dtypes
        if data_type in ("float", "double")
    }
    return df.withColumns(
        {
            name: (nan_to_null(named(name)) + 0).cast(float_types[name])
            for name in float_types
        }
    )


def _aggregate_per_column(
    tables: Tables, build_metrics: Callable[[Column, str], Mapping[str, object]]
) -> DataFrame:
    """Return one row per table and column with the aggregates from ``build_metrics``, scanning each table once."""
    return union_all(
        summary_rows(
            normalize_floats(df),
            (
                {
                    "table_name": name,
                    "column_name": column,
                    **build_metrics(named(column), data_type),
                }
                for column, data_type in df.dtypes
            ),
        )
        for name, df in tables.items()
    )


def _null_counts(column: Column) -> dict[str, Column]:
    return {"row_count": F.count("*"), "null_count": F.count("*") - F.count(column)}


def null_profile(tables: Tables) -> DataFrame:
    """Return each column's data type, null count and null percentage."""
    counts = _aggregate_per_column(
        tables, lambda column, data_type: {"dtype": data_type, **_null_counts(column)}
    )
    return counts.withColumn("null_pct", percent("null_count", "row_count"))


def column_profile(tables: Tables) -> DataFrame:
    """Return the null profile with each column's exact distinct count, counting null as a value.

    All tables share one shuffle on (column, value). Partial aggregation prevents skew from frequent values.
    """
    columns = [
        (name, column, data_type)
        for name, df in tables.items()
        for column, data_type in df.dtypes
    ]
    unpivoted = union_all(
        normalize_floats(df).select(
            explode_records(
                {"slot": column_index, "value": named(column).cast("string")}
                for column_index, (source_table, column, _) in enumerate(columns)
                if source_table == name
            )
        )
        for name, df in tables.items()
    )
    counts = (
        unpivoted.groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("*").alias("unique_count"),
        )
    )
    column_metadata = constant_rows(
        get_session(tables),
        (
            {
                "slot": column_index,
                "table_name": name,
                "column_name": column,
                "dtype": data_type,
            }
            for column_index, (name, column, data_type) in enumerate(columns)
        ),
    )
    return (
        column_metadata.join(counts, "slot", "left")
        .fillna(0)
        .withColumn("null_pct", percent("null_count", "row_count"))
        .select(
            "table_name",
            "column_name",
            "dtype",
            "row_count",
            "null_count",
            "null_pct",
            "unique_count",
        )
    )


def approx_column_profile(tables: Tables) -> DataFrame:
    """Return exact row and null counts and a HyperLogLog distinct count estimate, without shuffling raw values."""

    def build_metrics(column: Column, data_type: str) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
        )
        has_null = (F.count("*") > F.count(column)).cast("bigint")
        return {
            **_null_counts(column),
            "unique_estimate": F.hll_sketch_estimate(sketch) + has_null,
        }

    return _aggregate_per_column(tables, build_metrics)


def size_profile(tables: Tables) -> DataFrame:
    """Return each column's logical size in bytes, independent of file format, with table and overall totals in MiB."""

    def build_metrics(column: Column, data_type: str) -> dict[str, Column]:
        if data_type in ("string", "binary"):
            return {"data_bytes": coalesce_zero(F.sum(F.octet_length(column)))}
        return {"data_bytes": F.count(column) * FIXED_WIDTHS.get(data_type, 8)}

    # These windows are cheap because the input has only one row per column.
    return _aggregate_per_column(tables, build_metrics).withColumns(
        {
            "table_mib": F.sum("data_bytes").over(Window.partitionBy("table_name"))
            / BYTES_PER_MIB,
            "total_mib": F.sum("data_bytes").over(Window.partitionBy()) / BYTES_PER_MIB,
        }
    )


def recommend_null_handling(column_name: Column, null_count: Column) -> Column:
    """Return 'keep' for columns without nulls, 'investigate' for key or timestamp columns, and 'impute' otherwise."""
    is_key_or_time = any_of(
        F.lower(column_name).contains(word) for word in KEY_OR_TIME_WORDS
    )
    return (
        F.when(null_count == 0, "keep")
        .when(is_key_or_time, "investigate")
        .otherwise("impute")
    )


def columns_with_nulls(profile: DataFrame) -> DataFrame:
    """Return profiled columns that contain nulls and a recommended action, ranked by table, then null count descending."""
    rank_window = Window.orderBy("table_name", F.desc("null_count"), "column_name")
    return profile.filter(F.col("null_count") > 0).select(
        "table_name",
        "column_name",
        "null_count",
        "null_pct",
        recommend_null_handling(F.col("column_name"), F.col("null_count")).alias(
            "suggested_decision"
        ),
        F.row_number().over(rank_window).alias("position"),
    )


def table_shapes(tables: Tables) -> DataFrame:
    """Return each table's row count, column count, null cell count and total string length in characters."""

    def compute_shape(name: str, df: DataFrame) -> DataFrame:
        string_columns = (
            named(column) for column, data_type in df.dtypes if data_type == "string"
        )
        return normalize_floats(df).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            null_cells(df).alias("null_cells"),
            sum(
                (coalesce_zero(F.sum(F.length(col))) for col in string_columns),
                F.lit(0).cast("bigint"),
            ).alias("text_chars"),
        )

    return union_all(compute_shape(name, df) for name, df in tables.items())


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns of ``df``."""
    return F.count("*") * len(df.columns) - sum(
        F.count(named(column)) for column in df.columns
    )
