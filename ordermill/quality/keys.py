"""Key uniqueness, relationship cardinality and join fan-out checks based on per-key row counts.

The source tables are never joined row by row, so keys that would cause a join explosion add no extra cost.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import any_of, named, coalesce_zero, percent
from ordermill.operators.joins import count_by_key_per_table
from ordermill.operators.reshape import unpivot_measures, union_all
from ordermill.quality.profiles import normalize_floats
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import Relationship


def _rows_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return (
        normalize_floats(df)
        .groupBy(*map(named, key_columns))
        .agg(F.count("*").alias("_rows"))
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce_zero(F.sum(value))


def check_keys(tables: Tables, keys_by_table: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count each table's duplicate-key rows, excluding first occurrences, and rows with a null in any key column."""

    def check_key(name: str, key_columns: Sequence[str]) -> DataFrame:
        duplicate_count = _sum_or_zero(F.col("_rows") - 1)
        null_count = _sum_or_zero(
            F.when(
                any_of(named(column).isNull() for column in key_columns), F.col("_rows")
            )
        )
        return _rows_per_key(tables[name], key_columns).agg(
            F.lit(name).alias("table_name"),
            F.lit(", ".join(key_columns)).alias("key_columns"),
            (duplicate_count + null_count == 0).alias("is_unique"),
            duplicate_count.alias("duplicate_key_rows"),
            null_count.alias("null_key_rows"),
        )

    return union_all(
        check_key(name, key_columns) for name, key_columns in keys_by_table.items()
    )


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Return the count and percentage of exact duplicate rows per table, excluding first occurrences."""
    counts = union_all(
        _rows_per_key(df, df.columns).agg(
            F.lit(name).alias("table_name"),
            _sum_or_zero(F.col("_rows")).alias("row_count"),
            _sum_or_zero(F.col("_rows") - 1).alias("exact_duplicate_rows"),
        )
        for name, df in tables.items()
    )
    return counts.withColumn(
        "exact_duplicate_pct", percent("exact_duplicate_rows", "row_count")
    )


def _aggregate_per_relationship(
    tables: Tables, relationships: Iterable[Relationship], **aggregations: Column
) -> DataFrame:
    """Apply ``aggregations`` to the per-key ``left`` and ``right`` row counts of each relationship."""
    return union_all(
        count_by_key_per_table(
            {"left": tables[rel.left_table], "right": tables[rel.right_table]},
            rel.key_column,
        ).agg(
            *(
                F.lit(value).alias(name)
                for name, value in {**rel._asdict(), **aggregations}.items()
            )
        )
        for rel in relationships
    )


def classify_cardinalities(
    tables: Tables, relationships: Iterable[Relationship]
) -> DataFrame:
    """Classify each relationship as 1:1, 1:N, N:1 or N:M, using only the keys present in both tables."""
    left_count = F.col("left")
    right_count = F.col("right")
    is_shared = (left_count > 0) & (right_count > 0)
    left_duplicate_keys = F.count_if(is_shared & (left_count > 1))
    right_duplicate_keys = F.count_if(is_shared & (right_count > 1))
    cardinality = (
        F.when((left_duplicate_keys > 0) & (right_duplicate_keys > 0), "N:M")
        .when(left_duplicate_keys > 0, "N:1")
        .when(right_duplicate_keys > 0, "1:N")
        .otherwise("1:1")
    )
    return _aggregate_per_relationship(
        tables,
        relationships,
        shared_keys=F.count_if(is_shared),
        cardinality=cardinality,
        left_keys_with_duplicates=left_duplicate_keys,
        right_keys_with_duplicates=right_duplicate_keys,
    )


def preview_joins(tables: Tables, lookups: Iterable[Relationship]) -> DataFrame:
    """Report whether each planned left join preserves the grain, with its unmatched and output row counts."""
    left_count = F.col("left")
    right_count = F.col("right")
    left_duplicate_keys = F.count_if(left_count > 1)
    right_duplicate_keys = F.count_if(right_count > 1)
    return _aggregate_per_relationship(
        tables,
        lookups,
        left_repeated_keys=left_duplicate_keys,
        right_repeated_keys=right_duplicate_keys,
        many_to_one_ok=right_duplicate_keys == 0,
        one_to_one_ok=left_duplicate_keys + right_duplicate_keys == 0,
        left_rows=_sum_or_zero(left_count),
        unmatched_left_rows=_sum_or_zero(F.when(right_count == 0, left_count)),
        joined_rows=_sum_or_zero(left_count * F.greatest(right_count, F.lit(1))),
    )


def payment_fanout(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the total and extra rows per order that a direct join of lines to payments would produce."""
    joined_rows = F.col("item_rows") * F.col("payment_rows")
    extra_rows = F.greatest(joined_rows - F.col("item_rows"), F.lit(0))
    counts = count_by_key_per_table(
        {"item_rows": items, "payment_rows": payments}, "order_id"
    )
    return counts.withColumns(
        {"cartesian_rows": joined_rows, "duplication_introduced": extra_rows}
    )


def fanout_summary(fanout: DataFrame) -> DataFrame:
    """Sum the payment fan-out over orders with both multiple lines and multiple payments."""
    return fanout.filter((F.col("item_rows") > 1) & (F.col("payment_rows") > 1)).agg(
        F.count("*").alias("orders"),
        _sum_or_zero(F.col("duplication_introduced")).alias("surplus_rows"),
        _sum_or_zero(F.col("cartesian_rows")).alias("resulting_rows"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, without shuffling other values.

    A Misra-Gries summary yields at most 2 / ``min_share`` candidates per column, with no false negatives.
    A second scan counts the candidates exactly and removes false positives.
    """
    candidates = union_all(
        df.select(named(column).cast("string").alias("value"))
        .dropna()
        .freqItems(["value"], min_share / 2)
        .select(
            F.lit(column).alias("measure"), F.explode("value_freqItems").alias("value")
        )
        for column in columns
    ).withColumn("key_value", F.col("value"))
    # Group non-candidate values under a null key so they still count towards the column total.
    return (
        unpivot_measures(
            df, {column: named(column).cast("string") for column in columns}
        )
        .join(F.broadcast(candidates), ["measure", "value"], "left")
        .groupBy(F.col("measure").alias("column_name"), "key_value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn(
            "column_rows",
            F.sum("rows_estimate").over(Window.partitionBy("column_name")),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("rows_estimate") / F.col("column_rows") >= min_share)
        )
    )
