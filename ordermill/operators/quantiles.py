"""Exact quantiles for groups of any size."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import any_of
from ordermill.operators.joins import JoinKeys, normalize_keys, lookup


def exact_quantiles(
    df: DataFrame,
    by: JoinKeys,
    value_column: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Return one row per group that has values, with ``value_count`` and a column for each named quantile.

    Quantile p is the value at 0-based position p * (n - 1), interpolated linearly. It is an exact decimal for
    integer and decimal values and a double for doubles.

    Spark's ``percentile`` holds a whole group in one task's memory. This instead counts values in bins of
    ``bin_width``, uses the cumulative counts to find the bins containing the target ranks, and sorts only those
    bins. A task therefore processes one group's bin counts or one bin's distinct values, never the group's rows.
    The width doesn't affect the result; roughly sqrt(range * resolution) balances the two workloads.
    """
    keys = normalize_keys(by)
    counts = (
        df.dropna(subset=value_column)
        .groupBy(*keys, F.col(value_column).alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_cell", F.floor(F.col("_value") / float(bin_width)))
    )
    positions = {
        name: F.lit(Decimal(str(p))) * (F.col("value_count") - 1)
        for name, p in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    target_bins = (
        counts.groupBy(*keys, "_cell")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_first_rank", _preceding_row_count(keys, "_cell"))
        .withColumn("value_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .filter(any_of(map(_contains_rank, ranks)))
        .drop("_rows")
    )
    candidates = lookup(
        counts, target_bins, [*keys, "_cell"], "inner", match_nulls=True
    ).withColumn(
        "_first_rank",
        F.col("_first_rank") + _preceding_row_count([*keys, "_cell"], "_value"),
    )
    return candidates.groupBy(*keys, "value_count").agg(
        *(_interpolate(position).alias(name) for name, position in positions.items())
    )


def _preceding_row_count(keys: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_rows").over(window) - F.col("_rows")


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("_first_rank")).between(0, F.col("_rows") - 1)


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_value")))
    weight = position % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
