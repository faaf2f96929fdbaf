"""Tests that sketch-based estimates stay within their stated error bounds."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.definitions import SqlDefinitions
from ordermill.quality import keys, profiles
from ordermill.queries import QUERIES
from tests.samples import collect_sorted_rows
from tests.sql_comparison import run_sql, get_sorted_rows

parametrize_datasets = pytest.mark.parametrize("data", ["medium", "awkward", "empty"])


def get_exact_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL definition and return its sorted rows."""
    return get_sorted_rows(run_sql(SqlDefinitions()[name], data_dir))


def is_within_rank_error(
    estimate, sorted_values: list, p: float, rank_error: float
) -> bool:
    """Return whether an estimate of quantile ``p`` has a relative rank error within ``rank_error``."""
    n = len(sorted_values)
    min_rank = max(math.floor((p - rank_error) * n), 1)
    max_rank = min(math.ceil((p + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@parametrize_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, data_dirs, data):
    data_dir = data_dirs[data]
    assert collect_sorted_rows(QUERIES["approx_profile_distinct"](spark, data_dir)) == [
        (table, column, row_count, null_count, pytest.approx(distinct_count, rel=0.05))
        for table, column, _, row_count, null_count, _, distinct_count in get_exact_rows(
            "profile_columns", data_dir
        )
    ]


def test_approx_distinct_count_when_cardinality_exceeds_sketch_size(spark):
    numbers_df = spark.range(600_000).select(
        (F.col("id") % 400_000).cast("string").alias("value")
    )
    assert profiles.approx_column_profile({"numbers": numbers_df}).first()[
        "unique_estimate"
    ] == pytest.approx(4e5, rel=0.03)


@parametrize_datasets
def test_order_counts_from_daily_sketches_are_within_tolerance(spark, data_dirs, data):
    data_dir = data_dirs[data]
    assert collect_sorted_rows(QUERIES["approx_orders_rollup"](spark, data_dir)) == [
        (*group, pytest.approx(count, rel=0.05, abs=2))
        for *group, count in get_exact_rows("exact_orders_rollup", data_dir)
    ]


@parametrize_datasets
def test_delivery_quantiles_are_within_rank_error(spark, data_dirs, data):
    data_dir = data_dirs[data]
    days = {
        (region, month): values
        for region, month, values in get_exact_rows("sorted_delivery_days", data_dir)
    }
    estimates = collect_sorted_rows(
        QUERIES["approx_delivery_quantiles"](spark, data_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*group, len(values)) for group, values in days.items()
    ]
    for region, month, _, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        assert all(
            is_within_rank_error(value, days[region, month], p, 0.005)
            for value, p in zip(quantiles, (0.5, 0.9, 0.99))
        )


@parametrize_datasets
def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, data_dirs, data):
    data_dir = data_dirs[data]
    amounts = get_exact_rows("line_amounts", data_dir)
    report = collect_sorted_rows(QUERIES["approx_iqr_outliers"](spark, data_dir))
    assert [row[0] for row in report] == ["freight_value", "price"]
    for column, value_count, q1, q3, lower, upper, outlier_count in report:
        values = [amount for name, amount, _ in amounts if name == column]
        assert (value_count, outlier_count) == (
            len(values),
            sum(not lower <= value <= upper for value in values),
        )
        if values:
            assert is_within_rank_error(
                q1, values, 0.25, 0.001
            ) and is_within_rank_error(q3, values, 0.75, 0.001)
            assert q1 - lower == upper - q3 == (q3 - q1) * Decimal("1.5")
        else:
            assert [q1, q3, lower, upper] == [None] * 4


def test_finds_hot_key_in_mostly_null_high_cardinality_column(spark):
    row_id = F.col("id")
    key = F.when(row_id % 5_000 == 0, "hot").when(
        row_id % 50 == 0, row_id.cast("string")
    )
    df = spark.range(500_000, numPartitions=5).select(key.alias("key"))
    assert collect_sorted_rows(keys.find_hot_keys(df, ["key"])) == [
        ("key", "hot", 100, 10_000)
    ]
