"""Anomaly checks for out-of-order timestamps and outliers."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.values import named, percent
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.reshape import constant_rows, unpivot_measures, summary_rows
from ordermill.plans.orders import parse_order_times
from ordermill.sources.schemas import APPROVAL, DELIVERY, HANDOVER, PURCHASE

# Maps each check name to a pair of timestamp columns in their expected (earlier, later) order.
TIME_ORDER_CHECKS = {
    "purchase_after_approved": (PURCHASE, APPROVAL),
    "carrier_after_customer": (HANDOVER, DELIVERY),
    "purchase_after_carrier": (PURCHASE, HANDOVER),
}

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = Decimal("1.5")
FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")


def time_order_violations(orders: DataFrame) -> DataFrame:
    """For each check, count the orders that have both timestamps and those whose timestamps are out of sequence."""
    return summary_rows(
        parse_order_times(orders),
        (
            {
                "check_name": name,
                "rows_compared": F.count("*"),
                "rows_comparable": F.count(F.col(earlier) > F.col(later)),
                "violations": F.count_if(F.col(earlier) > F.col(later)),
            }
            for name, (earlier, later) in TIME_ORDER_CHECKS.items()
        ),
    )


def profile_outliers(
    df: DataFrame, columns: Sequence[str], bucket_width: float = 100
) -> DataFrame:
    """Return each column's exact quartiles, Tukey fences (1.5 * IQR) and count of values strictly outside the fences."""
    values = unpivot_measures(df, {column: named(column) for column in columns})
    counts = _count_outliers(
        values,
        exact_quantiles(values, "measure", "value", QUARTILES, bucket_width),
        columns,
    )
    return counts.select(
        "column_name",
        *(F.col(column).cast("double") for column in FENCE_COLUMNS),
        "outlier_count",
        percent("outlier_count", "value_count").alias("outlier_pct"),
    )


def approx_profile_outliers(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Profile outliers using approximate quartiles (relative rank error at most 1 / ``accuracy``) and exact counts."""
    values = unpivot_measures(df, {column: named(column) for column in columns})
    percentiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartiles = values.groupBy("measure").agg(
        *(percentiles[index].alias(name) for index, name in enumerate(QUARTILES))
    )
    counts = _count_outliers(values, quartiles, columns)
    return counts.select("column_name", "value_count", *FENCE_COLUMNS, "outlier_count")


def _count_outliers(
    values: DataFrame, quartiles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    fences_per_column = quartiles.select(
        "measure",
        q1,
        q3,
        (q1 - fence_offset).alias("lower_fence"),
        (q3 + fence_offset).alias("upper_fence"),
    )
    is_within_fences = F.col("value").between(
        F.col("lower_fence"), F.col("upper_fence")
    )
    counts = (
        values.join(F.broadcast(fences_per_column), "measure")
        .groupBy(F.col("measure").alias("column_name"))
        .agg(
            *(F.first(column).alias(column) for column in FENCE_COLUMNS),
            F.count("*").alias("value_count"),
            F.count_if(~is_within_fences).alias("outlier_count"),
        )
    )
    all_columns = constant_rows(
        values.sparkSession, ({"column_name": column} for column in columns)
    )
    return all_columns.join(counts, "column_name", "left").fillna(
        {"value_count": 0, "outlier_count": 0}
    )
