"""Order-level transformations: timestamp parsing, delivery metrics and item, payment and review aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import date_key, days_between, is_after, parse_time
from ordermill.functions.values import exact_mean, money_sum_or_zero
from ordermill.sources.schemas import DELIVERY, ESTIMATE, ORDER_TIMES, PURCHASE


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse any string-typed ``ORDER_TIMES`` columns as timestamps. Invalid values become null."""
    string_columns = [
        name
        for name, data_type in orders.dtypes
        if name in ORDER_TIMES and data_type == "string"
    ]
    return orders.withColumns({name: parse_time(name) for name in string_columns})


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Parse order timestamps and add date keys, actual and estimated delivery days, and the late flag."""
    return parse_order_times(orders).withColumns(
        {
            "purchase_date_key": date_key(PURCHASE),
            "estimated_delivery_date_key": date_key(ESTIMATE),
            "delivery_days": days_between(PURCHASE, DELIVERY),
            "estimated_days": days_between(PURCHASE, ESTIMATE),
            "is_late": is_after(DELIVERY, ESTIMATE),
        }
    )


def filter_valid_purchase_time(orders: DataFrame) -> DataFrame:
    """Return orders with a valid purchase timestamp."""
    return parse_order_times(orders).dropna(subset=PURCHASE)


def filter_comparable_deliveries(orders: DataFrame) -> DataFrame:
    """Add delivery metrics and keep orders with valid purchase, delivery and estimated delivery timestamps."""
    return with_delivery_metrics(orders).dropna(subset=[PURCHASE, DELIVERY, ESTIMATE])


def items_by_order(items: DataFrame) -> DataFrame:
    """Return the item row count and maximum line number per order. The line number is not a quantity."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("real_item_count"),
        F.max("order_item_id").alias("max_line_number"),
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the payment total, payment count, maximum instalment count and sorted payment types per order."""
    payment_types = F.sort_array(F.collect_set("payment_type"))
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            money_sum_or_zero("payment_value").alias("payment_value_total"),
            F.count("payment_sequential").alias("payment_count"),
            F.max("payment_installments").alias("payment_installments_max"),
            F.when(F.size(payment_types) > 0, F.array_join(payment_types, "|")).alias(
                "payment_types"
            ),
        )
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return the mean score over all review rows and the distinct review count per order."""
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            exact_mean("review_score").alias("review_score_average"),
            F.count_distinct("review_id").alias("review_count"),
        )
    )


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_score_average`` to a DataFrame with one row per order."""
    return orders.join(
        reviews_by_order(reviews).drop("review_count"), "order_id", "left"
    )
