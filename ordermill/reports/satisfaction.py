"""Review score breakdowns and seller scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import days_between, is_after, parse_time
from ordermill.functions.values import MONEY_TOTAL_TYPE, coalesce_zero, percent
from ordermill.operators.joins import lookup
from ordermill.plans.lines import deduplicate_lines
from ordermill.plans.orders import (
    items_by_order,
    parse_order_times,
    reviews_by_order,
    with_review_score,
)
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import DELIVERY, ESTIMATE, HANDOVER


def score_by_basket_size(
    items: DataFrame, reviews: DataFrame, min_orders: int = 20
) -> DataFrame:
    """Compute the mean order review score for each basket size with at least ``min_orders`` orders."""
    return (
        with_review_score(items_by_order(items), reviews)
        .groupBy("real_item_count")
        .agg(
            F.count("*").alias("orders"),
            F.avg("review_score_average").alias("average_review_score"),
        )
        .filter(F.col("orders") >= min_orders)
    )


def score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean order review score by days past the estimate, rounded up.

    ``days_late`` is negative for early deliveries, and null if the order is undelivered or has no estimate.
    """
    return (
        with_review_score(parse_order_times(orders), reviews)
        .groupBy(
            F.ceil(days_between(ESTIMATE, DELIVERY)).cast("int").alias("days_late")
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("review_score_average").alias("reviewed_orders"),
            F.avg("review_score_average").alias("average_review_score"),
        )
    )


def seller_scores(tables: Tables) -> DataFrame:
    """Summarize sales, missed handover deadlines, late deliveries and review scores for every seller.

    Lateness and review scores are order-level, so lines are first aggregated to one row per seller and order.
    """
    orders = parse_order_times(tables["shop_orders"]).select(
        "order_id", HANDOVER, (F.col(DELIVERY) > F.col(ESTIMATE)).alias("late")
    )
    order_metrics = orders.join(
        reviews_by_order(tables["order_reviews"]), "order_id", "full"
    )
    lines = deduplicate_lines(
        tables["order_items"], "seller_id", "shipping_limit_date", "price"
    )
    per_seller = (
        lookup(lines, order_metrics, "order_id")
        .groupBy("seller_id", "order_id", "late", "review_score_average")
        .agg(
            F.count("*").alias("lines"),
            F.sum("price").alias("sales"),
            F.count_if(is_after(HANDOVER, parse_time("shipping_limit_date"))).alias(
                "late_handovers"
            ),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("item_lines"),
            F.count("*").alias("orders"),
            F.sum("sales").alias("sales_value"),
            F.sum("late_handovers").alias("late_handover_lines"),
            F.count("late").alias("delivered_orders"),
            percent(F.count_if("late"), F.count("late")).alias("late_pct"),
            F.avg("review_score_average").alias("average_review_score"),
        )
    )
    return (
        tables["sellers"]
        .select("seller_id")
        .join(per_seller, "seller_id", "left")
        .fillna(0, ["item_lines", "orders", "late_handover_lines", "delivered_orders"])
        .withColumn("sales_value", coalesce_zero("sales_value").cast(MONEY_TOTAL_TYPE))
    )
