"""Fact tables: sales at order line grain, fulfilment at order grain and payments at payment grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import GrainError
from ordermill.functions.times import date_key, days_between
from ordermill.functions.values import coalesce_zero, ratio
from ordermill.operators.joins import join_one_to_one, lookup
from ordermill.operators.skew import hot_key_conditions
from ordermill.plans.orders import (
    items_by_order,
    parse_order_times,
    payments_by_order,
    reviews_by_order,
    with_delivery_metrics,
)
from ordermill.session import shuffle_partitions, run_concurrently
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import (
    APPROVAL,
    COLUMNS,
    DELIVERY,
    HANDOVER,
    ORDER_TIMES,
    PURCHASE,
)
from ordermill.warehouse.model import FACT_SALES

MILESTONES = dict(
    zip(
        ("purchase", "approval", "carrier", "delivery", "estimated_delivery"),
        ORDER_TIMES,
    )
)
STAGES = {
    "approval": (PURCHASE, APPROVAL),
    "handling": (APPROVAL, HANDOVER),
    "transit": (HANDOVER, DELIVERY),
}
ORDER_TABLES = ("order_items", "shop_orders", "order_payments", "order_reviews")


def with_order_measures(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the sales fact's order-level delivery, payment and review measures to orders or order lines.

    Each right side has one row per order, so the joins do not fan out and all four inputs share one partitioning.
    ``df`` must not contain hot order keys. Delivery metrics are derived after the shuffle.
    """
    joined = (
        df.join(
            parse_order_times(tables["shop_orders"]).withColumn("_known", F.lit(True)),
            "order_id",
            "left",
        )
        .join(payments_by_order(tables["order_payments"]), "order_id", "left")
        .join(reviews_by_order(tables["order_reviews"]), "order_id", "left")
    )
    return (
        with_delivery_metrics(joined)
        .withColumn("is_late", F.when(F.col("_known"), F.col("is_late")))
        .drop("_known")
    )


def sales_fact(tables: Tables) -> DataFrame:
    """Build one sales row per ``order_items`` row, including duplicates and orphans, before warehouse rules apply.

    Order lines, by far the largest input, are counted and joined in a single shuffle on ``order_id``. To avoid skew,
    lines with hot keys are repartitioned evenly and broadcast-joined instead. There are fewer hot keys than tasks.
    """
    items = tables["order_items"]
    (is_hot,) = hot_key_conditions(items, "order_id")
    item_count = F.when(
        F.isnotnull("order_id"), F.count("*").over(Window.partitionBy("order_id"))
    )
    non_hot_items = items if is_hot is None else items.filter(~is_hot)
    lines = with_order_measures(
        non_hot_items.withColumn("item_count", item_count), tables
    )
    if is_hot is not None:
        hot_key_tables = {name: tables[name].filter(is_hot) for name in ORDER_TABLES}
        hot_items = hot_key_tables["order_items"].repartition(
            shuffle_partitions(items.sparkSession)
        )
        lines = lines.unionByName(
            lookup(
                hot_items,
                F.broadcast(_build_order_measures(hot_key_tables)),
                "order_id",
            )
        )
    amounts = {"sales_value": F.col("price"), "freight_total": F.col("freight_value")}
    return lines.withColumns(amounts).select(*FACT_SALES.columns)


def _build_order_measures(tables: Tables) -> DataFrame:
    return with_order_measures(
        tables["order_items"].groupBy("order_id").agg(F.count("*").alias("item_count")),
        tables,
    )


def validate_planned_grain(tables: Tables) -> None:
    """Raise ``GrainError`` unless ``sales_fact`` would have one row per line, without running the line-level join.

    Each row on the order side of that join matches ``item_count`` lines, so their sum is the output row count.
    """
    planned_count = _build_order_measures(tables).agg(
        coalesce_zero(F.sum("item_count"))
    )
    (fact_row_count,), item_row_count = run_concurrently(
        planned_count.sparkSession, planned_count.first, tables["order_items"].count
    )
    validate_grain_counts(fact_row_count, item_row_count)


def validate_grain(fact: DataFrame, items: DataFrame) -> int:
    """Return the order line count, raising ``GrainError`` if the fact table's row count differs."""
    fact_row_count, item_row_count = run_concurrently(
        fact.sparkSession, fact.count, items.count
    )
    validate_grain_counts(fact_row_count, item_row_count)
    return item_row_count


def validate_grain_counts(fact_row_count: int, item_row_count: int) -> None:
    """Run the ``validate_grain`` check on precomputed row counts."""
    if fact_row_count != item_row_count:
        raise GrainError(
            f"fact_sales has {fact_row_count} rows, but order_items has {item_row_count}"
        )


def build_fulfilment_fact(tables: Tables) -> DataFrame:
    """Build one row per order with five milestone date keys, stage durations in days, item count and review score.

    Out-of-order timestamps produce negative durations. Fails on duplicate order IDs.
    """
    item_counts = items_by_order(tables["order_items"].dropna(subset="order_id"))
    order_metrics = item_counts.join(
        reviews_by_order(tables["order_reviews"]), "order_id", "full"
    )
    orders = parse_order_times(tables["shop_orders"])
    return join_one_to_one(
        orders, order_metrics, "order_id", "shop_orders", "the order figures"
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        *(
            date_key(column).alias(f"{name}_date_key")
            for name, column in MILESTONES.items()
        ),
        *(
            days_between(*columns).alias(f"{name}_days")
            for name, columns in STAGES.items()
        ),
        coalesce_zero("real_item_count").alias("item_count"),
        "review_score_average",
    )


def build_payment_fact(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate payments and add the occurrence count, customer, purchase date key and share of the order total."""
    columns = list(COLUMNS["order_payments"])
    distinct_payments = payments.groupBy(*columns).agg(F.count("*").alias("copies"))
    order_totals = (
        distinct_payments.groupBy("order_id")
        .agg(F.sum("payment_value").alias("order_total"))
        .join(with_delivery_metrics(orders), "order_id", "left")
    )
    return lookup(distinct_payments, order_totals, "order_id").select(
        *columns,
        "copies",
        "customer_id",
        "purchase_date_key",
        ratio("payment_value", "order_total").alias("order_share"),
    )
