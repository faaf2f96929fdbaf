"""Reports on delivery times, late deliveries, order backlogs and status transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import (
    SECONDS_PER_DAY,
    date_of,
    explode_date_range,
    seconds_to_days,
    truncate_to_month,
    parse_time,
    seconds_between,
)
from ordermill.functions.values import (
    exact_mean,
    all_not_null,
    coalesce_unknown,
    coalesce_zero,
    percent,
)
from ordermill.operators.histograms import compute_histograms
from ordermill.operators.joins import lookup
from ordermill.operators.numbering import with_position_in_group
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.reshape import unpivot_measures, union_all
from ordermill.operators.versions import last_per_key
from ordermill.plans.lines import customer_regions
from ordermill.plans.orders import parse_order_times, with_delivery_metrics
from ordermill.reports.distributions import BINS
from ordermill.sources.schemas import APPROVAL, DELIVERY, ESTIMATE, HANDOVER, PURCHASE
from ordermill.storage import Scratch, materialize

DURATION_CELL_SECONDS = 6 * 3_600

STEPS = {
    "purchased": PURCHASE,
    "approved": APPROVAL,
    "handed_over": HANDOVER,
    "delivered": DELIVERY,
    "due": ESTIMATE,
}
NEVER_OPEN_STATUSES = ("canceled", "unavailable")
STATUS_PAIR = ("from_status", "to_status")


def _comparable_seconds() -> dict[str, Column]:
    """Return the actual and estimated delivery durations in seconds, both null if either is missing.

    Uses nulls instead of a filter, which would parse the timestamps again.
    """
    has_both_timestamps = all_not_null(DELIVERY, ESTIMATE)
    return {
        "delivery_days": F.when(
            has_both_timestamps, seconds_between(PURCHASE, DELIVERY)
        ),
        "estimated_days": F.when(
            has_both_timestamps, seconds_between(PURCHASE, ESTIMATE)
        ),
    }


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Return one row with the mean and exact median of actual and estimated delivery days, and the late percentage."""
    orders = parse_order_times(orders)
    durations = _comparable_seconds()
    is_late = durations["delivery_days"] > durations["estimated_days"]
    means = {
        name: exact_mean(seconds.cast("decimal(18,0)"))
        for name, seconds in durations.items()
    }
    totals = orders.agg(
        F.count(is_late).alias("orders"),
        percent(F.count_if(is_late), F.count(is_late)).alias("late_pct"),
        *(seconds_to_days(mean).alias(f"mean_{name}") for name, mean in means.items()),
    )
    medians = exact_quantiles(
        unpivot_measures(orders, durations),
        "measure",
        "value",
        {"median": 0.5},
        DURATION_CELL_SECONDS,
    ).select(
        *(
            F.when(F.col("measure") == name, seconds_to_days("median")).alias(
                f"median_{name}"
            )
            for name in durations
        )
    )
    metrics = [
        "orders",
        *(
            f"{statistic}_{name}"
            for name in durations
            for statistic in ("mean", "median")
        ),
        "late_pct",
    ]
    return union_all([totals, medians]).agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )


def duration_density(orders: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute density histograms of actual and estimated delivery days, each binned over its own range."""
    counts = compute_histograms(
        parse_order_times(orders), _comparable_seconds(), bins, unit=SECONDS_PER_DAY
    )
    return counts.withColumnRenamed("value_count", "orders")


def regional_quantiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per customer region and purchase month.

    The relative rank error is at most 1 / ``accuracy``.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    percentiles = F.percentile_approx(
        "delivery_days", list(quantiles.values()), accuracy
    )
    delivered = with_delivery_metrics(orders).dropna(subset="delivery_days")
    return (
        lookup(delivered, customer_regions(customers), "customer_id")
        .groupBy(
            coalesce_unknown("customer_region").alias("customer_region"),
            truncate_to_month(PURCHASE).alias("month"),
        )
        .agg(
            F.count("*").alias("orders"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def order_flow(orders: DataFrame) -> DataFrame:
    """Count the orders reaching each step per calendar day, and the open and overdue backlogs at end of day.

    An order enters and leaves each backlog at most once, so a backlog is a running total of entries minus exits.
    This needs one scan and one aggregation; the windows then run over at most one row per calendar day.
    """
    step_dates = {name: date_of(timestamp_col) for name, timestamp_col in STEPS.items()}
    never_open = F.coalesce(
        F.col("order_status").isin(*NEVER_OPEN_STATUSES), F.lit(False)
    )
    open_from = F.when(~never_open, step_dates["purchased"])
    overdue_from = F.when(
        open_from.isNotNull() & step_dates["due"].isNotNull(),
        F.greatest(open_from, step_dates["due"]),
    )
    backlogs = {"open_orders": open_from, "overdue_orders": overdue_from}

    events = dict(step_dates)
    for backlog, start in backlogs.items():
        enters_backlog = start.isNotNull() & (
            step_dates["delivered"].isNull() | (step_dates["delivered"] > start)
        )
        events[f"{backlog}_in"] = F.when(enters_backlog, start)
        events[f"{backlog}_out"] = F.when(enters_backlog, step_dates["delivered"])

    date_window = Window.orderBy("event_date")
    daily_counts = (
        unpivot_measures(parse_order_times(orders), events)
        .groupBy(F.col("value").alias("event_date"))
        .agg(*(F.count_if(F.col("measure") == event).alias(event) for event in events))
        .withColumns(
            {
                name: F.sum(F.col(f"{name}_in") - F.col(f"{name}_out")).over(
                    date_window
                )
                for name in backlogs
            }
        )
        .withColumn(
            "quiet_until",
            F.coalesce(F.lead("event_date").over(date_window) - 1, "event_date"),
        )
    )
    is_event_date = F.col("date") == F.col("event_date")
    return daily_counts.withColumn(
        "date", explode_date_range("event_date", "quiet_until")
    ).select(
        "date",
        *(
            coalesce_zero(F.when(is_event_date, F.col(step))).alias(step)
            for step in step_dates
        ),
        *backlogs,
    )


def lateness_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the late order count and mean days past the estimate per purchase month and cause.

    The cause is 'carrier' if the order was handed over by the latest shipping deadline of its lines, 'seller' if
    missing that deadline explains the whole delay, 'both' if it explains only part, and 'unknown' if the deadline
    or handover timestamp is missing.
    """
    late_orders = with_delivery_metrics(orders).filter(
        F.col("is_late") & all_not_null(PURCHASE)
    )
    deadlines = items.groupBy("order_id").agg(
        F.max(parse_time("shipping_limit_date")).alias("deadline")
    )
    delay = seconds_between(ESTIMATE, DELIVERY)
    seller_delay = seconds_between("deadline", HANDOVER)
    cause = (
        F.when(seller_delay <= 0, "carrier")
        .when(seller_delay >= delay, "seller")
        .when(seller_delay < delay, "both")
    )
    return (
        late_orders.join(deadlines, "order_id", "left")
        .groupBy(
            truncate_to_month(PURCHASE).alias("month"),
            coalesce_unknown(cause).alias("cause"),
        )
        .agg(
            F.count("*").alias("late_orders"),
            seconds_to_days(F.avg(delay)).alias("mean_days_late"),
        )
    )


def summarize_status_transitions(feed: DataFrame) -> DataFrame:
    """Compute the count and the mean and median days of each status transition between consecutive order versions.

    Versions are ordered by ``changed_at``; ties are deduplicated by keeping the highest ``feed_seq``. Null counts
    as a status. Consecutive versions are paired by a self-join on position, which tolerates any skew in ``order_id``.
    """
    changes = feed.select(
        "order_id", "changed_at", "feed_seq", F.col("order_status").alias("to_status")
    )
    versions = last_per_key(changes, ["order_id", "changed_at"], ["feed_seq"])
    with Scratch(feed.sparkSession) as scratch:
        current = with_position_in_group(versions, "order_id", ["changed_at"], scratch)
        previous = current.selectExpr(
            "order_id",
            "position + 1 AS position",
            "changed_at since",
            "to_status from_status",
        )
        seconds = seconds_between("since", "changed_at").alias("seconds")
        transitions = materialize(
            current.join(previous, ["order_id", "position"]).select(
                *STATUS_PAIR, seconds
            )
        )
    mean_days = seconds_to_days(F.avg("seconds")).alias("mean_days")
    means = transitions.groupBy(*STATUS_PAIR).agg(
        F.count("*").alias("transitions"), mean_days
    )
    medians = exact_quantiles(
        transitions, STATUS_PAIR, "seconds", {"median": 0.5}, DURATION_CELL_SECONDS
    )
    summary = lookup(means, medians, STATUS_PAIR, match_nulls=True)
    return summary.select(
        *means.columns, seconds_to_days("median").alias("median_days")
    )
