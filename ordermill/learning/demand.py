"""Forecast daily order lines per product category.

Daily counts for a single category are noisy, so the forecast is top-down: the marketplace-wide rate for the day
of the week times the category's share of order lines. Both are exponentially weighted means favoring recent days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import explode_date_range
from ordermill.functions.values import coalesce_zero, ratio
from ordermill.plans.lines import deduplicate_lines, with_category, with_purchase_date
from ordermill.sources.parquet import Tables
from ordermill.storage import materialize

HALF_LIFE_DAYS = 56


def count_daily_lines(tables: Tables) -> DataFrame:
    """Count distinct order lines per purchase ``date`` and ``product_category``, omitting days without sales."""
    lines = with_purchase_date(
        deduplicate_lines(tables["order_items"], "product_id"), tables["shop_orders"]
    )
    categorized_lines = with_category(lines, tables, known_products_only=True)
    return categorized_lines.groupBy("product_category", "date").agg(
        F.count("*").alias("lines")
    )


def forecast_lines(tables: Tables, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual line counts for ``days`` days from ``start``, for each category with prior sales."""
    daily_counts = materialize(count_daily_lines(tables))
    age_days = F.datediff(F.lit(start), "date")
    history = daily_counts.filter(age_days > 0).withColumns(
        {"age": age_days, "weighted": F.col("lines") * _decay_weight(age_days)}
    )

    weekday_stats = (
        history.groupBy(F.weekday("date"))
        .agg(F.sum("weighted"), F.max("age"))
        .collect()
    )
    weighted_lines = {weekday: lines for weekday, lines, _ in weekday_stats}
    rates = _compute_weekday_rates(
        weighted_lines,
        start,
        history_days=max((max_age for *_, max_age in weekday_stats), default=1),
    )
    share = coalesce_zero(ratio(F.sum("weighted"), F.lit(sum(weighted_lines.values()))))
    return (
        history.groupBy("product_category")
        .agg(share.alias("share"))
        .withColumn(
            "date", explode_date_range(F.lit(start), F.lit(start + timedelta(days - 1)))
        )
        .join(daily_counts, ["product_category", "date"], "left")
        .select(
            "product_category",
            "date",
            coalesce_zero("lines").alias("actual_lines"),
            (F.col("share") * F.lit(rates)[F.weekday("date")]).alias("forecast_lines"),
        )
    )


def _decay_weight(age_days):
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _compute_weekday_rates(
    weighted_lines: dict[int, float], start: date, history_days: int
) -> list[float]:
    """Return mean daily lines for Monday to Sunday, including zero-sales days. Unseen weekdays use the overall mean."""
    exposure = [0.0] * 7
    for age_days in range(1, history_days + 1):
        exposure[(start.weekday() - age_days) % 7] += _decay_weight(age_days)
    overall_rate = sum(weighted_lines.values()) / sum(exposure)
    return [
        weighted_lines.get(weekday, 0.0) / days if days else overall_rate
        for weekday, days in enumerate(exposure)
    ]
