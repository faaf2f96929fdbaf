"""Data quality and business report jobs on the raw tables. Each saves its reports and summarizes the saved output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.values import money_sum_or_zero
from ordermill.operators.reshape import union_all
from ordermill.plans.lines import enriched_items
from ordermill.plans.orders import items_by_order
from ordermill.quality import anomalies, keys, profiles
from ordermill.reports import delivery, distributions, freight, sales, satisfaction
from ordermill.session import map_concurrently
from ordermill.sources.parquet import Tables, get_session
from ordermill.sources.schemas import DECLARED_KEYS, LINE_AMOUNTS, RELATIONSHIPS
from ordermill.storage import save_table

SAMPLE_ORDERS = 5


def run_quality_reports(
    tables: Tables, report_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Save the nine profiling and quality reports as Parquet, and return a scorecard with one row per table."""
    items = tables["order_items"]
    report_builders = {
        "profile_columns": lambda: profiles.column_profile(tables),
        "profile_size": lambda: profiles.size_profile(tables),
        "key_check": lambda: keys.check_keys(tables, DECLARED_KEYS),
        "exact_duplicates": lambda: keys.count_duplicate_rows(tables),
        "relationship_cardinality": lambda: keys.classify_cardinalities(
            tables, RELATIONSHIPS
        ),
        "join_fanout_summary": lambda: keys.fanout_summary(
            keys.payment_fanout(items, tables["order_payments"])
        ),
        "date_order_checks": lambda: anomalies.time_order_violations(
            tables["shop_orders"]
        ),
        "iqr_outliers": lambda: anomalies.profile_outliers(items, LINE_AMOUNTS),
    }
    reports = _save_reports(get_session(tables), report_builders, report_dir, mode)
    save_table(
        profiles.columns_with_nulls(reports["profile_columns"]),
        f"{report_dir}/null_report",
        mode,
    )

    quality_metrics = union_all(
        [
            reports["profile_columns"].select("table_name", "null_count"),
            reports["exact_duplicates"],
            reports["key_check"],
            reports["date_order_checks"].withColumn("table_name", F.lit("shop_orders")),
            reports["iqr_outliers"].withColumn("table_name", F.lit("order_items")),
        ]
    )
    return quality_metrics.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.sum("null_count").alias("null_cells"),
        F.sum("exact_duplicate_rows").alias("exact_duplicate_rows"),
        F.sum("duplicate_key_rows").alias("duplicate_key_rows"),
        F.sum("null_key_rows").alias("null_key_rows"),
        F.sum("violations").alias("date_violations"),
        F.sum("outlier_count").alias("outlier_values"),
    )


def run_business_reports(
    tables: Tables, report_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Save the twelve sales, freight, delivery and satisfaction reports, and return one row of summary KPIs.

    Fails before saving anything if a lookup table has duplicate keys.
    """
    enriched = enriched_items(tables)
    items = tables["order_items"]
    orders = tables["shop_orders"]
    report_builders = {
        "items_per_order": lambda: items_by_order(items)
        .orderBy("order_id")
        .limit(SAMPLE_ORDERS),
        "value_histogram": lambda: distributions.amount_histograms(items),
        "log_histogram": lambda: distributions.amount_histograms(
            items, logarithmic=True
        ),
        "payment_type_distribution": lambda: distributions.payment_types(
            tables["order_payments"]
        ),
        "state_distribution": lambda: distributions.counts_by_state(
            tables["customers"], tables["sellers"]
        ),
        "region_counts": lambda: distributions.counts_by_region(
            tables["customers"], tables["sellers"]
        ),
        "freight_pivot": lambda: freight.by_state_and_region(tables),
        "review_by_basket_size": lambda: satisfaction.score_by_basket_size(
            items, tables["order_reviews"]
        ),
        "delivery_kpis": lambda: delivery.delivery_performance(orders),
        "delivery_density": lambda: delivery.duration_density(orders),
        "category_metrics": lambda: sales.category_totals(tables),
    }
    reports = _save_reports(get_session(tables), report_builders, report_dir, mode)
    top_categories = save_table(
        sales.leading_categories(reports["category_metrics"]),
        f"{report_dir}/top_categories",
        mode,
    )

    is_first = F.col("position") == 1
    kpis = union_all(
        [
            enriched.agg(
                F.count("*").alias("item_lines"),
                F.count_distinct("order_id").alias("orders"),
                money_sum_or_zero("price").alias("sales_value"),
            ),
            top_categories.filter(is_first & (F.col("ranking") == "volume")).select(
                F.col("category").alias("top_category")
            ),
            reports["payment_type_distribution"]
            .filter(is_first)
            .select(F.col("payment_type").alias("top_payment_type")),
            reports["delivery_kpis"].select(
                F.col("orders").alias("comparable_orders"), "late_pct"
            ),
        ]
    )
    return kpis.agg(*(F.max(column).alias(column) for column in kpis.columns))


def _save_reports(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    report_dir: str,
    mode: str,
) -> Tables:
    return map_concurrently(
        spark,
        builders,
        lambda name: save_table(builders[name](), f"{report_dir}/{name}", mode),
    )
