"""Sales reports: category and product rankings, trends, rollups and payment reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.places import region_of
from ordermill.functions.times import explode_month_range, truncate_to_month
from ordermill.functions.values import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_or_zero,
    coalesce_unknown,
    coalesce_zero,
    ratio,
)
from ordermill.operators.joins import lookup
from ordermill.operators.reshape import unpivot_measures, union_all
from ordermill.operators.versions import top_n_per_key
from ordermill.plans.dimensions import translate_product_categories
from ordermill.plans.lines import deduplicate_lines, with_category, with_purchase_date
from ordermill.plans.orders import filter_valid_purchase_time
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import COLUMNS, PURCHASE
from ordermill.storage import materialize

# 2^14 HLL registers: at most 16 KB per sketch, for a standard error of 0.8%.
ORDER_SKETCH_PRECISION = 14


def category_totals(tables: Tables) -> DataFrame:
    """Compute line count, mean price and sales per category.

    Categories use the English name, falling back to the original name and then to 'unknown'.
    """
    per_product = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("price").alias("priced_rows"),
            F.sum("price").alias("sales"),
        )
    )
    products = translate_product_categories(
        tables["products"], tables["category_translation"]
    )
    # Dividing integer cents rounds only once, so equal means produce identical doubles and tie when ranked.
    mean_price = ratio(F.sum("sales") * 100, F.sum("priced_rows") * 100)
    return (
        per_product.join(products, "product_id", "left")
        .groupBy(
            coalesce_unknown(
                "product_category_name_english", "product_category_name"
            ).alias("category")
        )
        .agg(
            F.sum("rows").alias("sales_volume"),
            mean_price.alias("average_ticket"),
            money_sum_or_zero("sales").alias("sales_value"),
        )
    )


def leading_categories(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank category totals separately by 'volume' and 'ticket', and return the first ``top_n`` of each ranking."""
    metrics = {"volume": F.col("sales_volume"), "ticket": F.col("average_ticket")}
    unpivoted = unpivot_measures(
        totals, metrics, keep=totals.columns
    ).withColumnRenamed("measure", "ranking")
    return top_n_per_key(
        unpivoted, "ranking", [F.desc("value"), "category"], top_n
    ).select("ranking", "position", *totals.columns)


def top_products(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best-selling products per category, with their share of category sales."""
    per_product = (
        deduplicate_lines(tables["order_items"], "product_id", "seller_id", "price")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_lines"),
            F.count_distinct("seller_id").alias("sellers"),
            money_sum_or_zero("price").alias("sales_value"),
        )
    )
    products = materialize(with_category(per_product, tables, known_products_only=True))
    per_category = products.groupBy("product_category").agg(
        F.sum("sales_value").alias("category_sales")
    )
    top_ranked = top_n_per_key(
        products, "product_category", [F.desc("sales_value"), "product_id"], top_n
    )
    return top_ranked.join(per_category, "product_category").select(
        "product_category",
        "position",
        *per_product.columns,
        ratio("sales_value", "category_sales").alias("category_share"),
    )


def monthly_trend(tables: Tables) -> DataFrame:
    """Compute monthly sales per category over the full date range, filling missing months with zero.

    Includes previous-month, previous-year and year-to-date values, and the category's share of monthly sales.
    """
    lines = with_purchase_date(
        deduplicate_lines(tables["order_items"], "product_id", "price"),
        tables["shop_orders"],
    )
    monthly = materialize(
        with_category(lines, tables, known_products_only=False)
        .groupBy("product_category", truncate_to_month("date").alias("month"))
        .agg(money_sum_or_zero("price").alias("sales"))
    )
    # From here on the grain is one row per category and month, regardless of input size.
    month_bounds = monthly.agg(
        F.unix_date(F.min("month")), F.unix_date(F.max("month"))
    ).first()
    first_month, last_month = (
        F.date_from_unix_date(F.lit(epoch_day or 0)) for epoch_day in month_bounds
    )
    totals = monthly.groupBy("month").agg(F.sum("sales").alias("month_sales"))
    gap_filled = (
        monthly.groupBy("product_category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias(
                "sales_by_month"
            )
        )
        .withColumn("month", explode_month_range(first_month, last_month))
        .withColumn(
            "sales_value",
            coalesce_zero(F.try_element_at("sales_by_month", F.col("month"))).cast(
                MONEY_TOTAL_TYPE
            ),
        )
    )
    category_window = Window.partitionBy("product_category").orderBy("month")
    ytd_window = Window.partitionBy("product_category", F.year("month")).orderBy(
        "month"
    )
    return lookup(gap_filled, totals, "month").select(
        "product_category",
        "month",
        "sales_value",
        F.lag("sales_value", 1).over(category_window).alias("previous_month_value"),
        F.lag("sales_value", 12).over(category_window).alias("previous_year_value"),
        F.sum("sales_value")
        .over(ytd_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("year_to_date"),
        ratio("sales_value", "month_sales").alias("month_share"),
    )


def sales_cube(tables: Tables) -> DataFrame:
    """Build a sales cube over year, customer region and category. Rolled-up dimensions are null.

    A plain cube with two distinct counts would expand every line 24 times. Since an order has one year, region and
    buyer, order counts are additive once computed with and without the category. Pre-aggregating per buyer then
    turns the distinct buyer count into a plain count.
    """
    amount_cols = ("sales_value", "freight_value")
    lines = deduplicate_lines(
        tables["order_items"], "product_id", "price", "freight_value"
    )
    per_order = (
        with_category(lines, tables, known_products_only=False)
        .groupingSets(
            [["order_id", "product_category"], ["order_id"]],
            "order_id",
            "product_category",
        )
        .agg(
            F.count("*").alias("item_lines"),
            F.sum("price").alias("sales_value"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    orders = lookup(
        filter_valid_purchase_time(tables["shop_orders"]),
        tables["customers"],
        "customer_id",
    ).select(
        "order_id",
        "customer_unique_id",
        F.year(PURCHASE).alias("year"),
        coalesce_unknown(region_of("customer_state")).alias("customer_region"),
    )
    base_keys = ["customer_unique_id", "product_category"]
    grouping_sets = [
        base_keys + dims
        for dims in (["year", "customer_region"], ["year"], ["customer_region"], [])
    ]
    per_buyer = (
        lookup(per_order, orders, "order_id", "inner")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("orders"),
            *(F.sum(column).alias(column) for column in ("item_lines", *amount_cols)),
        )
    )
    return per_buyer.groupBy("year", "customer_region", "product_category").agg(
        F.sum("item_lines").alias("item_lines"),
        F.sum("orders").alias("orders"),
        F.count("customer_unique_id").alias("buyers"),
        *(money_sum_or_zero(column).alias(column) for column in amount_cols),
    )


def daily_order_sketches(tables: Tables) -> DataFrame:
    """Compute the line count and a mergeable HLL sketch of order ids per purchase date and category."""
    lines = with_purchase_date(
        deduplicate_lines(tables["order_items"], "product_id"), tables["shop_orders"]
    )
    return (
        with_category(lines, tables, known_products_only=True)
        .groupBy("date", "product_category")
        .agg(
            F.count("*").alias("item_lines"),
            F.hll_sketch_agg(F.xxhash64("order_id"), ORDER_SKETCH_PRECISION).alias(
                "orders_sketch"
            ),
        )
    )


def estimate_orders(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into line counts and approximate distinct order counts, cubed by month and category."""
    return (
        sketches.withColumn("month", truncate_to_month("date"))
        .cube("month", "product_category")
        .agg(
            F.sum("item_lines").alias("item_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders_sketch")).alias(
                "orders_estimate"
            ),
        )
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare billed and paid totals per order after deduplicating lines and payments."""
    charges = deduplicate_lines(items, "price", "freight_value").select(
        "order_id",
        (coalesce_zero("price") + coalesce_zero("freight_value")).alias("billed"),
    )
    distinct_payments = payments.select(*COLUMNS["order_payments"]).distinct()
    entries = union_all(
        [
            charges,
            distinct_payments.select(
                "order_id", coalesce_zero("payment_value").alias("paid")
            ),
        ]
    )
    billed, paid = F.col("billed"), F.col("paid")
    status = (
        F.when(billed.isNull(), "no_lines")
        .when(paid.isNull(), "no_payments")
        .when(paid == billed, "matched")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        entries.groupBy("order_id")
        .agg(money_sum(billed).alias("billed"), money_sum(paid).alias("paid"))
        .withColumns(
            {"difference": (paid - billed).cast(MONEY_TOTAL_TYPE), "status": status}
        )
    )
