"""Sales concentration by product and seller. Only lines with a positive price count as sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import money_sum, all_not_null, ratio
from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup
from ordermill.plans.lines import deduplicate_lines, with_category
from ordermill.sources.parquet import Tables
from ordermill.storage import materialize

# A product gets the first class whose limit exceeds the cumulative sales percentage of higher-selling products.
CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}

# Log-scale bands are about 1% wide, so a few thousand cover the full range of the money type.
BANDS_PER_LOG_UNIT = 100


def abc_classes(items: DataFrame) -> DataFrame:
    """Return each sold product's sales, the cumulative sales share of higher-selling products, and its ABC class.

    Products with equal sales share a class. The running total is partitioned by band, so no single task
    processes all products.
    """
    sales_lines = deduplicate_lines(
        items.filter((F.col("price") > 0) & all_not_null("product_id")),
        "product_id",
        "price",
    )
    products = materialize(
        sales_lines.groupBy("product_id").agg(money_sum("price").alias("sales_value"))
    )
    sales_levels = products.groupBy("sales_value").agg(
        F.sum("sales_value").alias("sales")
    )
    sales_levels = sales_levels.withColumn(
        "band", F.floor(F.log("sales_value") * BANDS_PER_LOG_UNIT)
    )

    sales = F.col("sales")
    total_sales = F.lit(products.agg(F.sum("sales_value")).first()[0])
    band_offset = (F.sum(sales).over(Window.orderBy(F.desc("band"))) - sales).alias(
        "above_band"
    )
    bands = (
        sales_levels.groupBy("band")
        .agg(F.sum(sales).alias("sales"))
        .select("band", band_offset)
    )
    sales_above = (
        F.col("above_band")
        + F.sum(sales).over(Window.partitionBy("band").orderBy(F.desc("sales_value")))
        - sales
    )
    running_totals = lookup(sales_levels, F.broadcast(bands), "band").select(
        "sales_value", sales_above.alias("above")
    )

    class_cases = (
        F.when(100 * F.col("above") < limit * total_sales, name)
        for name, limit in CLASS_LIMITS.items()
    )
    return salted_lookup(products, running_totals, "sales_value").select(
        *products.columns,
        ratio("above", total_sales).alias("share_above"),
        F.coalesce(*class_cases).alias("abc_class")
    )


def sellers_by_category(tables: Tables) -> DataFrame:
    """Compute the seller count, sales, top seller's share and Herfindahl index for each category."""
    items = tables["order_items"].filter(
        (F.col("price") > 0) & all_not_null("seller_id")
    )
    grouped_lines = deduplicate_lines(
        items, "product_id", "seller_id", "price"
    ).groupBy("product_id", "seller_id")
    categorised = with_category(
        grouped_lines.agg(F.sum("price").alias("sales")),
        tables,
        known_products_only=False,
    )
    sales = F.col("sales").cast("double")
    total_sales = F.sum("sales").cast("double")
    return (
        categorised.groupBy("product_category", "seller_id")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("product_category")
        .agg(
            F.count("*").alias("sellers"),
            money_sum("sales").alias("sales_value"),
            (F.max(sales) / total_sales).alias("top_seller_share"),
            (F.sum(sales**2) / total_sales**2).alias("herfindahl_index"),
        )
    )
