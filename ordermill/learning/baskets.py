"""Market basket analysis: mine frequent itemsets of product categories with FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup
from ordermill.storage import materialize


def build_category_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct categories (``items``) of each order that has any. The category count bounds basket size."""
    categories = products.select("product_id", "product_category_name").dropna()
    lines = salted_lookup(items, categories, "product_id", "inner")
    return (
        lines.groupBy("order_id")
        .agg(F.collect_set("product_category_name").alias("items"))
        .select("items")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_orders: int = 5, min_support: float = 0.002
) -> DataFrame:
    """Return all itemsets of two or more categories that meet both thresholds, with their support and lift."""
    baskets = materialize(baskets)
    basket_count = max(baskets.count(), 1)
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count))

    # FP-growth rounds its count threshold up, so subtract 0.5 to keep floating-point error from raising it.
    itemsets = (
        FPGrowth(minSupport=min(1.0, (min_count - 0.5) / basket_count))
        .fit(baskets)
        .freqItemsets
    )
    itemsets = materialize(itemsets.filter(F.col("freq") >= min_count)).withColumn(
        "support", F.col("freq") / basket_count
    )
    singletons = (
        itemsets.filter(F.size("items") == 1)
        .select(F.col("items")[0], "support")
        .toDF("member", "own_support")
    )
    members = itemsets.filter(F.size("items") > 1).withColumn(
        "member", F.explode("items")
    )
    expected_support = (
        lookup(members, singletons, "member")
        .groupBy(*itemsets.columns)
        .agg(F.product("own_support").alias("chance"))
    )
    return expected_support.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        "support",
        (F.col("support") / F.col("chance")).alias("lift"),
    )
