"""File layout for line-grain fact tables, using partition pruning and data skipping in place of indexes.

Data is partitioned by purchase month, so date filters scan only the matching partitions. Within each file,
rows are sorted by status, seller and product, so Parquet min/max statistics skip most data when filtering on
status and seller. Bloom filters provide data skipping for product and customer lookups.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import date_key
from ordermill.functions.values import ColumnOrName, as_column, money_sum_or_zero
from ordermill.operators.reshape import unpivot_measures, union_all
from ordermill.operators.versions import top_n_per_key

MONTH = "purchase_month"

PARQUET_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#product_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def month_key(day_key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return (as_column(day_key) / 100).cast("int")


def cluster_fact(fact: DataFrame) -> DataFrame:
    """Add the month partition column and sort for writing. Rebalancing splits skewed months into file-sized tasks."""
    with_month = fact.withColumn(MONTH, month_key("purchase_date_key"))
    return with_month.hint("rebalance", MONTH).sortWithinPartitions(
        MONTH, "order_status", "seller_id", "product_id"
    )


def store_clustered(fact: DataFrame, location: str) -> DataFrame:
    """Write a partitioned, clustered fact table, including lines with no purchase date, and read it back."""
    clustered = cluster_fact(fact)
    clustered.write.options(**PARQUET_OPTIONS).partitionBy(MONTH).parquet(location)
    return fact.sparkSession.read.schema(clustered.schema).parquet(location)


def purchased_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive purchase date range predicate that enables partition pruning by month."""
    month_bounds = [day.year * 100 + day.month for day in (start_date, end_date)]
    date_bounds = [date_key(F.lit(day)) for day in (start_date, end_date)]
    return F.col(MONTH).between(*month_bounds) & F.col("purchase_date_key").between(
        *date_bounds
    )


def most_frequent_ids(
    fact: DataFrame, entities: tuple[str, ...]
) -> dict[str, str | None]:
    """Return the id with the most lines for each entity, such as 'seller', breaking ties by smallest id."""
    entity_ids = unpivot_measures(
        fact, {entity: F.col(f"{entity}_id") for entity in entities}
    )
    top_ids = top_n_per_key(
        entity_ids.groupBy("measure", "value").count(),
        "measure",
        [F.desc("count"), "value"],
        1,
    )
    return dict.fromkeys(entities) | {
        row["measure"]: row["value"] for row in top_ids.collect()
    }


def run_lookups(
    fact: DataFrame, lookups: dict[tuple[str, str | None], Column]
) -> DataFrame:
    """Aggregate the lines matching each lookup. Each lookup runs as a separate scan with predicate pushdown."""
    return union_all(
        fact.filter(condition).agg(
            F.lit(name).alias("lookup"),
            F.lit(value).cast("string").alias("lookup_value"),
            F.count("*").alias("item_lines"),
            F.count_distinct("order_id").alias("orders"),
            money_sum_or_zero("price").alias("sales_value"),
        )
        for (name, value), condition in lookups.items()
    )
