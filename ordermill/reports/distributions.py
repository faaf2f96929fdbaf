"""Distributions of prices, freight, payments, customers and sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.places import REPORT_REGIONS, region_of
from ordermill.operators.histograms import compute_histograms
from ordermill.operators.joins import count_by_key_per_table
from ordermill.operators.numbering import with_dense_key, with_position_in_group
from ordermill.operators.reshape import constant_rows, union_all
from ordermill.sources.schemas import LINE_AMOUNTS
from ordermill.storage import Scratch, materialize

BINS = 60


def amount_histograms(
    items: DataFrame, logarithmic: bool = False, bins: int = BINS
) -> DataFrame:
    """Compute price and freight histograms, optionally of ln(1 + amount) to spread out the many small amounts."""
    scale = F.log1p if logarithmic else F.col
    counts = compute_histograms(
        items, {amount: scale(amount) for amount in LINE_AMOUNTS}, bins
    )
    return counts.withColumnRenamed("measure", "column_name").drop("density")


def payment_types(payments: DataFrame) -> DataFrame:
    """Count payments per type, ranked by descending count. Types are free text, so cardinality may be high."""
    counts = (
        payments.dropna(subset="payment_type")
        .groupBy("payment_type")
        .agg(F.count("*").alias("payments"))
    )
    with_sort_key = materialize(
        counts.withColumn(
            "order", F.struct((-F.col("payments")).alias("rarity"), "payment_type")
        )
    )
    return with_dense_key(with_sort_key, "order", "position").select(
        *counts.columns, F.col("position").cast("int")
    )


def _states(customers: DataFrame, sellers: DataFrame) -> dict[str, DataFrame]:
    return {
        "customers": customers.select(F.col("customer_state").alias("state")),
        "sellers": sellers.select(F.col("seller_state").alias("state")),
    }


def counts_by_state(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count customers and sellers per raw state value, ranked by ascending count within each entity."""
    states = union_all(
        df.withColumn("entity", F.lit(entity))
        for entity, df in _states(customers, sellers).items()
    )
    counts = (
        states.dropna().groupBy("entity", "state").agg(F.count("*").alias("records"))
    )
    ranked = with_position_in_group(
        counts, "entity", ["records", "state"], Scratch(customers.sparkSession)
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def counts_by_region(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count customers and sellers in each of the five regions. Both counts are null if a region has neither."""
    regions_by_entity = {
        entity: df.select(region_of("state").alias("region"))
        for entity, df in _states(customers, sellers).items()
    }
    region_rows = (
        {"region": region, "position": position}
        for position, region in enumerate(REPORT_REGIONS, start=1)
    )
    return constant_rows(customers.sparkSession, region_rows).join(
        count_by_key_per_table(regions_by_entity, "region"), "region", "left"
    )
