"""Buyer cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month, calendar_months_between
from ordermill.functions.values import percent
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.reshape import union_all
from ordermill.plans.lines import buyer_orders
from ordermill.sources.parquet import Tables
from ordermill.storage import Scratch


def build_cohorts(tables: Tables) -> DataFrame:
    """Compute monthly order counts and retention for buyer cohorts defined by first purchase month."""
    # Aggregate to one row per buyer and month first, so window partitions stay small even for high-volume buyers.
    active_months = (
        buyer_orders(tables)
        .groupBy("customer_unique_id", truncate_to_month("date").alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    return (
        active_months.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.sum("orders").alias("orders"), F.count("*").alias("active_buyers"))
        .withColumn(
            "cohort_buyers",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", percent("active_buyers", "cohort_buyers"))
    )


def resolve_identities(*customer_dfs: DataFrame) -> DataFrame:
    """Group customer ids that are directly or transitively linked by shared buyer ids.

    Each customer maps to a graph node, its minimum buyer id. Only the few customers with multiple buyer ids add
    edges, so the iterative connected components step runs on those edges rather than on all customers.
    """
    id_pairs = union_all(
        df.select("customer_id", "customer_unique_id") for df in customer_dfs
    )
    scratch = Scratch(id_pairs.sparkSession)
    customers = scratch.store(
        id_pairs.groupBy("customer_id").agg(
            F.min("customer_unique_id").alias("node"),
            (F.min("customer_unique_id") < F.max("customer_unique_id")).alias("merged"),
        )
    )
    edges = lookup(id_pairs, customers.filter("merged"), "customer_id", "inner").select(
        "node", "customer_unique_id"
    )
    components = connected_components(edges, scratch)

    linked = lookup(customers.dropna(subset="node"), components, "node").select(
        "customer_id", F.coalesce("root", "node").alias("root")
    )
    groups = (
        union_all([linked, components])
        .groupBy("root")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("customer_id").alias("group_customers"),
            (F.count("node") + 1).alias("group_buyer_ids"),
        )
    )
    unlinked = customers.filter(F.col("node").isNull()).select(
        "customer_id",
        F.col("customer_id").alias("group_id"),
        F.lit(1).alias("group_customers"),
        F.lit(0).alias("group_buyer_ids"),
    )
    return lookup(linked, groups, "root").drop("root").unionByName(unlinked)
