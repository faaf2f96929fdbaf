"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.learning import baskets, recommendations
from ordermill.operators.skew import join_with_row_index
from ordermill.plans import facts, lines
from ordermill.queries import QUERIES
from ordermill.reports import distributions, freight
from ordermill.sources.parquet import ParquetTables
from ordermill.storage import materialize
from ordermill.warehouse import layout


@pytest.fixture
def cluster(spark):
    """Return a session that simulates cluster scale, with kilobyte-sized AQE thresholds and auto-broadcast disabled."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("widen", [facts.sales_fact, lines.enriched_items])
def test_heavily_duplicated_line_is_balanced_across_partitions(
    cluster, data_dirs, widen
):
    cluster.conf.set("spark.sql.adaptive.enabled", False)
    cluster.conf.set("spark.sql.shuffle.partitions", 64)
    tables = ParquetTables(cluster, data_dirs["medium"])
    items_df = tables["order_items"]
    duplicates_df = (
        items_df.limit(1)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(items_df.count() // 2))))
        .drop("col")
    )
    skewed_df = materialize(items_df.union(duplicates_df))
    enriched_df = widen({**tables, "order_items": skewed_df}).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = Counter(enriched_df.toArrow()["task"].to_pylist())
    assert rows_per_partition.total() == skewed_df.count()
    assert max(rows_per_partition.values()) < 3 * rows_per_partition.total() / 64


def sorted_baskets(tables):
    return baskets.build_category_baskets(
        tables["order_items"], tables["products"]
    ).select(F.sort_array("items"))


@pytest.mark.parametrize(
    "summarise",
    [freight.by_state_and_region, recommendations.purchases, sorted_baskets],
)
def test_raw_line_aggregations_salt_hot_keys_without_changing_results(
    cluster, data_dirs, summarise
):
    tables = ParquetTables(cluster, data_dirs["medium"])
    items_df = tables["order_items"]
    duplicates_df = (
        items_df.dropna()
        .limit(1)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(items_df.count() // 2))))
    )
    skewed_tables = {
        **tables,
        "order_items": materialize(items_df.union(duplicates_df.drop("col"))),
    }
    salted_df = summarise(skewed_tables)
    assert re.search(
        r"Exchange hashpartitioning\(.*_salt", get_executed_plan(salted_df)
    )
    # With one shuffle partition, no key exceeds the average partition size, so nothing is salted.
    cluster.conf.set("spark.sql.shuffle.partitions", 1)
    assert sorted(salted_df.collect()) == sorted(summarise(skewed_tables).collect())


def test_high_cardinality_payment_types_are_ranked_in_order(cluster):
    payment_types = [f"type {i % 3000}" for i in range(7000)]
    ranking = sorted(
        Counter(payment_types).items(), key=lambda entry: (-entry[1], entry[0])
    )
    ranked_df = distributions.payment_types(
        cluster.createDataFrame(zip(payment_types), "payment_type string")
    )
    assert ranked_df.orderBy("position").collect() == [
        (*entry, position) for position, entry in enumerate(ranking, start=1)
    ]


def test_row_indexing_distributes_hot_key_duplicates_across_partitions(cluster):
    cluster.conf.set("spark.sql.adaptive.enabled", False)
    df = cluster.range(30_000).selectExpr(
        "if(id < 10000, -1, id DIV 2) AS key", "if(id < 10000, 0, id % 2) AS value"
    )
    counts_df = materialize(df.filter("key != 5000").groupBy("key").count())
    indexed_df = join_with_row_index(
        df, counts_df, "key", "count", F.col("value"), "number"
    )
    result = indexed_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(-1, 0, i) for i in range(10_000)]
    expected += [(key, value, value) for key in range(5001, 15_000) for value in (0, 1)]
    assert sorted((row.key, row.value, row.number) for row in result) == expected
    assert max(Counter(row.task for row in result).values()) < 2 * len(result) / 16


def test_row_indexing_avoids_shuffle_for_unique_keys(spark):
    df = spark.range(1000)
    counts_df = materialize(df.filter("id < 10").groupBy("id").count())
    indexed_df = join_with_row_index(
        df, counts_df, "id", "count", F.col("id"), "number"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(indexed_df)
    assert sorted(indexed_df.collect()) == [(key, 1, 0) for key in range(10)]


def test_skewed_month_is_written_by_multiple_tasks(cluster, data_dirs, tmp_path):
    items_df = ParquetTables(cluster, data_dirs["medium"])["order_items"].repartition(8)
    single_day_df = items_df.withColumns(
        {"purchase_date_key": F.lit(20241129), "order_status": F.lit("delivered")}
    )
    assert (
        len(layout.store_clustered(single_day_df, str(tmp_path / "lines")).inputFiles())
        >= 4
    )


@pytest.mark.parametrize(
    "name",
    [
        *("dim_customer", "dim_geolocation", "fact_sales", "route_performance"),
        *("payment_type_distribution", "state_distribution", "category_monthly_trend"),
    ],
)
def test_plan_has_no_single_partition_exchange(cluster, data_dirs, name):
    assert "SinglePartition" not in get_executed_plan(
        QUERIES[name](cluster, data_dirs["small"])
    )


def test_split_points_are_constant_folded(spark, data_dirs):
    assert "from_json" not in get_executed_plan(
        QUERIES["dim_customer"](spark, data_dirs["small"])
    )


def test_top_products_applies_window_group_limit_before_shuffle(cluster, data_dirs):
    plan = get_executed_plan(
        QUERIES["top_products_by_category"](cluster, data_dirs["small"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
