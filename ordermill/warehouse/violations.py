"""Pre-load constraint violation counts and post-load reconciliation checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month
from ordermill.functions.values import money_sum_or_zero, coalesce_zero
from ordermill.operators.joins import count_by_key_per_table, broadcast_if_small, lookup
from ordermill.operators.reshape import constant_rows, summary_rows, union_all
from ordermill.plans.facts import validate_grain
from ordermill.session import run_concurrently
from ordermill.sources.parquet import Tables, get_session
from ordermill.sources.schemas import PURCHASE
from ordermill.storage import materialize
from ordermill.warehouse.audit import foreign_key_usage
from ordermill.warehouse.model import FACT_SALES, TABLES
from ordermill.warehouse.rules import Offer, Rule


def _count_per_rule(
    star: Tables,
    get_rules: Callable[[Offer], list[Rule]],
    describe: Callable[[Rule], dict],
) -> DataFrame:
    """Count the rows that violate each rule returned by ``get_rules``, in one scan per table."""
    batches = {name: Offer(TABLES[name], df) for name, df in star.items()}
    return union_all(
        summary_rows(
            batch.rows,
            (
                {
                    "table_name": name,
                    **describe(rule),
                    "violations": F.count_if(rule.broken),
                }
                for rule in get_rules(batch)
            ),
        )
        for name, batch in batches.items()
    )


def null_counts(star: Tables) -> DataFrame:
    """Count nulls in each NOT NULL column."""
    return _count_per_rule(
        star,
        Offer.not_null_rules,
        lambda rule: {"column_name": rule.name, "rows_checked": F.count("*")},
    )


def check_counts(star: Tables) -> DataFrame:
    """Count the rows that violate each CHECK constraint."""
    return _count_per_rule(
        star,
        Offer.check_rules,
        lambda rule: {"rule_name": rule.name, "rows_checked": F.count("*")},
    )


def type_counts(star: Tables) -> DataFrame:
    """Count the values that are too long, out of range or unparseable for their target column."""
    return _count_per_rule(
        star,
        Offer.type_rules,
        lambda rule: {
            "column_name": rule.name,
            "kind": rule.kind,
            "rows_checked": F.count(rule.name),
        },
    )


def foreign_key_counts(star: Tables) -> DataFrame:
    """For each foreign key, count the orphan fact rows and the distinct keys missing from the dimension."""
    is_orphan = ~F.col("found")
    counts = (
        foreign_key_usage(star[FACT_SALES.name], star)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows_checked"),
            F.sum(F.when(is_orphan, F.col("rows"))).alias("violations"),
            F.count_if(is_orphan).alias("missing_keys"),
        )
    )
    foreign_keys = (
        {"column_name": fk.column, "parent_table": fk.parent.name}
        for fk in FACT_SALES.foreign_keys
    )
    return (
        constant_rows(get_session(star), foreign_keys)
        .join(counts, "column_name", "left")
        .fillna(0)
    )


def control_totals(fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of fact table control totals: grain, duplicate line keys and orphan product references.

    Raises an error reporting both row counts if the fact table does not have one row per order line.
    """
    item_row_count = validate_grain(fact, items)
    key_counts = fact.groupBy(*FACT_SALES.key).agg(F.count("*").alias("copies"))
    product_counts = count_by_key_per_table(
        {"lines": fact, "listed": products.dropna(subset="product_id")}, "product_id"
    )
    fact_row_count = coalesce_zero(F.sum("copies"))
    return union_all(
        [
            key_counts.select("copies"),
            product_counts.filter(F.col("listed") == 0).select("lines"),
        ]
    ).agg(
        F.lit(item_row_count).cast("bigint").alias("item_rows"),
        fact_row_count.alias("fact_rows"),
        (fact_row_count == item_row_count).alias("grain_ok"),
        F.count_if(F.col("copies") > 1).alias("duplicate_line_keys"),
        coalesce_zero(F.sum("lines")).alias("orphan_products"),
    )


def monthly_controls(tables: Tables) -> DataFrame:
    """Reconcile the stored fact table with the totals of its two views, by purchase month.

    After a valid load, ``duplicate_line_keys`` and ``orphan_products`` are zero, ``category_lines`` equals
    ``fact_rows``, and ``category_sales`` equals ``sales_value``.
    """
    fact = tables[FACT_SALES.name].withColumn("month", truncate_to_month(PURCHASE))
    key_columns = ["month", *FACT_SALES.key]
    hashed_fact = fact.withColumn("_line", F.xxhash64(*key_columns))
    # Find duplicate hashes and missing products first. A valid fact table should have neither, which leaves
    # almost no rows to aggregate by month and exact key.
    duplicate_hashes, missing_products = run_concurrently(
        fact.sparkSession,
        lambda: materialize(
            hashed_fact.groupBy("_line")
            .count()
            .filter(F.col("count") > 1)
            .select("_line")
        ),
        lambda: materialize(
            fact.select("product_id")
            .distinct()
            .join(tables["dim_product"], "product_id", "anti")
        ),
    )
    duplicate_candidates = hashed_fact.join(
        broadcast_if_small(duplicate_hashes), "_line", "left_semi"
    )
    orphans = lookup(
        fact,
        broadcast_if_small(missing_products),
        "product_id",
        "left_semi",
        match_nulls=True,
    )
    amount_columns = ("sales_value", "freight_value", "payment_value_total")
    metrics = union_all(
        [
            fact.groupBy("month").agg(F.count("*").alias("lines")),
            duplicate_candidates.groupBy(*key_columns)
            .agg(F.count("*").alias("copies"))
            .select("month", "copies"),
            orphans.groupBy("month").agg(F.count("*").alias("orphans")),
            tables["v_order_metrics"].select(
                truncate_to_month(PURCHASE).alias("month"),
                "order_id",
                "is_late",
                *amount_columns,
            ),
            tables["v_sales_by_date_category"].select(
                truncate_to_month("date").alias("month"),
                "orders",
                "item_lines",
                F.col("sales_value").alias("category_sales"),
            ),
        ]
    )
    return metrics.groupBy("month").agg(
        coalesce_zero(F.sum("lines")).alias("fact_rows"),
        F.count_if(F.col("copies") > 1).alias("duplicate_line_keys"),
        coalesce_zero(F.sum("orphans")).alias("orphan_products"),
        F.count("order_id").alias("orders"),
        F.count_if("is_late").alias("late_orders"),
        *(money_sum_or_zero(column).alias(column) for column in amount_columns),
        F.count("orders").alias("category_days"),
        coalesce_zero(F.sum("orders")).alias("category_orders"),
        coalesce_zero(F.sum("item_lines")).alias("category_lines"),
        money_sum_or_zero("category_sales").alias("category_sales"),
    )
