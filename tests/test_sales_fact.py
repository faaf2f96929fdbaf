"""Tests for joining order lines to orders in the sales fact table."""

from ordermill.plans.facts import sales_fact
from tests.samples import CLEAN_TABLES, create_source_dfs, line, collect_sorted_rows
from tests.shuffles import collect_shuffle_stats, create_session_without_auto_broadcast


def test_lines_and_orders_are_shuffled_once_each(spark):
    fact_df = sales_fact(
        create_source_dfs(
            create_session_without_auto_broadcast(spark),
            CLEAN_TABLES,
            order_items=[line(None)],
        )
    )
    shuffled_columns = [
        column for columns, _ in collect_shuffle_stats(fact_df) for column in columns
    ]
    assert [
        shuffled_columns.count(column)
        for column in ("price", "order_status", "item_count")
    ] == [1, 1, 0]
    assert dict(collect_sorted_rows(fact_df, "order_id", "item_count")) == {
        "o1": 2,
        "o2": 1,
        None: None,
    }


def test_order_measures_are_joined_to_all_lines_of_skewed_order(spark):
    fact_df = sales_fact(
        create_source_dfs(spark, CLEAN_TABLES, order_items=[line("o1", 3)] * 3000)
    )
    orders_df = fact_df.groupBy(
        "order_id", "item_count", "purchase_date_key", "payment_count", "review_count"
    ).count()
    assert collect_sorted_rows(orders_df) == [
        ("o1", 3002, 20230101, 2, 2, 3002),
        ("o2", 1, 20230201, None, None, 1),
    ]


def test_is_late_is_null_for_orphan_line(spark):
    fact_df = sales_fact(
        create_source_dfs(spark, CLEAN_TABLES, order_items=[line("gone")])
    )
    assert dict(collect_sorted_rows(fact_df, "order_id", "is_late")) == {
        "o1": False,
        "o2": False,
        "gone": None,
    }
