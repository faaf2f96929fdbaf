"""Tests for applying change feeds to the stored customer and order tables."""

from datetime import date

from ordermill.sources.parquet import ParquetTables
from ordermill.warehouse import feeds, queries
from ordermill.warehouse.history import CustomerHistory
from tests.samples import (
    EDGE_CASE_TABLES,
    CLEAN_TABLES,
    customer,
    create_source_df,
    order,
    collect_sorted_rows,
)


def test_append_feed_reports_monthly_loads_and_is_idempotent(spark, tmp_path):
    dimension = feeds.CustomerDimension(spark, str(tmp_path))
    customers_df = create_source_df(spark, "customers", CLEAN_TABLES["customers"])
    feed_df = create_source_df(
        spark, "customer_feed", EDGE_CASE_TABLES["customer_feed"]
    )
    dimension.start(customers_df)
    assert dimension.append_feed(feed_df) == [
        (date(2025, 1, 1), 1, 2),
        (date(2025, 2, 1), 1, 2),
        (date(2025, 4, 1), 0, 1),
    ]

    rows_before_replay = collect_sorted_rows(dimension.read())
    dimension.start(customers_df)
    assert [load.rows_inserted for load in dimension.append_feed(feed_df)] == [0, 0, 0]
    assert collect_sorted_rows(dimension.read()) == rows_before_replay


def test_account_insert_skips_key_conflicts_across_batches_and_is_idempotent(
    spark, tmp_path
):
    accounts = feeds.CustomerAccounts(spark, str(tmp_path))
    id_pairs = [
        ("c1", "a"),
        ("c2", "a"),
        ("c2", "b"),
        ("c3", None),
        ("c4", None),
        ("c5", "b"),
    ]
    rows = [
        (seq, "2025-01-01", *customer(*pair))
        for seq, pair in enumerate(id_pairs, start=1)
    ]
    insert_counts = [
        accounts.insert(create_source_df(spark, "customer_feed", batch))
        for batch in (rows[:1], rows, rows)
    ]
    assert insert_counts == [1, 3, 0]
    assert collect_sorted_rows(accounts.read(), "feed_seq") == [(1,), (3,), (4,), (5,)]


def test_order_upsert_ignores_duplicate_and_stale_versions(spark, tmp_path):
    orders = feeds.CurrentOrders(spark, str(tmp_path))
    orders.start(create_source_df(spark, "shop_orders", CLEAN_TABLES["shop_orders"]))
    snapshot_df = orders.read()
    newer_rows = [
        (1, "2025-01-05", "2025-01-05", *order("o2", status=None)),
        (2, "2025-01-05", "2025-01-05", *order("o3")),
    ]
    merged_df = orders.merge(create_source_df(spark, "order_feed", newer_rows))
    assert collect_sorted_rows(merged_df, "order_id", "action") == [
        ("o1", "unchanged"),
        ("o2", "updated"),
        ("o3", "inserted"),
    ]
    assert collect_sorted_rows(snapshot_df) == CLEAN_TABLES["shop_orders"]

    stale_row = (3, "2025-02-01", "2025-01-04", *order("o2", status="shipped"))
    second_merge_df = orders.merge(
        create_source_df(spark, "order_feed", [newer_rows[1], stale_row])
    )
    assert collect_sorted_rows(second_merge_df.select("action").distinct()) == [
        ("unchanged",)
    ]
    assert collect_sorted_rows(orders.read()) == collect_sorted_rows(
        merged_df.drop("action")
    )


def test_incremental_history_matches_full_load_and_replay_writes_no_files(
    spark, data_dirs, tmp_path
):
    tables = ParquetTables(spark, data_dirs["medium"])
    history = CustomerHistory(spark, str(tmp_path))
    history.start(tables["customers"])
    for predicate in ("received_at < '2025-01-20'", "received_at >= '2025-01-20'"):
        history.apply(tables["customer_feed"].filter(predicate))
    files_before_replay = set(tmp_path.rglob("*"))
    history.apply(tables["customer_feed"])
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        queries.dim_customer_history(spark, data_dirs["medium"])
    )
