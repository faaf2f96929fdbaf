"""Tests for streaming jobs. Simulated crashes make Spark replay micro-batches that were already written."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.sources.increments import IncrementalTable
from ordermill.sources.parquet import ParquetTables
from ordermill.streaming.job import StreamJob
from ordermill.streaming.lines import (
    DailySales,
    FactAppend,
    PendingRelease,
    UploadIngest,
)
from ordermill.streaming.orders import OrderState, ReviewMatch, StatusCounts
from tests.samples import (
    EDGE_CASE_TABLES,
    CLEAN_TABLES,
    create_source_df,
    create_source_dfs,
    line,
    order,
    collect_sorted_rows,
)

HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"


def deliver(job: StreamJob, crash: bool = False, **tables: list[tuple]) -> None:
    """Write rows to the job's input directories and process all available data.

    With ``crash``, the job first fails just before committing, so the restart replays the batch.
    """
    input_dir = f"{job.location}/inbox"
    for name, rows in tables.items():
        create_source_df(job.spark, name, rows).write.parquet(
            f"{input_dir}/{name}", mode="append"
        )

    def apply_batch_then_fail(batch_df, batch_id):
        type(job).apply_batch(job, batch_df, batch_id)
        raise RuntimeError("power cut")

    if crash:
        with patch.object(job, "apply_batch", apply_batch_then_fail), pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            job.watch(input_dir).awaitTermination()
    job.watch(input_dir).awaitTermination()


def capture_append_plans(
    table: IncrementalTable, job: StreamJob, **tables: list[tuple]
) -> str:
    """Run the job on the given rows and return the physical plans of its appends to ``table``."""
    plans = []

    def capture_plan_and_append(df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return IncrementalTable.append(table, df, batch_id)

    with patch.object(table, "append", capture_plan_and_append):
        deliver(job, **tables)
    return "\n".join(plans)


def corrupt_files(base_dir, pattern: str) -> None:
    """Overwrite matching Parquet files with invalid bytes so that a job fails if it reads them."""
    files = list(base_dir.glob(f"*/*/{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_upload_ingest_keeps_first_record_per_key(spark, tmp_path):
    # The invalid files are synthetic test data.
    files = [
        (
            1,
            "2025-01-01",
            "order_items",
            HEADER + "o1,1,p,s,,1.005,x\no1,1.0,p,s,,2,2\nNA,1\no2,first\n",
        ),
        (2, "2025-01-01", "order_items", HEADER + 'o3,1,"cut off'),
        (3, "2025-01-01", "products", HEADER + "o4,1\n"),
        (4, "2025-01-02", "order_items", HEADER + "o1,1,p,s,,3,3\no1,2,p,s,,4,4\n"),
        (5, "2025-01-02", "order_items", "order_id,order_item_id\no5,1\n"),
    ]
    job = UploadIngest(spark, str(tmp_path))
    deliver(job, csv_files=files[:3], crash=True)
    deliver(job, csv_files=files[3:])
    stored_df = job.result().selectExpr(
        "order_id", "order_item_id", "string(price)", "freight_value", "file_id"
    )
    assert collect_sorted_rows(stored_df) == [
        ("o1", 1, "1.01", None, 1),
        ("o1", 2, "4.00", 4, 4),
    ]
    assert collect_sorted_rows(job.refused_files(), "file_id", "status") == [
        (2, "malformed"),
        (5, "missing_columns"),
    ]
    assert collect_sorted_rows(job.keyless_records(), "file_id", "record_no") == [
        (1, 3),
        (1, 4),
    ]


def test_fact_append_deduplicates_lines_and_keeps_orphans_pending_until_resolved(
    spark, tmp_path
):
    job = FactAppend(spark, str(tmp_path), create_source_dfs(spark, CLEAN_TABLES))
    deliver(
        job, order_items=[line("o1"), line("o1"), line("o9"), line("o2", seller=None)]
    )
    deliver(
        job,
        order_items=[line("o1"), line("o9"), line("o1", 2), line("o2", 2, "gone")],
        crash=True,
    )
    assert collect_sorted_rows(
        job.result(), "order_id", "order_item_id", "purchase_date_key"
    ) == [
        ("o1", 1, 20230101),
        ("o1", 2, 20230101),
    ]
    assert collect_sorted_rows(job.pending(), "order_id", "customer_id") == [
        ("o2", "c2"),
        ("o2", "c2"),
        ("o9", None),
    ]

    updated_tables = create_source_dfs(
        spark, CLEAN_TABLES, shop_orders=[order("o9", "c10")]
    )
    assert [job.release(updated_tables), job.release(updated_tables)] == [1, 0]
    assert collect_sorted_rows(job.result(), "order_id", "customer_id") == [
        ("o1", "c1"),
        ("o1", "c1"),
        ("o9", "c10"),
    ]
    assert job.pending().count() == 2


def test_daily_sales_counts_order_once_per_category_across_batches(spark, tmp_path):
    job = DailySales(
        spark,
        str(tmp_path),
        create_source_dfs(spark, CLEAN_TABLES, shop_orders=[order("o3")]),
    )
    deliver(job, order_items=[line("o1"), line("o9"), line("o2", product="gone")])
    deliver(
        job,
        order_items=[
            line("o1"),
            line("o1", 2),
            line("o1", 3, "p2", price=None),
            line("o3"),
        ],
        crash=True,
    )
    assert collect_sorted_rows(job.result()) == [
        (date(2023, 1, 1), "books", 1, 1, None, 1),
        (date(2023, 1, 1), "toys", 2, 3, 30, 3),
    ]


def test_stale_version_does_not_overwrite_order_state(spark, tmp_path):
    job = OrderState(spark, str(tmp_path))
    deliver(job, order_feed=EDGE_CASE_TABLES["order_feed"][2:4])
    deliver(
        job,
        order_feed=EDGE_CASE_TABLES["order_feed"][:2]
        + EDGE_CASE_TABLES["order_feed"][4:],
        crash=True,
    )
    assert job.result().count() == 4
    assert collect_sorted_rows(job.result().filter("order_id = 'o2'")) == [
        ("o2", 4, datetime(2025, 1, 1, 12), None, True, 3, datetime(2024, 12, 1))
    ]


def test_status_counts_tolerate_future_dated_events_and_prune_day_partitions(
    spark, tmp_path
):
    def make_feed_row(order_id, received_at, changed_at, status="shipped"):
        return (0, received_at, changed_at, *order(order_id, status=status))

    job = StatusCounts(spark, str(tmp_path))
    deliver(
        job,
        order_feed=[
            make_feed_row("a", "2025-01-01", "2025-01-01"),
            make_feed_row("b", "2025-01-02", "2031-01-01", None),
        ],
    )
    rows_at_lateness_threshold = [
        make_feed_row(order_id, "2025-01-02", "2025-01-01") for order_id in ("a", "c")
    ]
    deliver(
        job,
        order_feed=rows_at_lateness_threshold
        + [make_feed_row("a", "2025-01-02 00:00:01", "2025-01-01")] * 2,
        crash=True,
    )
    corrupt_files(tmp_path, "day=2025-01-01")
    deliver(job, order_feed=[make_feed_row("b", "2025-02-01", "2031-01-01", None)])

    assert collect_sorted_rows(job.result()) == [
        (date(2025, 1, 1), "shipped", 2, 2),
        (date(2031, 1, 1), None, 1, 0),
    ]
    assert collect_sorted_rows(job.late_rows(), "order_id") == [("a",), ("a",)]


def test_reviews_match_deliveries_regardless_of_arrival_order(spark, tmp_path):
    def make_delivered_order(order_id):
        return order(order_id, delivery="2023-01-05 23:00:00")

    job = ReviewMatch(spark, str(tmp_path))
    early_reviews = [
        ("b", "r1", 4, None, "2023-01-12 23:59:59"),
        ("b", "r2", 1, None, "2023-01-13"),
    ]
    deliver(
        job,
        shop_orders=[make_delivered_order("a"), order("open")],
        order_reviews=early_reviews,
    )
    later_reviews = [
        early_reviews[0],
        ("a", "r3", None, None, "2023-01-05"),
        ("c", None, 5, None, "2023-01-06"),
    ]
    deliver(
        job,
        shop_orders=[make_delivered_order("b"), make_delivered_order("c")],
        order_reviews=later_reviews,
        crash=True,
    )
    assert collect_sorted_rows(job.result().drop("delivery_date")) == [
        ("a", 1, None, date(2023, 1, 5)),
        ("b", 1, 4, date(2023, 1, 12)),
        ("c", 0, None, None),
    ]


def test_pending_line_is_released_once_by_lowest_feed_seq(spark, tmp_path):
    def make_feed_row(feed_seq, order_id, customer_id):
        return (feed_seq, "2025-01-01", "2025-01-01", *order(order_id, customer_id))

    tables = create_source_dfs(spark, CLEAN_TABLES)
    fact_job = FactAppend(spark, str(tmp_path), tables)
    release_job = PendingRelease(spark, str(tmp_path), tables)
    deliver(
        fact_job,
        order_items=[
            line("o1"),
            line("o8"),
            line("o8", 2, seller="gone"),
            line("o9"),
            line("never"),
        ],
    )
    deliver(
        release_job,
        order_feed=[
            make_feed_row(5, "o8", None),
            make_feed_row(6, "o8", "x"),
            make_feed_row(7, "o9", "x"),
        ],
        crash=True,
    )
    deliver(
        release_job,
        order_feed=[
            make_feed_row(8, "o8", "y"),
            make_feed_row(2, "o9", "overtaken"),
            make_feed_row(9, "o1", "y"),
        ],
    )
    assert collect_sorted_rows(
        fact_job.all_lines(), "order_id", "destination", "customer_id", "released_by"
    ) == [
        ("never", "pending", None, None),
        ("o1", "fact", "c1", None),
        ("o8", "fact", None, 5),
        ("o8", "pending", None, None),
        ("o9", "fact", "overtaken", 2),
    ]


@pytest.mark.parametrize("job_type", [UploadIngest, StatusCounts, ReviewMatch])
def test_out_of_order_micro_batches_match_single_batch_result(
    spark, data_dirs, tmp_path, job_type
):
    for name in job_type.inputs:
        ParquetTables(spark, data_dirs["medium"])[name].repartition(4).write.parquet(
            f"{tmp_path}/inbox/{name}"
        )
    single_batch_job = job_type(spark, f"{tmp_path}/whole")
    multi_batch_job = job_type(spark, f"{tmp_path}/cut")
    single_batch_job.watch(f"{tmp_path}/inbox").awaitTermination()
    query = multi_batch_job.watch(f"{tmp_path}/inbox", batch_bytes=1)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3
    assert (
        collect_sorted_rows(multi_batch_job.result())
        == collect_sorted_rows(single_batch_job.result())
        != []
    )


@pytest.mark.parametrize("job_type", [FactAppend, DailySales])
def test_line_batch_prunes_unrelated_month_partitions(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path), create_source_dfs(spark, CLEAN_TABLES))
    deliver(job, order_items=[line("o1"), line("o2")])
    corrupt_files(tmp_path, "purchase_month=202301")
    deliver(job, order_items=[line("o2"), line("o2", 2)])
    february_paths = [
        str(file) for file in tmp_path.glob("*/*/purchase_month=202302/*.parquet")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*february_paths), "order_item_id"
    ) == [(1,), (2,)]


def test_review_batch_prunes_month_partitions_outside_match_window(spark, tmp_path):
    job = ReviewMatch(spark, str(tmp_path))
    orders = [order("old", delivery="2023-01-05"), order("new", delivery="2023-03-31")]
    reviews = [
        ("old", "r1", 5, None, "2023-01-06"),
        ("new", "r2", 4, None, "2023-03-31"),
    ]
    deliver(job, shop_orders=orders, order_reviews=reviews)
    corrupt_files(tmp_path, "month=2023-01-01")
    deliver(
        job,
        order_reviews=[
            ("new", "r3", 2, None, "2023-04-07"),
            ("old", "r4", 1, None, "2023-04-07"),
        ],
    )
    assert collect_sorted_rows(job.result(), "order_id", "reviews", "lowest_score") == [
        ("new", 2, 2),
        ("old", 1, 5),
    ]


def test_bucketed_uploads_avoid_shuffle_when_shuffle_partition_count_changes(
    spark, tmp_path
):
    deliver(
        UploadIngest(spark, str(tmp_path)),
        csv_files=[(9, "2025-01-01", "order_items", HEADER + "o1,1\no2,1\n")],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    job = UploadIngest(session, str(tmp_path))
    plan = capture_append_plans(
        job._lines, job, csv_files=[(3, "2025-01-01", "order_items", HEADER + "o1,1\n")]
    )
    history_subplan = plan.rpartition("+- Sort ")[2]
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in history_subplan
        and "Exchange" not in history_subplan
    )
    assert collect_sorted_rows(job.result(), "order_id", "file_id") == [
        ("o1", 3),
        ("o2", 9),
    ]
