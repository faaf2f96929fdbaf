"""End-to-end job tests, run through the CLI. The malformed input files are synthetic."""

from pathlib import Path
from uuid import uuid4

import pytest

from ordermill.cli import main
from ordermill.definitions import SqlDefinitions
from ordermill.errors import MissingColumnsError
from ordermill.jobs import etl
from ordermill.queries import QUERIES
from ordermill.streaming.lines import FactAppend
from ordermill.warehouse.catalog import Warehouse
from ordermill.warehouse.feeds import CurrentOrders
from tests.samples import (
    EDGE_CASE_TABLES,
    CLEAN_TABLES,
    create_source_df,
    line,
    collect_sorted_rows,
)
from tests.sql_comparison import assert_same_rows, run_sql

SELLER_HEADER = "note,seller_key,seller_id,seller_zip_code_prefix,seller_city,seller_state,seller_region\n"


def run(*args) -> int:
    """Run the CLI and return its exit code."""
    return main([str(arg) for arg in args])


def new_warehouse(spark, base_dir: Path) -> tuple[Warehouse, list[str]]:
    """Return a warehouse with a unique namespace and the CLI arguments that target it."""
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), f"test_{uuid4().hex}")
    return warehouse, [warehouse.location, "--namespace", warehouse.namespace]


def test_etl_fails_before_writing_when_source_file_is_missing(tmp_path, capsys):
    assert run("etl", tmp_path, tmp_path / "warehouse") == 1
    assert "shop_orders.csv" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "command, reports, headline",
    [("quality-report", 9, "null_cells"), ("business-report", 12, "top_category")],
)
def test_saved_reports_match_sql_definitions(
    spark, data_dirs, tmp_path, capsys, command, reports, headline
):
    assert run(command, data_dirs["small"], tmp_path, "--format", "parquet") == 0
    assert headline in capsys.readouterr().out
    assert len(list(tmp_path.iterdir())) == reports
    for report_path in tmp_path.iterdir():
        limit_clause = (
            " ORDER BY order_id LIMIT 5"
            if report_path.name == "items_per_order"
            else ""
        )
        expected = run_sql(
            SqlDefinitions()[report_path.name] + limit_clause, data_dirs["small"]
        )
        assert_same_rows(spark.read.parquet(str(report_path)), expected)


def test_rejects_parquet_source_missing_required_column(spark, tmp_path):
    payments_df = create_source_df(
        spark, "order_payments", CLEAN_TABLES["order_payments"]
    ).withColumnRenamed("payment_value", "amount")
    payments_df.write.parquet(str(tmp_path / "order_payments.parquet"))
    with pytest.raises(
        MissingColumnsError,
        match="order_payments.parquet lacks required columns: payment_value",
    ):
        QUERIES["payments_by_order"](spark, str(tmp_path))


def test_query_writes_tables_to_given_location(spark, data_dirs, tmp_path, capsys):
    assert run("query", "dim_date", data_dirs["awkward"], "--location", tmp_path) == 1
    assert "stores no tables" in capsys.readouterr().err
    assert (
        run("query", "orders_upsert", data_dirs["awkward"], "--location", tmp_path) == 0
    )
    assert (
        CurrentOrders(spark, str(tmp_path)).read().count()
        == len(EDGE_CASE_TABLES["shop_orders"]) + 2
    )


def test_stream_processes_available_input_files(spark, data_dirs, tmp_path, capsys):
    create_source_df(
        spark, "order_items", [line("o1"), line("unheard_of")]
    ).write.parquet(str(tmp_path / "inbox/order_items"))
    command = ["stream", "fact", tmp_path / "inbox", tmp_path / "state"]
    assert run(*command) == 1
    assert "needs --lookups" in capsys.readouterr().err
    assert run(*command, "--lookups", data_dirs["awkward"]) == 0
    assert collect_sorted_rows(
        FactAppend(spark, str(tmp_path / "state"), {}).result(), "order_id"
    ) == [("o1",)]
